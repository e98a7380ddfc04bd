"""Source table builders for tests. All license plates, names and dirty values are synthetic."""

import math
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gavelcast.columns import CUMULATIVE_COLUMNS
from gavelcast.sources.schemas import LOOKUP_TABLES, SCHEMAS

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"

LOADED_AT = datetime(2024, 3, 7, 21)


def auction(remid: int, **changes) -> dict:
    """Build an auction row that is eligible by default."""
    return {
        "remid": remid,
        "remnombre": "Remate",
        "tipremid": 3,
        "remfecha": LOADED_AT.date(),
        **changes,
    }


def lot(loteid: int, **changes) -> dict:
    """Build a lot row for auction 1300 that is valid by default."""
    defaults = {
        "estadobiendescripcion": "CONFIRMADO",
        "kilometraje": 1000,
        "fecha_carga": LOADED_AT,
    }
    return {
        "loteid": loteid,
        "remid": 1300,
        "patente": f"P{loteid}",
        **defaults,
        **changes,
    }


def curve_row(patente: str | None, day: int, total: int | None, **changes) -> dict:
    """Build a KPI curve row for auction 1300 with all six cumulative columns set to `total`."""
    base_fields = {
        "remid": 1300,
        "patente": patente,
        "dias_remate": day,
        "fecha_carga": LOADED_AT,
    }
    return {**base_fields, **dict.fromkeys(CUMULATIVE_COLUMNS, total), **changes}


def event(
    visitor_id: int | None,
    patente: str | None,
    event_type: str | None,
    day: int = -1,
    **changes,
) -> dict:
    """Build an app event row for auction 1300."""
    event_time = LOADED_AT + timedelta(days=day)
    base_fields = {
        "evento_id": 1,
        "remid": 1300,
        "patente": patente,
        "ocurrido_en": event_time,
        "recibido_en": event_time,
    }
    return {
        **base_fields,
        "visitante_id": visitor_id,
        "tipo_evento": event_type,
        **changes,
    }


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables and return the folder path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_tables(folder: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()
        for name in SCHEMAS
    }


AUCTIONS = [
    auction(1218, remfecha=date(2022, 1, 6)),
    auction(1219, remfecha=date(2022, 1, 1)),
    auction(1220, remfecha=date(2021, 12, 31)),
    auction(1300, remfecha=date(2023, 1, 1), remnombre=" "),
    auction(1301, remfecha=date(2023, 1, 2)),
    auction(1302, remfecha=date(2023, 1, 4)),
    auction(1303, remnombre="Comprueba tu auto"),
    auction(1304, remnombre="ficticio"),
    auction(1305, remnombre=None),
    auction(1306, tipremid=None),
    auction(1307, remfecha=None),
    auction(1370),
    auction(1432, remfecha=date(2025, 12, 11)),
    auction(1433, remfecha=date(2025, 12, 11)),
    auction(1480, remfecha=date(2026, 6, 30)),
    auction(1482, remfecha=date(2026, 7, 2)),
    auction(1485, remfecha=date(2026, 7, 4)),
]
UNLISTED_AUCTION = 1499

PLATES = [
    None,
    "",
    " ",
    "SIN PATENTE",
    "s/p",
    "aa-1",
    f" AA-1{EM_SPACE}",
    *(f"AA-{n}" for n in range(1, 14)),
]

LOT_VALUES = {
    "familiadescripcion": [
        "Camión",
        "CAMIÓN",
        "camión",
        "Camión ",
        "Auto",
        "auto",
        "",
        None,
    ],
    "nombremarca": [
        "Alfa",
        "Alfa",
        "alfa",
        f"{NO_BREAK_SPACE}Alfa",
        "Ñu",
        "OTRO",
        "\t",
        None,
    ],
    "nombremodelo": [
        "Uno",
        "Uno",
        "Uno ",
        'nota "larga"\r\n' * 200,
        "\N{AUTOMOBILE}",
        "\N{FULLWIDTH TILDE}",
        None,
    ],
    "tipocombustibleid": [1, 2, 3, 4, 99, None],
    "cilinid": [1, 2, 3, 4, 1, None],
    "traccionid": [1, 2, 3, 4, 2, None],
    "transmisionid": [1, 2, 3, 4, 0, None],
    "nombreanio": [
        "2015",
        " 2016 ",
        "+2030",
        "2015.0",
        "2015d",
        "-2147483648",
        "9999999999",
        "S/I",
        "15\n",
        "",
        None,
    ],
    "kilometraje": [0, -1, 5000, 64000, 120000, 999999, 5000, 70000, None],
    "minimo": [100.0, 1.015, 2.675, 0.125, 99.999, math.inf, math.nan, None],
    "montomultas": [0.0, 15.5, math.nan, None],
    "color": [
        "Blanco perla",
        " blanco",
        "BLANCA",
        "plata",
        "Plateado",
        "Café",
        "cafe",
        "Rojo\nnota",
        "",
        None,
    ],
    "unidadnegociodescripcion": ["Bancos", "Seguros", EM_SPACE, None],
    "vpca": [
        90.0,
        100.0,
        100.0,
        110.0,
        99.0,
        121.0,
        1e7,
        0.0,
        -0.0,
        -100.0,
        math.nan,
        math.inf,
        None,
    ],
    "ofertas": [0, 0, 1, 2, 3, 5, 8, 21, -1, None],
    "estadobiendescripcion": ["CONFIRMADO"] * 16
    + ["Confirmado", "CONFIRMADO ", "RETIRADO", None],
}

EVENT_TYPES = ["visita"] * 5 + ["oferta", "descarga_cav", "descarga_insp", "mi"]
EVENT_TYPES += [" VISITA ", "\tvisita", "otro", "", None]
EVENT_DELAYS = [
    timedelta(hours=hours) for hours in (0, 0, 1, 24, 24.001, 720, 720.001, -3)
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate source tables for a few hundred lots, using low-cardinality values to force every kind of collision."""
    rng = random.Random(seed)
    auction_dates = {
        row["remid"]: row["remfecha"] or LOADED_AT.date() for row in AUCTIONS
    } | {UNLISTED_AUCTION: LOADED_AT.date()}
    weighted_auction_ids = [
        *auction_dates,
        *[1219, 1300, 1301, 1302, 1432, 1432, 1433] * 4,
    ]

    def sample_vehicle_key() -> dict:
        return {
            "remid": rng.choice(weighted_auction_ids),
            "patente": rng.choice(PLATES),
        }

    def sample_timestamp(remid: int, day: int) -> datetime:
        return datetime.combine(
            auction_dates[remid] + timedelta(days=day),
            rng.choice([time.min, time(22), time.max]),
        )

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        return rows

    lots = {}
    for loteid in range(300):
        key = sample_vehicle_key()
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            key = key if rng.random() < 0.7 else sample_vehicle_key()
            values = {name: rng.choice(choices) for name, choices in LOT_VALUES.items()}
            if key["remid"] >= 1432 and rng.random() < 0.2:
                values["nombremarca"] = "Nueva"
            loaded_at = sample_timestamp(
                key["remid"], rng.choice([-5, -1, 0, 0, 1, 40])
            )
            lots[loteid, loaded_at] = {
                "loteid": loteid,
                **key,
                **values,
                "fecha_carga": loaded_at,
            }

    curve = []
    for _ in range(2500):
        key, day = sample_vehicle_key(), rng.choice([*range(-18, 2), -2, -2, 0])
        totals = {
            total: rng.choice([0, 0, 0, rng.randrange(40), None])
            for total in CUMULATIVE_COLUMNS
        }
        curve.append({**key, "dias_remate": day, **totals})
        curve[-1]["fecha_carga"] = sample_timestamp(
            key["remid"], day + rng.choice([0, 0, 0, 1, 400])
        )

    projections = []
    for row_id in range(400):
        key, value = sample_vehicle_key(), rng.choice(
            [2.5, 0.0, -1.0, 1.005, rng.uniform(0, 30), math.nan, -math.inf, None]
        )
        loaded_at = sample_timestamp(key["remid"], rng.randrange(-5, 1))
        projections.append(
            {
                "proyeccion_id": row_id,
                **key,
                "proyeccion_bi": value,
                "fecha_carga": loaded_at,
            }
        )

    events = []
    for row_id in range(2000):
        key = sample_vehicle_key()
        event_time = sample_timestamp(key["remid"], rng.randrange(-32, 2))
        event = {**key, "visitante_id": rng.randrange(6), "ocurrido_en": event_time}
        event = {
            name: None if rng.random() < 0.03 else value
            for name, value in event.items()
        }
        received_at = event_time + rng.choice(EVENT_DELAYS)
        events.append(
            {
                "evento_id": row_id,
                **event,
                "tipo_evento": rng.choice(EVENT_TYPES),
                "recibido_en": received_at,
            }
        )

    published = []
    for row_id, scored_lot in enumerate(rng.choices(list(lots.values()), k=700)):
        key = (
            {name: scored_lot[name] for name in ("remid", "patente")}
            if rng.random() < 0.9
            else sample_vehicle_key()
        )
        run_metadata = {
            "dia_remate": rng.choice([-2, -2, -3, -7]),
            "fecha_carga": sample_timestamp(key["remid"], rng.randint(-3, 1)),
        }
        values = {
            "minimo": scored_lot["minimo"],
            "ofertas_predichas_rf": rng.choice([0.0, 2.675, 7.0, math.nan, None]),
        }
        published.append(
            {
                "prediccion_id": row_id,
                "loteid": scored_lot["loteid"],
                **key,
                **run_metadata,
                **values,
            }
        )

    descriptions = list(enumerate(["4X2", "4x2 ", "  ", None], start=1))
    return {
        "auctions": AUCTIONS,
        "lots": with_duplicates(list(lots.values())),
        "kpi_curve": with_duplicates(curve),
        "bi_projections": projections,
        "lot_activity": with_duplicates(events),
        "published_predictions": published,
        **{
            name: [dict(zip(SCHEMAS[name].names, row)) for row in descriptions]
            for name in LOOKUP_TABLES
        },
    }
