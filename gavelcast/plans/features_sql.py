"""DuckDB SQL equivalents of the feature tables and their encoding."""

from gavelcast.plans.curves_sql import (
    KPI_CURVE_PIVOT,
    PROJECTION_MAX,
    TOTAL_NAMES,
    format_total_columns,
)
from gavelcast.plans.lots_sql import (
    CATEGORY_NAMES,
    DESCRIBED_ROWS,
    ELIGIBLE_AUCTIONS,
    NORMALIZE_CATEGORIES,
    parse_number_sql,
    level,
    unless_blank,
)
from gavelcast.plans.market_sql import BRAND_HHI, PRICE_BAND_CONCENTRATION

LOT_NUMBER_NAMES = (
    "anio",
    "kilometraje",
    "minimo",
    "montomultas",
    "vpca",
    "cant_similares_en_remate",
    "hhi_marca_remate",
    "concentracion_tipo_vpca",
    "cant_lotes_en_remate",
    "antiguedad_vehiculo",
    "proyeccion_bi",
)
SERIES_NAMES = ("ofertas", "cav", "insp", "mi", "vt", "vu")
DAY_NAMES = [f"{name}{day}" for name in SERIES_NAMES for day in range(15, 2, -1)]
NUMERIC_NAMES = [*LOT_NUMBER_NAMES, *TOTAL_NAMES, *DAY_NAMES]


def _features_of_all_auctions(cutoff_day: int) -> str:
    history_sql = ", ".join(
        f"{name}_days[{day + 16}]" if day < cutoff_day else "NULL"
        for name in SERIES_NAMES
        for day in range(-15, -2)
    )
    return f"""
    SELECT {unless_blank("patente")} AS patente, remid, loteid,
           [{", ".join(map(unless_blank, CATEGORY_NAMES))}] AS categories, {unless_blank("anio")} AS anio,
           kilometraje, minimo, montomultas, vpca, ofertas, cant_similares_en_remate, n_lots AS cant_lotes_en_remate,
           antiguedad_vehiculo, hhi_marca_remate, concentracion_tipo_vpca,
           [{format_total_columns("{0}")}, {history_sql}] AS curve, coalesce(proyeccion_bi, 0) AS proyeccion_bi
    FROM (SELECT *, count(*) OVER (PARTITION BY remid, marca, modelo) AS cant_similares_en_remate
          FROM ({DESCRIBED_ROWS}))
    JOIN ({BRAND_HHI}) USING (remid)
    LEFT JOIN ({PRICE_BAND_CONCENTRATION}) USING (remid, patente)
    LEFT JOIN (SELECT * FROM kpi_curve WHERE dias_remate = {cutoff_day}) USING (remid, patente)
    LEFT JOIN ({KPI_CURVE_PIVOT}) USING (remid, patente)
    LEFT JOIN ({PROJECTION_MAX}) USING (remid, patente)
    """


def _training_features(cutoff_day: int) -> str:
    return f"SELECT * FROM ({_features_of_all_auctions(cutoff_day)}) SEMI JOIN ({ELIGIBLE_AUCTIONS}) USING (remid)"


TRAINING_FEATURES = _training_features(-2)

ALL_SCORING_FEATURES = (
    f"SELECT remid, * EXCLUDE (remid, ofertas) FROM ({_features_of_all_auctions(-2)})"
)

SCORING_FEATURES = f"SELECT * FROM ({ALL_SCORING_FEATURES}) WHERE remid = 1432"

MULTI_CUTOFF_FEATURES = " UNION ALL ".join(
    f"SELECT {day} AS dia_remate, * FROM ({_training_features(day)})"
    for day in (-2, -3, -4)
)

LEVEL_ROWS = f"""
SELECT remid, unnest({list(CATEGORY_NAMES)}) AS source_column, unnest([{", ".join(CATEGORY_NAMES)}]) AS category
FROM ({NORMALIZE_CATEGORIES})
"""


def _known_levels(auction_filter: str) -> str:
    """Return SQL for levels in the matching eligible auctions; each column's first level has no ``feature_index``."""
    return f"""
    SELECT source_column, category,
           CASE WHEN NOT is_first THEN 94 + count_if(NOT is_first) OVER (
               ORDER BY list_position({list(CATEGORY_NAMES)}, source_column), category
           ) END::INTEGER AS feature_index
    FROM (
        SELECT DISTINCT source_column, category, category = min(category) OVER (PARTITION BY source_column) AS is_first
        FROM ({LEVEL_ROWS}) SEMI JOIN ({ELIGIBLE_AUCTIONS}) USING (remid) WHERE {auction_filter}
    )
    """


FEATURE_COLUMNS = f"""
SELECT unnest(range(95))::INTEGER AS feature_index, unnest({NUMERIC_NAMES}) AS feature,
       unnest({NUMERIC_NAMES}) AS source_column
UNION ALL
SELECT feature_index, source_column || '_' || category, source_column
FROM ({_known_levels("true")}) WHERE feature_index IS NOT NULL
"""

RAW_NUMERIC_EXPRS = [
    parse_number_sql("anio"),
    *(f"{name}::DOUBLE" for name in LOT_NUMBER_NAMES[1:]),
]

IMPUTED_NUMERIC_EXPRS = f"""
{", ".join(f"if(isfinite({expr}), {expr}, 0) AS {name}" for name, expr in zip(LOT_NUMBER_NAMES, RAW_NUMERIC_EXPRS))},
[coalesce(total, 0)::DOUBLE FOR total IN curve] AS curve
"""


def _encoded_features_sql(features_sql: str, auction_filter: str) -> str:
    return f"""
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({features_sql})),
    levels AS (
        SELECT row_id, source_column, {level("text")} AS category
        FROM (SELECT row_id, unnest({list(CATEGORY_NAMES)}) AS source_column, unnest(categories) AS text FROM numbered)
    )
    SELECT * FROM numbered JOIN (
        SELECT row_id, coalesce(string_agg(feature_index, ',' ORDER BY feature_index), '') AS indicators,
               (9 - count(known.category))::INTEGER AS n_unseen
        FROM levels LEFT JOIN ({_known_levels(auction_filter)}) known USING (source_column, category)
        GROUP BY row_id
    ) USING (row_id)
    """


TRAINING_MATRIX = f"""
SELECT remid, loteid, ofertas::DOUBLE AS label, {IMPUTED_NUMERIC_EXPRS}, indicators
FROM ({_encoded_features_sql(TRAINING_FEATURES, "true")})
"""

SCORING_MATRIX = f"""
SELECT remid, loteid, {IMPUTED_NUMERIC_EXPRS}, indicators, n_unseen FROM ({_encoded_features_sql(SCORING_FEATURES, "remid < 1432")})
"""
