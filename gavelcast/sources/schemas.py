"""Schema definitions and validation for the source tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SourceError(ValueError):
    """Raised when a source table violates a constraint that the jobs depend on."""


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "auctions": _table(
        remid=LongType(),
        remnombre=StringType(),
        tipremid=LongType(),
        remfecha=DateType(),
    ),
    "lots": _table(
        loteid=LongType(),
        remid=LongType(),
        patente=StringType(),
        familiadescripcion=StringType(),
        nombremarca=StringType(),
        nombremodelo=StringType(),
        tipocombustibleid=LongType(),
        cilinid=LongType(),
        traccionid=LongType(),
        transmisionid=LongType(),
        nombreanio=StringType(),
        kilometraje=LongType(),
        minimo=DoubleType(),
        montomultas=DoubleType(),
        color=StringType(),
        unidadnegociodescripcion=StringType(),
        vpca=DoubleType(),
        ofertas=IntegerType(),
        estadobiendescripcion=StringType(),
        fecha_carga=TimestampNTZType(),
    ),
    "kpi_curve": _table(
        remid=LongType(),
        patente=StringType(),
        dias_remate=IntegerType(),
        acum_ofertas=LongType(),
        acum_descargascav=LongType(),
        acum_descargasinsptotales=LongType(),
        acum_mi=LongType(),
        acum_visitas_totales=LongType(),
        acum_visitas_unicas=LongType(),
        fecha_carga=TimestampNTZType(),
    ),
    "bi_projections": _table(
        proyeccion_id=LongType(),
        remid=LongType(),
        patente=StringType(),
        proyeccion_bi=DoubleType(),
        fecha_carga=TimestampNTZType(),
    ),
    "lot_activity": _table(
        evento_id=LongType(),
        remid=LongType(),
        patente=StringType(),
        visitante_id=LongType(),
        tipo_evento=StringType(),
        ocurrido_en=TimestampNTZType(),
        recibido_en=TimestampNTZType(),
    ),
    "published_predictions": _table(
        prediccion_id=LongType(),
        remid=LongType(),
        patente=StringType(),
        loteid=LongType(),
        tipo=StringType(),
        marca=StringType(),
        modelo=StringType(),
        anio=LongType(),
        comb=StringType(),
        kilometraje=LongType(),
        minimo=DoubleType(),
        color=StringType(),
        ofertas_predichas_rf=DoubleType(),
        dia_remate=LongType(),
        fecha_carga=TimestampNTZType(),
    ),
    "fuel_types": _table(
        tipocombustibleid=LongType(), tipocombustibledescripcion=StringType()
    ),
    "engine_sizes": _table(cilinid=LongType(), cilindescripcion=StringType()),
    "traction_types": _table(traccionid=LongType(), tracciondescripcion=StringType()),
    "transmission_types": _table(
        transmisionid=LongType(), transmisiondescripcion=StringType()
    ),
}

# Lookup tables map an id (the first column) to a description.
LOOKUP_TABLES = ("fuel_types", "engine_sizes", "traction_types", "transmission_types")

# Incrementally loaded tables, with the load timestamp in ``fecha_carga``.
LOADED_TABLES = ("lots", "kpi_curve", "bi_projections")

FEATURE_TABLES = ("auctions", *LOADED_TABLES, *LOOKUP_TABLES)


def id_column(table: str) -> str:
    """Return the primary key column of ``auctions`` or a lookup table, which is also its join key in ``lots``."""
    return SCHEMAS[table].names[0]


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SourceError`` if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual.get(field.name, 'missing')}"
        for field in SCHEMAS[table]
        if actual.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SourceError(f"table {table}: " + "; ".join(mismatches))
