"""Names and order of the feature columns, shared by feature building, training and scoring."""

LABEL = "ofertas"
CURVE_DAY = "dias_remate"
CUTOFF = "dia_remate"

# Auction id and plate identify a vehicle; this is the join key from curves, forecasts and events to lots.
VEHICLE_KEY = ["remid", "patente"]

# The same key reordered for sorting: Spark compares the leading column fastest, and plates rarely tie.
VEHICLE_KEY_PLATE_FIRST = ["patente", "remid"]

FIRST_CURVE_DAY = -15

# The six running totals of the interest curve.
CUMULATIVE_COLUMNS = [
    "acum_descargascav",
    "acum_descargasinsptotales",
    "acum_mi",
    "acum_visitas_totales",
    "acum_visitas_unicas",
    "acum_ofertas",
]

# Maps each daily series prefix to its cumulative column; "vt15" is the total visits as of day -15.
SERIES = {
    "ofertas": "acum_ofertas",
    "cav": "acum_descargascav",
    "insp": "acum_descargasinsptotales",
    "mi": "acum_mi",
    "vt": "acum_visitas_totales",
    "vu": "acum_visitas_unicas",
}

# Categorical features, in model order.
CATEGORICAL_COLUMNS = [
    "tipo",
    "marca",
    "modelo",
    "comb",
    "color",
    "cilindescripcion",
    "tracciondescripcion",
    "unidadnegociodescripcion",
    "transmisiondescripcion",
]

# Numeric features that do not come from the interest curve, in model order.
LOT_NUMERIC_COLUMNS = [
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
]


def check_cutoff_day(cutoff_day: int) -> int:
    """Reject cut-off days that have no prior history or would leak auction-day data into the model."""
    if not FIRST_CURVE_DAY < cutoff_day < 0:
        raise ValueError(
            f"the cut-off day must lie from {FIRST_CURVE_DAY + 1} to -1, got {cutoff_day}"
        )
    return cutoff_day


def history_days(cutoff_day: int) -> range:
    """Return the days before the cut-off that are pivoted into columns."""
    return range(FIRST_CURVE_DAY, check_cutoff_day(cutoff_day))


def day_column(series: str, day: int) -> str:
    """Return the column name for a series on a given day."""
    return f"{series}{-day}"


def series_columns(series: str, cutoff_day: int) -> list[str]:
    """Return the column names of one series, oldest day first."""
    return [day_column(series, day) for day in history_days(cutoff_day)]


def history_columns(cutoff_day: int) -> list[str]:
    """Columns of all six series: 78 for cut-off day -2."""
    return [name for series in SERIES for name in series_columns(series, cutoff_day)]


def curve_columns(cutoff_day: int) -> list[str]:
    """Return the cumulative columns for the cut-off day, followed by their history columns."""
    return CUMULATIVE_COLUMNS + history_columns(cutoff_day)


def numeric_features(cutoff_day: int) -> list[str]:
    """All numeric features in model order: 95 for cut-off day -2."""
    return LOT_NUMERIC_COLUMNS + curve_columns(cutoff_day)
