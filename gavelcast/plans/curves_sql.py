"""DuckDB SQL reference queries for the curve reports."""

from gavelcast.plans.lots_sql import USABLE_ROWS

TOTAL_NAMES = (
    "acum_descargascav",
    "acum_descargasinsptotales",
    "acum_mi",
    "acum_visitas_totales",
    "acum_visitas_unicas",
    "acum_ofertas",
)


def format_total_columns(template: str) -> str:
    """Build a comma-separated SQL list by substituting each cumulative column for ``{0}`` in ``template``."""
    return ", ".join(template.format(column) for column in TOTAL_NAMES)


def _pre_cutoff_array_sql(column: str) -> str:
    return (
        "["
        + ", ".join(
            f"max({column}) FILTER (dias_remate = {day})" for day in range(-15, -2)
        )
        + "]"
    )


DAY_ARRAYS = f"""
{_pre_cutoff_array_sql("acum_ofertas")} AS ofertas_days,
{_pre_cutoff_array_sql("acum_descargascav")} AS cav_days,
{_pre_cutoff_array_sql("acum_descargasinsptotales")} AS insp_days,
{_pre_cutoff_array_sql("acum_mi")} AS mi_days,
{_pre_cutoff_array_sql("acum_visitas_totales")} AS vt_days,
{_pre_cutoff_array_sql("acum_visitas_unicas")} AS vu_days
"""

KPI_AT_CUTOFF = f"""
SELECT remid, loteid, patente, {format_total_columns("{0}")}, coalesce(n, 0) AS n_matches
FROM ({USABLE_ROWS})
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY remid, patente) AS n FROM kpi_curve WHERE dias_remate = -2)
     USING (remid, patente)
"""

KPI_CURVE_PIVOT = f"""
SELECT remid, patente, {DAY_ARRAYS} FROM kpi_curve WHERE dias_remate BETWEEN -15 AND -3 GROUP BY remid, patente
"""

KPI_GAP_FILL = f"""
WITH filled_days AS (
    SELECT v.remid, v.patente, day::INTEGER AS dias_remate,
           {format_total_columns("coalesce(arg_max({0}, (k.dias_remate, {0})) FILTER ({0} IS NOT NULL), 0) AS {0}")},
           count(*) FILTER (k.dias_remate = day) = 0 AS filled
    FROM (
        SELECT remid, patente, unnest(range(-16, -1)) AS day
        FROM (SELECT DISTINCT remid, patente FROM kpi_curve WHERE patente IS NOT NULL AND dias_remate <= -2)
    ) v
    LEFT JOIN kpi_curve k ON k.remid = v.remid AND k.patente = v.patente AND k.dias_remate <= day
    GROUP BY v.remid, v.patente, day
)
SELECT *, acum_ofertas - lag(acum_ofertas) OVER days AS new_bids,
       acum_visitas_totales - lag(acum_visitas_totales) OVER days AS new_visits
FROM filled_days
WINDOW days AS (PARTITION BY remid, patente ORDER BY dias_remate)
QUALIFY dias_remate >= -15
"""

KPI_CURVE_FROM_ACTIVITY = """
WITH kept AS (
    SELECT DISTINCT evento_id, remid, patente, visitante_id, lower(trim(tipo_evento, ' ')) AS kind,
           ocurrido_en::DATE - remfecha AS day
    FROM lot_activity JOIN auctions USING (remid)
    WHERE patente IS NOT NULL AND day BETWEEN -30 AND 0
      AND kind IN ('visita', 'oferta', 'descarga_cav', 'descarga_insp', 'mi')
)
SELECT remid, patente, until::INTEGER AS dias_remate,
       count(*) FILTER (day <= until AND kind = 'descarga_cav') AS acum_descargascav,
       count(*) FILTER (day <= until AND kind = 'descarga_insp') AS acum_descargasinsptotales,
       count(*) FILTER (day <= until AND kind = 'mi') AS acum_mi,
       count(*) FILTER (day <= until AND kind = 'visita') AS acum_visitas_totales,
       count(DISTINCT visitante_id) FILTER (day <= until AND kind = 'visita') AS acum_visitas_unicas,
       count(*) FILTER (day <= until AND kind = 'oferta') AS acum_ofertas
FROM (SELECT *, unnest(range(-15, 1)) AS until FROM kept)
GROUP BY remid, patente, until
"""

PROJECTION_MAX = """
SELECT remid, patente, max(proyeccion_bi) FILTER (isfinite(proyeccion_bi)) AS proyeccion_bi, count(*) AS n_projections
FROM bi_projections GROUP BY remid, patente
"""

KPI_CURVE_UPSERT = f"""
SELECT remid, patente, dias_remate, {format_total_columns("max({0}) AS {0}")}, fecha_carga
FROM (
    SELECT * FROM kpi_curve WHERE patente IS NOT NULL
    QUALIFY fecha_carga = max(fecha_carga) OVER (PARTITION BY remid, patente, dias_remate)
)
GROUP BY remid, patente, dias_remate, fecha_carga
"""
