"""DuckDB SQL equivalents of the data quality audits."""

from gavelcast.plans.lots_sql import ELIGIBLE_ROWS, USABLE_ROWS, unless_blank

SAME_VEHICLE = "other.remid = this.remid AND other.patente = this.patente"

# Maps each check to its table and failure predicate; the checked table is aliased as ``this``.
FAILURE_CONDITIONS = {
    "lot_without_auction": ("lots", "remid NOT IN (SELECT remid FROM auctions)"),
    "lot_repeated_id": ("lots", "count(*) OVER (PARTITION BY loteid) > 1"),
    "lot_blank_plate": ("lots", f"{unless_blank('patente')} IS NULL"),
    "lot_unknown_code": (
        "lots",
        """tipocombustibleid IS NOT NULL AND tipocombustibleid NOT IN (SELECT tipocombustibleid FROM fuel_types)
        OR cilinid IS NOT NULL AND cilinid NOT IN (SELECT cilinid FROM engine_sizes)
        OR traccionid IS NOT NULL AND traccionid NOT IN (SELECT traccionid FROM traction_types)
        OR transmisionid IS NOT NULL AND transmisionid NOT IN (SELECT transmisionid FROM transmission_types)""",
    ),
    "lot_bad_price": ("lots", "vpca IS NULL OR NOT isfinite(vpca) OR vpca <= 0"),
    "curve_repeated_day": (
        "kpi_curve",
        "count(*) OVER (PARTITION BY remid, patente, dias_remate) > 1",
    ),
    "curve_without_lot": (
        "kpi_curve",
        f"NOT EXISTS (FROM lots other WHERE {SAME_VEHICLE})",
    ),
    "projection_not_finite": (
        "bi_projections",
        "proyeccion_bi IS NULL OR NOT isfinite(proyeccion_bi)",
    ),
    "projection_without_lot": (
        "bi_projections",
        f"NOT EXISTS (FROM lots other WHERE {SAME_VEHICLE})",
    ),
}

VALIDATE_SOURCES = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) AS n_checked, count(*) FILTER (failed) AS n_failed
    FROM (SELECT {condition} AS failed FROM {table} this)"""
    for name, (table, condition) in FAILURE_CONDITIONS.items()
)

FEATURE_JOIN_AUDIT = f"""
SELECT remid, count(*) AS n_lots, count(*) FILTER (matches = 0) AS n_without_cutoff,
       count(*) FILTER (matches > 1) AS n_multiplied, sum(greatest(matches, 1))::BIGINT AS n_feature_rows,
       count(*) FILTER (NOT has_history) AS n_without_history,
       count(*) FILTER (NOT has_projection) AS n_without_projection
FROM (
    SELECT remid, (SELECT count(*) FROM kpi_curve other WHERE {SAME_VEHICLE} AND dias_remate = -2) AS matches,
           EXISTS (FROM kpi_curve other WHERE {SAME_VEHICLE} AND dias_remate BETWEEN -15 AND -3) AS has_history,
           EXISTS (FROM bi_projections other WHERE {SAME_VEHICLE} AND isfinite(proyeccion_bi)) AS has_projection
    FROM ({USABLE_ROWS}) this
)
GROUP BY remid
"""

KNOWN_AT_CUTOFF = f"{SAME_VEHICLE} AND other.fecha_carga::DATE <= this.remfecha - 2"

POINT_IN_TIME_FEATURES = f"""
WITH vehicles AS (
    SELECT *, (SELECT max(dias_remate) FROM kpi_curve other WHERE {KNOWN_AT_CUTOFF} AND dias_remate <= -2) AS day_used
    FROM (SELECT DISTINCT remid, patente, remfecha FROM ({ELIGIBLE_ROWS}) WHERE patente IS NOT NULL) this
),
finite AS (FROM bi_projections WHERE isfinite(proyeccion_bi))
SELECT *,
       bids_known IS DISTINCT FROM bids_hindsight OR projection_known IS DISTINCT FROM projection_hindsight AS differs
FROM (
    SELECT remid, patente, day_used,
           (SELECT max(acum_ofertas) FROM kpi_curve other WHERE {KNOWN_AT_CUTOFF} AND dias_remate = day_used) AS bids_known,
           (SELECT max(acum_visitas_totales) FROM kpi_curve other WHERE {KNOWN_AT_CUTOFF} AND dias_remate = day_used)
               AS visits_known,
           (SELECT max(proyeccion_bi) FROM finite other WHERE {KNOWN_AT_CUTOFF}) AS projection_known,
           (SELECT max(acum_ofertas) FROM kpi_curve other WHERE {SAME_VEHICLE} AND dias_remate = -2) AS bids_hindsight,
           (SELECT max(proyeccion_bi) FROM finite other WHERE {SAME_VEHICLE}) AS projection_hindsight
    FROM vehicles this
)
"""

KPI_CURVE_QUALITY = """
WITH days AS (
    SELECT remid, patente, dias_remate, count(*) AS n, count(DISTINCT acum_visitas_totales) AS n_values,
           max(acum_visitas_totales) AS visits, remfecha,
           count(*) FILTER (fecha_carga::DATE > remfecha + dias_remate) AS n_late
    FROM kpi_curve LEFT JOIN auctions USING (remid) WHERE patente IS NOT NULL GROUP BY ALL
)
SELECT remid, patente, min(dias_remate) AS first_day, max(dias_remate) AS last_day,
       last_day - first_day + 1 - count(*) AS n_missing_days, count(*) FILTER (n > 1) AS n_repeated_days,
       count(*) FILTER (n_values > 1) AS n_conflicting_days, count(*) FILTER (visits < earlier) AS n_falls,
       (sum(n_late) FILTER (remfecha IS NOT NULL))::BIGINT AS n_late_rows
FROM (SELECT *, lag(visits) OVER (PARTITION BY remid, patente, visits IS NULL ORDER BY dias_remate) AS earlier
      FROM days)
GROUP BY remid, patente
"""

FINAL_BID_RECONCILIATION = """
SELECT remid,
       CASE WHEN lot = curve THEN 'equal' WHEN lot > curve THEN 'lot_higher' WHEN lot < curve THEN 'curve_higher'
            WHEN lot IS NOT NULL THEN 'only_lot' ELSE 'only_curve' END AS status,
       count(*) AS n_vehicles, sum(abs(lot - curve))::BIGINT AS bid_gap
FROM (SELECT remid, patente, max(coalesce(ofertas, 0)) AS lot FROM lots GROUP BY ALL)
FULL JOIN (SELECT remid, patente, max(acum_ofertas) AS curve FROM kpi_curve WHERE dias_remate = 0 GROUP BY ALL)
     USING (remid, patente)
WHERE patente IS NOT NULL AND coalesce(lot, curve) IS NOT NULL
  AND remid IN (SELECT remid FROM auctions WHERE remfecha <= DATE '2026-06-30')
GROUP BY ALL
"""
