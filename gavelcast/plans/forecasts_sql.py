"""DuckDB SQL equivalents of the forecast reports."""

from gavelcast.plans.lots_sql import CURRENT_ROWS, ELIGIBLE_ROWS, level

BEST_FORECASTS = """
SELECT remid, patente, max(proyeccion_bi) AS forecast FROM bi_projections WHERE isfinite(proyeccion_bi) GROUP BY ALL
"""

FORECASTS_AND_BIDS = f"""
SELECT remid, {level("upper(familiadescripcion)")} AS tipo, {level("nombremarca")} AS marca, ofertas, forecast
FROM ({ELIGIBLE_ROWS}) JOIN ({BEST_FORECASTS}) USING (remid, patente)
"""

REGRESSION_METRICS = f"""
SELECT remid, count(*) AS n_pairs, avg((forecast - ofertas) ** 2) AS mse, avg(abs(forecast - ofertas)) AS mae,
       CASE WHEN count(DISTINCT ofertas) > 1 THEN 1 - mse / var_pop(ofertas) END AS r2
FROM ({FORECASTS_AND_BIDS}) GROUP BY ROLLUP (remid) HAVING count(*) > 0
"""

FORECAST_ERROR_ROLLUP = f"""
SELECT tipo, marca, count(*) AS n_pairs, avg(ofertas) AS mean_actual, avg(forecast) AS mean_forecast,
       avg(abs(forecast - ofertas)) AS mae, sqrt(avg((forecast - ofertas) ** 2)) AS rmse
FROM ({FORECASTS_AND_BIDS}) GROUP BY ROLLUP (tipo, marca) HAVING count(*) > 0
"""

FORECAST_CALIBRATION = f"""
SELECT decile, count(*) AS n_pairs, min(forecast) AS min_forecast, max(forecast) AS max_forecast,
       avg(forecast) AS mean_forecast, avg(ofertas) AS mean_actual, avg((ofertas = 0)::INTEGER) AS no_bid_share
FROM (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY forecast) - 1) // count(*) OVER ())::INTEGER AS decile
    FROM ({FORECASTS_AND_BIDS})
)
GROUP BY decile
"""

TOP_LOTS_PER_AUCTION = f"""
SELECT remid, (row_number() OVER (PARTITION BY remid ORDER BY forecast DESC, loteid))::INTEGER AS place,
       loteid, patente, forecast, count(*) OVER (PARTITION BY remid) AS n_ranked
FROM ({CURRENT_ROWS}) JOIN ({BEST_FORECASTS}) USING (remid, patente)
QUALIFY place <= 10
"""

PACING_BASELINE_FORECAST = f"""
WITH paced AS (
    SELECT remid, loteid, ofertas, bids_at_cutoff, {level("upper(familiadescripcion)")} AS tipo, remfecha
    FROM ({ELIGIBLE_ROWS})
    LEFT JOIN (
        SELECT remid, patente, max(acum_ofertas) AS bids_at_cutoff FROM kpi_curve WHERE dias_remate = -2 GROUP BY ALL
    ) USING (remid, patente)
)
SELECT *, bids_at_cutoff * growth AS forecast
FROM (
    SELECT remid, loteid, ofertas, bids_at_cutoff, (
        SELECT CASE WHEN sum(past.bids_at_cutoff) > 0 THEN sum(past.ofertas) / sum(past.bids_at_cutoff) END
        FROM paced past
        WHERE past.tipo = lot.tipo AND past.remfecha <= lot.remfecha - 3 AND past.bids_at_cutoff IS NOT NULL
    ) AS growth
    FROM paced lot
)
"""
