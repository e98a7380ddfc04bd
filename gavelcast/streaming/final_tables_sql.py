"""DuckDB reference queries that compute the streaming jobs' expected final tables from the full source data."""

from gavelcast.plans.curves_sql import DAY_ARRAYS, format_total_columns
from gavelcast.plans.forecasts_sql import BEST_FORECASTS
from gavelcast.plans.lots_sql import (
    CURRENT_ROWS,
    DESCRIBED_ROWS,
    parse_number_sql,
    unless_blank,
)

EVENTS = "SELECT DISTINCT * REPLACE (lower(trim(tipo_evento, ' ')) AS tipo_evento) FROM lot_activity"

EVENT_STATUSES = f"""
SELECT evento_id, remid, patente, visitante_id, tipo_evento, ocurrido_en,
       CASE WHEN remid IS NULL OR patente IS NULL THEN 'no_lot'
            WHEN ocurrido_en IS NULL OR ocurrido_en NOT BETWEEN recibido_en - INTERVAL 720 HOUR AND recibido_en
                 THEN 'bad_time'
            WHEN coalesce(tipo_evento, '') NOT IN ('visita', 'oferta', 'descarga_cav', 'descarga_insp', 'mi')
                 THEN 'unknown_type'
            WHEN remid NOT IN (SELECT remid FROM auctions) THEN 'unknown_auction'
            ELSE 'ok' END AS status
FROM ({EVENTS})
"""

DAILY_ACTIVITY = f"""
SELECT remid, ocurrido_en::DATE AS event_date,
       count(*) FILTER (NOT late AND tipo_evento = 'visita') AS n_visits,
       count(*) FILTER (NOT late AND tipo_evento = 'oferta') AS n_bids,
       count(*) FILTER (NOT late AND tipo_evento IN ('descarga_cav', 'descarga_insp')) AS n_downloads,
       count(*) FILTER (NOT late) - n_visits - n_bids - n_downloads AS n_other,
       count(*) FILTER (late) AS n_late
FROM (SELECT *, recibido_en - ocurrido_en > INTERVAL 24 HOUR AS late FROM ({EVENTS}))
WHERE remid IS NOT NULL AND ocurrido_en IS NOT NULL
GROUP BY remid, event_date
"""

CURVE_FEATURES = f"""
SELECT remid, patente, {format_total_columns("max({0}) FILTER (dias_remate = -2) AS {0}")}, {DAY_ARRAYS}
FROM kpi_curve WHERE patente IS NOT NULL AND dias_remate BETWEEN -15 AND -2 GROUP BY remid, patente
"""

AUCTION_CONCENTRATION = f"""
SELECT remid, sum(n)::BIGINT AS n_lots, count(*) AS n_brands, sum(n * n) / (sum(n) * sum(n)) AS hhi_marca_remate
FROM (SELECT remid, count(*) AS n FROM ({CURRENT_ROWS}) GROUP BY remid, nombremarca)
GROUP BY remid
"""

FORECAST_ERROR = f"""
SELECT remid, count(*) FILTER (closed IS NOT TRUE) AS n_open, count(*) FILTER (closed) AS n_closed,
       count(miss) FILTER (closed) AS n_pairs, avg(abs(miss)) FILTER (closed) AS mae,
       avg(miss * miss) FILTER (closed) AS mse
FROM (
    SELECT remid, fecha_carga::DATE >= remfecha AS closed, forecast - coalesce(ofertas, 0) AS miss
    FROM ({CURRENT_ROWS}) LEFT JOIN auctions USING (remid) LEFT JOIN ({BEST_FORECASTS}) USING (remid, patente)
)
GROUP BY remid
"""

PUBLISHED_FORECASTS = f"""
SELECT remid, {unless_blank("patente")} AS patente, loteid, {unless_blank("tipo")} AS tipo,
       {unless_blank("marca")} AS marca, {unless_blank("modelo")} AS modelo,
       try_cast({parse_number_sql("anio")} AS BIGINT) AS anio, {unless_blank("comb")} AS comb, kilometraje,
       CASE WHEN isfinite(minimo * 100) THEN round_even(minimo * 100, 0) / 100 END AS minimo, color,
       CASE WHEN isfinite(proyeccion_bi * 100) THEN round_even(proyeccion_bi * 100, 0) / 100 END
           AS ofertas_predichas_rf,
       -2::BIGINT AS dia_remate
FROM ({DESCRIBED_ROWS}) lot JOIN bi_projections forecast USING (remid, patente)
QUALIFY row_number() OVER (
    PARTITION BY remid, {unless_blank("lot.patente")}, loteid
    ORDER BY forecast.fecha_carga DESC, proyeccion_id DESC, lot.fecha_carga DESC
) = 1
"""
