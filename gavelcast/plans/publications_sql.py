"""DuckDB SQL equivalents of the reports on published predictions."""

from gavelcast.plans.lots_sql import CURRENT_ROWS

PUBLISHED_ACCURACY = f"""
WITH in_force AS (
    SELECT remid, loteid, dia_remate, if(isfinite(ofertas_predichas_rf), ofertas_predichas_rf, NULL) AS predicted
    FROM published_predictions LEFT JOIN auctions USING (remid) WHERE remfecha IS NULL OR fecha_carga::DATE < remfecha
    QUALIFY row_number() OVER (
        PARTITION BY remid, patente, loteid, dia_remate ORDER BY fecha_carga DESC, prediccion_id DESC
    ) = 1
), sold AS (
    SELECT remid, loteid, coalesce(ofertas, 0) AS bids
    FROM ({CURRENT_ROWS}) JOIN auctions USING (remid) WHERE fecha_carga::DATE >= remfecha
)
SELECT remid, dia_remate, count(*) AS n_published, count(miss) AS n_judged, avg(miss) AS bias, avg(miss * miss) AS mse,
       avg(abs(miss)) AS mae, 1 - mse / nullif(var_pop(bids) FILTER (miss IS NOT NULL), 0) AS r2
FROM (SELECT remid, dia_remate, bids, predicted - bids AS miss FROM in_force LEFT JOIN sold USING (remid, loteid))
GROUP BY remid, dia_remate
"""

PUBLICATION_AUDIT = f"""
WITH runs AS (
    SELECT remid, dia_remate FROM published_predictions
    UNION SELECT remid, day FROM (SELECT *, unnest([-2, -3, -4]) AS day FROM auctions)
    WHERE tipremid = 3 AND remfecha + day <= DATE '2026-06-30'
), expected AS (SELECT remid, loteid, true AS is_expected FROM ({CURRENT_ROWS})
), first_predictions AS (
    SELECT remid, dia_remate, loteid, min(fecha_carga)::DATE AS first_day
    FROM published_predictions WHERE isfinite(ofertas_predichas_rf) GROUP BY ALL
), coverage AS (
    SELECT remid, dia_remate, count(loteid) AS n_expected, count(first_day) AS n_predicted,
           count(*) FILTER (first_day >= remfecha) AS n_late
    FROM runs LEFT JOIN expected USING (remid) LEFT JOIN auctions USING (remid)
    LEFT JOIN first_predictions USING (remid, dia_remate, loteid) GROUP BY ALL
), volume AS (
    SELECT remid, dia_remate, count(*) AS n, count(DISTINCT loteid) FILTER (is_expected IS NULL) AS strangers,
           count(DISTINCT (patente, loteid)) AS n_keys
    FROM published_predictions LEFT JOIN expected USING (remid, loteid) GROUP BY ALL
)
SELECT remid, dia_remate, n_predicted - n_late AS n_on_time, n_late, n_expected - n_predicted AS n_missing,
       coalesce(n, 0) AS n_rows, coalesce(strangers, 0) AS n_unexpected, coalesce(n - n_keys, 0) AS n_repeats
FROM coverage LEFT JOIN volume USING (remid, dia_remate)
"""
