"""DuckDB SQL equivalents of the demand reports."""

from gavelcast.plans.lots_sql import CURRENT_ROWS, ELIGIBLE_ROWS, level, trim_sql

BID_PACING_CURVE = f"""
SELECT {level("upper(familiadescripcion)")} AS tipo, dias_remate, count(*) AS n_lots,
       sum(bids) / sum(ofertas) AS pooled_share, median(bids / ofertas) AS median_share
FROM ({ELIGIBLE_ROWS})
JOIN (SELECT remid, patente, dias_remate, max(acum_ofertas) AS bids FROM kpi_curve GROUP BY ALL) USING (remid, patente)
WHERE ofertas > 0 AND bids IS NOT NULL AND dias_remate BETWEEN -15 AND 0
GROUP BY ALL
"""

LOW_INTEREST_WATCHLIST = f"""
SELECT loteid, remid, {level("upper(familiadescripcion)")} AS tipo, visits,
       count(*) OVER peers AS n_peers, median(visits) OVER peers AS peer_median
FROM ({CURRENT_ROWS})
JOIN (
    SELECT remid, patente, max(acum_ofertas) AS bids, max(acum_visitas_totales) AS visits
    FROM kpi_curve WHERE dias_remate <= -2 GROUP BY ALL
) USING (remid, patente)
WHERE bids IS NOT NULL AND visits IS NOT NULL
WINDOW peers AS (PARTITION BY remid, tipo)
QUALIFY bids = 0 AND visits < peer_median
"""

RELISTED_VEHICLE_HISTORY = f"""
SELECT loteid, remid, {trim_sql("upper(patente)")} AS vehicle, (row_number() OVER attempts)::INTEGER AS attempt,
       lag(loteid) OVER attempts AS previous_loteid, lag(minimo) OVER attempts AS previous_minimo,
       lag(coalesce(ofertas, 0)) OVER attempts AS previous_ofertas,
       (remfecha - lag(remfecha) OVER attempts)::INTEGER AS days_since
FROM ({CURRENT_ROWS}) JOIN auctions USING (remid)
WHERE remfecha IS NOT NULL AND vehicle NOT IN ('', 'SIN PATENTE', 'S/P')
WINDOW attempts AS (PARTITION BY vehicle ORDER BY remfecha, loteid)
"""

MODEL_DEMAND_HISTORY = f"""
WITH offered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, remid, loteid, remfecha, ofertas,
           {level("nombremarca")} AS marca, {level("nombremodelo")} AS modelo
    FROM ({ELIGIBLE_ROWS})
)
SELECT lot.remid, lot.loteid, count(past.row_id) AS n_history, avg(past.ofertas) AS mean_bids,
       avg((past.ofertas = 0)::INTEGER) AS no_bid_share
FROM offered lot
LEFT JOIN offered past
     ON past.marca = lot.marca AND past.modelo = lot.modelo
    AND past.remfecha BETWEEN lot.remfecha - 365 AND lot.remfecha - 3
GROUP BY lot.row_id, lot.remid, lot.loteid
"""

APPROX_FREQUENT_MODELS = f"""
SELECT {level("nombremarca")} AS marca, {level("nombremodelo")} AS modelo, count(DISTINCT evento_id) AS n_events
FROM lot_activity
JOIN (FROM lots QUALIFY row_number() OVER (PARTITION BY remid, patente ORDER BY fecha_carga DESC, loteid DESC) = 1)
     USING (remid, patente)
GROUP BY marca, modelo
QUALIFY n_events * 200 >= sum(n_events) OVER ()
"""

RESERVE_PRICE_RESPONSE = f"""
SELECT {level("upper(familiadescripcion)")} AS tipo,
       if(minimo >= vpca, 100, 10 * floor(minimo / vpca * 10))::INTEGER AS reserve_percent,
       count(*) AS n_lots, avg(ofertas) AS mean_bids, avg((ofertas = 0)::INTEGER) AS no_bid_share
FROM ({ELIGIBLE_ROWS}) WHERE minimo > 0 AND vpca > 0 AND isfinite(minimo) AND isfinite(vpca)
GROUP BY ALL
"""


def _refit_factors_cte(
    cte_name: str, group_key: str, fixed_factors_cte: str, join_key: str
) -> str:
    return f"""
    {cte_name} AS MATERIALIZED (
        SELECT {group_key}, count(*) AS n_rows, (1 + sum(bids)) / (1 + any_value(mean) * sum(given.factor)) AS factor
        FROM offered JOIN {fixed_factors_cte} given USING ({join_key}) GROUP BY {group_key}
    )"""


FACTOR_ITERATION_CTES = ",".join(
    _refit_factors_cte(f"auctions{n}", "remid", f"brands{n - 1}", "brand")
    + ","
    + _refit_factors_cte(f"brands{n}", "brand", f"auctions{n}", "remid")
    for n in range(1, 11)
)

AUCTION_BRAND_EFFECTS = f"""
WITH offered AS MATERIALIZED (
    SELECT remid, {level("nombremarca")} AS brand, greatest(ofertas, 0) AS bids, avg(bids) OVER () AS mean
    FROM ({ELIGIBLE_ROWS})
),
brands0 AS (SELECT DISTINCT brand, 1::DOUBLE AS factor FROM offered),
{FACTOR_ITERATION_CTES}
SELECT 'auction' AS kind, remid::VARCHAR AS member, n_rows, factor FROM auctions10
UNION ALL
SELECT 'brand', brand, n_rows, factor FROM brands10
"""
