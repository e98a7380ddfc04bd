"""DuckDB SQL equivalents of the market reports, using per-auction windows and a self-join of lots."""

from gavelcast.plans.lots_sql import USABLE_ROWS

SIMILAR_LOT_COUNTS = f"""
SELECT remid, loteid, nombremarca AS marca, nombremodelo AS modelo,
       count(*) OVER (PARTITION BY remid, nombremarca, nombremodelo) AS cant_similares_en_remate,
       count(*) OVER (PARTITION BY remid) AS cant_lotes_en_remate
FROM ({USABLE_ROWS})
"""

BRAND_SHARES = f"""
SELECT *, n_lots / sum(n_lots) OVER (PARTITION BY remid) AS share_marca
FROM (SELECT remid, nombremarca AS marca, count(*) AS n_lots FROM ({USABLE_ROWS}) GROUP BY ALL)
"""

BRAND_HHI = f"""
SELECT remid, sum(n_lots)::BIGINT AS n_lots, count(*) AS n_brands,
       sum(n_lots * n_lots) / (sum(n_lots) * sum(n_lots)) AS hhi_marca_remate
FROM ({BRAND_SHARES}) GROUP BY remid
"""

PRICE_BAND_CONCENTRATION = f"""
WITH priced AS (
    SELECT remid, patente, upper(familiadescripcion) AS family, vpca FROM ({USABLE_ROWS})
    WHERE isfinite(vpca) AND vpca >= 0
)
SELECT remid, lot.patente, count(*) AS concentracion_tipo_vpca
FROM priced lot JOIN priced rival USING (remid, family)
WHERE rival.vpca >= 0.9::DOUBLE * lot.vpca AND rival.vpca <= 1.1::DOUBLE * lot.vpca
GROUP BY ALL
"""
