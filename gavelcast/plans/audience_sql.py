"""DuckDB SQL reference queries for the audience reports."""

IDENTIFIED_EVENTS = """
SELECT remid, patente, visitante_id, coalesce(lower(trim(tipo_evento, ' ')), '') AS kind
FROM lot_activity WHERE remid IS NOT NULL AND patente IS NOT NULL AND visitante_id IS NOT NULL
"""

SUSPECTED_CRAWLERS = f"""
WITH visits AS (FROM ({IDENTIFIED_EVENTS}) WHERE kind = 'visita')
SELECT remid, visitante_id, count(DISTINCT patente) AS n_vehicles, count(DISTINCT patente) / catalogue AS coverage
FROM visits
JOIN (SELECT remid, count(DISTINCT patente) AS catalogue FROM visits GROUP BY remid) USING (remid)
ANTI JOIN (FROM ({IDENTIFIED_EVENTS}) WHERE kind = 'oferta') USING (remid, visitante_id)
GROUP BY remid, visitante_id, catalogue
HAVING n_vehicles >= 10 AND n_vehicles * 10 >= catalogue
"""

VISITOR_CONVERSION = f"""
SELECT remid, count(*) AS n_leads, count(*) FILTER (informed) AS n_informed, count(*) FILTER (bid) AS n_bidding,
       avg(bid::INTEGER) FILTER (informed) AS informed_bid_rate,
       avg(bid::INTEGER) FILTER (NOT informed) AS other_bid_rate
FROM (
    SELECT remid, bool_or(kind IN ('descarga_cav', 'descarga_insp')) AS informed, bool_or(kind = 'oferta') AS bid
    FROM ({IDENTIFIED_EVENTS}) GROUP BY remid, patente, visitante_id
)
GROUP BY remid
"""
