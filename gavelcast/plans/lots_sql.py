"""DuckDB SQL equivalents of the lot reports, plus subqueries shared with other statements."""

# Character class for Unicode whitespace: ASCII whitespace controls, next line (NEL) and all separators.
WHITESPACE_PATTERN = r"[\t\n\v\f\r\x{85}\p{Z}]"


def trim_sql(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace from ``text``."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def unless_blank(text: str) -> str:
    """Return SQL that evaluates to ``text``, or null if it is empty or whitespace-only."""
    return f"CASE WHEN NOT regexp_full_match({text}, '{WHITESPACE_PATTERN}*') THEN {text} END"


def level(text: str) -> str:
    """Return SQL that normalizes ``text`` to a category level: trimmed, or ``OTRO`` if null or blank."""
    return f"coalesce(nullif({trim_sql(text)}, ''), 'OTRO')"


def parse_number_sql(text: str) -> str:
    """Return SQL that parses ``text`` as a double, yielding null if it is not numeric."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DOUBLE) END"


CATEGORY_NAMES = (
    "tipo",
    "marca",
    "modelo",
    "comb",
    "color",
    "cilindescripcion",
    "tracciondescripcion",
    "unidadnegociodescripcion",
    "transmisiondescripcion",
)

USABLE_ROWS = "SELECT * FROM lots WHERE estadobiendescripcion = 'CONFIRMADO' AND kilometraje IS NOT NULL"

CURRENT_ROWS = """
SELECT * FROM (SELECT * FROM lots QUALIFY row_number() OVER (PARTITION BY loteid ORDER BY fecha_carga DESC) = 1)
WHERE estadobiendescripcion = 'CONFIRMADO' AND kilometraje IS NOT NULL
"""

ELIGIBLE_AUCTIONS = """
SELECT remid, remfecha FROM auctions
WHERE tipremid = 3 AND remfecha BETWEEN DATE '2022-01-01' AND DATE '2026-06-30'
  AND NOT regexp_matches(upper(remnombre), 'FICTICIO|PRUEBA')
  AND remid >= 1219 AND remid NOT IN (1366, 1370, 1373)
"""

ELIGIBLE_ROWS = f"""
SELECT * REPLACE (coalesce(ofertas, 0) AS ofertas) FROM ({USABLE_ROWS}) JOIN ({ELIGIBLE_AUCTIONS}) USING (remid)
"""

COLOR_BUCKET = """
CASE WHEN regexp_matches(upper(color), '^(PLATA|PLATEADO)') THEN 'PLATEADO'
     ELSE coalesce(
         nullif(regexp_extract(upper(color), '^(BLANCO|NEGRO|GRIS|ROJO|AZUL|VERDE|AMARILLO|BEIGE|CAFE)'), ''), 'OTRO'
     )
END
"""

DESCRIBED_ROWS = f"""
SELECT remid, patente, loteid, upper(familiadescripcion) AS tipo, nombremarca AS marca, nombremodelo AS modelo,
       tipocombustibledescripcion AS comb, nombreanio AS anio, kilometraje, minimo,
       coalesce(montomultas, 0) AS montomultas, {COLOR_BUCKET} AS color, cilindescripcion, tracciondescripcion,
       unidadnegociodescripcion, transmisiondescripcion, vpca,
       CASE WHEN regexp_full_match(nombreanio, ' *[+-]?[0-9]+ *')
            THEN year(remfecha) - try_cast(nombreanio AS INTEGER) END AS antiguedad_vehiculo,
       coalesce(ofertas, 0) AS ofertas, fecha_carga
FROM ({USABLE_ROWS})
LEFT JOIN auctions USING (remid)
LEFT JOIN fuel_types USING (tipocombustibleid)
LEFT JOIN engine_sizes USING (cilinid)
LEFT JOIN traction_types USING (traccionid)
LEFT JOIN transmission_types USING (transmisionid)
"""

ELIGIBLE_LOTS = f"SELECT loteid, remid, patente, kilometraje, remfecha, ofertas FROM ({ELIGIBLE_ROWS})"

ELIGIBILITY_FUNNEL = """
SELECT CASE WHEN a.remid IS NULL THEN 'no_auction'
            WHEN remnombre IS NULL OR regexp_matches(upper(remnombre), 'FICTICIO|PRUEBA') THEN 'trial_name'
            WHEN tipremid IS DISTINCT FROM 3 THEN 'other_kind'
            WHEN remfecha IS NULL OR remfecha NOT BETWEEN DATE '2022-01-01' AND DATE '2026-06-30'
                 THEN 'date_out_of_range'
            WHEN l.remid < 1219 OR l.remid IN (1366, 1370, 1373) THEN 'excluded_id'
            WHEN kilometraje IS NULL THEN 'no_mileage'
            WHEN estadobiendescripcion IS DISTINCT FROM 'CONFIRMADO' THEN 'not_confirmed'
            ELSE 'eligible' END AS reason,
       count(*) AS n_rows, count(DISTINCT l.remid) AS n_auctions, count(*) / (SELECT count(*) FROM lots) AS share
FROM lots l LEFT JOIN auctions a ON a.remid = l.remid
GROUP BY reason
"""

LOT_ATTRIBUTES = f"SELECT * EXCLUDE (ofertas, fecha_carga) FROM ({DESCRIBED_ROWS})"

COLOR_BUCKETS = f"SELECT color, {COLOR_BUCKET} AS bucket, count(*) AS n_rows FROM lots GROUP BY color"

BLANK_TO_NULL = f"""
SELECT loteid, remid,
       {unless_blank("patente")} AS patente,
       {unless_blank("familiadescripcion")} AS familiadescripcion,
       {unless_blank("nombremarca")} AS nombremarca,
       {unless_blank("nombremodelo")} AS nombremodelo,
       {unless_blank("nombreanio")} AS nombreanio,
       {unless_blank("color")} AS color,
       {unless_blank("unidadnegociodescripcion")} AS unidadnegociodescripcion,
       {unless_blank("estadobiendescripcion")} AS estadobiendescripcion
FROM lots
"""

NORMALIZE_CATEGORIES = f"""
SELECT remid, loteid, {", ".join(f"{level(name)} AS {name}" for name in CATEGORY_NAMES)} FROM ({DESCRIBED_ROWS})
"""

KEEP_LAST_LOTS = """
SELECT remid, patente, loteid, estadobiendescripcion, minimo, ofertas, fecha_carga,
       count(*) OVER (PARTITION BY remid, patente, loteid) - 1 AS n_removed
FROM lots
QUALIFY row_number() OVER (PARTITION BY remid, patente, loteid ORDER BY fecha_carga DESC) = 1
"""
