"""DuckDB SQL equivalents of the feature monitoring reports."""

from gavelcast.plans.features_sql import (
    LEVEL_ROWS,
    NUMERIC_NAMES,
    RAW_NUMERIC_EXPRS,
    TRAINING_FEATURES,
)
from gavelcast.plans.lots_sql import ELIGIBLE_AUCTIONS

# One row per training row and variable; ``value`` is null where it is missing.
UNPIVOTED_FEATURES = f"""
SELECT row_id, remid, feature, CASE WHEN isfinite(raw) THEN raw END AS value
FROM (
    SELECT row_id, remid, unnest({[*NUMERIC_NAMES, "label"]}) AS feature,
           unnest([{", ".join(RAW_NUMERIC_EXPRS)}] || curve::DOUBLE[] || [ofertas::DOUBLE]) AS raw
    FROM (SELECT *, row_number() OVER () AS row_id FROM ({TRAINING_FEATURES}))
)
"""

FEATURE_PROFILE = f"""
SELECT feature, count(row_id) - count(value) AS n_missing, count(value) AS n_present,
       count(*) FILTER (value = 0) AS n_zero, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, stddev_pop(value) AS std_value
FROM (SELECT unnest({NUMERIC_NAMES}) AS feature) LEFT JOIN ({UNPIVOTED_FEATURES}) USING (feature)
GROUP BY feature
"""

FEATURE_TARGET_CORRELATION = f"""
WITH filled AS MATERIALIZED (SELECT row_id, feature, coalesce(value, 0) AS value FROM ({UNPIVOTED_FEATURES})),
variables AS (SELECT unnest({[*NUMERIC_NAMES, "label"]}) AS feature)
SELECT *
FROM (SELECT a.feature AS variable_a, b.feature AS variable_b
      FROM variables a JOIN variables b ON a.feature < b.feature)
LEFT JOIN (
    SELECT a.feature AS variable_a, b.feature AS variable_b,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS correlation
    FROM filled a JOIN filled b ON a.row_id = b.row_id AND a.feature < b.feature
    GROUP BY ALL
) USING (variable_a, variable_b)
"""

FEATURE_DRIFT = f"""
WITH filled AS MATERIALIZED (
    SELECT if(remid < 1432, 0, remid) AS side, feature, coalesce(value, 0) AS value FROM ({UNPIVOTED_FEATURES})
    WHERE feature IN ('kilometraje', 'minimo', 'vpca', 'acum_ofertas', 'acum_visitas_totales')
),
deciles AS (
    SELECT feature, [ascending[ceil(k * len(ascending) / 10)::BIGINT] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS ascending FROM filled WHERE side = 0 GROUP BY feature)
),
shares AS (
    SELECT side, feature, bin, count(*) AS n_rows, (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + 5) AS share
    FROM (
        SELECT side, feature, len([edge FOR edge IN edges IF edge < value]) AS own_bin, unnest(range(10)) AS bin
        FROM filled JOIN deciles USING (feature)
    )
    GROUP BY ALL
)
SELECT a.side AS remid, feature, a.n_rows, sum((a.share - b.share) * ln(a.share / b.share)) AS psi
FROM shares a JOIN shares b USING (feature, bin) WHERE a.side > 0 AND b.side = 0
GROUP BY ALL
"""

UNSEEN_CATEGORIES = f"""
SELECT remid, source_column, category, count(*) AS n_rows, count(*) / any_value(n_scored) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY remid, source_column) AS n_scored FROM ({LEVEL_ROWS}) WHERE remid >= 1432)
ANTI JOIN (
    SELECT source_column, category FROM ({LEVEL_ROWS}) JOIN ({ELIGIBLE_AUCTIONS}) USING (remid) WHERE remid < 1432
) USING (source_column, category)
GROUP BY remid, source_column, category
"""
