"""Expected final contents of the feature store, expressed in DuckDB SQL as a single full build."""

from gavelcast.plans.features_sql import ALL_SCORING_FEATURES

RESUMABLE_FEATURE_BACKFILL = ALL_SCORING_FEATURES

INCREMENTAL_FEATURE_REFRESH = f"""
SELECT *, remid IN (
    SELECT remid FROM (FROM lots UNION ALL BY NAME FROM kpi_curve UNION ALL BY NAME FROM bi_projections)
    WHERE fecha_carga >= TIMESTAMP '2025-12-12'
) AS rebuilt
FROM ({ALL_SCORING_FEATURES})
"""
