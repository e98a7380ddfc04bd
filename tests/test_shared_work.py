"""Tests that jobs fitting multiple models run shared computation only once, using small synthetic datasets."""

from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import explode, lit
from gavelcast.ml.forest import ForestSettings
from gavelcast.ml.model import BidModel
from gavelcast.operators.curves import with_cutoff_totals
from gavelcast.sources.tables import Sources

TINY_FOREST = ForestSettings(n_trees=2, max_depth=2, tasks=2)


def test_fit_counts_rows_without_joining_category_lookups(spark, plan_of):
    df = spark.range(0, 60, 1, 2).selectExpr(
        "id AS loteid", "1 AS remid", "string(id % 3) AS marca", "id AS ofertas"
    )
    with patch.object(
        type(df), "first", autospec=True, side_effect=type(df).first
    ) as mock_first:
        BidModel.fit(df, -2, TINY_FOREST)
    plans = [plan_of(call.args[0]) for call in mock_first.call_args_list]
    (count_plan,) = [plan for plan in plans if "approx_count_distinct" in plan]
    assert "Join" not in count_plan


def test_lots_fan_out_to_cutoff_days_only_in_join(
    spark, awkward_dir, as_if_large, plan_of
):
    sources = Sources(spark, awkward_dir)
    days = [-4, -3, -2]
    lots_df = sources.lots.select("remid", "patente", "loteid")
    joined_df = with_cutoff_totals(lots_df, sources.curve, days)
    expected_df = with_cutoff_totals(
        lots_df.withColumn("dia_remate", explode(lit(days))), sources.curve, days
    )
    (explode_node,) = [
        line for line in plan_of(joined_df).splitlines() if "Generate explode" in line
    ]
    assert "loteid" not in explode_node
    assert joined_df.dtypes == expected_df.dtypes and Counter(
        joined_df.collect()
    ) == Counter(expected_df.collect())


def test_score_wide_packs_columns_for_lookup_joins_and_matches_score(spark, plan_of):
    columns = (
        "id AS loteid",
        "1 AS remid",
        "string(nullif(id % 3, 0)) AS marca",
        "id AS vt15",
        "id AS ofertas",
    )
    df = spark.range(0, 60, 1, 2).selectExpr(*columns)
    model = BidModel.fit(df, -2, ForestSettings(2, 2, max_features="all", tasks=2))
    wide_df = model.score_wide(df.union(df))
    baseline_df = model.score(df.union(df))
    assert "vt15#" in plan_of(baseline_df).partition("Join")[2].rpartition("Join")[0]
    assert "vt15#" not in plan_of(wide_df).partition("Join")[2].rpartition("Join")[0]
    assert wide_df.schema == baseline_df.schema and Counter(
        wide_df.collect()
    ) == Counter(baseline_df.collect())
