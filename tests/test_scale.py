"""Tests that skew-handling operators return exact results and that their query plans split hot keys."""

import random
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    count,
    desc,
    floor,
    lag,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from gavelcast.ml.encoding import FeatureEncoder
from gavelcast.operators.curves import pivot_history
from gavelcast.operators.history import with_previous_attempt
from gavelcast.operators.joins import join_null_safe, skew_safe_left_join
from gavelcast.operators.market import competitors_by_price
from gavelcast.operators.ranking import (
    median,
    number_rows,
    running_totals,
    sort_into_blocks,
    top_per_group,
)
from gavelcast.plans.features import (
    build_scoring_rows,
    build_training_rows,
    multi_cutoff_features,
    training_matrix,
)
from gavelcast.plans.features_sql import TRAINING_MATRIX
from gavelcast.plans.market import brand_hhi
from gavelcast.session import create_local_df
from gavelcast.settings import CUTOFF_DAYS
from gavelcast.sources import workspace
from gavelcast.sources.tables import Sources
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture
def all_plans(spark, plan_of, monkeypatch):
    """Yield a helper that captures the query plans of a function's result and every intermediate table it writes."""

    def capture_plans(build, mode: str) -> str:
        written_dfs = []
        original_parquet = DataFrameWriter.parquet
        monkeypatch.setattr(
            DataFrameWriter,
            "parquet",
            lambda writer, path: written_dfs.append(writer._df)
            or original_parquet(writer, path),
        )
        result_df = build()
        return "".join(plan_of(df, mode) for df in (*written_dfs, result_df))

    # By default, Spark truncates printed plans to 25 columns per operator.
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    yield capture_plans
    spark.conf.unset("spark.sql.debug.maxToStringFields")


def skewed(spark):
    """Return a skewed DataFrame of 30,000 rows, a third of which have key 0."""
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )


def test_join_to_aggregate_splits_hot_key_across_tasks(spark, as_if_large, plan_of):
    df = skewed(spark)
    baseline_df = df.join(df.groupBy("key").count(), "key")
    joined_df = join_null_safe(df, df.groupBy("key").count(), ["key"])
    assert Counter(joined_df.collect()) == Counter(baseline_df.collect())
    assert "skew=true" not in plan_of(baseline_df)
    assert "skew=true" in plan_of(joined_df)
    rows_per_task = Counter(
        joined_df.select(spark_partition_id(), "count", "payload").toPandas().iloc[:, 0]
    )
    assert max(rows_per_task.values()) < 5000


def test_left_join_splits_hot_key_on_right_side(spark, as_if_large, plan_of):
    left_df = create_local_df(
        spark,
        [(0, "hot"), (1, "once"), (3, "unmatched"), (None, "null")],
        "key bigint, name string",
    )
    right_df = skewed(spark).union(
        create_local_df(spark, [(None, "never")], "key bigint, payload string")
    )
    joined_df = skew_safe_left_join(left_df, right_df, ["key"])
    assert Counter(joined_df.collect()) == Counter(
        left_df.join(right_df, "key", "left").collect()
    )
    assert "skew=true" in plan_of(joined_df)


def test_running_totals_and_medians_match_brute_force(spark, as_if_large):
    rng = random.Random(1)
    extremes = [0.0, 5e-324, -1e300, 1e300, 100.0, 100.00000000000001]
    rows = [
        (
            rng.choice(["a", "b", None]),
            rng.choice([*extremes, round(rng.gauss(0, 9), 1)]),
        )
        for _ in range(901)
    ]
    counts_df = (
        create_local_df(spark, rows, "g string, x double").groupBy("g", "x").count()
    )
    totals_df = running_totals(counts_df, ["g"], "x", "count")

    groups = {group: [x for g, x in rows if g == group] for group in ("a", "b", None)}
    expected = {
        (g, x, sum(other <= x for other in groups[g]), len(groups[g])) for g, x in rows
    }
    assert Counter(totals_df.select("g", "x", "running", "total").collect()) == Counter(
        expected
    )
    medians = dict(totals_df.groupBy("g").agg(median("x")).collect())
    assert medians == {
        group: statistics.median(values) for group, values in groups.items()
    }


def test_price_band_counts_for_large_group_avoid_pairwise_join(spark):
    row_count = 200_000
    lots_df = spark.range(row_count).selectExpr(
        "1 AS remid", "'AUTO' AS tipo", "double(id) AS vpca"
    )
    expected = (
        least(floor(col("vpca") * 1.1), lit(row_count - 1))
        - ceil(col("vpca") * 0.9)
        + 1
    )
    assert (
        competitors_by_price(lots_df).where(col("competitors") == expected).count()
        == row_count
    )


def test_top_per_group_matches_plain_window(spark, monkeypatch, plan_of):
    monkeypatch.setattr("gavelcast.operators.ranking.TOP_SALTS", 7)
    df = spark.range(3000).selectExpr(
        "id", "if(id < 3, 9, id % 2) AS g", "id % 50 AS score"
    )
    order_by = [desc("score"), asc("id")]
    window = Window.partitionBy("g")
    rank = row_number().over(window.orderBy(*order_by))
    ranked_df = df.withColumns({"place": rank, "n_ranked": count("*").over(window)})
    assert_same_rows(
        top_per_group(df, "g", order_by, "id", 10), ranked_df.where("place <= 10")
    )
    assert "WindowGroupLimit" in plan_of(top_per_group(df, "g", order_by, "id", 10))


def test_rows_are_numbered_across_blocks_in_code_point_order(spark, as_if_large):
    words = [
        f"{prefix}{n}"
        for prefix in ("a", "Z", "ñ", "\N{FULLWIDTH TILDE}", "\N{AUTOMOBILE}")
        for n in range(40)
    ]
    df = create_local_df(spark, [(word,) for word in words], "word string")
    assert sort_into_blocks(df, ["word"]).select("block").distinct().count() > 1
    assert dict(number_rows(df, ["word"], "n").collect()) == {
        word: n for n, word in enumerate(sorted(words))
    }


def test_previous_attempt_matches_plain_window_when_vehicle_spans_blocks(
    spark, as_if_large
):
    lots_df = spark.range(4000).selectExpr(
        "if(id % 2 = 0, 250, id % 500) AS vehicle", "id", "nullif(id % 3, 0) AS bids"
    )
    window = Window.partitionBy("vehicle").orderBy("id")
    expected_df = lots_df.withColumns(
        {
            "attempt": row_number().over(window),
            "previous": lag(struct("id", "bids")).over(window),
        }
    )
    assert Counter(
        with_previous_attempt(lots_df, "vehicle", ["id"], ["bids"]).collect()
    ) == Counter(expected_df.collect())


def test_training_matrix_matches_sql_without_broadcast_joins(
    spark, as_if_large, awkward_dir
):
    assert_matches_sql(
        training_matrix(spark, awkward_dir), TRAINING_MATRIX, awkward_dir
    )


def test_lookup_is_broadcast_only_below_size_threshold(
    spark, as_if_large, monkeypatch, plan_of
):
    df = spark.range(100)
    assert "Broadcast" not in plan_of(
        df.join(workspace.materialize_lookup(df, "summary"), "id")
    )
    monkeypatch.undo()
    assert "Broadcast" in plan_of(
        df.join(workspace.materialize_lookup(df, "summary"), "id")
    )


def test_pivot_uses_one_filtered_scan_and_one_shuffle(spark, sample_dir, plan_of):
    pivot_df = pivot_history(Sources(spark, sample_dir).curve, -2)
    assert (
        plan_of(pivot_df).count("FileScan"),
        plan_of(pivot_df).count("Exchange"),
    ) == (1, 1)
    assert (
        "GreaterThanOrEqual(dias_remate,-15), LessThanOrEqual(dias_remate,-3)"
        in plan_of(pivot_df, "formatted")
    )


def test_feature_build_scans_each_source_at_most_twice_and_filters_to_eligible_auctions(
    spark, sample_dir, all_plans
):
    plan = all_plans(
        lambda: build_training_rows(Sources(spark, sample_dir), [-2]), "formatted"
    )
    scan_counts = Counter(
        re.findall(r"(lots|kpi_curve|bi_projections)\.parquet\]", plan)
    )
    assert scan_counts == {"lots": 1, "kpi_curve": 2, "bi_projections": 1}
    assert (
        len(
            re.findall(
                r"LeftSemi.*\n(?:.*(?:Project|Filter) .*\n)*.*Scan parquet", plan
            )
        )
        == 3
    )


def test_multi_cutoff_wide_rows_are_written_without_shuffle_or_sort(
    spark, awkward_dir, all_plans
):
    plan = all_plans(lambda: multi_cutoff_features(spark, awkward_dir), "simple")
    assert "vt15" in plan and "REBALANCE" not in plan
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > len(
        CUTOFF_DAYS
    )


def test_encoder_shuffles_only_for_high_cardinality_categories(
    spark, as_if_large, monkeypatch, plan_of
):
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", 10_000)
    df = spark.range(1000).selectExpr(
        "string(id) AS modelo", "string(id % 9) AS marca", "string(id % 5) AS color"
    )
    plan = plan_of(FeatureEncoder.fit(df, ["vpca"]).matrix(df))
    assert (plan.count("SortMergeJoin"), plan.count("BroadcastExchange")) == (1, 8)


def test_join_keys_of_different_integer_types_match(spark):
    facts_df = create_local_df(spark, [(1432, "found")], "remid bigint, fact string")
    assert join_null_safe(
        create_local_df(spark, [(1432,)], "remid int"), facts_df, ["remid"]
    ).collect() == [(1432, "found")]


def test_scoring_one_auction_pushes_down_filter_and_avoids_python_udfs(
    spark, sample_dir, all_plans
):
    plan = all_plans(
        lambda: build_scoring_rows(
            Sources(spark, sample_dir).of_auctions([1432]), [-2]
        ),
        "formatted",
    )
    pushed_filters = re.findall(
        r"(?:lots|kpi_curve|bi_projections)\.parquet\]\n(.*)", plan
    )
    assert len(pushed_filters) >= 3 and all(
        "EqualTo(remid,1432)" in filters for filters in pushed_filters
    )
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_report_prunes_unused_columns(spark, sample_dir, plan_of):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(brand_hhi(spark, sample_dir), "formatted")
    )
    assert re.findall(r"(\w+):", schema) == [
        "remid",
        "nombremarca",
        "kilometraje",
        "estadobiendescripcion",
    ]


def test_future_days_are_masked_per_cutoff_without_copying_series(
    spark, awkward_dir, plan_of
):
    df = build_training_rows(Sources(spark, awkward_dir), CUTOFF_DAYS)
    assert "transform(" not in plan_of(df, "formatted")
    non_null_flags = (
        df.groupBy("dia_remate")
        .agg(*[count(name) > 0 for name in ("vt5", "vt4", "vt3")])
        .collect()
    )
    assert sorted(non_null_flags) == [
        (-4, True, False, False),
        (-3, True, True, False),
        (-2, True, True, True),
    ]


def test_lots_are_shuffled_by_vehicle_once_for_all_cutoff_days(
    spark, awkward_dir, as_if_large, plan_of
):
    plan = plan_of(
        build_training_rows(Sources(spark, awkward_dir), CUTOFF_DAYS), "formatted"
    )
    shuffles = re.findall(r"\) Exchange\nInput (.*)\nArguments: (.*)", plan)
    (vehicle_shuffle_columns,) = [
        columns
        for columns, keys in shuffles
        if "loteid" in columns and "patente" in keys
    ]
    assert "dia_remate" not in vehicle_shuffle_columns
    assert not [
        columns
        for columns, _ in shuffles
        if "loteid" in columns and "dia_remate" in columns
    ]


def test_hot_key_is_split_in_both_joins_with_shared_route(spark, as_if_large, plan_of):
    df = skewed(spark)
    counts_df = df.groupBy("key").count()
    min_df = df.groupBy("key").agg(F.min("payload").alias("least"))
    joined_df = join_null_safe(
        skew_safe_left_join(df, counts_df, ["key"], route="shared"),
        min_df,
        ["key"],
        route="shared",
    )
    assert Counter(joined_df.collect()) == Counter(
        df.join(counts_df, "key").join(min_df, "key").collect()
    )
    assert plan_of(joined_df).count("skew=true") == 2
