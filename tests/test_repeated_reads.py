"""Tests that jobs avoid redundant reads and still handle edge cases correctly. All data is synthetic."""

from collections import Counter
from datetime import datetime
from unittest.mock import patch

import pytest

from gavelcast.operators import activity
from gavelcast.plans import curves
from gavelcast.plans.curves_sql import KPI_CURVE_UPSERT
from gavelcast.sources.tables import Sources
from gavelcast.sources.versioned import Layout, VersionedTable
from gavelcast.streaming.activity import LiveCurve
from tests.compare import assert_matches_sql
from tests.tables import auction, curve_row, event, write_table, write_tables


def curve_row_loaded_in(
    year: int, remid: int | None, patente: str | None, total: int | None = 1
) -> dict:
    return curve_row(patente, -2, total, remid=remid, fecha_carga=datetime(year, 1, 1))


def count_scanned_rows(df) -> int:
    """Execute a filtered scan and return the number of rows read from its files."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_partitions_are_measured_together_for_all_yearly_loads(spark, tmp_path):
    rows = [
        curve_row_loaded_in(year, 1300, plate)
        for year in (2022, 2023, 2024)
        for plate in ("A", None)
    ]
    original_measure = VersionedTable.measure_partitions
    with patch.object(
        VersionedTable,
        "measure_partitions",
        autospec=True,
        side_effect=original_measure,
    ) as mock_measure:
        assert (
            curves.kpi_curve_upsert(
                spark, write_tables(tmp_path, kpi_curve=rows)
            ).count()
            == 1
        )
    assert mock_measure.call_count <= 2


def test_yearly_load_skips_files_of_other_auctions(spark, tmp_path):
    for year, remid in ((2022, 1250), (2023, 1300), (2024, 1350)):
        rows = [curve_row_loaded_in(year, remid, plate) for plate in ("A", None)]
        write_table(
            tmp_path / "kpi_curve.parquet" / f"{year}.parquet", "kpi_curve", rows
        )
    with patch.object(curves, "merge_curve_load") as mock_merge:
        curves.kpi_curve_upsert(spark, str(tmp_path))
    assert [count_scanned_rows(call.args[0]) for call in mock_merge.call_args_list] == [
        2,
        2,
        2,
    ]


def test_upsert_handles_late_duplicate_and_null_key_rows_after_restart(
    spark, tmp_path, stop_at_commit
):
    valid_rows = [
        curve_row_loaded_in(2021, 5, "A", 9),
        curve_row_loaded_in(2021, 7, ""),
        curve_row_loaded_in(2024, 5, "A", None),
    ]
    invalid_rows = [
        curve_row_loaded_in(2021, 99, None),
        curve_row_loaded_in(2021, None, None),
        curve_row_loaded_in(2022, None, None),
    ]
    data_dir = write_tables(
        tmp_path / "data", kpi_curve=(valid_rows + invalid_rows) * 2
    )
    output = str(tmp_path / "output")
    with stop_at_commit(3):
        curves.kpi_curve_upsert(spark, data_dir, output)
    assert_matches_sql(
        curves.kpi_curve_upsert(spark, data_dir, output), KPI_CURVE_UPSERT, data_dir
    )
    quarantined_df = (
        VersionedTable(spark, f"{output}/quarantine")
        .read()
        .selectExpr("year(fecha_carga)", "remid")
    )
    assert Counter(quarantined_df.collect()) == Counter(
        [(2021, 99), (2021, None), (2022, None)]
    )


def test_upsert_raises_for_plate_with_null_auction_id(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        kpi_curve=[
            curve_row_loaded_in(2021, 5, "A"),
            curve_row_loaded_in(2022, None, "A"),
        ],
    )
    with pytest.raises(ValueError):
        curves.kpi_curve_upsert(spark, data_dir)


@pytest.fixture
def live_curve(spark, tmp_path) -> LiveCurve:
    sources = Sources(spark, write_tables(tmp_path / "data", auctions=[auction(1300)]))
    return LiveCurve(
        sources, str(tmp_path / "output"), Layout(buckets=1, keep_versions=1)
    )


def test_totals_and_first_visits_reuse_cached_events(spark, live_curve, tmp_path):
    plan_leaves = []
    original_cumulative_curve = activity.cumulative_curve
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())

    def capture_plan_leaves(events_df):
        plan_leaves.append(
            original_cumulative_curve(events_df)
            ._jdf.queryExecution()
            .optimizedPlan()
            .collectLeaves()
        )
        return original_cumulative_curve(events_df)

    with patch.object(activity, "cumulative_curve", capture_plan_leaves):
        for n in range(2):
            rows = [event(n, "A", "visita", evento_id=n)]
            write_table(
                tmp_path / "lot_activity" / f"{n}.parquet", "lot_activity", rows
            )
            live_curve.catch_up(str(tmp_path))
    assert {
        leaves.apply(n).nodeName()
        for leaves in plan_leaves
        for n in range(leaves.size())
    } == {"InMemoryRelation"}
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


def test_log_compaction_preserves_counts_with_late_duplicate_and_null_key_events(
    live_curve, tmp_path, monkeypatch
):
    monkeypatch.setattr("gavelcast.sources.versioned.MAX_PIECES", 1)
    visit = event(7, "A", "visita", -1, evento_id=1)
    late_visit = event(7, "A", "visita", -3, evento_id=4)
    batches = [
        [
            event(7, None, "visita", evento_id=0),
            event(7, "A", "visita", evento_id=9, remid=None),
        ],
        [
            visit,
            visit,
            event(None, "A", "visita", -2, evento_id=2),
            event(7, "B", "visita", -2, evento_id=3),
        ],
        [visit, late_visit, event(8, "C", "visita", evento_id=3)],
        [],
    ]
    for n, rows in enumerate(batches):
        write_table(tmp_path / "lot_activity" / f"{n}.parquet", "lot_activity", rows)
        live_curve.catch_up(str(tmp_path))
    curve_df = live_curve.result().select(
        "patente", "dias_remate", "acum_visitas_totales", "acum_visitas_unicas"
    )
    assert sorted(curve_df.where("dias_remate BETWEEN -3 AND -1").collect()) == [
        ("A", -3, 1, 1),
        ("A", -2, 2, 1),
        ("A", -1, 3, 1),
        ("B", -3, 0, 0),
        ("B", -2, 1, 1),
        ("B", -1, 1, 1),
    ]


def test_logged_events_for_hot_vehicle_key_are_split_across_tasks(
    spark, live_curve, as_if_large
):
    plate_expr = "if(id % 3 = 0, 'HOT', string(id % 500)) AS patente"
    columns = (
        "id AS evento_id",
        "1300L AS remid",
        plate_expr,
        "id AS visitante_id",
        "'visita' AS tipo_evento",
    )
    visits_df = spark.range(0, 30_000, 1, 8).selectExpr(*columns, "-1 AS dias_remate")
    live_curve.events.append(visits_df)
    rows_per_task = Counter()
    original_cumulative_curve = activity.cumulative_curve

    def capture_partition_sizes(events_df):
        rows_per_task.update(events_df.selectExpr("spark_partition_id()").collect())
        return original_cumulative_curve(events_df)

    with patch.object(activity, "cumulative_curve", capture_partition_sizes):
        live_curve.apply(visits_df.where("evento_id < 1500"))
    assert rows_per_task.total() == 30_000 and max(rows_per_task.values()) < 5000
