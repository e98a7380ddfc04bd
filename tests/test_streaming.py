"""Check that streaming jobs match their batch results despite out-of-order input and mid-batch restarts."""

from collections import Counter
from datetime import datetime
from unittest.mock import patch

import pytest

from gavelcast.ml.forest import ForestSettings
from gavelcast.ml.model import BidModel
from gavelcast.operators.curves import partial_pivot_by_day
from gavelcast.plans.curves_sql import KPI_CURVE_FROM_ACTIVITY, format_total_columns
from gavelcast.plans.features import build_scoring_rows
from gavelcast.plans.lots_sql import CURRENT_ROWS
from gavelcast.sources.tables import Sources
from gavelcast.sources.versioned import Layout
from gavelcast.sources.workspace import materialize
from gavelcast.streaming import final_tables_sql
from gavelcast.streaming.activity import ActivityIngest, DailyActivity, LiveCurve
from gavelcast.streaming.auctions import AuctionConcentration, ForecastError
from gavelcast.streaming.scoring import (
    CurveFeatures,
    LotScores,
    PredictionFeed,
    static_features,
)
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.tables import (
    auction,
    curve_row,
    event,
    lot,
    read_tables,
    write_table,
    write_tables,
)


@pytest.fixture
def feed(awkward_dir, tmp_path, stop_at_commit, monkeypatch):
    """Feed the shuffled tables in two batches, interrupting the second at a given commit and then retrying it."""
    monkeypatch.setattr("gavelcast.sources.versioned.MAX_PIECES", 2)

    def run(job, fail_at_commit: int):
        tables = read_tables(awkward_dir)
        landing_dir = tmp_path / "landing"
        for batch_id in (0, 1):
            for name in job.FOLLOWS:
                write_table(
                    landing_dir / name / f"{batch_id}.parquet",
                    name,
                    tables[name][batch_id::2],
                )
            if batch_id:
                with stop_at_commit(fail_at_commit):
                    job.catch_up(str(landing_dir))
            job.catch_up(str(landing_dir))
        return job.result()

    return run


@pytest.mark.parametrize(
    ("job_type", "last_commit", "sql"),
    [
        (ActivityIngest, 2, final_tables_sql.EVENT_STATUSES),
        (LiveCurve, 2, KPI_CURVE_FROM_ACTIVITY),
        (DailyActivity, 2, final_tables_sql.DAILY_ACTIVITY),
        (CurveFeatures, 1, final_tables_sql.CURVE_FEATURES),
        (AuctionConcentration, 2, final_tables_sql.AUCTION_CONCENTRATION),
        (ForecastError, 3, final_tables_sql.FORECAST_ERROR),
        (PredictionFeed, 1, final_tables_sql.PUBLISHED_FORECASTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_matches_batch_result(
    spark, awkward_dir, tmp_path, feed, job_type, last_commit, sql
):
    sources = Sources(spark, awkward_dir)
    job = job_type(
        sources, str(tmp_path / "output"), layout=Layout(buckets=3, log_days=14)
    )
    assert_matches_sql(feed(job, last_commit), sql, awkward_dir)

    first_batch = [
        spark.read.parquet(str(tmp_path / "landing" / name / "0.parquet"))
        for name in job.FOLLOWS
    ]
    job.apply(job.prepare(*first_batch))
    assert_matches_sql(job.result(), sql, awkward_dir)


@pytest.mark.parametrize(
    ("job_type", "table", "row"),
    [
        (LiveCurve, "curve", lambda n: event(n, f"P{n}", "visita", evento_id=n)),
        (CurveFeatures, "features", lambda n: curve_row(f"P{n}", -2, n)),
        (AuctionConcentration, "lots", lot),
    ],
    ids=["curve", "features", "lots"],
)
def test_one_new_row_in_large_auction_rewrites_one_bucket(
    spark, tmp_path, job_type, table, row
):
    job = job_type(
        Sources(spark, write_tables(tmp_path / "data", auctions=[auction(1300)])),
        str(tmp_path / "output"),
    )
    (source,) = job.FOLLOWS
    for row_ids in (range(200), [200]):
        write_table(
            tmp_path / source / f"{len(row_ids)}.parquet",
            source,
            list(map(row, row_ids)),
        )
        job.catch_up(str(tmp_path))
    target_table = getattr(job, table)
    assert (
        len(target_table.snapshot().folders),
        len(target_table.changed_since(1)),
    ) == (job.layout.buckets, 1)


def test_ingest_keeps_valid_events_and_quarantines_invalid_ones(
    spark, awkward_dir, tmp_path
):
    sources = Sources(spark, awkward_dir)
    job = ActivityIngest(sources, str(tmp_path), Layout(log_days=365))
    job.apply(job.prepare(sources.activity))
    assert {row.status for row in job.events.read().collect()} == {"ok"}
    quarantined_statuses = {row.status for row in job.quarantine.read().collect()}
    assert quarantined_statuses == {
        "no_lot",
        "bad_time",
        "unknown_type",
        "unknown_auction",
    }


def test_auction_is_removed_when_last_lot_is_moved_or_withdrawn(
    spark, empty_dir, tmp_path
):
    job = AuctionConcentration(Sources(spark, empty_dir), str(tmp_path / "output"))
    updated_at = datetime(2025, 1, 1)
    batches = [
        [lot(1, remid=1), lot(2, remid=2)],
        [
            lot(1, remid=3, fecha_carga=updated_at),
            lot(2, remid=2, fecha_carga=updated_at, estadobiendescripcion="RETIRADO"),
        ],
        [lot(1, remid=1), lot(2, remid=2)],
    ]
    auction_counts = []
    for batch_id, lots in enumerate(batches):
        write_table(tmp_path / "lots" / f"{batch_id}.parquet", "lots", lots)
        job.catch_up(str(tmp_path))
        auction_counts.append(Counter(row.remid for row in job.result().collect()))
    assert auction_counts == [{1: 1, 2: 1}, {3: 1}, {3: 1}]


def test_streaming_scores_match_batch_scores(spark, awkward_dir, tmp_path, feed):
    merged_sql = f"""SELECT remid, patente, dias_remate, {format_total_columns("max({0}) AS {0}")},
                            max(fecha_carga) AS fecha_carga
                     FROM kpi_curve GROUP BY ALL"""
    tables = read_tables(awkward_dir) | {
        "kpi_curve": run_sql(merged_sql, awkward_dir).to_pylist()
    }
    merged_sources = Sources(spark, write_tables(tmp_path / "merged", **tables))
    features = materialize(build_scoring_rows(merged_sources, [-2]), "features")
    model = BidModel.fit(features, -2, ForestSettings(n_trees=5, min_leaf=1))
    model.save(str(tmp_path / "model"))

    scored_keys_sql = f"""SELECT loteid, fecha_carga FROM ({CURRENT_ROWS})
                     SEMI JOIN (FROM kpi_curve WHERE dias_remate = -2) USING (remid, patente)"""
    keys_df = spark.createDataFrame(
        run_sql(scored_keys_sql, awkward_dir),
        "loteid bigint, fecha_carga timestamp_ntz",
    )
    actual = feed(
        LotScores(
            Sources(spark, awkward_dir),
            str(tmp_path / "output"),
            str(tmp_path / "model"),
        ),
        2,
    )
    assert actual.count() == keys_df.count() > 50
    assert_same_rows(
        actual,
        model.score(features.join(keys_df, keys_df.columns))
        .select(*actual.columns)
        .distinct(),
    )


def test_partial_pivot_returns_one_row_per_vehicle_with_exact_maxima(spark, tmp_path):
    large = 2**62 + 1
    rows = [
        ("A", -15, -7),
        ("B", -3, 4),
        ("A", -2, large),
        ("C", -2, None),
        ("A", -15, None),
        ("A", -2, large - 1),
    ]
    curve_df = Sources(
        spark, write_tables(tmp_path, kpi_curve=[curve_row(*row) for row in rows])
    ).curve
    pivoted_df = partial_pivot_by_day(curve_df, -2).select(
        "patente", "vt15", "vt3", "acum_ofertas", "reached"
    )
    assert sorted(pivoted_df.collect()) == [
        ("A", -7, None, large, True),
        ("B", None, 4, None, False),
        ("C", None, None, None, True),
    ]


def test_rescores_only_vehicles_in_batch_without_caching(spark, tmp_path):
    lots = [lot(n, ofertas=n) for n in range(4)]
    sources = Sources(
        spark, write_tables(tmp_path / "data", auctions=[auction(1300)], lots=lots)
    )
    BidModel.fit(sources.lots, -2, ForestSettings(n_trees=2, max_depth=1)).save(
        str(tmp_path / "model")
    )
    job = LotScores(
        sources, str(tmp_path / "output"), str(tmp_path / "model"), Layout(buckets=1)
    )
    batches = [
        [("P0", -2, 1), ("P1", -2, 1), ("P2", -5, 1)],
        [("P1", -9, 1), ("P3", -5, 1)],
        [("P2", -2, 1)],
    ]
    with (
        patch.object(
            BidModel, "score", autospec=True, side_effect=BidModel.score
        ) as spy,
        patch.object(
            type(sources.lots), "persist", side_effect=AssertionError("cached")
        ),
    ):
        for batch_id, rows in enumerate(batches):
            write_table(
                tmp_path / "kpi_curve" / f"{batch_id}.parquet",
                "kpi_curve",
                [curve_row(*row) for row in rows],
            )
            job.catch_up(str(tmp_path))
    scored_ids = [
        sorted(row.loteid for row in call.args[1].select("loteid").collect())
        for call in spy.call_args_list
    ]
    assert scored_ids == [[0, 1], [1], [2]]
    assert sorted(row.loteid for row in job.result().collect()) == [0, 1, 2]


def test_precomputed_lot_features_are_reused(spark, tmp_path):
    lots = [lot(n, ofertas=n) for n in range(4)]
    sources = Sources(
        spark, write_tables(tmp_path / "data", auctions=[auction(1300)], lots=lots)
    )
    precomputed_features = static_features(sources)
    BidModel.fit(sources.lots, -2, ForestSettings(n_trees=2, max_depth=1)).save(
        str(tmp_path / "model")
    )
    with patch(
        "gavelcast.streaming.scoring.static_features",
        side_effect=AssertionError("built again"),
    ):
        job = LotScores(
            sources,
            str(tmp_path / "output"),
            str(tmp_path / "model"),
            lots=precomputed_features,
        )
    write_table(
        tmp_path / "kpi_curve" / "0.parquet",
        "kpi_curve",
        [curve_row("P1", -2, 7), curve_row("P2", -5, 1)],
    )
    job.catch_up(str(tmp_path))
    assert job.result().select("loteid", "acum_ofertas").collect() == [(1, 7)]
