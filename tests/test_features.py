"""Tests for feature tables on a worked example and for incrementally maintained tables."""

import logging
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from gavelcast.plans.curves import kpi_curve_pivot, merge_curve_load
from gavelcast.plans.curves_sql import KPI_CURVE_UPSERT
from gavelcast.plans.feature_store import FeatureStore
from gavelcast.plans.features import (
    build_scoring_rows,
    packed_column_exprs,
    scoring_features,
    training_features,
)
from gavelcast.plans.features_sql import ALL_SCORING_FEATURES
from gavelcast.plans.lots import eligible_lots
from gavelcast.settings import Eligibility
from gavelcast.sources.tables import Sources
from gavelcast.sources.versioned import VersionedTable
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import auction, curve_row, lot, write_tables


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    car = {
        "familiadescripcion": "auto",
        "nombremarca": "Alfa",
        "nombremodelo": "Uno",
        "nombreanio": "2020",
    }
    return write_tables(
        tmp_path_factory.mktemp("example"),
        auctions=[auction(1300), auction(1250, remfecha=date(2025, 1, 1))],
        lots=[
            lot(1, **car, vpca=100.0, ofertas=9),
            lot(2, **car, vpca=110.0, patente=" "),
            lot(3, **{**car, "nombremarca": "Beta"}, vpca=200.0, patente=None),
            lot(4, **car, vpca=100.0, estadobiendescripcion="RETIRADO"),
            lot(5, remid=1250),
            lot(6, **car, remid=1499),
        ],
        kpi_curve=[
            curve_row("P1", -15, 1),
            curve_row("P1", -4, 2),
            curve_row("P1", -4, 3),
            curve_row("P1", -3, 4),
            curve_row("P1", -3, 5),
            curve_row("P1", -2, 777),
            curve_row(" ", -3, 6),
            curve_row(None, -3, 7),
            curve_row("P5", -2, 1, remid=1250, fecha_carga=datetime(2025, 2, 1)),
        ],
    )


def test_training_features_match_worked_example(spark, example_dir, tmp_path, caplog):
    caplog.set_level(logging.INFO, "gavelcast")
    packed_rows = training_features(
        spark, example_dir, cutoff_day=-3, output=str(tmp_path / "wide")
    ).collect()
    assert [(row.remid, row.loteid) for row in packed_rows] == [
        (1250, 5),
        (1300, 1),
        (1300, 1),
        (1300, 2),
        (1300, 3),
    ]
    assert all(777 not in row.curve for row in packed_rows)
    assert "5 rows and 102 columns" in caplog.text

    wide_df = (
        spark.read.parquet(str(tmp_path / "wide"))
        .where("remid = 1300")
        .orderBy("loteid", "acum_mi")
    )
    assert wide_df.select(
        "patente", "ofertas", "acum_mi", "vt15", "vt5", "vt4", "concentracion_tipo_vpca"
    ).collect() == [
        ("P1", 9, 4, 1, None, 3, 2),
        ("P1", 9, 5, 1, None, 3, 2),
        (None, 0, 6, None, None, None, 2),
        (None, 0, None, None, None, None, None),
    ]
    shared_df = wide_df.select(
        "cant_lotes_en_remate",
        "hhi_marca_remate",
        "antiguedad_vehiculo",
        "proyeccion_bi",
    )
    assert shared_df.distinct().collect() == [(3, 5 / 9, 4, 0.0)]


@pytest.mark.parametrize(
    ("rules", "lots"),
    [
        (Eligibility(as_of=date(2024, 12, 31)), {1, 2, 3}),
        (Eligibility(before_auction=1300), {5}),
    ],
)
def test_eligible_lots_respect_as_of_date_and_auction_upper_bound(
    spark, example_dir, rules, lots
):
    assert {
        row.loteid for row in eligible_lots(spark, example_dir, rules).collect()
    } == lots


def test_scoring_features_have_null_age_for_unlisted_auction(spark, example_dir):
    features_df = scoring_features(spark, example_dir, auction=1499)
    assert features_df.select("loteid", "antiguedad_vehiculo").collect() == [(6, None)]
    assert "ofertas" not in features_df.columns


@pytest.mark.parametrize("job", [training_features, scoring_features, kpi_curve_pivot])
def test_rejects_auction_day_as_cutoff(spark, example_dir, job):
    with pytest.raises(ValueError, match="cut-off day"):
        job(spark, example_dir, cutoff_day=0)


def test_interrupted_backfill_resumes_with_uncommitted_auctions(
    spark, awkward_dir, tmp_path, stop_at_commit
):
    sources = Sources(spark, awkward_dir)
    with stop_at_commit(2):
        FeatureStore(spark, str(tmp_path)).refresh(sources, commits=3)

    store = FeatureStore(spark, str(tmp_path))
    committed_ids = store.committed_auctions()
    resumed_ids = store.refresh(sources)
    assert committed_ids and resumed_ids and not set(committed_ids) & set(resumed_ids)
    assert_matches_sql(
        store.read().selectExpr(*packed_column_exprs(-2)),
        ALL_SCORING_FEATURES,
        awkward_dir,
    )
    assert (store.refresh(sources), store.table.snapshot().version) == ([], 2)
    with pytest.raises(ValueError, match="for cut-off day -2"):
        FeatureStore(spark, str(tmp_path), cutoff_day=-3)


def test_late_arriving_curve_row_rebuilds_only_affected_auction(
    spark, example_dir, tmp_path
):
    sources = Sources(spark, example_dir)
    store = FeatureStore(spark, str(tmp_path))
    assert store.refresh(sources.loaded_before(datetime(2025, 2, 1))) == [
        1250,
        1300,
        1499,
    ]
    assert store.read([1250]).first().acum_mi is None

    assert store.refresh(sources) == [1250]
    assert store.read([1250]).first().acum_mi == 1
    assert store.table.changed_since(1) == {1250}
    assert (store.refresh(sources), store.table.snapshot().version) == ([], 2)


def test_refresh_detects_remainder_of_partial_load_and_backdated_rows(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path / "store"))
    tables = {"lots": [lot(1), lot(2), lot(3, remid=1301)]}
    backdated_row = curve_row("P3", -2, 3, remid=1301, fecha_carga=datetime(2001, 1, 1))
    curve_rows = [curve_row("P1", -2, 1), curve_row("P2", -2, 2), backdated_row]
    for row_count, expected_ids in enumerate([[1300, 1301], [1300], [1301]], start=1):
        sources = Sources(
            spark,
            write_tables(
                tmp_path / str(row_count), **tables, kpi_curve=curve_rows[:row_count]
            ),
        )
        assert store.refresh(sources) == expected_ids
    assert_same_rows(
        store.read(), build_scoring_rows(sources, [-2]).select(*store.read().columns)
    )


def test_wide_table_is_sorted_across_files(spark, as_if_large, awkward_dir, tmp_path):
    training_features(spark, awkward_dir, output=str(tmp_path / "wide"))
    files = sorted((tmp_path / "wide").glob("*.parquet"))
    auction_ids = [
        remid for file in files for remid in pq.read_table(file)["remid"].to_pylist()
    ]
    assert len(files) > 1 and auction_ids == sorted(auction_ids)


def test_curve_merge_is_order_independent_idempotent_and_resumable(
    spark, awkward_dir, tmp_path, stop_at_commit
):
    curve_df = Sources(spark, awkward_dir).curve
    table, quarantine = (
        VersionedTable(spark, str(tmp_path / name)) for name in ("curve", "quarantine")
    )
    batches = [
        curve_df.where(pmod(F.hash(*curve_df.columns), lit(2)) == bucket)
        for bucket in (0, 1)
    ]
    merge_curve_load(batches[1], table, quarantine)
    with stop_at_commit(2):
        merge_curve_load(batches[0], table, quarantine)
    for batch_df in batches:
        merge_curve_load(batch_df, table, quarantine)

    assert_matches_sql(table.read(), KPI_CURVE_UPSERT, awkward_dir)
    assert_same_rows(quarantine.read(), curve_df.where("patente IS NULL").distinct())
