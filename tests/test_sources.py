"""Tests for source table loading and validation, and the workspace for intermediate tables."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gavelcast.plans.lots import lot_attributes
from gavelcast.plans.quality import validate_sources
from gavelcast.session import apply_plan_defaults
from gavelcast.sources.schemas import SourceError
from gavelcast.sources.tables import Sources
from gavelcast.sources.workspace import (
    clear_workspace,
    write_result,
    materialize,
    scratch_path,
)
from tests.tables import auction, curve_row, lot, write_tables


def test_schema_error_reports_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"remid": ["1300"], "remnombre": ["x"], "tipremid": [3]}),
        tmp_path / "auctions.parquet",
    )
    with pytest.raises(
        SourceError,
        match="remid should be bigint but is string; remfecha .* but is missing",
    ):
        Sources(spark, str(tmp_path)).table("auctions")


def test_lookup_handles_extra_columns_and_special_characters_in_path(spark, tmp_path):
    data_dir = tmp_path / "año 2026 + 5%"
    data_dir.mkdir()
    source_table = pa.table(
        {"note": ["x"], "tracciondescripcion": ["4X4"], "traccionid": [1]}
    )
    pq.write_table(source_table, data_dir / "traction_types.parquet")
    assert Sources(spark, str(data_dir)).lookup("traction_types").collect() == [
        (1, "4X4")
    ]


@pytest.mark.parametrize("job", [lot_attributes, validate_sources])
@pytest.mark.parametrize(
    ("table", "row"), [("auctions", auction(7)), ("engine_sizes", {"cilinid": 7})]
)
def test_duplicate_id_raises_source_error(spark, tmp_path, job, table, row):
    with pytest.raises(SourceError, match=f"{table} holds the id 7 more than once"):
        job(spark, write_tables(tmp_path, **{table: [row, row]}))


def test_invalid_rows_are_quarantined_once_per_failed_check(spark, tmp_path):
    lots = [
        lot(1, vpca=5.0),
        lot(2, remid=9, patente=" ", vpca=5.0, cilinid=4),
        lot(3),
        lot(3),
    ]
    curve = [curve_row("P1", -2, 1), curve_row(None, -2, 1), curve_row(None, -2, 2)]
    data_dir = write_tables(
        tmp_path / "data", auctions=[auction(1300)], lots=lots, kpi_curve=curve
    )
    validate_sources(spark, data_dir, output=str(tmp_path / "quarantine"))

    def count_quarantined(table: str, column: str) -> Counter:
        return Counter(
            spark.read.parquet(str(tmp_path / "quarantine" / table))
            .select(column, "check_name")
            .collect()
        )

    assert count_quarantined("lots", "loteid") == {
        (2, "lot_without_auction"): 1,
        (2, "lot_blank_plate"): 1,
        (2, "lot_unknown_code"): 1,
        (3, "lot_repeated_id"): 2,
        (3, "lot_bad_price"): 2,
    }
    assert count_quarantined("kpi_curve", "patente") == {
        (None, "curve_repeated_day"): 2,
        (None, "curve_without_lot"): 2,
    }


def test_workspace_is_under_checkpoint_dir_and_clears_only_its_own_files(
    spark, tmp_path
):
    scratch_dir = Path(scratch_path(spark, "rows").removeprefix("file:"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.parent.parent == Path(checkpoint_dir.removeprefix("file:"))

    materialize(spark.range(3), "rows", str(scratch_dir))
    result_df = write_result(spark.range(3), "rows", str(tmp_path / "result"))
    clear_workspace(spark)
    assert not scratch_dir.exists() and scratch_dir.parent.parent.exists()
    assert result_df.count() == 3


def test_write_result_does_not_overwrite_existing_output(spark, tmp_path):
    original_df = write_result(spark.range(3), "rows", str(tmp_path / "result"))
    with pytest.raises(Exception, match="already exists"):
        write_result(spark.range(5), "rows", str(tmp_path / "result"))
    assert original_df.count() == 3


def test_plan_defaults_preserve_user_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.maxFields", "200")
    apply_plan_defaults(session)
    assert session.conf.get("spark.sql.codegen.maxFields") == "200"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
