"""CLI tests. Lightweight commands run end to end; expensive ones are checked by the arguments passed to their job."""

from datetime import date

import pytest

from gavelcast import cli
from gavelcast.sources.versioned import VersionedTable
from tests.tables import auction, curve_row, lot, write_table, write_tables


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        auctions=[auction(1300), auction(1301)],
        lots=[lot(1), lot(2, remid=1301)],
        kpi_curve=[curve_row("P1", -3, 7), curve_row("P1", -3, 8)],
    )


@pytest.mark.parametrize(
    "arguments",
    [
        "report scoring_matrix --before-auction 1400",
        "report color_buckets --cutoff-day -3",
        "report feature_importances --draws 3",
        "stream live-curve --landing in --output out --cutoff-day -3",
    ],
)
def test_rejects_option_unsupported_by_job(run_command, arguments):
    with pytest.raises(ValueError, match=f"has no use for {arguments.split()[-2]}"):
        run_command(*arguments.split(), "--data", "tables")


def test_stream_enforces_cutoff_day_and_obsolete_files_are_listed(
    spark, run_command, data_dir, tmp_path, capsys
):
    path_args = [
        "--data",
        data_dir,
        "--landing",
        tmp_path,
        "--output",
        tmp_path / "out",
    ]
    for total in (7, 9):
        write_table(
            tmp_path / "kpi_curve" / f"{total}.parquet",
            "kpi_curve",
            [curve_row("P1", -4, total)],
        )
        run_command("stream", "curve-features", *path_args, "--cutoff-day", -4)
    table = VersionedTable(spark, str(tmp_path / "out" / "curve_features"))
    assert table.read().first().acum_mi == 9
    with pytest.raises(ValueError, match="for cut-off day -4, not -2"):
        run_command("stream", "curve-features", *path_args)
    run_command("obsolete", "--table", table.root)
    (obsolete_path,) = capsys.readouterr().out.split()
    assert "/v1-" in obsolete_path


@pytest.mark.parametrize(
    "arguments",
    [
        "score --data tables --auction 1432",
        "score --data tables --auction-date 2025-12-11",
        "score --data tables --auction 1432 --auction-date 11/12/2025",
        "train --data tables --cutoff-day 0",
    ],
)
def test_rejects_missing_or_invalid_options(arguments):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(arguments.split())


def test_missing_model_exits_with_clear_message(spark, data_dir, tmp_path):
    with pytest.raises(SystemExit, match="no model has been saved"):
        cli.main(
            [
                "score-upcoming",
                "--data",
                data_dir,
                "--as-of",
                "2024-03-04",
                "--models",
                str(tmp_path),
            ]
        )


def test_report_receives_supported_options(
    spark, run_command, data_dir, tmp_path, capsys
):
    run_command(
        "report",
        "eligible_lots",
        "--data",
        data_dir,
        "--before-auction",
        1301,
        "--output",
        tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out")).select("loteid").collect() == [
        (1,)
    ]
    run_command("report", "color_buckets", "--data", data_dir)
    assert "OTRO" in capsys.readouterr().out


def test_merge_curve_keeps_one_row_per_day(spark, run_command, data_dir, tmp_path):
    run_command("merge-curve", "--data", data_dir, "--output", tmp_path)
    assert VersionedTable(spark, str(tmp_path / "curve")).read().select(
        "acum_mi"
    ).collect() == [(8,)]


def test_stream_processes_available_files_in_batches_and_terminates(
    spark, run_command, data_dir, tmp_path
):
    for loteid in (1, 2):
        write_table(tmp_path / "lots" / f"{loteid}.parquet", "lots", [lot(loteid)])
    path_args = [
        "--data",
        data_dir,
        "--landing",
        tmp_path,
        "--output",
        tmp_path / "out",
    ]
    run_command("stream", "auction-concentration", *path_args, "--files-per-batch", 1)
    table = VersionedTable(spark, str(tmp_path / "out" / "concentration"))
    assert (table.snapshot().version, table.read().collect()) == (
        2,
        [(1300, 2, 1, 1.0)],
    )
