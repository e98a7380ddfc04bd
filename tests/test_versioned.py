"""Tests for versioned tables: writes are atomic and modify only the affected partitions."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gavelcast.session import create_local_df
from gavelcast.sources.versioned import Layout, VersionedTable


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(
        spark, values, "remid bigint, patente string, bids int"
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    seeded_table = VersionedTable(spark, str(tmp_path / "table"))
    seeded_table.append(rows((1, "a", 1), (1, None, 2), (2, "a", 3)))
    return seeded_table


def content(table) -> Counter:
    return Counter(table.read().collect())


def test_read_fails_for_unwritten_table_but_succeeds_for_empty_table(
    spark, tmp_path, rows
):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows())
    assert (table.read().count(), table.read().columns) == (
        0,
        ["remid", "patente", "bids"],
    )


def test_upsert_replaces_matching_keys_and_leaves_other_partitions_untouched(
    table, rows
):
    original_files = table.read([2]).inputFiles()
    for _ in range(2):
        table.upsert(
            rows((1, None, None), (1, "b", 4), (3, "a", 5)), ["remid", "patente"]
        )
    assert content(table) == Counter(
        [(1, "a", 1), (1, None, None), (1, "b", 4), (2, "a", 3), (3, "a", 5)]
    )
    assert table.read([2]).inputFiles() == original_files
    assert table.changed_since(1) == {1, 3}


def test_replace_clears_target_partitions_with_no_new_rows(table, rows):
    table.replace(rows((1, "z", 9)), [1, 2], step=7)
    assert content(table) == {(1, "z", 9): 1}
    assert (table.changed_since(1), table.snapshot().notes) == ({1, 2}, {"step": 7})


def test_merge_combines_new_and_existing_rows(table, rows):
    table.merge(
        rows((1, "a", 10)),
        lambda df: df.groupBy("remid", "patente").agg(F.max("bids").alias("bids")),
    )
    assert content(table) == Counter([(1, "a", 10), (1, None, 2), (2, "a", 3)])


def test_appended_rows_can_be_read_incrementally(table, rows):
    table.append(rows((2, "b", 4)))
    assert table.written_since(1).collect() == [(2, "b", 4)]
    assert table.written_since(2).count() == 0


def test_compaction_limits_file_count_across_appends(table, rows, monkeypatch):
    monkeypatch.setattr("gavelcast.sources.versioned.MAX_PIECES", 3)
    for version in range(2, 10):
        table.append(rows((2, "b", version)))
        assert (
            table.snapshot().version == version
            and len(table.read([2]).inputFiles()) <= 3
        )
    assert sorted(
        row.bids for row in table.read([2]).where("patente = 'b'").collect()
    ) == list(range(2, 10))


def test_failed_write_leaves_table_unchanged(spark, table):
    before = content(table)
    failing_df = spark.range(9).selectExpr(
        "id AS remid", "'a' AS patente", "if(id < 8, 1, raise_error('lost')) AS bids"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert content(table) == before


def test_uncommitted_files_are_ignored_and_listed_as_obsolete(
    table, rows, stop_at_commit
):
    before = content(table)
    with stop_at_commit(1):
        table.upsert(rows((2, "a", 9)), ["remid", "patente"])
    assert content(table) == before
    (obsolete_dir,) = table.obsolete_folders()
    assert "/v2-" in obsolete_dir and obsolete_dir.endswith("/part=2")


def test_second_concurrent_writer_fails_on_commit_conflict(table, rows):
    def simulate_concurrent_append(df):
        table.append(rows((5, "first", 1)))
        return df

    with pytest.raises(FileExistsError):
        table.merge(rows((6, "second", 1)), simulate_concurrent_append)
    assert set(table.snapshot().folders) == {1, 2, 5}


def test_compaction_does_not_rewrite_large_files(spark, table, rows, monkeypatch):
    monkeypatch.setattr("gavelcast.sources.versioned.MAX_PIECES", 3)
    table.append(
        spark.range(5000).selectExpr(
            "7L AS remid", "md5(string(id)) AS patente", "1 AS bids"
        )
    )
    large_files = set(table.read([7]).inputFiles())
    for _ in range(4):
        table.append(rows((7, "b", 1)))
    assert (
        large_files < set(table.read([7]).inputFiles())
        and table.read([7]).count() == 5004
    )


def test_writer_removes_only_its_own_superseded_files(spark, table, rows):
    writer = VersionedTable(spark, table.root.path, keep_versions=1)
    for bids in range(2, 6):
        writer.replace(rows((2, "a", bids)), [2])
    assert [
        re.search(r"/(v\d+)-", folder)[1] for folder in table.obsolete_folders()
    ] == ["v1", "v4"]
    assert content(table) == Counter([(1, "a", 1), (1, None, 2), (2, "a", 5)])


def test_write_rejects_mismatched_partitioning(spark, table, rows):
    with pytest.raises(ValueError, match="is partitioned by remid"):
        VersionedTable(spark, table.root.path, Layout().by_bucket("patente")).append(
            rows((1, "b", 1))
        )
