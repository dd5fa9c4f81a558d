"""Tests for table storage, counter tables and the workspace directory."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from shelfrank.sources import counters
from shelfrank.sources.table_set import TableSet, changing, save_table
from shelfrank.sources.workspace import materialize, scratch_space


def ids(spark, path, table="numbers") -> list[int]:
    return sorted(row.id for row in TableSet(spark, path).read(table).collect())


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


@pytest.fixture
def path(spark, tmp_path):
    save_table(spark.range(3), str(tmp_path), "numbers")
    return str(tmp_path)


def test_overwriting_table_from_itself_is_visible_only_after_commit(spark, path):
    with changing(spark, path) as tables:
        tables.replace("numbers", tables.read("numbers").selectExpr("id + 10 AS id"))
        tables.append("numbers", spark.range(1))
        assert ids(spark, path) == [0, 1, 2]
    assert ids(spark, path) == [0, 10, 11, 12]
    assert len(tables.unused_folders()) == 1


def test_failed_write_leaves_all_tables_unchanged(spark, path):
    with pytest.raises(PySparkException), changing(spark, path) as tables:
        tables.replace("others", spark.range(5))
        tables.replace("numbers", spark.range(5).where("assert_true(id < 4) IS NULL"))
    assert ids(spark, path) == [0, 1, 2]
    assert not TableSet(spark, path).has("others")


def test_stale_writer_fails_on_commit_conflict(spark, path):
    stale_writer = TableSet(spark, path)
    stale_writer.append("numbers", spark.range(7, 8))
    save_table(spark.range(1), path, "numbers")
    with pytest.raises(FileExistsError):
        stale_writer.commit()
    assert ids(spark, path) == [0]


def test_append_replaces_part_with_same_name(spark, path):
    for number in (5, 6):
        with changing(spark, path) as tables:
            tables.append("numbers", spark.range(number, number + 1), part="today")
    assert ids(spark, path) == [0, 1, 2, 6]


def test_table_set_reads_latest_commit(spark, path):
    for number in range(20):
        with changing(spark, path) as tables:
            tables.notes["number"] = number
        assert TableSet(spark, path).notes == {"number": number}


def test_counter_table_accumulates_counts_and_compacts_periodically(
    spark, path, monkeypatch
):
    monkeypatch.setattr(counters, "MAX_UNMERGED_ADDITIONS", 2)
    counter_table = counters.CounterTable("tally", keys=("id",))
    tables = TableSet(spark, path)
    for size in (1, 2, 3, 2):
        counter_table.add(tables, spark.range(size).selectExpr("id", "1L AS n"))
    assert dict(counter_table.read(tables).collect()) == {0: 4, 1: 3, 2: 1}
    assert len(tables.folders("tally")) == 2


def test_materialize_uses_checkpoint_dir_and_scratch_space_deletes_only_its_own_files(
    spark,
):
    retained_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_space(spark):
        scratch_file = get_first_input_file(materialize(spark.range(3)))
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in (retained_file, scratch_file)
    )
    assert retained_file.exists()
    assert not scratch_file.exists()


def test_merge_small_parts_limits_part_count_across_appends(spark, path, monkeypatch):
    monkeypatch.setattr("shelfrank.sources.table_set.MAX_UNMERGED_PARTS", 2)
    for number in range(3, 6):
        with changing(spark, path) as tables:
            tables.append("numbers", spark.range(number, number + 1))
            tables.merge_small_parts("numbers")
    assert ids(spark, path) == list(range(6))
    assert len(tables.folders("numbers")) == 2
