"""Tests for table writes: partition rewrites, file deletion and recovery from interruptions."""

from __future__ import annotations

from itertools import count

import pytest

from millrace.storage import change_log
from millrace.storage.change_log import ChangeLog
from millrace.storage.files import FileSystem
from millrace.storage.table import Table
from tests.support import frame, collect_tuples

SCHEMA = {"day": "string", "key": "string", "value": "bigint"}


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that reopens the same table, simulating a new run on each call."""
    return lambda: Table(spark, str(tmp_path / "table"), SCHEMA, ["day"])


@pytest.fixture
def rows(spark):
    def make_df(*values):
        records = (dict(zip(SCHEMA, row, strict=True)) for row in values)
        return frame(spark, "day string, key string, value bigint", records)

    return make_df


def test_table_without_files_is_empty(open_table):
    empty_df = open_table().read()
    assert (
        dict(empty_df.dtypes),
        empty_df.count(),
        open_table().listing().count(),
    ) == (SCHEMA, 0, 0)


def test_append_missing_completes_interrupted_append(open_table, rows):
    open_table().append(rows(("05", "x", 1)))
    for _ in range(2):
        open_table().append_missing(
            rows(("05", "x", 1), ("05", "y", 1), ("", "x", 1)), ["key"]
        )
    assert collect_tuples(open_table().read()) == [
        ("", "x", 1),
        ("05", "x", 1),
        ("05", "y", 1),
    ]


def test_append_preserves_temporary_directory_of_another_job(
    open_table, rows, tmp_path
):
    uncommitted_dir = tmp_path / "table/_temporary/0/task_202501010000_0001_m_000000"
    rows(("a", "unfinished", 1)).write.partitionBy("day").parquet(str(uncommitted_dir))
    open_table().append(rows(("a", "x", 1)))
    assert collect_tuples(open_table().read()) == [("a", "x", 1)]
    assert list(uncommitted_dir.rglob("*.parquet"))


@pytest.mark.parametrize("day", ["a: 5%", ""])
def test_replace_rewrites_only_partitions_with_matching_keys(
    open_table, rows, tmp_path, day
):
    table = open_table()
    table.append(rows((day, "x", 1), (day, "y", 1), ("b", "x", 1)))
    files_before = set(table.read().inputFiles())

    updates_df = rows((day, "x", 2), ("b", "z", 1))
    table.replace(updates_df.select("day", "key"), updates_df)

    assert collect_tuples(table.read()) == [
        (day, "x", 2),
        (day, "y", 1),
        ("b", "x", 1),
        ("b", "z", 1),
    ]
    assert sorted(table.partitions()) == [(day,), ("b",)]
    assert len(files_before - set(table.read().inputFiles())) == 1
    assert len(list(tmp_path.rglob("*.parquet"))) == 3


def test_overwrite_archives_files_from_another_run(open_table, rows, tmp_path):
    open_table().append(rows(("a", "x", 1)))
    (original_file,) = tmp_path.rglob("*.parquet")
    original_bytes = original_file.read_bytes()

    open_table().overwrite(rows(("a", "x", 2)))

    assert collect_tuples(open_table().read()) == [("a", "x", 2)]
    assert [
        file.read_bytes() for file in tmp_path.glob("table/_replaced/**/*.parquet")
    ] == [original_bytes]


def test_rewrite_recovers_from_any_failed_move_without_data_loss_or_duplicates(
    open_table, rows, monkeypatch
):
    expected = [("a", "x", 0), ("b", "x", 0)]
    open_table().append(rows(*expected))
    original_move = FileSystem.try_move
    for fail_at in count(1):
        move_counter = count(1)

        def move_or_fail(
            fs, source, target, move_counter=move_counter, fail_at=fail_at
        ):
            if next(move_counter) == fail_at:
                raise SimulatedFailure
            return original_move(fs, source, target)

        def inject_move_failure(existing_df, move_or_fail=move_or_fail):
            monkeypatch.setattr(FileSystem, "try_move", move_or_fail)
            return existing_df

        try:
            open_table().rewrite([("a",), ("b",)], inject_move_failure)
            break
        except SimulatedFailure:
            monkeypatch.undo()
        expected.append(("a", "later", fail_at))
        open_table().append(rows(expected[-1]))
        open_table().recover()
        assert collect_tuples(open_table().read()) == sorted(expected)
    assert fail_at > 5


def test_rewrite_preserves_concurrently_appended_rows(open_table, rows):
    def increment_with_concurrent_append(existing_df):
        open_table().append(rows(("a", "meanwhile", 1)))
        return existing_df.selectExpr("day", "key", "value + 1 AS value")

    open_table().append(rows(("a", "x", 1), ("b", "x", 1)))
    assert open_table().rewrite([("a",), ("b",)], increment_with_concurrent_append) == [
        ("a",)
    ]
    assert collect_tuples(open_table().read()) == [
        ("a", "meanwhile", 1),
        ("a", "x", 1),
        ("b", "x", 2),
    ]


def test_failed_transform_leaves_table_unchanged(open_table, rows):
    table = open_table()
    table.append(rows(("a", "x", 1)))
    with pytest.raises(Exception, match="made-up failure"):
        table.rewrite(
            [("a",)],
            lambda df: df.selectExpr("day", "raise_error('made-up failure') AS key"),
        )
    assert collect_tuples(table.read()) == [("a", "x", 1)]


def test_change_log_returns_latest_rows_before_and_after_compaction(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "FOLD_INTERVAL", 3)
    log = ChangeLog(spark, str(tmp_path), SCHEMA, ["key"])
    log.put(rows(("", "x", 1), ("", "y", 1), ("", "z", 1)), 1)
    log.put(rows(("", "x", 2)), 2, removed=rows(("", "x", 1), ("", "y", 1)))
    for attempt in (1, 2):
        log.put(rows(("", "z", None)), 3)
        assert collect_tuples(log.read(), "key", "value") == [("x", 2), ("z", None)]
        assert collect_tuples(log.latest(log.versions(), before=3), "key", "value") == [
            ("x", 2),
            ("z", 1),
        ]
        assert log.versions().count() == 2 + attempt
