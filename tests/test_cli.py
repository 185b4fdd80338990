"""Tests for the CLI and the Spark session helpers it uses."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from millrace import session
from millrace.cli import JOBS, main
from millrace.storage.files import FileSystem
from tests.support import (
    make_change_payload,
    make_envelope,
    frame,
    make_partial,
    collect_tuples,
)


def test_jobs_command_lists_all_jobs(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(JOBS)
    assert "backfill_batches [lake_dir=] [chunk_size=] [processed_at=]" in lines


def test_run_accepts_job_options_and_writes_output(spark, tmp_path):
    partials_df = frame(
        spark, "agg_partials", [make_partial(0, 3), make_partial(3600, 4)]
    )
    partials_df.write.partitionBy("dt", "hour").parquet(
        str(tmp_path / "agg_partials.parquet")
    )
    main(
        [
            "run",
            "busiest_wikis",
            str(tmp_path),
            "as_of=2025-06-02T12:10",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "out"))) == [("enwiki", 7)]


@pytest.mark.parametrize(
    ("option", "message"), [("limit=3", "has no option"), ("as_of=soon", "cannot read")]
)
def test_invalid_option_exits_with_error_message(option, message):
    with pytest.raises(SystemExit, match=message):
        main(["run", "busiest_wikis", "anywhere", option])


def test_sql_rejects_missing_lake_without_creating_it(spark, tmp_path):
    with pytest.raises(SystemExit, match="no lake"):
        main(["sql", str(tmp_path / "mistyped"), "SELECT 1"])
    assert not list(tmp_path.iterdir())


def test_follow_output_is_queryable_with_sql(spark, tmp_path, capsys):
    inbox = str(tmp_path / "inbox")
    lake = str(tmp_path / "lake")
    frame(
        spark,
        "batch_envelopes",
        [make_envelope(1, [make_change_payload("a"), make_change_payload("b")])],
    ).write.parquet(inbox)
    main(["follow", "envelopes", inbox, lake, "--once"])
    main(
        ["sql", lake, "SELECT concat(wiki, ' has ', event_count) FROM edits_per_minute"]
    )
    assert "enwiki has 2" in capsys.readouterr().out


def test_dashboard_includes_loaded_events_until_expired(spark, tmp_path):
    lake = str(tmp_path / "lake")
    capture_path = tmp_path / "capture.txt"
    capture_path.write_text(
        "".join(f"data: {make_change_payload(event_id)}\n\n" for event_id in "aaa")
    )
    for _ in range(2):
        main(
            [
                "load",
                str(capture_path),
                lake,
                "--batch-size",
                "2",
                "--processed-at",
                "2025-06-02T12:00",
            ]
        )
    for as_of, expected in (
        ("2025-06-02T12:05", [("enwiki", 2, 2, 1)]),
        ("2025-08-01", []),
    ):
        main(["expire", lake, "--as-of", as_of])
        main(
            [
                "dashboard",
                lake,
                "--as-of",
                as_of,
                "--output",
                output := str(tmp_path / as_of[:10]),
            ]
        )
        assert (
            collect_tuples(
                spark.read.parquet(output),
                "wiki",
                "event_rows",
                "recent_events",
                "place",
            )
            == expected
        )


def test_scratch_scope_removes_materialized_data_from_shared_dir_on_exit(spark):
    shared_fs = FileSystem(spark, session.get_shared_dir(spark))
    with session.scratch_scope(spark):
        df = session.materialize(spark.range(3).coalesce(1))
        (file,) = df.inputFiles()
        assert FileSystem(spark, file).root.startswith(f"{shared_fs.root}/")
        assert df.count() == 3
    assert not shared_fs.exists(file)
    assert shared_fs.exists(shared_fs.root)


def test_configure_preserves_user_tuning_but_forces_utc(spark):
    user_session = spark.newSession()
    tuning_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    user_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    with session.setting(user_session, tuning_key, "false"):
        assert session.configure(user_session).conf.get(tuning_key) == "false"
    assert session.configure(user_session).conf.get(tuning_key) == "true"
    assert user_session.conf.get("spark.sql.session.timeZone") == "UTC"


def test_cluster_session_requires_shared_checkpoint_dir():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR):
        session.get_shared_dir(cluster_session)

    cluster_session.conf[session.CHECKPOINT_DIR] = "hdfs:///shared"
    assert session.new_work_dir(cluster_session, "lake").startswith("hdfs:///shared/")
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
