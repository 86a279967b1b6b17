"""Streaming jobs must produce the same results regardless of micro-batch boundaries or crashes."""

import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tablewright.plans.football.schema import sheet_ddl
from tablewright.runtime import storage
from tablewright.sources import versions
from tablewright.streaming import goals, sinks
from tablewright.streaming.inbox import Inbox
from tablewright.streaming.sinks import AppendTable, MergeTable
from tests.support import rows

ORIGINAL_GOAL = ("g1", "m1", "p1", 10, None, "first")
CORRECTED_GOAL = ("g1", "m1", "p1", 11, None, None)
NULL_DURATION_GOAL = ("g1", "m9", "p1", None, "p2", "late")
NULL_ID_GOAL = (None, "m1", "p2", 5, None, None)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return Inbox(f"{tmp_path}/inbox", files_per_batch=1)


@pytest.fixture
def deliver(frame, inbox):
    """Return a function that writes a sheet's rows to a new Parquet file in the inbox."""
    file_ids = itertools.count()

    def write_file(sheet, *records):
        table = frame(sheet_ddl(sheet), records).toArrow()
        pq.write_table(table, f"{inbox.folder}/{next(file_ids)}.parquet")

    return write_file


@pytest.fixture
def crash_after_first_write(monkeypatch):
    """Run a job and inject a failure after the sink write, before Spark commits the batch."""

    def run_with_failure(sink, method, job):
        original_write = getattr(sink, method)

        def write_then_fail(*args):
            original_write(*args)
            raise RuntimeError("stopped")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(sink, method, write_then_fail)
            job()

    return run_with_failure


def test_goals_are_upserted_exactly_once(
    spark, inbox, deliver, crash_after_first_write, tmp_path
):
    def run_job():
        return goals.load_goals(spark, inbox, f"{tmp_path}/out")

    deliver("goals", ORIGINAL_GOAL, ORIGINAL_GOAL, NULL_ID_GOAL)
    deliver("goals", CORRECTED_GOAL)
    crash_after_first_write(MergeTable, "upsert", run_job)
    assert rows(run_job()) == [(*CORRECTED_GOAL, 3)]

    deliver("goals", NULL_DURATION_GOAL, ("g2", *[None] * 5))
    assert rows(run_job()) == [(*CORRECTED_GOAL, 4), ("g2", *[None] * 5, 1)]
    files = goals.get_goal_table(f"{tmp_path}/out").read(spark).inputFiles()
    assert rows(spark.read.parquet(*files).select("goal_id")) == [("g1",), ("g2",)]
    assert rows(goals.get_goal_quarantine_table(f"{tmp_path}/out").read(spark)) == [
        NULL_ID_GOAL
    ]


def test_goals_are_counted_exactly_once(
    frame, inbox, deliver, crash_after_first_write, tmp_path
):
    matches = frame("match_id string, season string", [("m1", "2020"), ("m1", None)])
    players = frame(
        "player_id string, team string", [("p1", "A"), ("p1", "A"), ("p2", None)]
    )

    def run_job():
        return goals.aggregate_team_goals(inbox, matches, players, f"{tmp_path}/out")

    deliver("goals", ORIGINAL_GOAL, NULL_ID_GOAL)
    deliver("goals", CORRECTED_GOAL, NULL_DURATION_GOAL)
    crash_after_first_write(MergeTable, "upsert", run_job)
    assert rows(run_job()) == [
        (None, None, 0),
        (None, "A", 4),
        ("2020", None, 0),
        ("2020", "A", 4),
    ]


def test_append_table_compacts_parts_without_listing_history(
    spark, frame, tmp_path, monkeypatch
):
    def guarded_list_matching(spark, folder, pattern):
        assert folder != str(tmp_path)
        return storage.list_matching(spark, folder, pattern)

    monkeypatch.setattr(versions, "list_matching", guarded_list_matching)
    monkeypatch.setattr(sinks, "PARTS_PER_LEVEL", 3)
    table = AppendTable(str(tmp_path), "n int")
    part_counts = []
    for batch_id in range(11):
        table.append(frame(table.schema, [(batch_id,)]), batch_id)
        part_counts.append(
            len({file.rpartition("/")[0] for file in table.read(spark).inputFiles()})
        )
    (tmp_path / f"{11:012d}" / "v000001").mkdir(parents=True)
    assert part_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3]
    assert rows(table.read(spark)) == [(batch_id,) for batch_id in range(11)]


def test_upserts_are_compacted_into_snapshots(spark, frame, tmp_path):
    table = goals.get_team_goals_table(str(tmp_path))
    assert rows(table.read(spark)) == []
    for batch_id in [*range(8), 7, 2]:
        table.upsert(
            frame(table.schema, [("2020", "A", 1), (None, str(batch_id), 1)]), batch_id
        )
    result = table.read(spark)
    assert rows(result) == [
        *((None, str(batch_id), 1) for batch_id in range(8)),
        ("2020", "A", 8),
    ]
    assert len(result.inputFiles()) < 8
