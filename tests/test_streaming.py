"""Test that streaming results are independent of arrival order, batching and restarts."""

import random
import re

import pytest
from pyspark.errors import StreamingQueryException

from releasewake.jobs import find_jobs
from releasewake.sources.keyed_table import KeyedTable
from releasewake.sources.tables import TableReader
from releasewake.sql_statements import load_statement
from releasewake.streaming.counts import (
    get_monthly_activity_table,
    start_monthly_activity,
)
from releasewake.streaming.discussions import read_early_replies, start_early_replies
from releasewake.streaming.sessions import (
    get_author_sessions_table,
    start_author_sessions,
)
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.forums import write_forum_tables

STREAMING_JOBS = {
    name: job for name, job in find_jobs().items() if name.startswith("stream_")
}


def delete_last_checkpoint_commits(root_dir):
    """Delete each checkpoint's last commit to simulate a crash right after a batch is written."""
    for commit_dir in root_dir.glob("**/commits"):
        last_batch_id = max(
            int(path.name) for path in commit_dir.iterdir() if path.name.isdigit()
        )
        for path in [
            commit_dir / str(last_batch_id),
            *commit_dir.glob(f".{last_batch_id}.crc"),
        ]:
            path.unlink()


def make_comment_rows(*times):
    return [
        {"subreddit": "x", "author": "a", "created_utc": str(time)} for time in times
    ]


def test_monthly_activity_shuffles_subreddit_column_last_and_preserves_state_key_order(
    spark, forum, tmp_path, capsys
):
    tables = forum(
        forum_comments=[{"id": "a", "subreddit": "x", "year": 2020, "month": 1}]
    )
    table = get_monthly_activity_table(spark, str(tmp_path))
    query = start_monthly_activity(
        tables.submission_stream, tables.comment_stream, table
    )
    query.awaitTermination()
    query.explain()
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    # Existing checkpoints store state keys in this order and cannot be resumed if it changes.
    assert "StreamingDeduplicate [subreddit, source, year, id, month]" in plan
    assert re.search(
        r"Exchange.*\n.*MapInArrow.*\[year, month, source, id, subreddit\]", plan
    )


def test_monthly_activity_deduplicates_ids_per_source_subreddit_and_month(
    spark, tmp_path
):
    def ingest_batch(**batches):
        columns = ("id", "subreddit", "year", "month")
        rows = {
            table: [dict(zip(columns, row)) for row in batch]
            for table, batch in batches.items()
        }
        data_dir = write_forum_tables(tmp_path / "data", **rows)
        return STREAMING_JOBS["stream_monthly_activity"](
            spark, data_dir, f"{tmp_path}/store"
        )

    record = ("a", "x", 2020, 1)
    rows_with_nulls = [(*record[:n], None, *record[n + 1 :]) for n in range(4)]
    assert_rows_equal(ingest_batch(forum_comments=rows_with_nulls), [])
    assert_rows_equal(
        ingest_batch(forum_comments=[record, record]), [("x", 2020, 1, 0, 1)]
    )
    new_rows = [
        ("a", "X", 2020, 1),
        ("a", "x", 2019, 13),
        ("x", "a", 2020, 1),
        ("", "", 2020, 1),
    ]
    assert_rows_equal(
        ingest_batch(forum_submissions=[record], forum_comments=[record, *new_rows]),
        [("x", 2020, 1, 1, 1), *((*group_key, 0, 1) for _, *group_key in new_rows)],
    )


def test_late_comment_merges_two_sessions_in_running_stream(spark, tmp_path):
    data_dir = write_forum_tables(
        tmp_path / "data", forum_comments=make_comment_rows(5_000, 8_600, 8_600, 10_401)
    )
    table = get_author_sessions_table(spark, f"{tmp_path}/sessions")
    query = start_author_sessions(
        TableReader(spark, data_dir).comment_stream, table, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert table.read().count() == 3
        write_forum_tables(
            tmp_path / "new", forum_comments=make_comment_rows(6_800, 4_000)
        )
        [late_file] = (tmp_path / "new/forum_comments.parquet").iterdir()
        (tmp_path / "data/forum_comments.parquet/late.parquet").hardlink_to(late_file)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        table.read(), [("x", "a", 4_000, 8_600, 5), ("x", "a", 10_401, 10_401, 1)]
    )


def test_early_replies_cover_first_hour_inclusive(spark, forum, tmp_path):
    delays = [-1, 0, 1, 3_599, 3_600, 3_601]
    tables = forum(
        forum_submissions=[{"id": "p", "created_utc": "7199"}],
        forum_comments=[
            {"id": str(delay), "link_id": "t3_p", "created_utc": str(7_199 + delay)}
            for delay in delays
        ],
    )
    streams = tables.submission_stream, tables.comment_stream
    start_early_replies(*streams, str(tmp_path)).awaitTermination()
    replies_df = read_early_replies(spark, str(tmp_path))
    assert_rows_equal(
        replies_df, [("p", str(delay), 7_199, delay) for delay in delays[1:-1]]
    )


def test_stream_resumes_after_sink_failure(spark, tmp_path, monkeypatch):
    def fail_upsert(*_):
        raise OSError("no space left")

    times = random.Random(0).choices(range(20_000), k=80)
    job = STREAMING_JOBS["stream_busy_windows"]
    store_dir = f"{tmp_path}/store"
    job(
        spark,
        write_forum_tables(
            tmp_path / "data", forum_comments=make_comment_rows(*times[:40])
        ),
        store_dir,
    )
    data_dir = write_forum_tables(
        tmp_path / "data", forum_comments=make_comment_rows(*times[40:])
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="no space"
    ):
        patch.setattr(KeyedTable, "upsert", fail_upsert)
        job(spark, data_dir, store_dir)
    assert_matches_sql(
        job(spark, data_dir, store_dir), data_dir, load_statement("stream_busy_windows")
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
