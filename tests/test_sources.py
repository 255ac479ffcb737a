"""Test raw JSON parsing, keyed tables, checkpoints and scratch directories."""

import json
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from releasewake.functions.json_text import parse_object, top_level_fields
from releasewake.sources.files import Folder
from releasewake.sources.keyed_table import KeyedTable
from releasewake.sources.schemas import COMMENTS, SUBMISSIONS
from releasewake.sources.scratch import (
    Checkpoint,
    delete_scratch_dirs,
    materialize,
    checkpoint_and_clean_up,
    create_scratch_dir,
    scratch_scope,
)
from tests.comparing import assert_rows_equal


def get_non_null_fields(df):
    """Return each row as a dict of its non-null fields, sorted by string representation."""
    fields = (row.asDict().items() for row in df.collect())
    return sorted(({k: v for k, v in row if v is not None} for row in fields), key=str)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], compact_every=3
    )


def make_batch_df(table, *rows):
    return table.spark.createDataFrame(rows, table.schema).coalesce(1)


def test_json_parsing_matches_python_on_corrupted_lines(spark):
    def parse_keys(line):
        try:
            value = json.loads(line, parse_constant=int)
        except ValueError:
            return None
        return list(value) if isinstance(value, dict) else None

    # The JSON line and its mutations are synthetic.
    rng = random.Random(0)
    valid_line = '{"a":1.5,"b":[-0,2e3,{"c":"\\"x"}],"end":null,"d":true}'
    mutations = [
        *"{}[],:\"'\\ \t0-.e",
        "",
        "",
        "NaN",
        "1.5",
        '},"text":{',
        '},"end":null}}',
    ]
    lines = []
    for _ in range(5_000):
        line = valid_line
        for pos in rng.choices(range(len(valid_line) + 1), k=rng.randint(1, 2)):
            line = (
                line[:pos]
                + rng.choice(mutations)
                + line[pos + rng.choice([0, 0, 1, 3]) :]
            )
        lines.append(line)
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    actual = df.select(
        "line", F.array_distinct(top_level_fields(F.col("line"))["key"])
    ).collect()
    assert [(line, keys) for line, keys in actual if keys != parse_keys(line)] == []
    parsed = df.select("line", parse_object(F.col("line"), ["a"]).isNull()).collect()
    assert [
        line for line, is_null in parsed if is_null != (parse_keys(line) is None)
    ] == []


def test_upsert_inserts_and_updates_with_snapshot_isolation(table):
    assert not table.exists()
    assert_rows_equal(table.read(), [])
    table.upsert(make_batch_df(table, ("a", 1), ("b", 2)))
    snapshot_df = table.read()
    assert table.upsert(make_batch_df(table, ("a", None), ("c", 3))) == 1
    assert_rows_equal(table.read(), [("a", None), ("b", 2), ("c", 3)])
    assert_rows_equal(snapshot_df, [("a", 1), ("b", 2)])
    assert_rows_equal(
        table.read(matching=make_batch_df(table, ("a", 0), ("x", 0)).select("key")),
        [("a", None)],
    )


def test_upsert_of_replayed_version_is_idempotent(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    totals = KeyedTable(
        spark, str(tmp_path), "key string, value long", ["key"], sum_by_key, 2
    )
    for version in (0, 0, 1, 1, 2, 2, 3):
        totals.upsert(make_batch_df(totals, ("a", 10**version)), version)
    assert_rows_equal(totals.read(), [("a", 1111)])
    assert_rows_equal(totals.written_in(2), [("a", 100)])
    with pytest.raises(ValueError, match="checkpoint lost"):
        totals.upsert(make_batch_df(totals, ("a", 1)), 0)


def test_failed_upsert_leaves_table_unchanged(table):
    table.upsert(make_batch_df(table, ("a", 1)))
    failing_df = make_batch_df(table, ("a", 2)).withColumn(
        "value", F.raise_error("stopped").cast("int")
    )
    with pytest.raises(Exception, match="stopped"):
        table.upsert(failing_df)
    assert_rows_equal(table.read(), [("a", 1)])
    table.upsert(make_batch_df(table, ("a", 2)))
    assert_rows_equal(table.read(), [("a", 2)])


def test_compaction_leaves_one_dir_with_one_row_per_key(spark, table):
    for value in range(4):
        table.upsert(make_batch_df(table, ("a", value), (str(value), value)))
    [current_dir] = set(map(str, Path(table.path).iterdir())) - set(table.superseded())
    expected = [("a", 3), ("0", 0), ("1", 1), ("2", 2), ("3", 3)]
    assert_rows_equal(spark.read.parquet(current_dir).select("key", "value"), expected)
    assert_rows_equal(table.read(), expected)


def test_small_upserts_do_not_compact_large_table(spark, table):
    table.upsert(spark.range(20_000).selectExpr("string(id) key", "hash(id) value"))
    for value in range(3):
        table.upsert(make_batch_df(table, ("a", value)))
    assert table.superseded() == []


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Folder(spark, spark.conf.get("spark.checkpoint.dir"))
    initial_entries = checkpoint_dir.entries()
    with scratch_scope(spark):
        result = checkpoint_and_clean_up(
            spark, lambda: materialize(spark.range(5)).filter("id > 3")
        )
        assert len(checkpoint_dir.entries()) == len(initial_entries) + 1
        assert_rows_equal(result.rows, [(4,)])
    assert checkpoint_dir.entries() == initial_entries


def test_checkpoint_uses_shared_dir_and_deletes_previous_checkpoint(spark):
    first = Checkpoint(spark.range(5), total=F.sum("id"))
    first_dir = first.rows.inputFiles()[0].rpartition("/")[0]
    assert Folder(spark, first_dir).overlaps(
        Folder(spark, spark.conf.get("spark.checkpoint.dir"))
    )
    second = first.advance(first.rows.filter("id > 2"), total=F.sum("id"))
    assert (first.totals, second.totals) == ({"total": 10}, {"total": 7})
    assert not Folder(spark, first_dir).exists()
    assert_rows_equal(second.rows, [(3,), (4,)])


def test_checkpoint_writes_and_counts_rows_once_on_task_retry(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(30_000, numPartitions=2).mapInArrow(fail_first_attempt, "id long")
    checkpoint = Checkpoint(df, n_rows=F.count("*"))
    assert checkpoint.totals["n_rows"] == checkpoint.rows.count() == 30_000


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cleanup_preserves_non_temporary_dirs(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        folder.create_temporary()
    folder.remove_temporary()
    delete_scratch_dirs(spark, str(tmp_path))
    assert tmp_path.exists()
