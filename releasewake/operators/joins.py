"""Joins between a large fact table, whose join keys may be skewed, and a dimension table."""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    IntegralType,
    StringType,
)

from releasewake.concurrency import get_shuffle_partitions
from releasewake.sources.scratch import Checkpoint

# Session config key for the number of rows per key that a join task handles before salting applies.
ROWS_PER_SPLIT_SETTING = "spark.releasewake.join.rowsPerSplit"
DEFAULT_ROWS_PER_SPLIT = 50_000
# Session config key for the Bloom filter size. Each MiB holds 600,000 keys before the false
# positive rate exceeds about 1%.
BLOOM_FILTER_MIB_SETTING = "spark.releasewake.join.sieveMiB"
DEFAULT_BLOOM_FILTER_MIB = 8
MAX_BLOOM_FILTER_MIB = 2_048

# The number of splits per key when keys cannot be counted in advance, as in a stream.
FALLBACK_SPLITS = 16

# Keys are counted in _SLOTS_PER_TASK hash slots per shuffle task. The target split size is at least
# 1 / _SPLITS_PER_TASK of the average rows per task.
_SLOTS_PER_TASK = 64
_SPLITS_PER_TASK = 16
_BITS_PER_KEY = 3
_WORDS_PER_ROW = 64
_WORDS_PER_MIB = 2**17
# Values of these types are deterministic across task retries; a floating-point sum may not be.
_DETERMINISTIC_TYPES = (StringType, IntegralType, BooleanType, DateType, BinaryType)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table's size is within ``spark.sql.autoBroadcastJoinThreshold``. Runs no job."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    max_bytes = int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= max_bytes
    )


def splits_needed(spark: SparkSession, n_rows: Column) -> Column:
    """Return the number of tasks across which to split a key with ``n_rows`` rows."""
    n_splits = F.ceil(n_rows / _rows_per_split(spark))
    return F.least(n_splits, F.lit(4 * get_shuffle_partitions(spark))).cast("int")


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
    count_keys: bool = True,
) -> DataFrame:
    """Join facts to a dimension with few rows per key, without sending a hot key to a single task.

    The dimension is broadcast if it fits the threshold. Otherwise this is a salted shuffle join:
    the facts of each hot key are spread across several tasks and its dimension rows are replicated
    to each. Detecting hot keys takes an extra pass over the facts' key columns. The salt is a hash
    of the row contents, so select the needed columns first.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        skewed_like: A table with the same hot keys as ``facts`` that is cheaper to compute.
        count_keys: If false, skip the extra pass and split every key `FALLBACK_SPLITS` ways,
            leaving any remaining skew to adaptive query execution.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how!r} join.")
    keys = [keys] if isinstance(keys, str) else list(keys)
    if not keys:
        raise ValueError("A lookup needs at least one key.")
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), keys, how)
    hot_slots = (
        _find_hot_slots(skewed_like or facts, keys)
        if count_keys and not facts.isStreaming
        else None
    )
    salted = _salt_facts(facts, hot_slots, keys)
    return salted.join(
        _replicate_dimension(dimension, hot_slots, keys), [*keys, "_split"], how
    ).drop("_split")


@contextmanager
def repeated_lookup(
    facts: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Prepare facts for repeated inner `lookup` joins, each of which shuffles only its dimension.

    Yields a function that joins the facts to a dimension. The facts are cached in their join
    partitions and backed by a scratch table, from which partitions are rebuilt after executor loss.
    """
    spark, keys = facts.sparkSession, [key]
    checkpoint = Checkpoint(facts, n_rows=F.count("*"))
    hot_slots = Checkpoint(_find_hot_slots(checkpoint.rows, keys), n_slots=F.count("*"))
    is_skewed = hot_slots.totals["n_slots"] > 0
    join_keys = [key, "_split"] if is_skewed else keys
    n_full_partitions = checkpoint.totals["n_rows"] // _rows_per_split(spark)
    n_partitions = min(
        max(n_full_partitions, spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )
    salted = (
        _salt_facts(checkpoint.rows, hot_slots.rows, keys)
        if is_skewed
        else checkpoint.rows
    )
    cached = (
        salted.repartition(n_partitions, *join_keys)
        .sortWithinPartitions(join_keys)
        .persist()
    )

    def join_dimension(dimension: DataFrame) -> DataFrame:
        replicated = (
            _replicate_dimension(dimension, hot_slots.rows, keys)
            if is_skewed
            else dimension
        )
        return cached.join(
            replicated.repartition(n_partitions, *join_keys).hint("merge"), join_keys
        ).drop("_split")

    try:
        yield join_dimension
    finally:
        cached.unpersist()
        checkpoint.discard()
        hot_slots.discard()


def prefilter_by_broadcast(facts: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop facts whose key is not in ``keys_df``, but only if those keys fit in a broadcast.

    This is only an optimization: a later join must still do the actual filtering.
    """
    keys_df = keys_df.select(key)
    return (
        facts.join(F.broadcast(keys_df), key, "left_semi")
        if fits_broadcast(keys_df)
        else facts
    )


def bloom_prefilter(
    facts: DataFrame,
    keys_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left_semi",
) -> DataFrame:
    """Prefilter like `prefilter_by_broadcast`, with a Bloom filter if ``keys_df`` is too large.

    The Bloom filter is sized by `BLOOM_FILTER_MIB_SETTING`, built in one pass over ``keys_df`` and
    broadcast. It allows some false positives. ``left_anti`` returns exactly the facts that the
    filter rejects.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    keys_df = keys_df.select(keys)
    if fits_broadcast(keys_df):
        return facts.join(F.broadcast(keys_df), keys, how)
    row_idx, word_idx, mask = _bloom_position(keys_df, keys)
    words_sql = ", ".join(
        f"bit_or(if(word = {n}, bits, 0))" for n in range(_WORDS_PER_ROW)
    )
    positions = keys_df.select(
        row_idx.alias("_row"), word_idx.alias("word"), mask.alias("bits")
    )
    bitmap = positions.groupBy("_row").agg(
        F.expr(f"array({words_sql})").alias("_words")
    )
    row_idx, word_idx, mask = _bloom_position(facts, keys)
    might_contain = (row_idx == F.col("_row")) & (
        F.get("_words", word_idx).bitwiseAND(mask) == mask
    )
    return facts.join(F.broadcast(bitmap), might_contain, how)


def _bloom_position(df: DataFrame, keys: list[str]) -> tuple[Column, Column, Column]:
    """Return a key's Bloom filter row index, word index within that row, and bit mask."""
    key_hash, mask = _key_hash(df, keys), F.lit(0)
    for n in range(1, _BITS_PER_KEY + 1):
        bit_idx = F.shiftrightunsigned(key_hash, 64 - 6 * n).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_idx)
        )
    word_idx = F.pmod(key_hash, F.lit(_bloom_word_count(df.sparkSession))).cast("int")
    return F.floor(word_idx / _WORDS_PER_ROW), word_idx % _WORDS_PER_ROW, mask


def _bloom_word_count(spark: SparkSession) -> int:
    size_mib = int(
        spark.conf.get(BLOOM_FILTER_MIB_SETTING, str(DEFAULT_BLOOM_FILTER_MIB))
    )
    if not 1 <= size_mib <= MAX_BLOOM_FILTER_MIB:
        raise ValueError(
            f"{BLOOM_FILTER_MIB_SETTING} must be from 1 to {MAX_BLOOM_FILTER_MIB}."
        )
    return size_mib * _WORDS_PER_MIB


def _rows_per_split(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_SPLIT_SETTING, str(DEFAULT_ROWS_PER_SPLIT)))


def _key_hash(df: DataFrame, keys: list[str]) -> Column:
    """Hash the join keys, casting integers to long so that their width does not affect the hash."""
    is_integer = {
        key: isinstance(df.schema[key].dataType, IntegralType) for key in keys
    }
    return F.xxhash64(
        *(F.col(key).cast("long") if is_integer[key] else key for key in keys)
    )


def _slot(df: DataFrame, keys: list[str]) -> Column:
    n_slots = _SLOTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    return F.pmod(_key_hash(df, keys), F.lit(n_slots))


def _find_hot_slots(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Return each hash ``_slot`` that has too many rows for one task, with its ``_splits`` count.

    This includes the slot of every hot key. The number of slots depends only on the number of
    shuffle partitions, so the counts are cheap to shuffle and the result is safe to broadcast.
    """
    spark = facts.sparkSession
    min_split_rows = F.col("total") / (_SPLITS_PER_TASK * get_shuffle_partitions(spark))
    n_splits = F.ceil(
        F.col("count") / F.greatest(min_split_rows, F.lit(_rows_per_split(spark)))
    )
    return (
        facts.dropna(subset=keys)
        .groupBy(_slot(facts, keys).alias("_slot"))
        .count()
        .agg(
            F.sum("count").alias("total"), F.collect_list(F.struct("*")).alias("slots")
        )
        .select("total", F.inline("slots"))
        .select("_slot", n_splits.cast("int").alias("_splits"))
        .filter(F.col("_splits") > 1)
    )


def _with_split_counts(
    df: DataFrame, hot_slots: DataFrame | None, keys: list[str]
) -> DataFrame:
    if hot_slots is None:
        return df.withColumn("_splits", F.lit(FALLBACK_SPLITS))
    with_slot = df.withColumn("_slot", _slot(df, keys))
    return (
        with_slot.join(F.broadcast(hot_slots), "_slot", "left")
        .drop("_slot")
        .fillna(1, ["_splits"])
    )


def _salt_facts(
    facts: DataFrame, hot_slots: DataFrame | None, keys: list[str]
) -> DataFrame:
    """Add a ``_split`` salt to each fact that is deterministic across task retries.

    Hashing the row contents spreads a key that arrives in a single partition, and hashing the
    partition ID spreads exact duplicates. Rows with a null key never match, so any salt will do.
    """
    hash_cols = [
        field.name
        for field in facts.schema
        if isinstance(field.dataType, _DETERMINISTIC_TYPES)
    ]
    row_hash = F.hash(
        F.spark_partition_id(), *(f"`{name.replace('`', '``')}`" for name in hash_cols)
    )
    has_null_key = F.greatest(F.lit(False), *(F.isnull(key) for key in keys))
    salt = F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, F.col("_splits")))
    return (
        _with_split_counts(facts, hot_slots, keys)
        .withColumn("_split", salt)
        .drop("_splits")
    )


def _replicate_dimension(
    dimension: DataFrame, hot_slots: DataFrame | None, keys: list[str]
) -> DataFrame:
    """Replicate each dimension row for every ``_split`` salt of its key."""
    salts = F.explode(F.sequence(F.lit(0), F.col("_splits") - 1))
    return (
        _with_split_counts(dimension, hot_slots, keys)
        .withColumn("_split", salts)
        .drop("_splits")
    )
