"""Running aggregates and top-k selection that avoid processing a large group in a single task.

A window function sends its whole group to one task. For unbounded groups, the running aggregates
here take a ``band``: a low-cardinality range bucket expression that is non-decreasing in the sort
order. Each band is scanned independently, and only one total per band is combined across bands.
The sort key must be unique within a group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

Order = Sequence[Column | str]

_BANDS_PER_E_FOLD = 256
_BANDS_PER_TIE = 64
_SECONDS_PER_BAND = 30 * 86_400


def magnitude_band(value: Column) -> Column:
    """Bucket numbers of any magnitude into log-scale bands about 0.4% wide, and at least 0.004."""
    number = value.cast("double")
    return F.floor(F.signum(number) * F.log1p(F.abs(number)) * _BANDS_PER_E_FOLD)


def tie_band(count: Column, tiebreak_col: str) -> Column:
    """Return a band for ordering by a count with many ties, split by a hash of ``tiebreak_col``."""
    return F.struct(
        count.alias("count"),
        F.pmod(F.hash(tiebreak_col), F.lit(_BANDS_PER_TIE)).alias("tie"),
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based ``position``.

    Spark also applies this limit before the shuffle, so a group's task gets at most ``k`` rows
    from each input partition.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def sum_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: Column,
    alias: str,
    band: Column | None = None,
) -> DataFrame:
    """Add the running sum of ``value`` over the group's preceding rows; 0 for the first row."""
    scan_df, partials = _prefix_aggregates(df, keys, order_by, value, F.sum, band)
    total = sum(F.coalesce(partial, F.lit(0)) for partial in partials)
    return scan_df.select(*df.columns, total.alias(alias))


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: Column,
    alias: str,
    band: Column | None = None,
) -> DataFrame:
    """Add the running max of ``value`` over the group's preceding rows; null for the first row."""
    scan_df, partials = _prefix_aggregates(df, keys, order_by, value, F.max, band)
    return scan_df.select(*df.columns, F.greatest(*partials, F.lit(None)).alias(alias))


def as_of_join(
    probes: DataFrame, events: DataFrame, key: str, forward: bool = False
) -> DataFrame:
    """Add to each probe the ``event_time`` of the nearest event with the same key, if any.

    Both tables have a ``time`` in epoch seconds, and ``events`` has one row per key and time. The
    nearest event is the latest one strictly before the probe or, if ``forward`` is true, the
    earliest one at or after it. The cost stays linear even if a key is hot on both sides.
    """
    direction = -1 if forward else 1
    sort_time = direction * F.col("time")
    is_probe = F.col("_event").isNull()
    timeline = probes.unionByName(
        events.select(key, "time", sort_time.alias("_event")), allowMissingColumns=True
    )
    order_by = [sort_time, is_probe if forward else ~is_probe]
    band = F.floor(sort_time / _SECONDS_PER_BAND)
    return (
        max_before(timeline, [key], order_by, F.col("_event"), "_nearest", band)
        .filter(is_probe)
        .select(*probes.columns, (direction * F.col("_nearest")).alias("event_time"))
    )


def _preceding_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: Column,
    agg_func: Callable[[Column], Column],
    band: Column | None,
) -> tuple[DataFrame, list[Column]]:
    """Return a DataFrame and partial aggregates on it that together cover all preceding rows."""
    if band is None:
        return df, [agg_func(value).over(_preceding_window(keys, order_by))]
    banded_df = df.withColumn("_band", band)
    # Struct equality is null-safe on fields, so rows with null keys still match in the join.
    join_key = F.struct(*keys, "_band").alias("_slot")
    preceding_bands = (
        banded_df.groupBy(*keys, "_band")
        .agg(agg_func(value).alias("_total"))
        .select(
            join_key,
            agg_func(F.col("_total"))
            .over(_preceding_window(keys, ["_band"]))
            .alias("_carried"),
        )
        .dropna(subset=["_carried"])
    )
    scan_df = banded_df.select("*", join_key).join(preceding_bands, "_slot", "left")
    return scan_df, [
        F.col("_carried"),
        agg_func(value).over(_preceding_window(["_slot"], order_by)),
    ]
