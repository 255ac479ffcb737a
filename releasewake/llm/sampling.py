"""Sample training data within a fixed size budget, regardless of corpus size."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CLASSES = 1_000

# Bucket boundaries grow by about 4%, so a 63-bit hash yields roughly 1,000 buckets.
_BUCKETS_PER_DOUBLING = 16


def sample_condition(
    df: DataFrame, key: Column, size: Column, budget: int, label: Column | None = None
) -> Column:
    """Return a predicate that selects a random sample with a total ``size`` of at most ``budget``.

    Rows are hashed by ``key`` into geometrically growing buckets. One pass computes the bucket
    sizes, then buckets are selected from the smallest up whenever they fit. The sample is therefore
    deterministic, includes all rows if they fit, and skips oversized keys. With a ``label``, the
    budget is split evenly across its classes (at most `MAX_CLASSES`) and null labels are excluded.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(key, F.lit("sample")), 1)
    bucket = F.floor(F.log2(key_hash + 1.0) * _BUCKETS_PER_DOUBLING)
    class_col = F.lit("") if label is None else label.cast("string")
    classes = (
        df.filter(class_col.isNotNull())
        .groupBy(class_col.alias("name"), bucket.alias("lot"))
        .agg(F.sum(F.coalesce(size, F.lit(0))).alias("size"))
        .groupBy("name")
        .agg(F.sort_array(F.collect_list(F.struct("lot", "size"))))
        .orderBy("name")
        .take(MAX_CLASSES + 1)
    )
    if len(classes) > MAX_CLASSES:
        raise ValueError(
            f"A sample cannot be shared by more than {MAX_CLASSES} classes."
        )
    used_budget = defaultdict(int)
    selected_buckets = []
    for class_name, buckets in classes:
        for bucket_id, bucket_size in buckets:
            if used_budget[class_name] + bucket_size <= budget // len(classes):
                used_budget[class_name] += bucket_size
                selected_buckets.append(f"{bucket_id} {class_name}")
    return class_col.isNotNull() & F.concat_ws(" ", bucket, class_col).isin(
        selected_buckets
    )
