"""Repartition the archives by creation time, moving late and unpartitioned records to their month."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.concurrency import run_in_parallel
from releasewake.functions.dates import created_seconds, has_year_and_month, utc_date
from releasewake.operators.activity import union_sources
from releasewake.sources.schemas import PARTITION_COLUMNS, SOURCES
from releasewake.sources.scratch import create_scratch_dir
from releasewake.sources.tables import TableReader

# Fallback year and month for records with neither a valid timestamp nor an existing partition.
UNKNOWN_PARTITION = -1


def _derive_partition_columns() -> dict[str, Column]:
    created_date = utc_date(created_seconds())
    return {
        name: F.coalesce(
            part, F.when(has_year_and_month(), F.col(name)), F.lit(UNKNOWN_PARTITION)
        )
        for name, part in {
            "year": F.year(created_date),
            "month": F.month(created_date),
        }.items()
    }


def refile(rows: DataFrame, path: str) -> DataFrame:
    """Write an archive as Parquet partitioned by UTC creation month, overwriting existing output.

    Records without a valid timestamp keep their partition. Returns the written archive.
    """
    # The rebalance hint colocates each month's rows, but splits skewed months across several tasks.
    writer = (
        rows.withColumns(_derive_partition_columns())
        .hint("rebalance", *PARTITION_COLUMNS)
        .write
    )
    writer.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", PARTITION_COLUMNS
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repartition_archives(
    archives: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Rewrite both archives under ``output_dir`` with `refile` and return per-partition counts.

    ``n_moved`` counts the records that previously had a different partition or none, and
    ``n_untimed`` those without a valid creation timestamp.
    """
    repartitioned = run_in_parallel(
        archives["comments"].sparkSession,
        [
            partial(refile, archives[source], f"{output_dir}/{source}")
            for source in SOURCES
        ],
    )
    partition_keys = ["source", *PARTITION_COLUMNS]
    row_counts = (
        union_sources(*repartitioned, *PARTITION_COLUMNS)
        .groupBy(partition_keys)
        .count()
    )
    move_counts = (
        union_sources(
            archives["submissions"],
            archives["comments"],
            "created_utc",
            *PARTITION_COLUMNS,
        )
        .withColumn("stored", F.struct(*PARTITION_COLUMNS))
        .withColumns(_derive_partition_columns())
        .groupBy(partition_keys)
        .agg(
            F.count_if(F.col("stored") != F.struct(*PARTITION_COLUMNS)).alias(
                "n_moved"
            ),
            F.count_if(created_seconds().isNull()).alias("n_untimed"),
        )
    )
    return row_counts.withColumnRenamed("count", "n_rows").join(
        move_counts, partition_keys
    )


def run_archive_repartition(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Repartition both archives by creation time and return per-partition counts."""
    return repartition_archives(
        TableReader(spark, data_dir).archives, store or create_scratch_dir(spark)
    )
