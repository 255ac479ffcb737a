"""Validation of raw deliveries, given as one ``line_id, year, month, line`` table per source."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from releasewake.concurrency import run_in_parallel
from releasewake.functions.json_text import (
    boolean_value,
    integer_value,
    is_blank,
    json_type,
    deduplicate_keys,
    string_value,
    top_level_fields,
)
from releasewake.sources.jsonlines import parse_lines
from releasewake.sources.outputs import JobOutput, checksum
from releasewake.sources.schemas import ARCHIVES, BIGINT, BOOLEAN, columns_of_type
from releasewake.sources.scratch import Checkpoint, create_scratch_dir
from releasewake.sources.tables import TableReader

LOADED_VERDICTS = ("ok", "mistyped")
QUARANTINED_VERDICTS = ("malformed", "unkeyed")


def _with_json_fields(lines: DataFrame) -> DataFrame:
    """Add each line's top-level ``fields``; null unless the line is a complete JSON object."""
    parsed = lines.withColumn("fields", top_level_fields(F.col("line")))
    return parsed.withColumn("fields", deduplicate_keys(F.col("fields")))


def validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add each line's ``verdict`` and ``bad_fields``, the sorted names of fields of the wrong type.

    The verdict is the first that applies: ``blank``; ``malformed`` (not a complete JSON object);
    ``unkeyed`` (``id`` or ``subreddit`` is not a non-empty string); ``mistyped``; ``ok``.
    """

    def has_type_mismatch(field: Column) -> Column:
        key, value = field["key"], field["value"]
        return (
            F.when(value.isNull(), False)
            .when(
                key.isin(columns_of_type(schema, BIGINT)), integer_value(value).isNull()
            )
            .when(
                key.isin(columns_of_type(schema, BOOLEAN)),
                boolean_value(value).isNull(),
            )
            .otherwise(False)
        )

    def is_nonempty_string(key: str) -> Column:
        value = F.get(F.filter("fields", lambda field: field["key"] == key), 0)["value"]
        return F.coalesce(string_value(value) != "", F.lit(False))

    bad_fields = F.coalesce(
        F.sort_array(F.filter("fields", has_type_mismatch)["key"]), F.array()
    )
    verdict = (
        F.when(is_blank(F.col("line")), "blank")
        .when(F.col("fields").isNull(), "malformed")
        .when(~(is_nonempty_string("id") & is_nonempty_string("subreddit")), "unkeyed")
        .when(F.size("bad_fields") > 0, "mistyped")
        .otherwise("ok")
    )
    validated = _with_json_fields(lines).withColumn("bad_fields", bad_fields)
    return validated.select(*lines.columns, verdict.alias("verdict"), "bad_fields")


def load_delivery(lines: DataFrame, schema: StructType, output_dir: str) -> DataFrame:
    """Split a delivery into ``records`` and ``quarantine`` tables, and return the validated lines.

    Loadable lines become typed records with their bad fields set to null. Malformed and unkeyed
    lines are quarantined with their raw text and verdict so they can be fixed and redelivered.
    Rerun the job to resume an interrupted load.
    """
    checkpoint = Checkpoint(validate_lines(lines, schema), checksum=checksum())
    validated = checkpoint.rows
    output = JobOutput(lines.sparkSession, output_dir, "delivery", checkpoint.totals)
    accepted = validated.filter(F.col("verdict").isin(*LOADED_VERDICTS))
    rejected = validated.filter(F.col("verdict").isin(*QUARANTINED_VERDICTS))
    run_in_parallel(
        lines.sparkSession,
        [
            partial(output.table, "records", parse_lines(accepted, schema)),
            partial(output.table, "quarantine", rejected.drop("bad_fields")),
        ],
    )
    return validated


def delivery_validation(
    deliveries: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Run `load_delivery` for each source in ``output_dir/<source>``; return a verdict per line."""

    def load_source(source: str) -> DataFrame:
        validated = load_delivery(
            deliveries[source], ARCHIVES[source], f"{output_dir}/{source}"
        )
        return validated.select(
            F.lit(source).alias("source"), "line_id", "verdict", "bad_fields"
        )

    spark = next(iter(deliveries.values())).sparkSession
    verdicts = run_in_parallel(
        spark, [partial(load_source, source) for source in deliveries]
    )
    return reduce(DataFrame.unionByName, verdicts)


def schema_drift_report(deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Report each field and JSON type, its first and last month, and whether the field is declared.

    Months are encoded as ``year * 100 + month``.
    """
    year_month = F.col("year") * 100 + F.col("month")
    reports = (
        _with_json_fields(lines)
        .select(year_month.alias("folder"), F.inline_outer("fields"))
        .filter(F.col("key").isNotNull())
        .groupBy(
            F.col("key").alias("field"), json_type(F.col("value")).alias("json_type")
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.min("folder").alias("first_month"),
            F.max("folder").alias("last_month"),
        )
        .select(
            F.lit(source).alias("source"),
            "*",
            F.col("field").isin(ARCHIVES[source].names).alias("declared"),
        )
        for source, lines in deliveries.items()
    )
    return reduce(DataFrame.unionByName, reports)


def run_delivery_validation(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Validate the deliveries, load the accepted lines and return every line's verdict."""
    return delivery_validation(
        TableReader(spark, data_dir).deliveries, store or create_scratch_dir(spark)
    )


def run_schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the raw records over time."""
    return schema_drift_report(TableReader(spark, data_dir).deliveries)
