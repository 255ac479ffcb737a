"""Reference data for the study: the title catalog, derived release dates and release calendar."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.functions.dates import parse_iso_date
from releasewake.functions.json_text import integer_value, string_value
from releasewake.functions.metadata import aired, genre_names, parse_title_data
from releasewake.operators.joins import lookup, prefilter_by_broadcast
from releasewake.operators.releases import release_calendar, release_metadata
from releasewake.sources.tables import TableReader


def title_catalog(title_docs: DataFrame) -> DataFrame:
    """Flatten the fetched documents into one typed row per title, for use in title selection.

    A document is ``readable`` if it is valid JSON whose ``data`` is an object. Otherwise, the
    remaining columns are null. Documents are parsed before deduplication to avoid shuffling
    the large raw payloads.
    """
    data = F.col("data")
    return (
        title_docs.select("title_id", parse_title_data(F.col("payload")).alias("data"))
        .select(
            "title_id",
            data.isNotNull().alias("readable"),
            string_value(data["title"]).alias("title"),
            integer_value(data["episodes"]).try_cast("int").alias("episodes"),
            parse_iso_date(aired(data, "from")).alias("aired_from"),
            parse_iso_date(aired(data, "to")).alias("aired_to"),
            F.when(data.isNotNull(), genre_names(data["genres"])).alias("genres"),
        )
        .distinct()
    )


def followed_titles(titles: DataFrame, title_docs: DataFrame) -> DataFrame:
    """Join each community to its title's catalog row, dropping titles that have no document."""
    catalog = title_catalog(prefilter_by_broadcast(title_docs, titles, "title_id"))
    return lookup(
        titles.select("subreddit", "title_id").distinct(), catalog, "title_id"
    )


def run_title_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed catalog from all fetched title documents."""
    return title_catalog(TableReader(spark, data_dir).title_docs)


def run_release_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each community's release date from its title's document."""
    tables = TableReader(spark, data_dir)
    return release_metadata(tables.titles, tables.title_docs)


def run_release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's release date and comparison month."""
    return release_calendar(TableReader(spark, data_dir).releases)
