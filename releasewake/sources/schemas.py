"""Explicit schemas for all inputs. Schemas are never inferred, and every field is nullable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
STRING = StringType()


def _build_schema(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def columns_of_type(schema: StructType, data_type: DataType) -> list[str]:
    """Return the names of the schema's columns with the given data type."""
    return [field.name for field in schema if field.dataType == data_type]


# Archive schemas: the post or comment fields, followed by the partition columns.
SUBMISSIONS = _build_schema(
    {
        "archived": BOOLEAN,
        "author": STRING,
        "author_flair_css_class": STRING,
        "author_flair_text": STRING,
        "created": BIGINT,
        "created_utc": STRING,
        "distinguished": STRING,
        "domain": STRING,
        "downs": BIGINT,
        "edited": BOOLEAN,
        "from": STRING,
        "from_id": STRING,
        "from_kind": STRING,
        "gilded": BIGINT,
        "hide_score": BOOLEAN,
        "id": STRING,
        "is_self": BOOLEAN,
        "link_flair_css_class": STRING,
        "link_flair_text": STRING,
        "media": STRING,
        "name": STRING,
        "num_comments": BIGINT,
        "over_18": BOOLEAN,
        "permalink": STRING,
        "quarantine": BOOLEAN,
        "retrieved_on": BIGINT,
        "saved": BOOLEAN,
        "score": BIGINT,
        "secure_media": STRING,
        "selftext": STRING,
        "stickied": BOOLEAN,
        "subreddit": STRING,
        "subreddit_id": STRING,
        "thumbnail": STRING,
        "title": STRING,
        "ups": BIGINT,
        "url": STRING,
        "year": INT,
        "month": INT,
    }
)
COMMENTS = _build_schema(
    {
        "archived": BOOLEAN,
        "author": STRING,
        "author_flair_css_class": STRING,
        "author_flair_text": STRING,
        "body": STRING,
        "controversiality": BIGINT,
        "created_utc": STRING,
        "distinguished": STRING,
        "downs": BIGINT,
        "edited": STRING,
        "gilded": BIGINT,
        "id": STRING,
        "link_id": STRING,
        "name": STRING,
        "parent_id": STRING,
        "retrieved_on": BIGINT,
        "score": BIGINT,
        "score_hidden": BOOLEAN,
        "subreddit": STRING,
        "subreddit_id": STRING,
        "ups": BIGINT,
        "year": INT,
        "month": INT,
    }
)

RELEASES = _build_schema({"subreddit": STRING, "year": INT, "month": INT, "day": INT})
TITLES = _build_schema({"subreddit": STRING, "title_id": BIGINT})
TITLE_DOCS = _build_schema({"title_id": BIGINT, "payload": STRING})
DELIVERY_LINES = _build_schema(
    {"line_id": BIGINT, "year": INT, "month": INT, "line": STRING}
)

ARCHIVES = {"submissions": SUBMISSIONS, "comments": COMMENTS}
SOURCES = tuple(ARCHIVES)
PARTITION_COLUMNS = ("year", "month")
