"""Column expressions that extract fields from the catalog's title documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from releasewake.functions.json_text import (
    array_elements,
    members,
    parse_object,
    string_value,
    text_value,
)


def parse_title_data(payload: Column) -> Column:
    """Parse a title document's ``data`` as raw values, or null for invalid JSON or a non-object."""
    data = parse_object(payload, ["data"])["data"]
    return members(data, ["title", "episodes", "aired", "genres"])


def aired(data: Column, field_name: str) -> Column:
    """Return the ``aired.from`` or ``aired.to`` string from `parse_title_data` output, or null."""
    return string_value(members(data["aired"], [field_name])[field_name])


def extract_air_date(payload: Column) -> Column:
    """Extract the ``data.aired.from`` string from a title document, or null if there is none."""
    return aired(parse_title_data(payload), "from")


def genre_names(genres: Column) -> Column:
    """Return a document's sorted, distinct genre names, or an empty array if there are none."""
    raw_names = F.transform(
        array_elements(genres), lambda genre: members(genre, ["name"])
    )["name"]
    names = F.transform(raw_names, text_value)
    return F.coalesce(F.sort_array(F.array_distinct(F.array_compact(names))), F.array())
