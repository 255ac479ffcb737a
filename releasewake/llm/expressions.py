"""Column expression helpers for per-row arrays and spans, evaluated entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MergeFunction = Callable[[Column, Column], Column]

_SCAN_BLOCK_SIZE = 128
_TEXT_BLOCK_SIZE = 512


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names.

    The struct is evaluated once per row, however many downstream filters and projections use it.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    other_cols = [
        f"`{name.replace('`', '``')}`" for name in df.drop(*field_names).columns
    ]
    return df.select(*other_cols, F.inline(F.array(struct_col)))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return F.get(F.transform(F.array(value), lambda bound: func(bound)), 0)


def chunk_array(values: Column, size: int) -> Column:
    """Split an array into consecutive chunks of ``size`` elements; the last is shorter or empty."""

    def split_chunks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(size))
        return F.transform(starts, lambda start: F.slice(array, start, size))

    return bind(values, split_chunks)


def prefix_scan(values: Column, zero: Column, merge: MergeFunction) -> Column:
    """Compute an inclusive prefix scan using an associative ``merge`` with identity ``zero``.

    Appending to an array copies it, so the elements are scanned in small blocks.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_merged(acc: Column, item: Column) -> Column:
            return F.concat(acc, F.array(merge(F.element_at(acc, -1), item)))

        return F.aggregate(items, F.array(initial), append_merged)

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, zero, merge))
        prefixes = F.slice(scan(totals, zero), 1, F.size(blocks))
        return F.zip_with(
            blocks,
            prefixes,
            lambda block, prefix: F.slice(scan(block, prefix), 2, _SCAN_BLOCK_SIZE),
        )

    return F.flatten(bind(chunk_array(values, _SCAN_BLOCK_SIZE), scan_blocks))


def running_sum(values: Column) -> Column:
    """Return the cumulative sum of an integer array."""
    return prefix_scan(values, F.lit(0), lambda acc, value: acc + value)


def running_max(values: Column) -> Column:
    """Return the cumulative maximum of an integer array; null until the first non-null value."""
    return prefix_scan(
        values.cast("array<bigint>"),
        F.lit(None).cast("bigint"),
        lambda acc, value: F.greatest(acc, value),
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, given by ``start`` and exclusive ``end`` in code points.

    Locating a code point requires a linear scan from the start of the string, so spans are
    extracted from small blocks of the text.
    """

    def extract_span(blocks: Column, span: Column) -> Column:
        first, last = (
            (span[field] / _TEXT_BLOCK_SIZE).cast("int") for field in ("start", "end")
        )
        block_text = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return F.substring(
            block_text,
            span["start"] % _TEXT_BLOCK_SIZE + 1,
            span["end"] - span["start"],
        )

    return bind(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_TEXT_BLOCK_SIZE}}}"), 0),
        lambda blocks: F.transform(spans, lambda span: extract_span(blocks, span)),
    )
