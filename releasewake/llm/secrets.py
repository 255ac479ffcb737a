"""Detect and redact credentials, including multi-part credentials.

Strong matches are always reported. Weak matches, such as a username, an address or a random-looking
string, are harmless alone and are reported only when a secret appears near an identifier or
endpoint in the same paragraph. Matches are linked by a sort-merge interval join within each row,
which avoids both a shuffle and pairwise comparisons. Only built-in Spark functions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.llm.corpus import Corpus
from releasewake.llm.expressions import (
    bind,
    null_to_empty,
    running_max,
    running_sum,
    extract_span_texts,
    with_struct_fields,
)

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 200
MASK = "[REDACTED]"


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of credential part.

    Attributes:
        pattern: A Java regular expression. Its leftmost non-overlapping matches are used.
        value_group: The capture group containing the sensitive value, which must end the match.
        min_length: Matches with a shorter value are dropped.
        value_pattern: If set, matches whose value does not contain this pattern are dropped.
    """

    kind: str
    role: str
    pattern: str
    is_strong: bool = False
    value_group: int = 0
    min_length: int = 1
    value_pattern: str | None = None


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        is_strong=True,
        value_group=2,
        min_length=6,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", is_strong=True),
    Detector("hex", SECRET, r"[0-9a-f]{24,}", is_strong=True),
    Detector(
        "random_key",
        SECRET,
        r"(?<![\w+/.-])(?!//)[\w+/-]{32,}={0,2}",
        value_pattern=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*\d)",
    ),
    Detector(
        "passphrase",
        SECRET,
        rf"""(?i)p(?<![a-z]p)(?:wd|in|ass(?:word|wd|phrase)?){_ASSIGNMENT_PATTERN}([^\s"',;\[][^\s"',;]*)""",
        value_group=1,
        min_length=3,
    ),
    Detector(
        "url_password", SECRET, r"://[^\s:/@]*+:([^\s/@\[]++)(?=@)", value_group=1
    ),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|(?:u|client_?|app_?|account_?|key_?)id)"
        rf"{_ASSIGNMENT_PATTERN}([\w.@+-]+)",
        value_group=1,
    ),
    Detector("url", ENDPOINT, r"""(?<!\w)[a-z][a-z0-9+]{1,20}://[^\s"'<>]+"""),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w.-]++(?::\d+)?+)(?!:/)",
        value_group=1,
    ),
)

_SCOPE_BREAK = Detector("blank_line", "scope", r"\n[\t\r\x20]*\n")
# Offset each paragraph by more than any text's length so spans never link across paragraphs.
_SCOPE_WIDTH = 2**33


def find_secret_spans(
    text: Column | str,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
) -> Column:
    """Return the credential spans in the full text, sorted by start offset, then detector order.

    Each span has ``kind``, ``role``, ``is_strong``, ``is_linked`` and the code point offsets
    ``start``, ``end`` (exclusive) and ``value_start``. A span is linked if a complementary span is
    within ``reach`` code points with no blank line between them. Weak spans are dropped if they are
    unlinked or contained in a strong span. A null text has no spans.
    """

    def scan(full_text: Column) -> Column:
        # Weak identifiers and endpoints only matter if the text contains a secret.
        primary = [d for d in detectors if d.is_strong or d.role == SECRET]
        secondary = [*(d for d in detectors if d not in primary), _SCOPE_BREAK]
        ranks = {
            detector: rank for rank, detector in enumerate([*detectors, _SCOPE_BREAK])
        }

        def run_detectors(selected: Sequence[Detector]) -> Column:
            return F.concat(*(_find_matches(full_text, d, ranks[d]) for d in selected))

        def link_with_secondary(primary_spans: Column) -> Column:
            sorted_spans = F.sort_array(
                F.concat(primary_spans, run_detectors(secondary))
            )
            linked = bind(
                sorted_spans, lambda spans: _link_credential_parts(spans, reach)
            )
            return F.when(F.size(primary_spans) > 0, linked).otherwise(F.array())

        return bind(run_detectors(primary), link_with_secondary)

    return bind(null_to_empty(text), scan)


def redact_spans(text: Column | str, spans: Column, mask: str = MASK) -> Column:
    """Replace secret and identifier values with ``mask``, merging overlapping spans."""
    text = F.col(text) if isinstance(text, str) else text

    def make_span(start: Column, end: Column) -> Column:
        return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))

    def apply_mask(value_spans: Column) -> Column:
        gaps = F.zip_with(
            F.concat(F.array(F.lit(0)), running_max(value_spans["end"])),
            F.concat(value_spans["start"], F.array(F.length(text))),
            make_span,
        )
        unmasked_spans = F.filter(
            gaps,
            lambda gap, i: (gap["start"] < gap["end"])
            | (i == 0)
            | (i == F.size(value_spans)),
        )
        masked = F.array_join(extract_span_texts(text, unmasked_spans), mask)
        return F.when(F.size(value_spans) > 0, masked).otherwise(text)

    sensitive = F.filter(spans, lambda span: span["role"] != ENDPOINT)
    value_spans = F.transform(
        sensitive, lambda span: make_span(span["value_start"], span["end"])
    )
    return bind(F.sort_array(value_spans), apply_mask)


def scan_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Add a ``secrets`` column by applying `find_secret_spans` to ``text``. Keep duplicate rows."""
    return with_struct_fields(
        docs, F.struct(find_secret_spans("text", detectors, reach).alias("secrets"))
    )


def redact_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
    mask: str = MASK,
) -> DataFrame:
    """Mask credentials in ``text``, leaving nulls and texts without credentials unchanged."""
    redacted_text = redact_spans(
        "text", find_secret_spans("text", detectors, reach), mask
    )
    return docs.withColumn("text", redacted_text)


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the strong matches."""

    def filter_spans(condition: Callable[[Column], Column]) -> Column:
        return F.filter("secrets", condition)

    def count_spans(kind: str) -> Column:
        return (
            F.size(filter_spans(lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return scan_secrets(Corpus(spark, data_dir).documents).select(
        "doc_id",
        *(count_spans(detector.kind) for detector in DETECTORS if detector.is_strong),
        F.sha2(format_spans(filter_spans(lambda span: span["is_strong"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_spans(lambda span: span["is_linked"]))
        .cast("bigint")
        .alias("n_linked"),
    )


def _find_matches(text: Column, detector: Detector, rank: int) -> Column:
    """Return a detector's spans in order, deriving offsets from the match and gap lengths."""
    pattern = F.lit(detector.pattern)

    def to_span(candidate: Column) -> Column:
        return F.struct(
            (candidate["end"] - F.length(candidate["match"])).alias("start"),
            F.lit(rank).alias("rank"),
            candidate["end"].alias("end"),
            (candidate["end"] - F.length(candidate["value"])).alias("value_start"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.role).alias("role"),
            F.lit(detector.is_strong).alias("is_strong"),
        )

    def has_valid_value(candidate: Column) -> Column:
        has_min_length = F.length(candidate["value"]) >= detector.min_length
        value_pattern = detector.value_pattern
        return (
            has_min_length & candidate["value"].rlike(value_pattern)
            if value_pattern
            else has_min_length
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = running_sum(
            F.zip_with(gaps, matches, lambda gap, m: F.length(gap) + F.length(m))
        )
        values = F.regexp_extract_all(text, pattern, detector.value_group)
        candidates = F.arrays_zip(matches, values, ends).cast(
            "array<struct<match: string, value: string, end: int>>"
        )
        spans = F.transform(F.filter(candidates, has_valid_value), to_span)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(F.regexp_extract_all(text, pattern, 0), locate_matches)


def _link_credential_parts(spans: Column, reach: int) -> Column:
    """Link sorted spans to nearby complementary spans and return the reportable ones.

    Secrets are complementary to identifiers and endpoints. A forward sweep finds preceding
    complements using their maximum end offset; a backward sweep finds following complements using
    their minimum start offset.
    """

    def to_scoped_interval(span: Column, scope: Column) -> Column:
        scope_offset = scope.cast("bigint") * _SCOPE_WIDTH
        side = F.when(span["role"] != _SCOPE_BREAK.role, span["role"] == SECRET)
        return _interval(scope_offset + span["start"], scope_offset + span["end"], side)

    def has_complement(intervals: Column) -> Column:
        mirrored = F.transform(
            intervals, lambda i: _interval(-i["end"], -i["start"], i["side"])
        )
        precedes_complement = bind(
            F.reverse(mirrored), lambda arr: _follows_complement(arr, reach)
        )
        return F.zip_with(
            _follows_complement(intervals, reach),
            F.reverse(precedes_complement),
            lambda a, b: a | b,
        )

    def should_report(span: Column, max_strong_end: Column) -> Column:
        return span["is_strong"] | span["is_linked"] & (
            F.nvl(max_strong_end, F.lit(0)) < span["end"]
        )

    is_break = F.transform(
        spans, lambda span: (span["role"] == _SCOPE_BREAK.role).cast("int")
    )
    link_flags = bind(
        F.zip_with(spans, running_sum(is_break), to_scoped_interval), has_complement
    )
    flagged = F.zip_with(
        spans, link_flags, lambda span, flag: span.withField("is_linked", flag)
    )
    strong_ends = running_max(
        F.transform(spans, lambda s: F.when(s["is_strong"], s["end"]))
    )
    return F.array_compact(
        F.zip_with(
            flagged,
            strong_ends,
            lambda s, end: F.when(should_report(s, end), s.dropFields("rank")),
        )
    )


def _interval(start: Column, end: Column, side: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"), side.alias("side"))


def _follows_complement(intervals: Column, reach: int) -> Column:
    def check_side(side: bool) -> Column:
        ends = running_max(
            F.transform(intervals, lambda i: F.when(i["side"] != side, i["end"]))
        )
        return F.zip_with(
            intervals,
            ends,
            lambda i, end: (i["side"] == side) & (i["start"] - end <= reach),
        )

    return F.zip_with(
        check_side(True), check_side(False), lambda a, b: (a | b).eqNullSafe(True)
    )
