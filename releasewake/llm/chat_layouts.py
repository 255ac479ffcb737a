"""Turning chat and instruction records of many layouts into canonical turns.

A record's layout is recognised by a fingerprint: the hash of its nested field paths. The
fingerprint selects a `Layout`, which declares where the turns are. A new layout needs only a new
declaration. Only built-in functions are used, and every record is converted on its own.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releasewake.llm.expressions import bind, null_to_empty, with_struct_fields

TURNS_SCHEMA = "array<struct<role: string, text: string>>"
MAX_DEPTH = 6
TURNS_PER_PART = 1_000

_FINGERPRINT_DIGITS = 16


def turn(role: Column, text: Column) -> Column:
    """A canonical turn; a null role or text is empty."""
    return F.struct(
        null_to_empty(role).alias("role"), null_to_empty(text).alias("text")
    )


@dataclass(frozen=True)
class FieldMapping:
    """One turn of a fixed role, whose text is in the fields at the dotted ``paths``.

    Several fields are joined by a blank line, skipping empty ones. If all are null or missing,
    there is no turn.
    """

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        """This part's turns in a parsed record."""

        def joined(texts: Column) -> Column:
            text = F.array_join(F.array_remove(texts, ""), "\n\n")
            return F.slice(F.array(turn(F.lit(self.role), text)), 1, F.size(texts))

        return bind(
            F.array_compact(
                F.array(*(_get_variant_field(record, path) for path in self.paths))
            ),
            joined,
        )


@dataclass(frozen=True)
class MessageListMapping:
    """A list of objects, each with a role and a text; null entries are skipped.

    Attributes:
        roles: The canonical name of each role that is called differently here.
        part_text: If the text is a list of parts, the field that holds each part's text.
    """

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)
    part_text: str | None = None

    @property
    def paths(self) -> tuple[str, ...]:
        """The field paths that this part reads."""
        text = f"{self.text}[].{self.part_text}" if self.part_text else self.text
        return f"{self.path}[].{self.role}", f"{self.path}[].{text}"

    def turns(self, record: Column) -> Column:
        """This part's turns in a parsed record."""

        def convert(message: Column) -> Column:
            role = _get_variant_field(message, self.role)
            text = _get_variant_field(message, self.text)
            if self.roles:
                role = F.coalesce(
                    F.try_element_at(_literal_map(self.roles), role), role
                )
            if self.part_text:
                parts = _get_variant_field(message, self.text, "array<variant>")
                text = F.array_join(
                    F.transform(parts, lambda p: _get_variant_field(p, self.part_text)),
                    "",
                )
            return turn(role, text)

        messages = _get_variant_field(record, self.path, "array<variant>")
        return F.transform(
            F.filter(messages, lambda each: ~F.is_variant_null(each)), convert
        )


@dataclass(frozen=True)
class ChatLayout:
    """Where the turns of one kind of record are, in order, and which paths may be missing."""

    name: str
    parts: Sequence[FieldMapping | MessageListMapping]
    optional: Sequence[str] = ()

    @property
    def paths(self) -> set[str]:
        """All field paths that the layout reads."""
        return {path for part in self.parts for path in part.paths}

    def fingerprints(self) -> Iterator[str]:
        """One fingerprint for each choice of the optional paths."""
        for n_missing in range(len(self.optional) + 1):
            for missing in combinations(self.optional, n_missing):
                listed = "\n".join(sorted(self.paths.difference(missing)))
                yield hashlib.sha256(listed.encode()).hexdigest()[:_FINGERPRINT_DIGITS]


_SYSTEM = FieldMapping("system", ("system",))

LAYOUTS = (
    ChatLayout(
        "messages",
        [_SYSTEM, MessageListMapping("messages", "role", "content")],
        ["system"],
    ),
    ChatLayout(
        "message_parts",
        [_SYSTEM, MessageListMapping("messages", "role", "content", part_text="text")],
        ["system"],
    ),
    ChatLayout(
        "speakers",
        [
            _SYSTEM,
            MessageListMapping(
                "conversations", "from", "value", dict(human="user", gpt="assistant")
            ),
        ],
        ["system"],
    ),
    ChatLayout(
        "nested_dialog",
        [MessageListMapping("dialog.turns", "author.role", "content.text")],
    ),
    ChatLayout(
        "instruction",
        [
            _SYSTEM,
            FieldMapping("user", ("instruction", "input")),
            FieldMapping("assistant", ("output",)),
        ],
        ["system", "input"],
    ),
    ChatLayout(
        "instruction_context",
        [
            FieldMapping("user", ("instruction", "context")),
            FieldMapping("assistant", ("response",)),
        ],
        ["context"],
    ),
    ChatLayout(
        "prompt_completion",
        [
            _SYSTEM,
            FieldMapping("user", ("prompt",)),
            FieldMapping("assistant", ("completion",)),
        ],
        ["system"],
    ),
    ChatLayout(
        "question_answer",
        [FieldMapping("user", ("question",)), FieldMapping("assistant", ("answer",))],
    ),
)


def field_paths(record: Column) -> Column:
    """The sorted, distinct paths to a variant's values, such as ``messages[].role``.

    Empty lists and objects have no paths, and whatever lies `MAX_DEPTH` steps deep is a value.
    """

    def node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def children(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        members = F.transform(
            F.map_entries(F.try_variant_get(value, "$", "map<string, variant>")),
            lambda entry: node(F.concat_ws(".", path, entry["key"]), entry["value"]),
        )
        elements = F.transform(
            F.try_variant_get(value, "$", "array<variant>"),
            lambda element: node(F.concat_ws("", path, F.lit("[]")), element),
        )
        return F.coalesce(members, elements, F.array(parent))

    leaves = F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_DEPTH)),
        F.array(node(F.lit(None).cast("string"), record)),
        lambda level, _: F.flatten(F.transform(level, children)),
    )
    return F.sort_array(F.array_distinct(F.array_compact(leaves["path"])))


def normalize_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add ``schema_fingerprint``, ``paths``, ``layout`` and ``turns`` to rows of a JSON ``record``.

    The layout is selected by the fingerprint of those paths that any layout reads, so ids and
    other metadata do not matter. Nothing is guessed: a record that mixes layouts or fits none
    gets a null layout and null turns, and so does one that is null, is not JSON or repeats a key.
    """
    selected = _layout_by_fingerprint(layouts)
    known = F.lit(sorted(set().union(*(layout.paths for layout in layouts))))

    def convert(record: Column, paths: Column, name: Column) -> Column:
        mapped = [
            F.when(
                name == layout.name,
                F.concat(*(part.turns(record) for part in layout.parts)),
            )
            for layout in layouts
        ]
        return F.struct(
            _schema_fingerprint(paths).alias("schema_fingerprint"),
            paths.alias("paths"),
            name.alias("layout"),
            F.coalesce(*mapped).alias("turns"),
        )

    def recognise(record: Column, paths: Column) -> Column:
        name = F.try_element_at(
            selected, _schema_fingerprint(F.array_intersect(paths, known))
        )
        return bind(name, lambda layout: convert(record, paths, layout))

    def describe(record: Column) -> Column:
        return bind(field_paths(record), lambda paths: recognise(record, paths))

    return with_struct_fields(records, bind(F.try_parse_json("record"), describe))


def count_records_by_schema(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """The ``n_records`` of each schema, which shows the layouts that are still to be declared."""
    return (
        normalize_turns(records, layouts)
        .groupBy("schema_fingerprint", "paths", "layout")
        .agg(F.count("*").alias("n_records"))
    )


def collect_turns(rows: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Rows of ``conv_id``, ``part`` and ``turns`` for rows of ``turn``, ``role`` and ``text``.

    A ``part`` covers ``turns_per_part`` turn numbers, so that no task gets all of an endless
    conversation; the formatted parts together are the formatted whole. Turns are ordered by number
    and ties by role and text. Those without a number come last, as a part with a null number.
    Repeated rows all stay, and rows without an id form one conversation.
    """
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    entry = F.struct("turn", turn(F.col("role"), F.col("text")).alias("said"))
    turns = F.sort_array(F.collect_list(entry))["said"]
    return rows.groupBy("conv_id", part).agg(turns.alias("turns"))


def _get_variant_field(value: Column, path: str, kind: str = "string") -> Column:
    return F.try_variant_get(value, f"$.{path}", kind)


def _literal_map(entries: Mapping[str, str]) -> Column:
    return F.create_map(*map(F.lit, chain.from_iterable(entries.items())))


def _schema_fingerprint(paths: Column) -> Column:
    return F.left(F.sha2(F.array_join(paths, "\n"), 256), F.lit(_FINGERPRINT_DIGITS))


def _layout_by_fingerprint(layouts: Iterable[ChatLayout]) -> Column:
    names: dict[str, str] = {}
    for layout in layouts:
        for fingerprint in layout.fingerprints():
            if names.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"{names[fingerprint]} and {layout.name} have the same fields."
                )
    return _literal_map(names)
