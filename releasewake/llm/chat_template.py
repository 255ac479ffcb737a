"""Rendering canonical turns as training text with a loss mask, and reading such text back.

A text that quotes a control string must not be able to end its turn or forge another. So the
string's first character is written as a numeric reference, as in ``&#60;/s>``. All other text
stays as it is, and the change can be undone exactly. Only built-in functions are used.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releasewake.llm.chat_layouts import turn
from releasewake.llm.expressions import (
    bind,
    null_to_empty,
    running_sum,
    extract_span_texts,
    with_struct_fields,
)

_CHAR_REFERENCE_PREFIX = "&#"
_CONTROL_TOKEN_PATTERN = re.compile(r"<[^<>\[\]&;]+>|\[[^<>\[\]&;]+\]")


@dataclass(frozen=True)
class ChatTemplate:
    """Writes each turn as ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    Attributes:
        reserved: Further control strings of the tokenizer that texts must not contain.
        trained_roles: The roles whose texts lie under the loss mask.
    """

    turn_start: str = "<s>"
    role_end: str = "<|says|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        # Such strings cannot overlap, so none can arise where a text meets a marker.
        if not all(map(_CONTROL_TOKEN_PATTERN.fullmatch, self.controls)):
            raise ValueError(
                "A control string must be a name in angle or square brackets."
            )
        if len(set(self.controls)) < len(self.controls):
            raise ValueError("The control strings must differ.")

    @property
    def controls(self) -> tuple[str, ...]:
        """All strings that are escaped inside roles and texts."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """A text without control strings; null is read as empty."""
        escaped = null_to_empty(text)
        for plain, safe in self._replacements():
            escaped = F.replace(escaped, F.lit(plain), F.lit(safe))
        return escaped

    def unescape(self, text: Column) -> Column:
        """The inverse of `escape`."""
        for plain, safe in reversed(self._replacements()):
            text = F.replace(text, F.lit(safe), F.lit(plain))
        return text

    def render(self, turns: Column) -> Column:
        """A struct of the ``formatted`` text and its ``loss_spans``.

        There is one span for each trained turn, from ``start`` to the exclusive ``end`` in code
        points. It covers the turn's text and none of the markers.
        """

        def write(said: Column) -> Column:
            head = F.concat(
                F.lit(self.turn_start), self.escape(said["role"]), F.lit(self.role_end)
            )
            return F.struct(
                head.alias("head"),
                self.escape(said["text"]).alias("body"),
                said["role"].isin(*self.trained_roles).alias("is_trained"),
            )

        def span(written: Column, turn_end: Column) -> Column:
            end = turn_end - len(self.turn_end)
            edges = F.struct(
                (end - F.length(written["body"])).alias("start"), end.alias("end")
            )
            return F.when(written["is_trained"], edges)

        def assemble(written: Column) -> Column:
            whole = F.transform(
                written, lambda w: F.concat(w["head"], w["body"], closing)
            )
            spans = F.zip_with(written, running_sum(F.transform(whole, F.length)), span)
            return F.struct(
                F.array_join(whole, "").alias("formatted"),
                F.array_compact(spans).alias("loss_spans"),
            )

        closing = F.lit(self.turn_end)
        return bind(F.transform(turns, write), assemble)

    def parse(self, formatted: Column) -> Column:
        """The turns that a formatted text was rendered from."""

        def read(written: Column) -> Column:
            head, body = (
                F.substring_index(written, self.role_end, side) for side in (1, -1)
            )
            role = F.substring_index(head, self.turn_start, -1)
            return turn(self.unescape(role), self.unescape(body))

        split = F.split(formatted, re.escape(self.turn_end))
        return F.transform(F.array_remove(split, ""), read)

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """All text under the loss mask, unescaped, with nothing between the turns."""
        masked = extract_span_texts(formatted, loss_spans)
        return F.array_join(F.transform(masked, lambda text: self.unescape(text)), "")

    def _replacements(self) -> list[tuple[str, str]]:
        return [
            (plain, f"{_CHAR_REFERENCE_PREFIX}{ord(plain[0])};{plain[1:]}")
            for plain in (_CHAR_REFERENCE_PREFIX, *self.controls)
        ]


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    chats: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` to every row of canonical ``turns``.

    No turns give an empty text, and null turns a null one. A null role or text is empty.
    """
    return with_struct_fields(chats, template.render(F.col("turns")))


def join_parts(formatted: DataFrame) -> DataFrame:
    """One ``formatted`` text and its ``loss_spans`` per ``conv_id``, from those of each ``part``.

    This is for consumers that need each conversation whole, and it must then fit into one row.
    """

    def moved(piece: Column, end: Column) -> Column:
        def shift(span: Column, by: Column) -> Column:
            return F.struct(
                *((span[edge] + by).alias(edge) for edge in ("start", "end"))
            )

        start = end - F.length(piece["formatted"])
        return bind(
            start, lambda by: F.transform(piece["loss_spans"], lambda s: shift(s, by))
        )

    entry = F.struct(F.isnull("part"), "part", "formatted", "loss_spans")
    pieces = F.col("pieces")
    ends = running_sum(F.transform(pieces["formatted"], F.length))
    return (
        formatted.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("pieces"))
        .select(
            "conv_id",
            F.array_join(pieces["formatted"], "").alias("formatted"),
            F.flatten(F.zip_with(pieces, ends, moved)).alias("loss_spans"),
        )
    )


def audit_chats(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Add what a trainer would find in ``formatted`` and ``loss_spans``, as sizes and digests.

    ``turns_sha256`` covers each turn's role and text, both followed by a line feed, and
    ``loss_sha256`` the `ChatTemplate.trained_text`.
    """
    text = F.col("formatted")

    def summarise(turns: Column, trained: Column) -> Column:
        lines = F.transform(
            turns, lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
        )
        return F.struct(
            F.size(turns).cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length(trained).cast("bigint").alias("loss_chars"),
            F.sha2(trained, 256).alias("loss_sha256"),
            F.length(text).cast("bigint").alias("formatted_chars"),
        )

    trained = template.trained_text(text, F.col("loss_spans"))
    summary = bind(
        template.parse(text), lambda turns: bind(trained, lambda t: summarise(turns, t))
    )
    return with_struct_fields(formatted, summary)
