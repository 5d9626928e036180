"""Canonical turns rendered as training text with a loss mask, and read back. Only built-in functions."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from meterline.llm.frames import exclusive_running_sum

SEGMENT_TURNS = 1024


@dataclass(frozen=True)
class Template:
    """The text before and after a turn of each role.

    ``other_roles`` serves all remaining roles: it has the text before the role's name, between name and
    turn, and after the turn. Every marker holds one of the ``controls``, except that one role may open
    with nothing. Inside roles and texts a control gets a backslash after its first character, and one
    more if it has some there already. So no text can forge a marker, all other text stays as it is,
    and the change can be undone.
    """

    markers: Mapping[str, tuple[str, str]]
    other_roles: tuple[str, str, str]
    controls: Sequence[str]

    def __post_init__(self) -> None:
        reserved = {control[0] for control in self.controls} | {"\\"}
        if any(
            len(control) < 2 or reserved & set(control[1:]) for control in self.controls
        ):
            raise ValueError(
                "control strings need two characters or more, and must not overlap"
            )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._control_pattern(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._control_pattern(r"\\") + r"\\", "$1")

    def opening(self, role: Column) -> Column:
        before, between, _ = map(lit, self.other_roles)
        known = (
            when(role == name, marker) for name, (marker, _) in self.markers.items()
        )
        return coalesce(*known, concat(before, self.escape(role), between))

    def closing(self, role: Column) -> Column:
        known = (
            when(role == name, marker) for name, (_, marker) in self.markers.items()
        )
        return coalesce(*known, lit(self.other_roles[2]))

    def parse(self, formatted: Column) -> Column:
        """The original ``role`` and ``text`` of each turn of a formatted text."""
        closings = [
            self.other_roles[2],
            *(marker for _, marker in self.markers.values()),
        ]
        pieces = regexp_extract_all(
            formatted, lit(f"(?s).*?(?:{'|'.join(map(re.escape, closings))})"), 0
        )
        return transform(pieces, self._parse_turn)

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """The original text under the loss mask."""
        spans = transform(
            loss_spans,
            lambda span: formatted.substr(
                span["start"] + 1, span["end"] - span["start"]
            ),
        )
        return array_join(transform(spans, self.unescape), "")

    def _control_pattern(self, escapes: str) -> str:
        """Captures the first character of a control that has at least ``escapes`` after it."""
        firsts = re.escape("".join(sorted({control[0] for control in self.controls})))
        halves = (
            map(re.escape, (control[0], control[1:])) for control in self.controls
        )
        rests = "|".join(rf"(?<={first}){escapes}\\*+{rest}" for first, rest in halves)
        return f"([{firsts}])(?={rests})"

    def _parse_turn(self, piece: Column) -> Column:
        def turn(role: Column, text: Column) -> Column:
            return struct(role.alias("role"), self.unescape(text).alias("text"))

        def known(name: str, opening: str, closing: str) -> Column:
            text = piece.substr(
                lit(len(opening) + 1), length(piece) - len(opening) - len(closing)
            )
            return when(
                piece.startswith(opening) & piece.endswith(closing),
                turn(lit(name), text),
            )

        other = r"(?s)\A{}(.*?){}(.*){}\z".format(*map(re.escape, self.other_roles))
        named = turn(
            self.unescape(regexp_extract(piece, other, 1)),
            regexp_extract(piece, other, 2),
        )
        return coalesce(
            *(known(name, *markers) for name, markers in self.markers.items()), named
        )


BRACKET_TEMPLATE = Template(
    markers={
        "system": ("[SYSTEM_PROMPT] ", " [/SYSTEM_PROMPT]"),
        "user": ("[INST] ", " [/INST]"),
        "assistant": ("", "</s>"),
    },
    other_roles=("[ROLE]", "[/ROLE]", "[/TURN]"),
    controls="<s> </s> [INST] [/INST] [SYSTEM_PROMPT] [/SYSTEM_PROMPT] [ROLE] [/ROLE] [/TURN]".split(),
)
HEADER_TEMPLATE = Template(
    markers={},
    other_roles=("<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"),
    controls="<|begin_of_text|> <|end_of_text|> <|start_header_id|> <|end_header_id|> <|eot_id|>".split(),
)


def format_chats(
    canonical: DataFrame,
    template: Template = BRACKET_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Render the result of ``canonical_turns`` as ``conv_id, turn_range, segment, text, loss_spans``.

    ``loss_spans`` are the ``start`` and exclusive ``end``, in code points, of each text of the ``loss_roles``.
    So that a huge conversation fills neither one task nor one row, it is cut into ranges of ``segment_turns``
    turn numbers, and these into segments of at most so many turns. Sorted by both, the rows give its text.

    Records follow each other by ``turn``, null last, and tied ones by role and text. Repeated records are
    repeated turns, a null ``conv_id`` is a conversation like any other, and a record without turns adds nothing.
    """
    turn_range = struct(
        isnull("turn").alias("no_turn"),
        floor(col("turn") / segment_turns).alias("number"),
    )
    keys = ["conv_id", "turn_range"]
    in_range = Window.partitionBy(*keys)
    records = canonical.select(
        "conv_id", "turn", "turns", turn_range.alias("turn_range")
    )
    records = records.withColumn(
        "record", row_number().over(in_range.orderBy("turn", "turns"))
    )
    turns = records.select(
        *keys, "record", posexplode("turns").alias("part", "content")
    )

    role = col("content.role")
    rendered = turns.select(
        *keys,
        struct("record", "part").alias("position"),
        role.isin(*loss_roles).alias("learned"),
        template.opening(role).alias("opening"),
        template.escape(col("content.text")).alias("body"),
        template.closing(role).alias("closing"),
    ).withColumn("piece", concat("opening", "body", "closing"))
    segment = floor(
        (row_number().over(in_range.orderBy("position")) - 1) / segment_turns
    )
    placed = rendered.withColumns(
        {"segment": segment, "length": length("piece")}
    ).withColumn(
        "start",
        exclusive_running_sum("length", [*keys, "segment"], ["position"])
        + length("opening"),
    )

    span = struct("start", (col("start") + length("body")).alias("end"))
    return placed.groupBy(*keys, "segment").agg(
        array_join(
            sort_array(collect_list(struct("position", "piece")))["piece"], ""
        ).alias("text"),
        sort_array(collect_list(when(col("learned"), span))).alias("loss_spans"),
    )
