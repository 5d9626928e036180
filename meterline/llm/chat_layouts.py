"""Conversations in many record layouts, converted to canonical turns by schema fingerprinting.

A record's fingerprint is the hash of its nested field paths. A corpus has few distinct fingerprints,
so a declarative mapping is chosen once for each, and records find theirs by a join. Everything is a
built-in expression.

Input rows have a ``conv_id``, a ``turn`` that orders the records of a conversation, and a ``record``:
JSON text, a struct or a variant. Other columns are ignored, and repeated rows are all converted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    is_variant_null,
    lit,
    map_entries,
    nullif,
    size,
    sort_array,
    struct,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType, VariantType

from meterline.llm.frames import join_lookup, stored
from meterline.operators.columns import with_columns_once

_TURNS_TYPE = "array<struct<role:string,text:string>>"
_ARRAY_ELEMENT_MARKER = "[]"


@dataclass(frozen=True)
class Field:
    """A turn of a fixed role, whose text is at ``path``. A non-empty ``addition`` follows as a paragraph.

    An ``optional`` field gives no turn when it is missing or empty.
    """

    role: str
    path: str
    addition: str | None = None
    optional: bool = False

    @property
    def required_paths(self) -> list[str]:
        return [] if self.optional else [self.path]

    def turns(self, record: Column) -> Column:
        paragraphs = [
            nullif(_get_variant_field(record, path), lit(""))
            for path in (self.path, self.addition)
            if path
        ]
        turns = array(_make_turn(lit(self.role), concat_ws("\n\n", *paragraphs)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """A turn for each message in the array at ``path``, or for the record itself if there is no path.

    A message's text may also be an array of parts, whose ``part_text`` fields are joined.
    """

    path: str | None
    role: str
    text: str
    part_text: str = "text"
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def required_paths(self) -> list[str]:
        return [
            f"{self.path}{_ARRAY_ELEMENT_MARKER}.{name}" if self.path else name
            for name in (self.role, self.text)
        ]

    def turns(self, record: Column) -> Column:
        messages = (
            _get_variant_field(record, self.path, "array<variant>")
            if self.path
            else array(record)
        )
        return transform(messages, self._message_turn)

    def _message_turn(self, message: Column) -> Column:
        role = _get_variant_field(message, self.role)
        renamed = [
            when(role == name, canonical) for name, canonical in self.role_names.items()
        ]
        parts = transform(
            _get_variant_field(message, self.text, "array<variant>"),
            lambda part: _get_variant_field(part, self.part_text),
        )
        return _make_turn(
            coalesce(*renamed, role),
            coalesce(array_join(parts, ""), _get_variant_field(message, self.text)),
        )


@dataclass(frozen=True)
class Layout:
    """A declarative mapping: where the turns of a record are, in their order."""

    name: str
    sources: Sequence[Field | Messages]

    @property
    def required_paths(self) -> list[str]:
        return [path for source in self.sources for path in source.required_paths]

    def turns(self, record: Column) -> Column:
        return concat(
            *(source.turns(record).cast(_TURNS_TYPE) for source in self.sources)
        )


_SYSTEM_FIELD = Field("system", "system", optional=True)
_SPEAKER_TO_ROLE = {
    "human": "user",
    "gpt": "assistant",
    "model": "assistant",
    "bot": "assistant",
}

LAYOUTS = (
    Layout("messages", [_SYSTEM_FIELD, Messages("messages", "role", "content")]),
    Layout(
        "speakers",
        [
            _SYSTEM_FIELD,
            Messages("conversations", "from", "value", role_names=_SPEAKER_TO_ROLE),
        ],
    ),
    Layout(
        "contents",
        [
            _SYSTEM_FIELD,
            Messages("contents", "role", "parts", role_names=_SPEAKER_TO_ROLE),
        ],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_FIELD,
            Field("user", "instruction", addition="input"),
            Field("assistant", "output"),
        ],
    ),
    Layout(
        "context",
        [
            _SYSTEM_FIELD,
            Field("user", "instruction", addition="context"),
            Field("assistant", "response"),
        ],
    ),
    Layout(
        "prompt",
        [_SYSTEM_FIELD, Field("user", "prompt"), Field("assistant", "completion")],
    ),
    Layout(
        "question",
        [_SYSTEM_FIELD, Field("user", "question"), Field("assistant", "answer")],
    ),
    Layout("turn", [Messages(None, "role", "text")]),
    Layout("message", [Messages(None, "role", "content")]),
)


def build_schema_catalogue(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """One row per ``fingerprint``: its ``fields``, its number of ``records`` and the ``layout`` that fits.

    A layout fits if the record has all its required paths. Of several, the one with the most values
    that are not null wins, and then the earliest. ``layout`` is null if none fits, as for a record that
    is null or not valid JSON.
    """
    schemas = (
        _with_schema_fingerprint(records, layouts)
        .groupBy("fingerprint", "fields")
        .agg(count("*").alias("records"))
    )
    present = col("fields.path")
    filled = F.filter("fields", lambda entry: entry["filled"])["path"]

    def merit(rank: int, layout: Layout) -> Column:
        required = lit([f".{path}" for path in layout.required_paths])
        values = size(array_intersect(required, filled))
        score = struct(
            values.alias("values"),
            lit(-rank).alias("rank"),
            lit(layout.name).alias("name"),
        )
        return when(size(array_except(required, present)) == 0, score)

    best = array_max(
        array(*(merit(rank, layout) for rank, layout in enumerate(layouts)))
    )
    return schemas.withColumn("layout", best["name"])


def extract_canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """``conv_id, turn, fingerprint, layout, turns`` for each record; ``turns`` holds ``role`` and ``text``.

    A null role or text becomes empty. A record that fits no layout stays, with null ``layout`` and ``turns``.
    """
    catalogue = stored(
        build_schema_catalogue(records, layouts).drop("fields"), "chat-schemas"
    )
    census = catalogue.select("fingerprint", col("records").alias("count"))
    assigned = join_lookup(
        _with_schema_fingerprint(records, layouts),
        catalogue.drop("records"),
        ["fingerprint"],
        64,
        census=census,
    )
    mapped = (
        when(col("layout") == layout.name, layout.turns(col("record")))
        for layout in layouts
    )
    return assigned.select(
        "conv_id", "turn", "fingerprint", "layout", coalesce(*mapped).alias("turns")
    )


def _with_schema_fingerprint(
    records: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    kind = records.select("record").schema[0].dataType
    record = col("record")
    if not isinstance(kind, VariantType):
        record = (
            to_variant_object(record)
            if isinstance(kind, StructType)
            else try_parse_json(record)
        )
    parsed = with_columns_once(
        records.select("conv_id", "turn", "record"), {"record": record}
    )
    depth = max(
        1 + path.count(".") + path.count(_ARRAY_ELEMENT_MARKER)
        for layout in layouts
        for path in layout.required_paths
    )
    fields = sort_array(
        array_distinct(_extract_field_paths(col("record"), lit(""), depth))
    )
    return parsed.withColumn("fields", fields).withColumn(
        "fingerprint", xxhash64("fields")
    )


def _extract_field_paths(value: Column, prefix: Column, depth: int) -> Column:
    """``path`` and ``filled`` of everything up to ``depth`` levels below a variant. Array elements share a path."""

    def child(step: Column, inner: Column) -> Column:
        return struct(concat(prefix, step).alias("path"), inner.alias("value"))

    def with_descendants(node: Column) -> Column:
        filled = node["value"].isNotNull() & ~is_variant_null(node["value"])
        own = array(struct(node["path"].alias("path"), filled.alias("filled")))
        return (
            concat(own, _extract_field_paths(node["value"], node["path"], depth - 1))
            if depth > 1
            else own
        )

    members = map_entries(try_variant_get(value, "$", "map<string,variant>"))
    children = coalesce(
        transform(
            members,
            lambda member: child(concat(lit("."), member["key"]), member["value"]),
        ),
        transform(
            try_variant_get(value, "$", "array<variant>"),
            lambda element: child(lit(_ARRAY_ELEMENT_MARKER), element),
        ),
        array(),
    )
    return flatten(transform(children, with_descendants))


def _get_variant_field(value: Column, path: str, kind: str = "string") -> Column:
    return try_variant_get(value, f"$.{path}", kind)


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )
