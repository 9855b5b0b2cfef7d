"""Normalize JSON chat records with different layouts into a common list of turns.

A record's schema *fingerprint* is a hash of its nested field paths, such as ``messages[].role``. It
selects a ``Layout``, which declares the paths of the roles and texts. Layouts compile to Spark
expressions, so a table with mixed layouts is converted in a single pass with no shuffle.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    flatten,
    format_string,
    from_json,
    isnull,
    lit,
    map_entries,
    nullif,
    octet_length,
    raise_error,
    sha2,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from linkloom.llm import frames
from linkloom.llm.frames import Columns

Paths = tuple[str, ...]

_JSON_OPTIONS = {
    "singleVariantColumn": "whole",
    "maxStringLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
}

# A variant is limited to 128 MB and can be up to four times the size of its source JSON.
_SURELY_FITS_BYTES = 32 << 20


def _subsets(paths: Paths, least: int = 0) -> Iterator[Paths]:
    return chain.from_iterable(
        combinations(paths, size) for size in range(least, len(paths) + 1)
    )


def _parse_variant(json_col: str) -> Column:
    """Parse JSON into a variant, or null if invalid. ``try_parse_json`` rejects huge strings."""
    size = octet_length(json_col)
    message = format_string(
        "A record of %d bytes is too large to read, or is no JSON.", size
    )
    parsed = from_json(json_col, "whole variant", _JSON_OPTIONS)["whole"]
    return coalesce(parsed, when(size > _SURELY_FITS_BYTES, raise_error(message)))


def _variant_get(value: Column, path: str, kind: str) -> Column:
    return try_variant_get(value, f"$.{path}".rstrip("."), kind)


def _text_at(value: Column, path: str) -> Column:
    """Extract the text at ``path``, concatenating across the elements of any ``[]`` segment."""
    array_path, array_marker, item_path = path.partition("[]")
    if not array_marker:
        return _variant_get(value, path, "string")
    items = _variant_get(value, array_path, "array<variant>")
    return array_join(
        transform(items, lambda item: _text_at(item, item_path.lstrip("."))), ""
    )


def turn(role: Column, text: Column) -> Column:
    """Build a normalized turn struct, replacing a null role or text with an empty string."""
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


@dataclass(frozen=True)
class Field:
    """Maps the text at ``path``, plus any ``extra`` paragraphs, to one turn of a fixed ``role``."""

    role: str
    path: str
    extra: Paths = ()
    optional: bool = False

    def shapes(self) -> Iterator[Paths]:
        """Yield each combination of field paths that this part of the layout accepts."""
        yield from ((self.path, *extra) for extra in _subsets(self.extra))
        if self.optional:
            yield ()

    def turns(self, record: Column) -> Column:
        """Return a single-turn array, or an empty array for an optional field with no text."""
        extra = (nullif(_text_at(record, path), lit("")) for path in self.extra)
        turn_array = array(
            turn(lit(self.role), concat_ws("\n\n", _text_at(record, self.path), *extra))
        )
        return (
            F.filter(turn_array, lambda t: t["text"] != "")
            if self.optional
            else turn_array
        )


@dataclass(frozen=True)
class Messages:
    """Maps each element of the array at ``path`` to a turn.

    The role is read from ``role`` and mapped through ``aliases``. The text is the first non-null
    value among the ``texts`` paths.
    """

    path: str
    role: str
    texts: Paths
    aliases: Mapping[str, str] = field(default_factory=dict)

    def shapes(self) -> Iterator[Paths]:
        """Yield each combination of field paths that this part of the layout accepts."""
        for text_paths in _subsets(self.texts, least=1):
            yield tuple(
                f"{self.path}[].{item_path}" for item_path in (self.role, *text_paths)
            )

    def turns(self, record: Column) -> Column:
        """Return the turns in source array order."""

        def to_turn(message: Column) -> Column:
            role = _text_at(message, self.role)
            mapped_roles = (
                when(role == alias, name) for alias, name in self.aliases.items()
            )
            text = coalesce(*(_text_at(message, path) for path in self.texts))
            return turn(coalesce(*mapped_roles, role), text)

        return transform(_variant_get(record, self.path, "array<variant>"), to_turn)


Layout = Sequence[Field | Messages]

_SYSTEM = Field("system", "system", optional=True)

# Layouts used by common public instruction and chat datasets.
LAYOUTS: dict[str, Layout] = {
    "messages": (_SYSTEM, Messages("messages", "role", ("content[].text", "content"))),
    "speakers": (
        _SYSTEM,
        Messages(
            "conversations", "from", ("value",), {"human": "user", "gpt": "assistant"}
        ),
    ),
    "parts": (Messages("contents", "role", ("parts[].text",), {"model": "assistant"}),),
    "instruction": (
        _SYSTEM,
        Field("user", "instruction", ("input",)),
        Field("assistant", "output"),
    ),
    "context": (
        Field("user", "instruction", ("context",)),
        Field("assistant", "response"),
    ),
    "completion": (_SYSTEM, Field("user", "prompt"), Field("assistant", "completion")),
    "question": (_SYSTEM, Field("user", "question"), Field("assistant", "answer")),
}


def schema_fingerprint(paths: Iterable[str]) -> str:
    """Compute the fingerprint of a record with exactly these field paths."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


def _leaf_paths(value: Column, path: Column, depth: int) -> Column:
    """Return the leaf paths of a variant rooted at ``path``, up to ``depth`` levels deep."""
    if depth == 0:
        return array(path)
    fields = transform(
        map_entries(_variant_get(value, "", "map<string, variant>")),
        lambda entry: entry.withField("key", concat_ws(".", path, entry["key"])),
    )
    elements = transform(
        _variant_get(value, "", "array<variant>"),
        lambda item: struct(
            concat_ws("", path, lit("[]")).alias("key"), item.alias("value")
        ),
    )
    child_paths = transform(
        coalesce(fields, elements),
        lambda child: _leaf_paths(child["value"], child["key"], depth - 1),
    )
    return coalesce(array_distinct(flatten(child_paths)), array(path))


def _layouts_by_paths(layouts: Mapping[str, Layout]) -> dict[frozenset[str], str]:
    """Map each accepted set of field paths to its layout name."""
    names: dict[frozenset[str], str] = {}
    for name, parts in layouts.items():
        for shapes in product(*(part.shapes() for part in parts)):
            paths = frozenset(chain(*shapes))
            if names.setdefault(paths, name) != name:
                raise ValueError(
                    f"{name!r} and {names[paths]!r} both accept {sorted(paths)}."
                )
    return names


def normalize_turns(
    records: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` columns derived from each JSON ``record``.

    The fingerprint covers only paths declared by a layout, so metadata and field order do not
    affect it. Turns are ``role, text`` structs, untruncated and in their original order.

    Null roles and texts become empty strings. Records that are null, are invalid JSON or match no
    layout are retained with null ``layout`` and ``turns``; count them by ``fingerprint`` to find
    missing layouts. Duplicate rows get the same result, and empty input gives empty output. An
    unparseable record over 32 MB raises an error, because it may be valid JSON that exceeds
    Spark's 128 MB variant limit.
    """
    by_paths = _layouts_by_paths(layouts)
    known_paths = sorted(set().union(*by_paths))
    depth = 2 + max(path.count(".") + path.count("[]") for path in known_paths)
    map_args = (
        lit(value)
        for paths in by_paths
        for value in (schema_fingerprint(paths), by_paths[paths])
    )
    layout_by_fingerprint = create_map(*map_args)

    def with_fingerprint(record: Column) -> Column:
        paths = array_intersect(
            _leaf_paths(record, lit(None).cast("string"), depth), lit(known_paths)
        )
        fingerprint = sha2(array_join(sort_array(paths), "\n"), 256)
        return struct(record.alias("record"), fingerprint.alias("fingerprint"))

    def build_outputs(parsed: Column) -> Columns:
        layout = try_element_at(layout_by_fingerprint, parsed["fingerprint"])
        layout_cases = (
            when(
                layout == name,
                concat(*(part.turns(parsed["record"]) for part in parts)),
            )
            for name, parts in layouts.items()
        )
        return {
            "fingerprint": parsed["fingerprint"],
            "layout": layout,
            "turns": coalesce(*layout_cases),
        }

    return frames.with_outputs(
        records, frames.let(_parse_variant("record"), with_fingerprint), build_outputs
    )


def collect_turns(rows: DataFrame) -> DataFrame:
    """Aggregate ``conv_id, turn, role, text`` rows into a ``conv_id, turns`` row per conversation.

    Turns are sorted by turn number (nulls last), then by role and text, and are not deduplicated.
    Rows with a null ``conv_id`` form one conversation. Each conversation becomes one training text,
    so it must fit in a single row. Null roles and texts become empty strings, other columns are
    dropped, and empty input gives empty output.
    """
    entry = struct(isnull("turn"), "turn", turn(col("role"), col("text")).alias("said"))
    return rows.groupBy("conv_id").agg(
        sort_array(collect_list(entry))["said"].alias("turns")
    )
