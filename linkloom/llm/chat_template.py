"""Render chat turns as training text with a loss mask, and parse that text back into turns."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    concat,
    floor,
    get,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from linkloom.llm import frames
from linkloom.llm.chat_layouts import LAYOUTS, Layout, normalize_turns, turn
from linkloom.llm.frames import Columns


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


@dataclass(frozen=True)
class Template:
    """A chat template, defined by the control strings that delimit turns.

    Escaping doubles each backslash and inserts one after the first character of every control
    string. It is lossless, and prevents a parser or tokenizer from reading content as a delimiter.

    Attributes:
        begin: the prefix emitted before the first turn.
        marks: the opening and closing delimiters for each known role.
        other: the fallback delimiters for any other role, emitted before the role, before the
            text and after the text.
        trained_role: the role whose text is included in the loss mask.
    """

    begin: str
    marks: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]
    trained_role: str = "assistant"

    def __post_init__(self):
        openings = [self.other[0], *(opening for opening, _ in self.marks.values())]
        if any(len(control) < 2 or "\\" in control for control in self._controls()):
            raise ValueError(
                "A control string needs two characters and must have no backslash."
            )
        if any(
            sum(other.startswith(opening) for other in openings) > 1
            for opening in openings
        ):
            raise ValueError("No role's opening may begin with that of another.")

    def _controls(self) -> list[str]:
        return sorted({self.begin, *chain(*self.marks.values()), *self.other})

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        control_pattern = "|".join(map(_quote_regex, self._controls()))
        return regexp_replace(text, rf"(?s)\\|(?={control_pattern}).", r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        """Undo ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def marked(self, chat_turn: Column) -> Column:
        """Format a turn as a struct of ``opening``, ``body``, ``closing`` and ``is_trained``."""
        role, (prefix, separator, suffix) = chat_turn["role"], map(lit, self.other)

        def get_delimiter(side: int, default: Column) -> Column:
            role_cases = (
                when(role == name, pair[side]) for name, pair in self.marks.items()
            )
            return coalesce(*role_cases, default)

        return struct(
            get_delimiter(0, concat(prefix, self.escape(role), separator)).alias(
                "opening"
            ),
            self.escape(chat_turn["text"]).alias("body"),
            get_delimiter(1, suffix).alias("closing"),
            (role == self.trained_role).alias("is_trained"),
        )

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text back into its original turns."""
        patterns = {
            role: "(.*?)".join(map(_quote_regex, pair))
            for role, pair in self.marks.items()
        }
        fallback = "(.*?)".join(map(_quote_regex, self.other))

        def parse_turn(segment: Column) -> Column:
            def extract(pattern: str, group: int) -> Column:
                return self.unescape(regexp_extract(segment, f"(?s){pattern}", group))

            role_cases = (
                when(
                    segment.startswith(self.marks[role][0]),
                    turn(lit(role), extract(pattern, 1)),
                )
                for role, pattern in patterns.items()
            )
            return coalesce(
                *role_cases, turn(extract(fallback, 1), extract(fallback, 2))
            )

        turn_pattern = "(?s)" + "|".join([*patterns.values(), fallback])
        return transform(
            regexp_extract_all(formatted, lit(turn_pattern), 0), parse_turn
        )


INSTRUCTION_TEMPLATE = Template(
    begin="<s>",
    marks={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    },
    other=("[ROLE]", "[TEXT]", "[/ROLE]"),
)


def _running_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling, since each append would copy the array."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    return aggregate(sequence(lit(0), floor(log2(size(values) + 2))), values, scan_step)


def render(
    conversations: DataFrame, template: Template = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Render each row's ``turns``, adding the ``formatted`` text and its ``loss_spans``.

    Each turn of the trained role gets one span covering only its escaped text. Offsets are in code
    points, with ``start`` inclusive and ``end`` exclusive. Null ``turns`` give null outputs.
    """

    def build_outputs(delimited_turns: Column) -> Columns:
        segments = transform(
            delimited_turns, lambda t: concat(t["opening"], t["body"], t["closing"])
        )

        def get_span(chat_turn: Column, cumulative_length: Column) -> Column:
            end = len(template.begin) + cumulative_length - length(chat_turn["closing"])
            bounds = struct(
                (end - length(chat_turn["body"])).alias("start"), end.alias("end")
            )
            return when(chat_turn["is_trained"], bounds)

        spans = zip_with(
            delimited_turns, _running_sums(transform(segments, length)), get_span
        )
        return {
            "formatted": concat(lit(template.begin), array_join(segments, "")),
            "loss_spans": array_compact(spans),
        }

    return frames.with_outputs(
        conversations, transform("turns", template.marked), build_outputs
    )


def masked_texts(formatted: Column | str, spans: Column | str) -> Column:
    """Extract the substrings covered by the loss mask, without unescaping them."""

    # Use a UDF: Spark locates a code point by scanning from the start of the string, which is
    # quadratic over many turns.
    @arrow_udf("array<string>")
    def slice_spans(texts: pa.Array, masks: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), masks.to_pylist())
        substrings = [
            mask and [text[span["start"] : span["end"]] for span in mask]
            for text, mask in rows
        ]
        return pa.array(substrings, pa.list_(texts.type))

    return slice_spans(formatted, spans)


def format_chats(
    records: DataFrame,
    layouts: Mapping[str, Layout] = LAYOUTS,
    template: Template = INSTRUCTION_TEMPLATE,
) -> DataFrame:
    """Convert each JSON ``record`` to training text with ``normalize_turns`` and ``render``.

    Null roles and texts become empty strings, and turns with empty text are still rendered. Long
    texts are not truncated. Records that match no layout are retained with a null ``formatted``.
    Duplicate rows get the same result, and empty input gives empty output.
    """
    return render(normalize_turns(records, layouts), template)
