"""Render conversations as training text with loss mask spans."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstate.llm.templates import (
    VARIABLES,
    RenderBuffer,
    TemplateError,
    fold_constants,
    compile_renderer,
    parse,
)
from eventstate.llm.workers import ship_library
from eventstate.operators.joins import lookup_join
from eventstate.operators.ordered import SlicedWindow
from eventstate.sources.scratch import Staged

# The ChatML template. Quoting keeps a role on a single line regardless of its content.
CHATML_CONTROLS = ("<|im_start|>", "<|im_end|>")
CHATML = r"""
{%- for message in messages -%}
  {{ '<|im_start|>' + quote(message.role) + '\n' }}
  {%- if message.role == 'assistant' -%}
    {% generation %}{{ message.text }}{% endgeneration %}
  {%- else -%}
    {{ message.text }}
  {%- endif -%}
  {{ '<|im_end|>\n' }}
{%- endfor -%}
{{ '<|im_start|>assistant\n' if add_generation_prompt else '' -}}
"""
_CHATML_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)

_TURN_OVERHEAD_CHARS = 32
_LOSS_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


class ChatTemplate:
    """A chat template in the :mod:`.templates` syntax, compiled with its ``constants``.

    Any of the ``control_tokens`` found in a message is escaped by inserting a backslash after its
    first character, even if backslashes are already there. Escaping is reversible and leaves all
    other text unchanged.
    """

    def __init__(self, source: str, control_tokens: Sequence[str], **constants: object):
        suffix_chars = "".join(token[1:] for token in control_tokens)
        if "\\" in "".join(control_tokens) or any(
            len(c) < 2 or c[0] in suffix_chars for c in control_tokens
        ):
            raise TemplateError(
                "Control strings need a distinctive first character, no backslash"
            )
        pattern = (
            "|".join(
                rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in control_tokens
            )
            or "(?!)"
        )
        self._plain = re.compile(f"({pattern})")
        self._escaped = re.compile(rf"({pattern})\\")
        self._before, self._each, self._after = (
            compile_renderer(fold_constants(statements, constants), self.escape)
            for statements in parse(source)
        )

    def escape(self, text: str) -> str:
        return self._plain.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text)

    def render(self, turns: Iterable[Mapping]) -> tuple[str, list[tuple[int, int]]]:
        """Render turns (``index``, ``is_last``, ``role``, ``text``) into text and loss spans."""
        output = RenderBuffer()
        for turn in turns:
            values = (
                turn["role"],
                turn["text"],
                turn["index"],
                turn["index"] == 1,
                turn["is_last"],
            )
            if turn["index"] == 1:
                self._before({}, output)
            self._each(dict(zip(VARIABLES, values, strict=True)), output)
            if turn["is_last"]:
                self._after({}, output)
        return "".join(output.parts), output.spans

    def loss_text(self, text: str, spans: Iterable[Mapping]) -> str:
        """Extract and unescape the rendered text covered by the loss spans."""
        return "".join(
            self.unescape(text[span["start"] : span["end"]]) for span in spans
        )


class ChatMl(ChatTemplate):
    """The ChatML template, with loss spans on assistant messages and a parser for its output."""

    def __init__(self, add_generation_prompt: bool = False):
        super().__init__(
            CHATML, CHATML_CONTROLS, add_generation_prompt=add_generation_prompt
        )

    def read_turns(self, text: str) -> Iterator[tuple[str, str]]:
        """Parse rendered text into one ``(role, text)`` pair per turn."""
        return (
            (unquote(role), self.unescape(content))
            for role, content in _CHATML_TURN.findall(text)
        )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate, chars_per_part: int = 1_000_000
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    The output has ``conv_id``, ``part``, ``text`` and ``loss_spans`` (zero-based code point
    offsets, end exclusive). A conversation is a single part unless it exceeds roughly
    ``chars_per_part``, in which case it is split at turn boundaries and rendered across multiple
    tasks. Concatenating its parts in ascending order gives the full conversation.

    A null role or text is treated as empty, a null turn sorts first, and null is a valid
    ``conv_id``. Rows are not deduplicated; ties in ``turn`` are broken by role, then by text hash.
    """
    ship_library(turns_df.sparkSession)
    cleaned_cols = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("role", "text")
    )
    # Wrap the id in a struct to make the join key null-safe.
    conversation_key = F.struct("conv_id").alias("conversation")
    cleaned_df = turns_df.select(conversation_key, "turn", *cleaned_cols).withColumn(
        "tie", F.xxhash64("text")
    )
    turn_chars = F.length("text") + _TURN_OVERHEAD_CHARS
    window = SlicedWindow(cleaned_df, ["conversation"], ["turn", "role", "tie"])
    indexed_df = window.running(
        cleaned_df, F.sum, {"index": F.lit(1), "chars": turn_chars}
    )
    turn_counts = Staged(turns_df.groupBy(conversation_key).count())
    joined_df = lookup_join(
        indexed_df,
        turn_counts.rows,
        ["conversation"],
        size=turn_counts.size,
        like=cleaned_df,
    )

    part = F.floor((F.col("chars") - turn_chars) / chars_per_part).alias("part")
    turn = F.struct("index", F.expr("index = count AS is_last"), "role", "text")
    parts_df = joined_df.groupBy("conversation", part).agg(
        F.collect_list(turn).alias("turns")
    )

    @F.arrow_udf(
        "struct<text: string, loss_spans: array<struct<start: long, end: long>>>"
    )
    def render(turn_lists: pa.Array) -> pa.Array:
        rendered = (template.render(turns.as_py()) for turns in turn_lists)
        return pa.array(
            rendered, pa.struct({"text": pa.string(), "loss_spans": _LOSS_SPANS_TYPE})
        )

    rendered_df = parts_df.withColumn("rendered", render(F.sort_array("turns")))
    return rendered_df.select("conversation.conv_id", "part", "rendered.*")
