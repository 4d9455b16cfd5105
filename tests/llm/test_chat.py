"""All turns and templates are synthetic, including the deliberately adversarial ones."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventstate.llm.chat import (
    CHATML_CONTROLS,
    ChatMl,
    ChatTemplate,
    format_conversations,
)
from eventstate.llm.templates import (
    Constant,
    TemplateError,
    Variable,
    Write,
    fold_constants,
    parse,
)
from eventstate.sources.tables import create_dataframe
from tests.llm.corpus import with_colliding_columns

SPECIAL_FRAGMENTS = st.lists(
    st.sampled_from([*CHATML_CONTROLS, "<", "\\", "|im_end|>", "\n", "%41", "😀"])
)
TEXTS = SPECIAL_FRAGMENTS.map("".join)
INSTRUCT_TEMPLATE = """{{ bos }}{# opens the text #}
{%- for message in messages -%}
  {%- if message.role in ('user', 'system') %}[INST] {{ trim(message.text) }} [/INST]
  {%- elif loop.index % 2 == 0 and not loop.first -%}
    {% generation %}{{ message.text + eos }}{% endgeneration %}
  {%- else %}?{% endif -%}
  {{ '' if loop.last else '}}' }}
{%- endfor %}."""


def loop(body: str) -> str:
    return "{% for message in messages %}" + body + "{% endfor %}"


def make_messages(turns):
    return [
        {"index": index, "is_last": index == len(turns), "role": role, "text": text}
        for index, (role, text) in enumerate(turns, 1)
    ]


def table(spark, rows):
    return create_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def instruct_template() -> ChatTemplate:
    return ChatTemplate(
        INSTRUCT_TEMPLATE, ["<s>", "</s>", "[INST]", "[/INST]"], bos="<s>", eos="</s>"
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(turns=st.lists(st.tuples(st.just("assistant") | TEXTS, TEXTS)))
def test_chatml_round_trips_any_conversation(turns):
    template = ChatMl()
    text, spans = template.render(make_messages(turns))
    assert list(template.read_turns(text)) == turns
    assert [text.count(control) for control in CHATML_CONTROLS] == [len(turns)] * 2
    masked = template.loss_text(
        text, [{"start": start, "end": end} for start, end in spans]
    )
    assert masked == "".join(content for role, content in turns if role == "assistant")


def test_renders_custom_template_and_generation_prompt():
    turns = [("user", " a</s> "), ("assistant", "b"), ("tool", "c")]
    text, spans = instruct_template().render(make_messages(turns))
    assert text == "<s>[INST] a<\\/s> [/INST]}}b</s>}}?."
    assert [text[start:end] for start, end in spans] == ["b</s>"]
    assert (
        ChatMl(True)
        .render(make_messages(turns))[0]
        .endswith("\n<|im_start|>assistant\n")
    )


def test_folds_constant_expressions():
    source = loop(
        "a{% if mode == 'x' %}{{ upper('b') + 1 + message.text }}{% else %}c{% endif %}"
    )
    folded = fold_constants(parse(source)[1], {"mode": "x"})
    assert folded == [Write(Constant("aB1")), Write(Variable("message.text"))]


@pytest.mark.parametrize(
    "source",
    [
        loop("{{ message.__class__ }}"),
        loop("{{ open('file') }}"),
        loop("{{ [x for x in 'ab'] }}"),
        loop("{{ 'a' * 1000 }}"),
        loop("{{ unheard_of }}"),
        loop("{{ a b }}"),
        loop("{{ message.text "),
        loop("{% if loop.first %}"),
        loop("{% include 'other' %}"),
        loop(loop("")),
        "{{ message.text }}" + loop(""),
        "no loop",
    ],
)
def test_rejects_invalid_or_unsupported_templates(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source, CHATML_CONTROLS)


def test_large_conversation_parts_concatenate_to_full_text(scaled_spark):
    turns = [
        (("user", "assistant")[index % 2], f"turn {index}") for index in range(600)
    ]
    rows = [(1, index, *turn) for index, turn in enumerate(turns)][::-1] + [
        (2, 0, "user", "x")
    ]
    parts = sorted(
        format_conversations(
            table(scaled_spark, rows), instruct_template(), 2_000
        ).collect()
    )
    assert len(parts) > 10
    assert (
        "".join(part.text for part in parts[:-1])
        == instruct_template().render(make_messages(turns))[0]
    )
    assert parts[-1] == (2, 0, "<s>[INST] x [/INST].", [])


def test_handles_edge_case_rows(spark):
    long_text, template = "é" * 3_000_000, ChatMl()
    rows = [(1, 1, "user", "b"), (1, 1, "assistant", None), (1, None, None, "a")]
    rows += [rows[0], (None, 0, "assistant", long_text)]
    parts = format_conversations(
        with_colliding_columns(table(spark, rows)), template
    ).collect()
    assert {part.conv_id: list(template.read_turns(part.text)) for part in parts} == {
        1: [("", "a"), ("assistant", ""), ("user", "b"), ("user", "b")],
        None: [("assistant", long_text)],
    }
    assert {template.loss_text(part.text, part.loss_spans) for part in parts} == {
        "",
        long_text,
    }
    assert format_conversations(table(spark, []), template).collect() == []
