"""Tests for editing YAML text in place."""

import pytest
import yaml
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.functions.yaml_text import quote_scalar
from ledgerloom.sources.yaml_format import REMOVED, YamlParseError, YamlDocument, load

INPUT_YAML = """\
# café 🙂
models:
    - name: "orders"   # quoted
      columns:
        - name: id
          description:  # to do

          meta: {}
        - name: ID
          description: |
            twice



        # about the total
        - name: total
other: 'kept'
"""

EXPECTED_YAML = """\
# café 🙂
models:
    - name: "orders"   # quoted
      columns:
        - name: id
          description: 'yes'  # to do
          meta:
            policy_tags: red

        # about the total
        - name: total
          meta:
            policy_tags: amber

        - name: NEW
other: 'kept'
"""


def restate(text: str, target_data, tidy: bool = False) -> tuple[str, bool]:
    return YamlDocument(text).restate(target_data, tidy=tidy)


def test_edit_preserves_formatting_of_unchanged_content():
    target_data = load(INPUT_YAML)
    target_data["models"][0]["columns"] = [
        {"name": "id", "description": "yes", "meta": {"policy_tags": "red"}},
        REMOVED,
        {"name": "total", "meta": {"policy_tags": "amber"}},
        {"name": "NEW"},
    ]
    assert restate(INPUT_YAML, target_data, tidy=True) == (EXPECTED_YAML, True)
    assert restate(INPUT_YAML.replace("\n", "\r\n"), target_data, tidy=True) == (
        EXPECTED_YAML.replace("\n", "\r\n"),
        True,
    )


def test_unchanged_data_preserves_text_and_formatting_is_idempotent():
    assert restate(INPUT_YAML, load(INPUT_YAML)) == (INPUT_YAML, True)
    assert restate(EXPECTED_YAML, load(EXPECTED_YAML), tidy=True) == (
        EXPECTED_YAML,
        True,
    )


def test_formatting_preserves_blank_lines_in_block_scalars():
    text = "a: |\n  one\n\n\n  two\n"
    assert restate(text, load(text), tidy=True) == (text, True)


def test_editing_anchor_does_not_change_alias_value():
    text, format_preserved = restate(
        "a: &both\n  x: 1\nb: *both\n", {"a": {"x": 2}, "b": {"x": 1}}
    )
    assert (load(text), format_preserved) == ({"a": {"x": 2}, "b": {"x": 1}}, False)


@pytest.mark.parametrize("level", ["[", "{a: ", "- ", "? "])
def test_excessive_nesting_raises_parse_error(level):
    with pytest.raises(YamlParseError):
        load(level * 200_000)


@pytest.mark.parametrize("columns", [1, 5000, 5001])
def test_flat_document_parses_consistently_across_sizes(columns):
    text = (
        "description: a\ttab\ncolumns:\n" + "- name: c\n  tests: [not_null]\n" * columns
    )
    assert load(text) == {
        "description": "a\ttab",
        "columns": [{"name": "c", "tests": ["not_null"]}] * columns,
    }


def test_scalars_parse_as_yaml_1_2_and_serialize_for_1_1_and_1_2():
    strings = ["no", "ON", "Yes", "2024-13-45", "2024-01-01", "1:30", "1_000", "="]
    assert load(f"[{', '.join(strings)}, true, ~, 010, 0o10, 0x10, 1e3]") == [
        *strings,
        True,
        None,
        10,
        8,
        16,
        1000.0,
    ]
    target_data = {"names": [*strings, "1e3", "0o10", "09"]}
    serialized, _ = restate("", target_data)
    assert load(serialized) == yaml.safe_load(serialized) == target_data


KEYS = st.sampled_from(["a", "b", "name", "meta", 1, "1"])
VALUES = st.recursive(
    st.none() | st.integers(0, 2) | st.text("a :#-'\n", max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(KEYS, children, max_size=3),
    max_leaves=8,
)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(KEYS, VALUES),
    st.dictionaries(KEYS, VALUES),
    st.sampled_from([None, False, True]),
)
def test_edited_yaml_parses_to_target_data(original, changes, flow_style):
    text = yaml.safe_dump(original, default_flow_style=flow_style, sort_keys=False)
    assert (
        yaml.safe_load(restate(text, original | changes, tidy=True)[0])
        == original | changes
    )


def test_quote_scalar_round_trips_arbitrary_strings(spark):
    strings = [
        "",
        "[a]",
        "no",
        *(
            f"a{chr(codepoint)} b"
            for codepoint in [*range(0xA2), 0x2028, 0xFEFF, 0xFFFF, 0x1F642]
        ),
    ]
    quoted_df = spark.createDataFrame(
        [(text,) for text in strings], "text string"
    ).selectExpr(quote_scalar("text"))
    assert [yaml.safe_load(row[0]) for row in quoted_df.collect()] == strings
