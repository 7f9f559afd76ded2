"""Test vectorized pre-tokenization against the split regex and tiktoken's character classes."""

import sys
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kinscope.llm.pieces import SPLIT_PATTERN, pretokenize


def assert_split_matches_regex(texts: list[str]) -> None:
    expected = [
        [pretoken.encode() for pretoken in regex.findall(SPLIT_PATTERN, text)]
        for text in texts
    ]
    sliced = pa.array(["it'", *texts, "s"], pa.string())[1:-1]
    assert pretokenize(sliced).to_pylist() == expected


def test_split_matches_regex_on_all_short_texts():
    assert_split_matches_regex(
        [
            "".join(text)
            for size in range(6)
            for text in product("'slé1. \n", repeat=size)
        ]
    )


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.text("'strevmldS  \n\x1c\x85　\0²1.漢😀", max_size=40), max_size=5))
def test_split_matches_regex_on_arbitrary_text(texts):
    assert_split_matches_regex(texts)


@pytest.mark.parametrize(
    "texts",
    [[], [""], ["", "a", ""], ["we'", "re"], ["we'r", "e"], ["a  ", "b"], ["a", "b"]],
)
def test_pretokens_do_not_cross_text_boundaries(texts):
    assert_split_matches_regex(texts)


@pytest.mark.parametrize(
    ("character_class", "member"), [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")]
)
def test_character_classes_match_tiktoken(character_class, member):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "test", pat_str=character_class, mergeable_ranks=single_bytes, special_tokens={}
    )
    expected = bytes(encoding.encode_ordinary("".join(characters))).decode()
    pretokens = pretokenize(pa.array([member + character for character in characters]))
    actual = pa.array(characters).filter(pc.equal(pc.list_value_length(pretokens), 1))
    assert set(actual.to_pylist()) ^ set(expected) == set()


def test_custom_pattern_returns_full_matches():
    assert pretokenize(pa.array(["12345 é", ""]), r"(\d){1,3}|\D").to_pylist() == [
        [b"123", b"45", b" ", "é".encode()],
        [],
    ]
