"""Test that BPE encoding and decoding match the tokenizers library, regardless of the lexicon."""

import json
import sys
from collections import Counter
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cinetally.llm import queries
from cinetally.llm.bpe import Tokenizer, _Tables
from cinetally.llm.lexicon import Lexicon
from cinetally.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    edge_case_rows,
    tokenizer_file,
)
from tests.support import assert_same_rows, physical_plan, collect_rows

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0　'.,!stdmSaΣİß1²٣漢🙂́",
    "ll",
    "re",
    "ve",
    "  ",
    "the",
]
FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "=" * 70,
    "ab" * 40,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(
    max_size=30
)

both_tokenizers = pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])


@cache
def library(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(tokenizer_file(name))


@cache
def tables(name: str) -> _Tables:
    base_tables = _Tables.parse(json.loads(Path(tokenizer_file(name)).read_text()))
    return base_tables.with_words(
        pa.array([b"the", b" the", b"thell", b"a", b" a", b"'s", b"1"])
    )


def pack_token_ids(*ids: int) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(text: str | None, name: str) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def test_round_trip_query_matches_reference(spark, sample_data, sample_rows):
    expected = []
    for doc_id, text in sample_rows:
        ids = reference_token_ids(text, BYTE_TOKENIZER)
        decoded = (
            library(BYTE_TOKENIZER).decode(ids, skip_special_tokens=False).encode()
        )
        digests = [
            sha256(content).hexdigest() for content in (pack_token_ids(*ids), decoded)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, sample_data), expected)


@both_tokenizers
@settings(max_examples=200, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_encode_matches_reference_for_arbitrary_text(name, texts):
    encoded = tables(name).encode(pa.array(texts)).to_pylist()
    assert encoded == [
        pack_token_ids(*reference_token_ids(text, name)) for text in texts
    ]


@both_tokenizers
def test_encode_matches_reference_across_unicode_planes(name):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 37),
    ]
    text = "".join(
        f"a{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points
    )
    assert tables(name).encode(pa.array([text])).to_pylist() == [
        pack_token_ids(*reference_token_ids(text, name))
    ]


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_round_trip_handles_edge_cases(spark, as_if_large, rows):
    docs = make_documents(spark, rows)
    tokenizer = Tokenizer.load(spark, tokenizer_file(BYTE_TOKENIZER)).with_lexicon(
        docs, size=50
    )
    result = tokenizer.decode(tokenizer.encode(docs)).toArrow()
    expected = [
        (doc_id, pack_token_ids(*reference_token_ids(text, BYTE_TOKENIZER)), text or "")
        for doc_id, text in rows
    ]
    assert_same_rows(result.select(["doc_id", "ids", "decoded"]), expected)
    assert_extra_columns_preserved(result)


def test_round_trip_plan_has_single_python_udf(spark, tiny_data):
    assert (
        physical_plan(queries.bpe_round_trip(spark, tiny_data)).count("each_batch(")
        == 1
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    id_lists = [
        reference_token_ids("🙂", BYTE_TOKENIZER)[:1],
        [64, 10**6, 50256],
        [158, 224, 64, 187],
        [],
    ]
    rows = [(pack_token_ids(*ids),) for ids in id_lists] + [(None,)]
    tokenizer = Tokenizer.load(spark, tokenizer_file(BYTE_TOKENIZER))
    decoded = tokenizer.decode(spark.createDataFrame(rows, "ids binary")).select(
        "decoded"
    )
    expected = library(BYTE_TOKENIZER).decode_batch(
        [*id_lists, []], skip_special_tokens=False
    )
    assert [text for (text,) in collect_rows(decoded)] == expected


def test_memory_mapped_lexicon_contains_most_frequent_words(spark):
    word_counts = Counter(
        {" alpha": 9, " unbelievably": 7, " gamma": 5, " delta": 3, " once": 1}
    )
    docs = make_documents(spark, list(enumerate(word_counts.elements())))
    lexicon = (
        Tokenizer.load(spark, tokenizer_file(BYTE_TOKENIZER))
        .with_lexicon(docs, 3)
        .lexicon
    )
    hit_mask, ids = lexicon.look_up(pa.array([word.encode() for word in word_counts]))
    assert hit_mask.tolist() == [True, True, True, False, False]
    assert ids[1].as_py() == pack_token_ids(
        *reference_token_ids(" unbelievably", BYTE_TOKENIZER)
    )
    assert not lexicon.arc_keys.flags.writeable and not lexicon.arc_keys.flags.owndata


def test_lexicon_shares_suffix_states():
    stems = {b"walk": 1, b"talk": 2, b"jump": 3}
    suffixes = {b"ing": 4, b"ed": 5}
    entries = {
        stem + suffix: pack_token_ids(i, j)
        for stem, i in stems.items()
        for suffix, j in suffixes.items()
    }
    # Expected states: 1 start, 3 within "alk", 3 within "ump", 1 after a stem, 3 within the
    # suffixes, 1 after a suffix, and 1 accepting.
    assert Lexicon.compile(entries.items()).states == 13


@settings(deadline=None, database=None)
@given(
    entries=st.dictionaries(
        st.text("ab\0", min_size=1, max_size=5),
        st.lists(st.sampled_from([1, 257]), max_size=3),
    ),
    others=st.lists(st.text("ab\0", min_size=1, max_size=6), min_size=1),
)
def test_lexicon_lookup_returns_exactly_the_compiled_entries(entries, others):
    lexicon = Lexicon.compile(
        (word.encode(), pack_token_ids(*ids)) for word, ids in entries.items()
    )
    words = [*entries, *others]
    hit_mask, outputs = lexicon.look_up(pa.array(words))
    actual = {
        word: ids for word, ids, hit in zip(words, outputs.to_pylist(), hit_mask) if hit
    }
    assert actual == {word: pack_token_ids(*ids) for word, ids in entries.items()}


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(Path(tokenizer_file(BYTE_TOKENIZER)).read_text())
    with pytest.raises(ValueError, match="supported"):
        _Tables.parse(spec | {"normalizer": {"type": "NFKC"}})
