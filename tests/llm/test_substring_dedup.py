"""Test that line, paragraph and passage deduplication keeps first occurrences and unique text."""

import random
import re
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from cinetally.llm import queries
from cinetally.llm.substring_dedup import (
    UnitSplitter,
    remove_repeated_units,
    find_duplicate_units,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def texts_by_id(result) -> dict:
    return dict(collect_rows(result.select("doc_id", "text")))


def find_repeated_word_positions(rows, splitter):
    """Map each document ID to the positions of words in previously seen lines or passages."""
    seen_hashes = set()
    duplicate_positions = {}
    window_size = splitter.passage_words
    for doc_id, text in sorted(rows):
        words, duplicate_positions[doc_id] = text.casefold().split(), set()
        boundaries = accumulate(
            (len(line.split()) for line in text.split("\n")), initial=0
        )
        lines = [
            ("line", a, b)
            for a, b in pairwise(boundaries)
            if b - a >= splitter.min_words
        ]
        passages = [
            ("passage", a, a + window_size) for a in range(len(words) - window_size + 1)
        ]
        for unit_type, start, end in lines + passages:
            unit_hash = hash((unit_type, *words[start:end]))
            if unit_hash in seen_hashes:
                duplicate_positions[doc_id].update(range(start, end))
            seen_hashes.add(unit_hash)
    return duplicate_positions


def assert_exactly_duplicates_removed(result, rows, splitter):
    originals = dict(rows)
    expected = find_repeated_word_positions(rows, splitter)
    assert len(result) == len(rows) and any(expected.values())
    for doc_id, text, spans in collect_rows(
        result.select(["doc_id", "text", "removed"])
    ):
        original = originals[doc_id]
        removed_offsets = {
            offset for span in spans for offset in range(span["start"], span["end"])
        }
        assert text == "".join(
            c for offset, c in enumerate(original) if offset not in removed_offsets
        )
        words = enumerate(re.finditer(r"\S+", original))
        assert {
            position for position, word in words if word.start() in removed_offsets
        } == expected[doc_id]


def test_query_removes_exactly_the_long_duplicates(spark, sample_data, sample_rows):
    result = queries.unique_passages(spark, sample_data).toArrow()
    originals = dict(sample_rows)
    assert_exactly_duplicates_removed(result, sample_rows, UnitSplitter())
    for doc_id, text, n_removed, _ in collect_rows(result):
        assert n_removed == len(originals[doc_id]) - len(text)


@pytest.mark.parametrize("passage_words", [1, 12])
def test_removes_overlapping_duplicates_with_two_word_vocabulary(
    spark, as_if_large, passage_words
):
    rng = random.Random(2)
    words = ["ß ", "SS  ", "🙂 ", "🙂\u3000", "🙂\n"]
    rows = [(n, "".join(rng.choices(words, [5, 5, 5, 4, 1], k=n))) for n in range(90)]
    splitter = UnitSplitter(
        min_words=min(7, passage_words), passage_words=passage_words
    )
    result = remove_repeated_units(make_documents(spark, rows), splitter).toArrow()
    assert_exactly_duplicates_removed(result, rows, splitter)


def test_keeps_duplicate_one_word_below_threshold(spark):
    rows = [
        (n, f"{generate_text(20, n)} a{n} {generate_text(49, 'short')} b{n}")
        for n in range(20)
    ]
    assert texts_by_id(remove_repeated_units(make_documents(spark, rows))) == dict(rows)


def test_repeated_row_does_not_match_itself_across_ranks(spark):
    text = generate_text(70, "twice")
    rows = [(2, text, 1), (2, text, 9), (1, f"new {text}", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, age int")
    result = remove_repeated_units(docs, rank=F.col("age")).select("doc_id", "text")
    assert_same_rows(result, [(2, text), (2, text), (1, "new ")])


def test_detects_duplicate_passages_within_and_across_lines(spark, as_if_large):
    passage = generate_text(50, "passage")
    middle = " ".join(passage.split()[20:30])
    rows = [
        (n, f"{generate_text(n, n)} {passage} {generate_text(30, -n)}")
        for n in range(1, 60)
    ]
    rows += [
        (60, passage.upper().replace(" ", "\n", 7)),
        (61, generate_text(200, "clean")),
    ]
    texts = texts_by_id(remove_repeated_units(make_documents(spark, rows)))
    assert [doc_id for doc_id, text in texts.items() if middle in text.lower()] == [1]
    assert [doc_id for doc_id, text in rows if texts[doc_id] == text] == [1, 61]


def test_duplicate_lines_report_original_offsets_and_first_occurrence(spark):
    rows = [
        (1, "🙂 x\nRed  fox"),
        (2, "🙂🙂\n  red fox \nfox\nred FOX"),
        (3, "fox\nthe red fox"),
    ]
    duplicates_df = find_duplicate_units(
        make_documents(spark, rows), UnitSplitter(min_words=2, passage_words=None)
    )
    assert_same_rows(
        duplicates_df.drop("text_hash"), [(2, 5, 12, 1, 4), (2, 18, 25, 1, 4)]
    )


def test_keeps_paragraph_in_document_with_lowest_rank(spark):
    rows = [
        (1, "a b\nc\n\nown"),
        (2, "a\nb c\n \nmine"),
        (3, "a b\nd"),
        (None, "a b c"),
    ]
    paragraph_splitter = UnitSplitter(line_breaks=2, min_words=1, passage_words=None)
    result = remove_repeated_units(
        make_documents(spark, rows), paragraph_splitter, rank=-F.col("doc_id")
    )
    assert texts_by_id(result) == {
        1: "\n\nown",
        2: "a\nb c\n \nmine",
        3: "a b\nd",
        None: "",
    }


def test_handles_edge_case_rows(spark, as_if_large):
    rows = edge_case_rows()
    shared_text = generate_text(90, "shared")
    result = remove_repeated_units(make_documents(spark, rows)).toArrow()
    result_rows = collect_rows(result.select(["doc_id", "text"]))
    modified_ids = (None, -7, -8, 2**63 - 1)
    assert_same_rows(
        [row for row in result_rows if row[0] not in modified_ids],
        [(doc_id, text or "") for doc_id, text in rows if doc_id not in modified_ids],
    )
    assert {text for doc_id, text in result_rows if doc_id in (None, 2**63 - 1)} == {""}
    assert len({text for _, text in result_rows if shared_text in text}) == 1
    assert len(dict(result_rows)[-7].split()) < 20 and len(result_rows) == len(rows)
    assert_extra_columns_preserved(result)


def test_handles_empty_input(spark):
    assert (
        remove_repeated_units(make_documents(spark, [])).select("removed").collect()
        == []
    )


def test_rejects_min_words_greater_than_passage_words():
    with pytest.raises(ValueError):
        UnitSplitter(min_words=60, passage_words=50)
