"""Test line deduplication against an in-memory reference implementation."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest

from cinetally.llm import queries
from cinetally.llm.line_dedup import apply_bitmaps, build_keep_bitmaps, read_bitmap
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows


def reference_line_dedup(rows, min_length=40, min_documents=5):
    def normalize(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(doc_ids - {None}, default=None)
        for line, doc_ids in doc_ids_by_line.items()
        if len(line) >= min_length and len(doc_ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def make_shared_line_rows():
    """Yield documents with shared boilerplate and boundary cases for both dedup thresholds."""
    for doc_id in range(120):
        boilerplate = "All Rights Reserved by the Owners of this Site"
        lines = [
            generate_text(9, doc_id),
            [boilerplate, f" {boilerplate.upper()}\r"][doc_id % 2],
            "",
        ]
        lines += [
            generate_text(9, f"{group_size}/{doc_id // group_size}")
            for group_size in (4, 5, 5, 7)
        ]
        lines += ["é" * 39, "é" * 40, "É" * 40 if doc_id < 3 else "\xa0" + "x" * 39]
        yield doc_id, "\n".join(lines)


def test_common_lines_query_matches_reference(spark, sample_data, sample_rows):
    expected = [
        (*fields, sha256(text.encode()).hexdigest())
        for *fields, text in reference_line_dedup(sample_rows)
    ]
    assert_same_rows(queries.common_lines(spark, sample_data).drop("keep"), expected)


@pytest.mark.parametrize(
    "rows, thresholds",
    [
        ([*make_shared_line_rows(), *edge_case_rows()], (40, 5)),
        (edge_case_rows(), (0, 2)),
        ([], (40, 5)),
    ],
    ids=["shared", "every repeat", "empty"],
)
def test_deduplicates_lines_across_batches_and_tasks(
    spark, as_if_large, rows, thresholds
):
    docs = make_documents(spark, rows)
    result = apply_bitmaps(docs, build_keep_bitmaps(docs, *thresholds)).toArrow()
    columns = ["doc_id", "n_lines", "n_dropped", "text"]
    assert_same_rows(
        result.select(columns), list(reference_line_dedup(rows, *thresholds))
    )
    assert_extra_columns_preserved(result)


def test_bitmap_compresses_well_below_one_bit_per_line(spark):
    lines = [f"line {line_no}" for line_no in range(20_000)]
    docs = make_documents(spark, [(1, "\n".join(lines)), (2, "line 77")])
    bitmap = (
        build_keep_bitmaps(docs, min_length=0, min_documents=2)
        .filter("doc_id = 1")
        .first()
    )
    assert len(bitmap.keep) < 100
    assert (~read_bitmap(bitmap.keep, bitmap.n_lines)).nonzero()[0].tolist() == [77]
