"""Test that each pipeline stage applies its transformation and leaves clean documents unchanged."""

import pytest

import corpus_pipeline
from cinetally.llm.runtime import stage
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    edge_case_rows,
    generate_text,
)
from tests.llm.test_packing import reference_chunks
from tests.support import assert_same_rows, collect_rows

BANNER = "Subscribe to our newsletter for many more stories"
PASSAGE = generate_text(80, "passage")

# The abusive text in the first document is synthetic test data.
PLANTED_ROWS = [
    (1, f"{generate_text(60, 1)}. You idiot. I will hurt you."),
    *[(n, f"{generate_text(60, -n)}\n{BANNER}") for n in range(10, 16)],
    (20, generate_text(900, "original")),
    (
        21,
        generate_text(900, "original").upper().replace("É", "é").replace("Ü", "ü")
        + " more",
    ),
    (30, f"{generate_text(200, 'thirty')} {PASSAGE}"),
    (31, f"{generate_text(100, 'before')} {PASSAGE} {generate_text(100, 'after')}"),
    (40, generate_text(300, "clean")),
]


def write_documents(spark, data_dir, rows) -> str:
    docs = make_documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars", "7 AS removed"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id = 1) AS toxic").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    data_dir = write_documents(spark, tmp_path, PLANTED_ROWS + edge_case_rows())
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], data_dir)))
    *tables, pieces = [df.toArrow() for df in stage_dfs]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    original, non_toxic, without_boilerplate, near_deduped, passage_deduped = [
        {
            doc_id: text
            for doc_id, text, *_ in collect_rows(table)
            if doc_id in dict(PLANTED_ROWS)
        }
        for table in tables
    ]

    assert non_toxic == {
        doc_id: text for doc_id, text in original.items() if doc_id != 1
    }
    assert without_boilerplate == non_toxic | {
        n: generate_text(60, -n) for n in range(10, 15)
    }
    assert near_deduped == {
        doc_id: text for doc_id, text in without_boilerplate.items() if doc_id != 21
    }
    assert passage_deduped == near_deduped | {
        31: f"{generate_text(100, 'before')}  {generate_text(100, 'after')}"
    }

    final_rows = tables[-1].to_pylist()
    assert all(
        row["n_chars"] == len(row["text"]) and row["removed"] == 7 for row in final_rows
    )
    assert_extra_columns_preserved(tables[-1])
    expected = list(
        reference_chunks([(row["doc_id"], row["text"]) for row in final_rows], 2048)
    )
    assert_same_rows(
        pieces.select(["doc_id", "piece", "start", "length", "ids"]), expected
    )


@pytest.mark.parametrize("rows, pieces", [([], 0), ([(None, None), (None, None)], 1)])
def test_handles_empty_and_all_null_input(spark, tmp_path, rows, pieces):
    assert (
        corpus_pipeline.run(spark, write_documents(spark, tmp_path, rows)).count()
        == pieces
    )
