"""Small synthetic corpora for tests."""

import os
import random
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "text_hash",
    "start",
    "digest",
    "bucket",
    "count",
    "rank",
    "a.b",
]


def generate_text(num_words: int, seed: object) -> str:
    """Generate text from synthetic words. Different seeds produce no shared phrases."""
    rng = random.Random(str(seed))
    syllables = "ka lo mi nu ré sa ti vo zü po an el".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows() -> list[Row]:
    """Return rows with null, blank, very long or unusual text, null or extreme ids, and duplicates."""
    shared_text = generate_text(90, "shared")
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\n "),
        (-4, "one"),
        (-5, "\n".join(generate_text(60, line_no) for line_no in range(500))),
        (-6, "ΑΣ İstanbul é 漢字　かな 🙂🙂 \x00\x1c\x85 it's 12³ <|endoftext|>"),
        (-7, "la " * 400),
        (None, None),
        (None, shared_text),
        (-8, shared_text),
        (-8, shared_text),
        (-8, f"{generate_text(70, 'other')}\n{shared_text}"),
        (-9, generate_text(80, "twins")),
        (-9, generate_text(80, "twins")),
        (2**63 - 1, generate_text(70, "last")),
        (-(2**63), generate_text(70, "last")),
    ]


def make_documents(
    spark: SparkSession, rows: list[Row], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame, adding ``CONFLICTING_COLUMNS`` filled with their own names."""
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            **{
                name: pa.array([name] * len(rows), pa.string())
                for name in CONFLICTING_COLUMNS
            },
        }
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def assert_extra_columns_preserved(result: pa.Table) -> None:
    for name in CONFLICTING_COLUMNS:
        assert set(result[name].to_pylist()) <= {name}


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)
