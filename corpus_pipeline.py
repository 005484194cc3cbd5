"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Outputs are checkpointed as Parquet in the
shared directory, so losing an executor recomputes at most part of one stage. The second stage
replaces null text with an empty string, and the third deduplicates repeated rows. Extra columns
pass through to the last stage. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from cinetally.llm import line_dedup, packing
from cinetally.llm.documents import rewrite_texts
from cinetally.llm.queries import (
    read_table,
    train_toxicity_model,
    build_training_pieces,
)
from cinetally.llm.runtime import stage
from cinetally.llm.simhash import SimHash
from cinetally.llm.substring_dedup import remove_repeated_units
from cinetally.storage.workspace import delete_staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a grammar model trained on the labels in ``sf_dir``."""
    return train_toxicity_model(docs, sf_dir).keep_clean(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping each in one document."""
    bitmaps = stage(line_dedup.build_keep_bitmaps(docs))
    return rewrite_texts(docs, lambda texts: line_dedup.apply_bitmaps(texts, bitmaps))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return SimHash().deduplicate(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated passages, keeping the first occurrence."""
    return rewrite_texts(docs, remove_repeated_units)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the chunks of token ids into training sequences."""
    return packing.pack_pieces(build_training_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir)
    previous_outputs = []
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
        delete_staged(*previous_outputs)
        previous_outputs = [docs]
    return docs
