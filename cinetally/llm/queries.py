"""Queries that run each corpus operator with production settings on a data directory's tables.

When an operator's output is as large as the corpus, the query returns a digest of it.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm import line_dedup, packing, threshold_search, warc
from cinetally.llm.bpe import Tokenizer, token_count
from cinetally.llm.simhash import SimHash
from cinetally.llm.substring_dedup import remove_repeated_units
from cinetally.llm.suffix_dedup import remove_repeats
from cinetally.llm.toxicity import THRESHOLD, ToxicityModel
from cinetally.sources.catalog import table_path
from cinetally.storage.versions import output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def load_tokenizer(
    spark: SparkSession, name: str, directory: str | None = None
) -> Tokenizer:
    """Load the named tokenizer from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.load(
        spark, os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
    )


def is_held_out() -> Column:
    """Return a predicate for the third of documents whose labels are held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the held-out set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return ToxicityModel.fit(docs, labels.filter(~is_held_out()))


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents and split them into pieces that fit a training sequence."""
    tokenizer = load_tokenizer(docs.sparkSession, WORD_TOKENIZER, tokenizer_dir)
    return packing.split_into_pieces(tokenizer.encode(docs))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir)
    tokenizer = load_tokenizer(spark, BYTE_TOKENIZER, tokenizer_dir).with_lexicon(docs)
    return tokenizer.round_trip(docs).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def unique_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen passages removed, plus the removed spans."""
    return remove_repeated_units(read_table(spark, data_dir)).select(
        "doc_id", "text", _total_length("removed").alias("n_removed"), "removed"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document piece in the packed training sequences."""
    pieces = build_training_pieces(read_table(spark, data_dir), tokenizer_dir)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = read_table(spark, data_dir)
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return (
        train_toxicity_model(docs, data_dir)
        .score(docs)
        .select(
            "doc_id",
            is_held_out().alias("held_out"),
            "score",
            predicted.alias("predicted"),
        )
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document and hash the remaining text."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs)).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("text", 256).alias("kept_sha256"),
        "keep",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated 400-byte windows and hash the remaining bytes."""
    return remove_repeats(read_table(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        (F.octet_length("kept") + _total_length("removed")).alias("n_bytes"),
        _total_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to indexed WARC archives, read them back and return record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archives = warc.Archives.write(pages, output_folder(spark, output_dir))
    return warc.measure_payloads(
        archives.read_records(),
        payload_bytes=F.octet_length("payload").cast("long"),
        payload_digest=warc.payload_digest(F.col("payload")),
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner-product matches for each embedding whose id is divisible by 50."""
    vectors = threshold_search.quantize(read_table(spark, data_dir, "embeddings"))
    return threshold_search.search_top_k(vectors, F.col("vec_id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = SimHash().groups(read_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _total_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
