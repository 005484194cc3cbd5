"""An inverted index of titles with BM25 search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.text import tokenize_words
from cinetally.operators.ranking import top_overall
from cinetally.storage.versions import VersionedFolder
from cinetally.storage.workspace import write_table

# Standard BM25 parameters: term frequency saturation (k1) and document length normalisation (b).
BM25_K1 = 1.2
BM25_B = 0.75


def build_index(titles: DataFrame, index: VersionedFolder) -> None:
    """Publish the ``titles`` with at least one token, their ``postings`` and corpus ``statistics``.

    There is one posting per word occurrence. Postings are sorted by word so that a search can skip
    most unrelated data, and range-partitioned by word and title so that a very common word is
    spread across many files.
    """
    tokenized = titles.select(
        "tconst", "primary_title", tokenize_words("primary_title").alias("words")
    )
    with index.new_version() as path:
        documents = write_table(tokenized.filter(F.size("words") > 0), f"{path}/titles")
        doc_length = F.size("words").alias("word_count")
        stats = documents.agg(
            F.count("*").alias("titles"), F.avg(doc_length).alias("mean_words")
        )
        stats.write.parquet(f"{path}/statistics")
        postings = documents.select(
            F.explode("words").alias("word"), "tconst", doc_length
        )
        sorted_postings = postings.repartitionByRange(
            "word", "tconst"
        ).sortWithinPartitions("word")
        sorted_postings.write.parquet(f"{path}/postings")


def search_titles(index: VersionedFolder, query: str, size: int = 100) -> DataFrame:
    """Return the top BM25 matches for the terms in ``query``, ignoring case.

    Scores are compared to six decimals, and ties are broken by lower id.
    """
    spark, version_path = index.spark, index.current()
    stats = spark.read.parquet(f"{version_path}/statistics")
    stats_row = stats.withColumn("terms", tokenize_words(F.lit(query))).first()
    postings = (
        spark.read.parquet(f"{version_path}/postings")
        .filter(F.col("word").isin(stats_row.terms))
        .groupBy("word", "tconst", "word_count")
        .agg(F.count("*").alias("frequency"))
    )
    # Small enough to broadcast: one row per query term.
    doc_freqs = F.broadcast(postings.groupBy("word").agg(F.count("*").alias("holders")))

    doc_freq = F.col("holders")
    term_freq = F.col("frequency")
    idf = F.log1p((stats_row.titles - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = (
        1 - BM25_B + BM25_B * F.col("word_count") / F.lit(stats_row.mean_words)
    )
    score = idf * (BM25_K1 + 1) * term_freq / (term_freq + BM25_K1 * length_norm)
    scores = (
        postings.join(doc_freqs, "word")
        .groupBy("tconst")
        .agg(F.sum(score).alias("score"))
    )

    top_matches = top_overall(scores, [F.round("score", 6).desc(), "tconst"], size)
    results = top_matches.join(spark.read.parquet(f"{version_path}/titles"), "tconst")
    return results.select("place", "tconst", "primary_title", "score")
