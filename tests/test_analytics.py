"""Tests for large-group code paths, the search index, and approximation error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from cinetally.analytics import estimates, queries
from cinetally.analytics.partnerships import director_writer_pairs
from cinetally.analytics.search import build_index, search_titles
from cinetally.quality import queries as quality
from cinetally.quality.similar_names import find_similar_people
from cinetally.sources.catalog import read_current_catalog
from cinetally.sources.schemas import TITLES
from cinetally.storage.versions import VersionedFolder
from tests.support import (
    assert_matches_sql,
    physical_plan,
    records,
    collect_rows,
    sql_rows,
    make_title,
)


def test_similar_people_with_small_blocks_match_reference_sql(spark, awkward_data):
    pairs = find_similar_people(
        read_current_catalog(spark, awkward_data).people, block_people=1
    )
    assert_matches_sql(pairs, quality.similar_person_names, awkward_data)


def test_weekly_vote_gainers_filters_titles_before_label_shuffle(spark, sample_data):
    plan = physical_plan(queries.weekly_vote_gainers(spark, sample_data))
    assert "LeftSemi" in plan.partition("Partial")[2]


def test_search_index_is_reusable_across_queries(spark, tmp_path):
    names = ["Été noir", "Noir, noir!", "A long noir night", "Nothing", "...", None]
    index = VersionedFolder(spark, str(tmp_path))
    build_index(
        records(spark, TITLES, [make_title(f"tt{i}", n) for i, n in enumerate(names)]),
        index,
    )

    def get_matching_titles(query, **options):
        matches = search_titles(index, query, **options).orderBy("place")
        return [row.primary_title for row in matches.collect()]

    assert get_matching_titles("NOIR") == [
        "Noir, noir!",
        "Été noir",
        "A long noir night",
    ]
    assert get_matching_titles("noir, ÉTÉ", size=1) == ["Été noir"]
    assert get_matching_titles("ete") == get_matching_titles("?") == []


def test_runtime_quantiles_are_within_rank_error_bounds(spark, data_dir):
    exact = sql_rows(
        queries.approx_runtime_quantiles, "sorted_genre_runtimes", data_dir
    )
    estimated = collect_rows(
        queries.approx_runtime_quantiles(spark, data_dir).orderBy("genre")
    )
    assert [row[:2] for row in estimated] == [
        (genre, len(values)) for genre, values in exact
    ]
    for (_, count, *quantiles), (_, values) in zip(estimated, exact):
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in values
            assert bisect_left(values, value) <= (probability + 0.005) * count + 1
            assert bisect_right(values, value) >= (probability - 0.005) * count - 1


def assert_heavy_hitters(result_df, exact_counts):
    total = sum(exact_counts.values())
    rows = collect_rows(result_df)
    reported_ids = {tconst for tconst, _, _ in rows}
    assert len(reported_ids) == len(rows)
    assert reported_ids >= {
        tconst for tconst, count in exact_counts.items() if count >= 0.001 * total
    }
    for tconst, estimate, total_rows in rows:
        assert total_rows == total
        assert (
            exact_counts[tconst]
            >= 0.0005 * total
            >= abs(estimate - exact_counts[tconst])
        )


def test_approx_busiest_titles_are_within_error_bounds(spark, data_dir):
    exact_counts = dict(
        sql_rows(queries.approx_busiest_titles, "feed_rows_per_title", data_dir)
    )
    assert_heavy_hitters(queries.approx_busiest_titles(spark, data_dir), exact_counts)


def test_finds_heavy_hitters_when_titles_far_outnumber_counters(spark):
    # Fifty titles are exactly at the frequency threshold and fifty are just under half of it.
    # All other titles appear once.
    tconst_expr = "CASE WHEN id < 20000 THEN id % 50 WHEN id < 29950 THEN 50 + id % 50 ELSE id END"
    updates_df = spark.range(400_000).selectExpr(f"string({tconst_expr}) AS tconst")
    exact_counts = dict(collect_rows(updates_df.groupBy("tconst").count()))
    for input_df in (updates_df, updates_df.repartition(3)):
        assert_heavy_hitters(
            estimates.find_frequently_updated_titles(input_df), exact_counts
        )
