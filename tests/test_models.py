"""Tests for model accuracy on held-out titles, label leakage, and edge cases."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from cinetally.models import queries
from cinetally.models.career_clusters import cluster_careers, fill_empty_clusters
from cinetally.models.collaborators import recommend_writers
from cinetally.models.ratings import predict_ratings
from cinetally.models.regression import fit_rating_regression
from cinetally.models.runtimes import impute_runtimes
from cinetally.sources.schemas import CREW, RATINGS, TITLES
from cinetally.storage.versions import VersionedFolder
from tests.support import (
    assert_same_rows,
    records,
    collect_rows,
    sql_rows,
    table_rows,
    make_title,
    write_data_folder,
)

# Predictor -> (name of its unlabeled split, SQL statement that returns every title's label).
LABEL_TABLES = {
    queries.predict_ratings: ("unrated", "rating_labels"),
    queries.impute_runtimes: ("missing", "runtime_labels"),
    queries.predict_genres: ("unlabeled", "genre_labels"),
}


def run_and_check_predictions(spark, query, data_dir, output):
    """Check prediction coverage; return training labels, test pairs, predictions and scores."""
    unlabeled_split, statement = LABEL_TABLES[query]
    labels = dict(sql_rows(query, statement, data_dir))
    labeled_ids = {tconst for tconst, label in labels.items() if label is not None}
    test_ids = {tconst for tconst in labeled_ids if tconst[-1] in "05"}
    rows = collect_rows(query(spark, data_dir, str(output)))
    splits = dict.fromkeys(test_ids, "test") | dict.fromkeys(
        labels.keys() - labeled_ids, unlabeled_split
    )
    assert_same_rows([row[:2] for row in rows], list(splits.items()))
    test_pairs = [
        (predicted, labels[tconst])
        for tconst, _, predicted in rows
        if tconst in test_ids
    ]
    scores = VersionedFolder(spark, str(output)).read("scores").first()
    return (
        [labels[t] for t in labeled_ids - test_ids],
        test_pairs,
        [row[2] for row in rows],
        scores,
    )


def other_rating(row):
    return (*row[:2], 11 - row[2], 7)


def other_runtime(row):
    return (*row[:8], row[8] and 9 * row[8], row[9])


def other_genres(row):
    return (*row[:9], row[9] and [genre.replace("a", "o") for genre in row[9]])


@pytest.mark.parametrize(
    ("query", "table", "change"),
    [
        (queries.predict_ratings, "title_ratings", other_rating),
        (queries.impute_runtimes, "title_basics", other_runtime),
        (queries.predict_genres, "title_basics", other_genres),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, tiny_data, tmp_path, query, table, change
):
    tables = {t.name: table_rows(t.name, tiny_data) for t in (TITLES, RATINGS, CREW)}
    tables[table] = [
        change(row) if row[1][-1] in "05" else row for row in tables[table]
    ]
    assert_same_rows(
        query(spark, write_data_folder(tmp_path, **tables)), query(spark, tiny_data)
    )


@pytest.mark.parametrize(
    ("query", "fallback"),
    [
        (queries.predict_ratings, 5.5),
        (queries.impute_runtimes, 60),
        (queries.predict_genres, None),
    ],
)
def test_predictors_use_fallback_without_training_data(
    spark, tmp_path, query, fallback
):
    titles = [
        (1, *make_title("tt10", "A", 2000, 90, ["War"])),
        (2, *make_title("tt11", kind=None)),
    ]
    data_dir = write_data_folder(
        tmp_path, title_basics=titles, title_ratings=[(1, "tt10", 8.0, 1)]
    )
    assert [row[2] for row in collect_rows(query(spark, data_dir))] == [fallback] * 2


def test_high_cardinality_features_get_separate_effects(spark):
    runtime_by_genre = {"Sci-Fi": 200, "Romance": 50} | {
        f"g{n}": 60 + n % 90 for n in range(700)
    }
    titles = [
        make_title(
            f"tt{genre}-{suffix}", "A", 2000, None if suffix == 9 else runtime, [genre]
        )
        for genre, runtime in runtime_by_genre.items()
        for suffix in (2, 3, 9)
    ]
    predictions = impute_runtimes(records(spark, TITLES, titles)).rows
    expected = {f"tt{genre}-9": runtime for genre, runtime in runtime_by_genre.items()}
    actual = dict(collect_rows(predictions.select("tconst", "predicted_minutes")))
    assert actual == pytest.approx(expected, rel=0.05)


@pytest.mark.parametrize("directors_matter, chosen", [(True, 1), (False, 64)])
def test_director_regularization_is_tuned_on_validation_set(
    spark, caplog, directors_matter, chosen
):
    def make_rating(title_index):
        # The test set always favors the opposite hyperparameter choice.
        follows_director = {1: directors_matter, 0: not directors_matter}.get(
            title_index % 5, True
        )
        return 8.0 if (title_index // 10 % 2 == 1) == follows_director else 3.0

    titles = records(spark, TITLES, [make_title(f"tt{n}") for n in range(200)])
    ratings = records(
        spark, RATINGS, [(f"tt{n}", make_rating(n), 9) for n in range(200)]
    )
    crew = records(
        spark, CREW, [(f"tt{n}", [f"nm{n // 10}"], None) for n in range(200)]
    )
    with caplog.at_level("INFO", "cinetally"):
        predict_ratings(titles, ratings, crew)
    assert f"Chose {chosen} on the validation titles" in caplog.messages


def test_regression_returns_null_when_fit_is_not_unique(spark):
    feature_fns = {
        "One year": lambda n: (2003, 80 + n * n),
        "Ever longer": lambda n: (1990 + n, 80 + 7 * n),
        "Free": lambda n: (1990 + n, 80 + n * n),
    }
    movies = [(f"{genre}{n}", genre, n) for genre in feature_fns for n in range(12)]
    titles = [
        make_title(tconst, "A", *feature_fns[genre](n), [genre])
        for tconst, genre, n in movies
    ]
    ratings = [(tconst, 2 + n / 2, 1 + n * 37 % 11) for tconst, _, n in movies]
    fits = fit_rating_regression(
        records(spark, TITLES, titles), records(spark, RATINGS, ratings)
    )
    assert {genre: tuple(fit) for genre, _, *fit in collect_rows(fits)} == {
        "One year": (None,) * 5,
        "Ever longer": (None,) * 5,
        "Free": pytest.approx((7, 5, 0, 0, 0), abs=1e-6),
    }


def test_career_clustering_handles_five_thousand_genres(spark):
    titles = [
        make_title(f"tt{n}", genres=[f"kind{n // 5 % 8}", f"rare{n}"])
        for n in range(5_000)
    ]
    crew = [(f"tt{n}", [f"{n // 5}"], None) for n in range(5_000)]
    rows = collect_rows(
        cluster_careers(records(spark, TITLES, titles), records(spark, CREW, crew))
    )
    assert len(rows) == 1_000 and {cluster for *_, cluster in rows} == set(range(8))
    genre_cluster_counts = Counter(
        (int(nconst) % 8, cluster) for nconst, _, cluster in rows
    )
    assert sum(count for _, count in genre_cluster_counts.most_common(8)) > 850


def test_empty_clusters_are_filled_without_emptying_others(spark):
    rows = [([0.1], 9, 0), ([0.2], 5, 2), ([0.3], 1, 2), ([0.4], 1, 2)]
    points = spark.createDataFrame(
        rows, "profile array<double>, count long, prediction int"
    )
    assignments = points.select(fill_empty_clusters(points, [1, 3, 4]))
    assert_same_rows(assignments, [(0,), (1,), (2,), (3,)])


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_recommends_five_new_writers_per_director_when_available(spark, request, data):
    data_dir = request.getfixturevalue(data)
    candidates = dict(
        sql_rows(queries.recommend_collaborators, "unmet_writers", data_dir)
    )
    recommendations = defaultdict(list)
    rows = sorted(collect_rows(queries.recommend_collaborators(spark, data_dir)))
    for director, rank, writer, _, score in rows:
        recommendations[director].append(writer)
        assert rank == len(recommendations[director]) and 0 < score <= 1
    assert recommendations.keys() <= candidates.keys()
    for director, writers in candidates.items():
        assert len(set(writers) & set(recommendations[director])) == len(
            recommendations[director]
        )
        assert len(recommendations[director]) == min(5, len(writers))


def test_recommends_remaining_writer_when_director_has_worked_with_all_others(spark):
    writers = [f"nm{n}" for n in range(500)]
    crew = [("tt1", ["nmA"], writers), ("tt2", None, writers), ("tt3", None, ["nmZ"])]
    recommendations = recommend_writers(
        records(spark, TITLES, []), records(spark, CREW, crew)
    )
    assert collect_rows(recommendations.drop("score")) == [("nmA", 1, "nmZ", "overall")]
