"""Tests on a small synthetic catalogue, with results computed by hand independently of any SQL."""

from datetime import date
from math import sqrt

import pytest

from cinetally.registry import QUERIES
from tests.support import (
    NAN,
    assert_same_rows,
    make_timestamp,
    with_line_numbers,
    make_person,
    make_title,
    write_data_folder,
)

TITLES = [
    make_title("t1", "Old", 1980, 10, ["Noir"]),
    make_title("t1", "Dawn", 1990, 100, ["Drama", "War"]),
    make_title("t2", " DAWN", 1990, 102, ["Drama"]),
    make_title("t3", "Noon", 1991, 104, ["Drama", "Drama"]),
    make_title("t4", None, 1995, 0, ["War"]),
    make_title("t5", "Dusk", None, 106),
    make_title("t6", "Pilot", 2001, None, ["Drama"], kind="short"),
]
RATINGS = [
    ("t1", 8.0, 25_000),
    ("t2", 6.0, 75_000),
    ("t3", 7.0, 25_000),
    ("t4", NAN, 0),
    ("t9", 5.0, 125_000),
    ("t9", 5.0, 125_000),
]
CREW = [
    ("t1", ["a"], ["b", "a"]),
    ("t2", ["a"], ["b"]),
    ("t3", ["a"], None),
    ("t4", ["a"], ["x"]),
    ("t6", [], ["c"]),
]
PEOPLE = [
    make_person("a", "Ann Lee", 1950, 1992, ["t1", "t6", "t5", "t8"]),
    make_person("b", "ann  leo", 1950),
    make_person("c", None, 2002, 2000),
    make_person("d", "Ann Lee", 1950),
]


def update(update_id, rating, votes, day, delay_days=0):
    return (
        update_id,
        "t1",
        rating,
        votes,
        make_timestamp(days=day),
        make_timestamp(days=day + delay_days),
    )


def make_delivery_rows(*lines):
    return with_line_numbers(
        ("delivery.tsv", line.replace("|", "\t")) for line in lines
    )


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("example"),
        title_basics=with_line_numbers(TITLES),
        title_ratings=with_line_numbers(RATINGS),
        title_crew=with_line_numbers(CREW),
        name_basics=with_line_numbers(PEOPLE),
        title_basics_tsv=make_delivery_rows(
            r"t1|movie|Dawn|Dawn|0|+1990|1991|\N|War,Drama"
        ),
        title_ratings_tsv=make_delivery_rows(
            "t1|8.0|25000", "t2|6.5|9", "t2|6,5|1", "t4|NaN|0", "t7|1|1"
        ),
        name_basics_tsv=make_delivery_rows(
            r"d|Ann Lee|1950|\N|\N|,", r"e|Eve|\N|\N|\N|\N"
        ),
        rating_updates=[
            *[update(1, 7.0, 10, day=0)] * 2,
            update(2, 7.0, 30, day=6),
            update(3, 0.0, 35, day=7),
            update(4, 8.0, 45, day=8, delay_days=13),
            update(5, 7.0, 95, day=21),
        ],
    )


# Keyed by query name, optionally followed by " where <condition>" to filter the rows compared.
EXPECTED = {
    "column_profile where table_name IN ('title_ratings', 'title_crew')": [
        ("title_ratings", "tconst", 6, 0, 5, 2.0, 2.0),
        ("title_ratings", "average_rating", 6, 0, 5, 5.0, 8.0),
        ("title_ratings", "num_votes", 6, 0, 4, 0.0, 125_000.0),
        ("title_crew", "tconst", 5, 0, 5, 2.0, 2.0),
        ("title_crew", "directors", 5, 0, 2, 0.0, 1.0),
        ("title_crew", "writers", 5, 1, 4, 1.0, 2.0),
    ],
    "duplicate_keys": [
        ("title_basics", "t1", 2, 2, 1, 2),
        ("title_ratings", "t9", 2, 1, 5, 6),
    ],
    "dangling_references": [
        ("title_ratings.tconst", "t9", 2),
        ("title_crew.writers", "x", 1),
        ("name_basics.known_for_titles", "t8", 1),
    ],
    "implausible_values": [
        ("title_basics", 4, "bad_list_element", "t3"),
        ("title_basics", 5, "runtime_not_positive", "t4"),
        ("title_ratings", 4, "rating_out_of_range", "t4"),
        ("title_ratings", 4, "votes_not_positive", "t4"),
        ("name_basics", 3, "death_before_birth", "c"),
    ],
    "credits_outside_lifetime": [
        ("t4", "a", 1995, 1950, 1992, "after_death"),
        ("t6", "c", 2001, 2002, 2000, "before_birth"),
    ],
    "known_for_check": [
        ("a", "t1", "credited"),
        ("a", "t6", "not_credited"),
        ("a", "t5", "no_crew"),
        ("a", "t8", "unknown_title"),
    ],
    "duplicate_titles": [("t1", "dawn", "t1", 2), ("t2", "dawn", "t1", 2)],
    "similar_person_names": [
        ("a", "b", 1950, 1),
        ("a", "d", 1950, 0),
        ("b", "d", 1950, 1),
    ],
    "feed_health": [
        (date(2024, 1, 1), 1, 1, 0, 0, 0.0),
        (date(2024, 1, 7), 1, 0, 0, 0, 0.0),
        (date(2024, 1, 8), 1, 0, 0, 1, 0.0),
        (date(2024, 1, 22), 2, 0, 1, 0, 13 * 86_400.0),
    ],
    "delivery_title_changes": [
        ("t1", "end_year", None, "1991"),
        ("t1", "runtime_minutes", "100", None),
        ("t1", "genres", "Drama,War", "War,Drama"),
    ],
    "upsert_ratings": [
        ("t1", 8.0, 25_000, "unchanged"),
        ("t2", 6.5, 9, "updated"),
        ("t3", 7.0, 25_000, "unchanged"),
        ("t4", NAN, 0, "unchanged"),
        ("t7", 1.0, 1, "inserted"),
        ("t9", 5.0, 125_000, "unchanged"),
    ],
    "upsert_people where nconst > 'b'": [
        ("c", None, 2002, 2000, None, None, "unchanged"),
        ("d", "Ann Lee", 1950, None, None, [], "updated"),
        ("e", "Eve", None, None, None, None, "inserted"),
    ],
    "rating_history": [
        ("t1", make_timestamp(days=0), make_timestamp(days=8), 7.0, 10, 30),
        ("t1", make_timestamp(days=8), make_timestamp(days=21), 8.0, 45, 45),
        ("t1", make_timestamp(days=21), None, 7.0, 95, 95),
    ],
    "title_overview where tconst NOT IN ('t2', 't3')": [
        (
            "t1",
            "movie",
            "Dawn",
            1990,
            8.0,
            25_000,
            ["Ann Lee"],
            ["ann  leo", "Ann Lee"],
        ),
        ("t4", "movie", None, 1995, None, None, ["Ann Lee"], []),
        ("t5", "movie", "Dusk", None, None, None, [], []),
        ("t6", "short", "Pilot", 2001, None, None, [], [""]),
    ],
    "top_movies_by_decade_genre": [
        (1990, "Drama", 1, "t1", "Dawn", 8.0),
        (1990, "Drama", 2, "t3", "Noon", 7.0),
        (1990, "Drama", 3, "t2", " DAWN", 6.0),
        (1990, "War", 1, "t1", "Dawn", 8.0),
    ],
    "weighted_movie_chart": [
        (1, "t1", "Dawn", 25_000, 7.5),
        (2, "t3", "Noon", 25_000, 7.0),
        (3, "t2", " DAWN", 75_000, 6.25),
    ],
    "top_directors_by_genre": [("Drama", 1, "a", "Ann Lee", 3, 7.0)],
    "vote_ranking": [
        ("t9", 125_000, 1, 0.5),
        ("t2", 75_000, 2, 0.8),
        ("t1", 25_000, 3, 1.0),
        ("t3", 25_000, 3, 1.0),
    ],
    "weekly_vote_gainers": [
        (date(2024, 1, 8), 1, "t1", 15, "Dawn"),
        (date(2024, 1, 22), 1, "t1", 50, "Dawn"),
    ],
    "runtime_cube where NOT by_type AND NOT by_decade OR by_type AND by_decade AND NOT by_genre": [
        (False, False, False, None, None, None, 6, 82.4, 0, 106),
        (False, False, True, None, None, "Drama", 4, 102.0, 100, 104),
        (False, False, True, None, None, "War", 2, 50.0, 0, 100),
        (False, False, True, None, None, None, 1, 106.0, 106, 106),
        (True, True, False, "movie", 1990, None, 4, 76.5, 0, 104),
        (True, True, False, "movie", None, None, 1, 106.0, 106, 106),
        (True, True, False, "short", 2000, None, 1, None, None, None),
    ],
    "runtime_outliers": [("t4", "movie", 0, 100, 104)],
    "genre_rating_distribution": [
        ("Drama", 3, 125_000, 7.0, 6.6, sqrt(2 / 3), 7.0),
        ("War", 1, 25_000, 8.0, 8.0, 0.0, 8.0),
    ],
    "genre_year_trends": [
        ("Drama", 1990, 2, 1.0, 2, 101.0),
        ("Drama", 1991, 1, 1.0, -1, 102.0),
        ("War", 1990, 1, 0.5, 1, 100.0),
        ("War", 1995, 1, 1.0, 1, 0.0),
    ],
    "genre_rules": [("Drama", "War", 1, 0.25, 0.625), ("War", "Drama", 1, 0.5, 0.625)],
    "filmographies": [
        ("a", "t1", "Ann Lee", "Dawn", 1990, True, True, 1),
        ("a", "t2", "Ann Lee", " DAWN", 1990, True, False, 2),
        ("a", "t3", "Ann Lee", "Noon", 1991, True, False, 3),
        ("a", "t4", "Ann Lee", "", 1995, True, False, 4),
        ("b", "t1", "ann  leo", "Dawn", 1990, False, True, 1),
        ("b", "t2", "ann  leo", " DAWN", 1990, False, True, 2),
        ("c", "t6", "", "Pilot", 2001, False, True, 1),
    ],
    "career_summary": [
        ("a", "Ann Lee", 4, 4, 1, 1990, 1995, 7.0, "t1"),
        ("b", "ann  leo", 2, 0, 2, 1990, 1990, 7.0, "t1"),
        ("c", None, 1, 0, 1, 2001, 2001, None, None),
        ("d", "Ann Lee", 0, 0, 0, None, None, None, None),
    ],
    "career_streaks": [
        ("a", 3, 2, 1990, 3),
        ("b", 1, 1, 1990, 0),
        ("c", 1, 1, 2001, 0),
        ("x", 1, 1, 1995, 0),
    ],
    "crew_turnover_by_year": [
        (1990, 2, 2, 1, 2),
        (1991, 1, 0, 0, 1),
        (1995, 2, 1, 2, 2),
        (2001, 1, 1, 1, 1),
    ],
    "director_track_record": [
        ("t1", "a", 1990, 0, None, None),
        ("t2", "a", 1990, 0, None, None),
        ("t3", "a", 1991, 2, 7.0, 1),
        ("t4", "a", 1995, 3, 7.0, 4),
    ],
    "director_writer_pairs": [("a", "b", 2, 1990, 1990, 7.0)],
}


@pytest.mark.parametrize("case", EXPECTED)
def test_query_matches_hand_computed_results(spark, example, case):
    name, _, condition = case.partition(" where ")
    assert_same_rows(
        QUERIES[name](spark, example).filter(condition or "true"), EXPECTED[case]
    )


def test_prolific_namesakes_counts_shared_movie_once_per_name(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        title_basics=with_line_numbers(
            [make_title("t1", year=2010), make_title("t2", year=2021), make_title("t3")]
        ),
        title_crew=with_line_numbers(
            [("t1", ["a"], ["d", "b"]), ("t2", ["a"], ["b"]), ("t3", ["d"], [])]
        ),
        name_basics=with_line_numbers(PEOPLE),
    )
    expected = [("Ann Lee", "a", 2, 2), ("Ann Lee", "d", 1, 2)]
    assert_same_rows(QUERIES["prolific_namesakes"](spark, data_dir), expected)
