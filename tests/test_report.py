"""Tests for the catalogue queries on text files, through the library API and the CLI.

The catalogue and its malformed lines are synthetic. Semicolons are written as tabs.
"""

import re

import pytest

from cinetally.cli import main
from cinetally.functions.predicates import AcclaimThresholds, ReleaseFilter
from cinetally.plans import questions
from cinetally.plans.report import build_report_from_files
from cinetally.registry import QUERIES
from cinetally.sources.lines import InvalidInputError, valid_records
from cinetally.sources.schemas import RATINGS, TITLES
from cinetally.sources.text_files import check_folder
from cinetally.storage.versions import VersionedFolder
from tests.support import (
    INFINITY,
    NAN,
    physical_plan,
    records,
    collect_rows,
    settings,
    make_title,
)

FILES = {
    "title.basics.tsv": r"""
        tt01;movie;Alpha;Alpha;0;1990;\N;100;Drama,Crime
        tt02;movie;Beta;Beta;0;1999;\N;101;Drama,War
        tt03;movie;Gamma;Gamma;0;1989;\N;103;Drama
        tt04;movie;\N;\N;0;1995;\N;\N;Crime
        tt05;movie;Alpha;Alpha II;0;2018;\N;90;\N
        tt06;movie;Delta;Delta;0;2019;\N;120;Action
        tt07;tvMovie;Echo;Echo;0;1995;1996;30;Crime
        tt08;movie;"Fox;"Fox;1;1900;\N;10;Short,Short
        tt09;movie;Golf;Golf;0;1899;\N;1;Short
        tt10;movie;Hotel;Hotel;0;2000;\N;80;Action
        tt11;movie;India;India;0;2010;\N;\N;Action
        tt12;movie;Juliet;Juliet;0;2021;\N;\N;\N
        tt13;movie;Kilo;Kilo;0;2022;\N;\N;\N
        tt14;movie;Lima;Lima;0;2009;\N;\N;\N
        tt15;movie;Mike;Mike;0;\N;\N;\N;Drama
        tt16;movieClip;Nova;Nova;0;2015;\N;\N;\N
        tt17;movie;Oscar;Oscar;0;1950;\N;\N;\N
        tt18;movie;Papa;Papa;0;1960;\N;\N;Western
    """,
    "title.ratings.tsv": """
        tt01;7.5;500000
        tt02;7.5;499999
        tt03;9.0;900000
        tt04;7.5;600000
        tt05;8.0;700000
        tt06;9.0;900000
        tt07;9.9;900000
        tt08;5.0;5
        tt09;9.0;5
        tt10;7.4;900000
        tt15;9.9;900000
        tt16;9.9;900000
        tt17;6.0;10
        tt99;9.9;900000
    """,
    "title.crew.tsv": r"""
        tt01;\N;\N
        tt05;nm1,nm2;nm1,nm2
        tt06;nm3,nm7;nm5,nm8,nm9
        tt11;\N;nm1,nm4,nm9
        tt12;nm1,nm6;\N
        tt13;nm2;\N
        tt14;nm2;\N
        tt16;nm2;\N
    """,
    "name.basics.tsv": r"""
        nm1;Ann;1960;\N;director,writer;tt05
        nm2;Bo;1950;2023;director;tt05,tt06,tt11
        nm3;Cy;\N;\N;\N;\N
        nm4;Cy;1980;\N;writer;\N
        nm5;\N;\N;\N;\N;\N
        nm6;\N;\N;\N;\N;\N
        nm7;Di;\N;\N;director;\N
        nm8;Di;\N;\N;writer;\N
    """,
}


def write_files(folder, **extra_lines):
    for name, text in FILES.items():
        lines = [line.strip() for line in text.strip().splitlines()]
        lines += extra_lines.get(name.split(".")[1], [])
        (folder / name).write_text(
            "".join(line.replace(";", "\t") + "\n" for line in lines)
        )
    return str(folder)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("files"))


@pytest.fixture(scope="module")
def catalog(spark, folder):
    return check_folder(spark, folder).map(valid_records)


def test_report_contains_profile_and_four_query_results_in_order(spark, folder):
    report = build_report_from_files(spark, folder)
    sections = {name: collect_rows(df) for name, df in report.sections.items()}
    sections["acclaimed_movies"].sort()
    expected = {
        "table_profile": [
            (
                "title_basics",
                18,
                "tt01\tmovie\tAlpha\tAlpha\t0\t1990\t\\N\t100\tDrama,Crime",
            ),
            ("title_ratings", 14, "tt01\t7.5\t500000"),
            ("title_crew", 8, "tt01\t\\N\t\\N"),
            ("name_basics", 8, "nm1\tAnn\t1960\t\\N\tdirector,writer\ttt05"),
        ],
        "genre_runtime_stats": [
            ("Action", 100.0, 80, 120),
            ("Crime", 65.0, 30, 100),
            ("Drama", 101.33333587646484, 100, 103),
            ("Short", 7.0, 1, 10),
            ("War", 101.0, 101, 101),
        ],
        "acclaimed_movies": [("",), ("Alpha",), ("Alpha",)],
        "best_movie_by_decade_genre": [
            (0, "Short", '"Fox'),
            (8, "Drama", "Gamma"),
            (9, "Crime", ""),
            (9, "Drama", "Alpha"),
            (9, "War", "Beta"),
        ],
        "prolific_crew": [("", 2), ("Ann", 3), ("Cy", 2)],
    }
    assert list(sections.items()) == list(expected.items())


def test_report_raises_on_invalid_line_when_strict_and_quarantines_when_lenient(
    spark, tmp_path
):
    folder = write_files(tmp_path, ratings=["tt02;9,9;900000"])
    with pytest.raises(InvalidInputError, match="title_ratings .* line 15"):
        build_report_from_files(spark, folder)
    report = build_report_from_files(spark, folder, strict=False)
    assert report.sections["acclaimed_movies"].count() == 3
    assert collect_rows(report.rejected.select("file_name", "line_no", "reason")) == [
        ("title.ratings.tsv", 15, "bad_number")
    ]


def test_queries_accept_custom_filters_and_thresholds(catalog):
    titles, ratings = catalog.titles, catalog.ratings
    tv_filter = ReleaseFilter(1995, 1995, "tvMovie")
    assert collect_rows(
        questions.acclaimed_movies(
            titles, ratings, tv_filter, AcclaimThresholds(9.9, 1)
        )
    ) == [("Echo",)]
    assert collect_rows(
        questions.best_movie_by_decade_genre(titles, ratings, tv_filter)
    ) == [(9, "Crime", "Echo")]
    wider_filter = ReleaseFilter(2009, 2022)
    prolific = questions.prolific_crew(
        titles, catalog.crew, catalog.people, wider_filter, min_movies=3
    )
    assert collect_rows(prolific) == [("Ann", 3), ("Bo", 3)]


def test_duplicate_rating_handling_depends_on_query_variant(spark):
    titles = records(
        spark,
        TITLES,
        [make_title(f"tt{name}", name, 1995, genres=["Drama"]) for name in "AB"],
    )
    rating_rows = [
        ("ttA", 8.0, 10**6),
        ("ttA", 9.0, 10**6),
        ("ttB", 5.0, 1),
        ("ttA", 1.0, 1),
    ]
    ratings = records(spark, RATINGS, rating_rows)
    assert collect_rows(questions.acclaimed_movies(titles, ratings)) == [("A",), ("A",)]
    assert collect_rows(questions.acclaimed_movies_once(titles, ratings)) == [
        (1, "ttA", "A")
    ]
    assert collect_rows(questions.best_movie_by_decade_genre(titles, ratings)) == [
        (9, "Drama", "A")
    ]
    assert collect_rows(questions.best_movie_by_last_rating(titles, ratings)) == [
        (9, "Drama", "B")
    ]


def test_nan_rating_is_never_acclaimed_and_ranks_last(spark):
    rows = [
        make_title("tt1", "A", 1995, 90, ["Drama", "War"]),
        make_title("tt2", "B", 1995, 90, ["War"]),
    ]
    titles = records(spark, TITLES, rows)
    ratings = records(
        spark, RATINGS, [("tt1", NAN, 10**6), ("tt2", -INFINITY, 1), ("tt2", NAN, 1)]
    )
    assert questions.acclaimed_movies(titles, ratings).isEmpty()
    best_movies = questions.best_movie_by_decade_genre(titles, ratings)
    assert collect_rows(best_movies) == [(9, "Drama", "A"), (9, "War", "B")]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(QUERIES["acclaimed_movies"](spark, sample_data))
    assert (
        "EqualTo(title_type,movie)" in plan
        and "GreaterThanOrEqual(num_votes,500000)" in plan
    )
    assert "genres" not in plan and "line_no" not in plan


def test_cli_prints_or_saves_report(spark, folder, tmp_path, capsys):
    assert main(["report", folder]) == 0
    assert "|Ann |3" in capsys.readouterr().out
    assert main(["report", folder, "--lenient", "--save", str(tmp_path)]) == 0
    saved = VersionedFolder(spark, str(tmp_path))
    assert (
        saved.read("prolific_crew").count() == 3
        and saved.read("rejected_lines").isEmpty()
    )


def test_cli_reports_missing_and_invalid_input(spark, tmp_path, capsys):
    assert main(["report", str(tmp_path)]) == 1
    assert "title_basics is missing" in capsys.readouterr().err
    assert main(["run", "stream_rating_bursts", str(tmp_path)]) == 1
    assert "rating_updates" in capsys.readouterr().err
    assert main(["validate", write_files(tmp_path, crew=["tt17;nm1"])]) == 1
    assert "field_count" in capsys.readouterr().out


def test_cli_lists_and_runs_queries(spark, tiny_data, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert main(["run", "title_overview", tiny_data, "--output", str(tmp_path)]) == 0
    assert not VersionedFolder(spark, str(tmp_path)).read("overview").isEmpty()


def test_cli_saves_all_rows_and_prints_output_path_by_default(spark, tmp_path, capsys):
    # The malformed lines are synthetic test data.
    folder = write_files(tmp_path, crew=[f"broken {number}" for number in range(45)])
    assert main(["validate", folder]) == 1
    stdout = capsys.readouterr().out
    (path,) = re.findall(r"invalid_lines: 45 row\(s\) in (\S+)", stdout)
    assert spark.read.parquet(path).distinct().count() == 45
    assert re.findall(r"broken (\d+)", stdout) == [str(number) for number in range(20)]


@pytest.mark.parametrize(
    "name, keys",
    [("sort_by_key", ["name"]), ("sort_by_composite_key", ["decade", "genre"])],
)
def test_indexes_are_sorted_by_key(spark, tiny_data, name, keys):
    rows = collect_rows(QUERIES[name](spark, tiny_data).toArrow().select(keys))
    assert rows == sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    assert len(set(rows)) > 50
