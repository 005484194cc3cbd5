"""Tests for the output of table-writing jobs after a single run, a rerun and a crash.

All input lines, including the malformed ones, are synthetic.
"""

import pytest
from pyspark.sql import functions as F

from cinetally.cli import main
from cinetally.maintenance import file_load, genre_stats, queries, upserts
from cinetally.sources.catalog import (
    read_checked_lines,
    read_current_catalog,
    read_stored_catalog,
)
from cinetally.sources.lines import (
    check_lines,
    invalid_lines,
    load_lines,
    valid_records,
)
from cinetally.sources.schemas import CREW, RATINGS, TABLES, TITLES
from cinetally.sources.text_files import check_folder
from cinetally.storage.versions import VersionedFolder, resolve_current_version
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_lines,
    records,
    collect_rows,
    make_title,
    write_data_folder,
)


@pytest.fixture
def target(spark, tmp_path):
    return VersionedFolder(spark, str(tmp_path))


def test_file_load_resumes_after_crash_and_is_idempotent(
    spark, awkward_data, target, crash_at_commit
):
    crash_at_commit("title_crew")
    with pytest.raises(OSError):
        queries.strict_file_load(spark, awkward_data, target.root)
    assert file_load.read_loaded_records(target, CREW).isEmpty()
    for _ in range(2):
        validations = queries.strict_file_load(spark, awkward_data, target.root)
        assert_matches_sql(validations, queries.strict_file_load, awkward_data)

    assert {
        accepted for (accepted,) in collect_rows(validations.select("accepted"))
    } == {True, False}
    delivery = read_checked_lines(spark, awkward_data)
    for table in TABLES:
        accepted = delivery[table].join(
            validations.filter("accepted"), "file_name", "left_semi"
        )
        loaded = file_load.read_loaded_records(target, table).drop(
            "file_name", "load_no"
        )
        assert_same_rows(loaded, valid_records(accepted, table))


def test_rejected_file_is_loaded_after_correction(spark, target):
    def load(second_line):
        checked = check_lines(make_lines(spark, ["tt1\t7.5\t1", second_line]), RATINGS)
        file_load.load_table(checked, RATINGS, target)
        return collect_rows(
            file_load.read_file_validations(target, RATINGS).drop(
                "table_name", "file_name"
            )
        )

    assert load("tt2\t7,5\t1") == [(2, 1, 2, False, 0)]
    assert load("tt2\t7.5\t1") == [(2, 0, None, True, 2)]


def test_file_with_same_name_is_validated_if_changed_and_skipped_if_identical(
    spark, target
):
    def load(*lines, first_line=1):
        lines_df = make_lines(spark, lines).withColumn(
            "line_no", F.col("line_no") + first_line - 1
        )
        file_load.load_table(check_lines(lines_df, RATINGS), RATINGS, target)
        validations = file_load.read_file_validations(target, RATINGS).drop(
            "table_name", "file_name"
        )
        loaded = file_load.read_loaded_records(target, RATINGS).orderBy(
            "load_no", "line_no"
        )
        return *collect_rows(validations), [
            votes for (votes,) in collect_rows(loaded.select("num_votes"))
        ]

    assert load("tt1\t7.5\t1") == ((1, 0, None, True, 1), [1])
    assert load("tt2\t7.5\t2", "broken") == ((2, 1, 2, False, 0), [1])
    assert load("tt2\t7.5\t2", "tt2\t7.5\t3") == ((2, 0, None, True, 2), [1, 2, 3])
    assert load("tt1\t7.5\t1", first_line=900) == ((1, 0, None, True, 1), [1, 2, 3])
    assert load("tt2\t7.5\t3", "tt2\t7.5\t2") == (
        (2, 0, None, True, 2),
        [1, 2, 3, 3, 2],
    )


def write_delivery_folder(folder, tconst):
    """Write a data folder with one existing title and a delivery of one acclaimed movie."""
    return write_data_folder(
        folder,
        title_basics=[(7, *make_title("tt0", "Stored"))],
        title_basics_tsv=[
            (1, "a.tsv", f"{tconst}\tmovie\t{tconst}\tA\t0\t2000\t\\N\t90\tWar")
        ],
        title_ratings_tsv=[
            (1, "b.tsv", f"{tconst}\t9.0\t900000"),
            (2, "b.tsv", "broken"),
        ],
        title_crew_tsv=[(1, "c.tsv", f"{tconst}\tnm1\t\\N")],
    )


def test_cli_merges_exports_and_reports_two_deliveries(spark, tmp_path):
    first, second = (
        write_delivery_folder(tmp_path / tconst, tconst) for tconst in ("tt1", "tt2")
    )
    catalog, export, report = (
        str(tmp_path / name) for name in ("catalog", "export", "report")
    )
    assert main(["merge", first, first, "--output", catalog]) == 0
    for _ in range(2):
        assert main(["merge", catalog, second, "--output", catalog]) == 0
        titles = read_stored_catalog(
            spark, resolve_current_version(spark, catalog)
        ).titles
        assert_same_rows(
            titles.select("line_no", "tconst"), [(7, "tt0"), (8, "tt1"), (9, "tt2")]
        )
    assert main(["run", "export_catalog_files", catalog, "--output", export]) == 0
    assert main(["report", export, "--save", report]) == 0
    assert_same_rows(
        VersionedFolder(spark, report).read("acclaimed_movies"), [("tt1",), ("tt2",)]
    )


@pytest.mark.parametrize(
    "job, table, ids",
    [("upsert_titles", "records", "012"), ("upsert_credits", "credits", "12")],
)
def test_upsert_jobs_can_be_chained_and_require_output(
    spark, tmp_path, job, table, ids
):
    first, second = (
        write_delivery_folder(tmp_path / tconst, tconst) for tconst in ("tt1", "tt2")
    )
    with pytest.raises(SystemExit, match="--output"):
        main(["run", job, first])
    assert main(["run", job, first, "--output", str(tmp_path)]) == 0
    assert main(["run", job, second, "--output", str(tmp_path), "--chain"]) == 0
    merged = VersionedFolder(spark, str(tmp_path)).read(table)
    assert_same_rows(merged.select("tconst"), [(f"tt{digit}",) for digit in ids])


def test_upsert_titles_is_idempotent(spark, awkward_data, target):
    merged = queries.upsert_titles(spark, awkward_data, target.root)
    delivery = read_checked_lines(spark, awkward_data).titles
    assert_same_rows(target.read("rejected"), invalid_lines(delivery, TITLES))
    rerun_result = upserts.upsert_records(
        target.read("records"), delivery, TITLES, target
    )
    assert_same_rows(rerun_result.drop("outcome"), merged.drop("outcome"))
    assert collect_rows(rerun_result.select("outcome").distinct()) == [("unchanged",)]


def test_failed_upsert_preserves_previous_titles(
    spark, awkward_data, tiny_data, target, crash_at_commit
):
    previous_rows = collect_rows(
        queries.upsert_titles(spark, awkward_data, target.root)
    )
    crash_at_commit(target.root)
    with pytest.raises(OSError):
        queries.upsert_titles(spark, tiny_data, target.root)
    assert_same_rows(target.read("records"), previous_rows)


def test_upsert_credits_stores_inserted_and_kept_rows(spark, awkward_data, target):
    changes = queries.upsert_credits(spark, awkward_data, target.root)
    expected = collect_rows(changes.filter("outcome <> 'deleted'").drop("outcome"))
    assert_same_rows(target.read("credits"), expected)
    delivery = read_checked_lines(spark, awkward_data).crew
    rerun_result = upserts.upsert_credits(target.read("crew"), delivery, target)
    assert_same_rows(rerun_result, [(*credit, "kept") for credit in expected])
    assert_same_rows(target.read("credits"), expected)


def test_genre_stats_refresh_retracts_replaced_titles_and_is_idempotent(spark, target):
    stored = [
        make_title("tt1", "A", 1990, 300, ["War", "Noir"]),
        make_title("tt2", "B", 1990, 90, ["War"]),
    ]
    genre_stats.save_genre_stats(records(spark, TITLES, stored), target)

    def apply_update(runtime):
        line = f"tt1\tmovie\tA\tA\t0\t1990\t\\N\t{runtime}\tWar"
        checked = check_lines(make_lines(spark, [line]), TITLES)
        return sorted(collect_rows(genre_stats.apply_delivery(checked, target)))

    for _ in range(2):
        assert apply_update(100) == [
            ("Noir", 1, 0, None, None, None),
            ("War", 2, 2, 95.0, 90, 100),
        ]
    assert apply_update("\\N") == [("War", 2, 1, 90.0, 90, 90)]


def test_export_writes_list_of_one_empty_string_as_comma_only_in_last_field(
    spark, tmp_path
):
    crew = [(1, "tt1", [""], [""]), (2, "tt2", [], ["", "nm1"])]
    exported = queries.export_catalog_files(
        spark, write_data_folder(tmp_path, title_crew=crew)
    )
    assert_same_rows(exported.select("line_text"), [("tt1\t\t,",), ("tt2\t,\t,nm1",)])


def test_exported_files_can_be_reloaded(spark, awkward_data, target):
    queries.export_catalog_files(spark, awkward_data, target.root)
    checked = check_folder(spark, target.current())
    catalog = read_current_catalog(spark, awkward_data)
    for table in TABLES:
        # The export format limits ratings to one decimal and drops trailing empty list elements.
        lossy_columns = ["line_no", "average_rating", *table.list_columns]
        loaded = load_lines(checked[table], table).records
        assert_same_rows(
            loaded.drop(*lossy_columns), catalog[table].drop(*lossy_columns)
        )
