"""Tests for catalog updates, cleaning and consolidation against row-by-row reference code."""

from collections import defaultdict

import pytest

from cinetally.cli import main
from cinetally.maintenance import queries
from cinetally.plain_sql import plain_sql
from cinetally.registry import QUERIES
from cinetally.sources.catalog import read_stored_catalog
from cinetally.sources.schemas import CREW, PEOPLE, TABLES
from cinetally.storage.versions import VersionedFolder, resolve_current_version
from tests.support import (
    assert_same_rows,
    with_line_numbers,
    make_person,
    collect_rows,
    run_sql,
    table_rows,
    write_data_folder,
)
from tests.test_maintenance import write_delivery_folder

PLACEHOLDERS = {None, "", "\\N"}


@pytest.fixture(params=["awkward_data", "empty_data"])
def small_data(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_sql(query_name: str, data_dir: str) -> list[tuple]:
    return collect_rows(run_sql(plain_sql(QUERIES[query_name]), data_dir))


def current(table, data_dir) -> dict[str, tuple]:
    return {row[1]: row for row in sorted(table_rows(table.name, data_dir))}


def test_failed_update_preserves_all_tables_and_can_be_retried(
    spark, tmp_path, crash_at_commit
):
    first, second = (
        write_delivery_folder(tmp_path / tconst, tconst) for tconst in ("tt1", "tt2")
    )
    output = str(tmp_path / "out")

    def get_row_counts():
        catalog = read_stored_catalog(
            spark, resolve_current_version(spark, f"{output}/tables")
        )
        return [catalog[table].count() for table in TABLES]

    assert main(["update", first, "--output", output, "--initial", first]) == 0
    crash_at_commit("/out/tables")
    with pytest.raises(OSError):
        main(["update", second, "--output", output])
    assert get_row_counts() == [2, 1, 1, 0]
    assert main(["update", second, "--output", output]) == 0
    assert (
        main(["update", f"{output}/export", "--output", output]) == 0
    )  # Also accepts text files.
    assert get_row_counts() == [3, 2, 2, 0]
    acclaimed = VersionedFolder(spark, f"{output}/report").read("acclaimed_movies")
    assert_same_rows(acclaimed, [("tt1",), ("tt2",)])


@pytest.mark.parametrize("data", ["sample_data", "empty_data"])
def test_consolidation_merges_transitive_matches(spark, request, data):
    data_dir = request.getfixturevalue(data)
    records = current(CREW, data_dir).values()
    crews = [{*(row[2] or []), *(row[3] or [])} - PLACEHOLDERS for row in records]
    collaborators = defaultdict(set)
    titles = defaultdict(set)
    for title_index, crew in enumerate(crews):
        for member in crew:
            collaborators[member] |= crew
            titles[member].add(title_index)
    groups = {nconst: {nconst} for nconst in current(PEOPLE, data_dir)}
    for a, b, *_ in run_reference_sql("similar_person_names", data_dir):
        if collaborators[a] & collaborators[b]:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    expected = [
        (
            nconst,
            min(group),
            len(group),
            len(set().union(*(titles[person] for person in group))),
        )
        for nconst, group in groups.items()
    ]
    assert_same_rows(queries.consolidate_people(spark, data_dir), expected)


def test_consolidation_remaps_credits_to_canonical_person(spark, tmp_path):
    names = {"n1": "Ann Lee", "n2": "ann leo", "n3": "Ann Lio", "n4": "Ann Lee"}
    crews = [(["n2", "x", "n1"], None), (["n3"], ["x"]), (["n4"], ["y"])]
    data_dir = write_data_folder(
        tmp_path / "data",
        name_basics=with_line_numbers(
            make_person(nconst, name, 1950) for nconst, name in names.items()
        ),
        title_crew=with_line_numbers((f"t{i}", *crew) for i, crew in enumerate(crews)),
    )
    result = queries.consolidate_people(spark, data_dir, str(tmp_path))
    assert_same_rows(
        result, [*[(f"n{n}", "n1", 3, 2) for n in (1, 2, 3)], ("n4", "n4", 1, 1)]
    )
    catalog = read_stored_catalog(spark, resolve_current_version(spark, str(tmp_path)))
    assert_same_rows(catalog.people.select("nconst"), [("n1",), ("n4",)])
    expected_credits = [(["n1", "x"], None), (["n1"], ["x"]), (["n4"], ["y"])]
    assert_same_rows(catalog.crew.select("directors", "writers"), expected_credits)
