"""Tests for line parsing and validation. The malformed lines are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinetally.sources.lines import (
    InvalidInputError,
    check_lines,
    format_line,
    load_lines,
)
from cinetally.sources.schemas import CREW, PEOPLE, RATINGS, TITLES
from tests.support import (
    INFINITY,
    NAN,
    assert_same_rows,
    make_lines,
    with_line_numbers,
    physical_plan,
    records,
    collect_rows,
)


def load(spark, table, lines, **options):
    return load_lines(
        check_lines(make_lines(spark, lines), table), table, **options
    ).records


def collect_validation_errors(spark, table, lines):
    invalid = load_lines(
        check_lines(make_lines(spark, lines), table), table, strict=False
    ).rejected
    return {row.line_text: (row.reason, row.field_name) for row in invalid.collect()}


def test_lists_drop_only_trailing_empty_elements(spark):
    cases = {
        "a,b,": ["a", "b"],
        ",": [],
        ",,": [],
        "": [""],
        ",a": ["", "a"],
        "a,,b": ["a", "", "b"],
        "a,\\N,a": ["a", "\\N", "a"],
        "\\N,": ["\\N"],
        "\\N": None,
    }
    loaded = load(spark, CREW, [f"tt1\t{text}\tnm1" for text in cases])
    assert_same_rows(
        loaded.select("line_no", "directors"), with_line_numbers(zip(cases.values()))
    )


def test_text_is_neither_unquoted_nor_trimmed(spark):
    loaded = load(spark, TITLES, ['tt1\t\t"Fox \t \\N\t0\t\\N\t\\N\t\\N\t"\t\t'])
    assert collect_rows(loaded) == [
        (1, "tt1", "", '"Fox ', " \\N", 0, None, None, None, ['"'])
    ]


def test_integer_parsing(spark):
    valid = {
        "+12": 12,
        "007": 7,
        "-0": 0,
        "2147483647": 2**31 - 1,
        "-0002147483648": -(2**31),
    }
    loaded = load(spark, RATINGS, [f"tt1\t1\t{text}" for text in valid])
    assert_same_rows(
        loaded.select("line_no", "num_votes"), with_line_numbers(zip(valid.values()))
    )

    invalid = [
        " 12",
        "12 ",
        "1.0",
        "1e3",
        "+",
        "--1",
        "2147483648",
        "-2147483649",
        "١",
        "1\x85",
    ]
    lines = [f"tt1\t1\t{text}" for text in invalid]
    assert collect_validation_errors(spark, RATINGS, lines) == dict.fromkeys(
        lines, ("bad_number", "num_votes")
    )


def test_rating_parsing(spark):
    valid = {
        **dict.fromkeys(["7.5", " 7.5 ", "75E-1", "7.5f", "+7.5e0D"], 7.5),
        **{
            "7": 7.0,
            "7.": 7.0,
            ".5": 0.5,
            "7.1": float(np.float32(7.1)),
            "1e50": INFINITY,
        },
        **{"NaN": NAN, "-NaN": NAN, "Infinity": INFINITY, " -Infinity": -INFINITY},
    }
    loaded = load(spark, RATINGS, [f"tt1\t{text}\t1" for text in valid])
    assert_same_rows(
        loaded.select("line_no", "average_rating"),
        with_line_numbers(zip(valid.values())),
    )

    invalid = [
        "",
        " ",
        ".",
        "7,5",
        "nan",
        "inf",
        "infinity",
        "NaNf",
        "7.5ff",
        "7e",
        "e1",
        "7 5",
    ]
    lines = [f"tt1\t{text}\t1" for text in invalid]
    assert collect_validation_errors(spark, RATINGS, lines) == dict.fromkeys(
        lines, ("bad_number", "average_rating")
    )


def test_validation_reports_field_count_before_leftmost_invalid_field(spark):
    bad_field_count_lines = ["", "\t\t", "tt1\t7.5", "tt1\t7.5\t", "\\N\tx\t1\tx"]
    expected = {
        **dict.fromkeys(bad_field_count_lines, ("field_count", None)),
        "\\N\tx\ty": ("missing_required", "tconst"),
        "tt1\t\\N\ty": ("missing_required", "average_rating"),
        "tt1\tx\t\\N": ("bad_number", "average_rating"),
        "tconst\taverageRating\tnumVotes": ("bad_number", "average_rating"),
    }
    assert (
        collect_validation_errors(
            spark, RATINGS, [*expected, "tt1\t7.5\t10\t\t", "\t7.5\t10"]
        )
        == expected
    )


def test_crew_header_is_parsed_as_data(spark):
    loaded = load(spark, CREW, ["tconst\tdirectors\twriters"])
    assert collect_rows(loaded) == [(1, "tconst", ["directors"], ["writers"])]


def test_load_is_strict_by_default_even_for_unused_columns(spark):
    lines = [
        "tt1\tmovie\tA\tA\t0\t1990\t\\N\t90\tDrama",
        "tt2\tmovie\tB\tB\t0\t1990\tx\t90\tDrama",
    ]
    with pytest.raises(
        InvalidInputError, match=r"title_basics .* line 2 \(input.tsv\).* end_year"
    ):
        load(spark, TITLES, lines)
    assert collect_rows(load(spark, TITLES, lines, strict=False).select("tconst")) == [
        ("tt1",)
    ]


def test_line_is_split_into_fields_once(spark, tmp_path):
    make_lines(spark, ["tt1\t7.5\t10"]).write.parquet(str(tmp_path / "lines"))
    checked = check_lines(spark.read.parquet(str(tmp_path / "lines")), RATINGS)
    assert physical_plan(load_lines(checked, RATINGS).records).count("split(") == 1


def _text_strategy(excluded_chars: str, **size_limits):
    return st.text(
        st.characters(codec="utf-8", exclude_characters=excluded_chars), **size_limits
    )


_TEXT = _text_strategy("\t\r\n").filter(lambda text: text != "\\N")
_YEAR = st.none() | st.integers(-(2**31), 2**31 - 1)
_STRING_LIST = st.none() | st.lists(_text_strategy("\t\r\n,\\", min_size=1), max_size=4)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(_TEXT, st.none() | _TEXT, _YEAR, _YEAR, _STRING_LIST, _STRING_LIST),
        min_size=5,
    )
)
def test_format_and_load_round_trip(spark, people):
    formatted = records(spark, PEOPLE, people).select(format_line(PEOPLE))
    loaded = load(spark, PEOPLE, [text for (text,) in collect_rows(formatted)])
    assert_same_rows(loaded, with_line_numbers(people))
