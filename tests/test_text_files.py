"""Tests for loading lines from text files. The malformed line is synthetic test data."""

import gzip

import pyarrow as pa
import pytest

from cinetally.sources.lines import InvalidInputError
from cinetally.sources.schemas import RATINGS
from cinetally.sources.text_files import load_files, locate_input
from tests.support import collect_rows, settings


def make_rating_lines(numbers) -> str:
    return "".join(f"tt{number}\t5.0\t{number}\n" for number in numbers)


def test_line_numbers_are_contiguous_across_files_splits_and_compression(
    spark, tmp_path
):
    (tmp_path / "a.tsv").write_text(make_rating_lines(range(1, 11)))
    (tmp_path / "b.tsv").write_text(make_rating_lines(range(11, 901)))
    (tmp_path / "c.tsv").write_text("")
    (tmp_path / "d.tsv.gz").write_bytes(
        gzip.compress(make_rating_lines(range(901, 1001)).encode())
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        loaded = load_files(spark, str(tmp_path), RATINGS)
    rows = collect_rows(loaded.records.select("line_no", "num_votes"))
    assert sorted(rows) == [(number, number) for number in range(1, 1001)]


def test_handles_crlf_and_missing_trailing_newline(spark, tmp_path):
    (tmp_path / "a.tsv").write_bytes(b"tt1\t5.0\t1\r\ntt2\t6.0\t2")
    loaded = load_files(spark, str(tmp_path / "a.tsv"), RATINGS)
    assert sorted(collect_rows(loaded.records)) == [
        (1, "tt1", 5.0, 1),
        (2, "tt2", 6.0, 2),
    ]


def test_blank_line_raises_when_strict_and_keeps_line_number_when_lenient(
    spark, tmp_path
):
    (tmp_path / "a.tsv").write_text("tt1\t5.0\t1\n\ntt3\t5.0\t3\n")
    with pytest.raises(
        InvalidInputError, match=r"title_ratings .* line 2 \(a.tsv\): field_count"
    ):
        load_files(spark, str(tmp_path), RATINGS)
    loaded = load_files(spark, str(tmp_path), RATINGS, strict=False)
    assert sorted(collect_rows(loaded.records.select("line_no"))) == [(1,), (3,)]
    assert collect_rows(loaded.rejected) == [
        ("title_ratings", "a.tsv", 2, "", "field_count", None)
    ]


def test_locate_input_matches_only_plain_and_compressed_tsv_files(spark, tmp_path):
    (tmp_path / "title.ratings.1.tsv").write_text(make_rating_lines([1]))
    (tmp_path / "title.ratings.1.tsv.bak").write_text(make_rating_lines([9]))
    for number, codec in enumerate(["gzip", "bz2", "zstd"], 2):
        suffix = {"gzip": "gz", "zstd": "zst"}.get(codec, codec)
        with pa.output_stream(
            tmp_path / f"title.ratings.{number}.tsv.{suffix}", codec
        ) as stream:
            stream.write(make_rating_lines([number]).encode())
    loaded = load_files(spark, locate_input(spark, str(tmp_path), RATINGS), RATINGS)
    assert sorted(collect_rows(loaded.records.select("num_votes"))) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="title_ratings is missing"):
        load_files(spark, str(tmp_path / "nothing"), RATINGS)
