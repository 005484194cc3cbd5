"""Helpers for building test data and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from cinetally.plain_sql import plain_sql
from cinetally.sources.schemas import FEED_TABLE, TABLES, Table

NAN = float("nan")
INFINITY = float("inf")

NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_LINE_SCHEMA = pa.schema(
    {"line_no": pa.int64(), "file_name": pa.string(), "line_text": pa.string()}
)
_FEED_SCHEMA = pa.schema(
    {
        "update_id": pa.int64(),
        "tconst": pa.string(),
        "average_rating": pa.float32(),
        "num_votes": pa.int32(),
        "updated_at": _TIMESTAMP_TYPE,
        "published_at": _TIMESTAMP_TYPE,
    }
)
SCHEMAS = {
    **{table.name: to_arrow_schema(table.stored_schema) for table in TABLES},
    **{f"{table.name}_tsv": _LINE_SCHEMA for table in TABLES},
    FEED_TABLE: _FEED_SCHEMA,
}


def make_timestamp(**offset: float) -> datetime:
    """Return a timestamp at the given offset from Monday, 1 January 2024, 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(**offset)


def make_title(
    tconst: str,
    name: str | None = None,
    year=None,
    runtime=None,
    genres=None,
    kind="movie",
):
    """Build a title record without a line number."""
    return (tconst, kind, name, name, 0, year, None, runtime, genres)


def make_person(
    nconst: str, name: str | None, birth_year=None, death_year=None, known_for=None
):
    """Build a person record without a line number."""
    return (nconst, name, birth_year, death_year, None, known_for)


def with_line_numbers(rows: Iterable[tuple]) -> list[tuple]:
    return [(line_no, *row) for line_no, row in enumerate(rows, 1)]


def arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def records(spark: SparkSession, table: Table, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the table's schema, assigning line numbers in input order."""
    return spark.createDataFrame(arrow_table(table.name, with_line_numbers(rows)))


def make_lines(
    spark: SparkSession, lines: Iterable[str], file_name: str = "input.tsv"
) -> DataFrame:
    """Create a DataFrame of one file's raw lines, numbered in input order."""
    rows = with_line_numbers((file_name, line) for line in lines)
    return spark.createDataFrame(arrow_table("title_basics_tsv", rows))


def add_file(folder: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Append one Parquet part file to a table in the data directory."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    # Write to a hidden file, which Spark ignores, then rename so streams never read partial data.
    temp_path = table_dir / ".incoming"
    pq.write_table(arrow_table(table_name, rows), temp_path)
    temp_path.rename(table_dir / f"part-{part_index}.parquet")


def write_data_folder(folder: Path, files: int = 1, **tables: list[tuple]) -> str:
    """Write all tables to a data directory, leaving unspecified tables empty."""
    for table_name in SCHEMAS:
        for part_index in range(files):
            add_file(folder, table_name, tables.get(table_name, [])[part_index::files])
    return str(folder)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.from_arrow(pq.read_table(path)).create(table_name)
        return connection.sql(statement).to_arrow_table()


def sql_rows(query: Callable, statement_name: str, data_dir: str) -> list[tuple]:
    """Run the named SQL statement stored alongside ``query`` and return its rows."""
    return collect_rows(run_sql(plain_sql(query, statement_name), data_dir))


def table_rows(table_name: str, data_dir: str) -> list[tuple]:
    """Read all rows of a Parquet table in ``data_dir``."""
    return collect_rows(pq.read_table(Path(data_dir) / f"{table_name}.parquet"))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point rounding."""
    actual, expected = (
        sorted(data if isinstance(data, list) else collect_rows(data), key=_sort_key)
        for data in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def assert_matches_sql(actual: DataFrame, query: Callable, data_dir: str) -> None:
    """Assert that column names, types and rows match the output of the query's reference SQL."""
    expected = run_sql(plain_sql(query), data_dir)
    actual_schema = actual.schema.simpleString()
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(actual, expected)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the shuffle records written, excluding cached subplans."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def assert_scalable_plan(df: DataFrame) -> None:
    plan = physical_plan(df)
    violations = [operator for operator in NON_SCALABLE_OPERATORS if operator in plan]
    assert not violations, f"{violations} in {plan}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [f"{value:.6g}" for value in row if isinstance(value, float)]
