"""The command line: report on text files, validate them, merge a delivery, or run any query."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from cinetally.maintenance.cycle import update_catalog
from cinetally.maintenance.upserts import merge_catalog
from cinetally.plans.report import build_report_from_files
from cinetally.registry import QUERIES
from cinetally.session import build_session
from cinetally.sources.catalog import (
    Catalog,
    read_checked_lines,
    read_stored_catalog,
    table_path,
)
from cinetally.sources.lines import InvalidInputError, invalid_lines, require_valid
from cinetally.sources.schemas import TABLES, TITLES
from cinetally.sources.text_files import check_folder
from cinetally.storage import filesystem
from cinetally.storage.versions import VersionedFolder, resolve_current_version


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cinetally").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (AnalysisException, FileNotFoundError, InvalidInputError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_report(arguments: argparse.Namespace) -> None:
    report = build_report_from_files(
        build_session(), arguments.folder, strict=not arguments.lenient
    )
    rejected = {"rejected_lines": report.rejected} if arguments.lenient else {}
    _publish_and_preview(report.sections | rejected, "report", arguments)


def _run_validate(arguments: argparse.Namespace) -> None:
    checked = check_folder(build_session(), arguments.folder)
    invalid = checked.stack(invalid_lines).orderBy("table_name", "line_no")
    _publish_and_preview({"invalid_lines": invalid}, "validate", arguments)
    for table in TABLES:
        require_valid(checked[table], table)


def _run_merge(arguments: argparse.Namespace) -> None:
    spark = build_session()
    stored = read_stored_catalog(
        spark, resolve_current_version(spark, arguments.stored)
    )
    target = VersionedFolder(spark, arguments.output)
    merge_catalog(stored, _read_delivery(arguments.delivery), target)
    print(
        f"Merged into {target.current()}; {target.read('rejected').count()} line(s) rejected"
    )


def _run_update(arguments: argparse.Namespace) -> None:
    output = VersionedFolder(build_session(), arguments.output)
    if arguments.initial and output.subfolder("tables").versions():
        raise SystemExit(
            f"error: {output.root} has tables already; leave out --initial"
        )
    report = update_catalog(
        _read_delivery(arguments.delivery), output, arguments.initial
    )
    print(f"{report.rejected.count()} line(s) rejected")
    _print_preview(report.sections, output.subfolder("report"), arguments.rows)


def _read_delivery(folder: str) -> Catalog:
    """Read and validate the lines in a folder of either raw line tables or text files."""
    spark = build_session()
    has_tables = filesystem.glob(spark, table_path(folder, TITLES.lines_name))
    return (
        read_checked_lines(spark, folder) if has_tables else check_folder(spark, folder)
    )


def _run(arguments: argparse.Namespace) -> None:
    name = arguments.query
    query = QUERIES[arguments.query]
    query_params = inspect.signature(query).parameters
    if "output" in query_params and not arguments.output:
        raise SystemExit(
            f"error: {name} keeps tables of its own; say where with --output"
        )
    options = {
        key: vars(arguments)[key] for key in ("output", "chain") if vars(arguments)[key]
    }
    if unsupported := options.keys() - query_params.keys():
        raise SystemExit(f"error: {name} takes no --{min(unsupported)}")
    spark = build_session()
    _publish_and_preview(
        {
            name: query(
                spark, resolve_current_version(spark, arguments.data_dir), **options
            )
        },
        name,
        arguments,
    )


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _publish_and_preview(
    results: dict[str, DataFrame], job_name: str, arguments: argparse.Namespace
) -> None:
    """Publish the full results and print a preview."""
    spark = build_session()
    default_path = f"{spark.conf.get('spark.sql.warehouse.dir')}/cinetally/{job_name}"
    folder = VersionedFolder(spark, arguments.save or default_path)
    _print_preview(folder.publish(**results), folder, arguments.rows)


def _print_preview(
    tables: dict[str, DataFrame], folder: VersionedFolder, num_rows: int
) -> None:
    """Print the row count, path and first ``num_rows`` rows of each published table."""
    for name, df in tables.items():
        print(f"{name}: {df.count()} row(s) in {folder.current()}/{name}")
        # A scan does not preserve sort order, so restore it from the file name and row index.
        sorted_df = df.orderBy("_metadata.file_name", "_metadata.row_index")
        sorted_df.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    preview_args = argparse.ArgumentParser(add_help=False)
    preview_args.add_argument(
        "--rows", type=int, default=20, help="rows to preview of each result"
    )
    result_args = argparse.ArgumentParser(add_help=False, parents=[preview_args])
    result_args.add_argument(
        "--save",
        metavar="FOLDER",
        help="where the whole results go (default: Spark's warehouse)",
    )
    file_args = argparse.ArgumentParser(add_help=False, parents=[result_args])
    file_args.add_argument("folder", help="folder with the four tab-separated inputs")

    parser = argparse.ArgumentParser(prog="cinetally", description=__doc__)
    commands = parser.add_subparsers(required=True)

    report = commands.add_parser(
        "report", parents=[file_args], help="answer the catalogue questions"
    )
    report.add_argument(
        "--lenient", action="store_true", help="set invalid lines aside"
    )
    report.set_defaults(command=_run_report)

    validate = commands.add_parser(
        "validate", parents=[file_args], help="list the invalid lines"
    )
    validate.set_defaults(command=_run_validate)

    merge = commands.add_parser(
        "merge", help="merge a delivery into the four stored tables"
    )
    merge.add_argument("stored", help="data folder, or the output of an earlier merge")
    merge.add_argument("delivery", help="folder with the delivered text files or lines")
    merge.add_argument(
        "--output", metavar="FOLDER", required=True, help="may be 'stored' itself"
    )
    merge.set_defaults(command=_run_merge)

    update = commands.add_parser(
        "update", parents=[preview_args], help="merge, export and report"
    )
    update.add_argument(
        "delivery", help="folder with the delivered text files or lines"
    )
    update.add_argument(
        "--output", metavar="FOLDER", required=True, help="the same every time"
    )
    update.add_argument(
        "--initial", metavar="FOLDER", help="stored tables for the first update"
    )
    update.set_defaults(command=_run_update)

    run = commands.add_parser(
        "run", parents=[result_args], help="run a query on Parquet tables"
    )
    run.add_argument(
        "query", choices=QUERIES, metavar="query", help="a name that 'list' shows"
    )
    run.add_argument("data_dir", help="folder with the Parquet tables")
    run.add_argument(
        "--output", metavar="FOLDER", help="where the job keeps its own tables"
    )
    run.add_argument(
        "--chain", action="store_true", help="upsert onto what --output holds"
    )
    run.set_defaults(command=_run)

    commands.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )
    return parser
