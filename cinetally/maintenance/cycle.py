"""The update pipeline for one delivery: merge it, export the catalogue and report on the export."""

from cinetally.maintenance.export import export_catalog
from cinetally.maintenance.upserts import merge_catalog
from cinetally.plans.report import Report, build_report_from_files
from cinetally.sources.catalog import Catalog, read_stored_catalog
from cinetally.storage.versions import VersionedFolder


def update_catalog(
    delivery: Catalog, output: VersionedFolder, initial_dir: str | None = None
) -> Report:
    """Publish new ``tables``, ``export`` and ``report`` in ``output``, and return the report.

    The delivery is merged into the tables in ``initial_dir`` if given, and otherwise into those
    last published in ``output``. Each step publishes atomically, so a failed run is safe to
    retry. The report's ``rejected`` holds the delivery's invalid lines.
    """
    spark = output.spark
    tables_folder, export_folder, report_folder = map(
        output.subfolder, ("tables", "export", "report")
    )
    merge_catalog(
        read_stored_catalog(spark, initial_dir or tables_folder.current()),
        delivery,
        tables_folder,
    )
    export_catalog(read_stored_catalog(spark, tables_folder.current()), export_folder)
    sections = build_report_from_files(spark, export_folder.root, strict=False).sections
    return Report(report_folder.publish(**sections), tables_folder.read("rejected"))
