"""Column and key profiling. All records are counted, including duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from cinetally.operators.unions import stack
from cinetally.sources.schemas import TEXT, Table


def column_profile(records: DataFrame, table: Table) -> DataFrame:
    """Compute the row count, null count, exact distinct count, minimum and maximum per column.

    The minimum and maximum use the value for numbers (ignoring NaN) and the length for strings and
    arrays. The table is scanned once by unpivoting it and grouping by column and value.
    """
    unpivoted = records.select(F.inline(F.array(*map(_encode_value, table.fields))))
    value_counts = unpivoted.groupBy("column_name", "text", "measure").count()
    # Add a placeholder row with no count for each column, so an empty table still gets a profile.
    column_names = F.explode(F.lit(table.columns)).alias("column_name")
    placeholders = records.sparkSession.range(1, numPartitions=1).select(column_names)
    measure = F.nanvl("measure", F.lit(None))
    return (
        stack([value_counts, placeholders])
        .groupBy(F.lit(table.name).alias("table_name"), "column_name")
        .agg(
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.zeroifnull(F.sum(F.when(F.isnull("measure"), F.col("count")))).alias(
                "null_count"
            ),
            F.count("measure").alias("distinct_count"),
            F.min(measure).alias("min_measure"),
            F.max(measure).alias("max_measure"),
        )
    )


def duplicate_keys(records: DataFrame, table: Table) -> DataFrame:
    """Find keys with multiple records. A ``version_count`` above 1 means the records conflict."""
    versions = records.groupBy(*table.columns).agg(
        F.count("*").alias("copies"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )
    key_stats = versions.groupBy(
        F.lit(table.name).alias("table_name"), F.col(table.key).alias("record_id")
    ).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("version_count"),
        F.min("first_line_no").alias("first_line_no"),
        F.max("last_line_no").alias("last_line_no"),
    )
    return key_stats.filter(F.col("row_count") > 1)


def _encode_value(field: StructField) -> Column:
    """Encode a value of any type as a (column_name, text, measure) struct unique to that value."""
    value = F.col(field.name)
    if isinstance(field.dataType, NumericType):
        text, measure = F.lit(None), value
    elif field.dataType == TEXT:
        text, measure = value, F.length(value)
    else:
        # Array elements never contain commas, and the size distinguishes [] from [""].
        text = F.array_join(value, ",")
        measure = F.array_size(value)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        text.alias("text"),
        measure.cast("double").alias("measure"),
    )
