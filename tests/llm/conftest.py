import pytest

from cinetally.llm.runtime import BATCH_BYTES_SETTING
from tests.llm.corpora import Row
from tests.support import settings, table_rows


@pytest.fixture(scope="session")
def sample_rows(sample_data) -> list[Row]:
    return [row[:2] for row in table_rows("documents", sample_data)]


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs by forcing multiple batches, multiple tasks and shuffle joins."""
    overrides = {
        BATCH_BYTES_SETTING: "20000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "5",
    }
    with settings(spark, overrides):
        yield
