import os
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from cinetally.operators import joins
from cinetally.session import build_session
from cinetally.storage import filesystem
from tests import awkward
from tests.support import assert_scalable_plan, settings, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a half-hour UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def guard_written_plans(monkeypatch):
    """Assert that every DataFrame staged or published during a test has a scalable query plan."""
    original_writer = DataFrame.write.fget

    def guarded_writer(df):
        assert_scalable_plan(df)
        return original_writer(df)

    monkeypatch.setattr(DataFrame, "write", property(guarded_writer))


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), files=3, **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def data_dir(request, spark, monkeypatch):
    """Yield each dataset directory. The edge-case dataset forces shuffle joins, as at scale."""
    overrides = {}
    if request.param == "awkward_data":
        overrides = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with settings(spark, overrides):
        yield request.getfixturevalue(request.param)


@pytest.fixture
def crash_at_commit(monkeypatch):
    """Return a function that injects one failure just before or after a matching path commits."""
    original_touch = filesystem.touch

    def inject_failure(path_part: str, committed: bool = False) -> None:
        def failing_touch(spark, path):
            if path_part not in path or committed:
                original_touch(spark, path)
            if path_part in path:
                monkeypatch.setattr(filesystem, "touch", original_touch)
                raise OSError(f"crash at {path_part}")

        monkeypatch.setattr(filesystem, "touch", failing_touch)

    return inject_failure
