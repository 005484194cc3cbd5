"""Lifecycle management for a job's streaming queries: start, await and resume."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cinetally.storage.filesystem import is_file
from cinetally.storage.versions import VersionedFolder, output_folder

# High enough to saturate a large cluster, but low enough to checkpoint during a long backlog.
FILES_PER_BATCH = 10_000


class StreamJob:
    """A group of streaming queries whose tables and checkpoints share one ``output`` folder.

    Exiting the ``with`` block awaits termination. Queries stop once all available files are
    processed, or keep polling if given a trigger ``interval`` such as ``"5 minutes"``. A job
    restarted with the same output resumes from its checkpoints.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
        interval: str | None = None,
    ):
        self.spark = spark
        self._output = output_folder(spark, output)
        self._files_per_batch = files_per_batch
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            # Poll the queries in turn so that a failure in any of them ends the job.
            running = self._queries if exc_value is None else []
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. An interrupted batch is replayed on restart."""
        for query in self._queries:
            query.stop()

    def read(self, path: str, schema: StructType | str) -> DataFrame:
        """Read the Parquet folder or single file at ``path`` as a stream."""
        if is_file(self.spark, path):
            # The file source requires a directory unless the path is a glob pattern.
            parent, slash, name = path.rpartition("/")
            path = parent + slash + "{" + name + "}"
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", self._files_per_batch
        )
        # The default maxFileAge would skip files copied in with a timestamp over a week old.
        return reader.option("maxFileAge", "36500d").schema(schema).parquet(path)

    def folder(self, name: str) -> VersionedFolder:
        """Return the output folder for the named table."""
        return self._output.subfolder(name)

    def append(self, stream: DataFrame, name: str) -> None:
        """Append the stream's rows exactly once to the named Parquet table."""
        path = self.folder(name).root
        self._start(stream.writeStream.format("parquet").option("path", path), name)

    def each_batch(
        self,
        stream: DataFrame,
        name: str,
        handler: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> None:
        """Call ``handler`` with each batch and its id. A batch may be replayed after a restart."""
        self._start(stream.writeStream.outputMode(mode).foreachBatch(handler), name)

    def _start(self, writer: DataStreamWriter, name: str) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self._output.root}/checkpoints/{name}"
        )
        self._queries.append(writer.trigger(**self._trigger).start())
