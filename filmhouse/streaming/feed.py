"""A checkpointed streaming source for a directory of incoming Parquet files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from filmhouse.sources.datasets import RAW_INPUTS
from filmhouse.sources.table import to_ddl
from filmhouse.workspace import scratch_scope

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source that reads ``folder`` recursively and tracks progress in ``checkpoint``.

    Unless ``keep_running`` is set, the query stops after processing the files available at startup.
    Restarting with the same checkpoint resumes where it left off.

    Every micro-batch opens all state store partitions, and their number is fixed on the first run.
    Set ``state_partitions`` if the session's shuffle partition count would make this too expensive.
    """

    folder: str
    checkpoint: str
    max_files_per_batch: int = 1000
    keep_running: bool = False
    state_partitions: int | None = None

    def read(self, spark: SparkSession, input_name: str) -> DataFrame:
        """Return a streaming DataFrame with the declared schema of the named raw input."""
        reader = spark.readStream.schema(to_ddl(RAW_INPUTS[input_name]))
        return reader.option("maxFilesPerTrigger", self.max_files_per_batch).parquet(
            self.folder, recursiveFileLookup=True
        )

    def start(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` on each micro-batch of ``df``.

        The last batch may be replayed after a failure. Scratch data is deleted after each batch.
        """

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with scratch_scope(df.sparkSession):
                write_batch(batch_df)

        writer = df.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        if not self.keep_running:
            writer = writer.trigger(availableNow=True)
        writer = writer.foreachBatch(process_batch)
        if self.state_partitions is None:
            return writer.start()
        # A query copies the session config at startup, so the original value can be restored right after.
        conf = df.sparkSession.conf
        original_partitions = conf.get(_PARTITIONS_SETTING)
        conf.set(_PARTITIONS_SETTING, self.state_partitions)
        try:
            return writer.start()
        finally:
            conf.set(_PARTITIONS_SETTING, original_partitions)
