"""A handle for running a streaming job and reading its result."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marginscope.sources.scratch import staged_briefly


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with callbacks to process each micro-batch and read the current result.

    ``reduce`` pre-aggregates or deduplicates a batch before it is staged. ``apply`` receives the staged batch and its
    id, and must be idempotent. Progress is checkpointed under ``<output>/checkpoint``, so a job recreated with the same
    output resumes where it stopped. ``verify`` runs before each batch; if it raises, the job stops with that batch
    uncommitted.
    """

    updates: DataFrame
    output: str
    apply: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    reduce: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df
    verify: Callable[[], None] = lambda: None

    def start(self, **trigger) -> StreamingQuery:
        """Start the query in the background. Accepts ``DataStreamWriter.trigger`` arguments, e.g. ``processingTime``."""
        writer = self.updates.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        return writer.foreachBatch(self._process).trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.verify()
        # Staging evaluates the batch and its state update exactly once. Reading it back through the caller's session
        # enables adaptive query execution for downstream joins; a stateful stream's own session disables it.
        with staged_briefly(
            self.reduce(batch_df), "batch", self.updates.sparkSession
        ) as staged_df:
            self.apply(staged_df, batch_id)
