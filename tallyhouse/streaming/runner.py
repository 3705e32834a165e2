"""Writes a stream to a store with exactly-once semantics.

Each micro-batch is written in a single commit that also records the batch id. If Spark replays a batch after a restart,
it is detected by that id and skipped.

Without a watermark, streaming state can never be evicted and would grow unbounded in the executors' state stores. It is
therefore kept in Parquet tables alongside the results, and each batch reads only the key ranges that it affects.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import folders
from tallyhouse.operators.joins import lookup_join, near_keys
from tallyhouse.plans.staging import short_lived_stages, stage
from tallyhouse.sources.store import Changes, Store
from tallyhouse.sources.tables import Table

# Maps a micro-batch to the keyword arguments of ``Store.commit``.
BatchHandler = Callable[[DataFrame], Mapping[str, Changes]]

FILES_PER_BATCH = 1_000


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming queries that read a store's input files and write to its output directory.

    Attributes:
        every: Trigger interval, such as '1 minute'. If set, queries run until stopped. By default they process the
            available data and terminate.
        files_per_batch: Maximum number of new files per source in a micro-batch; the rest are left for later batches.
    """

    store: Store
    every: str | None = None
    files_per_batch: int = FILES_PER_BATCH

    def read(self, table: Table) -> DataFrame:
        """Read the table's input as a stream. The braces make the path a glob matching a directory or a single file."""
        self.refuse_changes_to(table)
        reader = self.store.spark.readStream.schema(table.schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # Raise maxFileAge to avoid data loss: by default Spark ignores files over a week older than the newest.
        return reader.option("maxFileAge", "36500d").parquet(
            f"{self.store.input_dir}/{{{table.name}}}.parquet"
        )

    def refuse_changes_to(self, *tables: Table) -> None:
        """Raise ``ValueError`` if a job has committed changes to any of ``tables``.

        A stream reads only raw input files, so it would miss or duplicate those changes.
        """
        if modified := [
            table.name for table in tables if self.store.has_written(table)
        ]:
            raise ValueError(
                f"Jobs have written {', '.join(modified)} here; start the stream on a plain input folder."
            )

    def run(self, name: str, stream: DataFrame, handler: BatchHandler) -> None:
        """Apply ``handler`` to each micro-batch of ``stream`` and commit the result. Block until the query ends."""
        checkpoint = f"{self.store.out_dir}/_streams/{name}"
        if name in self.store.progress and not folders.exists(
            self.store.spark, checkpoint
        ):
            raise RuntimeError(
                f"Stream {name} has published tables, but its checkpoint {checkpoint} is gone."
            )

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            committed_id = self.store.progress.get(name, -1)
            if batch_id == committed_id + 1:
                with short_lived_stages():
                    self.store.commit(**handler(batch), progress={name: batch_id})
            elif batch_id != committed_id:
                raise RuntimeError(
                    f"Stream {name} is at batch {batch_id}, but its tables are at batch {committed_id}."
                )

        query = (
            stream.writeStream.option("checkpointLocation", checkpoint)
            .trigger(
                **(
                    {"processingTime": self.every}
                    if self.every
                    else {"availableNow": True}
                )
            )
            .foreachBatch(commit_batch)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def read_existing_rows(
    store: Store, table: Table, batch: DataFrame, key: str
) -> DataFrame:
    """Return the stored rows of ``table`` whose ``key`` appears in ``batch``. ``key`` must be an integer column."""
    if not store.has(table):
        return table.empty(store.spark)
    return stage(
        lookup_join(
            near_keys(store.read(table), batch, key),
            batch.select(key).distinct(),
            key,
            "left_semi",
        )
    )


def add_to_totals(store: Store, table: Table, deltas: DataFrame) -> DataFrame:
    """Return updated totals for the keys in ``deltas`` by adding its non-key columns to the totals in ``table``."""
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}")
        for name in deltas.columns
        if name not in table.key
    ]
    deltas = deltas.groupBy(table.key).agg(*sum_exprs)
    if not store.has_written(table):
        return deltas
    deltas = stage(deltas, store.spark)
    existing = store.read(table)
    first_key = table.key[0]
    if table.types[first_key] == "bigint":
        existing = near_keys(existing, deltas, first_key)
    existing = existing.join(deltas, table.key, "left_semi").select(deltas.columns)
    return deltas.union(existing).groupBy(table.key).agg(*sum_exprs)
