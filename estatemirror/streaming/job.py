"""Shared streaming infrastructure: the inbox of landed pages, exactly-once commits and backfills.

No stream uses a watermark, because late records must never be dropped. Each stream's state is
independent of batch boundaries and of the order in which pages arrive.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from estatemirror.operators.frames import create_empty_df
from estatemirror.session import ROCKSDB_STATE_STORE_CONF, unless_set
from estatemirror.sources.page_files import find_missing_page_files, stream_page_files
from estatemirror.sources.pages import PAGE_SCHEMA
from estatemirror.storage import folders
from estatemirror.storage.scratch import new_scratch_path, short_lived
from estatemirror.storage.store import ALL_ROWS_PREDICATE, Parts, TableStore

# Once a log has this many parts at one level, they are compacted into a single part at the next level.
MOST_PARTS = 32

_PAGES_PER_FILE = 2000

Stream = TypeVar("Stream", bound="PageStream")


class PageStream(ABC):
    """A streaming job that reads a directory of landed pages and saves its progress and results in a store."""

    name: str

    def __init__(self, store: TableStore):
        self.store = store
        self.checkpoint = f"{store.root}/streams/{self.name}"
        self._inbox_marker = f"{self.name}_json_inbox"

    @abstractmethod
    def writer(self, pages: DataFrame) -> DataStreamWriter:
        """Define the transformations and sink for the stream of pages."""

    def start(
        self,
        inbox: str,
        files_per_batch: int = 1000,
        json_files: bool = False,
        **trigger,
    ) -> StreamingQuery:
        """Start or resume from the checkpoint. Without a ``trigger``, stop after processing all available files.

        The inbox contains Parquet files of pages or, with ``json_files``, one file per page, organized by
        run and object. Keyed state is kept off-heap in RocksDB unless the session configures a state store.
        """
        spark = self.store.spark
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        pages = (
            stream_page_files(spark, reader, inbox)
            if json_files
            else reader.schema(PAGE_SCHEMA).parquet(inbox)
        )
        if json_files and self.store.progress.get(self._inbox_marker) != (
            inbox_path := folders.qualify_path(spark, inbox)
        ):
            self.store.commit({}, **{self._inbox_marker: inbox_path})
        writer = self.writer(pages).option("checkpointLocation", self.checkpoint)
        with unless_set(spark, ROCKSDB_STATE_STORE_CONF):
            return writer.trigger(**(trigger or {"availableNow": True})).start()

    def lost_pages(self) -> DataFrame:
        """Return the pages of a JSON inbox whose file is empty, or expected but missing.

        The inbox is checked on each call, since a missing file may still arrive.
        """
        spark = self.store.spark
        inbox = self.store.progress.get(self._inbox_marker)
        if inbox and folders.exists(spark, inbox):
            return find_missing_page_files(spark, inbox)
        return create_empty_df(spark, PAGE_SCHEMA)


class TransactionalStream(PageStream):
    """A stream that updates tables in its store with exactly-once semantics.

    Each micro-batch's output is committed atomically with its batch ID. If Spark replays a batch
    after a restart, the committed ID prevents it from being applied twice.
    """

    def writer(self, pages: DataFrame) -> DataStreamWriter:
        return (
            self.transform(pages)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
        )

    def transform(self, pages: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Each output micro-batch is passed to ``apply``."""
        return pages

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> dict[str, Parts]:
        """Write a batch's changes and return the new parts of the affected tables."""

    def after_commit(self) -> None:
        """Run maintenance between batches. A restart may skip or repeat this hook."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply and commit one batch, unless it is already committed."""
        progress_key = f"{self.name}_batch"
        if batch_id <= self.store.progress.get(progress_key, -1):
            # Spark commits a stateful operator's state only if its output is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived(self.store.spark):
            self.store.commit(self.apply(batch_df), **{progress_key: batch_id})
        self.after_commit()


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table stored as a log of partial rows, which the order-independent ``fold`` merges on read.

    A batch only appends its own rows, so its cost does not grow with the table. Size-tiered
    compaction rewrites each row a logarithmic number of times.
    """

    name: str
    schema: str
    fold: Callable[[DataFrame], DataFrame]

    def log(self, store: TableStore) -> DataFrame:
        return store.read(self.name, self.schema)

    def read(self, store: TableStore) -> DataFrame:
        return self.fold(self.log(store))

    def extended(self, store: TableStore, rows: DataFrame) -> dict[str, Parts]:
        """Append ``rows``, compacting any full levels, and return the parts to commit."""
        parts, level = store.parts(self.name), 0
        while (
            len(
                level_paths := [
                    path for path in parts if f"/{self.name}-level{level}-" in path
                ]
            )
            >= MOST_PARTS
        ):
            rows = rows.unionByName(
                store.spark.read.schema(self.schema).parquet(*level_paths)
            )
            parts, level = {
                path: ALL_ROWS_PREDICATE for path in parts if path not in level_paths
            }, level + 1
        path = store.write(
            f"{self.name}-level{level}", self.fold(rows) if level else rows
        )
        return {self.name: parts | {path: ALL_ROWS_PREDICATE}}


def backfill_stream(pages: DataFrame, stream_factory: Callable[[], Stream]) -> Stream:
    """Backfill a new stream from a table of landed pages, and return it once it has caught up.

    The older pages are written to the inbox first and processed in two batches. The stream then stops,
    and a new instance processes the rest, recovering only from persisted state.
    """
    spark = pages.sparkSession
    initial_stream = stream_factory()
    if folders.exists(spark, initial_stream.checkpoint):
        raise FileExistsError(
            f"{initial_stream.checkpoint} has read pages before, and a backfill would repeat them."
        )
    inbox = new_scratch_path(spark, "inbox")
    split_page_id, page_count = pages.agg(
        F.percentile_approx("page_id", 2 / 3), F.count("*")
    ).first()
    pages_per_file = min(
        _PAGES_PER_FILE, page_count // (2 * spark.sparkContext.defaultParallelism) + 1
    )

    def ingest_pages(stream: Stream, predicate: Column, num_batches: int) -> Stream:
        existing_files = set(folders.list_entries(spark, inbox))
        pages.where(predicate).write.option(
            "maxRecordsPerFile", pages_per_file
        ).parquet(inbox, mode="append")
        new_files = {
            name
            for name in folders.list_entries(spark, inbox)
            if name.endswith(".parquet")
        } - existing_files
        stream.start(inbox, -(-len(new_files) // num_batches) or 1).awaitTermination()
        return stream

    is_older = F.col("page_id") <= (split_page_id or 0)
    ingest_pages(initial_stream, is_older, num_batches=2)
    return ingest_pages(stream_factory(), ~is_older, num_batches=1)
