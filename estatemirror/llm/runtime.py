"""Helpers for running the text operators on executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from estatemirror.llm.arrays import RaggedArray, run_start_mask
from estatemirror.session import unless_set
from estatemirror.storage import folders
from estatemirror.storage.scratch import new_scratch_path, short_lived

# Kernels need tens of bytes of memory per byte of text, so their input is sliced to about this size.
SLICE_BYTES = 1 << 20
# Row limit for broadcasting a narrow table (a few numeric columns) in a join.
MAX_BROADCAST_ROWS = 1_000_000
PACKED_BUCKET_SCHEMA = "bucket bigint, parcel binary"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKAGE_NAME = __name__.partition(".")[0]
_shipped_contexts: WeakSet = WeakSet()
_shipping_lock = Lock()


def prepare(spark: SparkSession) -> None:
    """Ship the package to executors, and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        zip_buffer = io.BytesIO()
        scratch_dir = new_scratch_path(spark, "library")
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_sources(archive, resources.files(_PACKAGE_NAME), _PACKAGE_NAME)
        zip_path = f"{scratch_dir}/{_PACKAGE_NAME}-{uuid4().hex}.zip"
        folders.create_file_atomically(
            spark, zip_path, zip_buffer.getvalue(), scratch_dir
        )
        spark.sparkContext.addPyFile(folders.qualify_path(spark, zip_path))
        _shipped_contexts.add(spark.sparkContext)


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each materialized step of a job, and the intermediate tables on exit."""
    prepare(spark)
    with unless_set(spark, {_SHUFFLE_CLEANUP_CONF: "true"}), short_lived(spark):
        yield


def sanitize_text(text: Column | str = "text") -> Column:
    """Normalize operator input: replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    text = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def make_arrow_udf(
    kernel: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap ``kernel``, which maps Arrow arrays to an Arrow array, in an Arrow UDF."""
    prepare(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns):
        return (
            kernel(*columns).cast(arrow_type)
            if len(columns[0])
            else pa.array([], arrow_type)
        )

    return F.arrow_udf(process_batch, spark_type)


def apply_text_kernel(
    kernel: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *extra_cols: Column,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel(texts, *extra_cols)`` to slices of about ``size`` bytes, without splitting any text."""

    def process_slices(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        slices = RaggedArray.of_bytes(texts).slices(size)
        return pa.concat_arrays(
            [
                kernel(chunk, *[column[rows] for column in columns])
                for rows, chunk in slices
            ]
        )

    return make_arrow_udf(process_slices, result_type)(sanitize_text(text), *extra_cols)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Yield ``(other_columns, texts)`` slices with about ``size`` bytes of ``text`` each, for ``mapInArrow``."""
    for batch in batches:
        other_columns = batch.drop_columns("text")
        for rows, texts in RaggedArray.of_bytes(batch["text"]).slices(size):
            yield other_columns[rows], texts


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once and add its fields as columns, replacing existing columns of the same names."""
    field_names = df.select(struct).schema[0].dataType.names
    renames = {unique_column_name(df, name): name for name in field_names}
    return (
        df.select("*", F.inline(F.array(struct)).alias(*renames))
        .drop(*field_names)
        .withColumnsRenamed(renames)
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Prefix ``base_name`` with one or more underscores so that it collides with no column of ``df``."""
    name = f"_{base_name}"
    return (
        unique_column_name(df, name)
        if name.lower() in map(str.lower, df.columns)
        else name
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast the narrow table ``df`` if ``row_count`` is small, to avoid shuffling the text side of a join."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def pack_buckets(buckets: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Pack records into one ``PACKED_BUCKET_SCHEMA`` row per bucket, to avoid shuffling many tiny rows."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int64)
    bucket_starts = np.flatnonzero(run_start_mask(buckets))
    packed = RaggedArray(records.take(order), np.append(bucket_starts, len(order)))
    return pa.record_batch(
        {"bucket": buckets[bucket_starts], "parcel": packed.to_binary()}
    )


def unpack_records(
    column: pa.Array | pa.ChunkedArray, record_type: np.dtype
) -> np.ndarray:
    """Return the records in a binary column produced by ``pack_buckets``."""
    return RaggedArray.of_bytes(column).values.view(record_type)


def read_stored_batches(
    files: Iterable[str], batch_size: int = 1 << 16
) -> Iterator[pa.RecordBatch]:
    """Read the ``inputFiles`` of a table on shared storage within a task, at most ``batch_size`` rows at a time."""
    for uri in files:
        file_system, path = FileSystem.from_uri(uri)
        with file_system.open_input_file(path) as file:
            yield from pq.ParquetFile(file).iter_batches(batch_size, use_threads=False)


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
