"""Helpers for applying Python functions to a column in size-limited Arrow batches."""

import hashlib
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from planlake.session import get_shared_dir
from planlake.sources.storage import Folder

BATCH_BYTES = 4 * 1024 * 1024


def map_batches(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], pa.Array | list],
    result_type: pa.DataType,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply a batch function that returns one result per input value.

    Each batch holds at most ``batch_bytes``, or a single oversized value, so the memory usage of
    ``func`` does not depend on Spark's Arrow batch size.
    """
    return map_batches_chunked(
        spark, column, lambda batch: [func(batch)], result_type, batch_bytes
    )


def map_batches_chunked(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], Iterable[pa.Array | list]],
    result_type: pa.DataType,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Like :func:`map_batches`, but ``func`` yields chunks, for output larger than its input."""
    _distribute_package(spark)

    @arrow_udf(from_arrow_type(result_type))
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for sub_batch in _split_batch(batch, batch_bytes):
                yield from (pa.array(chunk, result_type) for chunk in func(sub_batch))

    return process_batches(column)


def map_values(
    spark: SparkSession, column: Column, func: Callable, result_type: pa.DataType
) -> Column:
    """Apply a scalar function to each value of a column using :func:`map_batches`."""
    return map_batches(
        spark,
        column,
        lambda batch: [func(value) for value in batch.to_pylist()],
        result_type,
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer and the offsets that delimit each text."""
    _, offset_buffer, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array. This is the inverse of :func:`to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _split_batch(batch: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    if batch.nbytes <= max_bytes or len(batch) == 1:
        yield batch
    else:
        yield from _split_batch(batch[: len(batch) // 2], max_bytes)
        yield from _split_batch(batch[len(batch) // 2 :], max_bytes)


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without installing it."""
    zip_name, zip_bytes = _build_package_zip()
    if not any(path.endswith(zip_name) for path in spark.sparkContext.listFiles):
        shared_dir = Folder(spark, get_shared_dir(spark))
        if not shared_dir.exists(zip_name):
            with suppress(FileExistsError):
                shared_dir.write_bytes(zip_name, zip_bytes)
        spark.sparkContext.addPyFile(shared_dir.path(zip_name))


@cache
def _build_package_zip() -> tuple[str, bytes]:
    """Zip the package sources and return a content-addressed file name and the archive bytes."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            entry = zipfile.ZipInfo(source.relative_to(package_dir.parent).as_posix())
            archive.writestr(entry, source.read_bytes())
    digest = hashlib.sha256(buffer.getvalue()).hexdigest()
    return f"planlake/library-{digest[:16]}.zip", buffer.getvalue()
