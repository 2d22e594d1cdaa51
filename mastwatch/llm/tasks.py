"""Run NumPy code over the texts of each partition in batches of about 1 MB."""

import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from mastwatch.schemas import Columns, to_struct_type

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICE_BYTES = 2**20
_BYTES_PER_ROW = 256


def slice_bounds(row_sizes: Sequence[int]) -> list[tuple[int, int]]:
    """Return the ``(start, end)`` bounds of slices holding about 1 MB, or a single larger row."""
    cumulative_bytes = np.cumsum(np.asarray(row_sizes, np.int64) + _BYTES_PER_ROW)
    starts = np.flatnonzero(np.diff(cumulative_bytes // _SLICE_BYTES, prepend=-1))
    return list(pairwise([*starts.tolist(), len(cumulative_bytes)]))


def slice_batches(batches: Batches, column: str = "text") -> Batches:
    """Slice Arrow batches by a column's byte size so that working arrays fit in the CPU cache."""
    for batch in batches:
        for start, end in slice_bounds(pc.binary_length(batch[column]).to_numpy()):
            yield batch.slice(start, end - start)


def to_column_batches(
    rows: Iterable[tuple], row_size: Callable[[tuple], int] = lambda row: 0
) -> Iterator[Sequence]:
    """Transpose rows into columnar batches of about 1 MB, as measured by ``row_size``."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += row_size(row) + _BYTES_PER_ROW
        if buffer_bytes >= _SLICE_BYTES:
            yield list(zip(*buffer, strict=True))
            buffer, buffer_bytes = [], 0
    if buffer:
        yield list(zip(*buffer, strict=True))


def map_batches(
    df: DataFrame, columns: Columns, func: Callable[[Batches], Iterator[Sequence]]
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield each output batch as a list of columns."""
    schema = to_arrow_schema(to_struct_type(columns))

    def process_partition(batches: Batches) -> Batches:
        for values in func(batches):
            yield pa.record_batch(list(values), schema=schema)

    _ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(process_partition, to_struct_type(columns))


def map_texts(
    df: DataFrame, output_cols: Columns, func: Callable[[list[str]], Sequence]
) -> DataFrame:
    """Replace the non-null ``text`` column with the columns ``func`` computes from a list of texts.

    Invalid UTF-8 bytes are passed to ``func`` as U+FFFD. A task's memory use scales with its longest
    text, not with the number of texts.
    """
    passthrough_cols = {
        field.name: field.dataType for field in df.schema if field.name != "text"
    }

    def process_partition(batches: Batches) -> Iterator[Sequence]:
        for batch in slice_batches(batches):
            yield [
                *(batch[name] for name in passthrough_cols),
                *func(batch["text"].to_pylist()),
            ]

    return map_batches(
        df.withColumn("text", F.make_valid_utf8("text")),
        passthrough_cols | output_cols,
        process_partition,
    )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at 4 MB for this thread's jobs, unless the session overrides it.

    Executors and their Python workers retain the memory of their largest batch, by default 64 MB.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(_BATCH_BYTES_CONF)
    sc.setLocalProperty(_BATCH_BYTES_CONF, str(4 * _SLICE_BYTES))
    try:
        yield
    finally:
        sc.setLocalProperty(_BATCH_BYTES_CONF, previous_limit)


@lru_cache(maxsize=1)
def _ship_package(sc: SparkContext) -> None:
    """Distribute the package source as a zip file so that executors don't need it installed."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"mastwatch-{uuid.uuid4().hex}.zip"
    )
    archive_path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(archive_path, "x", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    sc.addPyFile(str(archive_path))
