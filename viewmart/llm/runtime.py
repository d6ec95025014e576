"""Utilities for processing text batches in Python on the executors."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewmart.session import configure
from viewmart.sources.filesystem import Folder
from viewmart.workspace import shared_folder

# A worker needs a few dozen bytes of memory per byte of text in a batch.
BATCH_BYTES = 2 << 20

BatchFn = Callable[[pa.Array], Sequence]

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_package_lock = threading.Lock()


def _build_package_archive() -> bytes:
    package_dir = Path(__file__).resolve().parent.parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    return buffer.getvalue()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings, cap Arrow batch size in bytes, and ship the package to the executors once."""
    configure(spark).conf.set(
        _BATCH_BYTES_CONF_KEY, spark.conf.get(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    )
    with _package_lock:
        if spark.sparkContext not in _contexts_with_package:
            # Store the archive separately from scratch data, since executors that join later still need to fetch it.
            folder = Folder(spark, shared_folder(spark))
            archive = folder.write_file(
                f"viewmart-{uuid.uuid4().hex}.zip", _build_package_archive()
            )
            spark.sparkContext.addPyFile(archive.uri())
            _contexts_with_package.add(spark.sparkContext)
    return spark


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup as soon as each job ends. Use for jobs that write out their results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)


def slice_by_bytes(
    values: pa.Array, max_bytes: int = 2 * BATCH_BYTES
) -> Iterator[slice]:
    """Split an array of texts or integer lists into slices of about ``max_bytes``, keeping each value intact."""
    is_list = pa.types.is_list(values.type)
    sizes = (
        (pc.list_value_length(values) if is_list else pc.binary_length(values))
        .fill_null(0)
        .to_numpy()
    )
    slice_ids = np.cumsum(sizes, dtype=np.int64) * (4 if is_list else 1) // max_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return (
        slice(start, end)
        for start, end in zip(boundaries, boundaries[1:])
        if start < end
    )


def with_computed_columns(
    df: DataFrame, input_col: Column, init_task: Callable[[], BatchFn], schema: str
) -> DataFrame:
    """Add the columns declared in the DDL string ``schema``, replacing existing columns with the same names.

    ``init_task`` runs once per task and returns a function that maps a batch of ``input_col`` values to the new
    columns. The other columns never leave the JVM.
    """
    prepare_session(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = init_task()
        for batch in batches:
            for chunk in slice_by_bytes(batch):
                values = [
                    pa.array(column, field.type)
                    for column, field in zip(batch_fn(batch[chunk]), fields)
                ]
                yield pa.StructArray.from_arrays(values, fields=fields)
        # An idle worker would otherwise retain the memory allocated for its largest batch.
        pa.default_memory_pool().release_unused()

    # Spark would re-evaluate a deterministic UDF for each filter on its result.
    batch_udf = arrow_udf(process_batches, return_type).asNondeterministic()
    temp_col = f"_{uuid.uuid4().hex}"
    result_df = df.withColumn(temp_col, batch_udf(input_col))
    return result_df.withColumns(
        {field: result_df[temp_col][field] for field in return_type.names}
    ).drop(temp_col)
