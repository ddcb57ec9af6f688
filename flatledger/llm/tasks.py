"""Run NumPy and Arrow code inside Spark tasks, on record batch slices of bounded size.

Callbacks must return their columns in the order of the declared schema.
"""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import flatledger
from flatledger.sources import folders
from flatledger.sources.workspace import get_checkpoint_dir

SLICE_BYTES = 4 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts = WeakSet()


def map_slices(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    tool: Callable | None = None,
) -> DataFrame:
    """Call ``func`` with the columns of each slice of ``df``; it may return any number of rows.

    ``tool`` is a factory, called once per task, whose result is the first argument to ``func``.
    The result is released when the task ends, so it holds no memory in a reused worker.
    """
    prepare_workers(df.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def process_partition(batches):
        for _, columns in _apply_to_batches(batches, func, tool, first_input=0):
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def add_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    func: Callable[..., Sequence],
    schema: str,
    tool: Callable | None = None,
) -> DataFrame:
    """Append the columns ``func`` computes from ``input_cols``, replacing any of the same name."""
    prepare_workers(df.sparkSession)
    added_schema = StructType.fromDDL(schema)
    passthrough_cols = df.drop(*added_schema.names).columns
    input_df = _rename_columns_by_position(
        df.select(*map(quoted, passthrough_cols), *input_cols)
    )
    output_schema = StructType(
        input_df.schema.fields[: len(passthrough_cols)] + added_schema.fields
    )
    arrow_schema = to_arrow_schema(added_schema)
    names = output_schema.names
    n_passthrough = len(passthrough_cols)

    def process_partition(batches):
        for batch, columns in _apply_to_batches(
            batches, func, tool, first_input=n_passthrough
        ):
            added_batch = pa.record_batch(columns, schema=arrow_schema)
            yield pa.record_batch(
                batch.columns[:n_passthrough] + added_batch.columns, names=names
            )

    return input_df.mapInArrow(process_partition, output_schema).toDF(
        *passthrough_cols, *added_schema.names
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for bounding the group size."""
    prepare_workers(df.sparkSession)
    arrow_schema = _arrow_schema(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(list(func(group)), schema=arrow_schema), schema
    )


def quoted(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the cluster's shared checkpoint directory."""
    return folders.join_path(get_checkpoint_dir(spark), f"{prefix}-{uuid4().hex}")


def stored(df: DataFrame) -> DataFrame:
    """Materialise a wide ``df`` as Parquet on shared storage, so later reads can prune columns."""
    path = new_shared_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers, so it does not have to be installed on them.

    Arrow batches use off-heap memory in both the JVM and Python. Unless the session already
    configures their size, they are capped below ``SLICE_BYTES``.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, SLICE_BYTES * 3 // 4)
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(flatledger.__file__).parent
    # A package imported from a zip file has already been distributed via --py-files.
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        path = f"{new_shared_path(spark, 'library')}.zip"
        folders.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def _apply_to_batches(
    batches: Iterator[pa.RecordBatch],
    func: Callable,
    tool: Callable | None,
    first_input: int,
) -> Iterator[tuple[pa.RecordBatch, list]]:
    task_resources = []
    for batch in chain.from_iterable(map(_split_batch, batches)):
        if tool and not task_resources:
            task_resources.append(tool())
        yield batch, list(func(*task_resources, *batch.columns[first_input:]))
    pa.default_memory_pool().release_unused()


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
        midpoint = batch.num_rows // 2
        yield from _split_batch(batch.slice(0, midpoint))
        yield from _split_batch(batch.slice(midpoint))
    elif batch.num_rows:
        yield batch


def _rename_columns_by_position(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"column_{index}" for index in range(len(df.columns))))


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
