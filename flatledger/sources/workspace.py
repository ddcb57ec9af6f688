"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import tempfile
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import BooleanType, DateType, NumericType

from flatledger import settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BYTES_PER_FIELD = 16


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; only a local session may do without."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="flatledger-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared checkpoint directory."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with reliable size statistics for choosing an execution plan."""

    rows: DataFrame
    count: int
    size_in_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the DataFrame's size is within the broadcast threshold."""
        return self.size_in_bytes <= settings.broadcast_bytes(self.rows.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it fits, otherwise a sort-merge join hint."""
        return broadcast(self.rows) if self.fits_broadcast else self.rows.hint("merge")

    def renamed(self, *columns: str) -> "Measured":
        """Return a copy with the columns renamed."""
        return replace(self, rows=self.rows.toDF(*columns))

    def part(self, rows: DataFrame) -> "Measured":
        """Wrap a subset, recomputing statistics only if the full DataFrame is too large to broadcast."""
        return replace(self, rows=rows) if self.fits_broadcast else measured(rows)


def measured(rows: DataFrame) -> Measured:
    """Checkpoint ``rows``, collecting the row count and estimated size in the same pass."""
    observation = Observation()
    checkpointed_df = checkpointed(
        rows.observe(
            observation,
            F.count("*").alias("rows"),
            F.sum(_estimate_row_bytes(rows)).alias("bytes"),
        )
    )
    metrics = observation.get
    return Measured(checkpointed_df, metrics["rows"], metrics["bytes"] or 0)


def _estimate_row_bytes(rows: DataFrame) -> Column:
    size_exprs = [str(BYTES_PER_FIELD * len(rows.columns))] + [
        f"coalesce(octet_length(CAST({field.name} AS string)), 0)"
        for field in rows.schema
        if not isinstance(field.dataType, NumericType | DateType | BooleanType)
    ]
    return expr(" + ".join(size_exprs))
