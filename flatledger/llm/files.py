"""Write files in a custom binary format through Spark's commit protocol."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, raise_error, when

from flatledger.sources import folders


def write_blobs(
    blobs: DataFrame, output_dir: str, suffix: str, blobs_per_file: int
) -> None:
    """Write the concatenated values of the ``blob`` column to files in a new ``output_dir``.

    Spark's text writer passes bytes through unchanged, supports every Hadoop file system, and
    commits only the output of successful tasks. It always appends a line separator to each row,
    so the blob's last byte is used as the separator. That byte must be zero, as it is in a zip
    file and in a gzip member of less than 16 MiB.
    """
    without_last_byte = expr("substring(blob, 1, length(blob) - 1)").cast("string")
    payload = when(expr("substring(blob, -1) = X'00'"), without_last_byte).otherwise(
        raise_error("a blob must end with a zero byte")
    )
    writer = blobs.select(payload).write.option("maxRecordsPerFile", blobs_per_file)
    writer.text(output_dir, compression="none", lineSep="\0")

    spark = blobs.sparkSession
    for name in folders.list_suffixes(spark, output_dir, "part-"):
        path = folders.join_path(output_dir, f"part-{name}")
        # Spark writes an empty file if the first task has no rows; it is not a valid archive.
        if folders.size(spark, path):
            folders.move(spark, path, path.removesuffix(".txt") + suffix)
