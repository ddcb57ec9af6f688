"""CSV ingestion: validate each file as a whole, then parse the valid files by header name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    min_by,
    posexplode,
    raise_error,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from flatledger import settings
from flatledger.functions import csv_text
from flatledger.functions.measures import sum_columns
from flatledger.operators.joins import join_lookup
from flatledger.operators.projection import with_columns_no_inline

# Strings treated as null in source files, matching the pandas defaults.
MISSING_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
STATUS_OK = "ok"
# In order of precedence: a file gets the first status that applies to any of its chunks.
FILE_STATUSES = ("open_quote", "missing_column", "surplus_field", STATUS_OK, "empty")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file (max 2 GB) under ``path`` as a row of ``file_name`` and UTF-8 ``content``."""
    binary_files = spark.read.format("binaryFile").load(str(path))
    files = as_text_files(binary_files)
    return add_empty_files(files, binary_files.inputFiles(), files)


def as_text_files(binary_files: DataFrame) -> DataFrame:
    """Convert the output of Spark's ``binaryFile`` source to the :func:`read_files` schema."""
    name = normalize_uri(col("_metadata.file_path"))
    return binary_files.select(name.alias("file_name"), col("content").cast("string"))


def normalize_uri(uri: Column) -> Column:
    """Normalize a file URI, which Spark may return with or without an empty authority."""
    return regexp_replace(uri, r"\A(\w+):///", "$1:/")


def add_empty_files(
    files: DataFrame, input_paths: Sequence[str], scanned: DataFrame
) -> DataFrame:
    """Add the ``input_paths`` missing from ``scanned``, since Spark skips zero-byte files."""
    uris = explode(array_remove(split(lit("\n".join(input_paths)), "\n"), ""))
    names = files.sparkSession.range(1, numPartitions=1).select(uris.alias("uri"))
    names = names.select(
        normalize_uri(col("uri")).alias("file_name"), lit("").alias("content")
    )
    empty_files = names.join(
        scanned.select("file_name").distinct(), "file_name", "left_anti"
    )
    return files.unionByName(empty_files, allowMissingColumns=True)


def validate_files(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Validate each file's ``content`` and add its status and parsing metadata.

    ``status`` is the first match among ``empty``, ``open_quote``, ``missing_column``,
    ``surplus_field`` and ``ok``. ``missing_columns`` lists the columns absent from the header.
    Valid files have ``records`` and ``short_records`` counts, the ``positions`` of the required
    columns, and ``data_records`` in place of the content.
    """
    lines = col("lines")
    header = col("header")
    field_counts = col("widths")
    required_cols = lit(list(columns))
    missing_cols = array_except(required_cols, header)
    status = (
        when(size(lines) == 0, "empty")
        .when(csv_text.has_open_quote(try_element_at(lines, lit(-1))), "open_quote")
        .when(size(missing_cols) > 0, "missing_column")
        .when(array_max(field_counts) > size(header), "surplus_field")
        .otherwise(STATUS_OK)
    )
    validated = with_columns_no_inline(
        files,
        lines=csv_text.split_records(col("content")),
        header=csv_text.split_fields(get(lines, 0)),
        widths=transform(lines, csv_text.count_fields),
        status=status,
    )
    is_valid = col("status") == STATUS_OK
    short_records = F.filter(
        field_counts, lambda field_count: field_count < size(header)
    )
    result_cols = {
        "missing_columns": when(
            col("status") == "missing_column", missing_cols
        ).otherwise(array()),
        "records": when(is_valid, size(lines) - 1).cast("bigint"),
        "short_records": when(is_valid, size(short_records)).cast("bigint"),
        "positions": transform(
            required_cols, lambda name: array_position(header, name).cast("int")
        ),
        "data_records": when(is_valid, F.slice(lines, 2, size(lines))),
        "content": when(~is_valid, col("content")),
    }
    return validated.withColumns(result_cols).drop("lines", "header", "widths")


def propagate_file_status(validated: DataFrame) -> DataFrame:
    """Roll chunk statuses up to file level, so one invalid chunk rejects the whole file.

    Only one chunk per file keeps its ``status``. For an invalid file, this is the first chunk with
    the error, and the others are dropped. Input without a ``piece`` column holds whole files and is
    returned unchanged.
    """
    if "piece" not in validated.columns:
        return validated
    severity = array_position(lit(list(FILE_STATUSES)), col("status"))
    file_statuses = validated.groupBy("file_name").agg(
        F.min(struct(severity, "piece", "status")).alias("verdict"),
        struct(*sum_columns("records", "short_records")).alias("totals"),
    )
    with_file_status = join_lookup(validated, file_statuses, ["file_name"], "inner")
    is_valid = col("verdict.status") == STATUS_OK
    is_status_chunk = col("piece") == col("verdict.piece")
    return (
        with_file_status.where(is_status_chunk | is_valid)
        .withColumns(
            {
                name: when(is_valid, col("totals")[name])
                for name in ("records", "short_records")
            }
        )
        .withColumn("status", when(is_status_chunk, col("status")))
        .drop("verdict", "totals")
    )


def unusable_files(validated: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their content and failure reason."""
    invalid_files = validated.where(col("status") != STATUS_OK)
    return invalid_files.drop("records", "short_records", "positions", "data_records")


def parse_valid_files(
    validated: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    missing_values: Sequence[str] = MISSING_VALUES,
) -> DataFrame:
    """Parse valid files into string columns, preceded by the file-level columns in ``keep``.

    ``validated`` is scanned twice, because records from large files are repartitioned separately.
    """
    spark = validated.sparkSession
    records = validated.select("*", posexplode("data_records").alias("line", "record"))
    is_large_file = size("data_records") > settings.hot_key_rows(spark)
    selected_cols = [*keep, "positions", "line", "record"]
    large_file_records = records.where(is_large_file).select(*selected_cols)
    large_file_records = large_file_records.repartition(
        settings.shuffle_partitions(spark), "line"
    )
    balanced = (
        records.where(~is_large_file)
        .select(*selected_cols)
        .unionByName(large_file_records)
    )

    raw_df = with_columns_no_inline(
        balanced, fields=csv_text.split_fields(col("record"))
    ).selectExpr(
        *keep,
        *(
            f"get(fields, positions[{index}] - 1) AS {name}"
            for index, name in enumerate(columns)
        ),
    )
    return _nullify_missing_values(raw_df, columns, missing_values)


def read_typed_csv(
    spark: SparkSession, path: str, columns: dict[str, str]
) -> DataFrame:
    """Read a manually maintained CSV with the declared types. Only empty fields become null.

    The read fails if a file is invalid or a value cannot be cast to its type.
    """
    validated = validate_files(read_files(spark, path), list(columns))
    (status,) = validated.agg(min_by("status", col("status") == STATUS_OK)).first()
    if status != STATUS_OK:
        raise ValueError(f"{path} cannot be read: {status or 'empty'}")
    raw_df = parse_valid_files(validated, list(columns), missing_values=[""])
    return raw_df.select(
        *(_strict_cast(name, data_type) for name, data_type in columns.items())
    )


def _nullify_missing_values(
    df: DataFrame, columns: Sequence[str], missing_values: Sequence[str]
) -> DataFrame:
    null_literals = ", ".join(f"'{value}'" for value in missing_values)
    return df.withColumns(
        {
            name: expr(f"IF({name} IN ({null_literals}), NULL, {name})")
            for name in columns
        }
    )


def _strict_cast(name: str, data_type: str) -> Column:
    raw_value = col(name)
    cast_error = raise_error(concat(lit(f"{name} is not a {data_type}: "), raw_value))
    return when(
        raw_value.isNotNull(), coalesce(raw_value.try_cast(data_type), cast_error)
    ).alias(name)
