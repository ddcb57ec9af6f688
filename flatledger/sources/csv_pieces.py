"""Split CSV files of any size into pieces that can each be parsed as a standalone CSV file.

Lines are read in parallel and grouped into chunks. A chunk may start inside a quoted field, which
cannot be detected from the chunk alone. Each chunk therefore records its final quote state for both
cases, and one pass over these few flags per file resolves the actual states. A record that spans
chunks is then moved to the chunk where it starts, and every piece gets the file's header.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from flatledger.functions import csv_text
from flatledger.operators.joins import join_lookup
from flatledger.operators.projection import with_columns_no_inline
from flatledger.sources.csv_files import normalize_uri, add_empty_files
from flatledger.sources.workspace import checkpointed

LINES_PER_PIECE_KEY = "spark.flatledger.linesPerPiece"
CHUNK_KEYS = ["file_name", "chunk"]
BYTE_ORDER_MARK_BYTES = 3


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path`` in one scan, returning ``file_name``, ``piece`` and ``content``.

    Each record appears intact in exactly one piece. Pieces are numbered from 0 in file order.
    """
    lines = spark.read.text(str(path), lineSep="\n")
    chunks = checkpointed(
        _chunk_lines(lines, int(spark.conf.get(LINES_PER_PIECE_KEY, "16384")))
    )
    chunks_with_state = join_lookup(
        chunks.select(*CHUNK_KEYS, "text"), _places(chunks), CHUNK_KEYS, "inner"
    )

    text = concat("text", when(col("ends_with_break"), "\n").otherwise(""))
    head = when(col("starts_inside"), csv_text.extract_record_continuation(col("text")))
    split_chunks = with_columns_no_inline(chunks_with_state, text=text, head=head)
    record_ends = (
        split_chunks.filter("starts_inside")
        .groupBy("file_name", col("record_began").alias("chunk"))
        .agg(_concat_ordered("chunk", "head", "").alias("record_end"))
    )
    body = expr(
        "substring(text, coalesce(length(head), 0) + 1) || coalesce(record_end, '')"
    )
    bodies = join_lookup(
        split_chunks.filter("begins_records"), record_ends, CHUNK_KEYS
    ).select(*CHUNK_KEYS, "piece", body.alias("body"))

    first_records = with_columns_no_inline(
        bodies, record=csv_text.extract_first_record(col("body"))
    )
    headers = (
        first_records.filter("record != ''")
        .groupBy("file_name")
        .agg(F.min(struct("piece", "record")).alias("header"))
    )
    header = when(col("piece") > col("header.piece"), col("header.record")).otherwise(
        ""
    )
    pieces = join_lookup(bodies, headers, ["file_name"], keys_from=chunks).select(
        "file_name", "piece", concat(header, lit("\r\n"), "body").alias("content")
    )
    return add_empty_files(pieces, lines.inputFiles(), chunks).fillna({"piece": 0})


def _chunk_lines(lines: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Group lines into chunks. The ``chunk`` key sorts by input split, then by position within it."""
    numbered_lines = lines.select(
        normalize_uri(col("_metadata.file_path")).alias("file_name"),
        "_metadata.file_size",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("line"),
        "value",
    )
    chunk_key = expr(
        f"struct(file_block_start, line DIV {lines_per_chunk} AS run) AS chunk"
    )
    chunks = numbered_lines.groupBy("file_name", "file_size", chunk_key).agg(
        _concat_ordered("line", "value", "\n").alias("text")
    )
    return chunks.withColumns(
        {
            "bytes": octet_length("text") + 1,
            "opens": csv_text.has_open_quote(col("text")),
            "stays_open": csv_text.has_open_quote(concat(lit('"'), "text")),
            "ends_record": csv_text.ends_quoted_record(col("text")),
        }
    )


def _places(chunks: DataFrame) -> DataFrame:
    """Determine whether each chunk starts inside quotes, and in which chunk that record began.

    A chunk either resets the quote state (it ends in the same state however it starts), preserves
    it or flips it. ``starts_inside`` is therefore the parity of the number of chunks with ``opens``
    set, counting from the last chunk that resets the state.
    """
    file_window = Window.partitionBy("file_name")
    ordered_window = file_window.orderBy("chunk")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    resets_state = col("opens") == col("stays_open")
    openings_at_reset = F.max(when(resets_state, col("openings"))).over(
        preceding_window
    )
    # Spark's reader strips the byte order mark and does not report whether there was a trailing newline.
    extra_bytes = F.sum("bytes").over(file_window) - col("file_size")
    is_unterminated = lead("chunk").over(ordered_window).isNull() & extra_bytes.isin(
        1, 1 - BYTE_ORDER_MARK_BYTES
    )
    return (
        chunks.withColumn("openings", count_if("opens").over(preceding_window))
        .withColumn(
            "starts_inside", (col("openings") - zeroifnull(openings_at_reset)) % 2 == 1
        )
        .withColumn("begins_records", expr("ends_record OR NOT starts_inside"))
        .select(
            *CHUNK_KEYS,
            "starts_inside",
            "begins_records",
            count_if("begins_records").over(preceding_window).alias("piece"),
            F.max(expr("IF(begins_records, chunk, NULL)"))
            .over(preceding_window)
            .alias("record_began"),
            (~is_unterminated).alias("ends_with_break"),
        )
    )


def _concat_ordered(order_col: str, text_col: str, separator: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_col, text_col)))[text_col], separator
    )
