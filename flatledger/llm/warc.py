"""Write web pages to WARC archives, and read them back as reassembled, validated payloads."""

import re
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    when,
)

from flatledger.llm import warc_format
from flatledger.llm.copies import nulls_last, deduplicate_by_key
from flatledger.llm.files import write_blobs
from flatledger.llm.tasks import (
    SLICE_BYTES,
    add_columns,
    map_slices,
    prepare_workers,
    text_or_empty,
)
from flatledger.operators.joins import join_lookup
from flatledger.sources.workspace import checkpointed, measured

MAX_SEGMENT_BYTES = 8 << 20
UNKNOWN_URL = "about:blank"
UNSAFE_URL_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7F]")

# Maps each parsed record column to its source WARC header field.
HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "declared_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
SEGMENT_COLUMNS = ("origin_id", "segment", "total_length")
HEADER_COLUMNS = [name for name in HEADER_FIELDS if name not in SEGMENT_COLUMNS]


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    segment_bytes: int = 16 << 10,
    records_per_file: int = 50_000,
) -> None:
    """Write a record for each row (``page_id``, ``url``, ``html``) to a new ``output_dir``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id is
    written as a response and the rest, including exact duplicate rows, as revisits. A response
    longer than ``segment_bytes`` is split using continuation records, which bounds record and
    file sizes. ``captured_at`` must be in UTC.

    Null html is treated as empty. A null id sorts last and is omitted from the header, a null URL
    becomes ``about:blank``, and spaces and control characters in URLs are percent-encoded. Other
    columns are ignored. Empty input produces a directory with no archives.
    """
    if not 0 < segment_bytes <= MAX_SEGMENT_BYTES:
        raise ValueError(f"segment_bytes must be from 1 to {MAX_SEGMENT_BYTES}")
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    )
    captures = captures.withColumn("digest", sha2("payload", 256))
    is_small = length("payload") < min_revisit_bytes
    index = checkpointed(
        captures.withColumns(
            {
                "payload": when(is_small, col("payload")),
                "row": monotonically_increasing_id(),
            }
        )
    )
    large_captures = index.filter("payload IS NULL")

    sort_key = nulls_last("page_id", "url")
    originals = deduplicate_by_key(
        captures.filter(~is_small), "digest", sort_key, keys_from=large_captures
    )
    duplicate_digests = (
        large_captures.groupBy("digest")
        .agg(min_by("row", sort_key).alias("owner"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    revisits = (
        join_lookup(large_captures, duplicate_digests, ["digest"], "inner")
        .filter("row != owner")
        .drop("owner")
    )

    records = index.filter("payload IS NOT NULL").unionByName(revisits)
    records = records.unionByName(originals, allowMissingColumns=True)
    serialise = partial(
        _serialise_records, f"{captured_at:%Y-%m-%dT%H:%M:%SZ}", segment_bytes
    )
    write_blobs(
        map_slices(records, serialise, "blob binary"),
        output_dir,
        ".warc.gz",
        records_per_file,
    )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files in ``input_dir``, one row per logical record.

    Segments may span files and appear in any order. They are grouped by origin, sorted by number
    and validated against the total length; unsegmented records are not shuffled. ``payload`` is
    the block without its HTTP headers and chunk framing, and is empty for revisits. Corrupt
    records are kept, with a ``fault`` and a null payload. Compressed archives are streamed;
    uncompressed ones are loaded into memory and must be under 2 GB each.
    """
    records = _read_physical_records(spark, input_dir)
    unsegmented = (
        records.filter("segment IS NULL")
        .drop(*SEGMENT_COLUMNS)
        .withColumn("segments", lit(1))
    )
    logical_records = unsegmented.unionByName(
        _reassemble_segments(records.filter("segment IS NOT NULL"))
    )

    is_http = lower("content_type").startswith("application/http")
    valid_block = expr(
        "IF(fault IS NULL, IF(record_type = 'revisit', X'', block), NULL)"
    )
    decoded = add_columns(
        logical_records, [valid_block, is_http], _extract_payloads, "block binary"
    )
    decoded = decoded.withColumnRenamed("block", "payload")
    with_digest = decoded.withColumn("payload_digest", sha2("payload", 256))
    fault_sql = """
        CASE WHEN fault IS NOT NULL THEN fault
             WHEN payload IS NULL THEN 'broken HTTP framing'
             WHEN record_type = 'revisit' THEN NULL
             WHEN declared_digest RLIKE '^sha256:[0-9a-f]{64}$'
                  AND declared_digest != 'sha256:' || payload_digest THEN 'wrong digest'
        END"""
    validated = with_digest.withColumn("fault", expr(fault_sql))
    is_valid = col("fault").isNull()
    return validated.withColumns(
        {name: when(is_valid, col(name)) for name in ("payload", "payload_digest")}
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Return the size and digest of each page's full payload, given ``read_archives`` output.

    Revisits inherit both from the referenced response, whose page id is ``refers_to``. Corrupt
    records are included with their ``fault``, as are revisits of a missing or corrupt response.
    """
    captures = checkpointed(
        records.selectExpr(
            "page_id",
            "CAST(length(payload) AS long) AS payload_bytes",
            *("payload_digest", "record_type", "record_id", "refers_to_record"),
            *("segments", "fault"),
        )
    )
    is_revisit = expr("record_type <=> 'revisit' AND fault IS NULL")
    responses_and_faults = captures.filter(~is_revisit).filter(
        "record_type = 'response' OR fault IS NOT NULL"
    )
    targets = (
        responses_and_faults.filter("fault IS NULL")
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(
            F.min(struct("page_id", "payload_bytes", "payload_digest")).alias("target")
        )
    )
    revisits = join_lookup(
        captures.filter(is_revisit), measured(targets), ["refers_to_record"]
    )
    resolved = revisits.selectExpr(
        *("page_id", "target.payload_bytes", "target.payload_digest", "record_type"),
        *("target.page_id AS refers_to", "segments"),
        "IF(target IS NULL, 'missing response', NULL) AS fault",
    )
    return resolved.unionByName(responses_and_faults, allowMissingColumns=True).select(
        *resolved.columns
    )


def _serialise_records(date: str, segment_bytes: int, *columns: pa.Array) -> list:
    blobs = []
    for page_id, url, payload, digest, row_id in zip(
        *(c.to_pylist() for c in columns), strict=True
    ):
        original_id = warc_format.record_id(f"{date} {digest}")
        record_id = (
            original_id
            if row_id is None
            else warc_format.record_id(f"{original_id} {page_id} {row_id}")
        )
        fields = {
            "WARC-Type": "revisit" if payload is None else "response",
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": UNSAFE_URL_CHAR_PATTERN.sub(
                lambda match: quote(match[0]), url or UNKNOWN_URL
            ),
            "WARC-Payload-Digest": f"sha256:{digest}",
            "Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        if payload is None:
            fields |= {
                "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": original_id,
            }
            blobs.append(warc_format.record(fields, warc_format.HTTP_HEAD))
        else:
            blobs.extend(
                warc_format.build_response_records(fields, payload, segment_bytes)
            )
    return [blobs]


def _read_physical_records(spark: SparkSession, input_dir: str) -> DataFrame:
    file_path = col("_metadata.file_path").alias("file")
    # Gzip files are not splittable, so a single task reads all parts of a file in order.
    compressed = spark.read.text(
        input_dir, lineSep="\r\n\r\n", pathGlobFilter="*.warc.gz"
    )
    uncompressed = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc")
        .load(input_dir)
    )
    parts = compressed.select(file_path, col("value").cast("binary"))
    parts = parts.union(uncompressed.select(file_path, "content"))

    prepare_workers(spark)
    schema = (
        ", ".join(f"{name} string" for name in [*HEADER_FIELDS, "fault"])
        + ", block binary"
    )
    numeric_cols = ("page_id", "segment", "total_length")
    return parts.mapInArrow(_parse_batches, schema).withColumns(
        {name: col(name).try_cast("long") for name in numeric_cols}
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(records: list) -> pa.RecordBatch:
        headers, blocks, faults = zip(*records, strict=True)
        header_values = {
            name: [header.get(field) for header in headers]
            for name, field in HEADER_FIELDS.items()
        }
        columns = {
            name: pa.array(values, pa.string())
            for name, values in header_values.items()
        }
        return pa.record_batch(
            columns
            | {"fault": pa.array(faults, pa.string()), "block": pa.array(blocks)}
        )

    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    buffer, buffered_bytes = [], 0
    for _, file_rows in groupby(rows, itemgetter(0)):
        parts = (
            part for _, data in file_rows for part in data.split(warc_format.BLANK_LINE)
        )
        for fields, block, fault in warc_format.parse_records(parts):
            buffer.append((fields, block, fault))
            buffered_bytes += len(block) + sum(map(len, fields.values()))
            if buffered_bytes > SLICE_BYTES:
                yield to_record_batch(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield to_record_batch(buffer)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments and concatenate them into logical records.

    Each group is a single record, so it is no larger than one row.
    """
    grouped = segments.groupBy(coalesce("origin_id", "record_id").alias("origin")).agg(
        F.max(when(col("segment") == 1, struct(*HEADER_COLUMNS))).alias("first"),
        sort_array(collect_list(struct("segment", "block"))).alias("parts"),
        F.max("total_length").alias("total_length"),
        F.max("fault").alias("fault"),
    )
    reassembled = grouped.withColumn("parts", array_distinct("parts")).withColumn(
        "block",
        expr("CAST(array_join(CAST(parts.block AS array<string>), '') AS binary)"),
    )
    return reassembled.selectExpr(
        "origin AS record_id",
        *(f"first.{name}" for name in HEADER_COLUMNS if name != "record_id"),
        """CASE WHEN fault IS NOT NULL THEN fault
                WHEN total_length IS NULL OR parts.segment != sequence(1L, size(parts))
                    THEN 'missing or conflicting segment'
                WHEN length(block) != total_length THEN 'wrong total length'
           END AS fault""",
        "block",
        "size(parts) AS segments",
    )


def _extract_payloads(blocks: pa.Array, are_http: pa.Array) -> list:
    pairs = zip(blocks.to_pylist(), are_http.to_pylist(), strict=True)
    return [
        [
            warc_format.extract_http_payload(block) if block and is_http else block
            for block, is_http in pairs
        ]
    ]
