"""Write documents as packed matrices of token ids for training, and read them back.

A shard is a NumPy ``.npz`` file with these arrays:

- ``input_ids``: one row per sequence, padded with the EOS id.
- ``position_ids``: same shape as ``input_ids``, restarting at 0 in each segment, and 0 in padding.
- ``cu_seqlens``: the cumulative lengths of all segments in row-major order, excluding padding.
- ``row_segments``: the cumulative number of segments in the rows.
- ``doc_id``, ``has_doc_id``, ``piece``: the source document and piece of each segment.
"""

import io
import math
import zipfile
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from flatledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from flatledger.llm.best_fit import best_fit_decreasing, offsets_in_bins
from flatledger.llm.files import write_blobs
from flatledger.llm.tasks import map_groups, map_slices, text_or_empty
from flatledger.llm.token_pieces import Vocabulary, random_group, tokenize_into_pieces

SEQUENCE_SCHEMA = (
    "shard string, row int, n_tokens int, doc_ids array<long>, pieces array<int>,"
    " cu_seqlens array<int>, input_ids binary, position_ids binary"
)
BYTES_PER_ROW = 64


def write_token_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    text_bytes_per_shard: int = 8 << 20,
) -> None:
    """Tokenize ``docs`` and write them as shards into a new ``folder``.

    The pieces are shuffled once, as raw ids, into shards of bounded size, and each shard is packed
    with best-fit decreasing. Only documents longer than ``capacity`` are split, and splitting is
    lossless. Null text becomes a single EOS token. Rows with null or duplicate ids are all
    written, other columns are ignored, and empty input produces a directory with no shards.
    """
    total_bytes = F.sum(octet_length(text_or_empty("text")) + BYTES_PER_ROW)
    n_shards = math.ceil((docs.agg(total_bytes).first()[0] or 1) / text_bytes_per_shard)
    pieces = tokenize_into_pieces(docs, vocabulary, capacity, with_ids=True)
    sharded_pieces = pieces.select(
        "doc_id", "piece", "length", "ids", random_group(n_shards).alias("shard")
    )
    serialise = partial(
        _serialise_shard, capacity, vocabulary.id_type(), vocabulary.end_id
    )
    write_blobs(
        map_groups(sharded_pieces, ["shard"], serialise, "blob binary"),
        folder,
        ".npz",
        blobs_per_file=1,
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards in ``folder`` as one row per sequence, with ``cu_seqlens`` starting at 0.

    ``input_ids`` and ``position_ids`` are full rows of the two matrices, still packed as unsigned
    little-endian integers: two bytes each if the values fit, otherwise four.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.npz").load(folder)
    )
    return map_slices(
        files.select("_metadata.file_name", "content"),
        _parse_shard_batch,
        SEQUENCE_SCHEMA,
    )


def _serialise_shard(
    capacity: int, id_type: str, padding: int, pieces: pa.Table
) -> list:
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("doc_id", "piece", "ids")]
    )
    lengths = pieces["length"].to_numpy()
    row_indices = best_fit_decreasing(lengths, capacity)
    pieces = pieces.take(
        np.lexsort((offsets_in_bins(lengths, row_indices), row_indices))
    )
    is_token = np.arange(capacity) < np.bincount(row_indices, lengths)[:, None]

    input_ids = np.full(is_token.shape, padding, id_type)
    input_ids[is_token] = np.frombuffer(b"".join(pieces["ids"].to_pylist()), id_type)
    segment_lengths = pieces["length"].to_numpy()
    positions = np.arange(capacity, dtype="<u2" if capacity <= 1 << 16 else "<u4")
    position_ids = np.zeros(is_token.shape, positions.dtype)
    position_ids[is_token] = np.concatenate(
        [positions[:length] for length in segment_lengths]
    )
    arrays = {
        "input_ids": input_ids,
        "position_ids": position_ids,
        "cu_seqlens": lengths_to_offsets(segment_lengths).astype(np.int32),
        "row_segments": lengths_to_offsets(np.bincount(row_indices)).astype(np.int32),
        "doc_id": pieces["doc_id"].fill_null(0).to_numpy(),
        "has_doc_id": pieces["doc_id"].is_valid().to_numpy(),
        "piece": pieces["piece"].to_numpy(),
    }

    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, values in arrays.items():
            npy_buffer = io.BytesIO()
            np.save(npy_buffer, values)
            # An explicit ZipInfo has a fixed timestamp, so equal shards are byte-identical.
            entry = zipfile.ZipInfo(f"{name}.npy")
            archive.writestr(
                entry, npy_buffer.getvalue(), zipfile.ZIP_DEFLATED, compresslevel=1
            )
    return [[content.getvalue()]]


def _parse_shard_batch(names: pa.Array, contents: pa.Array) -> list:
    shards = map(_parse_shard, names, contents.to_pylist())
    return [
        pa.concat_arrays(column_chunks) for column_chunks in zip(*shards, strict=True)
    ]


def _parse_shard(name: pa.Scalar, content: bytes) -> list[pa.Array]:
    shard = dict(np.load(io.BytesIO(content)))
    n_rows = len(shard["input_ids"])
    row_segments = shard["row_segments"]
    cu_seqlens = shard["cu_seqlens"]
    boundary_offsets = row_segments + np.arange(n_rows + 1)
    segment_boundaries = cu_seqlens[
        concat_ranges(row_segments[:-1], np.diff(boundary_offsets))
    ]
    return [
        pa.repeat(name, n_rows),
        pa.array(np.arange(n_rows)),
        pa.array(np.diff(cu_seqlens[row_segments])),
        to_list_array(
            row_segments, pa.array(shard["doc_id"], mask=~shard["has_doc_id"])
        ),
        to_list_array(row_segments, shard["piece"]),
        to_list_array(
            boundary_offsets,
            segment_boundaries
            - cu_seqlens[row_segments][parent_indices(boundary_offsets)],
        ),
        pa.array([row.tobytes() for row in shard["input_ids"]]),
        pa.array([row.tobytes() for row in shard["position_ids"]]),
    ]
