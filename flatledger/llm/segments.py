"""Shared tokenizer utilities: model file loading and a cache of encoded segments."""

import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from flatledger.llm.arrays import lengths_to_offsets, concat_ranges

MAX_MODEL_BYTES = 64 << 20
MAX_CACHED_SEGMENTS = 300_000
MAX_CACHED_SEGMENT_LENGTH = 48
SEGMENTS_PER_CALL = 2_000


def resolve_model_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of a tokenizer file, which only needs to exist on the driver."""
    if Path(path).stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is larger than {MAX_MODEL_BYTES} bytes")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class SegmentEncoder:
    """Encode texts segment by segment, calling the tokenizer only on cache misses.

    Most words in a corpus are repeats, so caching saves most of the tokenization time. The cache
    is bounded and never affects the results.
    """

    def __init__(
        self,
        tokenize: Callable[[list[str]], Iterable[list[int]]],
        find_boundaries: Callable[[np.ndarray], np.ndarray] | None,
    ) -> None:
        """``find_boundaries`` returns UTF-8 offsets no token crosses; None disables splitting."""
        self._tokenize = tokenize
        self._cuts = find_boundaries
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them."""
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cuts:
            is_boundary[self._cuts(np.frombuffer(data, np.uint8))] = True
        boundaries = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        segments = segments.dictionary_encode()
        encoded = self._look_up(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )

        ids = np.frombuffer(b"".join(encoded), np.int32)
        dict_lengths = (
            np.fromiter(map(len, encoded), np.int64, len(encoded)) // ids.itemsize
        )
        dict_indices = segments.indices.to_numpy()
        lengths = dict_lengths[dict_indices]
        offsets = lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)]
        return (
            ids[concat_ranges(lengths_to_offsets(dict_lengths)[dict_indices], lengths)],
            offsets,
        )

    def _look_up(self, segments: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, segments))
        cache_misses = iter([index for index, ids in enumerate(encoded) if ids is None])
        while batch_indices := list(islice(cache_misses, SEGMENTS_PER_CALL)):
            results = self._tokenize(
                [segments[index].decode() for index in batch_indices]
            )
            cache_has_capacity = len(self._known) < MAX_CACHED_SEGMENTS
            for index, ids in zip(batch_indices, results, strict=True):
                encoded[index] = array("i", ids).tobytes()
                if (
                    cache_has_capacity
                    and len(segments[index]) <= MAX_CACHED_SEGMENT_LENGTH
                ):
                    self._known[segments[index]] = encoded[index]
        return encoded
