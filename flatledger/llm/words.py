"""Tokenize batches of texts on ASCII whitespace and hash their word shingles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flatledger.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts, whose ``codes`` index into the lowercased ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    """Tokenize and dictionary-encode non-null texts, so each distinct token is processed once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten().dictionary_encode()
    codes = tokens.indices.to_numpy()
    offsets = token_lists.offsets.to_numpy()
    empty_indices = np.flatnonzero(codes == tokens.dictionary.index("").as_py())
    return TokenizedTexts(
        pc.utf8_lower(tokens.dictionary),
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def compute_shingle_hashes(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of each word shingle, in text order, and the per-text offsets.

    A text shorter than ``shingle_size`` words yields one shingle; a text with no words yields none.
    """
    vocabulary, codes, offsets = tokenize_texts(texts)
    vocabulary_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    token_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary_bytes), np.uint64
    )[codes]

    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(shingle_size - lengths, 0), 0)
    token_hashes = np.insert(token_hashes, np.repeat(offsets[1:], padding), 0)
    lengths = lengths + padding

    rolling_hashes = np.zeros(max(len(token_hashes) - shingle_size + 1, 0), np.uint64)
    for i in range(shingle_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += token_hashes[i : i + len(rolling_hashes)]
    counts = np.maximum(lengths - shingle_size + 1, 0)
    return mix64(
        rolling_hashes[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)]
    ), lengths_to_offsets(counts)
