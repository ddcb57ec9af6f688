"""Tokenize documents, and split those longer than a training sequence into pieces."""

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, when, xxhash64
from tokenizers import Tokenizer

from flatledger.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from flatledger.llm.segments import SegmentEncoder, broadcast_model, resolve_model_path
from flatledger.llm.tasks import map_slices, text_or_empty

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"

PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
PLAIN_WORD_PATTERN = re.compile(f" ?[{PLAIN_LETTERS}]+")


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` model file and the EOS token id appended to each document.

    ``splits_words`` declares that the tokenizer pre-tokenizes like GPT-2 and CLIP: on whitespace
    and between letters and punctuation. Each distinct word is then encoded only once, which
    produces the same ids several times faster.
    """

    path: str
    end_id: int
    splits_words: bool = False

    def id_type(self) -> str:
        """Return the narrowest little-endian NumPy dtype that fits every token id."""
        max_id = max(self.end_id, *Tokenizer.from_file(self.path).get_vocab().values())
        return "<u2" if max_id < 1 << 16 else "<u4"


def word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Return the standard lowercase vocabulary with end-of-word markers. The EOS id is 1."""
    return Vocabulary(
        resolve_model_path("word_bpe_49k.json", folder), end_id=1, splits_words=True
    )


def byte_vocabulary(folder: str | None = None) -> Vocabulary:
    """Return the standard byte-level vocabulary, which encodes text losslessly."""
    return Vocabulary(
        resolve_model_path("byte_bpe_50k.json", folder), end_id=50256, splits_words=True
    )


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, with_ids: bool = False
) -> DataFrame:
    """Tokenize documents and return one row per piece of at most ``capacity`` tokens.

    Each document ends with the EOS token; null text yields only that token. Documents longer than
    ``capacity`` are split into full pieces and a remainder, without truncation. ``start`` is the
    piece's token offset in the document, and ``ids_crc32`` is the checksum of its ids as
    little-endian 32-bit integers. ``with_ids`` adds ``ids``, as bytes in the vocabulary's dtype.
    Each row is a separate document, even if its id is null or duplicated; ``copy`` is only a salt
    that lets ``random_group`` distinguish duplicate rows. Only ``doc_id`` and ``text`` are read.
    """
    model = broadcast_model(docs.sparkSession, vocabulary.path)
    id_type = vocabulary.id_type() if with_ids else None

    def tokenize_batch(
        encoder: SegmentEncoder, doc_ids: pa.Array, texts: pa.Array
    ) -> list:
        ids, offsets = encoder.encode(texts.to_pylist())
        ids = np.insert(ids, offsets[1:], vocabulary.end_id).astype("<u4")
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        doc_indices = parent_indices(lengths_to_offsets(piece_counts))
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            token_counts[doc_indices] - piece_indices * capacity, capacity
        )
        piece_tokens = [
            ids[start:end] for start, end in pairwise(lengths_to_offsets(lengths))
        ]
        checksums = [zlib.crc32(tokens) for tokens in piece_tokens]
        doc_ids = doc_ids.take(doc_indices)
        copy_numbers = _number_duplicate_keys(
            zip(doc_ids.to_pylist(), checksums, strict=True)
        )
        columns = [
            doc_ids,
            piece_indices,
            piece_indices * capacity,
            lengths,
            checksums,
            copy_numbers,
        ]
        if with_ids:
            columns.append(
                [tokens.astype(id_type).tobytes() for tokens in piece_tokens]
            )
        return columns

    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty("text").cast("binary")
    )
    schema = f"{PIECE_SCHEMA}, copy long{', ids binary' if with_ids else ''}"
    pieces = map_slices(
        texts,
        tokenize_batch,
        schema,
        lambda: _build_encoder(model.value, vocabulary.splits_words),
    )
    is_duplicate = col("copy") > 0
    return pieces.withColumn(
        "copy", when(is_duplicate, xxhash64("copy", spark_partition_id()))
    )


def random_group(n_groups: int) -> Column:
    """Hash pieces evenly into ``n_groups`` buckets, even if they are all duplicates of one row."""
    return pmod(xxhash64("doc_id", "piece", "ids_crc32", "copy"), lit(n_groups))


def _number_duplicate_keys(keys: Iterable) -> list[int]:
    """Number each key's occurrences. Unlike a random salt, this is stable across task retries."""
    counters = defaultdict(count)
    return [next(counters[key]) for key in keys]


def _build_encoder(model: bytes, splits_words: bool) -> SegmentEncoder:
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    translation_table = _build_translation_table(tokenizer) if splits_words else {}

    def tokenize(text: str) -> list[int]:
        # Plain words can skip pre-tokenization, which costs three times as much as the BPE merges.
        if splits_words and PLAIN_WORD_PATTERN.fullmatch(text):
            return [
                token.id
                for token in tokenizer.model.tokenize(text.translate(translation_table))
            ]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return SegmentEncoder(
        partial(map, tokenize), _find_word_boundaries if splits_words else None
    )


def _build_translation_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the space character and each plain letter to its normalised, pre-tokenized form."""
    normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return {
        ord(character): "".join(part for part, _ in pre_tokenize(normalise(character)))
        for character in f" {PLAIN_LETTERS}"
    }


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Find boundaries between ASCII characters only; others could be whitespace or marks."""
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_space = data == ord(" ")
    is_newline = data == ord("\n")

    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = (
        is_visible[:-1] & (is_space | is_newline)[1:]
        | is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[:-1] |= is_space[:-1] & is_visible[1:]
    is_boundary[2:] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    return np.flatnonzero(is_boundary)
