"""SentencePiece encoding, with byte offsets into the original text, and decoding.

Both are narrow transformations: there is no shuffle, and only the model is broadcast.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce
from sentencepiece import SentencePieceProcessor

from flatledger.llm.arrays import to_list_array, lengths_to_offsets
from flatledger.llm.normaliser import (
    SPACE,
    SPACE_MARK,
    Normaliser,
    without_normalisation,
)
from flatledger.llm.segments import SegmentEncoder, broadcast_model
from flatledger.llm.tasks import add_columns, quoted, text_or_empty


def encode_with_offsets(
    docs: DataFrame, model_path: str, text_col: str = "text", add_end: bool = True
) -> DataFrame:
    """Add ``ids``, identical to the sentencepiece library's output, and ``byte_offsets``.

    Piece ``i`` spans the bytes from ``byte_offsets[i]`` up to ``byte_offsets[i + 1]`` of the
    original UTF-8 text. The text is normalised by longest-prefix matching against the model's
    character map, recording each byte's source offset; piece boundaries are mapped back through
    that alignment. When one character becomes several pieces, the last spans its bytes and the
    others have empty spans. The EOS token also has an empty span.

    Each row, including duplicates, is encoded independently and in full. Null text is treated as
    empty and yields only the EOS token. Existing ``ids`` and ``byte_offsets`` columns are
    replaced; all others pass through.
    """
    model = broadcast_model(docs.sparkSession, model_path)
    return add_columns(
        docs,
        [text_or_empty(text_col).cast("binary")],
        lambda encoder, texts: encoder.encode(texts.to_pylist(), add_end),
        "ids array<int>, byte_offsets array<int>",
        tool=lambda: _OffsetEncoder(model.value),
    )


def decode_ids(df: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Add or replace ``decoded``, the decoded text. Null ids are skipped; null arrays are empty."""
    model = broadcast_model(df.sparkSession, model_path)

    def decode_batch(processor: SentencePieceProcessor, id_lists: pa.ListArray) -> list:
        return [
            [processor.decode(row.values.drop_null().to_numpy()) for row in id_lists]
        ]

    return add_columns(
        df,
        [coalesce(quoted(ids_col), array()).cast("array<int>")],
        decode_batch,
        "decoded string",
        tool=lambda: SentencePieceProcessor(model_proto=model.value),
    )


class _OffsetEncoder:
    def __init__(self, model: bytes) -> None:
        self._normaliser = Normaliser(model)
        self._processor = processor = SentencePieceProcessor(
            model_proto=without_normalisation(model)
        )
        pieces = [
            processor.id_to_piece(token_id)
            for token_id in range(processor.vocab_size())
        ]
        self._sizes = np.array(
            [
                1 if processor.is_byte(token_id) else _piece_byte_length(piece)
                for token_id, piece in enumerate(pieces)
            ]
        )
        can_span_words = SPACE_MARK not in pieces or any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
        )
        self._segments = SegmentEncoder(
            lambda texts: processor.encode(texts, num_threads=1),
            None if can_span_words else _word_starts,
        )

    def encode(
        self, raw_texts: list[bytes], add_end: bool
    ) -> tuple[pa.Array, pa.Array]:
        texts, alignments = zip(
            *map(self._normaliser.normalise, raw_texts), strict=True
        )
        ids, offsets = self._segments.encode(texts)
        boundaries = []
        for text, alignment, token_ids in zip(
            texts, alignments, np.split(ids, offsets[1:-1]), strict=True
        ):
            boundaries.append(
                alignment[lengths_to_offsets(self._piece_sizes(text, token_ids))]
            )
            if add_end:
                boundaries.append(boundaries[-1][-1:])
        if add_end:
            ids = np.insert(ids, offsets[1:], self._processor.eos_id())
            offsets = offsets + np.arange(len(offsets))
        boundary_offsets = offsets + np.arange(len(offsets))
        return to_list_array(offsets, ids), to_list_array(
            boundary_offsets, np.concatenate(boundaries)
        )

    def _piece_sizes(self, text: bytes, ids: np.ndarray) -> np.ndarray:
        """Return each piece's byte length. Unknown tokens vary in length and need re-encoding."""
        if self._processor.unk_id() not in ids:
            return self._sizes[ids]
        return np.array(
            list(
                map(_piece_byte_length, self._processor.encode_as_pieces(text.decode()))
            )
        )


def _piece_byte_length(piece: str) -> int:
    return len(piece.replace(SPACE_MARK, " ").encode())


def _word_starts(data: np.ndarray) -> np.ndarray:
    is_space = data == SPACE
    return np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
