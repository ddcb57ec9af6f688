"""SentencePiece text normalisation that tracks the source offset of each output byte."""

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

SPACE = ord(" ")
SPACE_MARK = "▁"

# SentencePiece protobuf field numbers, one line per message: model, piece, trainer, normaliser.
PIECE, TRAINER_SPEC, NORMALIZER_SPEC = 1, 2, 3
PIECE_TEXT, PIECE_TYPE = 1, 3
WHITESPACE_AS_SUFFIX = 24
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACES = 4
ESCAPE_WHITESPACES = 5
# Piece type for user-defined symbols, which must reach the tokenizer unchanged.
USER_DEFINED = 4

Replacement = tuple[int, int, bytes]


class CharacterMap:
    """A compiled character map: a double-array trie over UTF-8, followed by replacement strings.

    At any position, a match in ``symbols`` takes precedence over map keys and is left unchanged.
    """

    def __init__(self, compiled_map: bytes, symbols: Sequence[bytes] = ()) -> None:
        symbol_pattern = b"|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        self._symbols = re.compile(b"(?=(%b))" % symbol_pattern) if symbols else None
        trie_size = int.from_bytes(compiled_map[:4], "little")
        units = np.frombuffer(compiled_map, "<u4", trie_size // 4, 4).astype(np.int64)
        self._labels = units & 0x800000FF
        self._children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )
        self._ends_key = (units & 0x100) != 0
        self._values = units & 0x7FFFFFFF
        self._strings = compiled_map[4 + trie_size :]

    def replacements(self, text: np.ndarray) -> Iterator[Replacement]:
        """Yield ``(start, end, replacement)`` for each longest match, from left to right.

        Trie traversal is vectorised over all start positions and advances one byte per iteration.
        """
        match_lengths, string_offsets = np.zeros((2, len(text)), np.int64)
        starts = np.arange(len(text))
        nodes = np.full(len(text), self._children[0])
        depth = 0
        while len(starts):
            next_bytes = text[starts + depth]
            nodes = nodes ^ next_bytes
            is_match = (self._labels[nodes] == next_bytes) & (next_bytes != 0)
            starts = starts[is_match]
            is_terminal = self._ends_key[nodes[is_match]]
            nodes = self._children[nodes[is_match]]
            depth += 1
            match_lengths[starts[is_terminal]] = depth
            string_offsets[starts[is_terminal]] = self._values[nodes[is_terminal]]
            in_bounds = starts + depth < len(text)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]

        is_symbol = np.zeros(len(text), bool)
        for symbol in self._symbols.finditer(text.tobytes()) if self._symbols else ():
            match_lengths[symbol.start()], is_symbol[symbol.start()] = (
                len(symbol[1]),
                True,
            )

        end = 0
        for start in np.flatnonzero(match_lengths):
            if start >= end:
                end = start + match_lengths[start]
                offset = string_offsets[start]
                if not is_symbol[start]:
                    yield start, end, self._strings[
                        offset : self._strings.index(0, offset)
                    ]


class Normaliser:
    """Applies the normalisation rules of a serialised SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        spec = _parse_message(model, NORMALIZER_SPEC)
        whitespace_as_suffix = _parse_message(model, TRAINER_SPEC).get(
            WHITESPACE_AS_SUFFIX
        )
        if whitespace_as_suffix or not spec.get(ESCAPE_WHITESPACES, True):
            raise ValueError(
                f"only models that start words with {SPACE_MARK} are supported"
            )
        compiled_map = spec.get(CHARACTER_MAP)
        self._map = (
            CharacterMap(compiled_map, _parse_user_symbols(model))
            if compiled_map
            else None
        )
        self._adds_prefix = spec.get(ADD_DUMMY_PREFIX, True)
        self._squeezes = spec.get(REMOVE_EXTRA_WHITESPACES, True)

    def normalise(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return normalised text with plain spaces, and source offsets for each byte and the end."""
        text, offsets = source, np.arange(len(source) + 1, dtype=np.int32)
        if not source.isascii():
            offsets[:-1][np.frombuffer(source, np.uint8) & 0xC0 == 0x80] = 0
            offsets = np.maximum.accumulate(offsets)
        if self._map:
            replacements = self._map.replacements(np.frombuffer(text, np.uint8))
            text, offsets = _apply_replacements(text, offsets, replacements)
        if self._squeezes:
            text, offsets = _remove_extra_spaces(text, offsets)
        if (marker := SPACE_MARK.encode()) in text:
            marker_replacements = [
                (*match.span(), b" ") for match in re.finditer(marker, text)
            ]
            text, offsets = _apply_replacements(text, offsets, marker_replacements)
        if self._adds_prefix and source:
            text, offsets = b" " + text, np.concatenate([offsets[:1], offsets])
        if self._squeezes:
            text = text.rstrip(b" ")
        return text, offsets[: len(text) + 1]


def without_normalisation(model: bytes) -> bytes:
    """Return the model with normalisation disabled. Later protobuf fields override earlier ones."""
    empty_map = [CHARACTER_MAP << 3 | 2, 0]
    spec = [
        *empty_map,
        ADD_DUMMY_PREFIX << 3,
        False,
        REMOVE_EXTRA_WHITESPACES << 3,
        False,
    ]
    return model + bytes([NORMALIZER_SPEC << 3 | 2, len(spec), *spec])


def _apply_replacements(
    text: bytes, offsets: np.ndarray, replacements: Iterable[Replacement]
) -> tuple[bytes, np.ndarray]:
    text_parts, offset_parts, cursor = [], [], 0
    for start, end, replacement in replacements:
        text_parts += [text[cursor:start], replacement]
        offset_parts += [offsets[cursor:start], offsets[start].repeat(len(replacement))]
        cursor = end
    return b"".join([*text_parts, text[cursor:]]), np.concatenate(
        [*offset_parts, offsets[cursor:]]
    )


def _remove_extra_spaces(text: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    padded = np.frombuffer(b" " + text, np.uint8)
    keep_mask = (padded[1:] != SPACE) | (padded[:-1] != SPACE)
    return padded[1:][keep_mask].tobytes(), offsets[np.append(keep_mask, True)]


def _parse_user_symbols(model: bytes) -> list[bytes]:
    pieces = (
        dict(_iter_protobuf_fields(value))
        for field, value in _iter_protobuf_fields(model)
        if field == PIECE
    )
    return [
        piece[PIECE_TEXT] for piece in pieces if piece.get(PIECE_TYPE) == USER_DEFINED
    ]


def _parse_message(model: bytes, field_number: int) -> dict[int, int | bytes]:
    return dict(
        _iter_protobuf_fields(
            b"".join(
                value
                for field, value in _iter_protobuf_fields(model)
                if field == field_number
            )
        )
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialised protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            fixed_size = {1: 8, 5: 4}.get(tag & 7)
            size, pos = (fixed_size, pos) if fixed_size else _read_varint(message, pos)
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
