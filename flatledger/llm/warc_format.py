"""Serialise and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from uuid import NAMESPACE_URL, uuid5

BLANK_LINE = b"\r\n\r\n"
RECORD_START = b"WARC/1."
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
CHUNK_BYTES = 8192
GZIP_LEVEL, GZIP_FORMAT = 3, 31

CHUNKED_HEADER_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")


def build_response_records(
    fields: Mapping[str, object], payload: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield a response as gzip members, segmenting it if its block exceeds ``segment_bytes``."""
    block = HTTP_HEAD + _encode_chunked(payload)
    if len(block) <= segment_bytes:
        yield record(fields, block)
        return
    origin_id = fields["WARC-Record-ID"]
    yield record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{origin_id} {segment_number}"),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield record(continuation, block[start : start + segment_bytes])


def record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise one record as a standalone gzip member, omitting fields that are None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(BLANK_LINE.join([header, block, b""]), GZIP_LEVEL, GZIP_FORMAT)


def record_id(name: str) -> str:
    """Return a deterministic id for ``name``, so that task retries produce the same id."""
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def parse_records(
    parts: Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Yield ``(fields, block, fault)`` for each record of an archive split on blank lines.

    Field names are lowercased. Blocks are delimited by ``Content-Length`` alone, regardless of
    content. Bytes outside any record are reported, and parsing resumes at the next record.
    """
    parts = iter(parts)
    part = next(parts, None)
    while part is not None:
        header = part.lstrip(b"\r\n")
        part = next(parts, None)
        fields = _parse_header_fields(header) if header.startswith(RECORD_START) else {}
        if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
            if header:
                yield fields, header, "no record"
            continue
        length = int(fields["content-length"])
        content = bytearray()
        while len(content) < length and part is not None:
            content += part + BLANK_LINE
            part = next(parts, None)
        # If the block itself ends in CRLFs, the rest of the terminator has not been consumed yet.
        terminator = content[length:]
        is_terminated = terminator == BLANK_LINE or (
            terminator in (b"", b"\r\n") and part is not None
        )
        yield fields, bytes(content[:length]), (
            None if is_terminated else "wrong content length"
        )


def extract_http_payload(block: bytes) -> bytes | None:
    """Return the HTTP body with any chunked encoding removed, or None if the framing is invalid."""
    header, separator, body = block.partition(BLANK_LINE)
    if not separator:
        return None
    return _decode_chunked(body) if CHUNKED_HEADER_PATTERN.search(header) else body


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = FOLDED_LINE_PATTERN.sub(" ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}


def _encode_chunked(payload: bytes) -> bytes:
    chunks = [
        payload[start : start + CHUNK_BYTES]
        for start in range(0, len(payload), CHUNK_BYTES)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def _decode_chunked(body: bytes) -> bytes | None:
    chunks, offset = [], 0
    while size_match := CHUNK_SIZE_PATTERN.match(body, offset):
        size = int(size_match[1], 16)
        if size == 0:
            return b"".join(chunks)
        end = size_match.end() + size
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : end])
        offset = end + 2
    return None
