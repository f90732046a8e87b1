"""Byte-level encoding and parsing of WARC records and the HTTP responses they contain."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

CRLF = b"\r\n"
BLANK_LINE = CRLF + CRLF
# The last byte of one record plus the first bytes of the next. Including the whole blank line would make the
# delimiter self-overlapping, and Hadoop's line reader can miss such delimiters.
RECORD_BOUNDARY = b"\nWARC/1."
CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting header fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + BLANK_LINE
    )


def encode_http_response(payload: bytes, chunk_bytes: int) -> tuple[bytes, bytes]:
    """Return an HTTP response's header and body. Payloads larger than `chunk_bytes` are sent in chunks of that size."""
    header_template = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n%b\r\n\r\n"
    )
    if len(payload) <= chunk_bytes:
        return header_template % (b"Content-Length: %d" % len(payload)), payload
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])
    return header_template % b"Transfer-Encoding: chunked", body


def parse_records(
    fragments: Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Yield each record's header fields, block and error code from archive bytes split on `RECORD_BOUNDARY`.

    A block can itself contain the delimiter, so fragments are rejoined until its Content-Length is reached.
    """
    fragment_iter = iter(fragments)
    for fragment in fragment_iter:
        if fragment.endswith(BLANK_LINE[:-1]) and BLANK_LINE not in fragment:
            fragment += RECORD_BOUNDARY + next(fragment_iter, b"")
        header, _, first_part = fragment.partition(BLANK_LINE)
        fields = parse_fields(header)
        if not fields.get("content-length", "").isdecimal():
            yield fields, b"", "bad_header"
            continue
        length = int(fields["content-length"])
        parts = [first_part]
        bytes_read = len(first_part)
        while bytes_read < length and (part := next(fragment_iter, None)) is not None:
            parts.append(part)
            bytes_read += len(RECORD_BOUNDARY) + len(part)
        block = RECORD_BOUNDARY.join(parts)
        error_code = (
            "truncated"
            if bytes_read < length
            else "bad_length" if block[length:].strip(CRLF) else None
        )
        yield fields, block[:length], error_code


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the `Name: value` lines after the first line into a dict keyed by lowercase name."""
    lines = FOLDED_LINE_PATTERN.sub(" ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP message body with any chunked transfer encoding decoded, or None if the chunks are malformed."""
    header, _, body = message.partition(BLANK_LINE)
    if (
        "chunked" not in parse_fields(header).get("transfer-encoding", "").lower()
        or not body
    ):
        return body
    chunks, position = [], 0
    while size_match := CHUNK_SIZE_PATTERN.match(body, position):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + len(CRLF)] != CRLF:
            break
        chunks.append(body[size_match.end() : end])
        position = end + len(CRLF)
    return None
