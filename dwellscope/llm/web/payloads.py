"""Extract the title, links and plain text from an HTTP response body."""

from __future__ import annotations

import html
import re
import zlib
from typing import NamedTuple

# Bodies that expand beyond this size are treated as decompression bombs and reported.
MAX_DECOMPRESSED_BYTES = 256 * 1024 * 1024

_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_TAG_BODY_PATTERN = r"""[^<>"']*(?:(?:"[^"<]*"|'[^'<]*')[^<>"']*)*>|[^<>]*>"""
_NON_CONTENT_PATTERN = re.compile(
    r"(?s)<(?:!--.*?(?:-->|\Z)|(?i:(script|style|template)\b.*?(?:</\1\s*>|\Z)))"
)
_TITLE_PATTERN = re.compile(r"<(?i:title\b[^<>]*>([^<]*))")
_LINK_PATTERN = re.compile(
    r"""<(?i:a\s(?:[^<>]*?\s)?href)\s*=\s*(?:"([^"<]*)"|'([^'<]*)'|([^\s<>]+))"""
)
_TAG_PATTERN = re.compile(
    rf"<[/!?]?([A-Za-z][A-Za-z0-9]*)(?![A-Za-z0-9])(?:{_TAG_BODY_PATTERN})"
)
# Elements that start a new line in the extracted text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd div dl dt figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr li main nav ol p pre section table td th title tr ul".split()
)


class ParsedPage(NamedTuple):
    """The title, links and plain text extracted from a payload."""

    title: str | None
    links: list[str]
    text: str


def parse_payload(body: bytes, headers: dict[str, str]) -> ParsedPage | None:
    """Parse an HTML or plain-text body, or return ``None`` for other content types.

    The HTTP ``headers`` must be keyed by lowercase name. Raises ``ValueError`` if the transfer or
    content encoding is malformed or unsupported.
    """
    content_type = headers.get("content-type", "text/html").lower()
    if "html" not in content_type and not content_type.startswith("text/plain"):
        return None
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    body = _decompress(body, headers.get("content-encoding", "").lower())
    text = _decode(body, content_type)
    return parse_html(text) if "html" in content_type else ParsedPage(None, [], text)


def parse_html(markup: str) -> ParsedPage:
    """Parse HTML into one line of text per block element, dropping comments, scripts and styles."""
    content = _NON_CONTENT_PATTERN.sub("", markup)
    title_match = _TITLE_PATTERN.search(content)
    parts = _TAG_PATTERN.split(content.replace("\n", " "))
    parts[1::2] = ["\n" if tag.lower() in _BLOCK_TAGS else "" for tag in parts[1::2]]
    lines = map(_normalize_whitespace, filter(None, "".join(parts).split("\n")))
    links = [
        html.unescape("".join(groups)) for groups in _LINK_PATTERN.findall(content)
    ]
    return ParsedPage(
        title_match and _normalize_whitespace(title_match[1]),
        links,
        "\n".join(filter(None, lines)),
    )


def _normalize_whitespace(text: str) -> str:
    text = html.unescape(text).strip()
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


def _decode_chunked(body: bytes) -> bytes:
    chunks, start = [], 0
    while size := int(
        body[start : (end := body.index(b"\r\n", start))].partition(b";")[0], 16
    ):
        if size < 0:
            raise ValueError("negative chunk size")
        chunks.append(body[end + 2 : end + 2 + size])
        start = end + size + 4
    return b"".join(chunks)


def _decompress(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return body
    decompressor = zlib.decompressobj(wbits=32 + zlib.MAX_WBITS)
    try:
        decompressed = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
    except zlib.error as error:
        raise ValueError(f"cannot unpack {encoding}") from error
    if not decompressor.eof:
        raise ValueError("the packed body is cut off or too large")
    return decompressed


def _decode(body: bytes, content_type: str) -> str:
    charset_match = _CHARSET_PATTERN.search(
        content_type.encode()
    ) or _CHARSET_PATTERN.search(body, 0, 1024)
    try:
        text = body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        text = body.decode(errors="replace")
    return text.removeprefix("﻿")
