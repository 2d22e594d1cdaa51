"""Parses an archived HTTP response: decodes its payload and extracts HTML text and links."""

import html
import re
import zlib
from dataclasses import dataclass, field

from mastwatch.llm.warc import HeaderFields

_MAX_INFLATED_BYTES = 256 * 2**20
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"\s*+([0-9A-Fa-f]{1,15})[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
# The HTML standard requires a page to declare its charset within this many bytes.
_PRESCAN_BYTES = 1024

# No branch scans past the next "<" without consuming it, so malformed pages parse in linear time.
_MARKUP = re.compile(
    r"""<(?: !-- .*? (?:-->|\Z)
        | (script|style|template|noscript)\b .*? (?:</\1\s*>|\Z)
        | ([/!?]?[a-z][^\s<>/]*+) ((?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+) > )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)\s*+(?:=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# The HTML elements that begin and end a line of text.
_BLOCK_TAGS = """address article aside blockquote body br dd details div dl dt figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th title tr ul"""
_LINE_BREAK_TAGS = frozenset(
    f"{slash}{name}" for name in _BLOCK_TAGS.split() for slash in ("", "/")
)
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}


@dataclass
class Page:
    """The text, title, meta elements and links extracted from an HTML page."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def split_response(block: bytes) -> tuple[HeaderFields, bytes]:
    """Split a block into HTTP headers and raw body. Raises ``ValueError`` if it is not HTTP."""
    if not block.startswith(b"HTTP/"):
        raise ValueError("not an HTTP response")
    raw_header, *body = _HEADER_END.split(block, maxsplit=1)
    return HeaderFields(raw_header.decode("latin-1")), b"".join(body)


def dechunk_body(headers: HeaderFields, body: bytes) -> bytes:
    """Decode chunked transfer encoding, if any. Crawlers often dechunk but keep the header."""
    if "chunked" not in headers.get(
        "Transfer-Encoding"
    ).lower() or not _CHUNK_SIZE.match(body):
        return body
    chunks, position = [], 0
    while (line := _CHUNK_SIZE.match(body, position)) and (size := int(line[1], 16)):
        position = line.end() + size
        chunks.append(body[line.end() : position])
    return b"".join(chunks)


def decode(headers: HeaderFields, payload: bytes) -> str:
    """Decode the payload to text. Raises ``ValueError`` if it can't be decompressed."""
    encoding = headers.get("Content-Encoding").lower()
    if encoding in ("gzip", "x-gzip", "deflate"):
        payload = _inflate(payload)
    elif encoding not in ("", "identity"):
        raise ValueError(f"unknown content encoding {encoding}")
    prescan_text = (
        f"{headers.get('Content-Type')} {payload[:_PRESCAN_BYTES].decode('latin-1')}"
    )
    charset_match = _CHARSET.search(prescan_text)
    try:
        text = payload.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = payload.decode("utf-8", "replace")
    return text.removeprefix("\ufeff")


def parse_html(source: str) -> Page:
    """Extract the visible text (one line per block), title, meta elements and links."""
    page = Page()
    lines = []
    link = None
    link_start = 0
    parts = _MARKUP.split(source)
    texts, line_start = parts[::4], 0
    for index, (tag, attributes) in enumerate(
        zip(parts[2::4], parts[3::4], strict=True), 1
    ):
        tag = tag and tag.lower()
        if tag in _LINE_BREAK_TAGS:
            lines.append(_normalise_text(texts[line_start:index]))
            line_start = index
            if tag == "/title" and page.title is None:
                page.title = lines[-1]
        elif tag in _LINK_ATTRIBUTES:
            name = _LINK_ATTRIBUTES[tag]
            if url := _parse_attributes(attributes).get(name):
                page.links.append({"path": f"{tag.upper()}@/{name}", "url": url})
                if tag == "a":
                    link, link_start = page.links[-1], index
        elif tag == "/a" and link:
            link["text"], link = _normalise_text(texts[link_start:index]), None
        elif tag == "meta":
            page.metas.append(_parse_attributes(attributes.rstrip("/")))
    page.text = "\n".join(filter(None, [*lines, _normalise_text(texts[line_start:])]))
    return page


def _inflate(payload: bytes) -> bytes:
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        inflater = zlib.decompressobj(wbits)
        try:
            inflated = inflater.decompress(payload, _MAX_INFLATED_BYTES)
        except zlib.error:
            continue
        if inflater.unconsumed_tail:
            raise ValueError("a decompression bomb")
        return inflated
    raise ValueError("broken compression")


def _parse_attributes(source: str) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(source)
    return {
        name.lower(): html.unescape(dquoted or squoted or unquoted)
        for name, dquoted, squoted, unquoted in matches
    }


def _normalise_text(texts: list[str]) -> str:
    text = "".join(texts)
    return text and " ".join(html.unescape(text).split())
