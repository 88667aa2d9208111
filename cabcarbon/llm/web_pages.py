"""Decode and parse HTTP payloads, the only WARC conversion step with no Spark built-in."""

import codecs
import html
import io
import re
import zlib
from contextlib import suppress

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML elements that start a new line of text.
BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header"
    "|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"
)

# Each pattern can also terminate at end of input, to avoid repeatedly rescanning unclosed markup.
TAG_TAIL_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*+>?"""
HIDDEN_CONTENT_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1\s*>|\Z))", re.I | re.S
)
TITLE_RE = re.compile(rf"<title\b{TAG_TAIL_PATTERN}([^<]*)", re.I)
ANCHOR_RE = re.compile(rf"<a\s{TAG_TAIL_PATTERN}", re.I)
HREF_RE = re.compile(r"""\shref\s*=\s*(?:"([^"]*)|'([^']*)|([^\s>]+))""", re.I)
BLOCK_TAG_RE = re.compile(rf"</?(?:{BLOCK_ELEMENTS})\b{TAG_TAIL_PATTERN}", re.I)
OTHER_TAG_RE = re.compile(rf"<[/!?a-zA-Z]{TAG_TAIL_PATTERN}")
CHARSET_RE = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.I)

GZIP_OR_ZLIB = zlib.MAX_WBITS | 32

# A byte order mark takes precedence over the declared charset.
BOM_CHARSETS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# Declared charsets that browsers decode using a superset.
CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "euc_kr": "cp949",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "shift_jis": "cp932",
}


def _decode_chunked(payload: bytes) -> bytes:
    stream, chunks = io.BytesIO(payload), []
    while size := int(stream.readline().partition(b";")[0] or b"0", 16):
        chunks.append(stream.read(size))
        stream.readline()
    return b"".join(chunks)


def _decompress(payload: bytes) -> bytes:
    """Decompress concatenated gzip or zlib streams, or a single complete raw deflate stream."""
    parts = []
    source = io.BytesIO(payload)
    decompressor = zlib.decompressobj(GZIP_OR_ZLIB)
    with suppress(zlib.error):
        while data := decompressor.unused_data or source.read(io.DEFAULT_BUFFER_SIZE):
            if decompressor.eof:
                decompressor = zlib.decompressobj(GZIP_OR_ZLIB)
            parts.append(decompressor.decompress(data))
    if parts:
        return b"".join(parts)
    with suppress(zlib.error):
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
        content = decompressor.decompress(payload)
        if decompressor.eof and not decompressor.unused_data:
            return content
    return payload


def _detect_charset(payload: bytes, content_type: str) -> str:
    for bom, charset in BOM_CHARSETS.items():
        if payload.startswith(bom):
            return charset
    charset_match = CHARSET_RE.search(content_type.encode() + b" " + payload[:1024])
    charset = (
        codecs.lookup(charset_match[1].decode()).name if charset_match else "utf-8"
    )
    return CHARSET_SUPERSETS.get(charset, charset)


def decode_payload(payload: bytes, content_type: str, codings: str) -> str:
    """Dechunk and decompress the payload if still needed, then decode it to text."""
    if "chunked" in codings:
        with suppress(ValueError, OverflowError):
            payload = _decode_chunked(payload)
    if "gzip" in codings or "deflate" in codings:
        payload = _decompress(payload)
    with suppress(LookupError, UnicodeError):
        text = payload.decode(_detect_charset(payload, content_type), "replace")
        return text.encode(errors="replace").decode()
    return payload.decode(errors="replace")


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        return text


def parse_html(markup: str) -> tuple[str | None, str, list[str]]:
    """Extract a page's title, visible text (one line per block element) and link URLs."""
    markup = HIDDEN_CONTENT_RE.sub("", markup).replace("\n", " ")
    title_match = TITLE_RE.search(markup)
    href_matches = filter(None, map(HREF_RE.search, ANCHOR_RE.findall(markup)))
    lines = _unescape_html(OTHER_TAG_RE.sub("", BLOCK_TAG_RE.sub("\n", markup))).split(
        "\n"
    )
    return (
        title_match and " ".join(_unescape_html(title_match[1]).split()),
        "\n".join(filter(None, (" ".join(line.split()) for line in lines if line))),
        [_unescape_html(match[match.lastindex]) for match in href_matches],
    )


def parse_page(payload: Column, content_type: Column, codings: Column) -> Column:
    """Parse HTML or plain text into ``title``, ``text`` and ``links``; null for a null payload."""

    @F.udf("title string, text string, links array<string>", useArrow=True)
    def parse_payload(payload, content_type, codings):
        if payload is None:
            return None
        text = decode_payload(bytes(payload), content_type, codings.lower())
        is_plain_text = content_type.lower().startswith("text/plain")
        return (None, text, []) if is_plain_text else parse_html(text)

    return parse_payload(payload, content_type, codings)
