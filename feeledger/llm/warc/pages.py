"""Extract a page's text, title and links from an HTTP response body."""

import html
import re
import zlib
from typing import NamedTuple

from feeledger.llm.warc.records import Message

# Guard against decompression bombs: a response that expands beyond this size is reported instead of converted.
MAX_DECOMPRESSED_BYTES = 256 << 20
# The HTML elements that start a new line.
_BLOCK_TAG_NAMES = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|header|hr|li|main"
    "|nav|ol|option|p|pre|section|table|td|th|title|tr|ul"
)
_ATTRIBUTES = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+"""
_HIDDEN_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)(?=[\s/>]).*?(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_BLOCK_TAG = re.compile(rf"</?(?:{_BLOCK_TAG_NAMES})(?=[\s/>]){_ATTRIBUTES}>", re.I)
_TAG = re.compile(rf"<[/!?]?[A-Za-z]{_ATTRIBUTES}>")
_TITLE = re.compile(rf"<title(?=[\s>]){_ATTRIBUTES}>([^<]*)", re.I)
_LINK = re.compile(
    r"""<a(?=\s)[^<>]*?\shref\s*=\s*(?:"([^"<]*)"|'([^'<]*)'|([^\s<>]+))""", re.I
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.I | re.A)
_CHUNK_SIZE = re.compile(rb"\s*([0-9A-Fa-f]+)(?:;[^\n]*)?\r?\n")


class Page(NamedTuple):
    text: str
    title: str | None
    links: list[str]


def read_page(response: Message) -> Page:
    """Parse an HTTP response into a `Page`. Raise ValueError if the body is not text or cannot be decoded."""
    content_type = response.get("content-type", "text/html").lower()
    if not content_type.startswith(("text/", "application/xhtml")):
        raise ValueError("not text")
    body = _decode_body(response)
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        body[:1024].decode("latin-1")
    )
    try:
        markup = body.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except (LookupError, UnicodeError):
        markup = body.decode("utf-8", "replace")
    markup = markup.removeprefix("\N{BYTE ORDER MARK}")
    return parse_html(markup) if "html" in content_type else Page(markup, None, [])


def parse_html(markup: str) -> Page:
    """Extract the visible text (one line per block element), title and links. Tags need not be closed or balanced."""
    markup = _HIDDEN_CONTENT.sub("", markup)
    title_match = _TITLE.search(markup)
    links = [html.unescape("".join(groups)) for groups in _LINK.findall(markup)]
    visible_text = html.unescape(
        _TAG.sub("", _BLOCK_TAG.sub("\n", markup.replace("\n", " ")))
    )
    lines = (" ".join(line.split()) for line in visible_text.split("\n") if line)
    return Page(
        "\n".join(filter(None, lines)),
        title_match and " ".join(html.unescape(title_match[1]).split()),
        links,
    )


def _decode_body(response: Message) -> bytes:
    body = response.body
    if "chunked" in response.get("transfer-encoding", "").lower() and _CHUNK_SIZE.match(
        body
    ):
        chunks, offset = [], 0
        while (size_match := _CHUNK_SIZE.match(body, offset)) and (
            length := int(size_match[1], 16)
        ):
            offset = min(size_match.end() + length, len(body))
            chunks.append(body[size_match.end() : offset])
        body = b"".join(chunks)
    encoding = response.get("content-encoding", "").lower()
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError("unknown content encoding")
    # Try a gzip or zlib header first, then raw deflate, because some servers send "deflate" without a header.
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        try:
            decompressed = zlib.decompressobj(wbits).decompress(
                body, MAX_DECOMPRESSED_BYTES + 1
            )
        except zlib.error:
            continue
        if len(decompressed) > MAX_DECOMPRESSED_BYTES:
            raise ValueError("content inflates beyond the limit")
        return decompressed
    raise ValueError("damaged content encoding")
