"""Format and parse WARC 1.1 records: responses, and revisits that reference a response with the same payload."""

import gzip
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

from logwright.llm.zip_directory import CorruptArchiveError

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


class Record(NamedTuple):
    """A parsed WARC record. The payload is the content block without its HTTP headers, and is empty for a revisit."""

    record_id: str | None
    record_type: str | None
    page_id: int | None
    url: str | None
    date: str | None
    refers_to_record: str | None
    payload: bytes


def target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters for use in a header. A missing URL becomes `about:blank`."""
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url or "about:blank")


def record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic id, so a revisit can derive its response's id and task retries produce the same ids."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def format_record(
    page_id: int | None,
    url: str | None,
    date: str,
    payload: bytes,
    digest: str,
    refers_to: int | None = None,
) -> bytes:
    """Serialize a response, or a revisit of the page `refers_to`. `digest` is the hex SHA-256 of the full payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _BLANK_LINE
    if refers_to is None:
        block += payload
        headers = {"WARC-Type": "response"}
    else:
        original_id = record_id(refers_to, digest)
        headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
        }
    headers |= {
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Page-ID": page_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(data: bytes) -> Record:
    """Parse one uncompressed or gzipped record. The payload is returned as stored, with any HTTP encoding intact."""
    if data.startswith(_GZIP_MAGIC):
        data = gzip.decompress(data)
    raw_headers, _, body = data.partition(_BLANK_LINE)
    version, *lines = _FOLDED_LINE.sub(" ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise CorruptArchiveError("The index does not point at a whole WARC record")
    block = body[: int(length)]
    if headers.get("content-type", "").startswith("application/http"):
        block = block.partition(_BLANK_LINE)[2]
    page_id = headers.get("warc-page-id", "")
    return Record(
        headers.get("warc-record-id"),
        headers.get("warc-type"),
        int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        headers.get("warc-target-uri"),
        headers.get("warc-date"),
        headers.get("warc-refers-to"),
        block,
    )
