"""Serialization and parsing of individual WARC 1.1 records."""

import string
import uuid
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
_TERMINATOR = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A record's header fields and the payload of the HTTP response in its content block."""

    fields: dict[str, str]
    payload: bytes

    @property
    def page_id(self) -> int | None:
        return int(self.fields["Page-ID"]) if "Page-ID" in self.fields else None


def build_warcinfo_record(filename: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts a WARC file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _build_record_id(filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _record(fields, b"software: enrichflow\r\nformat: WARC File Format 1.1\r\n")


def page_record(page: Mapping, record_no: str, date: str) -> bytes:
    """Build a response record, or a revisit without the ``payload`` if the page has an ``original``.

    ``record_no`` can be any string that is unique within the archive.
    """
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(record_no),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    http_header = f"{_HTTP_HEADER}\r\nContent-Length: {len(payload)}"
    return _record(
        fields, http_header.encode() + _TERMINATOR + (b"" if original else payload)
    )


def parse_record(data: bytes) -> WarcRecord:
    """Parse one response or revisit record, raising ``ValueError`` if it is malformed."""
    header, _, body = data.partition(_TERMINATOR)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    content_length = int(fields.get("Content-Length", -1))
    if not version.startswith("WARC/1.") or body[content_length:] != _TERMINATOR:
        raise ValueError("Not a whole WARC record")
    return WarcRecord(fields, body[:content_length].partition(_TERMINATOR)[2])


def _record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _TERMINATOR, block, _TERMINATOR])


def _build_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode the URL as printable ASCII, using ``about:blank`` if it is null or empty."""
    return quote(url or "about:blank", safe=string.punctuation)
