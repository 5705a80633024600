"""Build, serialize and parse WARC 1.1 records."""

import base64
import hashlib
import uuid
from collections.abc import Mapping
from typing import NamedTuple

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PAGE_ID_FIELD = "Lotbook-Page-ID"

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"


class Page(NamedTuple):
    """The id and URL that identify a captured page."""

    page_id: int | None
    url: str


class Record(NamedTuple):
    """A WARC record's header fields and content block."""

    fields: Mapping[str, object]
    block: bytes

    def to_bytes(self) -> bytes:
        """Serialize the record, omitting fields whose value is ``None``."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        lines = (
            f"{name}: {value}" for name, value in fields.items() if value is not None
        )
        return b"".join(
            [
                "\r\n".join([_VERSION, *lines]).encode(),
                _BLANK_LINE,
                self.block,
                _BLANK_LINE,
            ]
        )

    @classmethod
    def parse(cls, data: bytes) -> "Record":
        """Parse ``to_bytes`` output; raise ``ValueError`` unless it is exactly one complete record."""
        header, _, body = data.partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields.get("Content-Length", -1))
        if version != _VERSION or body[length:] != _BLANK_LINE:
            raise ValueError("not a whole WARC 1.1 record")
        return cls(fields, body[:length])

    @property
    def page_id(self) -> int | None:
        """The id of the captured page."""
        return int(self.fields[PAGE_ID_FIELD]) if PAGE_ID_FIELD in self.fields else None

    @property
    def payload(self) -> bytes:
        """The HTTP response body, which is empty for revisit records."""
        return self.block.partition(_BLANK_LINE)[2]


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def build_warcinfo_record(file_name: str, date: str) -> Record:
    """Build the ``warcinfo`` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: lotbook\r\nformat: WARC File Format 1.1\r\n")


def build_capture_record(
    page: Page, payload: bytes, original: Page | None, date: str
) -> Record:
    """Build a response record, or a header-only revisit if ``original`` holds the same payload."""
    digest = payload_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(*page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page.url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_FIELD: page.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if not original:
        return Record(fields, headers + payload)
    revisit_fields = {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(*original, digest, date),
        "WARC-Refers-To-Target-URI": original.url,
        "WARC-Refers-To-Date": date,
    }
    return Record(fields | revisit_fields, headers)
