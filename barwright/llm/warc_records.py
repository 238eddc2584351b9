"""WARC 1.1 response and revisit records, each stored as a separate gzip member for random access."""

import gzip
import hashlib
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSION_LEVEL = 3

_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A single capture. A revisit has no ``payload`` and references the original response instead.

    ``key`` is the capture's index key, and ``digest`` is the hex SHA-256 of the full payload.
    """

    key: str
    page_id: int | None
    url: str | None
    digest: str
    payload: bytes | None
    original_key: str | None = None
    original_id: int | None = None
    original_url: str | None = None

    @property
    def record_type(self) -> str:
        return "response" if self.original_key is None else "revisit"

    def encode(self, date: str, position: str = "") -> bytes:
        """Serialize and compress the record. The archive ``position`` gives identical captures unique record ids."""
        block = (
            b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
            + _BLANK_LINE
            + (self.payload or b"")
        )
        fields = {
            "WARC-Type": self.record_type,
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.key} {date} {position}').urn}>",
            "WARC-Date": date,
            "WARC-Target-URI": _encode_target_uri(self.url),
            "WARC-Payload-Digest": f"sha256:{self.digest}",
            "Capture-Key": self.key,
            "Page-ID": self.page_id,
        }
        if self.original_key is not None:
            fields |= {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To-Target-URI": _encode_target_uri(self.original_url),
                "WARC-Refers-To-Date": date,
                "Refers-To-Capture-Key": self.original_key,
                "Refers-To-Page-ID": self.original_id,
            }
        fields |= {
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        header = "WARC/1.1" + "".join(
            f"\r\n{name}: {value}"
            for name, value in fields.items()
            if value is not None
        )
        return gzip.compress(
            header.encode() + _BLANK_LINE + block + _BLANK_LINE,
            COMPRESSION_LEVEL,
            mtime=0,
        )

    @classmethod
    def decode(cls, member: bytes) -> "Record":
        """Parse a compressed record, and validate a response's payload against its digest."""
        header, _, body = gzip.decompress(member).partition(_BLANK_LINE)
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        payload = None
        if fields["WARC-Type"] == "response":
            payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
            if hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(
                    f"the payload of {fields['WARC-Record-ID']} does not match its digest"
                )
        page_id, original_id = (
            int(fields[name]) if name in fields else None
            for name in ("Page-ID", "Refers-To-Page-ID")
        )
        return cls(
            fields["Capture-Key"],
            page_id,
            fields["WARC-Target-URI"],
            digest,
            payload,
            fields.get("Refers-To-Capture-Key"),
            original_id,
            fields.get("WARC-Refers-To-Target-URI"),
        )


def _encode_target_uri(url: str | None) -> str:
    """Return a header-safe URI, with whitespace, control and non-ASCII characters percent-encoded."""
    return quote(url or "about:blank", safe=string.punctuation)
