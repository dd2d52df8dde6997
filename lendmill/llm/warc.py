"""Parse and serialize individual WARC records (ISO 28500, version 1.1) for crawled pages."""

import gzip
import uuid
import zlib
from dataclasses import dataclass
from typing import Self
from urllib.parse import quote

from lendmill.llm.zip_directory import ArchiveError

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Record:
    """A WARC record with header ``fields`` and a content ``block`` holding an HTTP response."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def of_page(
        cls,
        page_id: int | None,
        url: str | None,
        payload: bytes | None,
        digest: str,
        date: str,
    ) -> Self:
        """Build a response record, or a revisit of the SHA-256 ``digest`` if ``payload`` is None."""
        http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
        fields = {
            "WARC-Type": "revisit" if payload is None else "response",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": date,
            "WARC-Target-URI": quote(url, _URL_PUNCTUATION) if url else "about:blank",
            "WARC-Payload-Digest": f"sha256:{digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        if payload is None:
            fields["WARC-Profile"] = _REVISIT_PROFILE
        if page_id is not None:
            fields["Page-Number"] = str(page_id)
        return cls(fields, http_header + _BLANK_LINE + (payload or b""))

    @classmethod
    def parse(cls, data: bytes) -> Self:
        """Parse one record, decompressing it first if it is a gzip member."""
        if data.startswith(_GZIP_MAGIC):
            try:
                data = zlib.decompress(data, 16 + zlib.MAX_WBITS)
            except zlib.error as error:
                raise ArchiveError(
                    f"a record cannot be decompressed: {error}"
                ) from error
        header, _, body = data.partition(_BLANK_LINE)
        version, *lines = header.decode(errors="replace").split("\r\n")
        parts = (line.partition(":") for line in lines)
        record = cls({name: value.strip() for name, _, value in parts}, body)
        length = record.field("Content-Length") or ""
        if (
            not version.startswith("WARC/")
            or not length.isdigit()
            or int(length) > len(body)
        ):
            raise ArchiveError("a range does not hold a whole WARC record")
        return cls(record.fields, body[: int(length)])

    def field(self, name: str) -> str | None:
        """Return a header field's value, or None if it is missing. Names are case-insensitive."""
        if name in self.fields:
            return self.fields[name]
        return next(
            (v for k, v in self.fields.items() if k.lower() == name.lower()), None
        )

    @property
    def page_id(self) -> int | None:
        number = self.field("Page-Number")
        return None if number is None else int(number)

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header stripped. The body is not decoded."""
        if not (self.field("Content-Type") or "").startswith("application/http"):
            return self.block
        return self.block.partition(_BLANK_LINE)[2]

    def compressed(self) -> bytes:
        """Serialize the record as a standalone gzip member to allow random access."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
        )
        return gzip.compress(
            header.encode() + _BLANK_LINE + self.block + _BLANK_LINE, 1, mtime=0
        )
