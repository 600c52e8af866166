"""WARC 1.1 response and revisit records, and the canonical URL keys used to index them."""

import base64
import re
from dataclasses import dataclass
from hashlib import sha1
from urllib.parse import quote, urlsplit

# Target URI for pages with a null or empty URL.
DEFAULT_TARGET_URI = "about:blank"

_ID_PREFIX = "<urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_PORTS = {"http": 80, "https": 443}
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Record:
    """A response record with its payload, or a revisit record that references a response by (url, page_id)."""

    page_id: int
    url: str
    digest: str
    payload: bytes = b""
    original: tuple[str, int] | None = None

    @property
    def kind(self) -> str:
        return "revisit" if self.original else "response"

    def to_bytes(self, date: str) -> bytes:
        length_header = (
            "" if self.original else f"\r\nContent-Length: {len(self.payload)}"
        )
        http_header = (
            f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8{length_header}"
        )
        block = http_header.encode() + _BLANK_LINE + self.payload
        fields = {
            "WARC-Type": self.kind,
            "WARC-Record-ID": f"{_ID_PREFIX}{self.page_id}>",
            "WARC-Date": date,
            "WARC-Target-URI": self.url,
            "WARC-Payload-Digest": f"sha1:{self.digest}",
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        if self.original:
            fields["WARC-Profile"] = _REVISIT_PROFILE
            fields["WARC-Refers-To"] = f"{_ID_PREFIX}{self.original[1]}>"
            fields["WARC-Refers-To-Target-URI"] = self.original[0]
            fields["WARC-Refers-To-Date"] = date
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
        )
        return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(content: bytes) -> Record:
    """Parse one WARC record. Raises ValueError if a response's payload does not match its digest."""
    header, _, body = content.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    page_id = _parse_page_id(fields["WARC-Record-ID"])
    url = fields["WARC-Target-URI"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        original = fields["WARC-Refers-To-Target-URI"], _parse_page_id(
            fields["WARC-Refers-To"]
        )
        return Record(page_id, url, digest, original=original)
    payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
    if payload_digest(payload) != digest:
        raise ValueError(f"the payload of page {page_id} is damaged")
    return Record(page_id, url, digest, payload)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(sha1(payload, usedforsecurity=False).digest()).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so that the URL is safe to use in a WARC header."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or DEFAULT_TARGET_URI
    )


def url_key(url: str | None) -> str:
    """Return a SURT-style key, with the host reversed so a domain's pages sort together: `com,example,blog)/a?x=1`.

    Ignores case, scheme, user info, a leading www, default ports, query parameter order and the fragment.
    URLs that cannot be parsed or have no host fall back to the lowercased target URI.
    """
    normalized_url = target_uri(url).lower()
    try:
        parts = urlsplit(normalized_url)
        port = (
            ""
            if parts.port in (None, _DEFAULT_PORTS.get(parts.scheme))
            else f":{parts.port}"
        )
    except ValueError:
        return normalized_url
    if not parts.hostname:
        return normalized_url
    host = ",".join(reversed(parts.hostname.removeprefix("www.").strip(".").split(".")))
    query = "?" + "&".join(sorted(parts.query.split("&"))) if parts.query else ""
    return f"{host}{port}){parts.path or '/'}{query}"


def _parse_page_id(record_id: str) -> int:
    return int(record_id.removeprefix(_ID_PREFIX).removesuffix(">"))
