"""Web archives: WARC files with revisit records, and a two-level index for looking up captures by URL."""

from subtally.llm.warc.archive import Archive, base32_sha1, write_archive

__all__ = ["Archive", "base32_sha1", "write_archive"]
