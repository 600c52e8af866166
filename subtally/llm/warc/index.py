"""The capture index: compressed blocks of entries sorted by URL key, with a sparse block directory.

Spark range-partitions the entries into sorted parts. Each part file holds its blocks, followed by a directory with
the first key of each block. A lookup runs a binary search for the part, the block and then the entry, so it needs
only two small range reads regardless of archive size.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from operator import itemgetter

from pyspark.sql import DataFrame

from subtally.llm.tasks import Rows, batch_by_weight, map_partitions_to_rows
from subtally.llm.warc.files import MemberReader, MemberWriter

# At every index level, an entry maps a key to a byte range in a file: a directory, a block or a record.
ENTRY_SCHEMA = "url_key string, page_id long, file string, offset long, length long"
Entry = tuple[str, int, str, int, int]
_key = itemgetter(0, 1)


def write_index(captures_df: DataFrame, folder: str, block_entries: int) -> DataFrame:
    """Return a DataFrame with one entry per index part. The index files are written lazily, when it is evaluated."""

    def write_part(entries: Rows) -> Iterator[Entry]:
        writer, directory = None, []
        for block in batch_by_weight(entries, lambda _: 1, block_entries):
            writer = writer or MemberWriter(folder, ".index.gz")
            directory.append(
                (*_key(block[0]), "", *writer.append(_to_json_lines(block)))
            )
        if writer:
            byte_range = writer.append(_to_json_lines(directory))
            yield *_key(directory[0]), writer.finish(), *byte_range

    sorted_df = captures_df.repartitionByRange(
        "url_key", "page_id"
    ).sortWithinPartitions("url_key", "page_id")
    return map_partitions_to_rows(sorted_df, write_part, ENTRY_SCHEMA)


class IndexReader:
    """Searches the index within a task, with an LRU cache of directories and blocks."""

    def __init__(self, folder: str, parts: Sequence[Entry]):
        self._parts = parts
        self._members = MemberReader(folder)
        self._cached = lru_cache(maxsize=16)(self._load)

    def below(self, entry: Entry) -> list[Entry]:
        """Return an entry's children: the blocks of a part, or the captures of a block."""
        return self._cached(*entry[2:])

    def latest(self, url_key: str, page_id: int | None) -> Entry | None:
        """Return the URL's latest capture at or before `page_id`, or its latest overall if `page_id` is None."""
        key = (url_key, float("inf") if page_id is None else page_id)
        entries = self._parts
        if not entries or key < _key(entries[0]):
            return None
        for _ in ("part", "block"):
            entries = self.below(entries[bisect_right(entries, key, key=_key) - 1])
        capture = entries[bisect_right(entries, key, key=_key) - 1]
        return capture if capture[0] == url_key else None

    def _load(self, file: str, offset: int, length: int) -> list[Entry]:
        lines = map(json.loads, self._members.read(file, offset, length).splitlines())
        return [
            (url_key, page_id, target_file or file, *byte_range)
            for url_key, page_id, target_file, *byte_range in lines
        ]


def find_covering_entries(entries: Sequence[Entry], prefix: str) -> Sequence[Entry]:
    """Return the slice of sorted `entries` whose key ranges may contain keys starting with `prefix`."""
    start = bisect_left(entries, prefix, key=itemgetter(0))
    return entries[
        max(start - 1, 0) : bisect_right(
            entries, prefix, key=lambda entry: entry[0][: len(prefix)]
        )
    ]


def _to_json_lines(entries: Iterable[Entry]) -> bytes:
    """Serialize entries as one JSON array per line. An empty file name refers to the containing file."""
    return "".join(json.dumps(entry) + "\n" for entry in entries).encode()
