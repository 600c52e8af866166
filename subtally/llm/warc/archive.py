"""Write pages to a WARC archive and read them back through its index.

An archive is a folder: `records/` holds standard `.warc.gz` files, `index/` the capture index, and the Parquet table
`parts/` one row per index file. That table is written last, so a partially written archive cannot be read.
"""

from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    count,
    isnotnull,
    length,
    lit,
    lpad,
    sha1,
    shiftright,
    struct,
    substring,
    transform,
    translate,
)

from subtally.llm.rows import filter_by_ids
from subtally.llm.tasks import Rows, map_partitions_to_rows
from subtally.llm.warc.files import MemberReader, MemberWriter
from subtally.llm.warc.index import (
    ENTRY_SCHEMA,
    Entry,
    IndexReader,
    find_covering_entries,
    write_index,
)
from subtally.llm.warc.records import Record, parse_record, target_uri, url_key
from subtally.operators.frames import collect_summary, create_small_df, union_all
from subtally.operators.joins import join_dimension
from subtally.sources.paths import StoragePath
from subtally.sources.scratch import materialize

MAX_INDEX_PARTS = 200_000
_RECORDS_PER_FILE = 200_000
_PAGE_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)


class Archive:
    """Reads an existing archive. Only the list of index parts, one per index write task, is held in memory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = StoragePath(spark, folder).uri
        parts_df = spark.read.schema(ENTRY_SCHEMA).parquet(f"{folder}/parts")
        self._parts = sorted(map(tuple, collect_summary(parts_df, MAX_INDEX_PARTS)))

    def locate(self, requests_df: DataFrame) -> DataFrame:
        """Return the index entry for each request (url, page_id), dropping unmatched requests.

        A request matches the URL's capture with the largest page_id at or below its own, or the latest if null.
        Requests are sorted first, so that each index block is read roughly once.
        """
        folder, parts = self._folder, self._parts

        def lookup_entries(rows: Rows) -> Iterator[Entry]:
            index = IndexReader(f"{folder}/index", parts)
            return filter(None, (index.latest(*request) for request in rows))

        typed_df = requests_df.select(
            col("url").cast("string"), col("page_id").cast("long")
        )
        keys_df = map_partitions_to_rows(
            typed_df,
            lambda rows: ((url_key(url), page_id) for url, page_id in rows),
            "url_key string, page_id long",
        )
        sorted_df = (
            materialize(keys_df)
            .repartitionByRange(*keys_df.columns)
            .sortWithinPartitions(*keys_df.columns)
        )
        return map_partitions_to_rows(sorted_df, lookup_entries, ENTRY_SCHEMA)

    def under(self, key_prefix: str) -> DataFrame:
        """The index entries whose key starts with the prefix, such as `com,example)` for a host.

        The blocks in that range are dealt out to tasks, so a host may hold any share of the archive.
        """
        folder, parts = self._folder, self._parts

        def read_child_entries(entries: Rows) -> Iterator[Entry]:
            index = IndexReader(f"{folder}/index", parts)
            return chain.from_iterable(
                find_covering_entries(index.below(entry), key_prefix)
                for entry in entries
            )

        blocks_df = map_partitions_to_rows(
            create_small_df(
                self._spark, find_covering_entries(parts, key_prefix), ENTRY_SCHEMA
            ),
            read_child_entries,
            ENTRY_SCHEMA,
        )
        repartitioned_df = blocks_df.repartition(
            self._spark.sparkContext.defaultParallelism, "file", "offset"
        )
        return map_partitions_to_rows(
            repartitioned_df, read_child_entries, ENTRY_SCHEMA
        ).filter(col("url_key").startswith(key_prefix))

    def read(self, entries_df: DataFrame) -> DataFrame:
        """Return (page_id, url, record_type, refers_to, payload) for each index entry, using one range read per record.

        Revisits are resolved to their responses through the index, so every row has the full, verified payload.
        """
        folder, parts = self._folder, self._parts

        def fetch_records(locations: Rows) -> Iterator[tuple]:
            index = IndexReader(f"{folder}/index", parts)
            reader = MemberReader(f"{folder}/records")

            @lru_cache(maxsize=8)
            def load_payload(url: str, page_id: int) -> bytes:
                return parse_record(
                    reader.read(*index.latest(url_key(url), page_id)[2:])
                ).payload

            for location in locations:
                record = parse_record(reader.read(*location))
                payload = (
                    load_payload(*record.original)
                    if record.original
                    else record.payload
                )
                yield record.page_id, record.url, record.kind, record.original and record.original[
                    1
                ], payload

        # Entries are much smaller than their records, so the partition count must not be derived from input size.
        num_partitions = (
            max(self._spark.sparkContext.defaultParallelism, len(parts)) * 2
        )
        ranges_df = entries_df.select("file", "offset", "length").repartition(
            num_partitions, "file", shiftright("offset", 18)
        )
        return map_partitions_to_rows(
            ranges_df.sortWithinPartitions("file", "offset"),
            fetch_records,
            _PAGE_SCHEMA,
        )


def write_archive(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    block_entries: int = 1_000,
) -> Archive:
    """Write one record per row of `pages_df` (page_id, url, html) to a new archive in a folder shared by all executors.

    The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest page_id becomes a response and the others become revisits. A null or
    empty url is stored as `about:blank`. A page_id identifies one page: duplicate rows are written again with the
    same record id, and rows with a null page_id are dropped because they cannot be referenced.
    """
    spark = pages_df.sparkSession
    output_uri = StoragePath(spark, folder).uri
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    columns = [
        col("page_id").cast("long"),
        col("url").cast("string"),
        base32_sha1(payload).alias("digest"),
    ]
    pages_df = pages_df.filter(isnotnull("page_id"))

    revisits_df = materialize(
        _find_revisits(
            materialize(
                pages_df.filter(length(payload) >= min_revisit_bytes).select(columns)
            )
        )
    )
    responses_df = filter_by_ids(
        pages_df.select(*columns, payload.alias("payload")),
        revisits_df.select("page_id"),
        "left_anti",
    )

    def write_partition(rows: Rows) -> Iterator[Entry]:
        records = (
            Record(
                page_id,
                target_uri(url),
                digest,
                body or b"",
                None if ref_id is None else (target_uri(ref_url), ref_id),
            )
            for page_id, url, digest, body, ref_id, ref_url in rows
        )
        for first_record in records:
            writer, entries = MemberWriter(f"{output_uri}/records", ".warc.gz"), []
            for record in chain([first_record], records):
                entries.append(
                    (
                        url_key(record.url),
                        record.page_id,
                        writer.append(record.to_bytes(date)),
                    )
                )
                if writer.size >= file_bytes or len(entries) >= _RECORDS_PER_FILE:
                    break
            filename = writer.finish()
            yield from (
                (key, page_id, filename, *byte_range)
                for key, page_id, byte_range in entries
            )

    captures_df = materialize(
        map_partitions_to_rows(
            union_all([responses_df, revisits_df]), write_partition, ENTRY_SCHEMA
        )
    )
    write_index(captures_df, f"{output_uri}/index", block_entries).write.parquet(
        f"{folder}/parts"
    )
    return Archive(spark, folder)


def base32_sha1(payload: Column) -> Column:
    """Return the SHA-1 digest in uppercase Base32, as used in WARC headers. Ten hex digits map to eight in Base32."""

    def to_base32hex(hex_digest: Column) -> Column:
        return concat(
            *(
                lpad(conv(substring(hex_digest, pos, 10), 16, 32), 8, "0")
                for pos in (1, 11, 21, 31)
            )
        )

    base32hex_digest = transform(array(sha1(payload)), to_base32hex)[0]
    return translate(
        base32hex_digest,
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _find_revisits(digests_df: DataFrame) -> DataFrame:
    """Return (page_id, url, digest, refers_to, refers_to_url) for pages that share a payload with a later page."""
    latest_df = digests_df.groupBy("digest").agg(
        F.max(struct("page_id", "url")).alias("last"), count("*").alias("pages")
    )
    matched_df = join_dimension(
        digests_df,
        latest_df.filter(col("pages") > 1),
        "digest",
        "inner",
        spread_by="page_id",
    )
    return matched_df.filter(col("page_id") < col("last.page_id")).select(
        "page_id",
        "url",
        "digest",
        col("last.page_id").alias("refers_to"),
        col("last.url").alias("refers_to_url"),
    )
