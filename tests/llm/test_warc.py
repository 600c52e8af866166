import base64
import gzip
import re
from hashlib import sha1

import pytest

from subtally.llm import queries
from subtally.llm.warc import Archive, write_archive
from subtally.llm.warc.records import Record, parse_record, url_key
from subtally.operators.frames import create_small_df
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_reference,
    collect_sorted,
    settings,
)

# Synthetic test pages; some deliberately imitate WARC record headers.
EDGE_CASE_PAGES = [
    (1, "https://example.com/a", "<p>same é</p>"),
    (9, "http://www.example.com/a#top", "<p>same é</p>"),
    (2, None, None),
    (3, "", ""),
    (
        4,
        "http://example.com/x y\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (5, "http://[broken", "x" * 3_000_000),
    (6, "https://example.com/twice", "twice"),
    (6, "https://example.com/twice", "twice"),
    (None, "https://example.com/nameless", "nameless"),
]
SKEWED_PAGES = [
    (n, f"https://blog.example.org/{n % 2 and n}", f"page {n % 3 and n}")
    for n in range(100, 400)
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(*page, "clash") for page in EDGE_CASE_PAGES + SKEWED_PAGES]
    return create_small_df(
        spark, rows, "page_id long, url string, html string, digest string"
    ).repartition(3)


@pytest.fixture(scope="module")
def folder(spark, pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archive")
    with settings(spark, LARGE_DATA_SETTINGS):
        write_archive(pages, str(archive_dir), file_bytes=8_000, block_entries=7)
    return archive_dir


def test_round_trip_preserves_page_payloads(spark, pages, folder):
    archive = Archive(spark, str(folder))
    written_pages = [
        (page_id, (html or "").encode())
        for page_id, _, html in EDGE_CASE_PAGES + SKEWED_PAGES
        if page_id
    ]
    latest_id_by_payload = {
        payload: page_id for page_id, payload in sorted(written_pages)
    }
    assert collect_sorted(
        archive.read(archive.locate(pages.dropna(subset="page_id"))).drop("url")
    ) == sorted(
        (
            page_id,
            *(
                ("response", None)
                if latest_id_by_payload[payload] == page_id
                else ("revisit", latest_id_by_payload[payload])
            ),
            payload,
        )
        for page_id, payload in written_pages
    )


def test_output_files_are_standard_warc(folder):
    record_types = []
    for file in (folder / "records").iterdir():
        assert file.name.endswith(".warc.gz")
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            record_types += re.findall(rb"\r\nWARC-Type: (\w+)", header)
            remaining = remaining[length + 4 :]
    assert (record_types.count(b"response"), record_types.count(b"revisit")) == (
        207,
        101,
    )


def test_url_lookup_returns_latest_capture_as_of_page_id(spark, folder):
    lookups = [("HTTP://Example.com:80/a", max_id) for max_id in (None, 8, 0)] + [
        ("http://absent.example/", None),
        ("!", 5),
    ]
    captures_df = Archive(spark, str(folder)).locate(
        create_small_df(spark, lookups, "url string, page_id long")
    )
    assert collect_sorted(captures_df, "url_key", "page_id") == [
        ("com,example)/a", 1),
        ("com,example)/a", 9),
    ]


@pytest.mark.parametrize(
    "prefix", ["", "org,example,blog)/0", "org,example,blog)/2", "com,example)", "net"]
)
def test_prefix_lookup_returns_all_matching_captures(spark, folder, prefix):
    expected = sorted(
        (page_id,)
        for page_id, url, _ in EDGE_CASE_PAGES + SKEWED_PAGES
        if page_id and url_key(url).startswith(prefix)
    )
    assert (
        collect_sorted(Archive(spark, str(folder)).under(prefix), "page_id") == expected
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(pages, tmp_path):
    archive = write_archive(
        pages.filter("page_id < 10"), str(tmp_path), min_revisit_bytes=1
    )
    assert collect_sorted(
        archive.read(archive.under("")).filter("record_type = 'revisit'"), "page_id"
    ) == [(1,)]


def test_url_key_normalizes_url_and_reverses_host():
    assert (
        url_key("https://user@Blog.Example.com:8443/A?b=2&a=1#top")
        == "com,example,blog:8443)/a?a=1&b=2"
    )
    assert url_key("https://www.example.com:443") == "com,example)/"


def test_parse_record_rejects_corrupt_payload():
    record = Record(
        1,
        "https://example.com/",
        base64.b32encode(sha1(b"whole").digest()).decode(),
        b"whole",
    )
    content = record.to_bytes("2024-01-01T00:00:00Z")
    assert parse_record(content) == record
    with pytest.raises(ValueError, match="damaged"):
        parse_record(content.replace(b"whole", b"whale"))


def test_sample_pages_match_reference_sql(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    assert_matches_reference(
        queries.warc_round_trip(spark, data_dir), "warc_round_trip", data_dir
    )
