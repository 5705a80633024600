"""Round-trip tests for a WARC archive and its index. All sites and pages are synthetic."""

import base64
import gzip
import hashlib
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from lotbook.llm.warc.archive import (
    ArchiveLayout,
    read_captures,
    read_sites,
    write_archive,
)
from lotbook.llm.warc.index import IndexReader
from lotbook.llm.warc.members import MemberReader, MemberLocation
from lotbook.llm.warc.urls import target_uri, url_key
from tests.comparing import assert_same_rows, collect_by_key
from tests.llm.corpora import make_df, generate_text, with_clashing_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
CAPTURE_TIME = datetime(2025, 3, 1, tzinfo=UTC)
TINY_LAYOUT = ArchiveLayout(file_bytes=9000, block_lines=4, index_file_lines=60)

# A third of the pages share the same payload, and another third share the same URL.
PAGES = [
    (
        n,
        (
            "http://hot.example.org/"
            if n % 3 == 1
            else f"https://s{n % 7}.example.com/{n}"
        ),
        "<p>é\r\n\r\nWARC/1.1\r\n" if n % 3 == 0 else generate_text(n, n),
    )
    for n in range(150)
]


def expected_capture(page_id, url, html, original=None):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        url,
        "response" if original is None else "revisit",
        original,
        digest,
        payload,
    )


@pytest.fixture(scope="module")
def archive(session, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web") / "an archive"
    write_archive(
        make_df(session, PAGES, PAGES_SCHEMA),
        str(archive_dir),
        CAPTURE_TIME,
        layout=TINY_LAYOUT,
    )
    return archive_dir


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected = {
        "https://user@WWW.Shop.example.com:443/A?y=2&x=1#top": "com,example,shop)/a?x=1&y=2",
        "example.com": "com,example)/",
        "http://example.com:8080/a b\r\n": "com,example:8080)/a%20b",
        "http://[::1]/?": "[::1])/",
    }
    urls = make_df(spark, zip(expected), "url STRING")

    assert (
        collect_by_key("url", urls.withColumn("key", url_key(target_uri("url"))), "key")
        == expected
    )


def test_indexed_read_returns_each_page_exactly_once(spark, archive):
    captures = read_captures(make_df(spark, PAGES, PAGES_SCHEMA), str(archive))

    expected = [
        expected_capture(*p, 0 if p[0] and p[0] % 3 == 0 else None) for p in PAGES
    ]
    assert_same_rows(captures.collect(), expected)
    assert len(list(archive.glob("index/*.cdx.gz"))) == 3


def test_archive_round_trips_through_mount_table(spark, mounted):
    pages = make_df(spark, PAGES[:3], PAGES_SCHEMA)
    archive_dir = f"{mounted}/crawls/first"

    write_archive(pages, archive_dir, CAPTURE_TIME)

    expected = [expected_capture(*page) for page in PAGES[:3]]
    assert_same_rows(read_captures(pages, archive_dir).collect(), expected)


def test_files_are_standard_warc_with_deduplicated_payloads(archive):
    files = [
        gzip.decompress(file.read_bytes()) for file in archive.glob("records/*.warc.gz")
    ]
    contents = b"".join(files)

    assert len(files) > 3 and all(
        f.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo") for f in files
    )
    assert contents.count("<p>é".encode()) == 1
    (original_id,) = set(re.findall(rb"WARC-Refers-To: (\S+)", contents))
    assert b"WARC-Type: response\r\nWARC-Record-ID: " + original_id in contents


def test_read_sites_matches_host_and_subdomains(spark, archive):
    hosts = make_df(
        spark, zip(["s2.example.com", "example.org", "example.co"]), "host STRING"
    )

    actual = read_sites(hosts, str(archive)).collect()

    assert sorted(row.page_id for row in actual) == [
        n for n in range(150) if n % 3 == 1 or n % 7 == 2
    ]


def test_index_lookup_reads_directory_and_at_most_two_blocks(archive, monkeypatch):
    key, matches = b"com,example,s2)/9 ", []
    for file in archive.glob("index/*.idx.gz"):
        with MemberReader(archive.as_uri()) as reader:
            read_calls, original_read = [], reader.read
            monkeypatch.setattr(
                reader,
                "read",
                lambda *args: read_calls.append(args) or original_read(*args),
            )
            directory = MemberLocation(f"index/{file.name}", 0, file.stat().st_size)

            matches += IndexReader(reader).lines(directory, key, key + b"~")

            assert len(read_calls) <= 3
    assert len(matches) == 1


def test_edge_case_pages_round_trip_despite_task_retries(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    long_html = generate_text(1, 100_000)
    url = "http://a.example/"
    rows = [
        (None, url, "same"),
        (5, url, "same"),
        (5, url, "same"),
        (1, None, None),
        (2, "", ""),
    ]
    pages = make_df(
        spark, [*rows, (3, "http://a.example/x\r\nEvil: 1", long_html)], PAGES_SCHEMA
    )
    pages = with_clashing_columns(pages.mapInArrow(fail_first_attempt, PAGES_SCHEMA))

    write_archive(pages, str(tmp_path), CAPTURE_TIME, min_revisit_bytes=1)

    assert_same_rows(
        read_captures(pages, str(tmp_path)).collect(),
        [
            expected_capture(None, url, "same", original=5),
            *[expected_capture(5, url, "same")] * 2,
            expected_capture(1, "about:blank", ""),
            expected_capture(2, "about:blank", ""),
            expected_capture(3, "http://a.example/xEvil:%201", long_html),
        ],
    )


def test_reading_corrupt_record_raises(spark, tmp_path):
    pages = make_df(spark, PAGES[:1], PAGES_SCHEMA)
    write_archive(pages, str(tmp_path), CAPTURE_TIME)
    (file,) = Path(tmp_path).glob("records/*.gz")
    file.write_bytes(file.read_bytes()[:-30] + bytes(30))

    with pytest.raises(PythonException):
        read_captures(pages, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    write_archive(make_df(spark, [], PAGES_SCHEMA), str(tmp_path), CAPTURE_TIME)

    assert (
        read_captures(make_df(spark, PAGES, PAGES_SCHEMA), str(tmp_path)).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_archive(make_df(spark, PAGES, PAGES_SCHEMA), str(tmp_path), CAPTURE_TIME)
