"""Write pages to a WARC archive and read captures back through its index."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.llm.batches import Batches, Columns, map_batches
from lotbook.llm.warc.index import LOCATION_TYPE, search_index, write_index
from lotbook.llm.warc.members import MemberReader, MemberWriter
from lotbook.llm.warc.records import (
    Page,
    Record,
    build_capture_record,
    build_warcinfo_record,
    payload_digest,
)
from lotbook.llm.warc.urls import host_key, target_uri, url_key
from lotbook.operators.groups import join_groups, aggregate_by
from lotbook.sources.files import Folder, to_arrow_uri
from lotbook.sources.scratch import materialize

_CAPTURE_SCHEMA = (
    "page_id BIGINT, url STRING, record_type STRING, refers_to BIGINT, payload_digest STRING, "
    "payload BINARY"
)
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096
_RANGE_BYTES = 1 << 20


@dataclass(frozen=True)
class ArchiveLayout:
    """Target sizes for an archive's record files, index blocks and index files."""

    file_bytes: int = 1 << 30
    block_lines: int = 512
    index_file_lines: int = 20_000


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's id, URL and payload, plus the ``original`` page for revisits."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        target_uri("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    ).withColumn("standing", F.expr("struct(page_id IS NULL AS unnamed, page_id, url)"))
    duplicates = aggregate_by(
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes),
        ["content"],
        first="min(standing)",
        copies="count(*)",
    ).filter("copies > 1")
    return join_groups(
        hashed_pages, materialize(duplicates, "originals"), ["content"]
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "IF(standing <> first, struct(first.page_id, first.url), NULL) AS original",
    )


def _write_records(
    batches: Batches, uri: str, date: str, file_bytes: int
) -> Iterator[Columns]:
    pages = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)

    def write_captures() -> Iterator[tuple]:
        for first_page in pages:
            with MemberWriter(uri, "records", ".warc.gz") as writer:
                writer.append(
                    build_warcinfo_record(
                        writer.file.rpartition("/")[2], date
                    ).to_bytes()
                )
                for page_id, url, payload, original in chain([first_page], pages):
                    original = original and Page(**original)
                    record = build_capture_record(
                        Page(page_id, url), payload, original, date
                    )
                    record_ids = map(
                        record.fields.get, ("WARC-Record-ID", "WARC-Refers-To")
                    )
                    yield url, *record_ids, writer.append(record.to_bytes())
                    if writer.size >= file_bytes:
                        break

    return (list(zip(*rows)) for rows in batched(write_captures(), _BATCH_ROWS))


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write a new archive with one record per row, using ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes the response record and the others become revisit records. Null ids sort last and
    ties are broken by URL; exact duplicates of the response row are also written as responses.
    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and other
    columns are ignored. Empty input produces an empty archive. Raises ``FileExistsError`` if the
    folder already contains an archive.
    """
    archive = Folder(pages.sparkSession, folder)
    if archive.names("manifest"):
        raise FileExistsError(f"{folder} holds an archive already")
    write_partition = partial(
        _write_records,
        uri=to_arrow_uri(archive.resolved_uri()),
        date=f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        file_bytes=layout.file_bytes,
    )
    schema = f"url STRING, record_id STRING, original_id STRING, record {LOCATION_TYPE}"
    # Materialize the record locations to pin which task attempt's files belong to the archive.
    written = map_batches(
        _with_originals(pages, min_revisit_bytes), write_partition, schema
    )
    written = materialize(written, "records")

    responses = aggregate_by(
        written.filter("original_id IS NULL"),
        ["record_id AS original_id"],
        original="min(record)",
    )
    revisits = join_groups(
        written.filter("original_id IS NOT NULL"), responses, ["original_id"]
    )
    captures = revisits.unionByName(
        written.filter("original_id IS NULL"), allowMissingColumns=True
    )
    index_entries = captures.select(
        url_key("url").alias("url_key"), "record_id", "record", "original"
    )
    write_index(
        materialize(index_entries, "captures"),
        archive,
        layout.block_lines,
        layout.index_file_lines,
    )


def _read_records(batches: Batches, uri: str) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    with MemberReader(uri) as reader:
        for location, original in chain.from_iterable(
            zip(*b.to_pydict().values()) for b in batches
        ):
            record = Record.parse(reader.read(**location))
            response = Record.parse(reader.read(**original)) if original else record
            fields, payload = record.fields, response.payload
            digest = payload_digest(payload)
            if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
                raise OSError(
                    f"the payload of {fields['WARC-Record-ID']} does not have its digest"
                )
            metadata = record.page_id, fields["WARC-Target-URI"], fields["WARC-Type"]
            rows.append(
                (*metadata, response.page_id if original else None, digest, payload)
            )
            buffered_bytes += len(payload)
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield list(zip(*rows))
                rows, buffered_bytes = [], 0
    yield list(zip(*rows))


def _read_prefixes(prefixes: DataFrame, folder: str) -> DataFrame:
    """Read captures whose index lines start with a ``stem`` followed by its ``last`` character."""
    archive = Folder(prefixes.sparkSession, folder)
    key_ranges = prefixes.distinct().selectExpr(
        "stem || last AS low", "stem || char(ascii(last) + 1) AS high"
    )
    # Set the partition count explicitly, as locations are tiny compared to the records they point to.
    num_partitions = int(prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_locations = (
        search_index(key_ranges, archive)
        .repartition(
            num_partitions, "record.file", F.expr(f"record.offset DIV {_RANGE_BYTES}")
        )
        .sortWithinPartitions("record.file", "record.offset")
    )
    read_partition = partial(_read_records, uri=to_arrow_uri(archive.resolved_uri()))
    return map_batches(sorted_locations, read_partition, _CAPTURE_SCHEMA)


def read_captures(urls: DataFrame, folder: str) -> DataFrame:
    """Read all captures matching the URL key of each ``url``, deduplicating repeated lookups.

    Each row has ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page),
    ``payload_digest`` and the full ``payload``, which is verified against the digest. Only the byte
    ranges of the required index blocks and records are read. Unknown URLs return no rows.
    """
    url_keys = urls.select(target_uri("url").alias("uri")).select(
        url_key("uri").alias("stem")
    )
    return _read_prefixes(url_keys.withColumn("last", F.lit(" ")), folder)


def read_sites(hosts: DataFrame, folder: str) -> DataFrame:
    """Read all captures of each ``host`` and its subdomains; see ``read_captures`` for the output."""
    delimiters = F.explode(F.lit([")", ":", ","])).alias("last")
    return _read_prefixes(
        hosts.select(host_key(target_uri("host")).alias("stem"), delimiters), folder
    )
