"""Capture index stored as sorted lines in compressed blocks, with a sparse block directory.

Each line holds a URL key, a record id and a JSON object, separated by spaces. A lookup
binary-searches the directory, reads the candidate blocks by byte range, and binary-searches those.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import batched, chain
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.llm.batches import Batches, Columns, encode_texts, map_batches
from lotbook.llm.warc.members import MemberReader, MemberWriter, MemberLocation
from lotbook.sources.files import Folder, to_arrow_uri

LOCATION_TYPE = "STRUCT<file: STRING, offset: BIGINT, length: BIGINT>"
# Limits the size of the manifest, which every lookup task holds in memory.
MAX_INDEX_FILES = 10_000

_MANIFEST_SCHEMA = f"first_key BINARY, last_key BINARY, directory {LOCATION_TYPE}"
_BATCH_ROWS = 4096


def _sort_key(line: bytes) -> bytes:
    return b" ".join(line.split(b" ", 2)[:2])


def _write_index_file(
    batches: Batches, archive_uri: str, block_lines: int
) -> Iterator[Columns]:
    blocks = batched(
        chain.from_iterable(encode_texts(batch["line"]) for batch in batches),
        block_lines,
    )
    if (first_block := next(blocks, None)) is None:
        return
    entries = []
    with MemberWriter(archive_uri, "index", ".cdx.gz") as writer:
        for block in chain([first_block], blocks):
            file, offset, length = writer.append(b"\n".join([*block, b""]))
            entries.append(
                b"%s\t%s\t%d\t%d" % (_sort_key(block[0]), file.encode(), offset, length)
            )
    with MemberWriter(archive_uri, "index", ".idx.gz") as writer:
        directory = writer.append(b"\n".join([*entries, b""]))
    yield [_sort_key(first_block[0])], [_sort_key(block[-1])], [directory]


def write_index(
    captures: DataFrame, archive: Folder, block_lines: int, file_lines: int
) -> None:
    """Index the ``record`` and ``original`` locations of materialized captures by ``url_key``.

    The sort key includes ``record_id``, so the captures of a hot URL can span several files.
    """
    locations = F.to_json(F.struct("record", "original"))
    lines = captures.select(
        F.concat_ws(" ", "url_key", "record_id", locations).alias("line")
    )
    num_files = min(max(ceil(captures.count() / file_lines), 1), MAX_INDEX_FILES)
    archive_uri = to_arrow_uri(archive.resolved_uri())
    write_partition = partial(
        _write_index_file, archive_uri=archive_uri, block_lines=block_lines
    )
    sorted_lines = lines.repartitionByRange(num_files, "line").sortWithinPartitions(
        "line"
    )
    map_batches(sorted_lines, write_partition, _MANIFEST_SCHEMA).write.parquet(
        archive.uri_of("manifest")
    )


class IndexReader:
    """Searches index files. Lookups in ascending key order read each directory and block once."""

    def __init__(self, members: MemberReader):
        self._members = members
        self._directory = lru_cache(maxsize=1)(self._read_directory)
        self._block = lru_cache(maxsize=2)(self._read_lines)

    def _read_lines(self, location: MemberLocation) -> list[bytes]:
        return self._members.read(*location).splitlines()

    def _read_directory(
        self, location: MemberLocation
    ) -> tuple[list[bytes], list[MemberLocation]]:
        entries = [line.split(b"\t") for line in self._read_lines(location)]
        locations = [
            MemberLocation(file.decode(), int(offset), int(length))
            for _, file, offset, length in entries
        ]
        return [entry[0] for entry in entries], locations

    def lines(
        self, directory: MemberLocation, low: bytes, high: bytes
    ) -> Iterator[bytes]:
        """Yield the lines of one index file from ``low`` (inclusive) to ``high`` (exclusive)."""
        first_keys, locations = self._directory(directory)
        start = max(bisect_right(first_keys, low) - 1, 0)
        for location in locations[start : bisect_left(first_keys, high)]:
            block = self._block(location)
            yield from block[bisect_left(block, low) : bisect_left(block, high)]


def search_index(key_ranges: DataFrame, archive: Folder) -> DataFrame:
    """Return the ``record`` and ``original`` locations of all lines in each ``[low, high)`` range."""
    manifest = key_ranges.sparkSession.read.schema(_MANIFEST_SCHEMA).parquet(
        archive.uri_of("manifest")
    )
    files = sorted(manifest.collect())
    first_keys, last_keys = ([bytes(file[field]) for file in files] for field in (0, 1))
    directories = [MemberLocation(*file.directory) for file in files]
    archive_uri = to_arrow_uri(archive.resolved_uri())

    def route_to_files(batches: Batches) -> Iterator[Columns]:
        lookups = (
            (file_id, low, high)
            for batch in batches
            for low, high in zip(
                encode_texts(batch["low"]), encode_texts(batch["high"])
            )
            for file_id in range(
                bisect_left(last_keys, low), bisect_left(first_keys, high)
            )
        )
        return (list(zip(*rows)) for rows in batched(lookups, _BATCH_ROWS))

    def search_files(batches: Batches) -> Iterator[Columns]:
        with MemberReader(archive_uri) as reader:
            index = IndexReader(reader)
            lines = (
                line
                for batch in batches
                for file_id, low, high in zip(*batch.to_pydict().values())
                for line in index.lines(directories[file_id], low, high)
            )
            yield from ([rows] for rows in batched(lines, _BATCH_ROWS))

    lookups = map_batches(
        key_ranges, route_to_files, "file INT, low BINARY, high BINARY"
    )
    sorted_lookups = lookups.repartitionById(
        len(files) or 1, "file"
    ).sortWithinPartitions("low")
    locations = F.from_json(
        F.split("line", " ", 3)[2], f"record {LOCATION_TYPE}, original {LOCATION_TYPE}"
    )
    return map_batches(sorted_lookups, search_files, "line STRING").select(
        F.inline(F.array(locations))
    )
