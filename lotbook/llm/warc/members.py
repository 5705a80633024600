"""Multi-member gzip files that tasks append to and read by byte range."""

import uuid
import zlib
from typing import NamedTuple, Self

from pyarrow import NativeFile, fs

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 4
_MAX_OPEN_FILES = 16


class MemberLocation(NamedTuple):
    """The file and byte range of a gzip member within an archive."""

    file: str
    offset: int
    length: int


class MemberWriter:
    """Writes a file atomically, under a name unique to the task attempt.

    This makes task retries safe. Any file completed by a failed attempt is left as an orphan that
    no index references.
    """

    def __init__(self, archive_uri: str, folder: str, suffix: str):
        self._files, self._root = fs.FileSystem.from_uri(archive_uri)
        stem = uuid.uuid4().hex
        self.file = f"{folder}/{stem}{suffix}"
        self.size = 0
        self._draft = f"{self._root}/{folder}/.{stem}.draft"
        self._files.create_dir(f"{self._root}/{folder}")
        self._stream = self._files.open_output_stream(self._draft, buffer_size=1 << 20)

    def append(self, content: bytes) -> MemberLocation:
        """Append ``content`` as a new gzip member and return its location."""
        member = zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self._stream.write(member)
        self.size += len(member)
        return MemberLocation(self.file, self.size - len(member), len(member))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, *exc_details) -> None:
        self._stream.close()
        if exc_type:
            self._files.delete_file(self._draft)
        else:
            self._files.move(self._draft, f"{self._root}/{self.file}")


class MemberReader:
    """Reads gzip members by byte range, with an LRU cache of open files."""

    def __init__(self, archive_uri: str):
        self._files, self._root = fs.FileSystem.from_uri(archive_uri)
        self._open: dict[str, NativeFile] = {}

    def read(self, file: str, offset: int, length: int) -> bytes:
        """Read and decompress the member at a ``MemberLocation``, verifying its gzip checksum."""
        handle = self._open.pop(file, None) or self._files.open_input_file(
            f"{self._root}/{file}"
        )
        self._open[file] = handle
        if len(self._open) > _MAX_OPEN_FILES:
            self._open.pop(next(iter(self._open))).close()
        return zlib.decompress(handle.read_at(length, offset), _GZIP_WBITS)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_details) -> None:
        for handle in self._open.values():
            handle.close()
