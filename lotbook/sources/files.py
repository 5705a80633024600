"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to a PyArrow URI, for tasks that open files directly."""
    scheme, _, rest = hadoop_uri.partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"


class Folder:
    """A folder on the shared file system. Methods take names relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path_class = self._hadoop.Path
        self._settings = spark._jsc.hadoopConfiguration()
        hadoop_path = self._path_class(path)
        self._fs = hadoop_path.getFileSystem(self._settings)
        self.uri = self._fs.makeQualified(hadoop_path).toString()
        self._issued: set[str] = set()

    def _locate(self, name: str):
        return self._path_class(self.uri_of(name))

    def uri_of(self, name: str) -> str:
        """Return the fully qualified URI of an entry."""
        return f"{self.uri}/{name}"

    def resolved_uri(self) -> str:
        """Resolve the folder's URI for readers without mount table support, such as PyArrow.

        The folder need not exist yet.
        """
        path = self._path_class(self.uri)
        missing_suffix = ""
        while not (path.isRoot() or self._fs.exists(path)):
            path, missing_suffix = (
                path.getParent(),
                f"/{path.getName()}{missing_suffix}",
            )
        base_uri = self._fs.resolvePath(path).toString()
        return (
            base_uri.removesuffix("/") + missing_suffix if missing_suffix else base_uri
        )

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name. ``remove_own`` only deletes names generated here."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._issued.add(name)
        return name

    def names(self, pattern: str) -> list[str]:
        """List the base names of the entries that match a glob, in ascending order."""
        statuses = self._fs.globStatus(self._locate(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def is_file(self, name: str) -> bool:
        """Return whether an entry exists and is a file."""
        return self._fs.isFile(self._locate(name))

    def size_of(self, name: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. If the name exists, change nothing and return False."""
        return self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> bool:
        """Create a file from bytes, with the same semantics as ``create_text``."""
        temp_name = self.new_name("_draft")
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        file_context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._settings
        )
        # The options must be a Java array; this one holds only Rename.NONE.
        no_overwrite = getattr(self._hadoop, "Options$Rename").values()[:1]
        try:
            file_context.rename(
                self._locate(temp_name), self._locate(name), no_overwrite
            )
        except Py4JJavaError:
            if not self._fs.exists(self._locate(name)):
                raise
            self.remove_own(temp_name)
            return False
        return True

    def remove_own(self, name: str) -> bool:
        """Delete an entry only if this instance generated its name; otherwise return False."""
        if name not in self._issued:
            return False
        self._fs.delete(self._locate(name), True)
        self._issued.remove(name)
        return True

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a folder that is deleted when the application exits, and return its URI."""
        name = self.new_name(prefix)
        self._fs.mkdirs(self._locate(name))
        self._fs.deleteOnExit(self._locate(name))
        return self.uri_of(name)
