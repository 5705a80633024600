"""Distribute this package to the executors for jobs whose tasks run its Python code."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from lotbook.sources.files import Folder
from lotbook.sources.scratch import create_application_folder

_ARCHIVE_NAME = "lotbook-tasks.zip"
_shipping_lock = threading.Lock()


def _zip_sources(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on all executors, including those added later.

    A package imported from an archive was already distributed with ``--py-files`` and is skipped.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _shipping_lock:
        if package_dir.is_dir() and not any(
            file.endswith(_ARCHIVE_NAME) for file in sc.listFiles
        ):
            folder = Folder(spark, create_application_folder(spark, "code"))
            folder.create_file(_ARCHIVE_NAME, _zip_sources(package_dir))
            sc.addPyFile(folder.uri_of(_ARCHIVE_NAME))
