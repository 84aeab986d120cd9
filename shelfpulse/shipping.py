"""Distribute this package to executors so that their Python workers can import it."""

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from shelfpulse.storage.scratch import create_application_folder

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to all current and future executors, once per application.

    This is a no-op if the package was loaded from an archive, e.g. via ``--py-files``.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    archive_path = (
        create_application_folder(spark, "code")
        / f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    )
    archive_path.write(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.uri())
    _shipped_contexts.add(spark.sparkContext)
