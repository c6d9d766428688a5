"""Set up a Spark session's Python workers to run this package."""

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tillroll.sources.filesystem import StoragePath
from tillroll.sources.scratch import new_folder

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_LOCK = threading.Lock()
_PREPARED_SESSIONS = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors once and limit Arrow batches to a few megabytes.

    Spark's default batch size suits short rows, not documents. An explicitly configured size is
    not overridden.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    with _LOCK:
        if spark.sparkContext not in _PREPARED_SESSIONS:
            archive_path = StoragePath(spark, f"{new_folder(spark, 'library')}.zip")
            archive_path.write_bytes(_zip_library())
            spark.sparkContext.addPyFile(str(archive_path))
            _PREPARED_SESSIONS.add(spark.sparkContext)


def _zip_library() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()
