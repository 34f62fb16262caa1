"""Set up the executors' Python workers to run this package's Arrow UDFs."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import SparkSession

from faretide.sources.files import SharedPath, TemporaryFolder
from faretide.sources.scratch import get_scratch_root

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Word-level processing uses roughly 40x the memory of the input text.
MAX_BATCH_BYTES = 4 << 20

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors once per SparkContext, and cap the Arrow batch size unless already configured.

    Spark reads the batch size at execution time, so the setting must stay in place. It does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, str(MAX_BATCH_BYTES))
    if spark.sparkContext not in _prepared_contexts:
        folder = TemporaryFolder(spark, get_scratch_root(spark))
        archive = SharedPath(
            spark, f"{folder.path}/{folder.path.rpartition('/')[2]}.zip"
        )
        archive.create(_zip_package(__name__.partition(".")[0]))
        spark.sparkContext.addPyFile(archive.qualified())
        _prepared_contexts.add(spark.sparkContext)


def with_memory_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's lazily computed `batches`, releasing unused memory to the OS before and after iteration.

    Workers are reused across tasks. Arrow and NumPy each retain freed memory that the other cannot reuse.
    """
    _release_memory()
    yield from batches
    _release_memory()


def _release_memory() -> None:
    # The system pool is the C heap, which NumPy uses too.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _zip_package(package: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        entries = [(package, files(package))]
        for name, entry in entries:
            if entry.is_dir():
                entries += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
