"""Distribute the library's code to executors, for the few jobs that run Python inside their tasks."""

import io
import threading
import uuid
import zipfile
from collections.abc import Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from lapsecast.session import get_shared_folder
from lapsecast.storage.files import HadoopFileSystem

_lock = threading.Lock()


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


@cache
def _ship_once(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("lapsecast"), "lapsecast"
        ):
            archive.writestr(name, source)
    path = f"{get_shared_folder(spark)}/lapsecast-{uuid.uuid4().hex}.zip"
    HadoopFileSystem(spark, path).create(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors, so it only needs to be installed on the driver."""
    with _lock:
        _ship_once(spark)
