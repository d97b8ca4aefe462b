"""Files that tasks write to and read from storage that the whole cluster shares.

Every file is written under a temporary name beside its final one and then renamed, so a task
that is lost or run twice leaves either no file or the whole file, never a part of one.
"""

from __future__ import annotations

import posixpath
import re
import time
import uuid
from collections.abc import Callable
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from countyline.session import file_system


def write_id() -> str:
    """A name for one write to a folder, later ones sorting last, so that writes never share files."""
    return f"{time.time_ns():016x}{uuid.uuid4().hex[:4]}"


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if re.match(r"file:/(?!/)", uri):
        uri = "file://" + uri[len("file:") :]
    return fs.FileSystem.from_uri(uri)


def write_file(uri: str, fill: Callable[[BinaryIO], None]) -> None:
    """Write one file as a whole: ``fill`` gets a binary stream."""
    system, path = locate(uri)
    folder, name = posixpath.split(path)
    system.create_dir(folder, recursive=True)
    part = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(part, compression=None) as out:
        fill(out)
    system.move(part, path)


def open_file(uri: str):
    """Open a file for reading, with random access."""
    system, path = locate(uri)
    return system.open_input_file(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` unless it exists, so that a write without rows can be read back too."""
    system, path = file_system(spark, folder)
    system.mkdirs(path)


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """One row (``path``, ``length``) per file in ``folder`` whose name fits ``pattern``."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return found.select("path", "length")
