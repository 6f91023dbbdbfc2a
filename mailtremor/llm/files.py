"""Direct binary file I/O from Spark tasks, on any file system that pyarrow supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from mailtremor.sources import filesystem


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its absolute path. If the folder exists, it must be empty."""
    file_system, location = filesystem.resolve_path(spark, folder)
    if file_system.exists(location) and len(file_system.listStatus(location)):
        raise FileExistsError(f"{folder} is not empty")
    file_system.mkdirs(location)
    return filesystem.to_absolute_path(spark, folder)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads. `path` must be absolute and include the scheme, as Spark formats it."""
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_file(location)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `path` once it is complete.

    Readers never see partial output from a failed task, and a retry overwrites the earlier attempt's output.
    """
    file_system, location = _resolve_filesystem(path)
    temp_path = f"{location.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, location)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
