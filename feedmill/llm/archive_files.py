"""List archive files with Spark and stream them inside tasks.

Tasks access the files through Arrow's file systems: mounted folders, HDFS, S3, GCS or Azure.
"""

import gzip
import io
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, substr

from feedmill.sources.storage import Location

_GZIP_MAGIC = b"\x1f\x8b"
_READ_CHUNK_BYTES = 2**20


def list_archives(folder: Location, extension: str) -> DataFrame:
    """Recursively list the plain and gzipped archives under `folder` as relative `file` paths."""
    reader = folder.spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=f"*.{{{extension},{extension}.gz}}"
    )
    relative_path = substr("path", lit(len(folder.uri()) + 2))
    return reader.load(folder.path).select(relative_path.alias("file"))


@contextmanager
def open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open a file for reading, decompressing it if it is gzipped."""
    file_system, path = _resolve_filesystem(uri)
    with io.BufferedReader(
        file_system.open_input_stream(path, None), _READ_CHUNK_BYTES
    ) as stream:
        is_gzip = stream.peek(2).startswith(_GZIP_MAGIC)
        yield gzip.GzipFile(fileobj=stream) if is_gzip else stream


@contextmanager
def create_archive(uri: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it to `uri` on success, so task retries are safe."""
    file_system, path = _resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.attempt-{uuid.uuid4()}"
    with file_system.open_output_stream(temp_path, None, _READ_CHUNK_BYTES) as stream:
        yield stream
    file_system.move(temp_path, path)


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length cannot over-allocate memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))
