"""Read and write files on shared storage from tasks, for formats that Spark has no writer for."""

import re
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", quote(uri, safe=string.punctuation))
    )


def is_mounted(uri: str) -> bool:
    """Return whether ``uri`` is on a locally mounted filesystem, where files can be memory-mapped."""
    return uri.startswith("file:")


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file for sequential reading, decompressing it according to its extension."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_stream(path)


def open_mapped(uri: str) -> pa.NativeFile:
    """Open a file for random access: memory-mapped if locally mounted, otherwise fetched on demand."""
    filesystem, path = _resolve_filesystem(uri)
    return pa.memory_map(path) if is_mounted(uri) else filesystem.open_input_file(path)


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file. A retried task overwrites its earlier output."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as output:
        yield output
    filesystem.move(temp_path, path)
