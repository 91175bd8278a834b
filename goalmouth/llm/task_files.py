"""Direct file I/O from Spark tasks, on any filesystem that Arrow supports (local, HDFS, S3, GCS).

Each task attempt writes to unique file names and returns them as rows. Spark saves only the successful
attempt's rows as the folder's manifest. Readers locate files through the manifest, so output from failed or
discarded speculative attempts is never read.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

MANIFEST = "manifest.parquet"


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


def attempt_name(stem: str) -> str:
    """Generate a file name unique to this task attempt."""
    return f"{stem}-{uuid.uuid4().hex[:12]}"


def create_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(uri)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)
