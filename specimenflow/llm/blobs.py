"""Binary file I/O from within tasks, on a shared disk, HDFS, S3, GCS or Azure.

Files are content-addressed and written atomically, so a retried or speculative task cannot corrupt
another attempt's output. The table that Spark commits afterwards serves as the manifest of output
files.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem

# Uploads to these stores are atomic, so no temporary file and rename are needed.
_OBJECT_STORES = ("s3", "gcs")


def write_blob(base_uri: str, content: bytes | memoryview, suffix: str) -> str:
    """Write ``content`` to the directory at ``base_uri`` and return the file name."""
    filename = f"{xxhash.xxh3_128_hexdigest(content)}{suffix}"
    fs, base_path = _resolve_filesystem(base_uri)
    is_object_store = fs.type_name in _OBJECT_STORES
    target_path = f"{base_path}/{filename}"
    write_path = (
        target_path if is_object_store else f"{base_path}/.{uuid.uuid4().hex}.pending"
    )
    fs.create_dir(base_path)
    with fs.open_output_stream(write_path, compression=None) as stream:
        stream.write(content)
    if not is_object_store:
        fs.move(write_path, target_path)
    return filename


def open_blob(base_uri: str, filename: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, base_path = _resolve_filesystem(base_uri)
    return fs.open_input_file(f"{base_path}/{filename}")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop paths are not URL-encoded and use the s3a:// scheme for S3.
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))
