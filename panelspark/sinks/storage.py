"""Files in whatever storage a URI names: local folders, HDFS, S3 and others that Arrow knows.

Python code on executors writes through these helpers, so a folder on cluster storage is never
mistaken for a path on the executor's own disk. A scheme without a file system is an error.
"""

from __future__ import annotations

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it. A path without a scheme is a local one."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def open_output(uri: str):
    """A binary stream to a new file; folders above it are made where the storage has any."""
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path)


def open_input(uri: str):
    """A binary file that can be read from any position."""
    system, path = locate(uri)
    return system.open_input_file(path)
