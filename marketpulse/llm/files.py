"""Files that tasks write and read in a shared folder, on any file system that Arrow reaches."""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs


def arrow_address(uri: str) -> str:
    """The address as Arrow spells it: Spark says s3a: or s3n: for s3:, and file:/ for file:///."""
    return re.sub(r"^file:/+", "file:///", re.sub(r"^s3[an]:", "s3:", uri))


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(arrow_address(uri))


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing; its folder is made where that is missing."""
    system, path = _located(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def random_access(uri: str) -> pa.NativeFile:
    """Open a file for reading at any position; local files are memory-mapped."""
    system, path = _located(uri)
    return pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path)
