"""File system helpers for tasks that read and write shared cluster storage directly."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def open_folder(location: str) -> fs.FileSystem:
    """Return a file system rooted at `location`, a Spark-style path or URI."""
    if location.startswith("/"):
        return fs.SubTreeFileSystem(location, fs.LocalFileSystem())
    base_fs, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
    return fs.SubTreeFileSystem(path, base_fs)


def make_folder(location: str) -> fs.FileSystem:
    """Like `open_folder`, but creates the folder if it is missing."""
    folder = open_folder(location)
    folder.base_fs.create_dir(folder.base_path)
    return folder


@contextmanager
def scratch_folder(parent: str) -> Iterator[fs.FileSystem]:
    """Create a temporary folder for a single task attempt and delete it on exit."""
    folder = make_folder(f"{parent}/{uuid.uuid4().hex}")
    try:
        yield folder
    finally:
        folder.base_fs.delete_dir(folder.base_path)
