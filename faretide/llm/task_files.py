"""Read and write files of a shared folder from inside tasks, on any file system that Arrow can reach."""

from __future__ import annotations

import mmap
import re
import uuid

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


class StagedFile:
    """A file that is written under a temporary name and appears under its own only when it is complete.

    A task that is lost half-way leaves only a file in `_temporary`, which no reader looks at.
    """

    def __init__(self, folder: str):
        self._system, self._folder = _resolve_filesystem(folder)
        self._system.create_dir(f"{self._folder}/_temporary")
        self._temporary = f"{self._folder}/_temporary/{uuid.uuid4().hex}"
        self.stream = self._system.open_output_stream(
            self._temporary, compression=None, buffer_size=1 << 20
        )

    def commit(self, name: str) -> None:
        """Publish the file. Another attempt of the same task may do so too, with the same bytes."""
        self.stream.close()
        self._system.move(self._temporary, f"{self._folder}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """A file's bytes as a stream."""
    system, path = _resolve_filesystem(uri)
    return system.open_input_stream(path, compression=None, buffer_size=1 << 20)


def memory_map_file(uri: str) -> np.ndarray:
    """A file's bytes, mapped into memory. A file that is not on a mounted file system is fetched into the map."""
    system, path = _resolve_filesystem(uri)
    if isinstance(system, LocalFileSystem):
        return np.asarray(np.memmap(path, np.uint8, "r"))
    with system.open_input_file(path) as file:
        pages = mmap.mmap(-1, file.size())
        file.readinto(pages)
    return np.frombuffer(pages, np.uint8)
