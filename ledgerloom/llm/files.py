"""Files that tasks write and read themselves, on any store that pyarrow can open."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


@contextmanager
def committed_file(store: fs.FileSystem, path: str) -> Iterator:
    """A binary stream whose file takes its name only once it is complete.

    Repeated and speculative attempts of a task write the same bytes under names of their
    own, so whichever is renamed last leaves the same file.
    """
    folder, _, name = path.rpartition("/")
    store.create_dir(folder, recursive=True)
    temporary = f"{folder}/_{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(temporary, compression=None) as stream:
        yield stream
    store.move(temporary, path)
