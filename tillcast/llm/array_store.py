"""Number arrays in files of the cluster's shared folder, written and memory-mapped by tasks."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from urllib.parse import urlparse

import numpy as np
import pyarrow.fs as pafs


def open_store(location: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a folder or file given as a path or a URI."""
    if urlparse(location).scheme in ("", "file"):
        return pafs.LocalFileSystem(), urlparse(location).path
    return pafs.FileSystem.from_uri(location)


def write_arrays(folder: str, *arrays: np.ndarray) -> str:
    """Write arrays to a new file each and return the name they share.

    Every call makes new names, so a repeated task leaves the files of an
    earlier attempt alone.
    """
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    name = uuid.uuid4().hex
    for i, array in enumerate(arrays):
        with store.open_output_stream(f"{path}/{name}.{i}") as f:
            f.write(np.ascontiguousarray(array))
    return name


def map_array(folder: str, name: str, i: int, kind: str) -> np.ndarray:
    """Memory-map array ``i`` of a name.

    In a store that can't be mapped the file is copied once to this machine;
    the copy has no name any more and goes when the array does.  It is returned
    as a plain array, from which small parts are taken much faster.
    """
    store, path = open_store(folder)
    file = f"{path}/{name}.{i}"
    if store.get_file_info(file).size == 0:
        return np.zeros(0, kind)
    if isinstance(store, pafs.LocalFileSystem):
        return np.asarray(np.memmap(file, kind, "r"))
    with tempfile.TemporaryFile() as copy:
        with store.open_input_stream(file) as f:
            shutil.copyfileobj(f, copy)
        copy.flush()
        return np.asarray(np.memmap(copy, kind, "r"))
