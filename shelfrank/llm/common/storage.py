"""Write and memory-map Arrow files on shared storage from Python tasks."""

import mmap
import posixpath
import shutil
import tempfile
import uuid

import pyarrow as pa
from pyarrow import fs

from shelfrank.sources.files import resolve_file_system


def save_batch(location: str, batch: pa.RecordBatch) -> None:
    """Atomically write a batch to an Arrow file. A retried task overwrites the same file."""
    filesystem, path = resolve_file_system(location)
    filesystem.create_dir(posixpath.dirname(path))
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as file, pa.ipc.new_file(
        file, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, path)


def memory_map_batch(location: str) -> pa.RecordBatch:
    """Memory-map an Arrow file, first copying it to an anonymous local temp file if it is remote."""
    filesystem, path = resolve_file_system(location)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
    with filesystem.open_input_stream(
        path
    ) as remote, tempfile.TemporaryFile() as local_copy:
        shutil.copyfileobj(remote, local_copy)
        local_copy.flush()
        return pa.ipc.open_file(
            pa.py_buffer(mmap.mmap(local_copy.fileno(), 0, access=mmap.ACCESS_READ))
        ).get_batch(0)
