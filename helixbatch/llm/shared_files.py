"""Files that tasks write for each other, in any store that Arrow can open."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

from helixbatch.functions.shipping import ship_by_value

MOST_TASKS = 20_000


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and the path in it."""
    if "://" in folder:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder.removeprefix("file:")


def write_file(folder: str, name: str, parts: list[bytes]) -> int:
    """Write a file under another name and rename it once it is whole, so that a repeated task does no harm."""
    store, path = opened(folder)
    store.create_dir(path, recursive=True)
    unfinished = f"{path}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished) as out:
        for part in parts:
            out.write(part)
    store.move(unfinished, f"{path}/{name}")
    return sum(map(len, parts))


def spread(files: DataFrame, *keys: str) -> DataFrame:
    """A table with a row for each file or part of one, dealt to as many tasks, so that few large files are not read by one.

    The number is given because adaptive execution, which sees only the small
    rows, would otherwise put them together.
    """
    return files.repartition(max(1, min(files.count(), MOST_TASKS)), *keys)


def read_file(folder: str, name: str) -> bytes:
    store, path = opened(folder)
    with store.open_input_file(f"{path}/{name}") as f:
        return f.read()


ship_by_value(__name__)
