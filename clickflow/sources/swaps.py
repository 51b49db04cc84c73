"""Replacing rows of a stored table so that a failed replacement is finished later.

An overwrite deletes files before new ones take their place, so a failure in between
would lose rows. The new rows are therefore written whole to a folder beside the table first. It is deleted
when they are in place; after a failure it stays, and the next job on the table puts them in place before it does anything else.
One job at a time may replace rows of a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from clickflow.session import delete_folder, hadoop_path

_READY, _DONE = "_READY", "_DONE"


def _beside(table: str) -> str:
    return f"{table.rstrip('/')}_swaps"


def _mark(spark: SparkSession, folder: str, name: str) -> None:
    path, fs = hadoop_path(spark, f"{folder}/{name}")
    fs.create(path).close()


def unfinished(spark: SparkSession, table: str) -> list[str]:
    """Folders of complete new rows that a failed job has not put in place."""
    beside, fs = hadoop_path(spark, _beside(table))
    if not fs.exists(beside):
        return []
    found = [f.getPath() for f in fs.listStatus(beside)]
    return sorted(p.toString() for p in found if fs.exists(p.suffix(f"/{_READY}")) and not fs.exists(p.suffix(f"/{_DONE}")))


def finish(spark: SparkSession, table: str, put: Callable[[str], None]) -> list[str]:
    """Call ``put`` on every unfinished folder of an earlier job; returns them. Putting the same rows twice must do no harm."""
    folders = unfinished(spark, table)
    for folder in folders:
        put(folder)
        _mark(spark, folder, _DONE)
    return folders


@contextmanager
def replacing(spark: SparkSession, table: str, put: Callable[[str], None]) -> Iterator[str]:
    """A folder for new rows of ``table``. When the block has written them, ``put`` is called on it and it is deleted."""
    folder = f"{_beside(table)}/{uuid.uuid4().hex[:12]}"
    try:
        yield folder
        _mark(spark, folder, _READY)
    except BaseException:
        delete_folder(spark, folder)
        raise
    put(folder)
    delete_folder(spark, folder)
