"""Files that tasks write and read in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it; ``path`` may be a URI or a local path."""
    if "://" in path or path.startswith("file:"):
        scheme, _, rest = path.partition(":")
        return fs.FileSystem.from_uri(f"{scheme}:///{rest.lstrip('/')}" if scheme == "file" else path)
    return fs.LocalFileSystem(), path


def own_name(folder: str, suffix: str) -> str:
    """A file name in ``folder`` that no other task or attempt uses, so a repeated task disturbs nothing."""
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


def created(path: str):
    """An output stream on a new file, whose folder is made if it is missing."""
    system, inner = located(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    return system.open_output_stream(inner, compression=None)


def opened(path: str):
    """A random-access input file."""
    system, inner = located(path)
    return system.open_input_file(inner)


def one_a_task(listed: DataFrame) -> DataFrame:
    """The list of files dealt out so that each is read by a task of its own.

    The number of tasks is stated, since the planner would judge by the length of the
    list, not by that of the files, and merge them.
    """
    place = F.row_number().over(Window.orderBy(*listed.columns)) - 1
    return listed.withColumn("place", place).repartitionById(max(1, listed.count()), "place").drop("place")
