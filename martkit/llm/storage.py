"""Where the operators keep intermediate tables and files: the cluster's shared folder."""

from __future__ import annotations

import mmap
import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from martkit.config import shared_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the folder in ``spark.checkpoint.dir``, which driver and
    executors share.  Results read from it lazily, so it is left for the cluster's own
    clean-up of that folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: a cut in the lineage that outlives executors."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath(folder)
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_new(folder: str, stem: str, chunks) -> str:
    """Write byte chunks to a new file in ``folder`` and return its name.

    Every attempt of a task gets a name of its own, so that a repeated or speculative attempt
    never touches the file of another; readers go by the names that successful tasks return.
    """
    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    name = f"{stem}-{uuid.uuid4().hex}"
    with system.open_output_stream(f"{path}/{name}") as out:
        for chunk in chunks:
            out.write(chunk)
    return name


def mapped(folder: str, name: str, dtype) -> np.ndarray:
    """The file as a read-only memory-mapped array.

    A shared folder that is mounted is mapped in place.  From an object store the file is first
    copied to an unnamed temporary file, which the system frees when the process ends.  The file is
    closed once it is mapped, so that the limit of open files doesn't bound the number of arrays.
    """
    system, path = file_system(folder)
    if isinstance(system, fs.LocalFileSystem):
        source = open(f"{path}/{name}", "rb")
    else:
        source = tempfile.TemporaryFile()
        with system.open_input_stream(f"{path}/{name}") as remote:
            while block := remote.read(1 << 22):
                source.write(block)
        source.flush()
    with source:
        if not os.fstat(source.fileno()).st_size:
            return np.empty(0, dtype)
        return np.frombuffer(mmap.mmap(source.fileno(), 0, access=mmap.ACCESS_READ, trackfd=False), dtype)
