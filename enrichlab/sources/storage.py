"""Small helpers over Spark's file sources and pyarrow file systems."""

from __future__ import annotations

import posixpath
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def read_parquet_or_none(spark: SparkSession, path: str, schema=None, base_path: str | None = None) -> DataFrame | None:
    """The Parquet table at `path`, or None when nothing has been written yet.

    `path` may be a pattern for some partition folders of the table at `base_path`.
    Any problem other than a missing or empty folder is raised.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    try:
        return reader.parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or one without files
            return None
        raise


def write_file(folder: str, name: str, data: bytes) -> None:
    """Write a whole file `name` (which may hold folders) below `folder`, replacing any previous one in one step.

    `folder` is a path or a URI; `name` is taken as it is, whatever characters it has.
    Local and mounted paths write a temporary sibling and rename it; object
    stores receive one PUT, which is atomic by itself.
    """
    import pyarrow.fs as pafs

    if re.match("[A-Za-z][A-Za-z0-9+.-]*:", folder):
        fs, root = pafs.FileSystem.from_uri(folder)
    else:
        fs, root = pafs.LocalFileSystem(), folder
    path = posixpath.join(root, name)
    parent = posixpath.dirname(path)
    fs.create_dir(parent, recursive=True)
    if isinstance(fs, pafs.LocalFileSystem):
        tmp = posixpath.join(parent, f".{uuid.uuid4().hex}.tmp")
        with fs.open_output_stream(tmp) as out:
            out.write(data)
        fs.move(tmp, path)
    else:
        with fs.open_output_stream(path) as out:
            out.write(data)
