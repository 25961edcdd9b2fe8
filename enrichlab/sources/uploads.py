"""A Spark data source for folders of uploaded files.

Spark's own file sources pass over files of zero bytes, so whoever uploads one would
never hear of it.  This source returns every file, for batch and stream reads alike.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition


# One task reads files of about so many bytes; a small file counts as FILE_BYTES, for the time it takes to open it.
TASK_BYTES = 8 << 20
FILE_BYTES = 128 << 10


@dataclass
class UploadedFile:
    path: str
    name: str
    modified_ns: int
    size: int


@dataclass
class UploadedFiles(InputPartition):
    """Files that one task reads."""

    files: list[UploadedFile]


def shared_out(files: list[UploadedFile]) -> list[UploadedFiles]:
    """All files, dealt to as many tasks as their sizes need.

    With a task for each file, what Spark's driver keeps about tasks would grow with the uploads.
    """
    tasks, room = [], 0
    for file in files:
        cost = max(file.size, FILE_BYTES)
        if cost > room:
            tasks.append(UploadedFiles([]))
            room = TASK_BYTES
        tasks[-1].files.append(file)
        room -= cost
    return tasks


def _file_system(folder: str):
    import pyarrow.fs as pafs

    if re.match("[A-Za-z][A-Za-z0-9+.-]*:", folder):
        return pafs.FileSystem.from_uri(folder)
    return pafs.LocalFileSystem(), folder


class _Folder:
    def __init__(self, folder: str):
        self.folder = folder

    def files(self) -> list[UploadedFile]:
        """All files that lie directly in the folder; names that begin with a dot or an underscore are still being written."""
        import pyarrow.fs as pafs

        fs, root = _file_system(self.folder)
        return [
            UploadedFile(info.path, info.base_name, info.mtime_ns, info.size)
            for info in fs.get_file_info(pafs.FileSelector(root)) if info.is_file and info.base_name[0] not in "._"
        ]

    def read(self, partition: UploadedFiles) -> Iterator[tuple]:
        fs = _file_system(self.folder)[0]
        for file in partition.files:
            with fs.open_input_stream(file.path) as stream:
                content = stream.read()
            yield file.name, dt.datetime.fromtimestamp(file.modified_ns / 1e9, dt.timezone.utc), content


class UploadReader(_Folder, DataSourceReader):
    def partitions(self) -> list[UploadedFiles]:
        return shared_out(self.files())


class UploadStreamReader(_Folder, DataSourceStreamReader):
    """Takes files in order of their times.

    An offset is the newest time seen, with the names of the files of just that time, so
    that another file of the same time is still taken later.
    """

    def initialOffset(self) -> dict:
        return {"time": 0, "names": []}

    def latestOffset(self) -> dict:
        files = self.files()
        newest = max((f.modified_ns for f in files), default=0)
        return {"time": newest, "names": sorted(f.name for f in files if f.modified_ns == newest)}

    def partitions(self, start: dict, end: dict) -> list[UploadedFiles]:
        def reached(file: UploadedFile, offset: dict) -> bool:
            return file.modified_ns < offset["time"] or file.modified_ns == offset["time"] and file.name in offset["names"]

        return shared_out([f for f in self.files() if reached(f, end) and not reached(f, start)])

    def commit(self, end: dict) -> None:
        """Files stay where they are."""


class UploadSource(DataSource):
    """`spark.read.format("uploads").load(folder)`: file_name, modified_at and content of every file."""

    @classmethod
    def name(cls) -> str:
        return "uploads"

    def schema(self) -> str:
        return "file_name string, modified_at timestamp, content binary"

    def reader(self, schema) -> UploadReader:
        return UploadReader(self.options["path"])

    def streamReader(self, schema) -> UploadStreamReader:
        return UploadStreamReader(self.options["path"])
