"""Intake folders on storage as a Spark data source.

Spark's own file sources skip hidden and empty files and read folder names like ``k=1`` as partition
columns.  This source takes names literally: the files are listed once, dealt into partitions of
bounded size, and read by the tasks.  Archives can be left where they lie: their rows carry a location
instead of bytes, and :class:`StoredFile` reads just the parts that a task needs.
"""

from __future__ import annotations

import io
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from shelfmark.session import ship_package

SCHEMA = "source_path string, length bigint, modified timestamp, content binary, stored string"
#: Bytes of files that one task reads, if no single file is larger.
PARTITION_BYTES = 64 * 1024 * 1024
#: What a small file costs besides its bytes.
OPEN_BYTES = 64 * 1024
_ARROW = pa.schema([("source_path", pa.string()), ("length", pa.int64()), ("modified", pa.timestamp("us", "UTC")), ("content", pa.binary()), ("stored", pa.string())])


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path there; a path without a scheme is a mounted one."""
    path = re.sub("^file:/*", "/", path)
    scheme, found, rest = path.partition("://")
    if not found:
        return fs.LocalFileSystem(), path.rstrip("/") or "/"
    host, _, key = rest.partition("/")
    system, top = fs.FileSystem.from_uri(f"{scheme}://{host}/")
    return system, f"{top.rstrip('/')}/{key}".rstrip("/")


class StoredFile(io.RawIOBase):
    """A stored file, read where it lies.

    ``failure`` keeps the error of a failed read, which tells trouble with the storage from damaged content.
    """

    def __init__(self, location: str) -> None:
        system, place = _located(location)
        self._file, self.failure = system.open_input_file(place), None

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._file.tell()

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        start = {io.SEEK_SET: 0, io.SEEK_CUR: self._file.tell(), io.SEEK_END: self._file.size()}[whence]
        if start + offset < 0:
            raise OSError("negative position in a stored file")  # as for any file; readers of short archives rely on it
        return self._file.seek(start + offset)

    def readinto(self, buffer) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            self.failure = error
            raise


def holding_folders(root: str) -> list[str]:
    """``root`` and the folders below it that hold files directly."""
    system, top = _located(root)
    files = (i.path for i in system.get_file_info(fs.FileSelector(top, recursive=True)) if i.type == fs.FileType.File)
    return sorted({path.rpartition("/")[0] or "/" for path in files})


@dataclass
class Files(InputPartition):
    """Files that one task reads: the location of each, and its path there."""

    files: list[tuple[str, str]]


class _Reader(DataSourceReader):
    def __init__(self, paths: list[str], partition_bytes: int, in_place: tuple[str, ...]) -> None:
        self.paths, self.partition_bytes, self.in_place = paths, partition_bytes, in_place

    def partitions(self) -> list[Files]:
        found: dict[str, tuple[str, int]] = {}
        for path in self.paths:
            system, place = _located(path)
            info = system.get_file_info(place)
            if info.type == fs.FileType.NotFound:
                raise FileNotFoundError(f"no such file or folder: {path}")
            folder = info.type == fs.FileType.Directory
            for i in system.get_file_info(fs.FileSelector(place)) if folder else [info]:
                if i.type == fs.FileType.File:
                    size = 0 if i.path.lower().endswith(self.in_place) else i.size or 0
                    found.setdefault(i.path, (f"{path.rstrip('/')}/{i.base_name}" if folder else path, size))
        parts, room = [Files([])], self.partition_bytes
        for place, (path, size) in found.items():
            if parts[-1].files and size + OPEN_BYTES > room:
                parts.append(Files([]))
                room = self.partition_bytes
            parts[-1].files.append((path, place))
            room -= size + OPEN_BYTES
        return parts

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        for path, place in partition.files:
            system, _ = _located(path)
            info = system.get_file_info(place)
            if place.lower().endswith(self.in_place):
                row = [place, info.size, info.mtime, None, path]
            else:
                with system.open_input_stream(place) as stream:
                    content = stream.read()
                row = [place, len(content), info.mtime, content, None]
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _ARROW, strict=True)], schema=_ARROW)


class IntakeFiles(DataSource):
    """``spark.read.format("intake_files")`` with the options ``paths`` and ``in_place``, JSON lists."""

    @classmethod
    def name(cls) -> str:
        return "intake_files"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _Reader(json.loads(self.options["paths"]), int(self.options["partition_bytes"]), tuple(json.loads(self.options["in_place"])))


def read_files(spark: SparkSession, paths: list[str], partition_bytes: int = PARTITION_BYTES, in_place: tuple[str, ...] = ()) -> DataFrame:
    """The files named by ``paths`` or lying directly in a folder named there, each once.

    Names are literal and case-sensitive; hidden and empty files count like any other.  A path that
    doesn't exist fails the job.  Files whose names end in one of ``in_place`` (lower case, for names in
    any case) aren't read: they have a null ``content`` and their location in ``stored``.
    """
    ship_package(spark)
    spark.dataSource.register(IntakeFiles)
    options = {"paths": json.dumps(paths), "partition_bytes": partition_bytes, "in_place": json.dumps(in_place)}
    return spark.read.format("intake_files").options(**options).load()
