"""Directory listings and small text file I/O on any file system the Spark session can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileStatus(NamedTuple):
    name: str
    size: int
    is_folder: bool


class HadoopFileSystem:
    """A thin wrapper around the Hadoop FileSystem API. Not used to read or write table data."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._java_io = spark._jvm.java.io
        self._configuration = spark._jsc.hadoopConfiguration()

    def _resolve(self, location: str):
        path = self._path_class(location)
        return path.getFileSystem(self._configuration), path

    def absolute(self, location: str) -> str:
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def is_folder(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.isDirectory(path)

    def stamp(self, location: str) -> tuple[int, int]:
        """Return the total size and modification time of a file or folder, for change detection."""
        fs, path = self._resolve(location)
        return (
            fs.getContentSummary(path).getLength(),
            fs.getFileStatus(path).getModificationTime(),
        )

    def listing(self, folder: str) -> list[FileStatus]:
        """What lies directly in a folder, by name; nothing if there is no such folder."""
        fs, path = self._resolve(folder)
        if not fs.isDirectory(path):
            return []
        entries = fs.listStatus(path)
        return sorted(
            FileStatus(entry.getPath().getName(), entry.getLen(), entry.isDirectory())
            for entry in entries
        )

    def subfolders(self, folder: str) -> list[str]:
        """List subfolder paths, excluding hidden ones such as Spark's temporary write folders."""
        names = [entry.name for entry in self.listing(folder) if entry.is_folder]
        return [f"{folder}/{name}" for name in names if not is_hidden(name)]

    def lines(self, location: str) -> Iterator[str]:
        """Lazily yield the lines of a UTF-8 file."""
        fs, path = self._resolve(location)
        reader = self._java_io.BufferedReader(
            self._java_io.InputStreamReader(fs.open(path), "UTF-8")
        )
        try:
            yield from iter(reader.readLine, None)
        finally:
            reader.close()

    def create(self, location: str, text: str) -> None:
        """Create a new file atomically by writing to a temporary path and renaming it."""
        fs, path = self._resolve(location)
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(location)

    def temporary_folder(self, parent: str) -> str:
        """Create a temporary folder under `parent` that is deleted when the application exits."""
        location = f"{parent.rstrip('/')}/rollcall-{uuid.uuid4().hex}"
        fs, path = self._resolve(location)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return location

    @contextmanager
    def passing_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary folder under `parent` that is deleted when the `with` block exits."""
        location = self.temporary_folder(parent)
        fs, path = self._resolve(location)
        try:
            yield location
        finally:
            fs.cancelDeleteOnExit(path)
            fs.delete(path, True)


def is_hidden(location: str) -> bool:
    """Return whether Spark's readers skip this file or folder as hidden."""
    return location.rpartition("/")[2].startswith(("_", "."))


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return "".join(
        f"\\{character}" if character in "\\*?[]{}" else character
        for character in location
    )
