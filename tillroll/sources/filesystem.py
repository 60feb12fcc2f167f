"""File system operations not provided by DataFrame readers and writers."""

import posixpath
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def subfolders(self, path: str) -> list[str]:
        """List the names of the immediate subdirectories of ``path``."""
        entries = self._fs.listStatus(self._path(path))
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def data_files(self, path: str) -> list[str]:
        """List the file names directly under ``path``, excluding those Spark treats as hidden."""
        entries = self._fs.listStatus(self._path(path))
        names = (entry.getPath().getName() for entry in entries if entry.isFile())
        return [name for name in names if not name.startswith(("_", "."))]

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        return self._fs.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> str:
        """Create a directory if it doesn't exist and return its qualified path."""
        self._fs.mkdirs(self._path(path))
        return self.qualified(path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(posixpath.dirname(target)))
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")


def resolve_path_on_executor(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified Hadoop path with PyArrow, since Python workers have no JVM access."""
    scheme, _, location = path.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + location.lstrip("/")
    arrow_scheme = "s3" if scheme == "s3a" else scheme
    return arrow_fs.FileSystem.from_uri(f"{arrow_scheme}:{quote(location, safe='/:@')}")
