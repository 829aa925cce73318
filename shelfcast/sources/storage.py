"""Access file metadata and small marker files through the Hadoop FileSystem API."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession

from shelfcast.errors import InputError
from shelfcast.sources.listing import escape_glob

# Matches names that do not start with "part-", "_" or ".", so part files are never inspected.
_NON_PART_FILE_GLOB = "{[!p_.]*,p,p[!a]*,pa,pa[!r]*,par,par[!t]*,part,part[!-]*}"


class Location:
    """A file or folder, given as a path or URI. `location / name` returns a child path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._jvm = spark.sparkContext._jvm
        self._hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(self._hadoop_conf)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def child_names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def child_count(self) -> int:
        """Return the number of entries in this folder, or 0 if it does not exist."""
        return len(self._fs.listStatus(self._path)) if self.exists() else 0

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def first_line(self) -> str:
        """Read the first line of a small file, or return an empty string if the file is empty."""
        text = getattr(self._jvm, "java.io.InputStreamReader")(
            self._fs.open(self._path), "UTF-8"
        )
        with closing(getattr(self._jvm, "java.io.BufferedReader")(text)) as reader:
            return reader.readLine() or ""

    def write_line(self, line: str = "") -> None:
        """Create or replace a one-line file."""
        with closing(self._fs.create(self._path, True)) as stream:
            stream.write(bytearray(f"{line}\n".encode()))

    def as_output(self, *allowed_names: str) -> str:
        """Return this path for overwriting, or raise if it holds anything but previous output."""
        if self._fs.isFile(self._path):
            raise InputError(
                f"will not replace {self}: it is a file, and outputs are folders"
            )
        pattern = Location(self.spark, escape_glob(self.path)) / _NON_PART_FILE_GLOB
        for entry in self._fs.globStatus(pattern._path) or []:
            if (name := entry.getPath().getName()) not in allowed_names:
                raise InputError(
                    f"will not replace {self}: {name} is no output of this job"
                )
        return self.path

    def new_child(self, name: str) -> OwnedFolder:
        """Create a subfolder. It must not already exist, so the caller can safely delete it."""
        return OwnedFolder(self.spark, (self / name).path)


class OwnedFolder(Location):
    """A folder created by this process, and the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._fs.mkdirs(self._path)

    def publish(self, name: str, target: Location) -> None:
        """Atomically move a file from this folder to `target`, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename((self / name)._path, target._path):
            raise FileExistsError(target.path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
