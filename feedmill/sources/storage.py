"""Directory operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

DRAFT_PREFIX = "_draft-"

# URIs of the directories written and published by this process.
_published_paths: set[str] = set()


class Location:
    """A file or directory path that can be inspected, created and renamed, but not deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = _hadoop_path(spark, self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def holds(self, pattern: str) -> bool:
        """Return whether any path under this directory matches the glob `pattern`."""
        return bool(self._matches(pattern))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching the glob `pattern`, relative to this directory."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._matches(pattern))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def make_folder(self) -> None:
        if not self._file_system.mkdirs(self._hadoop_path):
            raise OSError(f"cannot create {self.path}")

    def move_to(self, target: "Location") -> None:
        """Atomically rename this path to `target`."""
        if target.exists():
            raise FileExistsError(f"{target.path} was written by another job")
        if not self._file_system.exists(parent := target._hadoop_path.getParent()):
            self._file_system.mkdirs(parent)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def if_written_by_this_run(self) -> "OwnFolder | None":
        """Return this directory as a deletable `OwnFolder` if this process published it."""
        return (
            OwnFolder(self.spark, self.path) if self.uri() in _published_paths else None
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, data: bytes) -> None:
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(data)
        finally:
            stream.close()

    def _matches(self, pattern: str):
        glob = _hadoop_path(self.spark, f"{self.path}/{pattern}")
        return self._file_system.globStatus(glob) or []


class OwnFolder(Location):
    """A directory created by the current run. These are the only paths the library deletes."""

    @classmethod
    def create(cls, spark: SparkSession, parent: str, prefix: str) -> "OwnFolder":
        """Create a directory under `parent`, named `prefix` followed by a UUID."""
        directory = cls(spark, f"{parent}/{prefix}{uuid.uuid4()}")
        directory.make_folder()
        return directory

    def part(self, name: str) -> "OwnFolder":
        return OwnFolder(self.spark, f"{self.path}/{name}")

    def remove(self) -> None:
        _published_paths.discard(self.uri())
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)

    def publish(self, name: str, target: Location) -> "OwnFolder":
        """Atomically rename the child path `name` to `target` and record it as published."""
        (self / name).move_to(target)
        _published_paths.add(target.uri())
        return OwnFolder(self.spark, target.path)

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *_) -> None:
        self.remove()


def draft_folder(parent: Location) -> OwnFolder:
    """Create a staging directory under `parent`. Its name prefix hides it from Spark readers."""
    return OwnFolder.create(parent.spark, parent.path, DRAFT_PREFIX)


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
