"""A thin wrapper around the Hadoop FileSystem API, for any file system the Spark session can access."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A base directory whose methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str = "") -> str:
        return f"{self.path}/{name}" if name else self.path

    def _at(self, name: str):
        return self._hadoop_path(self.path_of(name))

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self.exists(name) and self._files.getFileStatus(self._at(name)).isFile()

    def modified_at(self, name: str) -> int:
        return self._files.getFileStatus(self._at(name)).getModificationTime()

    def count(self, pattern: str) -> int:
        return len(self._files.globStatus(self._at(pattern)) or ())

    def glob(self, pattern: str, subdir: str = "") -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to ``subdir``."""
        depth = pattern.count("/") + 1
        matches = (
            self._files.globStatus(
                self._at(f"{subdir}/{pattern}" if subdir else pattern)
            )
            or ()
        )
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. An existing destination is never overwritten."""
        destination = self._at(new_name)
        if not self._files.exists(destination.getParent()):
            self._files.mkdirs(destination.getParent())
        if self._files.exists(destination) or not self._files.rename(
            self._at(name), destination
        ):
            raise OSError(
                f"cannot move {self.path_of(name)} to {self.path_of(new_name)}"
            )

    def remove(self, name: str) -> None:
        """Recursively delete a path in this directory. Callers must only pass paths they created in this run."""
        if not name:
            raise ValueError("the folder itself is never removed")
        self._files.delete(self._at(name), True)

    def make_until_exit(self, name: str) -> None:
        """Create a subdirectory that is deleted on process exit. ``name`` must be unique to this run."""
        if not name:
            raise ValueError("the folder itself is never removed")
        self._files.mkdirs(self._at(name))
        self._files.deleteOnExit(self._at(name))

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
