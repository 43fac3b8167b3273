"""File and directory operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing
from pathlib import Path

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper that resolves paths relative to a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.root = self._files.makeQualified(self._new_path(root)).toString()

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    def mounted(self) -> Path | None:
        """Return the root as a local path if it is on a local or mounted file system, otherwise None."""
        uri = self._new_path(self.root).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match ``pattern``."""
        statuses = self._files.globStatus(self._new_path(self.path(pattern))) or []
        return [
            status.getPath().toString().removeprefix(self.root + "/")
            for status in statuses
        ]

    def touch(self, relative_path: str) -> None:
        """Create an empty file, failing if it exists."""
        self._files.create(self._new_path(self.path(relative_path)), False).close()

    def exists(self, relative_path: str) -> bool:
        return self._files.exists(self._new_path(self.path(relative_path)))

    def publish(self, relative_path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        target_path = self._new_path(self.path(relative_path))
        temp_path = self._new_path(
            target_path.getParent(), f".{target_path.getName()}.draft"
        )
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self._files.rename(temp_path, target_path):
            raise OSError(f"Could not create {self.path(relative_path)}")

    def read_text(self, relative_path: str) -> str:
        with closing(
            self._files.open(self._new_path(self.path(relative_path)))
        ) as stream:
            return bytes(stream.readAllBytes()).decode()

    def make_folder(self, relative_path: str) -> None:
        self._files.mkdirs(self._new_path(self.path(relative_path)))

    def remove(self, relative_path: str) -> None:
        self._files.delete(self._new_path(self.path(relative_path)), True)
