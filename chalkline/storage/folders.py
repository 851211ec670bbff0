"""File system operations that Spark's readers and writers do not provide."""

from collections.abc import Collection

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system available to the session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own: set[str] = set()

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def holds(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._entry(name))

    def entries(self, name: str = "") -> list[str]:
        """List the entry names directly under this directory or its subdirectory `name`."""
        if not self.holds(name):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(name))
        ]

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_path = self._entry(f"{name}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._entry(name)):
            raise OSError(f"could not create {self.path_of(name)}")

    def move_into(self, subdir: str, name: str) -> None:
        """Move an entry and its contents into a subdirectory."""
        self._files.mkdirs(self._entry(subdir))
        if not self._files.rename(self._entry(name), self._entry(f"{subdir}/{name}")):
            raise OSError(f"could not move {self.path_of(name)}")

    def own(self) -> set[str]:
        """Return the subdirectories claimed by this instance and not yet deleted."""
        return set(self._own)

    def claim(self, name: str) -> str:
        """Claim a subdirectory for writing and return its path. It must not already exist."""
        if self.holds(name):
            raise FileExistsError(self.path_of(name))
        self._own.add(name)
        return self.path_of(name)

    def discard_own(self, keep: Collection[str] = ()) -> None:
        """Delete only the subdirectories claimed by this instance, except those in `keep`."""
        for name in self._own.difference(keep):
            self._files.delete(self._entry(name), True)
            self._own.remove(name)

    def _entry(self, name: str):
        return self._to_path(self.path_of(name))
