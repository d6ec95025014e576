"""File system operations that Spark's readers and writers do not provide."""

from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system available to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def children(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern relative to this directory."""
        return [status.getPath().toString() for status in self._matches(pattern) or []]

    def has_data(self) -> bool:
        """Return whether the directory contains any entries visible to Spark's readers."""
        return bool(self._matches("[^_.]*"))

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def mark(self, marker: str) -> None:
        """Create an empty marker file, creating the directory if needed."""
        self._files.create((self / marker)._hadoop_path, True).close()

    def write_file(self, name: str, content: bytes) -> "Folder":
        """Write a small file to this directory and return its path."""
        file = self / name
        stream = self._files.create(file._hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
        return file

    def is_marked(self, marker: str) -> bool:
        return (self / marker).exists()

    def counter(self, name: str) -> int:
        """Return the value last stored under ``name`` by :meth:`set_counter`, or 0 if unset."""
        return max(
            (int(path.rpartition("_")[2]) for path in self.glob(f"_{name}_*")),
            default=0,
        )

    def set_counter(self, name: str, value: int) -> None:
        """Store a positive integer in a marker file's name, using a single create or rename."""
        if not (current_value := self.counter(name)):
            self.mark(f"_{name}_{value}")
        elif current_value != value:
            (self / f"_{name}_{current_value}").move_to(self / f"_{name}_{value}")

    def move_to(self, target: "Folder") -> None:
        """Rename this directory or marker file to ``target``, which must not already exist."""
        self._files.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _matches(self, pattern: str):
        return self._files.globStatus((self / pattern)._hadoop_path)
