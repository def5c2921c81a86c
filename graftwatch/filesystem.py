"""A thin wrapper around the Hadoop FileSystem API, for any file system that Spark is configured to access."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder, resolved in the same way as the paths given to Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the full URI of an existing path with mount points resolved, e.g. ``hdfs://cluster/exports``."""
        return self._fs.resolvePath(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._hadoop_path).isDirectory()

    def names(self, folders_only: bool = False) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._fs.listStatus(self._hadoop_path)
        return sorted(
            entry.getPath().getName()
            for entry in entries
            if not folders_only or entry.isDirectory()
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file. Fails if the file already exists."""
        stream = self._fs.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._fs.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"Cannot move {self.path} to {target.path}")

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subfolder."""
        return OwnFolder(self, prefix)


class OwnFolder(Location):
    """A folder created by this process, and therefore the only kind of location it is allowed to delete."""

    def __init__(self, parent: Location, prefix: str) -> None:
        self.name = f"{prefix}-{uuid4().hex[:12]}"
        super().__init__(parent.spark, f"{parent.path.rstrip('/')}/{self.name}")
        self._fs.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)
