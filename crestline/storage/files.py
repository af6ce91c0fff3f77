"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted, non-hidden entry names in a subfolder, or [] if it does not exist."""
        folder = self._at(subfolder)
        if self.is_file("") or not self._fs.exists(folder):
            return []
        names = (status.getPath().getName() for status in self._fs.listStatus(folder))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def is_file(self, name: str) -> bool:
        """Return whether an entry exists and is a file."""
        return self._fs.isFile(self._at(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        target = self._at(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._at(name), target):
            raise FileExistsError(
                f"{self.path}/{new_name} was created by another writer"
            )

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. The file must not already exist."""
        staging_path = f"_drafts/{uuid4().hex}"
        stream = self._fs.create(self._at(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(staging_path, name)


class TemporaryFolder(Folder):
    """A uniquely named temporary folder that is deleted when the Spark application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/crestline-{uuid4().hex}")
        self._fs.mkdirs(self._at(""))
        self._fs.deleteOnExit(self._at(""))

    def discard(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._at(""), True)
        self._fs.cancelDeleteOnExit(self._at(""))
