"""Directory operations that use the same file systems and credentials as Spark's data reads."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop file system. Intended for listings and small metadata files, not for data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._as_path(self.path).getFileSystem(hadoop_conf)

    def _entry(self, name: str = ""):
        return self._as_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._entry()).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._entry(name))

    def create(self) -> None:
        self._files.mkdirs(self._entry())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._entry())
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def rename(self, name: str, new_name: str) -> None:
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def read_note(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, content: str | bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        self.rename(temp_name, name)
