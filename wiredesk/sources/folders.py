"""Folder operations for any Hadoop-compatible file system."""

from __future__ import annotations

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A path wrapper with file system operations that Spark's reader and writer do not provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def partitions(self, column: str) -> dict[str, Folder]:
        """Return the ``<column>=<value>`` subfolders, keyed by partition value."""
        prefix = f"{column}="
        return {
            n.removeprefix(prefix): self / n
            for n in self.names()
            if n.startswith(prefix)
        }

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        # Concatenate in the JVM, as one Py4J call per entry would be slow for a long-lived table.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(line.rpartition("/")[2] for line in listing.splitlines())

    def create(self) -> None:
        """Create the folder and its parents."""
        file_system, path = self._resolve()
        if not file_system.mkdirs(path):
            raise OSError(f"could not create {self.path}")

    def write_file(self, name: str, content: bytes) -> str:
        """Write a new small file into the folder and return its full URI."""
        file_system, path = (self / name)._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return (self / name).uri

    def rename_to(self, target: Folder) -> None:
        """Move the folder to ``target``, which must not already exist."""
        file_system, source = self._resolve()
        _, destination = target._resolve()
        if file_system.exists(destination):
            raise FileExistsError(target.path)
        file_system.mkdirs(destination.getParent())
        if not file_system.rename(source, destination):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._spark._jvm, class_name)

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path
