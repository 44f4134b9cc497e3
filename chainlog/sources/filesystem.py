"""Basic file and folder operations for any file system that Spark can write to."""

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop FileSystem for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._arrays = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils")
        self._file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder.

        The listing is fetched from the JVM as one string, since a Py4J call per entry would take longer than a batch.
        """
        paths = self._file_util.stat2Paths(self._files.listStatus(self._path(folder)))
        entries = self._arrays.toString(paths)[1:-1].split(
            f",{self._files.getUri().getScheme()}:"
        )
        return sorted(entry.rpartition("/")[2] for entry in entries if entry)

    def create(self, folder: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._files.mkdirs(self._path(folder))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, raising ``OSError`` if the target exists or the rename fails."""
        if self._files.exists(self._path(target)) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot rename {source} to {target}")

    def hide(self, path: str) -> None:
        """Rename a replaced file so that readers skip it. Do nothing if it is already hidden."""
        folder, _, name = path.rpartition("/")
        if self._files.exists(self._path(path)):
            self.rename(path, f"{folder}/_replaced-{name}")

    def delete_scratch(self, folder: str) -> None:
        """Delete a folder immediately, but only if this application registered it with ``delete_on_exit``."""
        if self._files.cancelDeleteOnExit(self._path(folder)):
            self._files.delete(self._path(folder), True)

    def delete_on_exit(self, folder: str) -> None:
        """Register a temporary folder created by this application for deletion on exit."""
        self._files.deleteOnExit(self._path(folder))
