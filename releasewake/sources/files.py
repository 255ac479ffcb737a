"""Hadoop file system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on the file system given by its URI scheme, or on the cluster's default one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a directory exists at this path."""
        return self._system.isDirectory(self._path)

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._system.exists(self._path.suffix(f"/{name}"))

    def overlaps(self, other: "Folder") -> bool:
        """Return whether the two directories are the same or one contains the other."""
        self_uri, other_uri = (
            folder._system.makeQualified(folder._path).toString().rstrip("/") + "/"
            for folder in (self, other)
        )
        return self_uri.startswith(other_uri) or other_uri.startswith(self_uri)

    def entries(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def add_marker(self, name: str) -> None:
        """Create an empty marker file in the directory."""
        self._system.createNewFile(self._path.suffix(f"/{name}"))

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged entry to its final name, which must not already exist."""
        source, target = (
            self._path.suffix(f"/{entry}") for entry in (staging_name, name)
        )
        if self.holds(name) or not self._system.rename(source, target):
            raise FileExistsError(target.toString())

    def hand_over(self, destination: "Folder") -> None:
        """Move the data files into another table directory. A retry moves any remaining files."""
        for name in self.entries():
            source, target = (
                folder._path.suffix(f"/{name}") for folder in (self, destination)
            )
            if not name.startswith(("_", ".")) and not self._system.rename(
                source, target
            ):
                raise OSError(
                    f"Could not move {source.toString()} to {target.toString()}."
                )

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.create()
        self._system.deleteOnExit(self._path)

    def remove_temporary(self) -> None:
        """Delete the directory now. No-op unless this application created it as temporary."""
        if self._system.cancelDeleteOnExit(self._path):
            self._system.delete(self._path, True)
