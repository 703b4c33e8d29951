"""File system metadata operations that Spark's readers and writers don't provide.

They use the session's Hadoop configuration, so they work on any location Spark can access.
None of them delete or overwrite data.
"""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = str(location).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._hadoop_path(f"{self.location}/{name}")

    @property
    def uri(self) -> str:
        """Fully qualified URI, using the session's default file system if no scheme was given."""
        return self._files.makeQualified(self._path("")).toUri().toString()

    def split(self) -> tuple[str | None, str]:
        """Return the parent location (``None`` for the root) and this folder's name."""
        path = self._files.makeQualified(self._path(""))
        return None if path.isRoot() else path.getParent().toString(), path.getName()

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._files.exists(self._path(name))

    def create(self) -> None:
        """Create the folder if it doesn't exist."""
        self._files.mkdirs(self._path(""))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it doesn't exist."""
        if not self.exists(subfolder):
            return []
        entries = self._files.listStatus(self._path(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder, raising ``FileExistsError`` if the target already exists."""
        target = self._path(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._path(name), target
        ):
            raise FileExistsError(
                f"another writer has created {self.location}/{new_name}"
            )
