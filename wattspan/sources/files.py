"""Small-file operations that use the session's Hadoop config to support any URI Spark can read."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# URIs of the directories owned by this process. Deletes are restricted to these directories.
_own_folders: set[str] = set()


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._make_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names matching a glob, or an empty list if the directory is missing."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def create(self) -> str:
        """Create the directory if it is missing and return its fully qualified URI."""
        self._files.mkdirs(self._path)
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def new_name(self, prefix: str) -> str:
        """Generate a unique subdirectory name and register it as owned, allowing later deletion."""
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        _own_folders.add(self._uri(name))
        return name

    def owns(self, name: str) -> bool:
        return self._uri(name.split("/")[0]) in _own_folders

    def remove_own(self, name: str) -> bool:
        """Delete a directory registered by ``new_name``, or one of its subdirectories.

        For any other path, return False without deleting it.
        """
        removed = self.owns(name) and self._files.delete(self._child(name), True)
        _own_folders.discard(self._uri(name))
        return removed

    def rename_own(self, name: str, target_name: str) -> None:
        """Rename a directory registered by ``new_name``, failing if the target already exists."""
        _own_folders.remove(self._uri(name))
        source = self._child(name)
        target = self._child(target_name)
        if self.contains(target_name) or not self._files.rename(source, target):
            raise FileExistsError(
                f"another writer has created {self._uri(target_name)}"
            )
        _own_folders.add(self._uri(target_name))

    def contains(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.contains(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(
                f"another writer has created {self._child(name).toString()}"
            )

    def _uri(self, name: str) -> str:
        return self._files.makeQualified(self._child(name)).toString()

    def _child(self, name: str):
        return self._make_path(self._path, name)
