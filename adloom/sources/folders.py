"""Directory operations on any Hadoop-compatible file system, using the session's credentials."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

# URIs of the directories created by this process, which are the only ones it may delete.
_made_in_this_run: set[str] = set()


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, address: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop.Path
        self._folder = self._path(address)
        self._files = self._folder.getFileSystem(self._settings)
        self.address: str = self._files.makeQualified(self._folder).toString()

    @classmethod
    def new(cls, spark: SparkSession, parent: str, prefix: str) -> Folder:
        """Create an empty directory with a unique name."""
        folder = cls(spark, f"{parent}/{prefix}{uuid.uuid4().hex[:20]}")
        folder.create()
        _made_in_this_run.add(folder.address)
        return folder

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._folder)

    def entries(self) -> list[str]:
        """List entry names by modification time, oldest first."""
        if not self._files.exists(self._folder):
            return []
        listing = sorted(
            (status.getModificationTime(), status.getPath().getName())
            for status in self._files.listStatus(self._folder)
        )
        return [name for _, name in listing]

    def move(self, entry: str, target: str) -> None:
        """Move a directory entry to ``target``, which must not already exist."""
        destination = self._path(target)
        self._files.mkdirs(destination.getParent())
        source = self._path(f"{self.address}/{entry}")
        if self._files.exists(destination) or not self._files.rename(
            source, destination
        ):
            raise OSError(f"could not move {source} to {target}")

    def delete_if_own(self, part: str = "") -> bool:
        """Delete the directory or its subpath ``part``, only if ``new`` created it in this run."""
        if self.address not in _made_in_this_run or ".." in part.split("/"):
            return False
        self._files.delete(self._path(f"{self.address}/{part}"), True)
        return True

    def delete_on_exit(self) -> None:
        """Mark the directory for deletion on application exit if ``new`` created it in this run."""
        if self.address in _made_in_this_run:
            self._files.deleteOnExit(self._folder)


class JsonDocumentStore(Folder):
    """A directory of small JSON documents, each stored as ``<name>.json``."""

    def names(self) -> list[str]:
        """List document names by modification time, oldest first."""
        return [
            name.removesuffix(".json")
            for name in self.entries()
            if name.endswith(".json")
        ]

    def read(self, name: str) -> dict | None:
        """Return the parsed document, or ``None`` if it does not exist."""
        path = self._path(self._folder, f"{name}.json")
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, document: dict) -> None:
        """Write to a temporary file and rename it, so readers never see a partial document."""
        temp_path = self._path(self._folder, f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._path(self._folder, f"{name}.json")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        if self._files.exists(target_path):
            self._rename_over(temp_path, target_path)
        elif not self._files.rename(temp_path, target_path):
            raise OSError(f"could not create {target_path}")

    def _rename_over(self, temp_path, target_path) -> None:
        rename_enum = getattr(self._hadoop, "Options$Rename")
        rename_options = self._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        context.rename(temp_path, target_path, rename_options)
