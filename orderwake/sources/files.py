"""Basic file system operations for any storage that Spark can read."""

from __future__ import annotations

import threading
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_rename_lock = threading.Lock()


class Folder:
    """A Hadoop ``FileSystem`` path. Methods take a ``name`` relative to it, which defaults to the path itself."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._path(name))

    def is_file(self, name: str = "") -> bool:
        return self._files.isFile(self._path(name))

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files, including those in subfolders."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        entries = self._files.listStatus(self._root) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def visible_names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries that Spark's readers skip."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._path(name))) as file:
            return file.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        with closing(self._files.create(self._path(name))) as file:
            file.write(text.encode())

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` rather than overwriting the destination."""
        with _rename_lock:
            renamed = not self.exists(new_name) and self._files.rename(
                self._path(name), self._path(new_name)
            )
        # If another process created the destination folder after the check, Hadoop moved the entry inside it.
        nested_name = f"{new_name}/{name.rpartition('/')[2]}"
        if renamed and not self.is_file(new_name) and self.exists(nested_name):
            renamed = False
            self._files.rename(self._path(nested_name), self._path(name))
        if not renamed:
            raise FileExistsError(
                f"another job wrote {self._path(new_name).toString()} first"
            )

    def remove(self, name: str) -> None:
        """Recursively delete an entry that the caller created. The folder itself is never deleted."""
        if not name:
            raise ValueError("name an entry of the folder")
        self._files.delete(self._path(name), True)

    def _path(self, name: str) -> JavaObject:
        return self._root.suffix(f"/{name}") if name else self._root
