"""Directory listings, renames and small marker files on any file system that Spark can write to."""

import re
import sys
import uuid

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Folder:
    """A directory on a Hadoop file system, which may not exist yet. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._java("hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, in the form Spark uses to report file paths."""
        return self._files.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """List the entries visible to Spark, skipping names that start with `_` or `.`."""
        if not self._files.exists(self._root):
            return []
        statuses = self._files.listStatus(self._root)
        paths = self._java("hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch the listing as one `{path,path}` string to avoid several JVM calls per entry.
        listing = self._java("commons.lang3.ArrayUtils").toString(paths)
        names = f",{listing[1:-1]}".split(f",{self.uri().rstrip('/')}/")[1:]
        return [name for name in names if not name.startswith(("_", "."))]

    def contains(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in a single operation, failing if the destination exists."""
        if self.contains(new_name):
            raise FileExistsError(
                f"{self.path}/{new_name} was written by another process"
            )
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, name: str, text: str = "") -> str:
        """Create a small file if it does not exist, and return the file's contents."""
        if self.contains(name):
            return self.read_text(name)
        temp_name = generate_temp_name()
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)
        return text

    def _java(self, name: str):
        return getattr(self._jvm, f"org.apache.{name}")

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


def get_task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI from `Folder.uri` to a PyArrow file system and path, for use on executors."""
    if uri.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def generate_temp_name() -> str:
    """Generate a unique name that readers ignore, for output that is renamed once complete."""
    return f"_draft-{uuid.uuid4().hex}"


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
