"""File system helpers built on the Hadoop FileSystem API, usable wherever Spark can write."""

import hashlib
import uuid
from functools import cached_property
from urllib.parse import urlsplit

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

BATCH_BYTES_SETTING = "spark.feederlake.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 2**40

# Hadoop URI schemes of object stores that implement a folder rename as a file-by-file copy.
_NON_ATOMIC_RENAME_SCHEMES = {
    "cos",
    "cosn",
    "gs",
    "oss",
    "s3",
    "s3a",
    "s3n",
    "swift",
    "wasb",
    "wasbs",
}


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of one micro-batch, in bytes."""
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that limits micro-batch size and never skips files due to age."""
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes(spark), maxFileAge="36500d"
    )


def supports_atomic_rename(spark: SparkSession, path: str) -> bool:
    """Return whether folder renames at this path are atomic, based on its URI scheme."""
    default_fs = spark._jsc.hadoopConfiguration().get("fs.defaultFS")
    scheme = (
        urlsplit(str(path)).scheme
        or urlsplit(spark.conf.get("fs.defaultFS", default_fs)).scheme
    )
    return scheme not in _NON_ATOMIC_RENAME_SCHEMES


class Folder:
    """A folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str, parent: "Folder | None" = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}", self)

    @cached_property
    def _client(self):
        """The Hadoop FileSystem instance and Path class, shared with all child folders."""
        if self._parent:
            return self._parent._client
        path_class = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return path_class(f"{self.path}/").getFileSystem(hadoop_conf), path_class

    def _locate(self, name: str = ""):
        """Return the Hadoop FileSystem and Path for this folder or a named child."""
        fs, path_class = self._client
        return fs, path_class(f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves identically on every executor."""
        fs, hadoop_path = self._locate()
        return fs.makeQualified(hadoop_path).toString()

    def exists(self) -> bool:
        fs, hadoop_path = self._locate()
        return fs.exists(hadoop_path)

    def create(self) -> None:
        fs, hadoop_path = self._locate()
        fs.mkdirs(hadoop_path)

    def size(self) -> int:
        """Return the total size of all files under this folder, in bytes."""
        fs, hadoop_path = self._locate()
        return fs.getContentSummary(hadoop_path).getLength()

    def fingerprint(self) -> str:
        """Return a hash of the path, size and modification time of every file under this path."""
        return hashlib.sha256(repr(sorted(self._files())).encode()).hexdigest()

    def last_modified(self) -> int:
        """Return the latest file modification time under this path, in epoch milliseconds."""
        return max((mtime for _, _, mtime in self._files()), default=0)

    def _files(self) -> list[tuple[str, int, int]]:
        fs, hadoop_path = self._locate()
        files, pending_paths = [], [hadoop_path]
        while pending_paths:
            for status in fs.listStatus(pending_paths.pop()):
                path = status.getPath()
                if status.isDirectory():
                    pending_paths.append(path)
                else:
                    files.append(
                        (path.toString(), status.getLen(), status.getModificationTime())
                    )
        return files

    def _matches(self, pattern: str):
        fs, hadoop_path = self._locate(pattern)
        return fs.globStatus(hadoop_path) or []

    def last_name(self, pattern: str = "*") -> str | None:
        """Return the lexicographically last name matching a glob, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def subfolders(self) -> list[str]:
        """Return the sorted subfolder names, excluding those Spark treats as hidden."""
        return [
            s.getPath().getName() for s in self._matches("[^._]*") if s.isDirectory()
        ]

    def read_text(self, name: str) -> str:
        fs, hadoop_path = self._locate(name)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        fs, hadoop_path = self._locate(name)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: "Folder") -> None:
        """Move this folder to the target path, which must not exist."""
        fs, source_path = self._locate()
        _, target_path = target._locate()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise FileExistsError(f"Cannot move {self.path} to {target.path}")

    def create_with(self, name: str, text: str) -> None:
        """Atomically create this folder with one complete file. The folder must not exist."""
        staging_folder = (
            Folder(self.spark, self.path.rpartition("/")[0]) / f".{uuid.uuid4().hex}"
        )
        staging_folder.write_text(name, text)
        staging_folder.rename_to(self)

    def create_temporary(self) -> None:
        """Create this folder, which must not exist, and mark it for deletion on application exit."""
        fs, hadoop_path = self._locate()
        if fs.exists(hadoop_path):
            raise FileExistsError(self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
