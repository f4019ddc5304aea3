"""List files and create marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from dataclasses import dataclass
from hashlib import sha256

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    """A file or folder in a listing."""

    path: str
    is_folder: bool
    size: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def literal_path(path: str) -> str:
    """Escape glob characters so that readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


class Storage:
    """File system operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def is_same(self, path: str, other_path: str) -> bool:
        """Check whether two paths, such as a relative path and a URI, are equal once fully qualified."""
        left, right = (
            fs.makeQualified(hadoop_path)
            for fs, hadoop_path in map(self.locate, (path, other_path))
        )
        return left.equals(right)

    def matches(self, folder: str, pattern: str) -> list[Entry]:
        """List the glob matches under a folder, sorted by path. A missing folder yields an empty list."""
        fs, hadoop_path = self.locate(join_path(literal_path(folder), pattern))
        entries = [
            Entry(status.getPath().toString(), status.isDirectory(), status.getLen())
            for status in fs.globStatus(hadoop_path) or ()
        ]
        return sorted(entries, key=lambda entry: entry.path)

    def can_open(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        try:
            fs.open(hadoop_path).close()
        except Py4JJavaError:
            return False
        return True

    def plain_alias(self, path: str) -> tuple[str, dict[str, str]]:
        """Return an alias path and reader options for a file that Spark skips for its ``_`` or ``.`` prefix.

        The alias is a link in a ViewFs mount table that is defined only in the returned options.
        Tasks read their own byte ranges of the original file, so nothing is copied or written.
        """
        fs, hadoop_path = self.locate(path)
        target_uri = fs.makeQualified(hadoop_path).toUri().toString()
        # Hadoop caches mount tables by name, so each target needs a unique one.
        mount_table = f"vouchline-{sha256(target_uri.encode()).hexdigest()[:32]}"
        return f"viewfs://{mount_table}/file", {
            f"fs.viewfs.mounttable.{mount_table}.link./file": target_uri
        }

    def touch(self, path: str) -> None:
        """Create an empty marker file."""
        fs, hadoop_path = self.locate(path)
        fs.createNewFile(hadoop_path)

    def rename(self, path: str, new_path: str) -> None:
        fs, hadoop_path = self.locate(path)
        if not fs.rename(hadoop_path, self._path_class(new_path)):
            raise OSError(f"could not rename {path} to {new_path}")

    def locate(self, path: str):
        """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path
