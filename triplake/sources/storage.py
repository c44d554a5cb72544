"""Folder operations on the cluster's file system, and the job workspace.

Moves and listings go through Hadoop's ``FileSystem`` API of the running session, so
they work on HDFS, object stores and local disks alike. Only metadata passes through
the driver; rows are always written by Spark tasks.

Jobs that store tables work under the shared folder named by the session's
``spark.checkpoint.dir``; each run takes a fresh sub-folder of its own.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``, else from the context's checkpoint folder. In
    local mode with neither, a fresh temporary folder is used (one machine runs every
    task); on a cluster that is an error. The context's checkpoint folder is set to the
    same place when it has none, so ``DataFrame.checkpoint`` works too.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="triplake-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    if root.startswith("file:") and Files(spark).qualified("/").startswith("file:"):
        # The default file system is the local one: the plain path names the same place and suits local tools.
        root = "/" + root[len("file:"):].lstrip("/")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` under the checkpoint root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/triplake/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


@functools.lru_cache(maxsize=4)
def _java_classes(jvm) -> tuple:
    """Hadoop's path and stream helpers; finding a Java class by name takes several calls, so it is done once."""
    return jvm.org.apache.hadoop.fs.Path, jvm.org.apache.commons.io.IOUtils


class Files:
    """Thin access to the Hadoop file system behind a path."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._path, self._streams = _java_classes(spark.sparkContext._jvm)
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def qualified(self, path: str) -> str:
        """``path`` with its scheme, as Spark resolves it: a plain path lies on the default file system."""
        return str(self._fs(path).makeQualified(self._path(path)).toString())

    def status(self, path: str) -> tuple[int | None, int | None]:
        """Bytes and time of change in milliseconds of a file, None if there is none."""
        if not self.exists(path):
            return None, None
        found = self._fs(path).getFileStatus(self._path(path))
        return int(found.getLen()), int(found.getModificationTime())

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> None:
        """Move ``src`` to ``dst`` (whose parent is created); fails loudly when refused."""
        fs = self._fs(src)
        parent = self._path(dst).getParent()
        if parent is not None:
            fs.mkdirs(parent)
        if not fs.rename(self._path(src), self._path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def delete(self, path: str) -> None:
        """Remove a folder this library created in the same run (its staging)."""
        self._fs(path).delete(self._path(path), True)

    def children(self, path: str) -> list[str]:
        """Names of the entries directly under ``path`` (empty when it does not exist)."""
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs(path).listStatus(self._path(path))]

    def data_files(self, path: str) -> list[str]:
        """Data files (not markers or hidden files) anywhere under ``path``."""
        return [p for p, _ in self.data_file_sizes(path)]

    def data_file_sizes(self, path: str) -> list[tuple[str, int]]:
        """(file, bytes) of the data files anywhere under ``path``, from the listing."""
        if not self.exists(path):
            return []
        out = []
        it = self._fs(path).listFiles(self._path(path), True)
        while it.hasNext():
            status = it.next()
            p = status.getPath()
            name = p.getName()
            if not name.startswith(("_", ".")) and "/_" not in p.toString().split(path, 1)[-1]:
                out.append((p.toString(), int(status.getLen())))
        return out

    def total_bytes(self, path: str) -> int:
        """Size of all files under ``path``, hidden ones and those of unfinished writes included."""
        return int(self._fs(path).getContentSummary(self._path(path)).getLength())

    def write_text(self, path: str, text: str) -> None:
        out = self._fs(path).create(self._path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str | None:
        """Content of a small text file, or None when it does not exist."""
        if not self.exists(path):
            return None
        stream = self._fs(path).open(self._path(path))
        try:
            return self._streams.toString(stream, "UTF-8")
        finally:
            stream.close()

    def modified_ms(self, path: str) -> int:
        return int(self._fs(path).getFileStatus(self._path(path)).getModificationTime())
