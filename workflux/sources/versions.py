"""Folders whose contents are replaced as a whole.

Every write adds a complete new version ``v=<n>`` next to the old ones and
never over its own input. Spark writes ``_SUCCESS`` only after every task has
committed, so a version without it is an aborted write that readers ignore:
a failed write leaves the previous version current. Readers see the newest
complete version only. Of the versions that one object wrote, it keeps the
last two, so a reader can finish on the one before; it never deletes versions
that others wrote. File operations go through the Hadoop file system of the
path, so the same code runs on a shared cluster store.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import SparkSession

_VERSION = re.compile(r"^v=(\d+)$")


class VersionedFolder:
    """The versions below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._written: list[int] = []

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        return root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), root, jvm.org.apache.hadoop.fs.Path

    def _versions(self, complete: bool = True) -> list[int]:
        fs, root, path = self._fs()
        if not fs.exists(root):
            return []
        found = ((_VERSION.match(s.getPath().getName()), s.getPath()) for s in fs.listStatus(root))
        return sorted(int(m.group(1)) for m, at in found if m and (not complete or fs.exists(path(at, "_SUCCESS"))))

    def current_version(self) -> int | None:
        versions = self._versions()
        return versions[-1] if versions else None

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def replace(self, write: Callable[[str], None]) -> int:
        """Let ``write`` fill the folder of the next version; it becomes current only when complete."""
        v = max(self._versions(complete=False), default=0) + 1
        write(self.path(v))
        self._written.append(v)
        fs, _, path = self._fs()
        for old in self._written[:-2]:
            fs.delete(path(self.path(old)), True)
        self._written = self._written[-2:]
        return v
