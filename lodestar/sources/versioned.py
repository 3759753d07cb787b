"""Tables kept as a sequence of immutable Parquet versions.

Plain Parquet has no MERGE, and overwriting a path that the same plan reads
deletes the input before it is consumed. A merge therefore reads the current
version and writes the next one into a new folder. A version counts only once
Spark's commit protocol has written its ``_SUCCESS`` marker, so a job stopped
half-way leaves the table exactly as it was; the rerun writes a fresh version.
A run id, when given, makes a repeated run a no-op. The ids of all runs that a
version holds are written before its rows and count only once the version is
committed, so a table and its runs can never disagree.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from lodestar.session import list_dir, path_exists, read_text_file, write_text_file

_VERSION = re.compile(r"^v=(\d{8})$")


class VersionedTable:
    """A table folder holding numbered versions; the newest committed one is the table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        return sorted(int(m.group(1)) for n in list_dir(self.spark, self.root) if (m := _VERSION.match(n)))

    def _folder(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def committed_versions(self) -> list[int]:
        return [v for v in self._versions() if path_exists(self.spark, f"{self._folder(v)}/_SUCCESS")]

    def current_version(self) -> int | None:
        done = self.committed_versions()
        return done[-1] if done else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, version: int | None = None) -> DataFrame:
        """The newest version, or the given one."""
        version = version or self.current_version()
        if version is None:
            raise FileNotFoundError(f"table {self.root} has no committed version")
        return self.spark.read.parquet(self._folder(version))

    def _runs_file(self, version: int) -> str:
        return f"{self.root}/_runs/{version:08d}"

    def runs(self) -> list[str]:
        """Ids of all runs that the table holds, in the order they were applied."""
        version = self.current_version()
        text = read_text_file(self.spark, self._runs_file(version)) if version is not None else None
        return (text or "").splitlines()

    def run_done(self, run_id: str) -> bool:
        return run_id in self.runs()

    def write(self, df: DataFrame, run_id: str | list[str] | None = None, partition_by: list[str] | None = None,
              again: bool = False) -> int | None:
        """Write ``df`` as the next version, holding the run or runs of ``run_id``.

        Returns the version, or None when all those runs are in the table
        already; ``again`` writes it all the same.
        """
        run_ids = [run_id] if isinstance(run_id, str) else run_id or []
        before = self.runs()
        if run_ids and not again and set(run_ids) <= set(before):
            return None
        existing = self._versions()
        version = (existing[-1] + 1) if existing else 1
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        write_text_file(self.spark, self._runs_file(version), "\n".join(dict.fromkeys(before + run_ids)))
        writer.parquet(self._folder(version))
        return version
