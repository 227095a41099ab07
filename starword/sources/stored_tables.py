"""Parquet tables updated through named steps, each of which is applied exactly once.

Each step writes a new directory, ``<number>.<kind>.<step>.<attempt>``, and is committed when Spark
writes its success marker. Commits are therefore atomic and idempotent: an interrupted step leaves
the table unchanged, and a replayed step is skipped. Nothing is renamed or deleted. A table supports
a single writer and any number of concurrent readers.
"""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, dropwhile, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starword.operators.ranking import rows_at_max
from starword.operators.rows import union_shards
from starword.runtime.filesystem import SUCCESS_MARKER, glob, join_path
from starword.runtime.sizing import estimated_bytes, fits_broadcast
from starword.sources.sinks import SUCCESS_MARKER_OPTIONS, is_output_complete

SNAPSHOT = "snapshot"
CHANGES = "changes"
STEP_NAME_PATTERN = re.compile(r"[A-Za-z0-9_-]+")


class _Commit(NamedTuple):
    number: int
    kind: str
    folder: str

    @classmethod
    def of(cls, folder: str) -> "_Commit":
        number, kind, *_ = posixpath.basename(folder).split(".")
        return cls(int(number), kind, folder)


@dataclass(frozen=True)
class _CommitLogTable:
    spark: SparkSession
    path: str
    schema: str

    def has_applied(self, step: str) -> bool:
        """Return whether the named step has been committed."""
        if not STEP_NAME_PATTERN.fullmatch(step):
            raise ValueError(
                f"a step is named by letters, digits, '_' and '-', not by {step!r}"
            )
        return any(
            glob(self.spark, join_path(self.path, f"*.*.{step}.*", SUCCESS_MARKER))
        )

    def _commits(self) -> Iterator[_Commit]:
        """Lazily yield commits, newest first. The log is long and most callers need only a few."""
        folders = glob(
            self.spark, join_path(self.path, "[0-9]*.*.*.*"), descending=True
        )
        commits = (
            _Commit.of(folder)
            for folder in folders
            if is_output_complete(self.spark, folder)
        )
        for commit, previous in pairwise(chain(commits, [None])):
            if previous and previous.number == commit.number:
                raise RuntimeError(f"two writers changed {self.path} at the same time")
            yield commit

    def _scan(self, commits: Iterable[_Commit]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *[commit.folder for commit in commits]
        )

    def _commit(self, step: str, kind: str, df: DataFrame) -> None:
        if self.has_applied(step):
            return
        number = next((commit.number for commit in self._commits()), 0) + 1
        folder = join_path(self.path, f"{number:010d}.{kind}.{step}.{uuid.uuid4().hex}")
        fields = StructType.fromDDL(self.schema).fields
        typed_df = df.select(
            *[col(field.name).cast(field.dataType) for field in fields]
        )
        typed_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(folder)


@dataclass(frozen=True)
class AppendTable(_CommitLogTable):
    """An append-only table."""

    def read(self) -> DataFrame:
        """Return the rows of all committed steps."""
        return self._scan(self._commits())

    def append(self, step: str, df: DataFrame) -> None:
        """Append rows, unless this step has already been applied."""
        self._commit(step, CHANGES, df)


@dataclass(frozen=True)
class KeyedTable(_CommitLogTable):
    """A table that merges rows by key, using null-safe key comparison.

    ``combine`` reduces rows with the table's schema to the merged rows for each key. It must treat
    keys independently and be associative. Without it, a merge is an upsert: the incoming rows
    replace all existing rows with the same key.

    Large tables use merge-on-read: a merge writes only a delta, without reading or rewriting stored
    data, and reads apply the deltas to the latest snapshot. After ``max_changes`` deltas, the next
    merge compacts the table into a new snapshot. A table of up to ``rewrite_bytes`` is rewritten
    as a snapshot on every merge.
    """

    keys: tuple[str, ...]
    combine: Callable[[DataFrame], DataFrame] | None = None
    max_changes: int = 16
    rewrite_bytes: int = 1024 * 1024

    def read(self) -> DataFrame:
        """Return the current rows of the table."""
        live_commits = self._live_commits()
        if len(live_commits) <= 1:
            return self._scan(live_commits)
        changed_keys = self._scan(live_commits[1:]).select(*self.keys)
        if not fits_broadcast(changed_keys):
            return self._fold(self._versions(live_commits))
        unchanged_df = self._by_key(
            self._scan(live_commits[:1]), changed_keys, "left_anti"
        )
        return unchanged_df.unionByName(self.read_keys_of(changed_keys))

    def read_keys_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``keys_df``."""
        versions = self._versions(self._live_commits())
        matched_dfs = [
            self._by_key(version, keys_df, "left_semi") for version in versions
        ]
        return self._fold(matched_dfs) if matched_dfs else self._scan([])

    def replace(self, step: str, df: DataFrame) -> None:
        """Overwrite the table with a new snapshot, unless this step has already been applied."""
        self._commit(step, SNAPSHOT, df)

    def merge(self, step: str, df: DataFrame) -> None:
        """Merge rows into the table, unless this step has already been applied."""
        live_commits = self._live_commits()
        stored_df = self._scan(live_commits)
        df = df.select(*stored_df.columns)
        if (
            0 < len(live_commits) <= self.max_changes
            and estimated_bytes(stored_df) > self.rewrite_bytes
        ):
            self._commit(step, CHANGES, self._fold([df]))
        else:
            self.replace(step, self._fold([*self._versions(live_commits), df]))

    def superseded_folders(self) -> list[str]:
        """Return the commit directories that precede the latest snapshot.

        A retention job may delete their data files, but must keep their success markers for as
        long as their steps could be replayed.
        """
        snapshot_and_older = dropwhile(
            lambda commit: commit.kind != SNAPSHOT, self._commits()
        )
        return [commit.folder for commit in snapshot_and_older][1:]

    def _live_commits(self) -> list[_Commit]:
        """Return the latest snapshot followed by the deltas committed after it."""
        live_commits = []
        for commit in self._commits():
            live_commits.insert(0, commit)
            if commit.kind == SNAPSHOT:
                break
        return live_commits

    def _versions(self, commits: list[_Commit]) -> list[DataFrame]:
        """Read one DataFrame per commit, or a single DataFrame if commit order does not matter."""
        if self.combine and commits:
            return [self._scan(commits)]
        return [self._scan([commit]) for commit in commits]

    def _fold(self, versions: list[DataFrame]) -> DataFrame:
        """Merge versions, given oldest first, into the current rows for each key."""
        if self.combine:
            return self.combine(union_shards(*versions)).select(*versions[0].columns)
        if len(versions) == 1:
            return versions[0]
        versioned_dfs = [
            df.withColumn("_version", lit(n)) for n, df in enumerate(versions)
        ]
        return rows_at_max(union_shards(*versioned_dfs), "_version", self.keys).drop(
            "_version"
        )

    def _by_key(self, stored_df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        other_keys = other_df.select(
            *[col(key).alias(f"_other_{key}") for key in self.keys]
        )
        join_condition = [
            col(key).eqNullSafe(col(f"_other_{key}")) for key in self.keys
        ]
        return stored_df.join(other_keys, join_condition, how)
