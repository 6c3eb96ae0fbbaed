"""Parquet table upserts whose cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from cohortmill.extract import ROW_SEQ
from cohortmill.operators.relational import deduplicate, union_all
from cohortmill.sources import files
from cohortmill.sources.parquet import read_by_site, write_by_site
from cohortmill.sources.versions import Version, VersionedFolder

# Prefixes for a version's kind, followed by the batch ID or the number of the first version it supersedes.
_BATCH, _MERGED = "batch", "merged"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per `key`, stored as batches that are periodically compacted.

    Keys must not be null. Deduplication keeps the first row per key according to `order`. This depends only on row
    values, so batches can arrive in any order and reloading a batch is idempotent.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    order: Column | str = ROW_SEQ
    by_site: bool = False
    max_parts: int = 16

    @property
    def n_writes(self) -> int:
        """The latest committed version number, which increases with every write; 0 before the first."""
        return max(
            (version.number for version in self._versions.committed()), default=0
        )

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch. Streaming callers pass `batch_id` so that replayed batches are skipped."""
        kind = _BATCH if batch_id is None else f"{_BATCH}{batch_id}"
        if batch_id is None or not any(
            version.kind == kind for version in self._versions.committed()
        ):
            self._write(self._winners(df), kind)
        if len(parts := self._parts()) > self.max_parts:
            self._merge(self._newest_of_like_size(parts))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which must have one row per key."""
        self._write(df, f"{_MERGED}0")

    def read(self) -> DataFrame:
        """Read the table with all batches applied. Only base rows whose keys appear in later parts are shuffled."""
        if not (parts := self._parts()):
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        return self._applied(parts)

    def compact(self) -> None:
        """Compact all parts into one, with few files per site, so that `read` becomes a plain scan."""
        if len(parts := self._parts()) > 1:
            self._merge(parts)

    @property
    def _versions(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path)

    def _parts(self) -> list[Version]:
        """Return the versions not superseded by a merged version, oldest first."""
        parts = []
        for version in self._versions.committed():
            if version.kind.startswith(_MERGED):
                parts = [
                    part
                    for part in parts
                    if part.number < int(version.kind.removeprefix(_MERGED))
                ]
            parts.append(version)
        return parts

    def _newest_of_like_size(self, parts: list[Version]) -> list[Version]:
        """Select the newest parts for size-tiered compaction, falling back to the last two.

        An older part is rewritten only once the newer parts together reach its size, so each rewrite at least
        doubles it.
        """
        sizes = [files.total_bytes(self.spark, part.path) for part in parts]
        candidate_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return parts[next(candidate_indices, -2) :]

    def _applied(self, parts: list[Version]) -> DataFrame:
        base_df, *update_dfs = (self._read(part.path) for part in parts)
        if not update_dfs:
            return base_df
        updates_df = union_all(update_dfs)
        matched_df, unmatched_df = (
            base_df.join(updates_df, list(self.key), how)
            for how in ("left_semi", "left_anti")
        )
        return union_all(
            [self._winners(union_all([updates_df, matched_df])), unmatched_df]
        )

    def _merge(self, parts: list[Version]) -> None:
        self._write(self._applied(parts), f"{_MERGED}{parts[0].number}", rebalance=True)

    def _winners(self, df: DataFrame) -> DataFrame:
        return deduplicate(df, self.key, self.order)

    def _read(self, path: str) -> DataFrame:
        return (
            read_by_site(self.spark, path)
            if self.by_site
            else self.spark.read.parquet(path)
        )

    def _write(self, df: DataFrame, kind: str, rebalance: bool = False) -> None:
        with self._versions.new_version(kind=kind) as version_dir:
            if self.by_site:
                write_by_site(df, version_dir, rebalance=rebalance)
            else:
                df.write.parquet(version_dir)
