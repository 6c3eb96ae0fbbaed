"""Atomically replace a multi-file dataset by writing a new folder and then marking it as committed.

Spark's overwrite mode deletes before it writes, so a job that fails in between leaves nothing readable, and it
cannot replace several tables atomically. This module never deletes data. Old versions stay available to the runs that
used them until the storage's retention policy removes them. Each folder assumes a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from cohortmill.sources import files

FULL = "full"

_COMMIT_MARKER = "_COMMITTED"


class Version(NamedTuple):
    number: int
    kind: str
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of versions named `v<number>-<kind>-<random>`. Only committed versions are visible to readers."""

    spark: SparkSession
    path: str

    def committed(self) -> list[Version]:
        """List the committed versions, oldest first."""
        versions = []
        for marker in files.glob_paths(self.spark, self.path, f"v*/{_COMMIT_MARKER}"):
            folder_name = marker.split("/")[-2]
            number, kind, _ = folder_name.removeprefix("v").split("-")
            versions.append(Version(int(number), kind, f"{self.path}/{folder_name}"))
        return versions

    def has(self, number: int) -> bool:
        return self.path_of(number) is not None

    def path_of(self, number: int) -> str | None:
        """Return the path of a version, or None if it is not committed."""
        markers = files.glob_paths(
            self.spark, self.path, f"v{number:09d}-*/{_COMMIT_MARKER}"
        )
        return f"{self.path}/{markers[0].split('/')[-2]}" if markers else None

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.committed()
        if not versions:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return versions[-1].path

    @contextmanager
    def new_version(self, number: int | None = None, kind: str = FULL) -> Iterator[str]:
        """Yield a new folder to write to, and commit it if the block exits without an error.

        Streaming jobs pass their batch id as `number`, so that `has` can detect a replayed batch.
        """
        if number is None:
            number = (
                max((version.number for version in self.committed()), default=0) + 1
            )
        folder = f"{self.path}/v{number:09d}-{kind}-{uuid.uuid4().hex[:8]}"
        yield folder
        files.write_text(self.spark, f"{folder}/{_COMMIT_MARKER}", "")
