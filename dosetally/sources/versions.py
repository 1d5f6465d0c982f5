"""Versioned table storage with atomic commits, so that a job can be interrupted at any point and rerun.

Each write goes to a new subfolder and becomes visible only once a marker of the same name exists in ``_commits``.
Nothing is overwritten or deleted: concurrent readers are unaffected, and a failed rerun leaves the previous
output in place. Subfolders older than the latest full snapshot are no longer read and can be expired by
the storage's retention policy. Only one job may write to a folder at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from dosetally.workspace import list_names, write_text

FULL = "full"
CHANGES = "changes"


class Version(NamedTuple):
    """A committed write: a full snapshot if ``kind`` is :data:`FULL`, otherwise a delta."""

    number: int
    kind: str
    folder: str


class VersionedFolder:
    """The commit log of the versions stored under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def live(self, before: int | None = None) -> list[Version]:
        """Return the latest full snapshot and subsequent deltas, in order, among versions below ``before``."""
        versions: dict[int, Version] = {}
        for name in list_names(self.spark, f"{self.path}/_commits"):
            number, kind, _ = name.split("-")
            if before is not None and int(number) >= before:
                break
            if kind == FULL:
                versions.clear()
            versions[int(number)] = Version(int(number), kind, f"{self.path}/{name}")
        return list(versions.values())

    def next_number(self) -> int:
        """Return the next version number, or 0 if nothing has been committed."""
        return max((version.number + 1 for version in self.live()), default=0)

    @contextmanager
    def commit(self, kind: str = FULL, number: int | None = None) -> Iterator[str]:
        """Yield a new version folder to write to, and commit it on success.

        If a ``number`` is committed twice, as when a stream retries its last batch, only one commit is used.
        """
        name = f"{self.next_number() if number is None else number:010d}-{kind}-{uuid.uuid4().hex[:12]}"
        yield f"{self.path}/{name}"
        write_text(self.spark, f"{self.path}/_commits/{name}")
