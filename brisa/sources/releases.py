"""Atomic publishing of Spark output using versioned manifests.

Overwriting Parquet in place deletes the old files before the new ones are complete, so a failure
mid-write loses data. Instead, Spark always writes to a new directory, and a small manifest then lists
the current directories for each day::

    aq_measurements/
        00000001-5f0c2a9e/dt=2024-01-15/part-*.parquet
        00000002-b71d33c4/dt=2024-01-15/part-*.parquet
        _releases/00000002.json

A job that fails before committing its manifest has no visible effect, and readers keep the snapshot
they started with. Nothing is deleted or overwritten, so each manifest takes the next release number.
Only the current release can be read; :meth:`Releases.superseded` lists the directories that a
retention policy may delete.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# The partition column, and the manifest key for rows without a date.
DAY_PARTITION_COLUMN = "dt"
UNDATED = "undated"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job published during this write. Nothing was committed; retry the job."""


@dataclass(frozen=True)
class Release:
    """A snapshot manifest: directories by ISO date, their schema and a writer-defined ``mark``."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    schema: dict[str, Any] | None = None
    mark: int = 0


class Releases:
    """Manages the releases of one table or document collection on any Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._at = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._seen: Release | None = None

    def current(self) -> Release:
        """Return the latest release, or an empty one numbered 0 if nothing has been published."""
        release = self._seen or self._latest_listed()
        while self._files.exists(
            next_manifest_path := self._pointer(release.number + 1)
        ):
            release = self._load(next_manifest_path)
        self._seen = release
        return release

    def paths(self, release: Release, days: Iterable[str] | None = None) -> list[str]:
        """Return a release's data directories, optionally filtered to ``days``."""
        selected_days = release.folders if days is None else set(days)
        return [
            f"{self.path}/{folder}"
            for day in sorted(selected_days)
            for folder in release.folders.get(day, ())
        ]

    def publish(
        self,
        base_release: Release,
        days_to_replace: Iterable[str],
        write_fn: Callable[[str], None] | None,
        **changes: Any,
    ) -> list[str]:
        """Write a new directory with ``write_fn`` and commit a release that replaces ``days_to_replace``.

        Other day partitions keep their existing directories, and any new data for them is appended.
        Returns the days that were written.
        """
        replaced_days = set(days_to_replace)
        release_number = base_release.number + 1
        folders = {
            day: list(dir_names)
            for day, dir_names in base_release.folders.items()
            if day not in replaced_days
        }
        new_partitions = (
            self._written(f"{release_number:08d}-{uuid.uuid4().hex[:8]}", write_fn)
            if write_fn
            else {}
        )
        for day, dir_name in new_partitions.items():
            folders.setdefault(day, []).append(dir_name)
        self._store(
            replace(base_release, number=release_number, folders=folders, **changes)
        )
        log.info(
            "published release %d of %s, with %d new folders",
            release_number,
            self.path,
            len(new_partitions),
        )
        return sorted(new_partitions)

    def superseded(self) -> list[str]:
        """Return the directories referenced by previous releases but not by the current one."""
        current = self.current()
        previous_releases = (
            self._load(self._pointer(number)) for number in range(1, current.number)
        )
        return sorted(
            {path for release in previous_releases for path in self.paths(release)}
            - set(self.paths(current))
        )

    def _written(
        self, dir_name: str, write_fn: Callable[[str], None]
    ) -> dict[str, str]:
        write_fn(f"{self.path}/{dir_name}")
        partitions = {}
        for file_status in self._files.listStatus(self._at(f"{self.path}/{dir_name}")):
            child_name = file_status.getPath().getName()
            if child_name.startswith("part-"):
                return {UNDATED: dir_name}
            if "=" in child_name:
                day = child_name.partition("=")[2]
                partitions[UNDATED if day == _NULL_PARTITION else day] = (
                    f"{dir_name}/{child_name}"
                )
        return partitions

    def _latest_listed(self) -> Release:
        manifests = self._files.globStatus(self._at(f"{self.path}/_releases/*.json"))
        return (
            self._load(manifests[len(manifests) - 1].getPath())
            if manifests
            else Release()
        )

    def _pointer(self, release_number: int) -> Any:
        return self._at(f"{self.path}/_releases/{release_number:08d}.json")

    def _load(self, manifest_path: Any) -> Release:
        stream = self._files.open(manifest_path)
        try:
            return Release(**json.loads(stream.readAllBytes()))
        finally:
            stream.close()

    def _store(self, release: Release) -> None:
        temp_path = self._at(f"{self.path}/_releases/{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(asdict(release)).encode())
        finally:
            stream.close()
        manifest_path = self._pointer(release.number)
        if self._files.exists(manifest_path) or not self._files.rename(
            temp_path, manifest_path
        ):
            raise ConcurrentWriteError(f"{self.path} was changed by another job")
