"""Versioned output directories that let interrupted writes be retried without deleting data."""

import json
import math
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from peerfence.staging import resolve_hadoop_path

_COMMIT_MARKER = "_FINISHED"
# Version numbers are bucketed into ranges of this size so that lookups avoid a full listing.
_VERSIONS_PER_FOLDER = 32


@dataclass(frozen=True)
class Version:
    """A version's `number`, `path` and `notes` (small metadata stored in its commit marker)."""

    number: int
    path: str
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class VersionStore:
    """Stores numbered versions under `folder` and exposes only the committed ones.

    Each write attempt uses its own subdirectory and adds a commit marker as its last step, so
    readers never see partial results, even on object stores. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def _descending(self, folder: str, pattern: str) -> list[tuple[int, str]]:
        fs, path = resolve_hadoop_path(self.spark, folder)
        statuses = fs.listStatus(path) if fs.exists(path) else []
        matches = (
            re.fullmatch(pattern, status.getPath().getName()) for status in statuses
        )
        numbered_paths = (
            (int(match[1]), f"{folder}/{match[0]}") for match in matches if match
        )
        return sorted(numbered_paths, reverse=True)

    def _shelf(self, number: int) -> str:
        return f"{self.folder}/from-{number - number % _VERSIONS_PER_FOLDER}"

    def _shelves(self, before: float) -> Iterator[str]:
        expected_bucket = None if before == math.inf else self._shelf(before - 1)
        if expected_bucket:
            yield expected_bucket
        for first_version, bucket in self._descending(self.folder, r"from-(\d+)"):
            if first_version < before and bucket != expected_bucket:
                yield bucket

    def latest(self, before: float = math.inf) -> Version | None:
        """Return the latest committed version numbered below `before`, or None."""
        for bucket in self._shelves(before):
            for number, path in self._descending(bucket, r"v(\d+)-[0-9a-f]+"):
                if number < before and (metadata := self._notes(path)) is not None:
                    return Version(number, path, metadata)
        return None

    def _notes(self, path: str) -> dict[str, Any] | None:
        fs, commit_marker = resolve_hadoop_path(self.spark, f"{path}/{_COMMIT_MARKER}")
        if not fs.exists(commit_marker):
            return None
        stream = fs.open(commit_marker)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def current(self) -> str:
        """Return the path of the latest committed version."""
        if not (version := self.latest()):
            raise FileNotFoundError(f"no finished version in {self.folder}")
        return version.path

    @contextmanager
    def writing(self, number: int | None = None) -> Iterator[Version]:
        """Yield a new version with the given `number`, which defaults to the next one.

        The version and its `notes` are committed when the block exits without an error.
        """
        if number is None:
            number = latest.number + 1 if (latest := self.latest()) else 1
        version = Version(
            number, f"{self._shelf(number)}/v{number:06d}-{uuid.uuid4().hex[:12]}"
        )
        yield version
        fs, commit_marker = resolve_hadoop_path(
            self.spark, f"{version.path}/{_COMMIT_MARKER}"
        )
        stream = fs.create(commit_marker.suffix(".part"))
        stream.write(json.dumps(version.notes).encode())
        stream.close()
        if not fs.rename(commit_marker.suffix(".part"), commit_marker):
            raise OSError(f"cannot mark {version.path} as finished")
