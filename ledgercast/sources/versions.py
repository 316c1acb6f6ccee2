"""Versioned outputs: each write goes to a new numbered folder and becomes visible once committed.

An interrupted job leaves an uncommitted folder that readers ignore, and writes never affect readers of older versions.
Superseded versions remain until a retention job removes them. Each folder supports only one writer at a time.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from ledgercast.sources.filesystem import Location

COMMIT_FILE = "_commit.json"


class Version(NamedTuple):
    """One version of an output: its number, location and commit metadata (``note``)."""

    number: int
    location: Location
    note: dict

    @property
    def path(self) -> str:
        return self.location.path


class VersionedFolder:
    """The version history of one output. The folder listing is cached; later lookups only probe for newer versions."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = Location(spark, root)
        self._seen: list[int] = []

    def history(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for number in reversed(self._numbers()):
            location = self.location(number)
            commit_file = location / COMMIT_FILE
            if commit_file.exists():
                yield Version(number, location, json.loads(commit_file.read_text()))

    def latest(self) -> Version | None:
        return next(self.history(), None)

    @contextmanager
    def new_version(self, **metadata) -> Iterator[Version]:
        """Yield a new version to write to, and commit it with ``metadata`` if the block exits without an error."""
        number = max(self._numbers()[-1:], default=0) + 1
        version = Version(number, self.location(number), metadata)
        yield version
        (version.location / COMMIT_FILE).write_text(json.dumps(metadata))

    def record(self, **metadata) -> None:
        """Commit a metadata-only version."""
        with self.new_version(**metadata):
            pass

    def location(self, number: int) -> Location:
        return self.root / f"v{number:06d}"

    def _numbers(self) -> list[int]:
        """Return the version numbers in use, ascending. Relist if the last cached one was deleted, as the cache is stale."""
        if not self._seen or not self.location(self._seen[-1]).exists():
            self._seen = sorted(int(name[1:]) for name in self.root.names("v[0-9]+"))
        while self._seen and self.location(self._seen[-1] + 1).exists():
            self._seen.append(self._seen[-1] + 1)
        return self._seen
