"""Numbered version folders under one path, so that writes never modify existing data."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from fridayrank.storage.files import Files

FULL_SNAPSHOT = "full"

_VERSION_NAME_PATTERN = re.compile(r"\d{8}-[a-z]+")
_COMMIT_MARKER = "_COMMITTED"


class VersionStore:
    """Version history of a table or model. Assumes a single writer at a time.

    A version becomes visible once its commit marker exists. An interrupted write leaves no
    marker, so readers continue to see the previous state.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._files = Files(spark, path)

    def current(self) -> list[str]:
        """Return the paths of the latest full snapshot and later change sets, oldest first."""
        folders = []
        for folder in self.newest_first():
            folders.append(folder)
            if folder.endswith(FULL_SNAPSHOT):
                break
        return folders[::-1]

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        folder = next(self.newest_first(), None)
        if folder is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return folder

    def newest_first(self) -> Iterator[str]:
        """Iterate over committed versions, newest first, checking commit markers lazily."""
        folders = (f"{self.path}/{name}" for name in reversed(self._names()))
        return (
            folder
            for folder in folders
            if self._files.exists(f"{folder}/{_COMMIT_MARKER}")
        )

    def superseded(self) -> list[str]:
        """Return the folders new readers no longer need, which a retention policy can delete."""
        current = self.current()
        folders = [f"{self.path}/{name}" for name in self._names()]
        return folders[: folders.index(current[0])] if current else []

    @contextmanager
    def new(self, kind: str = FULL_SNAPSHOT) -> Iterator[str]:
        """Yield the folder for the next version, and commit it if the block exits normally."""
        names = self._names()
        next_version = int(names[-1].split("-")[0]) + 1 if names else 0
        folder = f"{self.path}/{next_version:08d}-{kind}"
        yield folder
        self._files.write_text(f"{folder}/{_COMMIT_MARKER}", "")

    def _names(self) -> list[str]:
        return [
            name
            for name in self._files.names(self.path)
            if _VERSION_NAME_PATTERN.fullmatch(name)
        ]
