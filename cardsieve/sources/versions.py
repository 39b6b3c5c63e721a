"""Versioned folders for outputs that must be updated atomically."""

import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from cardsieve.sources.folder import Folder

_VERSION_NAME_PATTERN = re.compile(r"v(\d{10})")


class VersionStore:
    """Numbered versions, each written to a hidden staging folder and committed with a single rename.

    An interrupted write therefore leaves earlier versions intact. Requires a file system with atomic
    folder renames.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._published_here: list[int] = []

    def __getitem__(self, version: int) -> Folder:
        return self.folder / f"v{version:010d}"

    def __contains__(self, version: int) -> bool:
        return self[version].exists()

    def numbers(self) -> list[int]:
        return [
            int(match[1])
            for match in map(_VERSION_NAME_PATTERN.fullmatch, self.folder.entries())
            if match
        ]

    def latest(self) -> Folder | None:
        versions = self.numbers()
        return self[versions[-1]] if versions else None

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[Folder]:
        """Yield a staging folder and, if the block succeeds, commit it as `version` (by default, the next one)."""
        if version is None:
            version = max(self.numbers(), default=-1) + 1
        staging = (self.folder / f"_draft-{uuid.uuid4().hex}").create()
        yield staging
        staging.rename(self[version])
        self._published_here.append(version)

    def drop_superseded(self, keep: int = 3, in_use: Collection[int] = ()) -> None:
        """Delete versions published by this instance, except the latest `keep` and those listed in `in_use`."""
        for version in [
            version for version in self._published_here[:-keep] if version not in in_use
        ]:
            self._published_here.remove(version)
            fs, path = self[version].resolve()
            fs.delete(path, True)
