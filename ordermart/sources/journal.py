"""A commit log that adds atomic commits to plain Parquet directories."""

from __future__ import annotations

import json
from pathlib import PurePosixPath

from ordermart.sources.files import Folder


class CommitLog:
    """Versioned JSON commits in a table's directory. The latest commit defines the snapshot readers see.

    Supports a single writer at a time: a concurrent writer fails if its version already exists.
    The oldest commits may be deleted.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        versions = [
            int(PurePosixPath(name).stem) for name in folder.find("_journal/*.json")
        ]
        self._oldest = min(versions, default=0)
        self._next = max(versions, default=-1) + 1

    @staticmethod
    def _name(version: int) -> str:
        return f"_journal/{version:010d}.json"

    def _note(self, version: int) -> dict:
        return json.loads(self._folder.read_text(self._name(version)))

    def _catch_up(self) -> None:
        while self._folder.exists(self._name(self._next)):
            self._next += 1

    def newest(self) -> dict | None:
        self._catch_up()
        return self._note(self._next - 1) if self._next else None

    def previous(self) -> dict | None:
        """Return the commit before the latest, or None if there is none."""
        self._catch_up()
        return self._note(self._next - 2) if self._next > 1 else None

    def history(self) -> list[dict]:
        """Return all retained commits, oldest first."""
        self._catch_up()
        return [self._note(version) for version in range(self._oldest, self._next)]

    def append(self, commit: dict) -> None:
        """Append a commit after the last version this instance has seen."""
        self._folder.create_text(self._name(self._next), json.dumps(commit))
        self._next += 1
