"""Atomic, versioned commits to a data folder.

Data files are immutable. Each write goes to a new folder under ``_data`` and becomes visible only when a
numbered manifest under ``_versions`` lists it, along with the earlier folders that are still active. Readers use
the latest manifest, so they see either the old or the new snapshot, even if a writer fails or is killed.
"""

import json
import threading
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

from careerrank.sources import files

# A running query's snapshot stays readable for RETAINED_VERSIONS - 1 further commits.
RETAINED_VERSIONS = 3

_own_writes: dict[str, dict[str, Callable[[], None]]] = defaultdict(dict)
_own_writes_lock = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. The failed write has no effect."""


@dataclass(frozen=True)
class Version:
    """A snapshot of data ``folders``, relative to ``VersionLog.data``. Version 0 is the state before any commit.

    ``retired`` lists the logically deleted files in them. Those paths share the same base but are URI-encoded.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    retired: list[str] = field(default_factory=list)

    @property
    def writes(self) -> set[str]:
        return {folder.partition("/")[0] for folder in self.folders}

    def keeping(self, folders: Sequence[str], without: Sequence[str] = ()) -> "Version":
        """Return this version restricted to ``folders``, with the files in ``without`` also marked as retired."""
        retained = set(folders)
        retired = [
            file
            for file in (*self.retired, *without)
            if unquote(file).rpartition("/")[0] in retained
        ]
        return Version(self.number, list(folders), self.notes, retired)


@dataclass(frozen=True)
class VersionLog:
    """The commit log of a data folder."""

    spark: SparkSession
    folder: str

    @property
    def data(self) -> str:
        return f"{self.folder}/_data"

    def latest(self) -> Version:
        """Return the latest version. Numbers are contiguous, so exponential search avoids a directory listing."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self.at(
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def at(self, number: int) -> Version:
        return (
            Version(**json.loads(files.read_text(self.spark, self._path(number))))
            if number
            else Version()
        )

    def commit(
        self,
        base: Version,
        write: Callable[[str], dict | None],
        retained: Sequence[str] = (),
    ) -> Version:
        """Commit the version after ``base``: its ``retained`` folders plus the output of ``write`` in a new folder.

        Partition subfolders (``column=value``) are listed individually, so later versions can retain a subset.
        The return value of ``write`` is stored as the version's notes.
        """
        name = f"write=id{uuid4().hex}"
        cleanup = files.create_removable_folder(self.spark, f"{self.data}/{name}")
        try:
            notes = write(f"{self.data}/{name}") or {}
        except Exception:
            cleanup()
            raise
        written = {
            f"{name}/{entry}" if "=" in entry else name
            for entry in files.names(self.spark, f"{self.data}/{name}")
        }
        version = Version(
            base.number + 1,
            [*retained, *sorted(written)],
            notes,
            base.keeping(retained).retired,
        )
        try:
            files.create_text(
                self.spark,
                self._path(version.number),
                json.dumps(asdict(version), indent=1),
            )
        except FileExistsError as error:
            cleanup()
            raise ConcurrentWriteError(
                f"{self.folder} has changed since its version {base.number} was read."
            ) from error
        self._release_own_writes(version, {name: cleanup})
        return version

    def unused(self) -> list[str]:
        """List the folders that no retained version references. They are safe to delete while no job is writing."""
        referenced = self._needed(self.latest())
        return [
            f"{self.data}/{name}"
            for name in files.names(self.spark, self.data)
            if name not in referenced
        ]

    def _path(self, number: int) -> str:
        return f"{self.folder}/_versions/{number:010d}.json"

    def _needed(self, latest: Version) -> set[str]:
        earlier_numbers = range(
            max(latest.number - RETAINED_VERSIONS + 1, 1), latest.number
        )
        return latest.writes.union(
            *(self.at(number).writes for number in earlier_numbers)
        )

    def _release_own_writes(
        self, latest: Version, new_cleanups: dict[str, Callable[[], None]]
    ) -> None:
        """Delete unreferenced writes so a stream cannot fill the disk. Only this process's writes are deleted."""
        with _own_writes_lock:
            cleanups = _own_writes[self.folder]
            if cleanups:
                for name in cleanups.keys() - self._needed(latest):
                    cleanups.pop(name)()
            cleanups.update(new_cleanups)
