"""Persist records one at a time so that they survive task, executor and application failures.

Spark commits output only when a task completes, which risks losing results that are expensive to recompute.
"""

import json
import threading
from contextlib import suppress
from uuid import uuid4

from pyarrow.fs import FileSelector

from careerrank.session import register_module_by_value
from careerrank.sources.files import get_arrow_filesystem

register_module_by_value(__name__)

_APPENDABLE_FILESYSTEMS = ("local", "hdfs")


class Journal:
    """A folder of JSON Lines files on shared storage. Lines truncated by a crash are ignored on read."""

    def __init__(self, uri: str):
        self._store, self._folder = get_arrow_filesystem(uri)
        self._store.create_dir(self._folder)
        self._own_file = self._new_file()
        self._appending = threading.Lock()

    def records(self) -> list[dict]:
        """Return all records saved so far by any attempt of the task."""
        records = []
        for file_info in self._store.get_file_info(FileSelector(self._folder)):
            with self._store.open_input_stream(file_info.path) as source:
                for line in source.read().splitlines():
                    with suppress(json.JSONDecodeError):
                        records.append(json.loads(line))
        return records

    def save(self, record: dict) -> None:
        """Persist a record (thread-safe). Object stores cannot append, so they get one object per record."""
        line = f"{json.dumps(record)}\n".encode()
        if self._store.type_name in _APPENDABLE_FILESYSTEMS:
            with self._appending, self._store.open_append_stream(
                self._own_file
            ) as sink:
                sink.write(line)
        else:
            with self._store.open_output_stream(self._new_file()) as sink:
                sink.write(line)

    def _new_file(self) -> str:
        path = f"{self._folder}/{uuid4().hex}.json"
        self._store.open_output_stream(path).close()
        return path
