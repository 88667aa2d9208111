"""Lineage tracking for stored tables, used to prevent stale reads after their inputs change."""

import json
import posixpath
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace

from cabcarbon.errors import StaleTableError, IncompleteWriteError
from cabcarbon.sources.storage import Storage


@dataclass(frozen=True)
class LineageRecord:
    """A table's version, plus the settings and input table versions used to build it.

    A version is a random ID followed by the names of files appended since the ID was generated.
    ``origin`` is stable across changes until the table is fully overwritten.
    """

    origin: str = field(default_factory=lambda: uuid.uuid4().hex)
    version: list[str] = field(default_factory=lambda: [uuid.uuid4().hex])
    inputs: dict[str, list[str]] = field(default_factory=dict)
    settings: str = ""
    is_finished: bool = True


@dataclass(frozen=True)
class Lineage:
    """Manages the lineage record of the table at ``path``, stored in a sidecar file."""

    storage: Storage
    path: str

    def read(self) -> LineageRecord:
        """Read the record. A missing file means no inputs; a corrupt one means an incomplete write."""
        if not self.storage.exists(self._file):
            return LineageRecord("", [""])
        try:
            return LineageRecord(**json.loads(self.storage.read_text(self._file)))
        except json.JSONDecodeError:
            return LineageRecord(is_finished=False)

    def write(self, record: LineageRecord) -> None:
        """Overwrite the lineage record."""
        self.storage.write_text(self._file, json.dumps(asdict(record)))

    def key_of(self, source: "Lineage") -> str:
        """Return an input's key. Sibling tables are keyed by name so they can be moved together."""
        folder, name = posixpath.split(source.path)
        is_sibling = folder == posixpath.dirname(self.path)
        return name if is_sibling else self.storage.qualified(source.path)

    def note_change(self) -> None:
        """Assign the table a new version, which makes all downstream tables stale."""
        self.write(replace(self.read(), version=LineageRecord().version))

    def note_added(self, files: Iterable[str]) -> None:
        """Extend the version with the files of an append-only write."""
        record = self.read()
        self.write(replace(record, version=_extend_version(record.version, files)))

    def note_merged(self, source: "Lineage", files: Iterable[str]) -> None:
        """Record that files appended to an input have been merged into this table."""
        record, key = self.read(), self.key_of(source)
        if key in record.inputs:
            merged_version = _extend_version(
                record.inputs[key], set(files) & set(source.read().version[1:])
            )
            self.write(replace(record, inputs=record.inputs | {key: merged_version}))

    def problem(self) -> Exception | None:
        """Return an error if the write is incomplete or an upstream table has changed, else None."""
        record = self.read()
        if not record.is_finished:
            return IncompleteWriteError(
                f"The job that writes {self.path} did not finish"
            )
        for key, version in record.inputs.items():
            path = (
                key if "/" in key else posixpath.join(posixpath.dirname(self.path), key)
            )
            source = Lineage(self.storage, path)
            if source.read().version != version or source.problem():
                return StaleTableError(
                    f"{self.path} is older than its input {key}; run refresh"
                )
        return None

    @property
    def _file(self) -> str:
        return f"{self.path}.lineage"


def _extend_version(version: list[str], files: Iterable[str]) -> list[str]:
    return [version[0], *sorted({*version[1:], *files})]
