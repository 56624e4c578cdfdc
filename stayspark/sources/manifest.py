"""The JSON manifest that lists the Parquet directories making up each warehouse table."""

import json
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from stayspark.model.table import Table
from stayspark.sources.folder import HadoopDirectory


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first, invalidating checks against the old snapshot."""


@dataclass(frozen=True)
class TableEntry:
    """Manifest metadata for one table.

    ``folders`` maps each active partition to its size in bytes, and ``attached`` is the full path
    of any external data. ``version`` is the manifest version that last changed the table's rows,
    and ``follows`` holds the versions of the upstream tables it was derived from.
    """

    schema: dict
    bucket_by: str | None = None
    buckets: int = 1
    sort_by: list[str] = field(default_factory=list)
    generated: dict[str, str] = field(default_factory=dict)
    attached: str | None = None
    folders: dict[str, int] = field(default_factory=dict)
    version: int = 0
    follows: dict[str, int] = field(default_factory=dict)

    def folders_of(self, buckets: Collection[int] | None) -> list[str]:
        """Return the partition directories of the given buckets, or of all buckets if ``None``."""
        return [
            path
            for path in self.folders
            if buckets is None or bucket_of(path) in buckets
        ]


def bucket_of(folder: str) -> int:
    """Parse the bucket ID from a partition directory path."""
    return int(folder.rpartition("=")[2])


@dataclass(frozen=True)
class Manifest:
    """A versioned warehouse snapshot. ``progress`` maps each job to its last committed step."""

    version: int = 0
    tables: dict[str, TableEntry] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)

    def versions_of(self, tables: Iterable[Table]) -> dict[str, int]:
        """Return each table's data version, or 0 for a table that has never been written."""
        names = (table.full_name for table in tables)
        return {
            name: self.tables[name].version if name in self.tables else 0
            for name in names
        }

    def with_tables(self, entries: Mapping[str, TableEntry]) -> "Manifest":
        """Return the next manifest with the given entries added or replaced."""
        return replace(
            self, version=self.version + 1, tables={**self.tables, **entries}
        )

    def with_new_rows(
        self,
        entries: Mapping[str, TableEntry],
        upstream: Mapping[str, Iterable[Table]] | None = None,
    ) -> "Manifest":
        """Return the next manifest, updating the given entries' data and upstream versions."""
        updated = {
            name: replace(entry, version=self.version + 1)
            for name, entry in entries.items()
        }
        next_manifest = self.with_tables(updated)
        for name, sources in (upstream or {}).items():
            updated[name] = replace(
                updated[name], follows=next_manifest.versions_of(sources)
            )
        return self.with_tables(updated)


def read_latest_manifest(folder: HadoopDirectory) -> Manifest:
    """Read the latest manifest in a directory, or return an empty one for a new warehouse."""
    name = folder.last_match("*.json")
    if name is None:
        return Manifest()
    content = json.loads(folder.read(name))
    tables = {table: TableEntry(**entry) for table, entry in content["tables"].items()}
    return Manifest(content["version"], tables, content["progress"])


def publish_manifest(folder: HadoopDirectory, manifest: Manifest) -> None:
    """Publish a manifest atomically by writing a temporary file and renaming it."""
    temp_name = f"{uuid4().hex}.draft"
    folder.create(temp_name, json.dumps(asdict(manifest)).encode())
    if not folder.rename(temp_name, f"{manifest.version:012d}.json"):
        raise ConcurrentWriteError(
            f"Version {manifest.version} exists already in {folder.path}"
        )
