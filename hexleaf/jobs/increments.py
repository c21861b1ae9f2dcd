"""Change tracking for incremental updates of derived tables, by pending keys or by rewritten month partitions."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hexleaf.sources.tables import Table


class PendingKeys(NamedTuple):
    """A backlog of keys that a derived table still has to reprocess.

    A job adds keys before modifying their rows, and they are cleared only after the derived table has been updated.
    This gives at-least-once processing: an interruption can repeat work but never lose it. A closed backlog ignores new
    keys, and the next build of its derived table is a full refresh.
    """

    table: Table
    columns: str

    def add(self, keys: DataFrame) -> None:
        if metadata := self.table.note():
            self.table.append(keys, note=metadata)

    def covers(self, rules: str) -> bool:
        """Return whether the backlog holds every change since the table was last up to date under these rules."""
        return self.table.note().get("rules") == rules

    def clear(self, rules: str, **metadata) -> None:
        self.table.clear(StructType.fromDDL(self.columns), {"rules": rules, **metadata})

    def close(self) -> None:
        if self.table.exists():
            self.table.clear()


def build_lineage_note(*sources: Table, rules: str = "") -> dict:
    """Build the lineage metadata for a derived table: its rules and the current version of each source."""
    return {"rules": rules} | {
        source.name: source.version().number for source in sources
    }


def get_stale_partitions(
    target: Table, source: Table, rules: str = ""
) -> list[str] | None:
    """Return the source partitions that changed since `target` was built, or None if a full refresh is needed."""
    lineage = target.note()
    if lineage.get("rules") != rules:
        return None
    old_folders = source.version(lineage[source.name]).folders
    new_folders = source.version().folders
    return sorted(
        partition
        for partition in old_folders.keys() | new_folders.keys()
        if old_folders.get(partition) != new_folders.get(partition)
    )
