"""Publish a set of reports with the current version at a stable path.

    <root>/current/<report>/part-...
    <root>/archive/<release>/<report>/part-...

A run writes its release to the archive and commits it with a marker. Two renames then swap it with
`current`, so any tool reading that path sees exactly one complete release. No files are copied or deleted.
A failure between the renames leaves `current` missing until the next run, but this class can still read every report.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.sources.releases import Draft, Releases, read_files

CURRENT = "current"
_RELEASE_NAME_FILE = "_release"


class ReportFolder(Releases):
    """A release store in which each release fully replaces the previous one."""

    def path(self, report: str) -> str:
        """Return the stable path to a report's current version."""
        return f"{self.folder.path}/{CURRENT}/{report}"

    def _current_release(self) -> str | None:
        release_id_file = f"{CURRENT}/{_RELEASE_NAME_FILE}"
        return (
            self.folder.read_text(release_id_file)
            if self.folder.is_file(release_id_file)
            else None
        )

    def subfolder(self, table: str, release_id: str) -> str:
        return (
            f"{CURRENT}/{table}"
            if release_id == self._current_release()
            else f"archive/{release_id}/{table}"
        )

    def ids(self, table: str | None = None) -> list[str]:
        """Return all committed release IDs or, given `table`, only the latest ID if that release contains it."""
        committed_ids = super().ids()
        return (
            committed_ids
            if table is None
            else [
                latest
                for latest in committed_ids[-1:]
                if table in self._marker(latest)["tables"]
            ]
        )

    @contextmanager
    def draft(self, notes: Mapping | None = None) -> Iterator[Draft]:
        with super().draft(notes) as draft:
            yield draft
            draft.write_text(_RELEASE_NAME_FILE, draft.id)
        self.promote()

    def promote(self) -> None:
        """Promote the latest committed release to `current`, unless it is already there."""
        committed_ids = self.ids()
        current_id = self._current_release()
        if committed_ids and committed_ids[-1] != current_id:
            if current_id:
                self.folder.rename(CURRENT, f"archive/{current_id}")
            self.folder.rename(f"archive/{committed_ids[-1]}", CURRENT)

    def read(
        self, table: str, release_ids: Sequence[str], metadata: Mapping
    ) -> DataFrame:
        def read_release(release_id: str) -> DataFrame:
            schema = StructType.fromJson(metadata["schema"])
            df = read_files(
                self.spark,
                [self.location(table, release_id)],
                metadata["format"],
                schema,
            )
            return df.withColumn("release", F.lit(release_id))

        return reduce(DataFrame.union, map(read_release, release_ids))
