"""Versioned Gold releases that are published atomically."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ordermart.layers import gold
from ordermart.session import run_concurrently
from ordermart.sources.files import Folder
from ordermart.sources.journal import CommitLog
from ordermart.sources.parquet import replace_table


class GoldReleases:
    """Stores each release in its own directory under `root` and tracks the current one in a commit log."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, root)
        self._journal = CommitLog(self._folder)

    def build(
        self, release: str, silver: DataFrame, names: Iterable[str] = gold.TABLES
    ) -> None:
        """Write the given tables of a release without publishing it.

        Completed tables are skipped, so resume an interrupted build by calling this again with the same Silver data.
        """
        if release in self.history():
            raise ValueError(
                f"Release {release} has been published and must not change"
            )
        tables = gold.build_star_schema(silver)

        def build_table(name: str) -> None:
            replace_table(tables[name], f"{self.path(release)}/{name}")
            self._folder.make(f"{release}/_finished/{name}")

        run_concurrently(
            self._spark,
            build_table,
            set(names).intersection(self.missing_tables(release)),
        )

    def missing_tables(self, release: str) -> list[str]:
        """Return the names of the release's tables that have no completion marker."""
        return [
            name
            for name in gold.TABLES
            if not self._folder.exists(f"{release}/_finished/{name}")
        ]

    def publish(self, release: str) -> None:
        """Make a complete release current. To roll back, publish an earlier release."""
        if missing := self.missing_tables(release):
            raise ValueError(f"Release {release} lacks {', '.join(missing)}")
        self._journal.append({"release": release})

    def history(self) -> list[str]:
        """Return the release names in the order they were published."""
        return [entry["release"] for entry in self._journal.history()]

    def path(self, release: str) -> str:
        return f"{self._folder.path}/{release}"

    def current(self) -> gold.StarSchema:
        """Read the four tables of the current release as a snapshot that later publishes do not affect."""
        entry = self._journal.newest()
        if entry is None:
            raise LookupError(f"Nothing has been published in {self._folder.path}")
        return gold.read(self._spark, self.path(entry["release"]))
