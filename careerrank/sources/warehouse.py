"""A warehouse of versioned Parquet tables. Every change to a table is atomic."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from careerrank.functions.literals import literal_list
from careerrank.operators.joins import lookup
from careerrank.operators.keep import first_per_key
from careerrank.operators.rivals import deduplicate_by_rules
from careerrank.sources import files, scratch
from careerrank.sources.in_memory import create_empty_df
from careerrank.sources.schemas import Table
from careerrank.sources.versions import Version, VersionLog

WRITES_BEFORE_COMPACTION = 16
# Rewriting this few files costs about as much as scanning them for a key, and it compacts small writes.
FULL_REWRITE_MAX_FILES = 4

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark uses filters on this expression for file pruning, so excluded files are never opened.
_RELATIVE_FILE_PATH_EXPR = "substring_index(_metadata.file_path, '/_data/', -1)"


def collect_partition_values(rows: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column. These are seasons or days, so cardinality is low."""
    return [row[0] for row in rows.select(column).distinct().collect()]


@dataclass(frozen=True)
class Warehouse:
    """A set of tables, each stored in ``root/<table name>`` and tracked by a ``VersionLog``.

    A subfolder of unversioned Parquet files, such as the output of a streaming file sink, is read directly.
    The first change to such a table copies its data into a version.

    Rows are rebalanced before writing, so a small partition gets one file and a large one is split across tasks.
    Set ``placed`` to skip this for rows that are already well distributed: each task writes one file per partition.
    """

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared storage, scoped to the lifetime of the application."""
        return cls(spark, scratch.new_scratch_path(spark, "warehouse"))

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def versions(self, table: Table) -> VersionLog:
        return VersionLog(self.spark, self.path(table))

    def exists(self, table: Table) -> bool:
        return self._is_stored(table, self.versions(table).latest())

    def read(self, table: Table, version: Version | None = None) -> DataFrame:
        """Read a snapshot of the table at ``version`` (default: latest). Later commits are not visible in it."""
        version = version or self.versions(table).latest()
        if not self._is_stored(table, version):
            raise FileNotFoundError(f"No table is stored in {self.path(table)}.")
        return self.read_or_empty(table, version)

    def read_or_empty(self, table: Table, version: Version | None = None) -> DataFrame:
        version = version or self.versions(table).latest()
        if version.folders:
            return self._scan(table, version).selectExpr(*table.columns)
        if self._is_plain(table, version):
            return (
                self.spark.read.schema(table.schema)
                .parquet(self.path(table))
                .selectExpr(*table.columns)
            )
        return create_empty_df(self.spark, table)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        base: Version | None = None,
        placed: bool = False,
    ) -> DataFrame:
        """Create or overwrite a table and read it back. ``rows`` may be derived from the table itself.

        If ``base`` is given, the commit fails unless it is still the latest version.
        """
        return self.read(
            table,
            self._commit(
                table, base or self.versions(table).latest(), rows, placed=placed
            ),
        )

    def append(
        self, table: Table, rows: DataFrame, base: Version | None = None
    ) -> None:
        """Append rows, compacting the table every ``WRITES_BEFORE_COMPACTION`` appends to keep reads cheap."""
        base = base or self.versions(table).latest()
        if len(base.writes) >= WRITES_BEFORE_COMPACTION or self._is_plain(table, base):
            self._commit(
                table,
                base,
                self.read(table, base).union(rows.selectExpr(*table.columns)),
            )
        else:
            self._commit(table, base, rows, base.folders)

    def replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Sequence,
        base: Version | None = None,
        placed: bool = False,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``. Every row must belong to one of the listed partitions.

        Listed partitions that receive no rows are emptied. Files in all other partitions are left untouched.
        """
        base = self._versioned(table, base)
        replaced_folders = set(_get_partition_folders(base, partitions))
        retained_folders = [
            folder for folder in base.folders if folder not in replaced_folders
        ]
        self._commit(table, base, rows, retained_folders, partitions, placed)

    def upsert(
        self,
        table: Table,
        updates: DataFrame,
        partitions: Sequence,
        version: str | None = None,
        placed: bool = False,
    ) -> None:
        """Upsert ``updates`` by key using ``rewrite``. ``partitions`` must list every partition they belong to.

        If ``version`` names a column, the row with the highest value is kept; otherwise the update takes precedence.
        ``updates`` may be scanned twice. With ``placed`` there are more scans, but only duplicate keys are shuffled.
        """

        def get_latest_records(df: DataFrame) -> DataFrame:
            return first_per_key(
                df, table.key, [desc(version), "_age"] if version else ["_age"]
            )

        def merge_updates(existing: DataFrame) -> DataFrame:
            combined = updates.selectExpr(*table.columns, "0 AS _age").union(
                existing.selectExpr("*", "1 AS _age")
            )
            return (
                deduplicate_by_rules(
                    combined, {table.key: get_latest_records}, table.partition
                )
                if placed
                else get_latest_records(combined)
            )

        if partitions:
            self.rewrite(
                table,
                updates.select(*table.key),
                merge_updates,
                partitions,
                placed=placed,
            )

    def rewrite(
        self,
        table: Table,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Sequence | None = None,
        base: Version | None = None,
        placed: bool = False,
    ) -> None:
        """Rewrite the files containing any of ``keys`` by applying ``transform`` to their rows. Matching is null-safe.

        Only the key columns of the listed ``partitions`` are scanned, so one correction rewrites one file regardless
        of partition size. Folders that are small or at least half retired are passed to ``transform`` in full,
        which keeps small writes and retired files from accumulating.
        """
        base = self._versioned(table, base)
        affected_folders = _get_partition_folders(base, partitions)
        large_folders = [
            folder for folder in affected_folders if self._is_large(table, base, folder)
        ]
        folders_to_compact = set(affected_folders) - set(large_folders)
        existing = self.read_or_empty(table, base.keeping(sorted(folders_to_compact)))
        matched_files = []
        if large_folders:
            candidates = self._scan(table, base.keeping(large_folders))
            matches = lookup(
                candidates.selectExpr(
                    *keys.columns, f"{_RELATIVE_FILE_PATH_EXPR} AS _file"
                ),
                keys,
                keys.columns,
                "left_semi",
            )
            if matched_files := sorted(
                row[0] for row in matches.select("_file").distinct().collect()
            ):
                existing = existing.union(
                    candidates.where(
                        f"{_RELATIVE_FILE_PATH_EXPR} IN ({literal_list(matched_files)})"
                    ).selectExpr(*table.columns)
                )
        retained = base.keeping(
            [folder for folder in base.folders if folder not in folders_to_compact],
            without=matched_files,
        )
        self._commit(
            table, retained, transform(existing), retained.folders, partitions, placed
        )

    def unused_folders(self) -> list[str]:
        """List superseded and incomplete writes from earlier runs. These must be deleted manually."""
        version_logs = (
            VersionLog(self.spark, f"{self.root}/{name}")
            for name in files.names(self.spark, self.root)
        )
        return [
            folder for version_log in version_logs for folder in version_log.unused()
        ]

    def _scan(self, table: Table, version: Version) -> DataFrame:
        data_path = self.versions(table).data
        reader = self.spark.read.schema(table.schema).option("basePath", data_path)
        rows = reader.parquet(*(f"{data_path}/{folder}" for folder in version.folders))
        return (
            rows.where(
                f"{_RELATIVE_FILE_PATH_EXPR} NOT IN ({literal_list(version.retired)})"
            )
            if version.retired
            else rows
        )

    def _is_large(self, table: Table, version: Version, folder: str) -> bool:
        retired_count = len(version.keeping([folder]).retired)
        active_count = (
            files.count(self.spark, f"{self.versions(table).data}/{folder}")
            - retired_count
        )
        return active_count > max(FULL_REWRITE_MAX_FILES, retired_count)

    def _versioned(self, table: Table, base: Version | None) -> Version:
        base = base or self.versions(table).latest()
        return (
            self._commit(table, base, self.read(table, base))
            if self._is_plain(table, base)
            else base
        )

    def _commit(
        self,
        table: Table,
        base: Version,
        rows: DataFrame,
        retained_folders: Sequence[str] = (),
        partitions: Sequence | None = None,
        placed: bool = False,
    ) -> Version:
        rows = rows.selectExpr(*table.columns)
        clustered = (
            rows.hint("rebalance", table.partition)
            if table.partition and not placed
            else rows
        )

        def write_and_validate(folder: str) -> None:
            self._write(table, clustered, folder)
            if partitions is None:
                return
            if unlisted := set(
                map(_parse_partition_value, files.names(self.spark, folder))
            ) - _format_partition_values(partitions):
                raise ValueError(
                    f"Rows for {table.name} fall into partitions that are not listed: {sorted(unlisted)}"
                )

        return self.versions(table).commit(base, write_and_validate, retained_folders)

    def _write(self, table: Table, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(
            folder,
            mode="append",
            partitionBy=table.partition,
            compression=scratch.COMPRESSION,
        )

    def _is_stored(self, table: Table, version: Version) -> bool:
        return version.number > 0 or self._is_plain(table, version)

    def _is_plain(self, table: Table, version: Version) -> bool:
        return version.number == 0 and bool(files.names(self.spark, self.path(table)))


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def _format_partition_values(partitions: Sequence) -> set[str]:
    return {
        _NULL_PARTITION if value in (None, "") else str(value) for value in partitions
    }


def _get_partition_folders(version: Version, partitions: Sequence | None) -> list[str]:
    if partitions is None:
        return version.folders
    partition_values = _format_partition_values(partitions)
    return [
        folder
        for folder in version.folders
        if _parse_partition_value(folder) in partition_values
    ]
