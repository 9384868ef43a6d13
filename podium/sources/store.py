"""Commit multiple Parquet writes atomically through a manifest.

Spark commits one write at a time, but a load needs five or more. Each write therefore goes to a
new directory, and a small JSON manifest, written last, lists the directories of each table:

    <root>/speech/<write id>/part-....parquet
    <root>/_manifests/0000000007.json

An interrupted run leaves orphaned directories that no manifest lists, so readers never see them.
Nothing is overwritten or deleted. Each root supports only one writer at a time.

External tools do not need to read manifests: when `database` is set, the store maintains the
catalog views described in `podium.sources.views`.
"""

import json
import re
import uuid
from collections.abc import Container, Iterator, Mapping, Sequence
from copy import copy, deepcopy
from datetime import UTC, datetime
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from podium.sources.folders import Folder
from podium.sources.tables import literal_table
from podium.sources.views import ensure_snapshot_view, switch_views

_MANIFESTS = "_manifests"
_WRITE_ID_PATTERN = r"v(\d+)-[0-9a-f]{12}"

# SQL expression for a row's source file, in the relative path format of `TableStore.folders`.
SOURCE_FILE_EXPR = (
    f"regexp_extract(_metadata.file_path, r'.*/({_WRITE_ID_PATTERN}/.*)', 1)"
)


def is_store(spark: SparkSession, root: str) -> bool:
    return Folder(spark, f"{root}/{_MANIFESTS}").exists()


def collect_partition_values(df: DataFrame, part: str) -> set[int]:
    """Collect the distinct partition values. The expression must have a small, fixed range."""
    return {value for (value,) in df.selectExpr(part).distinct().collect()}


class TableStore:
    """The latest published tables under a root, plus this instance's uncommitted writes.

    `marks` holds small JSON values that are committed with the tables. Jobs use it to record
    the deliveries and batches they have applied, which makes reruns idempotent.
    `database` is persisted, so later jobs on the same root also keep its views up to date.
    `version` is the manifest number, and `began` is the version of the most recent reset.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        if database is not None and not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"Use only letters, digits and '_' in a database name: {database!r}"
            )
        self.spark, self.database = spark, database
        self.root = root.rstrip("/")
        self._manifests = Folder(spark, f"{self.root}/{_MANIFESTS}")
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest and discard any uncommitted writes."""
        self._open(self._manifests.read_last("*.json"))

    def at(self, version: int) -> "TableStore":
        """Return a snapshot of the store at a version, for reading. Version 0 has no tables."""
        manifest = self._manifests.read_last(f"{version:010d}.json")
        if version and not manifest:
            raise LookupError(f"{self.root} has no version {version}")
        snapshot = copy(self)
        snapshot._open(manifest)
        return snapshot

    @property
    def tables(self) -> list[str]:
        return sorted(self._tables)

    @property
    def content(self) -> tuple[dict, dict]:
        """Tables and marks. Two versions match if and only if one was restored from the other."""
        return self._tables, self.marks

    def folders(self, table: str) -> list[str]:
        """Return a table's directories and individual files, relative to the table directory."""
        return list(self._tables.get(table, {}).get("folders", ()))

    def paths(self, table: str, parts: Container[int] | None = None) -> list[str]:
        """Return a table's Parquet paths, optionally limited to the given partitions."""
        return [
            f"{self.root}/{table}/{folder}" for folder in self._folders_of(table, parts)
        ]

    def part(self, table: str) -> str | None:
        return self._tables[table].get("part")

    def extras(self, table: str) -> dict[str, str]:
        """Return the names and types of the extra columns present in every file of a table."""
        return self._tables.get(table, {}).get("extras", {})

    def superseded_paths(self, *retained: "TableStore") -> list[str]:
        """List paths orphaned by replaced or interrupted writes, for a retention job to delete.

        Excludes writes started after the latest manifest, which may still be committed, and
        anything referenced by the `retained` snapshots.
        """
        orphaned_paths = []
        for table in self._tables:
            table_dir = f"{self.root}/{table}"
            referenced = {
                name
                for snapshot in (self, *retained)
                for name in snapshot.folders(table)
            }
            ancestors = {
                str(parent)
                for name in referenced
                for parent in PurePosixPath(name).parents
            }
            for name in Folder(self.spark, table_dir).names("v*"):
                write_id_match = re.fullmatch(_WRITE_ID_PATTERN, name)
                if write_id_match and int(write_id_match[1]) <= self.version:
                    orphaned_paths += self._unused(
                        table_dir, name, referenced, ancestors
                    )
        return orphaned_paths

    def read(
        self,
        table: str,
        empty_schema: str | StructType | None = None,
        parts: Container[int] | None = None,
    ) -> DataFrame:
        """Read a table. If it is missing and `empty_schema` is set, return an empty DataFrame."""
        if table in self._tables:
            return self.scan(table, self._folders_of(table, parts), self._schema(table))
        if empty_schema is None:
            raise LookupError(f"{self.root} has no table {table}")
        return self.scan(table, [], empty_schema)

    def scan(
        self, table: str, folders: Sequence[str], schema: str | StructType | None = None
    ) -> DataFrame:
        """Read selected directories or files, by default with the table's schema plus extras."""
        if schema is None:
            extras = map(" ".join, self.extras(table).items())
            schema = ", ".join([self._schema(table).toDDL(), *extras])
        if not folders:
            return literal_table(self.spark, [], schema)
        # Written directories are immutable, so their files only need to be listed once.
        if (cache_key := (table, str(schema), *folders)) not in self._opened:
            paths = (f"{self.root}/{table}/{folder}" for folder in folders)
            self._opened[cache_key] = self.spark.read.schema(schema).parquet(*paths)
        return self._opened[cache_key]

    def write(
        self, table: str, df: DataFrame, folder_per: str | None = None, **options
    ) -> list[str]:
        """Stage rows in new directories. They are not part of the table until `adopt` adds them."""
        if not re.fullmatch(r"[A-Za-z][\w-]*", table):
            raise ValueError(
                f"Use only letters, digits, '_' and '-' in a name: {table!r}"
            )
        write_id = f"v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{table}/{write_id}"
        df.write.options(**options).parquet(path, partitionBy=folder_per)
        if folder_per is None:
            return [write_id]
        return [
            f"{write_id}/{leaf}"
            for leaf in Folder(self.spark, path).names(f"{folder_per}=*")
        ]

    def adopt(
        self,
        table: str,
        folders: Sequence[str],
        schema: str | StructType,
        extras: Mapping[str, str] | None = None,
        part: str | None = None,
    ) -> None:
        """Register staged directories whose files have the columns in `schema` and `extras`."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        entry = self._tables.setdefault(
            table, {"schema": schema.jsonValue(), "folders": []}
        )
        if _get_column_types(schema) != _get_column_types(self._schema(table)):
            raise ValueError(f"The rows do not have the columns of {table}")
        extras = dict(extras or {})
        if entry["folders"]:
            extras = dict(
                extra for extra in self.extras(table).items() if extra in extras.items()
            )
        entry.update(folders=[*entry["folders"], *folders], part=part, extras=extras)

    def keep_only(self, table: str, folders: Sequence[str]) -> None:
        """Restrict a table to a subset of its directories, or to individual files within them."""
        self._tables[table]["folders"] = list(folders)

    def append(
        self,
        table: str,
        df: DataFrame,
        part: str | None = None,
        extras: Container[str] = (),
    ) -> None:
        """Append rows, optionally partitioned by the integer expression `part`.

        Partitions can be read and overwritten individually. The columns in `extras` are written
        to the files but excluded from the table schema.
        """
        if part is None:
            folders = self.write(table, df)
        else:
            # Rebalance to coalesce small partitions into few files and split large ones across tasks.
            partitioned_df = df.selectExpr("*", f"{part} AS part").hint(
                "rebalance", "part"
            )
            folders = self.write(table, partitioned_df, "part")
        extras = {name: dtype for name, dtype in df.dtypes if name in extras}
        self.adopt(table, folders, df.drop(*extras).schema, extras, part)

    def replace(self, table: str, df: DataFrame, **options) -> None:
        """Overwrite the entire table. `options` are passed to Spark's Parquet writer."""
        folders = self.write(table, df, **options)
        self._tables[table] = {"schema": df.schema.jsonValue(), "folders": folders}

    def replace_parts(
        self, table: str, df: DataFrame, part: str, parts: Container[int]
    ) -> None:
        """Overwrite the given partitions with `df`, leaving the other partitions unchanged."""
        if table in self._tables:
            self.keep_only(
                table,
                [
                    name
                    for name in self.folders(table)
                    if _parse_partition_value(name) not in parts
                ],
            )
        self.append(table, df, part)

    def start_afresh(self, like: "TableStore | None" = None) -> None:
        """Reset all tables and marks for the next manifest, or restore them from snapshot `like`."""
        self._tables, self.marks = deepcopy(like.content) if like else ({}, {})
        self.began = self.version + 1

    def publish(self) -> None:
        """Atomically commit all writes made since the last manifest."""
        views = {table: self.view_of(table) for table in self.tables if self.database}
        manifest = {
            "version": self.version + 1,
            "began": self.began,
            "published_at": datetime.now(UTC).isoformat(timespec="seconds"),
            "database": self.database,
            "views": views,
            "marks": self.marks,
            "tables": self._tables,
        }
        try:
            file_name = f"{manifest['version']:010d}.json"
            self._manifests.write_new(file_name, json.dumps(manifest).encode())
        except FileExistsError as error:
            raise RuntimeError(
                f"Another job published to {self.root} first; run again"
            ) from error
        self.version, self.published_at = manifest["version"], manifest["published_at"]
        self.views = views
        self.point_readers()

    def view_of(self, table: str) -> str:
        """Ensure the catalog has a snapshot view of the table's current state and return its name."""
        layout = self._schema(table), self.folders(table)
        return ensure_snapshot_view(
            self.spark, self.database, self.root, table, *layout
        )

    def point_readers(self) -> None:
        """Switch the catalog views to the latest published tables. This is idempotent."""
        if self.views:
            switch_views(self.spark, self.database, self.version, self.views)

    def _open(self, manifest_json: bytes | None) -> None:
        manifest = json.loads(manifest_json or "{}")
        self.database = self.database or manifest.get("database")
        self.version: int = manifest.get("version", 0)
        self.began: int = manifest.get("began", 1)
        self.published_at: str | None = manifest.get("published_at")
        self.views: dict[str, str] = manifest.get("views", {})
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._opened: dict[tuple[str, ...], DataFrame] = {}

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._tables[table]["schema"])

    def _folders_of(self, table: str, parts: Container[int] | None) -> list[str]:
        return [
            name
            for name in self.folders(table)
            if parts is None or _parse_partition_value(name) in parts
        ]

    def _unused(
        self, table_dir: str, name: str, referenced: set, ancestors: set
    ) -> Iterator[str]:
        if name in referenced:
            return
        if name not in ancestors:
            yield f"{table_dir}/{name}"
            return
        for child in Folder(self.spark, f"{table_dir}/{name}").names():
            yield from self._unused(table_dir, f"{name}/{child}", referenced, ancestors)


def _get_column_types(schema: StructType) -> list[tuple]:
    return [(field.name, field.dataType.simpleString()) for field in schema]


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("part=")[2])
