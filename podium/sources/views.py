"""Stable Spark catalog names for tables whose directories change with every write.

Each table state has an immutable snapshot view with a name derived from its directories. The
pointer view, `<database>.current_load`, maps each `table_name` to the `address` of its snapshot
view. The pointer is updated atomically, so a reader that queries it once gets a consistent set of
tables and can keep reading them while later loads are published.

Single-table queries can use the alias views `<database>.<table>`, which are updated one at a time
after the pointer. The views copy no data and are visible to every session sharing the metastore.
"""

import hashlib
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from podium.sources.folders import Folder

POINTER_VIEW = "current_load"

_SNAPSHOT_VIEW_PATTERN = re.compile(r"\w+_at_[0-9a-f]{16}")


def ensure_snapshot_view(
    spark: SparkSession,
    database: str,
    root: str,
    table: str,
    schema: StructType,
    folders: Sequence[str],
) -> str:
    """Create a view over `folders` under `<root>/<table>` if needed, and return its name."""
    root = Folder(spark, root).address
    if folders:
        escaped_root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", root)
        path_glob = _quote_identifier(f"{escaped_root}/{table}/{{{','.join(folders)}}}")
        query = f"SELECT {', '.join(map(_quote_identifier, schema.names))} FROM parquet.{path_glob}"
    else:
        query = f"SELECT inline(CAST(array() AS array<struct<{schema.toNullable().toDDL()}>>))"
    view = _qualify_view_name(
        database, f"{table}_at_{hashlib.sha256(query.encode()).hexdigest()[:16]}"
    )
    if not spark.catalog.tableExists(view):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {root!r}"
        )
        spark.sql(f"CREATE VIEW {view} AS {query}")
    return view


def switch_views(
    spark: SparkSession, database: str, version: int, views: Mapping[str, str]
) -> None:
    """Switch the pointer view to a version's snapshot views, then update the alias views."""
    removed_tables = get_current_views(spark, database).keys() - views.keys()
    entries = ", ".join(f"'{table}', '{view}'" for table, view in views.items())
    pointer_query = f"SELECT {version}L AS version, explode(map({entries})) AS (table_name, address)"
    _create_or_alter_view(
        spark, _qualify_view_name(database, POINTER_VIEW), pointer_query
    )
    for table, view in views.items():
        _create_or_alter_view(
            spark, _qualify_view_name(database, table), f"SELECT * FROM {view}"
        )
    for table in removed_tables:
        spark.sql(f"DROP VIEW IF EXISTS {_qualify_view_name(database, table)}")


def get_current_views(spark: SparkSession, database: str) -> dict[str, str]:
    """Return each table's current snapshot view name, as listed in the pointer view."""
    if not spark.catalog.tableExists(
        pointer_view := _qualify_view_name(database, POINTER_VIEW)
    ):
        return {}
    return dict(spark.sql(f"SELECT table_name, address FROM {pointer_view}").collect())


def drop_snapshot_views(
    spark: SparkSession, database: str, retained: Iterable[str]
) -> None:
    """Drop all snapshot views except the current and `retained` ones. No files are deleted."""
    retained = {
        view.lower()
        for view in (*retained, *get_current_views(spark, database).values())
    }
    for row in (
        spark.sql(f"SHOW VIEWS IN {_quote_identifier(database)}")
        .filter("NOT isTemporary")
        .collect()
    ):
        view = _qualify_view_name(database, row.viewName)
        if (
            _SNAPSHOT_VIEW_PATTERN.fullmatch(row.viewName)
            and view.lower() not in retained
        ):
            spark.sql(f"DROP VIEW {view}")


def _create_or_alter_view(spark: SparkSession, view: str, query: str) -> None:
    """Create or alter a view. Spark's CREATE OR REPLACE drops it first, racing with readers."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
    )


def _qualify_view_name(database: str, table: str) -> str:
    return f"{_quote_identifier(database)}.{_quote_identifier(table.replace('-', '_'))}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
