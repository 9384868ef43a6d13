"""Complete an interrupted append by publishing the staged rows that satisfy all constraints."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from podium.operators.execution import run_concurrently, stage_to_parquet
from podium.operators.joins import lookup_join
from podium.operators.totals import aggregate
from podium.plans.append import register_batch_name
from podium.quality.constraints import read_staged
from podium.schema import POLITICIAN, SPEECH, SPEECH_SCORE, Table
from podium.sources.store import TableStore
from podium.warehouse import Warehouse, copy_warehouse

_PUBLISHED_FILTER = "outcome = 'published'"


def classify_staged_rows(
    staged_df: DataFrame, table: Table, warehouse: Warehouse
) -> DataFrame:
    """Deduplicate a table's staged rows and label each with the first matching `outcome`."""
    candidates_df = staged_df.distinct()
    stored_df = warehouse.table(table.name)
    flagged_df = _flag_matching_rows(
        candidates_df,
        _find_conflicting_keys(candidates_df, stored_df, ["id"]),
        "id_taken",
    )
    checks = {"null_id": ["id IS NULL"], "id_taken": ["id_taken"]}

    checks["missing_value"] = [
        f"{column} IS NULL"
        + (f" OR isnan({column})" if table.columns[column] == "float" else "")
        for column in table.required
    ]
    if table.unique:
        flagged_df = _flag_matching_rows(
            flagged_df,
            _find_conflicting_keys(candidates_df, stored_df, table.unique),
            "pair_taken",
        )
        checks["pair_taken"] = ["pair_taken"]
    for key, parent in table.parents.items():
        parent_keys_df = _filter_to_referenced_keys(
            warehouse.table(parent).selectExpr(f"id AS {key}"), staged_df
        )
        flagged_df = _flag_matching_rows(flagged_df, parent_keys_df, f"{key}_found")
    checks["no_parent"] = [
        f"({key} IS NOT NULL AND {key}_found IS NULL)" for key in table.parents
    ]

    when_clauses = (
        f"WHEN {' OR '.join(conditions)} THEN '{name}'"
        for name, conditions in checks.items()
        if conditions
    )
    outcome_expr = f"CASE {' '.join(when_clauses)} ELSE 'published' END AS outcome"
    return flagged_df.selectExpr(*table.columns, outcome_expr)


def publish(
    staged_dfs: Mapping[str, DataFrame], store: TableStore, name: str | None = None
) -> DataFrame:
    """Idempotently append the valid staged rows and return the outcome of each distinct row.

    Invalid rows are written in full to `quarantined_<table>`. Parent tables are validated first,
    because a staged speech may only reference stored rows or staged rows that get published.
    `name` identifies the batch and defaults to a hash of its content.
    """
    store.refresh()
    name = register_batch_name(
        store, "staged", name, *(staged_dfs[table] for table in sorted(staged_dfs))
    )
    outcomes_table = f"outcomes_{name}"
    if outcomes_table in store.tables:
        return store.read(outcomes_table)

    def validate_and_append(table: Table) -> DataFrame:
        outcomes_df = classify_staged_rows(
            staged_dfs[table.name], table, Warehouse.in_store(store)
        )
        classified_df = stage_to_parquet(outcomes_df, "outcomes")
        run_concurrently(
            store.spark,
            lambda: store.append(
                table.name, classified_df.filter(_PUBLISHED_FILTER).drop("outcome")
            ),
            lambda: store.append(
                f"quarantined_{table.name}",
                classified_df.filter(f"NOT {_PUBLISHED_FILTER}"),
            ),
        )
        return classified_df.selectExpr(
            f"'{table.name}' AS table_name", "id", "outcome"
        )

    parent_outcomes = run_concurrently(
        store.spark,
        partial(validate_and_append, POLITICIAN),
        partial(validate_and_append, SPEECH_SCORE),
    )
    store.replace(
        outcomes_table,
        reduce(DataFrame.union, [*parent_outcomes, validate_and_append(SPEECH)]),
    )
    store.publish()
    return store.read(outcomes_table)


def publish_staged(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the source's staged rows to the target, or to a copy of the stored warehouse."""
    store = TableStore(spark, target or copy_warehouse(spark, source))
    return publish(read_staged(spark, source), store)


def _filter_to_referenced_keys(
    stored_keys_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    """Keep only the stored keys that staged rows use, avoiding a large shuffle for small batches."""
    key_columns = stored_keys_df.columns
    return stored_keys_df.join(
        staged_df.select(*key_columns).distinct(), key_columns, "semi"
    )


def _find_conflicting_keys(
    candidates_df: DataFrame, stored_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the non-null candidate keys that are duplicated in the batch or already stored."""
    keys_df = (
        candidates_df.select(*key_columns)
        .dropna()
        .union(
            _filter_to_referenced_keys(stored_df.select(*key_columns), candidates_df)
        )
    )
    return (
        aggregate(keys_df, key_columns, "count(*) AS holders")
        .filter("holders > 1")
        .drop("holders")
    )


def _flag_matching_rows(
    df: DataFrame, keys_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add a column that is true for rows matching a key, else null. The keys must be distinct."""
    return lookup_join(
        df, keys_df.selectExpr("*", f"true AS {flag_column}"), keys_df.columns, "left"
    )
