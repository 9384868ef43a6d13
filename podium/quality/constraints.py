"""Audit the key and NOT NULL constraints that a database would enforce but Parquet does not."""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from podium.operators.totals import aggregate
from podium.schema import STAGED_TABLES, TABLES
from podium.sources.tables import literal_table, read_table
from podium.warehouse import Warehouse, WarehouseSource, open_warehouse


class Rule(NamedTuple):
    table_name: str
    rule: str
    column_names: str
    parent_table: str | None = None


def _generate_rules() -> Iterator[Rule]:
    for table in TABLES.values():
        yield Rule(table.name, "primary_key", "id")
        if table.unique:
            yield Rule(table.name, "unique", ",".join(table.unique))
        for column in table.required:
            yield Rule(table.name, "not_null", column)
        for column, parent in table.parents.items():
            yield Rule(table.name, "foreign_key", column, parent)


RULES = tuple(_generate_rules())


def audit(warehouse: Warehouse, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per rule, with the number of violating rows in `violations`.

    Key rules also report `rows_checked` and `null_keys`, and foreign keys report `missing_ids`.
    Each table is scanned once, and all rules share a single key count aggregation. The tables
    are never joined, so partial aggregation reduces even a heavily skewed key to one row per task.
    """
    key_dfs = [
        keys_df
        for name in TABLES
        if (keys_df := extract_rule_keys(warehouse, name, rules)) is not None
    ]
    key_counts_df = aggregate(
        reduce(DataFrame.union, key_dfs),
        ["rule_number", "key", "label"],
        "count_if(is_checked) AS rows",
        "every(is_checked) AS lacks_parent",
    )
    rule_counts_df = aggregate(
        key_counts_df,
        ["rule_number"],
        "sum(rows) AS rows",
        "sum(IF(key IS NULL, rows, 0)) AS nulls",
        "sum(IF(key IS NOT NULL AND rows > 1, rows, 0)) AS repeats",
        "sum(IF(key IS NOT NULL AND lacks_parent, rows, 0)) AS orphans",
        "count_if(key IS NOT NULL AND lacks_parent) AS orphan_keys",
    )
    rules_df = literal_table(
        key_counts_df.sparkSession,
        [(rule_number, *rule) for rule_number, rule in enumerate(rules)],
        "rule_number int, table_name string, rule string, column_names string, parent_table string",
    )
    return rules_df.join(rule_counts_df, "rule_number", "left").selectExpr(
        *Rule._fields,
        "IF(rule = 'not_null', NULL, coalesce(rows, 0)) AS rows_checked",
        "coalesce(nulls, 0) AS null_keys",
        """coalesce(CASE rule WHEN 'primary_key' THEN nulls + repeats WHEN 'unique' THEN repeats
                              WHEN 'not_null' THEN nulls ELSE orphans END, 0) AS violations""",
        "IF(rule = 'foreign_key', coalesce(orphan_keys, 0), NULL) AS missing_ids",
    )


def constraint_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count primary key, unique and NOT NULL violations across stored and staged rows."""
    rules = [rule for rule in RULES if rule.rule != "foreign_key"]
    audit_df = audit(_with_staged_rows(spark, source), rules)
    return audit_df.select("table_name", "rule", "column_names", "violations")


def foreign_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count foreign key violations across stored and staged rows. Null keys are allowed."""
    rules = [rule for rule in RULES if rule.rule == "foreign_key"]
    audit_df = audit(_with_staged_rows(spark, source), rules)
    return audit_df.withColumnRenamed("column_names", "column_name").drop("rule")


def unreferenced_rows(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return the score rows, politicians and parties that no foreign key references."""
    warehouse = open_warehouse(spark, source)

    def find_unreferenced(rule: Rule) -> DataFrame:
        referenced_ids_df = (
            warehouse.table(rule.table_name)
            .selectExpr(f"{rule.column_names} AS id")
            .distinct()
        )
        unreferenced_df = warehouse.table(rule.parent_table).join(
            referenced_ids_df, "id", "anti"
        )
        return unreferenced_df.selectExpr(f"'{rule.parent_table}' AS table_name", "id")

    foreign_key_rules = (
        rule for rule in RULES if rule.parent_table not in (None, "date_dim")
    )
    return reduce(DataFrame.union, map(find_unreferenced, foreign_key_rules))


def read_staged(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Read the staged rows from the source directory, keyed by target table name."""
    return {
        name: read_table(spark, source, staged_table, TABLES[name].schema)
        for name, staged_table in STAGED_TABLES.items()
    }


def _with_staged_rows(spark: SparkSession, source: str) -> Warehouse:
    stored = open_warehouse(spark, source)
    staged_dfs = read_staged(spark, source)
    return stored.replacing(
        **{name: stored.table(name).union(staged_dfs[name]) for name in staged_dfs}
    )


def extract_rule_keys(
    warehouse: Warehouse, table: str, rules: Sequence[Rule]
) -> DataFrame | None:
    """Return each row's key for every rule that checks the table or references it as a parent."""
    entries = []
    for rule_number, rule in enumerate(rules):
        if rule.parent_table == table:
            entries.append(f"{rule_number}, id, string(NULL), false")
        elif rule.table_name == table:
            entries.append(_build_rule_entry(rule_number, rule))
    if not entries:
        return None
    stack_expr = f"stack({len(entries)}, {', '.join(entries)}) AS (rule_number, key, label, is_checked)"
    return (
        warehouse.table(table).selectExpr(stack_expr).filter("rule_number IS NOT NULL")
    )


def build_key_and_label_exprs(rule: Rule) -> tuple[str, str]:
    """Build the SQL expressions for a rule's `key` and `label`.

    Ids are used directly as the key. Unique constraints use the key 0 (null if any of their
    columns is null) and serialize the column values to JSON as the label.
    """
    columns = rule.column_names
    if rule.rule != "unique":
        return columns, "string(NULL)"
    not_null_expr = " AND ".join(
        f"{column} IS NOT NULL" for column in columns.split(",")
    )
    return f"IF({not_null_expr}, 0L, NULL)", f"to_json(struct({columns}))"


def _build_rule_entry(rule_number: int, rule: Rule) -> str:
    if rule.rule == "not_null":
        return f"IF({rule.column_names} IS NULL, {rule_number}, NULL), bigint(NULL), string(NULL), true"
    return f"{rule_number}, {', '.join(build_key_and_label_exprs(rule))}, true"
