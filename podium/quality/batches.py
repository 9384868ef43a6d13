"""Validate new rows against warehouse constraints, at a cost that scales with the batch size.

A full audit shuffles every stored key. This check reads only the key columns of stored tables and
shuffles only keys that the batch may conflict with or reference: the Parquet reader skips ids
outside the batch's range, and a Bloom filter of the batch's keys prunes the rest. The remaining
keys are compared exactly, so Bloom filter false positives do not affect the result.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from podium.operators.bloom import MAX_FILTER_BYTES, apply_bloom_filter
from podium.operators.execution import new_scratch_path, stage_to_parquet
from podium.operators.joins import lookup_join
from podium.operators.totals import aggregate
from podium.quality.constraints import (
    RULES,
    Rule,
    build_key_and_label_exprs,
    extract_rule_keys,
)
from podium.schema import TABLES
from podium.session import temporary_settings
from podium.sources.store import TableStore
from podium.warehouse import Warehouse

# Maps each violation count metric to the rule type it covers.
VIOLATION_TYPES = {
    "bad_ids": "primary_key",
    "missing_values": "not_null",
    "taken_pairs": "unique",
    "no_parent": "foreign_key",
}

# Uniqueness rules come first. A foreign key's domain is the primary key rule of the parent table
# it references; every other rule is its own domain.
_UNIQUENESS_RULES = [rule for rule in RULES if rule.rule in ("primary_key", "unique")]
_RULES = _UNIQUENESS_RULES + [rule for rule in RULES if rule not in _UNIQUENESS_RULES]
_DOMAINS = [
    _RULES.index(
        Rule(rule.parent_table, "primary_key", "id") if rule.parent_table else rule
    )
    for rule in _RULES
]
_KEY = ["domain", "key", "label"]

ViolatingRows = dict[str, DataFrame]


class ValidationResult(NamedTuple):
    """Batch validation result. `counts` holds `rows_offered` and the `VIOLATION_TYPES` per table.

    `offenders` maps each table with violations to its violating rows and their `broken_rules`.
    """

    counts: dict[str, dict[str, int]]
    offenders: ViolatingRows


def _stage_violating_rows(offenders: ViolatingRows) -> ViolatingRows:
    return {name: stage_to_parquet(df, "offenders") for name, df in offenders.items()}


def check_batch(
    batch: Warehouse,
    stored: Warehouse,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    keep: Callable[[ViolatingRows], ViolatingRows] = _stage_violating_rows,
) -> ValidationResult:
    """Validate each row of a batch against the stored rows and the rest of the batch.

    Null foreign keys and NaN scores are valid, but exact duplicate rows conflict with each other.
    Violations that involve only stored rows are not reported.

    If there are violations, `keep` must write each DataFrame of violating rows in full and return
    the written data. Violation counts are collected during that write.
    """
    batch_keys_df = reduce(
        DataFrame.union, (extract_rule_keys(batch, name, _RULES) for name in TABLES)
    )
    batch_keys_df = batch_keys_df.filter("is_checked").withColumn(
        "domain", F.lit(_DOMAINS)[batch_keys_df.rule_number]
    )
    stats_exprs = (
        "count(*) AS rows",
        "count(key) AS filled",
        "min(key) AS low",
        "max(key) AS high",
    )
    key_stats = aggregate(
        batch_keys_df, ["rule_number", "domain"], *stats_exprs
    ).collect()

    counts = {
        name: dict.fromkeys(["rows_offered", *VIOLATION_TYPES], 0) for name in TABLES
    }
    invalid_tables = set()
    for stats in key_stats:
        rule = _RULES[stats.rule_number]
        if rule.rule in ("primary_key", "not_null") and stats.filled < stats.rows:
            invalid_tables.add(rule.table_name)
        if rule.rule == "primary_key":
            counts[rule.table_name]["rows_offered"] = stats.rows

    non_null_keys_df = batch_keys_df.filter("key IS NOT NULL")
    key_count = sum(stats.filled for stats in key_stats)
    stored_keys_df = apply_bloom_filter(
        _get_stored_keys(stored, key_stats),
        non_null_keys_df.select(_KEY),
        key_count,
        max_filter_bytes,
    )
    violating_keys = _stage_keys_by_rule(
        _find_violating_keys(non_null_keys_df, stored_keys_df)
    )
    invalid_tables.update(rule.table_name for rule in violating_keys)
    if not invalid_tables:
        return ValidationResult(counts, {})

    # These metrics are observed in the write's final stage, where Spark counts a retried task once.
    violation_metrics = [
        F.expr(
            f"count_if(exists(broken_rules, r -> startswith(r, '{rule}'))) AS {metric}"
        )
        for metric, rule in VIOLATION_TYPES.items()
    ]
    observations = {name: Observation() for name in TABLES if name in invalid_tables}
    observed_dfs = {
        name: _find_violating_rows(batch.table(name), name, violating_keys).observe(
            observation, *violation_metrics
        )
        for name, observation in observations.items()
    }
    violating_rows = keep(observed_dfs)
    for name, observation in observations.items():
        counts[name].update(observation.get)
    return ValidationResult(counts, violating_rows)


def _get_stored_keys(stored: Warehouse, key_stats: list[Row]) -> DataFrame:
    """Return the stored keys, pruning the two large tables to the id ranges used by the batch."""

    def filter_to_id_ranges(name: str) -> DataFrame:
        table_stats = [
            stats for stats in key_stats if _RULES[stats.domain].table_name == name
        ]
        range_filters = [
            f"id BETWEEN {stats.low} AND {stats.high}"
            for stats in table_stats
            if stats.filled
        ]
        df = stored.table(name)
        return (
            df
            if TABLES[name].unique
            else df.filter(" OR ".join(range_filters) or "false")
        )

    key_dfs = (
        extract_rule_keys(Warehouse(filter_to_id_ranges), name, _UNIQUENESS_RULES)
        for name in TABLES
    )
    return reduce(DataFrame.union, key_dfs).selectExpr(
        "rule_number AS domain", "key", "label"
    )


def _find_violating_keys(
    batch_keys_df: DataFrame, stored_keys_df: DataFrame
) -> DataFrame:
    """Return the batch keys that violate uniqueness or reference a missing parent row."""
    key_counts_df = aggregate(
        batch_keys_df.unionByName(stored_keys_df, allowMissingColumns=True),
        _KEY,
        "count_if(coalesce(rule_number, domain) = domain) AS holders",
        "min(rule_number) AS rule_number",
    )
    violating_keys_df = key_counts_df.filter(
        "holders = 0 OR (holders > 1 AND rule_number = domain)"
    )
    return violating_keys_df.select("rule_number", "key", "label")


def _stage_keys_by_rule(violating_keys_df: DataFrame) -> dict[Rule, DataFrame]:
    """Stage violating keys partitioned by rule, so each join reads only its own rule's keys."""
    spark = violating_keys_df.sparkSession
    schema = violating_keys_df.drop("rule_number").schema
    scratch_store = TableStore(spark, new_scratch_path(spark, "broken-keys"))
    # Allow one concurrent writer per rule so tasks don't have to sort by the partition column.
    with temporary_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": len(_RULES)}
    ):
        partition_dirs = scratch_store.write(
            "keys", violating_keys_df, folder_per="rule_number"
        )
    return {
        _RULES[int(partition_dir.rpartition("=")[2])]: scratch_store.scan(
            "keys", [partition_dir], schema
        )
        for partition_dir in partition_dirs
    }


def _find_violating_rows(
    df: DataFrame, table: str, violating_keys: dict[Rule, DataFrame]
) -> DataFrame:
    """Return the violating rows, joining only for the rules that have violating keys."""
    rule_name_exprs = []
    for rule_number, rule in enumerate(_RULES):
        if rule.table_name != table:
            continue
        conditions = [f"{rule.column_names} IS NULL"] * (
            rule.rule in ("primary_key", "not_null")
        )
        if rule in violating_keys:
            conditions.append(flag_column := f"breaks_{rule_number}")
            keys_df = violating_keys[rule].selectExpr(
                "key", "label", f"true AS {flag_column}"
            )
            keyed_df = df.withColumns(
                dict(
                    zip(("key", "label"), map(F.expr, build_key_and_label_exprs(rule)))
                )
            )
            df = lookup_join(keyed_df, keys_df, ["key", "label"], "left")
        violation_expr = " OR ".join(conditions) or "false"
        rule_name_exprs.append(
            f"IF({violation_expr}, '{rule.rule} ({rule.column_names})', NULL)"
        )
    broken_rules_expr = (
        f"array_compact(array({', '.join(rule_name_exprs)})) AS broken_rules"
    )
    return df.selectExpr(*TABLES[table].columns, broken_rules_expr).filter(
        "size(broken_rules) > 0"
    )
