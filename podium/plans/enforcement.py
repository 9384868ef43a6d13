"""Validate appended rows against the warehouse constraints before they are published."""

from functools import partial

from pyspark.sql import DataFrame

from podium.operators.execution import run_concurrently
from podium.quality.batches import VIOLATION_TYPES, ViolatingRows, check_batch
from podium.schema import TABLES
from podium.sources.store import TableStore
from podium.warehouse import Warehouse

ValidationCounts = dict[str, dict[str, int]]


class BatchValidationError(ValueError):
    """Raised when a batch violates warehouse constraints. `counts` comes from `check_batch`."""

    def __init__(self, name: str, counts: ValidationCounts):
        messages = (
            f"{table_counts[violation]} rows of {table} break a {rule} rule (see {get_violations_table_name(table, name)})"
            for table, table_counts in counts.items()
            for violation, rule in VIOLATION_TYPES.items()
            if table_counts[violation]
        )
        super().__init__(f"The batch {name} was refused: {'; '.join(messages)}")
        self.counts = counts


def get_violations_table_name(table_name: str, batch_name: str) -> str:
    """Return the name of the table that stores a batch's invalid rows and their `broken_rules`."""
    return f"refused_{table_name}_in_{batch_name}"


def read_added_since(store: TableStore, version: int) -> Warehouse:
    """Return the rows appended to the five warehouse tables since a published version."""
    snapshot = store.at(version)

    def read_new_rows(name: str) -> DataFrame:
        existing_folders = set(snapshot.folders(name))
        new_folders = [
            folder for folder in store.folders(name) if folder not in existing_folders
        ]
        return store.scan(name, new_folders, TABLES[name].schema)

    return Warehouse(read_new_rows)


def enforce_constraints(store: TableStore, name: str) -> ValidationCounts:
    """Read back and validate the rows appended to a store but not yet published.

    If any row violates a constraint, discard all unpublished writes, publish only the violating
    rows to separate tables, and raise `BatchValidationError`.
    """

    def quarantine_violations(violations: ViolatingRows) -> ViolatingRows:
        store.refresh()
        violation_tables = {
            get_violations_table_name(table, name): df
            for table, df in violations.items()
        }
        run_concurrently(
            store.spark,
            *(partial(store.replace, *item) for item in violation_tables.items()),
        )
        return {
            table: store.read(get_violations_table_name(table, name))
            for table in violations
        }

    published = Warehouse.in_store(store.at(store.version))
    counts, violations = check_batch(
        read_added_since(store, store.version), published, keep=quarantine_violations
    )
    if not violations:
        return counts
    store.publish()
    raise BatchValidationError(name, counts)
