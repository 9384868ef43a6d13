"""Append to a warehouse without rewriting existing data.

A batch is committed atomically if it satisfies the warehouse's key and not-null constraints.
Otherwise the entire batch is rejected with `BatchValidationError`.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from podium.operators.execution import run_concurrently
from podium.operators.totals import aggregate, compute_content_digest
from podium.plans.dimensions import DimensionLoader
from podium.plans.enforcement import ValidationCounts, enforce_constraints
from podium.plans.intake import FULL_LOAD, INBOX, DeliveryIngestor
from podium.plans.variants import AS_IS, Variant, register_variant
from podium.schema import SPEECH, TABLES
from podium.sources.store import TableStore
from podium.warehouse import SPEECH_COLUMNS, Warehouse, copy_warehouse


class AppendResult(NamedTuple):
    """Summary of an append. A new speech's id is its `row_id` plus `id_offset`.

    `checked` holds the validation counts for the new rows.
    """

    speeches_inserted: int
    rows_skipped: int
    id_offset: int
    first_speech_id: int
    first_politician_id: int
    last_speech_id: int = 2**63 - 1
    checked: ValidationCounts | None = None


def register_batch_name(
    store: TableStore, batch_type: str, name: str | None, *dfs: DataFrame
) -> str:
    """Register and return the batch name, or return the content digest if no name is given.

    Raises `ValueError` if the name is already registered with different content.
    """
    _require_unreserved(name)
    digest = compute_content_digest(*dfs)
    if (
        name
        and store.marks.setdefault(f"content:{batch_type}:{name}", digest) != digest
    ):
        raise ValueError(f"{store.root} already took other rows under the name {name}")
    return name or digest


def append(
    delivery_df: DataFrame,
    store: TableStore,
    variant: Variant | None = None,
    name: str | None = None,
) -> AppendResult:
    """Append a delivery idempotently, reusing existing party, politician and date rows.

    The result is committed with the rows under the delivery's name, which defaults to its content
    digest. Appending the same delivery again only returns the stored result. Skipped rows are
    written to the table `rejected_rows_<name>`. `variant` defaults to the warehouse's variant.
    """
    store.refresh()
    name = register_batch_name(store, "delivery", name, delivery_df)
    variant, commit_key = register_variant(store, variant, name), f"delivery:{name}"
    if commit_key in store.marks:
        return AppendResult(**store.marks[commit_key])

    ingestor, dimension_loader, _ = run_concurrently(
        store.spark,
        lambda: DeliveryIngestor(delivery_df, variant),
        lambda: DimensionLoader(store),
        lambda: _require_unique_row_ids(delivery_df),
    )
    first_speech_id = dimension_loader.last_speech_id() + 1
    id_offset = first_speech_id - ingestor.tally.first_row_id
    write_stats = ingestor.write(store, dimension_loader, id_offset, name)
    result = AppendResult(
        speeches_inserted=write_stats.speeches_inserted,
        rows_skipped=write_stats.rows_skipped,
        id_offset=id_offset,
        first_speech_id=first_speech_id,
        first_politician_id=dimension_loader.last_id("politician") + 1,
        last_speech_id=ingestor.tally.last_row_id + id_offset,
        checked=enforce_constraints(store, name),
    )
    store.marks[commit_key] = result._asdict()
    store.publish()
    return result


def append_rows(
    batch: Mapping[str, DataFrame], store: TableStore, name: str | None = None
) -> ValidationCounts:
    """Idempotently append prepared rows with preassigned ids to any of the five tables.

    The batch is identified by its name, which defaults to its content digest. Resubmitting a
    committed batch only returns its validation counts; under a new name it is validated again.
    """
    if not batch or not batch.keys() <= TABLES.keys():
        raise ValueError(f"A batch has rows for some of the tables {', '.join(TABLES)}")
    store.refresh()
    tables = {
        t: batch[t].to(StructType.fromDDL(TABLES[t].schema))
        for t in TABLES
        if t in batch
    }
    _require_unreserved(name)
    # A rejected batch does not claim a new name, so defer the digest scan until validation passes.
    has_new_name = bool(name) and f"rows:{name}" not in store.marks
    if not has_new_name:
        name = register_batch_name(store, "rows", name, *tables.values())
    if (commit_key := f"rows:{name}") not in store.marks:
        run_concurrently(
            store.spark, *(partial(store.append, *table) for table in tables.items())
        )
        if "speech_score" in tables:
            # An existing foreign key may now reference scores not denormalized onto its speech row.
            store.adopt("speech", [], SPEECH.schema)
        store.marks[commit_key] = enforce_constraints(store, name)
        if has_new_name:
            register_batch_name(store, "rows", name, *tables.values())
        store.publish()
    return store.marks[commit_key]


def append_delivery(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append the scored speeches to `target`, by default a new copy of the stored warehouse.

    Returns all speeches in the target, each with its origin, its source id, and whether its
    speaker was new to the warehouse.
    """
    store = TableStore(spark, target or copy_warehouse(spark, source))
    result = append(AS_IS.read(spark, source), store, AS_IS)
    is_appended = (
        f"(speech_id BETWEEN {result.first_speech_id} AND {result.last_speech_id})"
    )
    speeches_df = Warehouse.in_store(store).flat_speeches()
    return speeches_df.selectExpr(
        f"IF({is_appended}, 'delivered', 'stored') AS origin",
        f"speech_id - IF({is_appended}, {result.id_offset}L, 0) AS source_id",
        "speech_id",
        f"{is_appended} AND speaker >= {result.first_politician_id} AS new_speaker",
        *SPEECH_COLUMNS,
    )


def _require_unreserved(name: str | None) -> None:
    if name in (FULL_LOAD, INBOX):
        raise ValueError(f"The name {name} is reserved")


def _require_unique_row_ids(delivery_df: DataFrame) -> None:
    """Raise `ValueError` if any `row_id` is null or duplicated.

    Row ids become primary keys, including those of rejected rows that are recovered later.
    """
    counts_df = aggregate(delivery_df, ["row_id"], "count(*) AS rows")
    if violation := counts_df.filter("row_id IS NULL OR rows > 1").first():
        raise ValueError(
            f"row_id must be filled and unique; {violation.rows} rows have {violation.row_id}"
        )
