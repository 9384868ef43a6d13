"""Detect duplicate files by hashing their records, so a resent file does not duplicate speeches.

File names are unreliable: one source reuses the same name every month, and another renames files
when resending them. Raw bytes also vary with compression, line endings and column order.
"""

from pyspark.sql import DataFrame

from podium.operators.joins import lookup_join
from podium.operators.totals import aggregate
from podium.schema import DELIVERY_COLUMNS

FILE_CONTENTS = "file_contents"
FILE_CONTENTS_SCHEMA = "file_name string, digest string"


def compute_file_digests(df: DataFrame) -> DataFrame:
    """Compute a `digest` of each file's records, independent of row order and split boundaries.

    The digest combines two sums of 64-bit hashes, both partially aggregated before the shuffle.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in DELIVERY_COLUMNS)
    hash_sums = ", ".join(
        f"sum(CAST(xxhash64({salt}, {hash_inputs}) AS DECIMAL(28)))" for salt in (0, 1)
    )
    return aggregate(
        df, ["file_name"], f"sha2(concat_ws(':', count(*), {hash_sums}), 256) AS digest"
    )


def find_duplicate_files(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Map each duplicate `file_name` to its `original`: an existing file, else the first by name."""
    combined_df = existing_df.selectExpr("*", "false AS is_new").union(
        incoming_df.selectExpr("*", "true")
    )
    originals_df = aggregate(
        combined_df, ["digest"], "min(struct(is_new, file_name)) AS first"
    )
    duplicates_df = lookup_join(incoming_df, originals_df, ["digest"])
    duplicates_df = duplicates_df.filter(
        "NOT first.is_new OR first.file_name != file_name"
    )
    return duplicates_df.selectExpr("file_name", "first.file_name AS original")
