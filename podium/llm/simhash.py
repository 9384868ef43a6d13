"""SimHash fingerprinting and near-duplicate search, using only built-in Spark functions.

See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.frames import named, replicate_rows, materialize
from podium.operators.joins import lookup_join
from podium.operators.totals import aggregate

_BITS = 64

# Bits i and i + 32 are accumulated in the two 32-bit lanes of one sum. A text's total weight never
# exceeds its length in bytes, so neither lane can overflow.
_HALF = 32
_LANE_LOW_BITS = 1 << _HALF | 1
_MAX_TERM_WEIGHT = 16


def simhash(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), text_column: str = "text"
) -> DataFrame:
    """Return the `keys` and the 64-bit SimHash `fingerprint` of each row.

    Terms are lowercase word bigrams, plus the last word on its own. Each occurrence adds its weight
    to the bits set in its hash and subtracts it from the others. The weight is the length of the
    shorter word, so common short words contribute little. A fingerprint bit is set only if its
    total is strictly positive. Weights are partially aggregated in each task before the shuffle.

    Null or blank text has fingerprint 0. Keys may be null or non-unique, and duplicate rows are
    preserved. Other columns are dropped. Empty input produces empty output. Texts are never
    truncated.
    """
    key_cols = [f"key_{i}" for i in range(len(keys))]
    text = F.coalesce(named(text_column).cast("string"), F.lit(""))
    words = F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0)
    df = docs.select(*map(named, keys), F.xxhash64(text), words).toDF(
        *key_cols, "version", "words"
    )
    bigrams_expr = (
        "inline_outer(arrays_zip(words, slice(words, 2, size(words)))) AS (word, next)"
    )
    terms = df.selectExpr(*key_cols, "version", bigrams_expr).selectExpr(
        *key_cols,
        "version",
        "xxhash64(word, next) AS hash",
        f"least(nvl(octet_length(word), 0), octet_length(next), {_MAX_TERM_WEIGHT}) AS weight",
        "next IS NULL AS closes",
    )
    bit_sums = (
        f"sum((shiftright(hash, {i}) & {_LANE_LOW_BITS}) * weight)"
        for i in range(_HALF)
    )
    totals = aggregate(
        terms,
        [*key_cols, "version"],
        f"array({', '.join(bit_sums)}) AS ayes",
        "sum(weight) AS cast_votes",
        "count_if(closes) AS copies",
    )
    low_bit = f"IF(2 * (halves % {1 << _HALF}) > cast_votes, 1L, 0L)"
    high_bit = f"IF(2 * shiftright(halves, {_HALF}) > cast_votes, {1 << _HALF}L, 0L)"
    bits = f"transform(ayes, (halves, bit) -> shiftleft({low_bit} | {high_bit}, bit))"
    fingerprints = totals.selectExpr(
        *key_cols, f"reduce({bits}, 0L, (a, b) -> a | b) AS bits", "copies"
    )
    return replicate_rows(fingerprints, "copies").toDF(*keys, "fingerprint")


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / _BITS


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    radius: int = 3,
    num_blocks: int = 6,
    slice_size: int = 1024,
) -> DataFrame:
    """Find all unique pairs of distinct `fingerprint` values within Hamming distance `radius`.

    Returns the smaller as `fingerprint`, the larger as `other`, and their `distance`. The bits are
    split into `num_blocks` blocks, and a near-duplicate pair matches on at least
    `num_blocks - radius` of them. One table is built for each combination of that many blocks,
    permuted into a prefix, and only fingerprints with the same prefix are compared. More blocks
    mean more tables with smaller buckets. Buckets with more than `slice_size` fingerprints are
    salted across several tasks. Null fingerprints are ignored.
    """
    if not 0 <= radius < num_blocks <= _BITS:
        raise ValueError(
            f"There must be more blocks than the radius, and at most {_BITS}"
        )
    bit_ranges = pairwise(
        _BITS * block // num_blocks for block in range(num_blocks + 1)
    )
    tables = list(combinations(bit_ranges, num_blocks - radius))

    def build_prefixes(bits_expr: str) -> str:
        return f"array({', '.join(_permuted_prefix(bits_expr, table) for table in tables)})"

    distinct = materialize(fingerprints.select("fingerprint").dropna().distinct())
    entries = distinct.selectExpr(
        "*", f"posexplode({build_prefixes('fingerprint')}) AS (number, prefix)"
    )
    bucket_keys = ["number", "prefix"]
    sizes = entries.groupBy(bucket_keys).count().filter("count > 1")
    buckets = materialize(
        sizes.selectExpr(*bucket_keys, f"ceil(count / {slice_size}) AS slices")
    )
    entries = materialize(lookup_join(entries, buckets, bucket_keys))
    salted = entries.selectExpr(
        *bucket_keys, "fingerprint", "pmod(xxhash64(fingerprint), slices) slice"
    )
    all_slices_expr = "explode(sequence(0, slices - 1)) AS slice"
    probes = entries.selectExpr(*bucket_keys, "fingerprint AS other", all_slices_expr)
    return (
        salted.join(probes, [*bucket_keys, "slice"])
        .selectExpr("*", "bit_count(fingerprint ^ other) AS distance")
        .filter(f"fingerprint < other AND distance <= {radius}")
        .filter(
            f"array_position({build_prefixes('fingerprint ^ other')}, 0L) = number + 1"
        )
        .select("fingerprint", "other", "distance")
    )


def count_neighbours(
    fingerprints: DataFrame, radius: int = 3, num_blocks: int = 6
) -> DataFrame:
    """For each distinct `fingerprint`, count the other rows within `radius` bits as `n_near`."""
    counts = materialize(
        fingerprints.dropna(subset="fingerprint").groupBy("fingerprint").count()
    )
    symmetric_expr = (
        "stack(2, fingerprint, other, other, fingerprint) AS (centre, fingerprint)"
    )
    edges = find_near_duplicate_pairs(counts, radius, num_blocks).selectExpr(
        symmetric_expr
    )
    neighbour_counts = lookup_join(edges, counts, ["fingerprint"]).select(
        "centre", "count"
    )
    return aggregate(
        counts.union(neighbour_counts), ["fingerprint"], "sum(count) - 1 AS n_near"
    )


def _permuted_prefix(bits_expr: str, bit_ranges: Sequence[tuple[int, int]]) -> str:
    """Build a SQL expression that extracts and concatenates the given bit ranges."""
    parts, width = [], 0
    for low, high in bit_ranges:
        block = f"shiftrightunsigned(shiftleft({bits_expr}, {_BITS - high}), {_BITS - high + low})"
        parts.append(f"shiftleft({block}, {width})")
        width += high - low
    return " | ".join(parts)
