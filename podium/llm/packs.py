"""Batched corpus-wide lookups of text fragments, without a Spark row per fragment.

Documents are hash-partitioned into *packs* of a few megabytes. A pack sends each distinct key once
to the bucket that owns it, as one array per bucket, and is then cogrouped with the replies. Even a
hot key found in a third of all documents reaches its bucket only once per pack, and no positions
are shuffled. Packs depend only on their rows' values, so any failed task can be safely retried.

With very many packs, those arrays would shrink to single items and a hot key would overload its
bucket. Messages are then routed through relays, with identical results. Given n packs and n
buckets, each relay serves sqrt(n) of each. It merges its packs' requests to its buckets, forwards
them as if it were one pack, and fans the replies back out. This limits fan-in and fan-out to
sqrt(n) at every step.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, isqrt
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from podium.llm.arrays import lists, run_offsets
from podium.llm.frames import as_arrow

PACK_BYTES = 4 << 20
_SMALLEST_PACK_BYTES = 64 << 10

# Maximum bytes of text per task. A task processes its packs sequentially.
_TASK_BYTES = 256 << 20

# Relays are used when a pack has fewer than this many bytes per bucket. Below this threshold, their
# two extra shuffles add few bytes and eliminate most of the rows.
_PACK_BYTES_PER_BUCKET = 16

# Takes a pack's rows and the replies to that pack, one table per previous lookup.
PackFunction = Callable[[pa.Table, list[pa.Table]], Iterable]


class Lookup(Protocol):
    """A keyed lookup with request columns `items` and reply columns `answers`.

    In `answers`, `{key}` is a placeholder for the key type. Each method receives message tables
    that can be read with `decode_messages`.
    """

    items: str
    answers: str

    def answer(self, requests: pa.Table) -> list:
        """Answer a bucket's requests. Return ascending destination packs and the reply columns."""

    def merge(self, requests: pa.Table) -> list:
        """Merge a relay's duplicate requests. Return ascending keys and the remaining columns."""

    def spread(self, requests: pa.Table, replies: pa.Table) -> list:
        """Fan out the replies to a relay's merged requests, in the same format as `answer`."""


class Packs:
    """Rows with `id` and `text`, hash-partitioned into `count` packs, with `count` buckets."""

    def __init__(
        self, rows: DataFrame, partition_hash: Column, size: int, pack_bytes: int
    ):
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self.count = max(
            1,
            ceil(size / pack_bytes),
            min(shuffle_partitions, size // _SMALLEST_PACK_BYTES),
        )
        self.mean_bytes = size // self.count
        self.relayed = self.count > max(1, pack_bytes // _PACK_BYTES_PER_BUCKET)
        self._tasks = min(self.count, max(shuffle_partitions, ceil(size / _TASK_BYTES)))
        self._rows = rows.withColumn(
            "pack", F.pmod(partition_hash, self.count).cast("int")
        )

    def apply(
        self,
        func: PackFunction,
        schema: str | StructType,
        replies: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Apply `func` to each pack's sorted rows. It must return the columns of `schema`."""
        packs = self._grouped(self._rows, "pack")
        if not replies:
            return _apply_grouped(
                packs, lambda rows: func(_sort_pack(rows), []), schema
            )

        lookup_ids = range(len(replies))

        def apply_with_replies(rows: pa.Table, messages: pa.Table) -> Iterable:
            pack_replies = [
                messages.filter(pc.equal(messages["question"], i)) for i in lookup_ids
            ]
            return func(_sort_pack(rows), pack_replies)

        tagged_replies = [
            reply.withColumn("question", F.lit(i)) for i, reply in enumerate(replies)
        ]
        messages = reduce(lambda acc, df: acc.unionByName(df, True), tagged_replies)
        return _apply_cogrouped(
            packs, self._grouped(messages, "pack"), apply_with_replies, schema
        )

    def enquire(
        self,
        build_requests: PackFunction,
        lookup: Lookup,
        replies: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Run `lookup` and return the replies to each pack.

        `build_requests` returns ascending keys from `to_bucketed_keys` and the `items` columns.
        """
        request_schema = f"pack int, bucket int, keys array<int>, {lookup.items}"
        reply_schema = f"bucket int, pack int, {lookup.answers}"
        fanout = isqrt(self.count - 1) + 1

        def send_to_buckets(rows: pa.Table, pack_replies: list[pa.Table]) -> list:
            return _route_by_bucket(rows["pack"], *build_requests(rows, pack_replies))

        def send_to_relays(rows: pa.Table, pack_replies: list[pa.Table]) -> list:
            keys, *columns = build_requests(rows, pack_replies)
            first_relay = rows["pack"][0].as_py() // fanout * fanout
            return encode_messages(
                rows["pack"], first_relay + (keys >> 32) // fanout, keys, *columns
            )

        def forward_requests(requests: pa.Table) -> list:
            return _route_by_bucket(requests["relay"], *lookup.merge(requests))

        def answer_requests(requests: pa.Table) -> list:
            return encode_messages(requests["bucket"], *lookup.answer(requests))

        def fan_out_replies(requests: pa.Table, bucket_replies: pa.Table) -> list:
            return encode_messages(
                requests["relay"], *lookup.spread(requests, bucket_replies)
            )

        def query_buckets(requests: DataFrame) -> DataFrame:
            return _apply_grouped(
                self._grouped(requests, "bucket"),
                answer_requests,
                reply_schema.format(key="int"),
            )

        if not self.relayed:
            return query_buckets(self.apply(send_to_buckets, request_schema, replies))
        relay_schema = f"pack int, relay int, keys array<long>, {lookup.items}"
        relays = self._grouped(
            self.apply(send_to_relays, relay_schema, replies), "relay"
        )
        bucket_replies = self._grouped(
            query_buckets(_apply_grouped(relays, forward_requests, request_schema)),
            "pack",
        )
        return _apply_cogrouped(
            relays, bucket_replies, fan_out_replies, reply_schema.format(key="long")
        )

    def census(
        self, get_hashes: PackFunction, replies: Sequence[DataFrame] = ()
    ) -> DataFrame:
        """Count hashes across the corpus. `get_hashes` yields a pack's hashes as arrays.

        Read each pack's result with `Frequencies.from_reply`.
        """
        num_buckets = self.count

        def count_pack_hashes(rows: pa.Table, pack_replies: list[pa.Table]) -> list:
            partial_counts = [np.zeros((2, 0), np.int64)]
            for hashes in get_hashes(rows, pack_replies):
                partial_counts.append(
                    np.unique(to_bucketed_keys(hashes, num_buckets), return_counts=True)
                )
            keys, counts = np.concatenate(partial_counts, axis=1)
            order = np.argsort(keys, kind="stable")
            group_starts = run_offsets(keys[order])[:-1]
            return [
                keys[order[group_starts]],
                np.add.reduceat(counts[order], group_starts),
            ]

        return self.enquire(count_pack_hashes, _CountLookup(num_buckets), replies)

    def _grouped(self, rows: DataFrame, partition_column: str) -> GroupedData:
        return rows.repartitionById(self._tasks, F.col(partition_column)).groupBy(
            partition_column
        )


@dataclass(frozen=True)
class Frequencies:
    """Corpus-wide counts for the hashes in one pack.

    Each hash is reduced to a bucket id plus 32 bits. Collisions can therefore occasionally inflate
    a count, but counts are never too low and are consistent across packs.
    """

    keys: np.ndarray
    counts: np.ndarray
    buckets: int

    @classmethod
    def from_reply(cls, reply: pa.Table, buckets: int) -> "Frequencies":
        senders, keys, counts = decode_messages(reply, "bucket", "keys", "seen")
        if keys.dtype == np.int32:
            keys = senders.astype(np.int64) << 32 | keys.view(np.uint32)
        return cls(
            np.append(keys, np.iinfo(np.int64).max), np.append(counts, 1), buckets
        )

    def of(self, hashes: np.ndarray) -> np.ndarray:
        keys = to_bucketed_keys(hashes, self.buckets)
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, self.counts[indices], 1)


@dataclass(frozen=True)
class _CountLookup:
    """A `Lookup` that returns each key's total count. Keys that occur only once get no reply."""

    buckets: int

    items = "seen array<int>"
    answers = "keys array<{key}>, seen array<int>"

    def answer(self, requests: pa.Table) -> list:
        packs, keys, counts = decode_messages(requests, "pack", "keys", "seen")
        _, totals, inverse = _sum_by_key(keys, counts)
        return _filter_repeated_keys(packs, keys, totals[inverse])

    def merge(self, requests: pa.Table) -> list:
        _, keys, counts = decode_messages(requests, "pack", "keys", "seen")
        return _sum_by_key(keys, counts)[:2]

    def spread(self, requests: pa.Table, replies: pa.Table) -> list:
        packs, keys = decode_messages(requests, "pack", "keys")
        totals = Frequencies.from_reply(replies, self.buckets).of(keys.view(np.uint64))
        return _filter_repeated_keys(packs, keys, totals)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Return the distinct keys, their totals, and each input key's index into the distinct keys."""
    distinct, inverse = np.unique(keys, return_inverse=True)
    return [
        distinct,
        np.minimum(np.bincount(inverse, counts), 2**31 - 1).astype(np.int32),
        inverse,
    ]


def _filter_repeated_keys(
    packs: np.ndarray, keys: np.ndarray, totals: np.ndarray
) -> list[np.ndarray]:
    is_repeated = totals > 1
    return [packs[is_repeated], keys[is_repeated], totals[is_repeated]]


def total_text_bytes(docs: DataFrame, text: Column) -> int:
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def to_bucketed_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Convert each hash to a key with the bucket id in the high bits, followed by 32 hash bits."""
    return (hashes % np.uint64(buckets << 32)).view(np.int64)


def encode_messages(
    sender: pa.ChunkedArray, receivers: np.ndarray, *columns: Sequence
) -> list:
    """Batch items sorted by receiver into rows of sender, receiver and one list per column."""
    offsets = run_offsets(receivers)
    senders = np.full(len(offsets) - 1, sender[0].as_py())
    return [
        senders,
        receivers[offsets[:-1]],
        *(lists(column, offsets) for column in columns),
    ]


def decode_messages(messages: pa.Table, sender_column: str, *names: str) -> list:
    """Invert `encode_messages`. Return each item's sender, sorted, and the flattened columns."""
    messages = messages.sort_by(sender_column)
    senders = np.repeat(
        messages[sender_column].to_numpy(),
        pc.list_value_length(messages[names[0]]).to_numpy(),
    )
    columns = (pc.list_flatten(messages[name]).combine_chunks() for name in names)
    return [
        senders,
        *(c.to_numpy() if pa.types.is_integer(c.type) else c for c in columns),
    ]


def _route_by_bucket(
    sender: pa.ChunkedArray, keys: np.ndarray, *columns: Sequence
) -> list:
    return encode_messages(sender, keys >> 32, keys.astype(np.int32), *columns)


def _apply_grouped(
    groups: GroupedData, func: Callable, schema: str | StructType
) -> DataFrame:
    as_table = _make_table_factory(schema)
    return groups.applyInArrow(lambda rows: as_table(func(rows)), schema)


def _apply_cogrouped(
    groups: GroupedData, others: GroupedData, func: Callable, schema: str | StructType
) -> DataFrame:
    as_table = _make_table_factory(schema)
    cogrouped = groups.cogroup(others)
    return cogrouped.applyInArrow(
        lambda left, right: as_table(func(left, right)), schema
    )


def _make_table_factory(schema: str | StructType) -> Callable[[Iterable], pa.Table]:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return partial(_as_table, to_arrow_schema(spark_schema))


def _sort_pack(pack: pa.Table) -> pa.Table:
    return pack.sort_by([("text", "ascending"), ("id", "ascending")])


def _as_table(schema: pa.Schema, columns: Iterable) -> pa.Table:
    arrays = [
        as_arrow(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.Table.from_arrays(arrays, schema=schema)
