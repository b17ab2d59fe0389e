"""Aggregate counts per key across a host's partitions, giving each partition its keys' totals in all the others.

A partition (``part``) sends one request row to each *bucket*, a key range, and larger hosts need more buckets. When
that would shuffle too many rows, aggregation runs in two stages: partitions are assigned round-robin to groups
(``team``) with fewer buckets each. Each bucket is first aggregated within its group, and only those totals are merged
across groups, hash-partitioned into as many *slices* as there are groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfcast.llm.arrays import to_list_array, is_run_start, counts_to_offsets
from shelfcast.llm.tasks import Columns, flat, list_sizes

COUNT_REQUEST_SCHEMA = "host STRING, part BIGINT, teams BIGINT, bucket BIGINT, places BINARY, gaps BINARY, counts BINARY"
_COUNT_RESPONSE_SCHEMA = (
    "host STRING, part BIGINT, bucket BIGINT, places BINARY, elsewhere BINARY"
)
_TOTALS_SCHEMA = "host STRING, bucket BIGINT, team BIGINT, slice BIGINT, keys ARRAY<BIGINT>, counts ARRAY<BIGINT>"

# Each aggregation bucket holds roughly as many keys as this number of partitions.
_PARTITIONS_PER_BUCKET = 4
# Maximum buckets per group. This also bounds the number of groups, for up to 16 million partitions per host.
BUCKETS_PER_GROUP = 2048
_LENGTH_BYTES = 4


def compress(data: bytes) -> bytes:
    return len(data).to_bytes(_LENGTH_BYTES) + pa.compress(data, "zstd", asbytes=True)


def decompress(data: bytes) -> bytes:
    return pa.decompress(
        data[_LENGTH_BYTES:], int.from_bytes(data[:_LENGTH_BYTES]), "zstd", asbytes=True
    )


def partition_group_count(partition_count: Column, buckets_per_group: int) -> Column:
    return F.ceil(partition_count / (_PARTITIONS_PER_BUCKET * buckets_per_group))


def offer(
    partition: pa.Table,
    keys: np.ndarray,
    counts: np.ndarray,
    bits: int = 64,
    places: np.ndarray | None = None,
) -> Columns:
    """Build a partition's request rows, one per bucket, with the ``counts`` of its sorted, distinct ``keys``.

    The ``parts`` and ``teams`` columns of ``partition`` give the host's partition and group counts. Keys are unsigned
    hashes of width ``bits``, which must be the same for all partitions of the host. ``places`` holds the sorted
    positions where the keys were found, and is passed through to the responses.
    """
    bucket_count = -(
        -partition["parts"][0].as_py()
        // (_PARTITIONS_PER_BUCKET * partition["teams"][0].as_py())
    )
    buckets = (keys // np.uint64(max(((1 << bits) - 1) // bucket_count, 1))).astype(
        np.int64
    )
    bucket_starts = np.flatnonzero(is_run_start(buckets))
    return {
        **{
            name: pa.repeat(partition[name][0], len(bucket_starts))
            for name in ("host", "part", "teams")
        },
        "bucket": buckets[bucket_starts],
        "places": [
            (
                None
                if start or places is None
                else _compress_integers(np.diff(places, prepend=0))
            )
            for start in bucket_starts
        ],
        "gaps": [
            _compress_integers(np.diff(bucket_keys, prepend=np.uint64(0)))
            for bucket_keys in np.split(keys, bucket_starts)[1:]
        ],
        "counts": [
            _compress_integers(bucket_counts)
            for bucket_counts in np.split(counts, bucket_starts)[1:]
        ],
    }


def resolve_count_requests(offers: DataFrame, max_groups: int) -> DataFrame:
    """Return one response row per request in ``offers``, to be read by :func:`decode_other_partition_counts`.

    No host may have more than ``max_groups`` groups. Skew from hot keys is bounded: a bucket receives a key at most
    once per partition in one group, and a slice at most once per group.
    """
    if max_groups <= 1:
        return offers.groupBy("host", "bucket").applyInArrow(
            lambda bucket: _sum_bucket(bucket), _COUNT_RESPONSE_SCHEMA
        )

    def group_requests() -> GroupedData:
        # Fresh column ids let the analyser distinguish the two branches; they still share one shuffle.
        return (
            offers.toDF(*offers.columns)
            .withColumn("team", F.expr("part % teams"))
            .groupBy("host", "bucket", "team")
        )

    slices = (
        group_requests()
        .applyInArrow(_aggregate_group_totals, _TOTALS_SCHEMA)
        .groupBy("host", "bucket", "slice")
    )
    other_group_totals = slices.applyInArrow(
        _sum_other_group_totals, _TOTALS_SCHEMA
    ).groupBy("host", "bucket", "team")
    return (
        group_requests()
        .cogroup(other_group_totals)
        .applyInArrow(_sum_bucket, _COUNT_RESPONSE_SCHEMA)
    )


def decode_other_partition_counts(responses: pa.Table) -> np.ndarray:
    """Return each requested key's total count in the host's other partitions. Rows with a null bucket are skipped."""
    sorted_responses = (
        responses.select(["bucket", "elsewhere"]).drop_null().sort_by("bucket")
    )
    counts = map(_decompress_integers, sorted_responses["elsewhere"].to_pylist())
    return np.concatenate([np.zeros(0, np.uint64), *counts]).astype(np.int64)


def decode_requested_positions(responses: pa.Table) -> np.ndarray:
    encoded_positions = responses["places"].drop_null()
    return (
        np.cumsum(_decompress_integers(encoded_positions[0].as_py()), dtype=np.int64)
        if len(encoded_positions)
        else np.zeros(0, np.int64)
    )


class _Bucket:
    """A bucket's decoded requests. ``numbers`` maps each entry of ``counts`` to its index in the distinct ``keys``."""

    def __init__(self, offers: pa.Table) -> None:
        keys = [
            np.cumsum(_decompress_integers(deltas))
            for deltas in offers["gaps"].to_pylist()
        ]
        self.offsets = counts_to_offsets([len(request_keys) for request_keys in keys])
        self.counts = np.concatenate(
            [_decompress_integers(encoded) for encoded in offers["counts"].to_pylist()]
        ).astype(np.int64)
        self.keys, self.numbers = np.unique(
            np.concatenate(keys).view(np.int64), return_inverse=True
        )
        self.totals = np.bincount(self.numbers, self.counts).astype(np.int64)


def _sum_bucket(offers: pa.Table, other_teams: pa.Table | None = None) -> pa.Table:
    bucket = _Bucket(offers)
    if other_teams is not None:
        bucket.totals[np.searchsorted(bucket.keys, flat(other_teams["keys"]))] += flat(
            other_teams["counts"]
        )
    responses = [
        _compress_integers(other_counts)
        for other_counts in np.split(
            bucket.totals[bucket.numbers] - bucket.counts, bucket.offsets[1:-1]
        )
    ]
    return offers.select(["host", "part", "bucket", "places"]).append_column(
        "elsewhere", pa.array(responses)
    )


def _aggregate_group_totals(offers: pa.Table) -> pa.Table:
    """Return a group's totals for one bucket, one row per slice, or no rows if the host has only one group."""
    if (group_count := offers["teams"][0].as_py()) == 1:
        return pa.table({})
    bucket = _Bucket(offers)
    order = np.argsort(bucket.keys % group_count, kind="stable")
    slices, sizes = np.unique(bucket.keys % group_count, return_counts=True)
    slice_rows = (
        offers.select(["host", "bucket", "team"])
        .take(np.zeros_like(slices))
        .append_column("slice", [slices])
    )
    return _append_list_columns(
        slice_rows, counts_to_offsets(sizes), bucket.keys[order], bucket.totals[order]
    )


def _sum_other_group_totals(totals: pa.Table) -> pa.Table:
    """For each group, return its keys in this slice that also occur in other groups, with their totals there."""
    keys = flat(totals["keys"])
    counts = flat(totals["counts"])
    key_indices = np.unique(keys, return_inverse=True)[1]
    other_counts = (
        np.bincount(key_indices, counts).astype(np.int64)[key_indices] - counts
    )
    is_shared = other_counts > 0
    offsets = counts_to_offsets(is_shared)[
        counts_to_offsets(list_sizes(totals["keys"]))
    ]
    return _append_list_columns(
        totals.drop_columns(["keys", "counts"]),
        offsets,
        keys[is_shared],
        other_counts[is_shared],
    )


def _append_list_columns(
    table: pa.Table, offsets: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    return table.append_column("keys", to_list_array(keys, offsets)).append_column(
        "counts", to_list_array(counts, offsets)
    )


def _compress_integers(values: np.ndarray) -> bytes:
    """Like :func:`compress`, but with one zstd frame per byte plane, so that small values take few bits."""
    byte_width = max((int(values.max()).bit_length() + 7) // 8, 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:byte_width]
    frames = (pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes)
    return b"".join(
        [byte_width.to_bytes(), planes.size.to_bytes(_LENGTH_BYTES), *frames]
    )


def _decompress_integers(data: bytes) -> np.ndarray:
    planes = np.frombuffer(decompress(data[1:]), np.uint8).reshape(data[0], -1)
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    value_bytes[:, : len(planes)] = planes.T
    return value_bytes.view("<u8").ravel()
