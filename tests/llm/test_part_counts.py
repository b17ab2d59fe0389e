from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.part_counts import (
    COUNT_REQUEST_SCHEMA,
    BUCKETS_PER_GROUP,
    resolve_count_requests,
    decode_other_partition_counts,
    offer,
    partition_group_count,
)
from shelfcast.llm.tasks import arrow_schema, ship_library


def make_part_table(host, part, num_parts, num_groups):
    return pa.table(
        {"host": [host], "part": [part], "parts": [num_parts], "teams": [num_groups]}
    )


def random_keys(rng, count):
    return np.unique(rng.integers(1 << 64, size=count, dtype=np.uint64))


@pytest.mark.parametrize("teams", [1, 4])
def test_each_partition_receives_counts_from_other_partitions_of_its_host(spark, teams):
    ship_library(spark)
    rng = np.random.default_rng(teams)
    key_pool = random_keys(rng, 400)
    requests = []
    counts_by_part = {}
    totals = {"large": Counter(), "small": Counter()}
    for host, num_parts, num_groups in (("large", 45, teams), ("small", 3, 1)):
        for part in range(num_parts):
            keys = np.unique(np.append(rng.choice(key_pool, 12), key_pool[0]))
            counts = rng.integers(0, 4, len(keys))
            counts_by_part[host, part] = dict(
                zip(keys.tolist(), counts.tolist(), strict=True)
            )
            totals[host].update(counts_by_part[host, part])
            rows = offer(
                make_part_table(host, part, num_parts, num_groups), keys, counts
            )
            requests.append(pa.table(rows, schema=arrow_schema(COUNT_REQUEST_SCHEMA)))
    responses = resolve_count_requests(
        spark.createDataFrame(pa.concat_tables(requests)), teams
    ).toArrow()
    for (host, part), local_counts in counts_by_part.items():
        actual = decode_other_partition_counts(
            responses.filter((pc.field("host") == host) & (pc.field("part") == part))
        )
        assert actual.tolist() == [
            totals[host][key] - count for key, count in local_counts.items()
        ]


def test_rows_per_partition_are_bounded_regardless_of_host_size(spark):
    keys = random_keys(np.random.default_rng(0), 100_000)
    for num_parts in (100, 100_000, 10_000_000):
        num_groups = (
            spark.range(1)
            .select(partition_group_count(F.lit(num_parts), BUCKETS_PER_GROUP))
            .first()[0]
        )
        rows = offer(
            make_part_table("large", 0, num_parts, num_groups), keys, np.ones_like(keys)
        )
        assert max(len(rows["bucket"]), num_groups) <= min(
            num_parts // 4, BUCKETS_PER_GROUP
        )
