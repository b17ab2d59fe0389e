import numpy as np
import pyarrow as pa
import pytest

from shelfcast.arguments import BadArgument
from shelfcast.llm.relay import (
    ENVELOPE_SCHEMA,
    FAN_OUT,
    MultiHopShuffle,
    get_node_id,
    get_payload,
)
from shelfcast.llm.tasks import ship_library
from tests.support import collect_sorted_rows


def run_relay(spark, shuffle, num_nodes, receivers, combine=None):
    """Send ``1000 * sender + receiver`` from every node to ``receivers``; return (node, sender, value) per delivery."""
    ship_library(spark)

    def send(table):
        return shuffle.send(
            get_node_id(table), receivers, value=1000 * get_node_id(table) + receivers
        )

    def receive(table):
        senders = shuffle.routes(table)
        return pa.table(
            {
                "node": np.full(len(senders), get_node_id(table)),
                "sender": senders,
                **get_payload(table),
            }
        )

    sent_df = (
        spark.range(num_nodes)
        .toDF("node")
        .groupBy("node")
        .applyInArrow(send, f"{ENVELOPE_SCHEMA}, value ARRAY<BIGINT>")
    )
    return collect_sorted_rows(
        shuffle.deliver(sent_df, combine).applyInArrow(
            receive, "node BIGINT, sender BIGINT, value BIGINT"
        )
    )


@pytest.mark.parametrize(
    ("nodes", "fan_out", "hops"), [(1, 2, 1), (23, 23, 1), (23, 22, 2), (23, 3, 3)]
)
def test_delivers_each_item_exactly_once_with_its_sender(spark, nodes, fan_out, hops):
    shuffle = MultiHopShuffle.among(nodes, fan_out)
    expected = [
        (node, sender, 1000 * sender + node)
        for node in range(nodes)
        for sender in range(nodes)
    ]
    assert (
        shuffle.hops == hops
        and run_relay(spark, shuffle, nodes, np.arange(nodes)[::-1]) == expected
    )


def test_rows_per_node_are_bounded_regardless_of_node_count():
    rng, row_counts = np.random.default_rng(0), {}
    for nodes in (200, 250_000, 25_000_000, 1_000_000_000):
        row_counts[nodes] = len(
            MultiHopShuffle.among(nodes).send(
                7, rng.integers(nodes, size=600_000), value=np.arange(600_000)
            )
        )
    assert (
        row_counts == {200: 200, 250_000: 500, 25_000_000: 5000, 1_000_000_000: 1000}
        and max(row_counts.values()) <= FAN_OUT
    )


def test_combiner_spreads_hot_key_across_nodes(spark):
    def forward_first_only(senders, receivers, payload):
        assert (senders == payload["value"] // 1000).all()
        return np.flatnonzero(receivers == 9)[1:], payload

    deliveries = run_relay(
        spark,
        MultiHopShuffle.among(64, fan_out=8),
        64,
        np.array([9]),
        forward_first_only,
    )
    assert sorted(sender for _, sender, _ in deliveries) == list(range(64))
    assert np.bincount([node for node, _, _ in deliveries]).max() < 2 * 8


def test_rejects_fan_out_of_one():
    with pytest.raises(BadArgument):
        MultiHopShuffle.among(5, fan_out=1)
