"""Multi-hop shuffle of array elements between groups (*nodes*), with a bounded number of rows per node.

In a direct all-to-all exchange, the row count grows quadratically with the number of nodes until each row holds a
single item. Instead, node ids are written with as few digits as a bounded base allows, and items go through one
shuffle (*hop*) per digit. An item's *route* is initially its receiver id. Each hop swaps one digit of the route with
the same digit of the current node id, so the item arrives at its receiver with the sender id as its route.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from shelfcast.arguments import validate_integer
from shelfcast.llm.arrays import to_list_array, is_run_start
from shelfcast.llm.tasks import flat

# With 4 MB nodes, one hop covers up to 32 GB in total and two hops cover up to 256 TB.
FAN_OUT = 8192
# Routing columns that precede the payload arrays. ``via`` is the last swapped digit, shared by all routes in a row.
ENVELOPE_SCHEMA = "node BIGINT, via BIGINT, items BIGINT, routes ARRAY<INT>"
_ENVELOPE_COLUMNS = ["node", "via", "items", "routes"]

Values = Mapping[str, np.ndarray]
Combiner = Callable[[np.ndarray, np.ndarray, Values], tuple[np.ndarray, Values]]


@dataclass(frozen=True)
class MultiHopShuffle:
    """A shuffle in ``hops`` stages, where each node sends and receives at most ``base`` rows per stage."""

    base: int
    hops: int

    @classmethod
    def among(cls, num_nodes: int, fan_out: int = FAN_OUT) -> MultiHopShuffle:
        """Create a shuffle with the fewest hops that ``fan_out`` allows and the smallest base for that hop count."""
        validate_integer(fan_out, "fan_out", at_least=2)
        hops = next(hops for hops in count(1) if fan_out**hops >= num_nodes)
        return cls(
            bisect_left(range(fan_out + 1), num_nodes, key=lambda base: base**hops),
            hops,
        )

    def send(
        self, sender: int, receivers: np.ndarray, **payload: np.ndarray
    ) -> pa.Table:
        """Build the first-hop rows that send element ``i`` of each ``payload`` array to ``receivers[i]``."""
        return self._rows(0, sender, receivers, payload)

    def deliver(self, df: DataFrame, combiner: Combiner | None = None) -> GroupedData:
        """Route the rows from :meth:`send` and group them by destination ``node``.

        Rows with a negative node id pass through unchanged.

        Between hops, ``combiner`` is called with the senders, receivers and payload of the items on each node. It
        returns the indices of the items that need no further forwarding, and the updated payload. Those items are
        delivered to their current node, which reduces skew from a hot key that every node sends.
        """
        for hop in range(1, self.hops):
            df = self._forward(df, hop, combiner)
        return df.groupBy("node")

    def routes(self, table: pa.Table) -> np.ndarray:
        """Return each item's route, which is its sender id after delivery."""
        via = np.repeat(table["via"].to_numpy(), table["items"].to_numpy())
        return via + flat(table["routes"]) if self.hops > 1 else via

    def _forward(self, df: DataFrame, hop: int, combiner: Combiner | None) -> DataFrame:
        def forward_group(table: pa.Table) -> pa.Table:
            if (node := get_node_id(table)) < 0:
                return table
            routes = self.routes(table)
            payload = get_payload(table)
            if combiner:
                swap_delta = routes % self.base**hop - node % self.base**hop
                senders = node + swap_delta
                receivers = routes - swap_delta
                local_indices, payload = combiner(senders, receivers, payload)
                routes[local_indices] = senders[local_indices]
            return self._rows(hop, node, routes, payload)

        return df.groupBy("node").applyInArrow(forward_group, df.schema)

    def _rows(
        self, hop: int, node: int, routes: np.ndarray, payload: Values
    ) -> pa.Table:
        place_value = self.base**hop
        digits = routes // place_value % self.base
        node_digit = node // place_value % self.base
        order = np.argsort(digits.astype(np.min_scalar_type(self.base)), kind="stable")
        run_starts = np.flatnonzero(is_run_start(digits[order]))
        offsets = np.append(run_starts, len(order))
        if self.hops > 1:
            other_digits = to_list_array(
                (routes - digits * place_value)[order].astype(np.int32), offsets
            )
        else:
            other_digits = pa.nulls(len(run_starts), pa.list_(pa.int32()))
        return pa.table(
            {
                "node": node + (digits[order[run_starts]] - node_digit) * place_value,
                "via": np.full(len(run_starts), node_digit * place_value),
                "items": np.diff(offsets),
                "routes": other_digits,
                **{
                    name: to_list_array(column[order], offsets)
                    for name, column in payload.items()
                },
            }
        )


def get_node_id(table: pa.Table) -> int:
    return table["node"][0].as_py()


def get_payload(table: pa.Table) -> Values:
    return {
        name: flat(table[name])
        for name in table.column_names
        if name not in _ENVELOPE_COLUMNS
    }
