"""Measure the marginal effect of each filter in a cleaning pipeline, for every possible filter order.

The texts are scanned once, and the ids that fail each filter are stored in a separate table. Everything else is a
join on ids. A prefix of the pipeline keeps the rows that are in none of its tables (left anti join). The next filter
removes its failing rows that are in none of those tables (left anti join) and is redundant for those that are in
any (left semi join). The loss of labelled documents is a left semi join of the removed rows with the labelled ids.

None of this depends on the order within a prefix, so the joins cover the 2^n filter subsets rather than the n!
permutations. All subsets are processed at once: a row is exploded per subset only after it has been shuffled by id.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.arguments import BadArgument
from shelfcast.llm.filters import Filter
from shelfcast.llm.tasks import text_or_empty
from shelfcast.operators.series import union_by_name
from shelfcast.sources.scratch import materialize

# Seven filters already have 5,040 permutations.
_MAX_FILTERS = 7
_ROW_KEYS = ["row_id", "doc_id", "part"]
_STEPS_SCHEMA = "ARRAY<STRUCT<filter_order: STRING, step: INT, filter: STRING, prefix: INT, bit: INT>>"


@dataclass(frozen=True)
class FilterAudit:
    """The ``doc_id`` and ``part`` of all ``rows`` in a corpus, and of the ``failing`` rows keyed by filter name.

    Each row also has a unique ``row_id``, so it is counted separately even if its ``doc_id`` is null or duplicated.
    """

    rows: DataFrame
    failing: Mapping[str, DataFrame]

    @classmethod
    def of(
        cls, docs_df: DataFrame, filters: Mapping[str, Filter], part: str = "lang"
    ) -> FilterAudit:
        """Build an audit by applying each of ``filters`` independently to all of ``docs_df``.

        The report is grouped by the ``part`` column, with null treated as an empty string. Only that column,
        ``doc_id`` and the columns the filters reference are read. An empty DataFrame produces an empty report.
        """
        if not 1 <= len(filters) <= _MAX_FILTERS:
            raise BadArgument(
                f"an audit takes 1 to {_MAX_FILTERS} filters, not {len(filters)}"
            )
        evidence_df = materialize(
            docs_df.select(
                F.monotonically_increasing_id().alias("row_id"),
                F.col("doc_id").cast("long"),
                text_or_empty(part).alias("part"),
                *(
                    rule.evidence.alias(f"evidence_{i}")
                    for i, rule in enumerate(filters.values())
                ),
            )
        )
        failing_dfs = {
            name: materialize(
                rule.failing(
                    evidence_df.selectExpr(*_ROW_KEYS, f"evidence_{i} AS evidence")
                ).select(_ROW_KEYS)
            )
            for i, (name, rule) in enumerate(filters.items())
        }
        return cls(evidence_df.select(_ROW_KEYS), failing_dfs)

    def save(self, path: str) -> None:
        """Write the id tables to the new directory ``path``, so that later reports do not rescan the texts.

        The filter names are written last, so a partially written audit cannot be loaded.
        """
        self.rows.write.parquet(f"{path}/rows")
        for i, ids_df in enumerate(self.failing.values()):
            ids_df.write.parquet(f"{path}/failing_{i}")
        self.rows.sparkSession.range(1).select(
            F.lit(list(self.failing)).alias("names")
        ).write.parquet(f"{path}/names")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FilterAudit:
        """Load an audit written by :meth:`save`."""
        names = spark.read.parquet(f"{path}/names").first().names
        failing_dfs = {
            name: spark.read.parquet(f"{path}/failing_{i}")
            for i, name in enumerate(names)
        }
        return cls(spark.read.parquet(f"{path}/rows"), failing_dfs)

    def without(self, *names: str) -> FilterAudit:
        """Return an audit that excludes the filters in ``names``. The texts are not rescanned."""
        if not set(names) < set(self.failing):
            raise BadArgument(
                f"give up some, but not all, of the filters {', '.join(self.failing)}"
            )
        return FilterAudit(
            self.rows,
            {
                name: ids_df
                for name, ids_df in self.failing.items()
                if name not in names
            },
        )

    def survivors(self, prefix: Iterable[str]) -> DataFrame:
        """Return the rows that pass every filter named in ``prefix``."""
        return reduce(
            lambda df, name: df.join(self.failing[name], "row_id", "left_anti"),
            prefix,
            self.rows,
        )

    def removals(self, prefix: Iterable[str], filter_name: str) -> DataFrame:
        """Return the rows that ``filter_name`` removes when it runs after the filters in ``prefix``."""
        return self.survivors(prefix).join(
            self.failing[filter_name], "row_id", "left_semi"
        )

    def report(
        self, losses: Mapping[str, DataFrame] | None = None, separator: str = ""
    ) -> DataFrame:
        """Return row counts per ``part``, ``filter_order`` (names joined by ``separator``) and 1-based ``step``.

        - ``kept``: rows remaining after this step. ``removed``: rows removed by it.
        - ``redundant``: rows that fail this step's ``filter`` but were removed by an earlier step.
        - ``unique_fails``: rows that fail only this filter.
        - One column per entry in ``losses`` (a DataFrame of ``doc_id``): matching rows removed by this step.
        - ``shapley``: rows removed by the filter, summed over all orders. Divide by n! to get its Shapley value.
        """
        losses = losses or {}
        other_filters_mask = (1 << len(self.failing)) - 1 - F.col("bit")

        def get_count(measure: str, prefix: Column, bit: Column) -> Column:
            key = F.struct(
                F.lit(measure).alias("measure"),
                prefix.alias("prefix"),
                bit.alias("bit"),
            )
            return F.coalesce(F.try_element_at("tallies", key), F.lit(0))

        step_key = F.col("prefix"), F.col("bit")
        return (
            self._tallies(list(losses.values()))
            .select(
                "*",
                F.inline(
                    F.from_json(
                        F.lit(json.dumps(self._steps(separator))), _STEPS_SCHEMA
                    )
                ),
            )
            .select(
                "part",
                "filter_order",
                "step",
                get_count("kept", F.col("prefix") + F.col("bit"), F.lit(0)).alias(
                    "kept"
                ),
                get_count("removed", *step_key).alias("removed"),
                get_count("redundant", *step_key).alias("redundant"),
                get_count("removed", other_filters_mask, F.col("bit")).alias(
                    "unique_fails"
                ),
                *(
                    get_count(f"loss {i}", *step_key).alias(name)
                    for i, name in enumerate(losses)
                ),
                F.sum(get_count("removed", *step_key))
                .over(Window.partitionBy("part", "filter"))
                .alias("shapley"),
                "filter",
            )
        )

    def _steps(self, separator: str) -> list[dict]:
        """List every step of every order. Each filter has a ``bit``; ``prefix`` is the bitmask of earlier filters."""
        filter_bits = {name: 1 << i for i, name in enumerate(self.failing)}
        return [
            {
                "filter_order": separator.join(order),
                "step": position + 1,
                "filter": name,
                "prefix": sum(filter_bits[prev_name] for prev_name in order[:position]),
                "bit": filter_bits[name],
            }
            for order in permutations(filter_bits)
            for position, name in enumerate(order)
        ]

    def _tallies(self, labelled_dfs: list[DataFrame]) -> DataFrame:
        """For each part, build a map from (measure, prefix, next filter's bit or 0 if none) to a row count."""
        failures_df = union_by_name(
            ids_df.withColumn("bit", F.lit(1 << i))
            for i, ids_df in enumerate(self.failing.values())
        )
        # Use a shuffle hash join to avoid sorting the exploded rows.
        failed_ids_df = failures_df.selectExpr(
            "row_id AS failed_id", "bit AS failed_bit"
        ).hint("shuffle_hash")
        failed_in_prefix = F.expr("row_id = failed_id AND (prefix & failed_bit) > 0")

        def explode_prefixes(df: DataFrame) -> DataFrame:
            prefixes = F.explode(
                F.sequence(F.lit(0), F.lit((1 << len(self.failing)) - 1))
            )
            return (
                df.repartition("row_id")
                .withColumn("prefix", prefixes)
                .filter("(prefix & bit) = 0")
            )

        removed_df = explode_prefixes(failures_df).join(
            failed_ids_df, failed_in_prefix, "left_anti"
        )
        measure_dfs = {
            "kept": explode_prefixes(self.rows.withColumn("bit", F.lit(0))).join(
                failed_ids_df, failed_in_prefix, "left_anti"
            ),
            "removed": removed_df,
            "redundant": explode_prefixes(failures_df).join(
                failed_ids_df, failed_in_prefix, "left_semi"
            ),
        }
        for i, ids_df in enumerate(labelled_dfs):
            row_ids_df = self.rows.join(
                ids_df.select(F.col("doc_id").cast("long")), "doc_id", "left_semi"
            ).select("row_id")
            measure_dfs[f"loss {i}"] = removed_df.join(
                row_ids_df.hint("shuffle_hash"), "row_id", "left_semi"
            )
        return (
            union_by_name(
                df.withColumn("measure", F.lit(name))
                for name, df in measure_dfs.items()
            )
            .groupBy("part", "measure", "prefix", "bit")
            .count()
            .groupBy("part")
            .agg(
                F.expr(
                    "map_from_entries(collect_list(struct(struct(measure, prefix, bit), count))) AS tallies"
                )
            )
        )
