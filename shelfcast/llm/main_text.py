"""Extract the main text of web pages by removing boilerplate that is repeated across a host's pages.

Each page is tokenized into words and markup tokens for the enclosing elements. A host's token streams are
concatenated, and a suffix array finds the long token runs that occur on several distinct pages. A run is *widespread*
if it occurs on significantly more than half of the pages, so smaller hosts require a larger share.

- Outside the article, a block is removed if widespread runs cover it, or if it is repeated at all and is either in
  the template of a page with a unique article or in a slot that almost always holds repeated content.
- Inside the article, widespread runs are removed at any position and the surrounding unique text is kept. Less
  frequent repeats are treated as quotations. An article that would lose nearly all of its text is treated as a
  near-duplicate of the others and kept intact.

Large hosts are split into task-sized partitions, but every block is classified using host-wide counts.
Partitions first exchange the anchors of all their runs. An anchor is a minimizer: the minimum hash of the shorter
n-grams within a run, which adjacent runs tend to share. Equal runs have equal anchors, so page counts only need to be
summed for runs whose anchor also occurs in another partition. Slot and page totals are summed across partitions too.

Repetition cannot detect boilerplate that is unique to each page, such as reader comments, or anything on a
single-page host. The roles declared in the markup are applied afterwards to remove those. When an element's name
only hints at boilerplate, host statistics decide: the hint is ignored for slots that pages fill with unique text.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.arguments import validate_integer
from shelfcast.llm.arrays import (
    to_list_array,
    is_run_start,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    reduce_runs,
)
from shelfcast.llm.html_blocks import BlockRole, extract_text_blocks
from shelfcast.llm.part_counts import (
    COUNT_REQUEST_SCHEMA,
    BUCKETS_PER_GROUP,
    resolve_count_requests,
    compress,
    decode_other_partition_counts,
    decompress,
    offer,
    decode_requested_positions,
    partition_group_count,
)
from shelfcast.llm.suffix_array import (
    count_sharing_streams,
    count_streams_by_rank,
    build_suffix_array,
)
from shelfcast.llm.tasks import (
    Columns,
    arrow_schema,
    flat,
    list_sizes,
    map_texts,
    text_or_empty,
)
from shelfcast.llm.words import TokenizedTexts, sliding_hashes
from shelfcast.operators.skew import broadcast_if_small, join_skewed_lookup
from shelfcast.sources.scratch import materialize_with_metrics

_PARSED_SCHEMA = """
    page_id BIGINT, url STRING, host STRING, part BIGINT, parts BIGINT, host_bytes BIGINT,
    content BINARY, texts BINARY, slots ARRAY<BIGINT>, roles ARRAY<TINYINT>, hinted ARRAY<BOOLEAN>
"""
_VARIANTS_SCHEMA = "host STRING, part BIGINT, content BINARY, form BIGINT"
_MEASURED_SCHEMA = """
    host STRING, part BIGINT, form BIGINT, is_counted BOOLEAN, slots ARRAY<BIGINT>, shared_by ARRAY<INT>,
    own_words ARRAY<BIGINT>, run_words ARRAY<INT>, run_pages ARRAY<INT>
"""
_SLOT_TOTAL_COLUMNS = ("blocks", "repeats", "own_words", "pages", "pages_begun")
_SLOTS_SCHEMA = "host STRING, slot BIGINT, " + ", ".join(
    f"{name} BIGINT" for name in _SLOT_TOTAL_COLUMNS
)
_RESULT_SCHEMA = (
    "page_id BIGINT, url STRING, text STRING, n_blocks BIGINT, n_boilerplate BIGINT"
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"

# Number of markup tokens on each side of a block. The padding lets even a one-word block form a long run.
_MARKS = 2
# Minimum fraction of a block's words that repeated runs must cover.
_COVERAGE_THRESHOLD = 0.6
# A widespread run's page count must exceed half of the pages by this many standard deviations (binomial, p = 0.5).
_SIGNIFICANCE_THRESHOLD = 2
# Minimum fraction of a slot's blocks that must be repeated for it to count as a boilerplate slot.
_BOILERPLATE_SLOT_THRESHOLD = 0.7
# Minimum fraction of a page's remaining text that an article or main element must hold to be trusted. Also the
# minimum fraction of an article's words that must remain for it not to be treated as a near-duplicate.
_MIN_ROLE_TEXT_SHARE = 0.2
# Anchor bits added to the bit length of the host's size in bytes. Collisions only cause extra work.
_SPARE_BITS = 2
# Fixed-point scale for fractional word counts, so that sums do not depend on aggregation order.
_WORD_UNITS = 1 << 30


def extract_main_text(
    pages: DataFrame,
    min_run: int = 8,
    part_pages: int = 200,
    part_bytes: int = 4 << 20,
    fan_out: int = BUCKETS_PER_GROUP,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each page's ``html``, with blocks joined by blank lines.

    ``n_blocks`` is the page's block count, and ``n_boilerplate`` is the number of blocks identified as boilerplate
    by repeated runs of at least ``min_run`` tokens. A host with more than ``part_pages`` pages or ``part_bytes`` of
    HTML is hash-partitioned into partitions of about that size. This bounds task memory and does not affect the
    result, barring a collision of the 64-bit fingerprints used to match runs across partitions. ``fan_out``, the
    maximum number of buckets a partition sends its counts to, does not affect the result either.

    Null or empty HTML produces empty text, and long pages are not truncated. Pages without a host in their
    ``url`` are classified by markup alone. Each input row produces one output row, and duplicate pages are counted
    once. Other columns are ignored, and empty input produces an empty result.
    """
    validate_integer(min_run, "min_run", at_least=2)
    validate_integer(part_pages, "part_pages", at_least=1)
    validate_integer(part_bytes, "part_bytes", at_least=1)
    validate_integer(fan_out, "fan_out", at_least=1)
    pages_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html"),
    )
    pages_df = pages_df.withColumn(
        "host", F.regexp_extract(F.lower(text_or_empty("url")), _HOST_PATTERN, 1)
    )
    num_partitions = F.ceil(
        F.greatest(
            F.count("*") / part_pages, F.sum(F.octet_length("html")) / part_bytes
        )
    )
    hosts_df = pages_df.groupBy("host").agg(
        num_partitions.alias("parts"), F.sum(F.octet_length("html")).alias("host_bytes")
    )
    num_groups = partition_group_count(F.col("parts"), fan_out)
    large_hosts_df, metrics = materialize_with_metrics(
        hosts_df.filter("parts > 1"), hosts="count(*)", teams=F.max(num_groups)
    )
    partitioned_df = (
        join_skewed_lookup(
            pages_df,
            broadcast_if_small(large_hosts_df, metrics.hosts),
            ["host"],
            "left",
        )
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn(
            "part", F.pmod(F.xxhash64("page_id", "url", "html"), F.col("parts"))
        )
    )
    # All consumers of ``parsed_df`` and ``measured_df`` read every column, so each is computed and shuffled only once.
    parsed_df = (
        map_texts(partitioned_df, _parse_pages, _PARSED_SCHEMA, text="html")
        .withColumns(
            {
                "form": F.xxhash64("content", "slots", "roles", "hinted"),
                "teams": num_groups,
            }
        )
        .repartition("host", "part")
    )
    variants_df = _apply_per_partition(_list_variants, _VARIANTS_SCHEMA, parsed_df)
    measured_df = _measure_page_repetition(
        parsed_df, variants_df, min_run, metrics.teams or 1
    ).repartition("host", "part")
    templates_df = join_skewed_lookup(
        variants_df.select("host", "part").distinct(),
        _infer_host_templates(measured_df),
        ["host"],
    )
    evidence_df = measured_df.join(templates_df, ["host", "part"], "left")
    return _apply_per_partition(
        partial(_extract_partition_text, min_run=min_run),
        _RESULT_SCHEMA,
        parsed_df,
        evidence_df,
    )


def _apply_per_partition(
    func: Callable[..., Columns | None],
    schema: str,
    df: DataFrame,
    other_df: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func`` to each (host, part) group of ``df``, cogrouped with ``other_df`` if given.

    ``func`` may return None to emit no rows.
    """
    output_schema = arrow_schema(schema)
    grouped = df.groupBy("host", "part")

    def to_table(columns: Columns | None) -> pa.Table:
        return (
            output_schema.empty_table()
            if columns is None
            else pa.table(columns, schema=output_schema)
        )

    if other_df is None:
        return grouped.applyInArrow(lambda part: to_table(func(part)), schema)
    cogrouped = grouped.cogroup(other_df.groupBy("host", "part"))
    return cogrouped.applyInArrow(
        lambda part, other: to_table(func(part, other)), schema
    )


def _measure_page_repetition(
    parsed_df: DataFrame, variants_df: DataFrame, min_run: int, max_groups: int
) -> DataFrame:
    """Return one row per variant and partition, with host-wide repetition counts for each block.

    A *variant* (the ``form`` column) is a page's text combined with a specific markup. Among all variants and
    duplicates of a text, exactly one in one partition has ``is_counted`` set. The other partitions still measure
    their own, so no results need to be shuffled to the partitions that hold duplicates.
    """
    counted_df = (
        variants_df.groupBy("host", "content")
        .agg(F.expr("min(struct(form, part)) AS first"))
        .select("host", "first.*")
    )

    def resolve_with_counted_variants(requests_df: DataFrame) -> DataFrame:
        return counted_df.unionByName(
            resolve_count_requests(requests_df, max_groups), allowMissingColumns=True
        )

    anchors_df = _apply_per_partition(
        partial(_emit_anchor_counts, min_run=min_run), COUNT_REQUEST_SCHEMA, parsed_df
    )
    runs_df = _apply_per_partition(
        partial(_emit_run_counts, min_run=min_run),
        COUNT_REQUEST_SCHEMA,
        parsed_df,
        resolve_with_counted_variants(anchors_df),
    )
    return _apply_per_partition(
        partial(_measure_partition_repetition, min_run=min_run),
        _MEASURED_SCHEMA,
        parsed_df,
        resolve_with_counted_variants(runs_df),
    )


def _infer_host_templates(measured_df: DataFrame) -> DataFrame:
    """Return each host's ``page_count``, article slot and template slots (those on at least half of its pages)."""
    slot_totals_df = (
        _apply_per_partition(_aggregate_slot_totals, _SLOTS_SCHEMA, measured_df)
        .groupBy("host", "slot")
        .agg(
            *(
                F.sum(F.col(name).cast("decimal(28)")).alias(name)
                for name in _SLOT_TOTAL_COLUMNS
            )
        )
    )
    page_counts_df = slot_totals_df.groupBy("host").agg(
        F.sum("pages_begun").cast("long").alias("page_count")
    )
    # The article slot is the one with the most text when repeated text is counted once.
    article_sort_key = F.struct("own_words", -F.col("slot"))
    in_template = 2 * F.col("pages") >= F.col("page_count")
    is_boilerplate_slot = F.col("repeats") >= _BOILERPLATE_SLOT_THRESHOLD * F.col(
        "blocks"
    )
    return (
        join_skewed_lookup(slot_totals_df, page_counts_df, ["host"], "left")
        .groupBy("host", "page_count")
        .agg(
            F.max_by("slot", article_sort_key).alias("article_slot"),
            F.collect_list(F.when(in_template, F.col("slot"))).alias("template_slots"),
            F.collect_list(
                F.when(in_template & is_boilerplate_slot, F.col("slot"))
            ).alias("stale_slots"),
            F.collect_list(
                F.when(
                    in_template & ~is_boilerplate_slot & (F.col("pages") > 1),
                    F.col("slot"),
                )
            ).alias("cleared_slots"),
        )
    )


def _parse_pages(chunk: pa.RecordBatch) -> Columns:
    page_blocks = [
        extract_text_blocks(html.decode(errors="replace"))
        for html in chunk["html"].cast(pa.large_binary()).to_pylist()
    ]
    texts = [
        "\n".join(block.text for block in blocks).encode() for blocks in page_blocks
    ]
    return {
        **{
            name: chunk[name]
            for name in ("page_id", "url", "host", "part", "parts", "host_bytes")
        },
        "content": [xxhash.xxh3_128_digest(text) for text in texts],
        "texts": [compress(text) for text in texts],
        "slots": [[block.slot for block in blocks] for blocks in page_blocks],
        "roles": [[block.role for block in blocks] for blocks in page_blocks],
        "hinted": [[block.hinted for block in blocks] for blocks in page_blocks],
    }


def _flatten_block_texts(pages: pa.Table) -> pa.Array:
    page_texts = pa.array(
        [decompress(compressed) or None for compressed in pages["texts"].to_pylist()],
        pa.string(),
    )
    return pc.list_flatten(pc.split_pattern(page_texts, "\n"))


def _extract_partition_text(
    part: pa.Table, evidence: pa.Table, min_run: int
) -> Columns:
    block_counts = list_sizes(part["slots"])
    offsets = counts_to_offsets(block_counts)
    texts = _flatten_block_texts(part)
    roles = flat(part["roles"])
    is_boilerplate = np.zeros(len(texts), np.bool_)
    is_hinted = flat(part["hinted"])
    if len(evidence):
        (template,) = evidence.slice(0, 1).to_pylist()
        # Only pages without blocks have no matching row in ``evidence``.
        page_stats = evidence.take(
            pc.index_in(part["form"], evidence["form"]).drop_null()
        )
        slots = flat(part["slots"])
        page_ids = counts_to_run_ids(block_counts)
        is_hinted = is_hinted & ~np.isin(slots, template["cleared_slots"])
        in_article = (
            ((slots == template["article_slot"]) | (roles >= BlockRole.MAIN))
            & (roles > BlockRole.FURNITURE)
            & ~is_hinted
        )
        is_boilerplate = ~in_article & _flag_repeated_blocks(
            template, slots, flat(page_stats["shared_by"]), is_hinted, page_ids
        )
        if (
            is_widespread := flat(page_stats["run_pages"])
            >= _widespread_page_threshold(template["page_count"])
        ).any():
            texts = _remove_widespread_runs(
                texts,
                np.repeat(is_widespread, flat(page_stats["run_words"])),
                in_article,
                page_ids,
                min_run,
            )
            is_boilerplate |= pc.binary_length(texts).to_numpy() == 0

    roles = np.where(
        is_boilerplate | (is_hinted & (roles < BlockRole.MAIN)),
        BlockRole.FURNITURE,
        roles,
    )
    keep_mask = (
        roles
        >= _lowest_kept_role(roles, pc.binary_length(texts).to_numpy(), offsets)[
            counts_to_run_ids(block_counts)
        ]
    )
    kept_texts = to_list_array(
        texts.filter(keep_mask), counts_to_offsets(keep_mask)[offsets]
    )
    return {
        "page_id": part["page_id"],
        "url": part["url"],
        "text": pc.binary_join(kept_texts, "\n\n"),
        "n_blocks": block_counts.astype(np.int64),
        "n_boilerplate": np.diff(counts_to_offsets(is_boilerplate)[offsets]),
    }


def _lowest_kept_role(
    roles: np.ndarray, block_sizes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return, per page, the innermost role that holds at least ``_MIN_ROLE_TEXT_SHARE`` of the remaining text."""
    size_by_role = {
        role: reduce_runs(np.add, block_sizes * (roles >= role), offsets)
        for role in BlockRole
    }
    has_enough_text = [
        size_by_role[role] >= _MIN_ROLE_TEXT_SHARE * size_by_role[BlockRole.UNMARKED]
        for role in (BlockRole.ARTICLE, BlockRole.MAIN)
    ]
    return np.select(
        has_enough_text, [BlockRole.ARTICLE, BlockRole.MAIN], BlockRole.UNMARKED
    )


def _widespread_page_threshold(page_count: int) -> float:
    """Return the minimum page count of a widespread run: 4 of 4, 14 of 19, 60 of 100, just over half of a million."""
    return (page_count + _SIGNIFICANCE_THRESHOLD * math.sqrt(page_count)) / 2


def _flag_repeated_blocks(
    template: dict,
    slots: np.ndarray,
    shared_by: np.ndarray,
    is_hinted: np.ndarray,
    pages: np.ndarray,
) -> np.ndarray:
    """Return a mask of the blocks that repetition identifies as boilerplate, provided they are outside the article."""
    is_repeated = shared_by >= 2
    has_unique_article = np.isin(
        pages, pages[(slots == template["article_slot"]) & ~is_repeated]
    )
    in_template = np.isin(slots, template["template_slots"])
    in_boilerplate_slot = np.isin(slots, template["stale_slots"])
    is_template_repeat = (
        is_repeated
        & (in_template | is_hinted)
        & (in_boilerplate_slot | has_unique_article)
    )
    return is_template_repeat | (
        shared_by >= _widespread_page_threshold(template["page_count"])
    )


def _remove_widespread_runs(
    texts: pa.Array,
    is_widespread: np.ndarray,
    in_article: np.ndarray,
    pages: np.ndarray,
    min_run: int,
) -> pa.Array:
    """Remove widespread runs from the article blocks in ``texts``. ``is_widespread`` is a per-word mask.

    A word or two matched only because a run extends from an adjacent block are kept. A covered block with only a
    few unique words, such as the date in a standard notice, is removed entirely.
    """
    words = TokenizedTexts.of(texts)
    block_ids = words.texts()
    is_covered = is_widespread & in_article[block_ids]
    run_lengths = np.diff(
        np.flatnonzero(is_run_start(block_ids, is_covered)), append=len(block_ids)
    )
    in_long_run = np.repeat(run_lengths >= min_run - 2 * _MARKS, run_lengths)
    covered_counts = np.bincount(block_ids, is_covered)
    drop_block = (covered_counts >= _COVERAGE_THRESHOLD * words.counts) & (
        words.counts - covered_counts < min_run
    )
    drop_mask = (is_covered & in_long_run) | drop_block[block_ids]
    remaining_counts, article_counts = (
        np.bincount(pages[block_ids], in_article[block_ids] & mask)
        for mask in (~drop_mask, True)
    )
    keep_mask = (
        ~drop_mask
        | (remaining_counts < _MIN_ROLE_TEXT_SHARE * article_counts)[pages[block_ids]]
    )
    kept_words = words.strings().filter(keep_mask).cast(pa.string())
    return pc.binary_join(
        to_list_array(kept_words, counts_to_offsets(keep_mask)[words.offsets]), " "
    )


def _deduplicate_variants(part: pa.Table) -> pa.Table:
    """Return one page per variant that has blocks, sorted by ``form``, or no rows if the pages have no host."""
    first_indices = np.unique(part["form"].to_numpy(), return_index=True)[1]
    return part.take(
        first_indices[
            (list_sizes(part["slots"])[first_indices] > 0)
            & bool(part["host"][0].as_py())
        ]
    )


def _list_variants(part: pa.Table) -> Columns:
    variants = _deduplicate_variants(part.drop_columns("texts"))
    return {name: variants[name] for name in ("host", "part", "content", "form")}


def _is_counted(variants: pa.Table, known: pa.Table) -> np.ndarray:
    return np.isin(variants["form"].to_numpy(), known["form"].drop_null().to_numpy())


class _TokenStreams:
    """The concatenated ``tokens`` of a set of pages, with each token's page index and each word's position.

    ``starts`` holds the start position of each run. It excludes runs that include a page's last token, which is
    a sentinel unique to that page.
    """

    def __init__(self, variants: pa.Table, min_run: int) -> None:
        self.words = TokenizedTexts.of(_flatten_block_texts(variants))
        self._min_run = min_run
        page_ids = counts_to_run_ids(list_sizes(variants["slots"]))
        is_last_block = np.append(page_ids[1:] != page_ids[:-1], True)
        block_lengths = self.words.counts + 2 * _MARKS + is_last_block
        block_starts = counts_to_offsets(block_lengths)
        self.pages = np.repeat(page_ids, block_lengths)
        self.word_places = concat_ranges(block_starts[:-1] + _MARKS, self.words.counts)
        self.tokens = np.repeat(flat(variants["slots"]), block_lengths)
        self.tokens[block_starts[1:][is_last_block] - 1] = -1 - page_ids[is_last_block]
        self.tokens[self.word_places] = self.words.hashes().view(np.int64)
        page_lengths = np.bincount(self.pages)
        self.starts = concat_ranges(
            counts_to_offsets(page_lengths)[:-1], np.maximum(page_lengths - min_run, 0)
        )

    def counted_pages(self, is_counted: np.ndarray) -> np.ndarray:
        """Return each token's page index, or -1 if that page is not counted."""
        return np.where(is_counted[self.pages], self.pages, -1)

    def fingerprints(self, starts: np.ndarray) -> np.ndarray:
        return sliding_hashes(self.tokens.view(np.uint64), self._min_run)[starts]

    def anchors(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct anchors in ascending order and the index of each run's anchor."""
        ngram_size = 3 * self._min_run // 4
        hashes = sliding_hashes(self.tokens.view(np.uint64), ngram_size)
        minimizers = reduce(
            np.minimum,
            (
                hashes[self.starts + offset]
                for offset in range(self._min_run - ngram_size + 1)
            ),
        )
        is_new_minimizer = is_run_start(minimizers)
        anchors, anchor_indices = np.unique(
            minimizers[is_new_minimizer] & np.uint64((1 << bits) - 1),
            return_inverse=True,
        )
        return anchors, anchor_indices[np.cumsum(is_new_minimizer) - 1]


def _anchor_bits(part: pa.Table) -> int:
    return part["host_bytes"][0].as_py().bit_length() + _SPARE_BITS


def _emit_anchor_counts(part: pa.Table, min_run: int) -> Columns | None:
    if part["parts"][0].as_py() == 1 or not len(
        variants := _deduplicate_variants(part)
    ):
        return None
    anchors, _ = _TokenStreams(variants, min_run).anchors(_anchor_bits(part))
    return offer(part, anchors, np.ones_like(anchors), bits=_anchor_bits(part))


def _emit_run_counts(part: pa.Table, known: pa.Table, min_run: int) -> Columns | None:
    """Emit the number of counted pages for each run whose anchor also occurs in another partition."""
    if not (other_partition_counts := decode_other_partition_counts(known)).any():
        return None
    variants = _deduplicate_variants(part)
    streams = _TokenStreams(variants, min_run)
    starts = streams.starts[
        other_partition_counts[streams.anchors(_anchor_bits(part))[1]] > 0
    ]
    fingerprints = streams.fingerprints(starts)
    order, ranks = build_suffix_array(fingerprints, 1)
    page_counts = count_streams_by_rank(
        order, ranks, streams.counted_pages(_is_counted(variants, known))[starts]
    )[1:]
    return offer(
        part,
        fingerprints[order[is_run_start(ranks[order])]],
        page_counts,
        places=starts,
    )


def _measure_partition_repetition(
    part: pa.Table, known: pa.Table, min_run: int
) -> Columns | None:
    """Compute, for each block of a partition's variants, the highest page count at which shared runs cover it.

    Each variant's per-word page counts are also run-length encoded. ``run_words`` is the run length. ``run_pages``
    is the page count if the run could be widespread and is not already ``BlockRole.FURNITURE``, and 0 otherwise.
    """
    if not len(variants := _deduplicate_variants(part)):
        return None
    streams = _TokenStreams(variants, min_run)
    is_counted = _is_counted(variants, known)
    words = streams.words
    other_partition_counts = np.zeros(len(streams.tokens), np.int64)
    if len(starts := decode_requested_positions(known)):
        other_partition_counts[starts] = decode_other_partition_counts(known)[
            np.unique(streams.fingerprints(starts), return_inverse=True)[1]
        ]
    pages_per_token = count_sharing_streams(
        streams.tokens,
        streams.counted_pages(is_counted),
        min_run,
        other_partition_counts,
    )
    pages_per_word = np.maximum(pages_per_token[streams.word_places], 1)
    block_ids = words.texts()
    is_content = flat(variants["roles"]) > 0

    sorted_counts = np.sort((block_ids << 32) + pages_per_word).astype(np.int32)
    shared_by = sorted_counts[
        words.offsets[1:] - np.ceil(_COVERAGE_THRESHOLD * words.counts).astype(np.int64)
    ]
    weighted_word_counts = (
        reduce_runs(np.add, _WORD_UNITS // pages_per_word, words.offsets) * is_content
    )
    offsets = counts_to_offsets(list_sizes(variants["slots"]))
    # The highest page count of any run is a lower bound on the host's page count.
    run_pages = pages_per_word * (
        is_content[block_ids]
        & (pages_per_word >= _widespread_page_threshold(pages_per_word.max()))
    )
    run_starts = np.flatnonzero(
        is_run_start(streams.pages[streams.word_places], run_pages)
    )
    run_offsets = np.searchsorted(run_starts, words.offsets[offsets])
    return {
        **{name: variants[name] for name in ("host", "part", "form", "slots")},
        "is_counted": is_counted,
        "shared_by": to_list_array(shared_by, offsets),
        "own_words": to_list_array(weighted_word_counts, offsets),
        "run_words": to_list_array(
            np.diff(run_starts, append=len(pages_per_word)).astype(np.int32),
            run_offsets,
        ),
        "run_pages": to_list_array(run_pages[run_starts].astype(np.int32), run_offsets),
    }


def _aggregate_slot_totals(held: pa.Table) -> Columns | None:
    """Compute one partition's partial aggregates for each slot of its host."""
    if not len(counted_variants := held.filter(held["is_counted"])):
        return None
    page_ids = counts_to_run_ids(list_sizes(counted_variants["slots"]))
    is_repeated = flat(counted_variants["shared_by"]) >= 2
    unique_slots, slot_indices, block_counts = np.unique(
        flat(counted_variants["slots"]), return_inverse=True, return_counts=True
    )

    def count_by_slot(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(unique_slots))

    return {
        "host": pa.repeat(counted_variants["host"][0], len(unique_slots)),
        "slot": unique_slots,
        "blocks": block_counts,
        "repeats": count_by_slot(slot_indices[is_repeated]),
        "own_words": reduce_runs(
            np.add,
            flat(counted_variants["own_words"])[np.argsort(slot_indices)],
            counts_to_offsets(block_counts),
        ),
        "pages": count_by_slot(np.unique((slot_indices << 32) + page_ids) >> 32),
        "pages_begun": count_by_slot(slot_indices[is_run_start(page_ids)]),
    }
