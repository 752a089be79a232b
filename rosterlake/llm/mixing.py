"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

Each source's documents are hash-partitioned into shards of bounded size and ordered by a seeded
hash. A shard's words form a circular sequence of equal blocks. The mix's blocks are allocated first
to sources, then to each source's shards. Each shard fills its quota from a seeded starting block,
wrapping around as needed. As a result, every word is sampled before any is repeated, and at most
two documents per shard are split.

Uses only DataFrame operations; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    asc_nulls_last,
    call_function,
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from rosterlake.functions.amounts import coalesce_zero
from rosterlake.llm.texts import WORD_PATTERN
from rosterlake.operators.joins import prepare_for_skew_join
from rosterlake.operators.ordering import with_positions, with_running_totals
from rosterlake.session import materialize

# The block size is reduced if the smallest target would otherwise get fewer blocks than this.
_MIN_BLOCKS = 200
_WORD_AND_WHITESPACE_PATTERN = WORD_PATTERN + r"[\x20\x09-\x0D]*"


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in sort order, nulls last."""
    sources_df = documents.select(col(source_col).alias("source")).distinct()
    numbered_df = with_positions(sources_df, [], [asc_nulls_last("source")])
    cycle_index = pmod(col("position") - 1, len(weight_cycle)).cast("int")
    return numbered_df.select(
        "source", lit([*map(float, weight_cycle)])[cycle_index].alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights_df: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    key_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_block_size: int = 2048,
    shard_documents: int = 4096,
    seed: int = 0,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Plan which words to sample from each document. Deterministic for a given input and seed.

    A budget of `share` times the total word count is split by each `source`'s `weight` in
    `weights_df`. Targets are capped at `max_repeats` times the source size, and the excess is
    redistributed. Null is treated as a regular source; sources without a positive weight get nothing.

    Returns one row per input row, including duplicates, with `document` (a struct of the `carry`
    columns passed through the shuffle), its `size` in words (0 if null), `source_size`, the source's
    `target`, and `taken` (the sampled word count, including repeats). The sample consists of
    `copies` of the full text plus partial `spans`, given as (zero-based start word, word count).
    """
    sized_df = documents.select(
        struct(*carry).alias("document"),
        # Make the join key null-safe: structs compare equal even when their fields are null.
        struct(col(source_col).alias("name")).alias("source"),
        xxhash64(key_col, lit(seed)).alias("lot"),
        coalesce_zero(regexp_count(col(text_col).cast("string"), lit(WORD_PATTERN)))
        .cast("long")
        .alias("size"),
    )
    shard_counts_df = materialize(
        sized_df.groupBy("source").agg(
            ceil(count("*") / shard_documents).alias("shards")
        )
    )
    sharded_df = sized_df.join(shard_counts_df, "source").withColumn(
        "shard", pmod("lot", "shards")
    )
    shard_sizes_df = materialize(
        sharded_df.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    )
    sources_df = _with_targets(shard_sizes_df, weights_df, share, max_repeats)

    positive_target = when(col("target") > 0, col("target"))
    total_target, min_target = sources_df.agg(
        coalesce_zero(F.sum(positive_target)), coalesce_zero(F.min(positive_target))
    ).first()
    block_size = max(1, min(max_block_size, int(min_target / _MIN_BLOCKS)))
    mix_budget_df = sources_df.withColumn(
        "blocks", lit(round(total_target / block_size))
    )
    source_quotas_df = allocate_sainte_lague(
        mix_budget_df, [], "source", "target", "blocks", "source_blocks"
    )
    source_shards_df = shard_sizes_df.join(materialize(source_quotas_df), "source")
    shard_quotas_df = allocate_sainte_lague(
        source_shards_df, ["source"], "shard", "shard_size", "source_blocks", "quota"
    )
    return _sample_by_quota(
        sharded_df.join(materialize(shard_quotas_df), ["source", "shard"]),
        block_size,
        max_repeats,
        seed,
    )


def apply_mix_plan(plan_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Expand a plan into one row per document copy and one per span, holding only the span's text."""
    full_text = col("document")[text_col]
    words = when(
        size("spans") > 0,
        regexp_extract_all(full_text, lit(_WORD_AND_WHITESPACE_PATTERN), 0),
    )
    span_texts = transform(
        "spans",
        lambda span: array_join(F.slice("words", span["first"] + 1, span["words"]), ""),
    )
    texts = concat(array_repeat(full_text, col("copies").cast("int")), span_texts)
    return (
        plan_df.withColumn("words", words)
        .select("document", explode(texts).alias("part"))
        .select(col("document").withField(text_col, col("part")).alias("document"))
        .select("document.*")
    )


def allocate_sainte_lague(
    parties_df: DataFrame,
    group_cols: Sequence[str],
    party_col: str,
    votes_col: str,
    seats_col: str,
    output_col: str,
) -> DataFrame:
    """Apportion each group's seats among its parties, adding the seat count as `output_col`.

    Seats go to the highest quotients of votes divided by 1, 3, 5, ..., with ties broken by
    ascending `party_col`. The cutoff quotient is known to within half a seat per party, so seats
    above that range are allocated without enumeration and only about two per party are ranked.
    """
    totals_df = parties_df.groupBy(*group_cols).agg(
        F.sum(votes_col).alias("_votes"), count("*").alias("_count")
    )
    if group_cols:
        with_totals_df = parties_df.join(
            prepare_for_skew_join(totals_df), list(group_cols)
        )
    else:
        global_totals = totals_df.fillna(0).first().asDict()
        with_totals_df = parties_df.withColumns(
            {name: lit(value) for name, value in global_totals.items()}
        )

    def compute_rounded_share(total_seats: Column) -> Column:
        return floor(coalesce_zero(try_divide(votes_col, "_votes")) * total_seats + 0.5)

    slack = col("_count") / 2 + 1
    bounds_df = with_totals_df.withColumns(
        {
            "_sure": greatest(compute_rounded_share(col(seats_col) - slack), lit(0)),
            "_most": compute_rounded_share(col(seats_col) + slack) + 1,
        }
    )
    candidate_seats_df = bounds_df.withColumn(
        "_seat", explode(sequence(col("_sure") + 1, "_most"))
    )
    quotient = col(votes_col) / (2 * col("_seat") - 1)
    guaranteed_seats = when(col("_seat") == col("_most"), col("_sure")).otherwise(0)
    ranked_df = with_running_totals(
        candidate_seats_df,
        group_cols,
        [quotient.desc(), party_col, "_seat"],
        {"rank": lit(1), "sure": guaranteed_seats},
    )
    is_allocated = (col("rank_so_far") <= col(seats_col) - col("sure_in_group")) & (
        col(votes_col) > 0
    )
    allocated_seats = F.max("_sure") + count_if(is_allocated)
    return ranked_df.groupBy(*parties_df.columns).agg(allocated_seats.alias(output_col))


def _with_targets(
    shard_sizes_df: DataFrame, weights_df: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Return each `source` with its `source_size` and `target` word count.

    Sources are sorted by cap-to-weight ratio. Each gives a candidate number of words per unit of
    weight, assuming exactly the preceding sources are capped. The largest candidate is the true rate.
    """
    source_weights_df = weights_df.groupBy(
        struct(col("source").alias("name")).alias("source")
    ).agg(F.max("weight").cast("double").alias("weight"))
    word_cap = col("source_size") * max_repeats
    sources_df = (
        shard_sizes_df.groupBy("source")
        .agg(F.sum("shard_size").alias("source_size"))
        .join(source_weights_df, "source", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
        .withColumn("ceiling", when(col("weight") > 0, word_cap).otherwise(0))
    )
    sum_exprs = {name: col(name) for name in ("source_size", "ceiling", "weight")}
    saturation_order = [try_divide("ceiling", "weight"), "source"]
    running_totals_df = with_running_totals(sources_df, [], saturation_order, sum_exprs)
    remaining_words = (
        share * col("source_size_in_group") - col("ceiling_so_far") + col("ceiling")
    )
    remaining_weight = col("weight_in_group") - col("weight_so_far") + col("weight")
    words_per_weight = (
        running_totals_df.agg(
            F.max(try_divide(remaining_words, remaining_weight))
        ).first()[0]
        or 0.0
    )
    target = least(col("weight") * words_per_weight, col("ceiling").cast("double"))
    return materialize(
        sources_df.select("source", "source_size", target.alias("target"))
    )


def _sample_by_quota(
    sharded_df: DataFrame, block_size: int, max_repeats: int, seed: int
) -> DataFrame:
    """Convert each shard's quota into per-document copies and spans, wrapping around as needed."""
    doc_size = col("size")
    shard_size = greatest("shard_size", lit(1))
    shard_window = Window.partitionBy("source", "shard").orderBy("lot", "size")
    quota_words = least(col("quota") * block_size, col("shard_size") * max_repeats)
    start = block_size * pmod(
        xxhash64("source", "shard", lit(seed)), ceil(shard_size / block_size)
    )
    offsets_df = sharded_df.withColumns(
        {
            "offset": F.sum(doc_size).over(
                shard_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            - doc_size,
            "laps": call_function("div", quota_words, shard_size),
            "start": start,
            "stop": start + quota_words % shard_size,
        }
    )

    def clamp_to_document(position: Column) -> Column:
        return least(greatest(position - col("offset"), lit(0)), doc_size)

    # The final partial pass runs from `start` to `stop` and may wrap around to the shard's beginning.
    overlaps_df = offsets_df.withColumns(
        {
            "first": clamp_to_document(col("start")),
            "onward": clamp_to_document(col("stop")) - clamp_to_document(col("start")),
            "wrapped": clamp_to_document(col("stop") - shard_size),
        }
    )
    partial_pass_words = col("onward") + col("wrapped")
    candidate_spans = [struct(lit(0), "wrapped"), struct("first", "onward")]
    spans = array(
        *[
            candidate.cast("struct<first: int, words: int>")
            for candidate in candidate_spans
        ]
    )
    return overlaps_df.select(
        "document",
        "size",
        "source_size",
        "target",
        (col("laps") * doc_size + partial_pass_words).alias("taken"),
        when(doc_size > 0, col("laps") + (partial_pass_words == doc_size).cast("int"))
        .otherwise(0)
        .alias("copies"),
        F.filter(spans, lambda span: span["words"].between(1, doc_size - 1)).alias(
            "spans"
        ),
    )
