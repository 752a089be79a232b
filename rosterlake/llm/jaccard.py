"""An exact Jaccard self-join over word shingles, as a grouped prefix join (Bouros et al., 2012).

Documents with the same shingle set form one *member*, and members with the same size and prefix
form one *group*. The prefix index contains only groups. Candidate group pairs are filtered by size,
position, bitmap and prefix overlap, then expanded into member pairs and verified on the full sets.

The output is the connected components, so pairs that are already connected can be skipped. Each
group is therefore first compared with one hub per shingle, which connects a cluster of
near-duplicates in linear time. The full join then covers every pair that is still disconnected.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_and,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log2,
    min_by,
    posexplode,
    shiftright,
    struct,
    when,
    xxhash64,
)

from rosterlake.llm import shingles
from rosterlake.llm.frames import (
    broadcast_if_small,
    job_steps,
    select_most_frequent,
    find_connected_components,
)
from rosterlake.llm.shingles import BITMAP_COLUMNS
from rosterlake.llm.texts import apply_text_udf
from rosterlake.operators.joins import tiled_join, prepare_for_skew_join
from rosterlake.operators.networks import connected_components
from rosterlake.session import Materializer, materialize

# Repeat the hub pass while the join would exceed this many pairs per index entry and the previous
# pass eliminated at least 20% of the pairs.
_CHEAP_PAIRS_PER_ENTRY = 200
_WORTHWHILE_SHARE = 0.8

_GROUP_COLUMNS = ["group", "size", "alone", "blur", *BITMAP_COLUMNS]


def find_similar_documents(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    common_shingles: int = 2_000_000,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle set holds the distinct n-grams of `width` words, with A-Z lowercased; a shorter text
    is a single shingle. Returns one row per input row: its `key`, `n_shingles` and `component_id`
    (the smallest key in its connected component). Null or blank texts have no shingles or links.
    Rows with a null key are not matched and have no component. Rows that share a key are treated as
    one document, which can match on any of its texts. Other columns are ignored.

    Up to `common_shingles` of the most frequent shingles, estimated over all documents, are sent to
    every task and kept out of the prefixes. This affects performance only, not the result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    texts = documents.select(col(key).alias("id"), col(text).alias("text"))
    with job_steps(documents.sparkSession) as store:
        prefix_join = _PrefixJoin(texts, width, Fraction(str(threshold)), store)
        signatures = store(prefix_join.signatures(common_shingles))
        valid_signatures = signatures.filter((col("size") > 0) & col("id").isNotNull())
        members = store(_build_group_members(valid_signatures))
        duplicate_links = (
            valid_signatures.join(members, "content")
            .select("id", "member")
            .toDF("a", "b")
        )
        index = store(_build_prefix_index(valid_signatures, threshold))
        links = prefix_join.links(index, members.select("member", "group"))
        labels = find_connected_components(links.union(duplicate_links))
        return materialize(
            signatures.join(labels, col("id") == col("node"), "left").select(
                col("id").alias(key),
                col("size").alias("n_shingles"),
                coalesce("component_id", "id").alias("component_id"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to one row per `find_similar_documents` component, preserving all columns.

    Keeps the row with the smallest key, breaking ties by text in ascending order. All rows with a
    null key are kept.
    """
    key_stats = (
        find_similar_documents(documents, width, threshold, key, text)
        .filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            (F.min("component_id") == col(key)).alias("_first"),
            count("*").alias("_rows"),
        )
    )
    affected_keys = materialize(key_stats.filter(~col("_first") | (col("_rows") > 1)))
    num_affected, num_tied = affected_keys.agg(count("*"), count_if("_first")).first()
    unaffected = documents.join(
        broadcast_if_small(affected_keys.select(key), num_affected), key, "left_anti"
    )
    unaffected = unaffected.select(documents["*"])
    if not num_tied:
        return unaffected
    tied_keys = broadcast_if_small(affected_keys.filter("_first").select(key), num_tied)
    first_row = min_by(struct(documents["*"]), struct(text)).alias("row")
    deduplicated = (
        documents.join(tied_keys, key, "left_semi").groupBy(key).agg(first_row)
    )
    return unaffected.union(deduplicated.select("row.*"))


def _build_group_members(signatures: DataFrame) -> DataFrame:
    """Map each distinct set (`content`) to its smallest ID (`member`) and its group's (`group`)."""
    group_keys = ["size", "prefix_digest"]
    members = signatures.groupBy("content", *group_keys).agg(
        F.min("id").alias("member")
    )
    groups = members.groupBy(*group_keys).agg(F.min("member").alias("group"))
    return members.join(prepare_for_skew_join(groups), group_keys).select(
        "content", "member", "group"
    )


def _build_prefix_index(signatures: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index with one entry per group and shingle shared with another prefix.

    `alone` counts the shingles before the group's first entry, which no matching set can contain.
    The group's bitmap differs from each member's by at most `blur` bits. The `typical` score grows
    with the number of groups sharing the prefix's shingles, so originals outrank edited copies.
    """
    varying_bits = sum(
        bit_count(bit_or(column).bitwiseXOR(bit_and(column)))
        for column in BITMAP_COLUMNS
    )
    bitmap = [bit_and(column).alias(column) for column in BITMAP_COLUMNS]
    group_id = F.min("id").alias("group")
    bitmaps = signatures.groupBy("size", "prefix_digest").agg(
        group_id, varying_bits.alias("blur"), *bitmap
    )
    entries = (
        signatures.groupBy("size", "prefix")
        .agg(group_id)
        .select("group", posexplode("prefix").alias("position", "shingle"))
    )
    shared_shingles = entries.groupBy("shingle").count().filter("count > 1")
    group_window = Window.partitionBy("group")
    prefix_length = col("size") * (1 - threshold) + 1 + shingles.SPARE
    return (
        entries.join(prepare_for_skew_join(shared_shingles), "shingle")
        .withColumn("alone", F.min("position").over(group_window))
        .withColumn("sharing", F.sum(log2("count")).over(group_window))
        .join(bitmaps, "group")
        .select(
            "shingle",
            (col("sharing") / prefix_length).alias("typical"),
            *_GROUP_COLUMNS,
        )
    )


def _with_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add each member's connected component label (`part`), based on the links found so far."""
    labelled = members.join(
        connected_components(links), col("member") == col("node"), "left"
    )
    return labelled.select(
        "member", "group", coalesce("component", "member").alias("part")
    )


def _as_join_side(entries: DataFrame, name: str) -> DataFrame:
    return entries.select(
        "shingle", struct(*entries.drop("shingle").columns).alias(name)
    )


@dataclass(frozen=True)
class _PrefixJoin:
    texts: DataFrame
    width: int
    threshold: Fraction
    store: Materializer

    def signatures(self, common_shingles: int) -> DataFrame:
        sampled = apply_text_udf(
            partial(shingles.drawn_shingles, width=self.width), "array<long>", "text"
        )
        counts = (
            self.texts.select(sampled.alias("drawn"))
            .select(explode("drawn").alias("shingle"))
            .groupBy("shingle")
            .count()
        )
        frequent = select_most_frequent(
            self.store(counts.filter("count > 1")), common_shingles
        )
        frequent = frequent.select("shingle", "level").toArrow().sort_by("shingle")
        order = shingles.ShingleOrder(
            frequent["shingle"].to_numpy(), frequent["level"].to_numpy()
        )
        compute_signatures = partial(
            shingles.signatures, width=self.width, threshold=self.threshold, order=order
        )
        signature = apply_text_udf(
            compute_signatures, shingles.SIGNATURE_SCHEMA, "text"
        ).alias("signature")
        return self.texts.select("id", signature).select("id", "signature.*")

    def links(self, index: DataFrame, members: DataFrame) -> DataFrame:
        """Return member links `(a, b)` that produce the same components as all similar pairs."""
        candidates = self._with_hubs(index, index).union(members.toDF("a", "b"))
        links = self._verified(candidates)
        prev_num_pairs = math.inf
        for attempt in itertools.count(1):
            components = self.store(_with_components(members, links))
            entries = self.store(self._contested(index, components))
            probe_entries = entries.filter("stray")
            num_entries, num_pairs = entries.agg(count("*"), F.sum("strays")).first()
            is_cheap = (
                not num_entries or num_pairs <= _CHEAP_PAIRS_PER_ENTRY * num_entries
            )
            if is_cheap or num_pairs > _WORTHWHILE_SHARE * prev_num_pairs:
                break
            links = links.union(
                self._verified(self._with_hubs(entries, probe_entries, attempt))
            )
            prev_num_pairs = num_pairs

        matches = tiled_join(
            _as_join_side(probe_entries, "x"), _as_join_side(entries, "y"), ["shingle"]
        ).filter(
            (~col("y.stray") | (col("x.group") < col("y.group")))
            & coalesce(col("x.part") != col("y.part"), lit(True))
        )
        group_pairs = self.store(self._promising(matches))
        return links.union(self._verified(_expand_group_pairs(group_pairs, components)))

    def _with_hubs(
        self, entries: DataFrame, eligible: DataFrame, attempt: int = 0
    ) -> DataFrame:
        """Pair groups with each shingle's hub, the eligible group with the top `typical` score."""
        tiebreaker = xxhash64("group", lit(attempt))
        hubs = eligible.groupBy("shingle").agg(
            F.max(struct("typical", tiebreaker, *_GROUP_COLUMNS)).alias("y")
        )
        return self._promising(
            _as_join_side(entries, "x").join(prepare_for_skew_join(hubs), "shingle")
        )

    def _contested(self, index: DataFrame, components: DataFrame) -> DataFrame:
        """Return the index entries for shingles whose groups are not all connected yet.

        `part` is the group's current component, or null if its members span several. `stray` flags
        entries outside the shingle's largest component, so every disconnected pair includes at
        least one flagged entry.
        """
        group_component = when(F.min("part") == F.max("part"), F.min("part")).alias(
            "part"
        )
        entries = index.join(components.groupBy("group").agg(group_component), "group")
        num_connected = when(col("part").isNotNull(), col("groups")).otherwise(0)
        shingle_stats = (
            entries.groupBy("shingle", "part")
            .agg(count("*").alias("groups"), F.min("size").alias("size"))
            .groupBy("shingle")
            .agg(
                F.max(struct(num_connected, "part"))["part"].alias("largest"),
                (F.sum("groups") - F.max(num_connected)).alias("strays"),
                F.min("size").alias("smallest"),
            )
            .filter("strays > 0")
        )
        min_match_size = greatest("smallest", self._least_partner(col("size")))
        return (
            entries.join(prepare_for_skew_join(shingle_stats), "shingle")
            .filter(
                self._reaches(col("size") - col("alone"), col("size") + min_match_size)
            )
            .withColumn("stray", coalesce(col("part") != col("largest"), lit(True)))
            .drop("largest", "smallest")
        )

    def _promising(self, matches: DataFrame) -> DataFrame:
        """Return candidate group pairs, given one row per shingle shared by groups `x` and `y`.

        Whichever prefix ends first in the shingle order has been fully compared, so the overlap is
        at most the number of matches found plus the number of shingles after that prefix.
        """
        groups = ("x.group", "y.group")
        sizes = ("x.size", "y.size")
        total_size = col("x.size") + col("y.size")
        positional_bounds = [
            col(f"{side}.size") - col(f"{side}.alone") for side in "xy"
        ]
        hamming_distance = sum(
            bit_count(col("x")[column].bitwiseXOR(col("y")[column]))
            for column in BITMAP_COLUMNS
        )
        min_difference = hamming_distance - col("x.blur") - col("y.blur")
        max_overlap = least(
            *positional_bounds, shiftright(total_size - min_difference, 1)
        )
        suffix_length = greatest(
            self._least_partner(col("larger")) - 1 - shingles.SPARE, lit(0)
        )
        return (
            matches.filter(
                (col("x.group") != col("y.group"))
                & self._reaches(max_overlap, total_size)
            )
            .groupBy(
                greatest(*groups).alias("a"),
                least(*groups).alias("b"),
                greatest(*sizes).alias("larger"),
                total_size.alias("sizes"),
            )
            .count()
            .filter(self._reaches(col("count") + suffix_length, col("sizes")))
            .select("a", "b")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the ID pairs `(a, b)` whose full shingle sets meet the similarity threshold.

        Only texts that appear in a candidate pair are shingled.
        """
        ordered_ids = [greatest("a", "b").alias("a"), least("a", "b").alias("b")]
        pairs = self.store(
            candidates.filter(col("a") != col("b")).select(ordered_ids).distinct()
        )
        num_pairs = pairs.count()
        if not num_pairs:
            return pairs
        candidate_ids = pairs.select(explode(array("a", "b")).alias("id")).distinct()
        compute_sets = partial(shingles.whole_sets, width=self.width)
        shingle_sets = self.store(
            self.texts.join(
                broadcast_if_small(candidate_ids, 2 * num_pairs), "id", "left_semi"
            ).select(
                "id", apply_text_udf(compute_sets, "array<long>", "text").alias("set")
            )
        )
        overlap = F.size(array_intersect("set_a", "set_b")).cast("long")
        total_size = F.size("set_a").cast("long") + F.size("set_b")
        return self.store(
            pairs.join(shingle_sets.toDF("a", "set_a"), "a")
            .join(shingle_sets.toDF("b", "set_b"), "b")
            .filter(self._reaches(overlap, total_size))
            .select("a", "b")
        )

    def _reaches(self, overlap: Column, total_size: Column) -> Column:
        union_size = total_size - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def _least_partner(self, size: Column) -> Column:
        """Return `ceil(size * threshold)`, the minimum size of a matching set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return call_function(
            "div", size * numerator + (denominator - 1), lit(denominator)
        )


def _expand_group_pairs(group_pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the member pairs not yet connected, across paired groups and within each group."""
    largest_components = (
        components.groupBy("group", "part")
        .count()
        .groupBy("group")
        .agg(F.max(struct("count", "part"))["part"].alias("part"))
    )
    # Key each probe member by the group to compare it with: its own group or the paired group.
    intra_group = components.join(
        prepare_for_skew_join(largest_components), ["group", "part"], "left_anti"
    )
    inter_group = group_pairs.toDF("own", "group").join(
        components.withColumnRenamed("group", "own"), "own"
    )
    probe_members = intra_group.unionByName(inter_group.drop("own"))
    other_members = components.withColumnsRenamed(
        {"member": "other", "part": "other_part"}
    )
    member_pairs = tiled_join(probe_members, other_members, ["group"]).filter(
        col("part") != col("other_part")
    )
    return member_pairs.select("member", "other").toDF("a", "b")
