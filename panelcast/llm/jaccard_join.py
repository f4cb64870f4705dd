"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Candidate pairs come from joining sets on the rare shingles in their prefixes. Length, positional and suffix filters
prune most candidates, and each remaining pair is verified once. Based on Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection" (2008), with the suffix filter implemented as a fixed-size sketch shuffled with the prefix.

Pages built from one template can all share a few shingles without reaching the threshold. To handle this skew, each
shingle's sets are partitioned into tiles of bounded size, and each pair of tiles gets its own join key.
"""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    conv,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from panelcast.llm.components import connected_components
from panelcast.llm.frames import checkpoint, select_rows_by_key, row_key
from panelcast.llm.shingle_sets import SKETCH_FIELDS, build_shingle_sets
from panelcast.operators.joins import join_group_columns

BLOCK_BYTES = 5 << 20
TILE_ENTRIES = 512


class JaccardJoin:
    """Match documents whose sets of ``shingle_words``-word shingles have a similarity of at least ``threshold``.

    Texts are split on ASCII whitespace with A-Z lowercased, and shingles are identified by 64-bit hashes. A text
    shorter than ``shingle_words`` words is a single shingle; null texts and texts without words never match.
    Documents with identical sets, including duplicate rows, are deduplicated into one set for the join. Ids are not
    used for matching, so they may be null or duplicated. Texts are never truncated, other columns are ignored, and
    empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        block_bytes: int = BLOCK_BYTES,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1."
            )
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._documents = checkpoint(
            build_shingle_sets(docs, shingle_words, self.threshold, block_bytes)
        )
        matchable_sets = self._documents.filter("set_id IS NOT NULL").drop(
            "doc_id", "row_key"
        )
        self._sets = checkpoint(matchable_sets.dropDuplicates(["set_id"]))

    def members(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``set_id`` in :meth:`pairs` (null if unmatchable)."""
        return self._documents.select(
            "doc_id", col("size").alias("n_shingles"), "set_id"
        )

    def pairs(self) -> DataFrame:
        """Return every matching pair of distinct sets ``a`` and ``b``, with its ``similarity``.

        The pair count is quadratic in the near-duplicates of a text. :meth:`components` avoids enumerating them all.
        """
        return self._verified(
            self._pairs_across(self._sets.withColumn("component", col("set_id")))
        )

    def components(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, its component's min non-null id."""
        min_doc_id = F.min("doc_id").alias("component_id")
        component_stats = self._linkable.groupBy("component").agg(
            min_doc_id, count("*").alias("rows")
        )
        clustered = join_group_columns(
            self._linkable, checkpoint(component_stats), ["component"], size="rows"
        )
        singletons = self._alone.withColumn("component_id", col("doc_id"))
        columns = "doc_id", col("size").alias("n_shingles"), "component_id"
        return clustered.select(*columns).unionByName(singletons.select(*columns))

    def first_rows(self) -> DataFrame:
        """Return the ``row_key`` of the document with the smallest id in each component, ordering nulls last."""
        first_key = F.min(struct(isnull("doc_id"), "doc_id", "row_key"))[
            "row_key"
        ].alias("row_key")
        return (
            self._linkable.groupBy("component")
            .agg(first_key)
            .select("row_key")
            .union(self._alone.select("row_key"))
        )

    @property
    def _alone(self) -> DataFrame:
        return self._documents.filter("set_id IS NULL")

    @cached_property
    def _linkable(self) -> DataFrame:
        """Documents with a non-null ``set_id``, labeled with their ``component``.

        Edges within a component are redundant, so the join runs in two passes. The first compares each set with
        the highest-commonness leader that passes the filters, which clusters near-duplicates at a cost of one pair
        per set. The second verifies all candidate pairs that still span different components.
        """
        leader_pairs = checkpoint(self._pairs_with_leaders())
        initial_components = connected_components(self._verified(leader_pairs))
        labeled_sets = checkpoint(
            _with_component(self._sets.drop("shared"), initial_components)
        )
        new_pairs = self._pairs_across(labeled_sets).join(
            leader_pairs.select(*_order_pair("a", "b")), ["a", "b"], "left_anti"
        )
        components = connected_components(
            self._verified(new_pairs).select("a", "b").union(initial_components)
        )
        documents = self._documents.filter("set_id IS NOT NULL").select(
            "doc_id", "row_key", "size", "set_id"
        )
        return checkpoint(_with_component(documents, components))

    def _pairs_with_leaders(self) -> DataFrame:
        """Select at most one candidate ``b`` for each set ``a`` from the leaders of its prefix shingles.

        Each shingle has up to two leaders (representative sets): the set with the most common prefix, since edits
        introduce rare shingles, and a pseudorandom set, which is likely to match when most of the sets are similar.
        """
        entries = _explode_prefix_entries(self._sets)
        entry = struct(*entries.drop("shingle").columns)
        leader_array = array_distinct(
            array(F.max(entry), max_by(entry, xxhash64("shingle", "set_id")))
        )
        leaders = (
            entries.groupBy("shingle")
            .agg(leader_array.alias("leaders"), count("*").alias("sets"))
            .filter("sets > 1")
        )
        joined = entries.alias("x").join(
            checkpoint(leaders.select("shingle", inline("leaders"))).alias("y"),
            "shingle",
        )
        candidates = joined.filter(
            (col("x.set_id") != col("y.set_id")) & self._passes_filters()
        )
        best_leader = F.max(struct("y.commonness", "y.set_id"))["set_id"]
        pairs = candidates.groupBy(col("x.set_id").alias("a")).agg(
            best_leader.alias("b")
        )
        return (
            pairs.withColumn("pair", sort_array(array("a", "b")))
            .dropDuplicates(["pair"])
            .drop("pair")
        )

    def _pairs_across(self, sets: DataFrame) -> DataFrame:
        """Generate candidate pairs of sets that belong to different components.

        At least one set in each such pair is outside the component of the shingle's highest-commonness set, so only
        those sets go on the probe side. An entry is pruned before the join if its position is too late to reach the
        threshold even against the shingle's smallest set.
        """
        entries = _explode_prefix_entries(sets, "component")
        shingle_stats = entries.groupBy("shingle").agg(
            max_by("component", "commonness").alias("leading"),
            F.min("size").alias("least_size"),
            (F.min("component") < F.max("component")).alias("is_contested"),
        )
        can_match = self._is_enough(
            col("size") - col("position"), col("size") + col("least_size")
        )
        eligible_entries = entries.join(
            checkpoint(shingle_stats.filter("is_contested")), "shingle"
        ).filter(can_match)
        flagged_entries = checkpoint(
            eligible_entries.select(
                *entries.columns, expr("component != leading AS probes")
            )
        )
        pair_condition = expr(
            "x.component != y.component AND (NOT y.probes OR x.set_id < y.set_id)"
        )
        candidates = meet_in_tiles(flagged_entries).filter(
            self._passes_filters() & pair_condition
        )
        return candidates.select(*_order_pair("x.set_id", "y.set_id")).distinct()

    def _passes_filters(self) -> Column:
        """Check the length, positional and suffix filters, assuming ``x`` and ``y`` join on their first shared shingle."""
        total_size = col("x.size") + col("y.size")
        sketch_distance = sum(
            expr(f"bit_count(x.{field} ^ y.{field})") for field in SKETCH_FIELDS
        )
        min_distance = col("x.position") + col("y.position") + sketch_distance
        length_filter = self._is_enough(least("x.size", "y.size"), total_size)
        position_filter = self._is_enough(
            expr("least(x.size - x.position, y.size - y.position)"), total_size
        )
        suffix_filter = self._is_enough(
            shiftright(total_size - min_distance, 1), total_size
        )
        return length_filter & position_filter & suffix_filter

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        sets = self._sets.select("set_id", "size", "shared")
        joined = pairs.join(sets.toDF("a", "size_a", "of_a"), "a").join(
            sets.toDF("b", "size_b", "of_b"), "b"
        )
        # Wrap in explode() so Spark doesn't evaluate the intersection in both the filter and the projection.
        overlap = explode(
            array(size(array_intersect("of_a", "of_b")).cast("long"))
        ).alias("overlap")
        with_overlap = joined.select(
            "a", "b", (col("size_a") + col("size_b")).alias("sizes"), overlap
        )
        matches = with_overlap.filter(self._is_enough(col("overlap"), col("sizes")))
        return matches.select(
            "a", "b", expr("overlap / (sizes - overlap)").alias("similarity")
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each :class:`JaccardJoin` component, preserving all columns."""
    return select_rows_by_key(
        docs, JaccardJoin(docs, shingle_words, threshold).first_rows(), row_key()
    )


def meet_in_tiles(entries: DataFrame) -> DataFrame:
    """Join each entry ``x`` flagged ``probes`` to the entries ``y`` with the same ``shingle``, in bounded-size tiles.

    Tiles are range partitions on the leading bytes of ``set_id``. When both entries are probes, the one with the
    smaller ``set_id`` is ``x``, unless they share a probe tile, in which case both orderings are returned.
    """
    counts = entries.groupBy("shingle").agg(
        count("*").alias("n"), count_if("probes").alias("n_probes")
    )
    tile_counts = [
        ceil(col(n) / TILE_ENTRIES).alias(name)
        for n, name in (("n", "tiles"), ("n_probes", "probe_tiles"))
    ]
    tiled = entries.join(
        checkpoint(counts.filter("n_probes > 0").select("shingle", *tile_counts)),
        "shingle",
    )
    id_prefix = conv(F.hex(substring("set_id", 1, 4)), 16, 10).cast("long")
    probe_tile_id, tile_id = (
        shiftright(id_prefix * col(name), 32) for name in ("probe_tiles", "tiles")
    )
    x = tiled.filter("probes").withColumn("probe_tile", probe_tile_id)
    x = x.withColumn("tile", expr("explode(sequence(0, tiles - 1))"))
    last_probe_tile = when(col("probes"), probe_tile_id).otherwise(
        col("probe_tiles") - 1
    )
    y = tiled.withColumn("tile", tile_id).withColumn(
        "probe_tile", explode(sequence(lit(0), last_probe_tile))
    )
    # Force a sort-merge join: a broadcast join would concentrate the work in the few tasks that scan the other side.
    return x.alias("x").join(
        y.hint("merge").alias("y"), ["shingle", "probe_tile", "tile"]
    )


def _explode_prefix_entries(sets: DataFrame, *extra_columns: str) -> DataFrame:
    return sets.select("commonness", "set_id", "size", *extra_columns, inline("prefix"))


def _order_pair(left: str, right: str) -> tuple[Column, Column]:
    return least(left, right).alias("a"), greatest(left, right).alias("b")


def _with_component(sets: DataFrame, components: DataFrame) -> DataFrame:
    labeled = sets.join(
        components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    return labeled.withColumn("component", coalesce("component", "set_id"))
