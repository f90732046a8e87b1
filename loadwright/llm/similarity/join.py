"""Similarity self-join that finds documents whose word n-gram sets meet a Jaccard similarity threshold.

1. Documents with identical token sequences are deduplicated into one *node*, so exact duplicates add no more work.
2. LSH banding assigns nodes to the same bucket when a band of their MinHash signatures matches.
3. Within each bucket, signatures are compared 32 values at a time, and a pair is pruned as soon as its posterior
   probability of meeting the threshold falls below a tolerance.
4. Text is fetched only for nodes in the remaining candidate pairs, and those pairs are verified exactly.

Steps 3 and 4 run on tiles of bounded size, which spreads a large group across many tasks. For step 4, each node is
assigned to one *block*, usually the same one as its candidate partners. A pair belongs to the tile of its two
blocks, so it is verified and counted once, regardless of how many buckets it appears in.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from loadwright.llm.documents import (
    ROW_KEY,
    join_by_row_key,
    prepare_keyed_texts,
    drop_rejected,
)
from loadwright.llm.similarity import tiles
from loadwright.llm.similarity.minhash import (
    SIGNATURE_LENGTH,
    VALUE_BYTES,
    CandidatePruner,
    choose_band_width,
)
from loadwright.llm.text.words import Tokenizer
from loadwright.operators.graph.components import connected_components
from loadwright.operators.key_filter import KeyFilter
from loadwright.operators.skew import lookup_join
from loadwright.scratch import settle, snapshot
from loadwright.session import get_shuffle_partitions


@dataclass(frozen=True)
class JaccardJoin:
    """Jaccard similarity join on shingles of `width` words, split on whitespace and with A-Z lowercased.

    Pairs below `threshold` are never linked. The false negative rate is about `miss_rate` plus five times
    `tolerance` for pairs exactly at the threshold, and much lower for more similar pairs.

    A text with fewer than `width` words is a single shingle. Texts with no words, including nulls, are duplicates of
    each other and match nothing else. Every row counts as a document, including duplicate rows and rows with a null
    id; null ids sort last. Columns other than `doc_id` and `text` are ignored.
    """

    threshold: float = 0.8
    width: int = 5
    tolerance: float = 1e-6
    miss_rate: float = 1e-5
    tokenizer: Tokenizer = Tokenizer(lower=True)
    signatures_per_slice: int = 2_048
    texts_per_block: int = 512
    shingles_per_block: int = 300_000

    def classes(self, docs: DataFrame) -> DataFrame:
        """Cluster near-duplicates, returning one row per document with its `doc_id` and:

        - `class_id`: the minimum id in its connected component, which may be its own;
        - `n_links`: the number of other documents similar to it, including exact duplicates;
        - `copy_of`: the minimum id among documents with the same token sequence.
        """
        columns = (
            "doc_id",
            col("keeper.doc_id").alias("class_id"),
            "n_links",
            col("first.doc_id").alias("copy_of"),
        )
        return settle(
            docs.sparkSession, lambda: self._classified(docs).select(*columns)
        ).rows

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return similar pairs (`left_id` <= `right_id`) with their exact `jaccard`. Duplicates use their lowest id."""

        def build_pairs() -> DataFrame:
            tile_members = self._tile_members(docs, _build_nodes(self._sketches(docs)))
            similar_pairs = _apply_per_tile(
                tile_members, self._worker.pairs, tiles.PAIR_SCHEMA
            )
            ids = array_sort(array("left_id", "right_id"))
            return similar_pairs.select(
                ids[0].alias("left_id"), ids[1].alias("right_id"), "jaccard"
            )

        return settle(docs.sparkSession, build_pairs).rows

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the lowest id in each cluster, with all its columns. Ties go to the lowest text hash."""

        def find_duplicates() -> DataFrame:
            linked_docs = self._classified(docs).where("n_links > 0")
            key_counts = linked_docs.groupBy(
                *ROW_KEY, (_doc_sort_key() == col("keeper")).alias("stays")
            ).count()
            return key_counts.where("NOT stays OR count > 1").drop("count")

        duplicates = settle(docs.sparkSession, find_duplicates, counting=col("stays"))
        unique_docs = drop_rejected(docs, duplicates.rows)
        if not duplicates.count:
            return unique_docs
        tied_docs = join_by_row_key(docs, duplicates.rows.where("stays"), "inner")
        return unique_docs.union(
            tied_docs.dropDuplicates(list(ROW_KEY)).select("doc.*")
        )

    @property
    def _worker(self) -> tiles.TileWorker:
        return tiles.TileWorker(
            self.tokenizer,
            self.width,
            self.threshold,
            CandidatePruner.of(self.threshold, self.tolerance),
        )

    def _classified(self, docs: DataFrame) -> DataFrame:
        sketches = self._sketches(docs)
        nodes = _build_nodes(sketches)
        tile_members = self._tile_members(docs, nodes)
        links = snapshot(
            _apply_per_tile(tile_members, self._worker.links, tiles.LINK_SCHEMA)
        ).rows

        components = connected_components(
            links.selectExpr("node AS src", "root AS dst")
        )
        degrees = (
            links.groupBy("node")
            .agg(F.sum("linked").alias("linked"))
            .join(components, "node")
        )
        labelled_nodes = nodes.select("node", "wording", "first", "copies").join(
            degrees, "node", "left"
        )
        clustered_nodes = snapshot(
            labelled_nodes.where("copies > 1 OR linked > 0")
        ).rows
        canonical_docs = (
            clustered_nodes.where("label IS NOT NULL")
            .groupBy("label")
            .agg(F.min("first").alias("keeper"))
        )
        return sketches.join(
            lookup_join(clustered_nodes, canonical_docs, ["label"], "left"),
            "wording",
            "left",
        ).select(
            *ROW_KEY,
            coalesce("first", _doc_sort_key()).alias("first"),
            coalesce("keeper", "first", _doc_sort_key()).alias("keeper"),
            expr("coalesce(copies - 1, 0) + coalesce(linked, 0) AS n_links"),
        )

    def _sketches(self, docs: DataFrame) -> DataFrame:
        return snapshot(
            prepare_keyed_texts(docs).mapInArrow(
                self._worker.sketch, tiles.SKETCH_SCHEMA
            )
        ).rows

    def _tile_members(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return each node that passes pruning, with its text, once per `tile` in which it has a candidate pair."""
        memberships = self._shared_buckets(nodes)
        candidates = self._blocks(nodes, memberships)
        nodes_to_verify = snapshot(
            candidates.join(self._partner_blocks(candidates, memberships), "node")
        ).rows

        texts = docs.select(col("doc_id").cast("long"), "text")
        if key_filter := KeyFilter.of(nodes_to_verify, ["doc_id"], docs):
            texts = key_filter.touched(texts)
        with_text = (
            join_by_row_key(texts, nodes_to_verify, "inner")
            .withColumn("text", col("doc.text"))
            .drop("doc")
        )
        exploded = with_text.dropDuplicates(["node"]).withColumn(
            "partner", explode("partner_blocks")
        )
        tile_key = struct(least("block", "partner"), greatest("block", "partner"))
        return exploded.select(
            tile_key.alias("tile"),
            "block",
            "node",
            "doc_id",
            "copies",
            "signature",
            "text",
        )

    def _shared_buckets(self, nodes: DataFrame) -> DataFrame:
        """Return `bucket` and `node` for multi-node LSH buckets, with their size (`members`) and min node (`least`)."""
        band_width = choose_band_width(self.threshold, self.miss_rate)
        band = explode(sequence(lit(0), lit(SIGNATURE_LENGTH // band_width - 1))).alias(
            "band"
        )
        band_bytes = band_width * VALUE_BYTES
        bucket = xxhash64(
            "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
        ).alias("bucket")
        memberships = (
            nodes.where("shingles > 0")
            .select("node", "signature", band)
            .select(bucket, "node")
        )
        bucket_stats = memberships.groupBy("bucket").agg(
            count("*").alias("members"), F.min("node").alias("least")
        )
        return snapshot(
            lookup_join(memberships, bucket_stats.where("members > 1"), ["bucket"])
        ).rows

    def _blocks(self, nodes: DataFrame, memberships: DataFrame) -> DataFrame:
        """Group nodes in shared buckets by the minimum node of their buckets, then split into size-bounded blocks."""
        grouped_nodes = nodes.join(
            memberships.groupBy("node").agg(F.min("least").alias("home")), "node"
        )
        block_fraction = greatest(
            col("shingles") / self.shingles_per_block, lit(1 / self.texts_per_block)
        )
        block_counts = grouped_nodes.groupBy("home").agg(
            ceil(F.sum(block_fraction)).alias("blocks")
        )
        block = xxhash64("home", _slice(col("blocks"))).alias("block")
        assignments = lookup_join(grouped_nodes, block_counts, ["home"]).select(
            "node", "first.*", "copies", "signature", block
        )
        return snapshot(assignments).rows

    def _partner_blocks(
        self, candidates: DataFrame, memberships: DataFrame
    ) -> DataFrame:
        num_slices = ceil(col("members") / self.signatures_per_slice)
        node_slice = _slice(num_slices)
        other_slice = col("other")
        side = (
            when(node_slice == other_slice, tiles.ALONE)
            .when(node_slice < other_slice, tiles.LEFT)
            .otherwise(tiles.RIGHT)
        )
        tile_key = xxhash64(
            "bucket", least(node_slice, other_slice), greatest(node_slice, other_slice)
        )
        return (
            memberships.join(candidates, "node")
            .withColumn("other", explode(sequence(lit(0), num_slices - 1)))
            .select(
                tile_key.alias("tile"), side.alias("side"), "node", "block", "signature"
            )
            .repartition(get_shuffle_partitions(candidates.sparkSession), "tile")
            .sortWithinPartitions("tile", "side")
            .mapInArrow(self._worker.prune, tiles.PARTNER_SCHEMA)
            .groupBy("node")
            .agg(
                array_distinct(flatten(collect_set("partner_blocks"))).alias(
                    "partner_blocks"
                )
            )
        )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct token sequence, with its minimum sort key (`first`) and row count (`copies`)."""
    by_fingerprint = sketches.groupBy("wording", "shingles", "signature")
    nodes = by_fingerprint.agg(
        F.min(_doc_sort_key()).alias("first"), count("*").alias("copies")
    )
    return snapshot(nodes.withColumn("node", monotonically_increasing_id())).rows


def _apply_per_tile(
    tile_members: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    # An explicit partition count stops AQE from coalescing tiles, which are small but expensive to process.
    repartitioned = tile_members.repartition(
        get_shuffle_partitions(tile_members.sparkSession), "tile"
    )
    return repartitioned.groupBy("tile").applyInArrow(
        lambda _, tile: func(tile), schema
    )


def _doc_sort_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), *ROW_KEY)


def _slice(num_ranges: Column) -> Column:
    """Map a node to one of `num_ranges` equal hash ranges. The hash is shared, so a bucket slice spans few blocks."""
    return shiftright(shiftrightunsigned(xxhash64("node"), 33) * num_ranges, 31)
