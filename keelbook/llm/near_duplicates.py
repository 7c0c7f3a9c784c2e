"""Group near-duplicate documents using bottom-k MinHash sketches.

1. Sketch each document with a single hash function, keeping the smallest hashes of its word
   shingles. Documents with identical shingle sets are reduced to one representative.
2. Build an inverted index from sketch values to documents. Any pair that can pass the similarity
   estimate must share one of the rarest few values of both documents, so only those are indexed
   (prefix filtering). This excludes common passages without capping posting list length.
3. Compare documents that share a posting list: first by the estimate from their union's sketch,
   then by exact Jaccard similarity on their words.
4. Compute connected components over the resulting edges to get the groups.

Document pairs are never materialized as rows. Candidates are bucketed into cells of likely matches,
large cells are split into bounded blocks, and each task compares two blocks and returns only a
spanning forest of their edges. A large cell is first compared with one of its own blocks, and
documents connected in that pass are not compared with each other again. Cost is therefore linear
for a large cluster of near duplicates. Only large sets of similar but non-matching texts cost more,
and that work is distributed across all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from keelbook.llm.batches import apply_text_udf, whole_text
from keelbook.llm.bottom_k import SKETCH_FIELDS, JaccardSimilarity, find_component_roots
from keelbook.llm.components import connected_components
from keelbook.operators.keyed import (
    lookup_join,
    lookup_join_checkpointed,
    union_by_name,
    drop_nulls,
)
from keelbook.session import checkpoint, checkpoint_narrow, shuffle_partitions

BLOCK_SHINGLES = 200_000
# Short texts count as this many shingles, which also bounds the number of documents per block.
_MIN_LOAD = 400
# A block that appears in at most this many pairs is replicated by a single task.
_SLOTS = 16
_VERSION_KEY = ["doc_id", "text_hash"]


def near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return doc_id, `n_shingles`, `component_id` (the group's minimum doc_id) and `kept` per row.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Text shorter than the shingle size
    forms one shingle. `block_shingles` bounds per-task memory and does not affect the result.

    Null or blank text has no shingles and matches nothing. Texts are compared in full, and the
    threshold is inclusive. Duplicate rows get the same result; if a doc_id has several different
    texts, the one with the highest hash is used. Rows with a null doc_id are kept, with a null
    component. Empty input returns no rows. Other columns are ignored.
    """
    sketches, roots = _compute_sketches_and_roots(docs, similarity, block_shingles)
    return lookup_join_checkpointed(sketches, roots, "doc_id").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` keeps, deduplicated and with all columns."""
    _, roots = _compute_sketches_and_roots(docs, similarity, block_shingles)
    retained_docs = docs.join(
        roots.select("doc_id").hint("merge"), "doc_id", "left_anti"
    )
    return retained_docs.dropDuplicates(["doc_id", "text"]).to(docs.schema)


def _compute_sketches_and_roots(
    docs: DataFrame, similarity: JaccardSimilarity, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return every row's sketch, and (doc_id, `root`) for documents with an earlier duplicate."""
    texts = docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        whole_text().alias("text"),
    )
    sketch = apply_text_udf(docs.sparkSession, similarity.sketch, SKETCH_FIELDS)
    sketches = checkpoint(
        texts.withColumn("all", sketch).select(*_VERSION_KEY, "all.*")
    )
    members = checkpoint_narrow(_with_originals(sketches))
    originals = members.filter("doc_id = original").select(*_VERSION_KEY)
    sketches_with_id = drop_nulls(sketches, "doc_id")
    excluded_versions = checkpoint_narrow(
        sketches_with_id.select(*_VERSION_KEY).subtract(originals)
    )
    distinct_sketches = lookup_join_checkpointed(
        sketches_with_id, excluded_versions, _VERSION_KEY, "left_anti"
    )

    inverted_index = checkpoint_narrow(
        _build_inverted_index(distinct_sketches, similarity)
    )
    initial_cells = inverted_index.groupBy("doc_id").agg(F.min("head").alias("home"))
    initial_cells = checkpoint_narrow(initial_cells.join(originals, "doc_id"))
    # Recomputing sketches for the few candidates is cheaper than joining all the sketches.
    candidates = checkpoint(
        lookup_join_checkpointed(texts, initial_cells, _VERSION_KEY, "inner")
        .dropDuplicates(["doc_id"])
        .withColumn("all", sketch)
        .select("doc_id", "home", "all.n_shingles", "all.sketch", "text")
    )

    matcher = _BlockMatcher(candidates, similarity, block_shingles)
    initial_components = connected_components(matcher.links_to_first_blocks())
    duplicate_edges = members.filter("doc_id > original").select("doc_id", "original")
    edge_dfs = [
        initial_components,
        matcher.remaining_links(inverted_index, initial_components),
        duplicate_edges,
    ]
    roots = connected_components(
        union_by_name(df.toDF("node", "root") for df in edge_dfs)
    )
    return sketches, roots.toDF("doc_id", "root")


def _with_originals(sketches: DataFrame) -> DataFrame:
    """Map each document with shingles to its `original`, the lowest doc_id with the same set."""
    documents = (
        sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("doc_id")
        .agg(
            F.max("text_hash").alias("text_hash"),
            max_by("set_digest", "text_hash").alias("set"),
        )
    )
    originals = documents.groupBy("set").agg(F.min("doc_id").alias("original"))
    return lookup_join(documents, originals, "set").drop("set")


def _build_inverted_index(
    sketches: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return `value`, doc_id and `head` for posting lists that contain multiple documents.

    A document that must share `needed` values with a match is indexed under all but its
    `needed - 1` most frequent values. Values unique to it rank first but produce no postings.
    `head` is the minimum doc_id hash in the posting list.
    """
    # Any match of a small set fits entirely in its sketch, so the exact threshold applies.
    size = F.size("sketch")
    percent = similarity.min_percent
    min_overlap = when(
        100 * size <= percent * similarity.sketch_size, ceil(size * percent / 100)
    ).otherwise(ceil(size * similarity.min_shared / similarity.sketch_size))
    postings = sketches.select(
        "doc_id",
        min_overlap.cast("int").alias("needed"),
        explode("sketch").alias("value"),
    )
    shared_values = (
        postings.groupBy("value").agg(count("*").alias("holders")).filter("holders > 1")
    )
    rarest_values = F.slice(
        "by_rarity.value", 1, F.size("by_rarity") - col("needed") + 1
    )
    prefix_postings = checkpoint_narrow(
        lookup_join(postings, shared_values, "value", "inner")
        .groupBy("doc_id", "needed")
        .agg(sort_array(collect_set(struct("holders", "value"))).alias("by_rarity"))
        .filter(F.size("by_rarity") >= col("needed"))
        .select("doc_id", explode(rarest_values).alias("value"))
    )
    posting_stats = prefix_postings.groupBy("value").agg(
        F.min(xxhash64("doc_id")).alias("head"), count("*").alias("length")
    )
    return lookup_join(
        prefix_postings,
        posting_stats.filter("length > 1").drop("length"),
        "value",
        "inner",
    )


class _BlockMatcher:
    """Compare candidate documents block by block.

    A candidate's initial cell (`home`) is the minimum `head` across its posting lists.
    """

    def __init__(
        self, candidates: DataFrame, similarity: JaccardSimilarity, block_shingles: int
    ):
        self.candidates = candidates
        self.homes = checkpoint_narrow(
            candidates.select("doc_id", "home", "n_shingles")
        )
        self.similarity = similarity
        load = greatest("n_shingles", lit(_MIN_LOAD))
        self.blocks_needed = least(ceil(F.sum(load) / block_shingles), count("*"))

    def links_to_first_blocks(self) -> DataFrame:
        """Find edges between each block of a multi-block initial cell and its first block."""
        large_cells = checkpoint_narrow(
            self._blocks_per("home", self.homes).filter("blocks > 1")
        )
        block_pairs = large_cells.select(
            col("home").alias("cell"),
            _explode_range("blocks", "block"),
            col("home").alias("other"),
            lit(0).alias("other_block"),
        )
        assignments = lookup_join_checkpointed(self.homes, large_cells, "home", "inner")
        return self._compare(assignments.withColumnRenamed("home", "cell"), block_pairs)

    def remaining_links(
        self, inverted_index: DataFrame, initial_components: DataFrame
    ) -> DataFrame:
        """Find edges between documents that share a posting list and are not yet connected.

        Each large component found so far gets its own cell, which is not compared with itself.
        """
        roots = initial_components.toDF("doc_id", "root")
        docs_with_roots = checkpoint_narrow(
            lookup_join_checkpointed(self.homes, roots, "doc_id")
        )
        large_components = checkpoint_narrow(
            self._blocks_per("root", docs_with_roots).filter("blocks > 1")
        )
        in_large_component = isnotnull("blocks")
        component_cell = xxhash64(lit("component"), "root")
        cells = lookup_join_checkpointed(
            docs_with_roots, large_components, "root"
        ).select(
            "doc_id",
            "n_shingles",
            in_large_component.alias("closed"),
            coalesce(when(in_large_component, component_cell), "home").alias("cell"),
        )
        block_counts = checkpoint_narrow(self._blocks_per("cell", cells))
        assignments = checkpoint_narrow(
            lookup_join_checkpointed(cells, block_counts, "cell")
        )

        postings = lookup_join_checkpointed(
            inverted_index, assignments, "doc_id", "inner"
        )
        cell_postings = checkpoint_narrow(
            postings.select("value", "cell", "blocks", "closed").distinct()
        )
        other_postings = cell_postings.select(
            "value", col("cell").alias("other"), col("blocks").alias("other_blocks")
        )
        pair_condition = expr("cell < other OR cell = other AND NOT closed")
        block_pairs = (
            lookup_join(
                cell_postings, other_postings, "value", "inner", where=pair_condition
            )
            .select("cell", "blocks", "other", "other_blocks")
            .distinct()
            .select("cell", "other", "other_blocks", _explode_range("blocks", "block"))
            .repartition("cell", "other", "block")
            .select(
                "cell", "block", "other", _explode_range("other_blocks", "other_block")
            )
            .filter("cell < other OR block <= other_block")
        )
        return self._compare(assignments, block_pairs)

    def _blocks_per(self, key: str, df: DataFrame) -> DataFrame:
        return df.groupBy(key).agg(self.blocks_needed.alias("blocks"))

    def _compare(self, assignments: DataFrame, block_pairs: DataFrame) -> DataFrame:
        """Return a spanning forest of the matches within each block pair.

        `assignments` maps each doc_id to its `cell` and that cell's number of `blocks`. Blocks that
        appear in many pairs are salted (`share`) to spread their replication across tasks.
        """
        left = xxhash64("cell", col("block").cast("long"))
        right = xxhash64("other", col("other_block").cast("long"))
        member_block = explode(array_distinct(array(left, right)))
        pair_blocks = checkpoint_narrow(
            block_pairs.select(left, right, member_block).toDF("left", "right", "block")
        )
        salt_counts = checkpoint_narrow(
            pair_blocks.groupBy("block").agg(
                ceil(sqrt(count("*") / _SLOTS)).alias("shares")
            )
        )
        salt = pmod(xxhash64("left", "right"), col("shares"))
        salted_pairs = lookup_join_checkpointed(
            pair_blocks, salt_counts, "block"
        ).withColumn("share", salt)

        doc_block = xxhash64("cell", pmod(xxhash64("doc_id"), col("blocks")))
        salted_docs = (
            lookup_join_checkpointed(
                assignments.withColumn("block", doc_block),
                salt_counts,
                "block",
                "inner",
            )
            .select("doc_id", "block", "shares")
            .join(self.candidates, "doc_id")
            .select(
                *self.candidates.columns, "block", _explode_range("shares", "share")
            )
        )
        n_partitions = shuffle_partitions(assignments.sparkSession)
        similarity = self.similarity

        def build_spanning_forest(docs: pa.Table) -> pa.Table:
            block_ids = docs["block"].to_numpy()
            side_indices = [
                np.flatnonzero(block_ids == docs[side][0].as_py())
                for side in ("left", "right")
            ]
            ids = docs["doc_id"].to_numpy()
            roots = ids[
                find_component_roots(similarity.links(docs, *side_indices), len(ids))
            ]
            return pa.table({"node": ids[ids != roots], "root": roots[ids != roots]})

        return (
            salted_docs.repartition(n_partitions, "block", "share")
            .join(salted_pairs, ["block", "share"])
            .repartition(n_partitions, "left", "right")
            .groupBy("left", "right")
            .applyInArrow(build_spanning_forest, "node long, root long")
        )


def _explode_range(count_col: str, output_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1)).alias(output_col)
