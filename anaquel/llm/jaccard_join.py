"""Self-join of documents on the Jaccard similarity of their word shingles.

Exact duplicates are removed first. The subtrees of an LSH forest then identify candidate texts;
most texts share no subtree and are pruned. The rest are grouped into size-bounded blocks that
co-locate neighbours, and each text is replicated only to the block pairs (tiles) in which it has a
neighbour. Each tile searches the tries of its texts and verifies every candidate exactly, so
candidate pairs are never shuffled. A pair that meets the similarity threshold is a link.

Shared boilerplate produces oversized subtrees of dissimilar texts. An exact prefix filter on their
rarest shingles first prunes those texts, or regroups them with their few possible matches.

A group that spans several blocks usually derives from one template. Texts so close to the template
that any two must be linked form a clique, whose links are counted without pairwise comparison.
Only texts outside the clique are still compared against its blocks in tiles.

Texts are tokenized with :func:`tokenize_unicode`, and a text shorter than a shingle yields one
shingle. Identical texts are always linked, with null treated as empty; a text without words has no
other links. Rows with a null doc_id are ignored, and for a duplicate doc_id only the text with the
lowest SHA-256 is used. Other columns are ignored. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.llm.lsh_forest import LshForest
from anaquel.llm.tasks import (
    Columns,
    annotate,
    ddl_to_arrow_schema,
    filter_by_ids,
    n_partitions,
    text_digest,
    whole_text,
)
from anaquel.llm.words import tokenize_unicode
from anaquel.operators.graph import connected_components
from anaquel.operators.joins import anti_join, semi_join, lookup
from anaquel.scratch import pin_measured, pin_table

# Target text size per block. Each text counts for at least 1/512 of it.
BLOCK_BYTES = 2 << 20
_TEXTS_PER_BLOCK = 512

# While a group has fewer tiles than there are tasks, its blocks may shrink to this many texts.
_TEXTS_PER_SMALL_BLOCK = 128

# Above this many texts, a subtree is considered oversized and a shingle is no longer rare.
_CROWD = 128

_NO_CLIQUE = 0


def find_similarity_classes(
    docs: DataFrame, forest: LshForest = LshForest(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Cluster similar documents, returning one (doc_id, class_id, n_links) row per document.

    n_links counts the other documents that meet the forest's threshold, including exact duplicates.
    class_id is the lowest doc_id in the connected component. Links are aggregated within each tile
    and clique, which emits only one row per text.
    """
    doc_digests, texts = _deduplicate_texts(docs, forest)
    entries, assignments = _build_neighbourhoods(docs, texts, forest, block_bytes)
    assignments = _isolate_cliques(docs, assignments, forest, block_bytes)
    edges = _search(
        docs,
        _find_neighbour_blocks(entries, assignments),
        forest,
        _build_star_edges,
        "a long, b long, n long",
    )
    edges = pin_table(edges.unionByName(_build_clique_star_edges(assignments)))
    classes = connected_components(edges).toDF("text_id", "class_id")
    degrees = edges.groupBy(F.col("a").alias("text_id")).agg(
        F.sum("n").alias("n_similar")
    )
    by_text = texts.join(classes, "text_id", "left").join(degrees, "text_id", "left")
    by_text = by_text.selectExpr(
        "digest",
        "coalesce(class_id, text_id) AS class_id",
        "n_copies - 1 + coalesce(n_similar, 0) AS n_links",
    )
    return lookup(doc_digests, by_text, "digest").drop("digest")


def find_similar_pairs(
    docs: DataFrame, forest: LshForest = LshForest(), block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return the (a, b, similarity) links between distinct texts and a (doc_id, text_id) mapping.

    text_id is the lowest doc_id with that text, and a < b. A group of n near-duplicates has about
    n**2 / 2 links; :func:`find_similarity_classes` counts them without materializing them.
    """
    doc_digests, texts = _deduplicate_texts(docs, forest)
    neighbour_blocks = _find_neighbour_blocks(
        *_build_neighbourhoods(docs, texts, forest, block_bytes)
    )
    pairs = _search(
        docs, neighbour_blocks, forest, _pairs, "a long, b long, similarity double"
    )
    return pairs, lookup(doc_digests, texts.select("digest", "text_id"), "digest").drop(
        "digest"
    )


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Keep the lowest-doc_id row, unchanged, of each class from :func:`find_similarity_classes`."""
    docs = docs.dropna(subset="doc_id")
    duplicate_ids = (
        find_similarity_classes(docs, forest)
        .filter("doc_id <> class_id")
        .select("doc_id")
    )
    deduplicated = filter_by_ids(docs, duplicate_ids, "left_anti")
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return deduplicated
    rows = deduplicated.groupBy("doc_id").agg(
        F.min(F.struct(text_digest(), F.struct("*").alias("row")))
    )
    return rows.toDF("doc_id", "first").select("first.row.*")


def _deduplicate_texts(
    docs: DataFrame, forest: LshForest
) -> tuple[DataFrame, DataFrame]:
    """Return document digests and the distinct texts (digest, size, roots, text_id, n_copies)."""
    with_roots = annotate(
        _select_texts(docs), lambda t: {"roots": forest.roots(t)}, "roots array<long>"
    )
    size = F.octet_length(whole_text()).alias("size")
    sketch = F.struct(text_digest().alias("digest"), size, "roots")
    sketches = with_roots.select("doc_id", sketch.alias("sketch")).groupBy("doc_id")
    doc_sketches = pin_table(
        sketches.agg(F.min("sketch").alias("sketch")).select("doc_id", "sketch.*")
    )
    texts = doc_sketches.groupBy("digest", "size", "roots").agg(
        F.min("doc_id").alias("text_id"), F.count("*").alias("n_copies")
    )
    return doc_sketches.select("doc_id", "digest"), pin_table(texts)


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")


def _join_texts(docs: DataFrame, text_refs: DataFrame) -> DataFrame:
    """Join the text onto ``text_refs``. Duplicate source rows produce duplicate output rows."""
    ids = text_refs.selectExpr("text_id AS doc_id")
    texts = filter_by_ids(_select_texts(docs), ids, "left_semi").toDF("text_id", "text")
    joined = texts.join(text_refs, "text_id").filter(text_digest() == F.col("digest"))
    return joined.withColumn("text", whole_text())


def _deduplicate_by_text_id(rows: pa.Table) -> pa.Table:
    return rows.take(np.unique(rows["text_id"].to_numpy(), return_index=True)[1])


def _build_neighbourhoods(
    docs: DataFrame, texts: DataFrame, forest: LshForest, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the (text_id, root) entries of shared subtrees and their texts' block assignments."""
    entries = pin_table(
        _filter_shared_roots(texts.select("text_id", F.explode("roots").alias("root")))
    )
    roots, n_roots = pin_measured(
        _find_boilerplate_roots(entries, forest), "count(*)", using=pin_table
    )
    if n_roots:
        oversized = semi_join(entries.select("text_id", "root"), roots, "root")
        pruned = _filter_shared_roots(_thin_out(docs, texts, oversized, forest))
        entries = pin_table(pruned.unionByName(anti_join(entries, roots, "root")))

    # Group by lowest neighbour ID (the "home" column), which near-duplicates usually share.
    groups = entries.groupBy("text_id").agg(F.min("lowest").alias("home"))
    groups = groups.join(texts.drop("roots"), "text_id").withColumn(
        "clique", F.lit(_NO_CLIQUE)
    )
    return entries.select("text_id", "root"), _assign_blocks(groups, block_bytes)


def _filter_shared_roots(entries: DataFrame) -> DataFrame:
    """Keep entries whose root has multiple texts, adding its text count n and lowest text_id."""
    roots = entries.groupBy("root").agg(
        F.min("text_id").alias("lowest"), F.count("*").alias("n")
    )
    return lookup(entries, roots.filter("n > 1"), "root", "inner")


def _find_boilerplate_roots(entries: DataFrame, forest: LshForest) -> DataFrame:
    """Return the roots worth prefix filtering. This affects performance only, never the links.

    Near-duplicates fall into oversized subtrees in most trees and would all pass the filter. A text
    with enough unique words to be pruned falls into only a few.
    """
    oversized = entries.filter(F.col("n") > _CROWD)
    max_roots = forest.n_trees * forest.threshold**forest.shortest_prefix
    roots_by_text = oversized.groupBy("text_id").agg(
        F.collect_list("root").alias("roots")
    )
    candidates = roots_by_text.filter(F.size("roots") <= max_roots).select(
        F.explode("roots").alias("root")
    )
    return (
        candidates.groupBy("root")
        .count()
        .filter(F.col("count") > _CROWD)
        .select("root")
    )


def _thin_out(
    docs: DataFrame, texts: DataFrame, oversized: DataFrame, forest: LshForest
) -> DataFrame:
    """Apply a prefix filter to the entries of ``oversized`` subtrees without losing any links.

    With shingles ordered rarest first, the prefixes of two linked texts must overlap. A text whose
    prefix has only rare shingles is removed from these subtrees and keyed by those shingles instead.
    Common shingles are only counted, so boilerplate produces no join output.
    """

    def compute_shingles(batch: pa.Array) -> Columns:
        shingles, offsets = tokenize_unicode(batch).shingles(forest.shingle_words)
        return {"shingles": pa.ListArray.from_arrays(offsets, shingles.view(np.int64))}

    candidates = _join_texts(
        docs, semi_join(texts.select("text_id", "digest"), oversized, "text_id")
    )
    candidates = (
        candidates.select("text_id", "text")
        .repartition(n_partitions(docs), "text_id")
        .distinct()
    )
    shingle_sets = annotate(candidates, compute_shingles, "shingles array<long>")
    shingle_sets = pin_table(
        shingle_sets.select("text_id", F.array_distinct("shingles").alias("shingles"))
    )
    postings = shingle_sets.selectExpr(
        "text_id", "size(shingles) AS size", "explode(shingles) AS root"
    )
    counts = postings.groupBy("root").agg(F.count("*"), F.min("text_id"), F.min("size"))
    counts = pin_table(
        counts.toDF("root", "count", "text_id", "size").filter(f"count <= {_CROWD}")
    )
    shared = lookup(
        postings, counts.filter("count > 1").select("root", "count"), "root", "inner"
    )
    rare_shingles = F.expr(
        "sort_array(collect_list(IF(count > 1, (count, root), NULL))).root"
    )
    # Shingles unique to a text sort first and cannot match, so only the rest of the prefix counts.
    prefix_length = F.col("size") - F.ceil(F.col("size") * forest.threshold - 1e-6) + 1
    n_shared = (prefix_length - F.count_if(F.col("count") == 1)).cast("int")
    prefixes = shared.unionByName(counts.filter("count = 1")).groupBy("text_id", "size")
    prefixes = pin_table(
        prefixes.agg(rare_shingles.alias("rare"), n_shared.alias("n_first"))
    )
    prefix_entries = prefixes.filter("n_first > 0").selectExpr(
        "text_id",
        "explode(slice(rare, 1, n_first)) AS root",
        "n_first <= size(rare) AS leaves",
    )
    remaining = anti_join(
        oversized, prefixes.filter("n_first <= size(rare)"), "text_id"
    )
    return remaining.union(
        semi_join(prefix_entries, prefix_entries.filter("leaves"), "root").drop(
            "leaves"
        )
    )


def _assign_blocks(groups: DataFrame, block_bytes: int) -> DataFrame:
    """Split large groups into blocks, adding each text's block and its group's n_blocks."""
    n_for_size = F.sum(
        F.greatest(F.col("size") / block_bytes, F.lit(1 / _TEXTS_PER_BLOCK))
    )
    n_for_parallelism = F.least(
        F.count("*") / _TEXTS_PER_SMALL_BLOCK, F.sqrt(F.lit(2 * n_partitions(groups)))
    )
    block_counts = groups.groupBy("home").agg(
        F.ceil(F.greatest(n_for_size, n_for_parallelism)).alias("n_blocks")
    )
    block = F.xxhash64(
        "home", "clique", F.pmod(F.xxhash64("text_id"), F.col("n_blocks"))
    )
    return pin_table(lookup(groups, block_counts, "home").withColumn("block", block))


def _isolate_cliques(
    docs: DataFrame, assignments: DataFrame, forest: LshForest, block_bytes: int
) -> DataFrame:
    """Detect cliques in multi-block groups and move each to its own group, keyed by clique.

    Each block is a random sample of its group, so all should infer the same template independently.
    A block that does not just forms another clique, which is compared with the first in tiles.
    """
    multi_block = assignments.filter("n_blocks > 1")
    if multi_block.isEmpty():
        return assignments

    def find_clique_members(block: pa.Table) -> pa.Table:
        block = _deduplicate_by_text_id(block)
        key, is_member = forest.clique(block["text"].combine_chunks())
        return pa.table(
            {
                "text_id": block["text_id"].filter(is_member),
                "key": np.full(is_member.sum(), key),
            }
        )

    blocks = _join_texts(docs, multi_block).select("text_id", "block", "text")
    blocks = blocks.repartition(n_partitions(docs), "block").groupBy("block")
    clique_keys = pin_table(
        blocks.applyInArrow(find_clique_members, "text_id long, key long")
    )
    groups = assignments.drop("n_blocks", "block").join(clique_keys, "text_id", "left")
    groups = groups.withColumns(
        {name: F.coalesce("key", name) for name in ("home", "clique")}
    )
    return _assign_blocks(groups.drop("key"), block_bytes)


def _build_clique_star_edges(assignments: DataFrame) -> DataFrame:
    """Return (text_id, clique's lowest text_id, other members' document count) per member."""
    members = assignments.filter(F.col("clique") != _NO_CLIQUE)
    totals = members.groupBy("clique").agg(F.min("text_id"), F.sum("n_copies"))
    members = lookup(members, totals.toDF("clique", "lowest", "n_documents"), "clique")
    return members.selectExpr(
        "text_id AS a", "lowest AS b", "n_documents - n_copies AS n"
    )


def _find_neighbour_blocks(entries: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the texts with neighbours outside their own clique, and those neighbours' blocks."""
    no_clique = F.col("clique") == _NO_CLIQUE
    entries = entries.join(assignments.select("text_id", "block", "clique"), "text_id")
    subtrees = entries.groupBy("root").agg(
        F.collect_set(F.struct("block", "clique")).alias("held")
    )
    cliques = F.explode(F.array_distinct("held.clique"))
    subtrees = subtrees.filter("size(held) > 1").withColumn("clique", cliques)
    neighbours = F.filter(
        "held", lambda other: no_clique | (other["clique"] != F.col("clique"))
    )
    subtrees = subtrees.select("root", "clique", neighbours["block"].alias("blocks"))

    by_text = lookup(entries, subtrees, ["root", "clique"], "inner").groupBy("text_id")
    by_text = by_text.agg(
        F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("blocks")
    )
    target_blocks = F.coalesce("blocks", F.when(no_clique, F.array("block")))
    neighbour_blocks = assignments.join(by_text, "text_id", "left").withColumn(
        "blocks", target_blocks
    )
    return pin_table(neighbour_blocks.filter(F.array_size("blocks") > 0))


def _search(
    docs: DataFrame,
    itineraries: DataFrame,
    forest: LshForest,
    report: Callable[..., Columns],
    columns: str,
) -> DataFrame:
    """Apply ``report`` to each tile and its links. Each link belongs to one tile or one clique."""
    schema = ddl_to_arrow_schema(columns)

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = _deduplicate_by_text_id(tile)
        blocks, (low, high) = tile["block"].to_numpy(), tile["tile"][0].as_py()
        pair_mask = np.triu((blocks[:, None] != blocks) | (low == high), 1)
        if not pair_mask.any():
            return schema.empty_table()
        links = forest.links(tile["text"].combine_chunks(), pair_mask)
        return pa.table(report(tile, *links), schema=schema)

    candidates = _join_texts(docs, itineraries)
    tiles = F.explode(
        F.transform("blocks", lambda other: F.sort_array(F.array("block", other)))
    )
    tile_rows = candidates.select(
        "text_id", "n_copies", "block", "text", tiles.alias("tile")
    )
    # Repartition explicitly: AQE would coalesce partitions by byte size, not by comparison cost.
    tile_rows = tile_rows.repartition(n_partitions(docs), "tile")
    return tile_rows.groupBy("tile").applyInArrow(search_tile, columns)


def _pairs(
    tile: pa.Table, a: np.ndarray, b: np.ndarray, similarity: np.ndarray
) -> Columns:
    return {
        "a": tile["text_id"].take(a),
        "b": tile["text_id"].take(b),
        "similarity": similarity,
    }


def _build_star_edges(
    tile: pa.Table, a: np.ndarray, b: np.ndarray, _: np.ndarray
) -> Columns:
    """Return (text_id, lowest connected text_id, linked document count) within this tile."""
    src = np.concatenate([a, b])
    dst = np.concatenate([b, a])
    components = np.arange(len(tile))
    degrees = np.zeros(len(tile), np.int64)
    while (components[a] != components[b]).any():
        np.minimum.at(components, components[src], components[dst])
        components = components[components]
    np.add.at(degrees, src, tile["n_copies"].to_numpy()[dst])
    linked = np.flatnonzero(degrees)
    ids = tile["text_id"].to_numpy()
    return {"a": ids[linked], "b": ids[components[linked]], "n": degrees[linked]}
