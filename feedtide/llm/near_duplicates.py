"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

Documents with identical shingle sets are collapsed into one node before comparison. Nodes that share a bucket
are candidates, but the pairs within a bucket are never fully enumerated:

1. Each member is compared with the bucket's most central member. This connects a group of near-duplicates
   in time linear in its size.
2. If a bucket's other members still span several components, a prefix filter (Xiao et al., "Efficient
   Similarity Joins for Near Duplicate Detection", 2008) finds every cross-component pair that could match.

The resulting components are at least as accurate as those from comparing all pairs in every bucket.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtide.llm.corpus import LookupTable, row_key, sanitize_utf8, exclude_documents
from feedtide.llm.kernels.minhash import full_sets, sketch
from feedtide.operators.graph import connected_components
from feedtide.operators.skew import lookup_join
from feedtide.storage.scratch import MaterializedFrame


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, similarity threshold and LSH settings.

    Two documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least
    ``percent`` percent. A pair with similarity ``s`` shares no bucket with probability
    ``(1 - s ** band_rows) ** bands``. With the defaults, that is 3 in a million at 0.8 and 2 in a billion at 0.85.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_rows: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.percent, self.bands, self.band_rows) < 1
            or self.percent > 100
        ):
            raise ValueError(
                f"{self} must have positive numbers, and at most 100 percent"
            )

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes with ``overlap`` shingles in common meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each ``(doc_id, text)`` row.

    ``component_id`` is the minimum id in the connected component, and rows with that id are marked ``kept``.
    Text is split on ASCII whitespace with A to Z lowercased, and shingles are compared as 64-bit hashes. A text
    shorter than the shingle size forms a single shingle. Texts that are null or have no words never match.
    A null id is chosen only if the group has no non-null id. Duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    return _assign_duplicate_groups(documents, config).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("keeper.doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, even if ids or entire rows are duplicated.

    All columns are preserved. Texts without words are never dropped.
    """
    grouped = _assign_duplicate_groups(documents, config).filter(F.col("size") > 0)
    is_canonical = F.col("row_key") == F.col("keeper.row_key")
    dup_keys = LookupTable(
        grouped.filter(is_canonical)
        .groupBy("row_key")
        .count()
        .filter("count > 1")
        .select("row_key")
    )
    unique_df = exclude_documents(
        documents, grouped.filter(~is_canonical).select("row_key").union(dup_keys.rows)
    )
    if not dup_keys.count:
        return unique_df
    duplicates_df = documents.join(
        dup_keys.side, row_key(documents) == dup_keys.side["row_key"], "left_semi"
    )
    return unique_df.union(duplicates_df.dropDuplicates(["doc_id", "text"]))


def _assign_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each row's ``row_key``, ``doc_id``, shingle set ``size`` and its group's canonical row (``keeper``)."""
    texts = documents.select(
        row_key(documents).alias("row_key"),
        F.col("doc_id").cast("long"),
        sanitize_utf8().alias("text"),
    )
    with ExitStack() as stack:
        sketches = stack.enter_context(
            MaterializedFrame(
                texts.mapInArrow(
                    partial(
                        sketch, config.shingle_words, config.bands, config.band_rows
                    ),
                    "row_key string, doc_id long, size long, fingerprint binary, buckets array<long>",
                )
            )
        ).rows
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "row_key"
        )
        nodes = stack.enter_context(
            MaterializedFrame(
                sketches.filter(F.col("size") > 0)
                .groupBy("fingerprint", "size")
                .agg(
                    F.min(sort_key).alias("keeper"),
                    F.count("*").alias("copies"),
                    F.first("buckets").alias("buckets"),
                )
                .withColumn("node", F.monotonically_increasing_id())
            )
        ).rows
        roots = _find_connected_components(nodes, texts, config, stack)
        grouped = (
            roots.join(nodes, ["node"], "left")
            .filter(F.col("root").isNotNull() | (F.col("copies") > 1))
            .select("fingerprint", "keeper", F.coalesce("root", "node").alias("root"))
        )
        canonical_by_root = LookupTable(
            grouped.groupBy("root").agg(F.min("keeper").alias("keeper"))
        )
        canonical_by_fingerprint = LookupTable(
            canonical_by_root.join(grouped.drop("keeper"), ["root"]).drop("root")
        )
        df = canonical_by_fingerprint.join(
            sketches.drop("buckets"), ["fingerprint"], "left"
        )
        return MaterializedFrame(
            df.select(
                "row_key",
                "doc_id",
                "size",
                F.coalesce("keeper", sort_key).alias("keeper"),
            )
        ).rows


def _find_connected_components(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig, stack: ExitStack
) -> LookupTable:
    """Map each matched ``node`` to the ``root`` of its connected component."""
    node_buckets = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = LookupTable(
        node_buckets.groupBy("bucket").count().filter("count > 1")
    )
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = stack.enter_context(
        MaterializedFrame(
            shared_buckets.pick(node_buckets, ["bucket"]).withColumn(
                "centrality", centrality
            )
        )
    ).rows
    centres = LookupTable(
        members.groupBy("bucket").agg(
            F.max(F.struct("centrality", "node", "size")).alias("centre")
        )
    )
    centre_pairs = centres.join(members, ["bucket"]).filter(
        F.col("node") != F.col("centre.node")
    )

    candidate_nodes = LookupTable(
        nodes.join(members, "node", "left_semi").select("keeper.row_key", "node")
    )
    candidate_texts = (
        candidate_nodes.pick(texts, ["row_key"]).select("node", "text").distinct()
    )
    shingled = candidate_texts.mapInArrow(
        partial(full_sets, config.shingle_words), "node long, shingles array<long>"
    )
    shingle_sets = stack.enter_context(MaterializedFrame(shingled)).rows

    sizes = F.col("size"), F.col("centre.size")
    candidate_pairs = centre_pairs.filter(
        config.is_reached(F.least(*sizes), *sizes)
    ).select("node", "centre.node")
    roots = _find_component_roots(
        _verify_candidate_pairs(candidate_pairs, shingle_sets, config)
    )

    labelled = roots.join(
        centre_pairs.filter("count > 2"), ["node"], "left"
    ).withColumn("root", F.coalesce("root", "node"))
    split_buckets = LookupTable(
        labelled.groupBy("bucket")
        .agg((F.min("root") < F.max("root")).alias("divided"))
        .filter("divided")
    )
    if not split_buckets.count:
        return roots
    unresolved_nodes = LookupTable(
        split_buckets.join(labelled, ["bucket"]).select("node", "root").distinct()
    )
    cross_pairs = _find_cross_component_candidates(
        unresolved_nodes.join(shingle_sets, ["node"]), config, stack
    )
    new_edges = _verify_candidate_pairs(cross_pairs, shingle_sets, config)
    return (
        _find_component_roots(MaterializedFrame(new_edges.rows.union(roots.rows)))
        if new_edges.count
        else roots
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> MaterializedFrame:
    """Return pairs whose exact Jaccard similarity meets the threshold. The second column may be heavily skewed."""
    unique_pairs = MaterializedFrame(pairs.toDF("node", "other").distinct())
    with_other_set = lookup_join(
        unique_pairs.rows,
        shingle_sets.toDF("other", "others"),
        ["other"],
        row_count=unique_pairs.count,
    )
    with_both_sets = with_other_set.join(shingle_sets, "node")
    intersection = F.array_intersect("shingles", "others")
    sizes = (
        F.size(shingles).cast("long")
        for shingles in (intersection, "shingles", "others")
    )
    return MaterializedFrame(
        with_both_sets.filter(config.is_reached(*sizes)).select("node", "other")
    )


def _find_component_roots(matched_pairs: MaterializedFrame) -> LookupTable:
    """Map each matched ``node`` to its component's ``root``. Roots map to themselves."""
    edges = matched_pairs.rows.select(
        F.least("node", "other").alias("low"), F.greatest("node", "other").alias("high")
    )
    members = connected_components(edges.filter("low < high")).select("node", "root")
    return LookupTable(
        members.union(members.select(F.col("root").alias("node"), "root").distinct())
    )


def _find_cross_component_candidates(
    shingle_sets: DataFrame, config: SimilarityConfig, stack: ExitStack
) -> DataFrame:
    """Return all candidate node pairs with different roots, given ``(node, root, shingles)`` rows.

    Only shingles that occur in multiple components are considered. With these sorted rarest first, the overlap
    of two sets is bounded by the number of shingles remaining in each (``left``) from their first common shingle
    onwards. Shared boilerplate therefore only pairs documents that contain little else.
    """
    postings = shingle_sets.select(
        "node", "root", F.size("shingles").cast("long").alias("size"), "shingles"
    )
    postings = postings.select(
        "node", "root", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("uses"), (F.min("root") < F.max("root")).alias("crosses")
    )
    shared_shingles = stack.enter_context(
        LookupTable(shingle_stats.filter("crosses").drop("crosses"))
    )
    remaining = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("uses"), "shingle"))
        .cast("long")
    )
    ranked = shared_shingles.join(postings, ["shingle"]).select(
        "shingle", "root", "node", "size", remaining.alias("left")
    )
    remaining, size = F.col("left"), F.col("size")
    probe_prefixes = stack.enter_context(
        MaterializedFrame(ranked.filter(config.is_reached(remaining, size, remaining)))
    )
    index_prefixes = probe_prefixes.rows.filter(
        config.is_reached(remaining, size, size)
    ).toDF("shingle", "other_root", "other", "other_size", "other_left")
    # Join to components before expanding to their members, so pairs within a component are never generated.
    shingle_roots = index_prefixes.select("shingle", "other_root").distinct()
    return (
        lookup_join(
            probe_prefixes.rows,
            shingle_roots,
            ["shingle"],
            row_count=probe_prefixes.count,
        )
        .filter(F.col("root") != F.col("other_root"))
        .join(index_prefixes, ["shingle", "other_root"])
        .filter(
            F.struct(size, "node")
            > F.struct(F.col("other_size").alias("size"), F.col("other").alias("node"))
        )
        .filter(
            config.is_reached(
                F.least(remaining, "other_left"), size, F.col("other_size")
            )
        )
        .select("node", "other")
    )
