"""Cluster near-duplicate documents by the weighted Jaccard similarity of their shingle bags.

Identical bags are first deduplicated into one *node*. BagMinHash signatures are split into LSH
bands, and nodes that match in a band share a *bucket*. The result is equivalent to verifying every
candidate pair in every bucket, but those pairs are never materialised:

1. Each bucket member is verified against the bucket's *hub*: the member with the largest total
   bucket size, typically the original among edited copies. This takes linear time and resolves any
   bucket whose members all end up in one cluster, regardless of its size.
2. In large unresolved buckets, members that consist mostly of unique shingles are pruned, as they
   cannot reach the threshold with any other member. This eliminates buckets caused by shared
   boilerplate, such as a licence or footer.
3. Members outside a bucket's largest cluster are compared with all others in tiles of bounded size,
   and each tile returns only the edges needed to connect its clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.llm import bagminhash
from quadlake.llm.arrays import list_array, rows_of, iter_text_slices
from quadlake.llm.bagminhash import shingle_bags
from quadlake.llm.corpus import (
    DOCUMENT_KEY,
    join_by_document_key,
    select_keyed_texts,
    stage_and_release,
    unique_column_name,
    valid_text,
)
from quadlake.llm.seeds import SeedOccurrences, Seeds, assign_shards, join_shared_seeds
from quadlake.operators.graphs import find_component_roots, find_connected_components
from quadlake.operators.joins import lookup_join
from quadlake.storage.scratch import stage

_DIGEST_COLUMNS = ("digest_high", "digest_low")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and search parameters for near-duplicate detection.

    Attributes:
        shingle_words: words per shingle. Words are lowercased and stripped of ASCII punctuation.
            Each Chinese or Japanese character counts as a word.
        threshold: the minimum weighted Jaccard similarity for a near-duplicate pair.
        bands, band_rows: LSH banding parameters. With the defaults, a pair at the threshold has a
            false negative rate of 1 in 20,000.
        tile_nodes, tile_weight: the target number of nodes and shingles on each side of a tile.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5
    tile_nodes: int = 256
    tile_weight: int = 500_000


def _compute_sketches(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Compute the shingle bag digest, total weight and LSH buckets for each row."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, chunk in iter_text_slices(batch["text"]):
                bags = shingle_bags(chunk, rule.shingle_words)
                keys = bagminhash.band_keys(bags, rule.bands, rule.band_rows)
                columns = {
                    name: batch[name].slice(offset, len(chunk)) for name in DOCUMENT_KEY
                }
                columns |= {
                    name: bags.digest(salt) for salt, name in enumerate(_DIGEST_COLUMNS)
                }
                buckets = list_array(
                    rule.bands * np.arange(len(chunk) + 1), keys.ravel()
                )
                yield pa.record_batch(
                    columns | {"weight": bags.totals, "buckets": buckets}
                )

    long_fields = ", ".join(
        f"{name} long" for name in (*DOCUMENT_KEY, *_DIGEST_COLUMNS, "weight")
    )
    return texts.mapInArrow(sketch_batches, f"{long_fields}, buckets array<long>")


def _min_document_key() -> Column:
    """Return an aggregate that selects the document key with the smallest id, nulls last."""
    return F.expr("min(struct(doc_id IS NULL AS unnamed, doc_id, text_key)) AS first")


def _nodes(sketches: DataFrame) -> DataFrame:
    """Deduplicate bags into nodes, each with an id, minimum document key and ``copies`` count."""
    bag_aggs = (F.first(name).alias(name) for name in ("weight", "buckets"))
    bags = sketches.groupBy(*_DIGEST_COLUMNS).agg(
        _min_document_key(), F.count("*").alias("copies"), *bag_aggs
    )
    return bags.select(
        "*", "first.*", F.monotonically_increasing_id().alias("node")
    ).drop("first")


def _lookup_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    join_key = F.struct(*DOCUMENT_KEY).alias("key")
    joined = texts.select(join_key, "text").join(nodes.select(join_key, "node"), "key")
    return joined.select("node", "text").distinct()


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, with the sum of each node's bucket sizes."""
    members = nodes.selectExpr("node", "weight", "explode(buckets) AS bucket")
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("bucket_size"))
    candidates = lookup_join(members, bucket_sizes.filter("bucket_size > 1"), "bucket")
    return candidates.selectExpr(
        "*", "sum(bucket_size) OVER (PARTITION BY node) AS centrality"
    )


def _find_hub_edges(
    members: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = (
                shingle_bags(batch[name], rule.shingle_words)
                for name in ("text", "hub_text")
            )
            is_similar = bagminhash.paired_similarities(*bags) >= rule.threshold
            yield batch.select(["node", "hub"]).filter(is_similar)

    hubs = members.groupBy("bucket").agg(
        F.expr("max(struct(centrality, node)).node AS hub")
    )
    candidate_pairs = lookup_join(members, hubs, "bucket").filter("node != hub")
    return (
        stage(candidate_pairs.select("node", "hub").distinct())
        .join(texts, "node")
        .join(texts.selectExpr("node AS hub", "text AS hub_text"), "hub")
        .mapInArrow(verify_pairs, "node long, hub long")
    )


def _get_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of multi-group buckets, with bucket and largest-group totals."""
    group_stats = members.groupBy("bucket", "group").agg(
        F.count("*").alias("nodes"), F.sum("weight").alias("weight")
    )
    buckets = (
        group_stats.groupBy("bucket")
        .agg(
            F.expr("max(struct(nodes, weight, group)) AS main"),
            F.expr("struct(sum(nodes) AS nodes, sum(weight) AS weight) AS whole"),
        )
        .filter("main.nodes < whole.nodes")
    )
    return stage(
        lookup_join(
            members.select("bucket", "node", "weight", "group"), buckets, "bucket"
        )
    )


def _prune_dissimilar_nodes(
    members: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Prune large-bucket members with too little overlap with all other such members combined."""
    is_large = F.col("whole.nodes") > rule.tile_nodes
    if members.filter(is_large).isEmpty():
        return members

    def extract_shingle_seeds(docs: pa.RecordBatch) -> Seeds:
        bags = shingle_bags(docs["text"], rule.shingle_words)
        return Seeds(
            bags.elements, rows_of(bags.offsets), 0 * bags.weights, bags.weights
        )

    def sum_shared_weights(
        docs: pa.RecordBatch, seeds: Seeds, _: SeedOccurrences
    ) -> pa.Table:
        shared_weights = np.bincount(seeds.row, seeds.length, len(docs)).astype(
            np.int64
        )
        return pa.table({"node": docs["doc_id"], "shared_weight": shared_weights})

    candidates = texts.join(members.filter(is_large), "node", "left_semi")
    candidates = stage(
        candidates.selectExpr("node AS doc_id", "0L AS text_key", "text")
    )
    overlaps = join_shared_seeds(
        assign_shards(candidates),
        extract_shingle_seeds,
        sum_shared_weights,
        "node long, shared_weight long",
    )
    may_match = ~is_large | (F.col("shared_weight") / F.col("weight") >= rule.threshold)
    return _get_unresolved_members(
        members.join(stage(overlaps), "node", "left").filter(may_match)
    )


def _tile_links(
    members: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Find edges between groups by comparing each bucket's smaller groups with the whole bucket."""

    def block_count_sql(node_count: str, weight: str) -> str:
        required = f"greatest(({node_count}) / {rule.tile_nodes}, ({weight}) / {rule.tile_weight})"
        return f"least(ceil({required}), {node_count})"

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        bags = shingle_bags(tile["text"].combine_chunks(), rule.shingle_words)
        left, right = np.nonzero(bagminhash.similarity_matrix(bags) >= rule.threshold)
        groups, group_indices = np.unique(tile["group"].to_numpy(), return_inverse=True)
        roots = groups[
            find_component_roots(len(groups), group_indices[left], group_indices[right])
        ]
        return pa.table({"group": groups, "root": roots}).filter(groups != roots)

    # Minor blocks are numbered first and pair with every block; main-group blocks only with those.
    assignments = members.selectExpr(
        "bucket",
        "node",
        "group",
        f"{block_count_sql('whole.nodes - main.nodes', 'whole.weight - main.weight')} AS minor",
        f"{block_count_sql('main.nodes', 'main.weight')} AS major",
        "group = main.group AS is_main",
        "if(is_main, minor + pmod(xxhash64(node), major), pmod(xxhash64(node), minor)) AS block",
        "if(is_main, minor, minor + major) AS partners",
    )
    return (
        assignments.join(texts, "node")
        .selectExpr("*", "explode(sequence(0, partners - 1)) AS partner")
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
        .select("bucket", "low", "high", "group", "text")
        .groupBy("bucket", "low", "high")
        .applyInArrow(find_tile_edges, "group long, root long")
    )


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the ``group`` of each row's node, defaulting to the node id for isolated nodes."""
    return rows.join(groups, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )


def find_duplicate_clusters(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each distinct document's key, ``rows``, ``class_id``, ``class_size`` and ``kept``.

    A cluster is a connected component of the similarity graph. ``class_id`` is its smallest
    ``doc_id`` and ``class_size`` is its input row count. Exactly one document per cluster is marked
    as ``kept``: the one with that id.

    A text with fewer words than a shingle only matches texts with the same words, so null, empty
    and wordless texts form one cluster. A document with a null id is kept only if its cluster has
    no non-null id, in which case ``class_id`` is null.
    """
    texts = select_keyed_texts(docs, valid_text())
    sketches = stage(_compute_sketches(texts, rule))
    nodes = stage(_nodes(sketches))
    members = stage(_bucket_members(nodes))
    node_texts = stage_and_release(
        _lookup_node_texts(nodes.join(members, "node", "left_semi"), texts)
    )
    hub_components = stage(
        find_connected_components(_find_hub_edges(members, node_texts, rule))
    )
    unresolved = _get_unresolved_members(
        _with_group(members.filter("bucket_size > 2"), hub_components)
    )
    tile_edges = _tile_links(
        _prune_dissimilar_nodes(unresolved, node_texts, rule), node_texts, rule
    )
    grouped = _with_group(
        nodes, find_connected_components(hub_components.union(tile_edges))
    )
    clusters = grouped.groupBy("group").agg(
        _min_document_key(), F.sum("copies").alias("class_size")
    )
    clusters_by_digest = lookup_join(
        grouped.select(*_DIGEST_COLUMNS, "group"), clusters, "group"
    )
    distinct_docs = sketches.groupBy(*DOCUMENT_KEY, *_DIGEST_COLUMNS).agg(
        F.count("*").alias("rows")
    )
    return lookup_join(distinct_docs, clusters_by_digest, _DIGEST_COLUMNS).selectExpr(
        *DOCUMENT_KEY,
        "rows",
        "first.doc_id AS class_id",
        "class_size",
        "doc_id <=> first.doc_id AND text_key = first.text_key AS kept",
    )


def with_duplicate_clusters(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id``, ``class_size`` and ``kept`` from `find_duplicate_clusters` to every row.

    Long texts are compared without truncation. Existing columns with these names are overwritten;
    all other columns are preserved.
    """
    return join_by_document_key(docs, stage(find_duplicate_clusters(docs, rule)))


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unchanged row per cluster, even if the kept document has duplicate rows."""
    temp_col = unique_column_name(docs, "_kept")
    canonical = find_duplicate_clusters(docs, rule).filter("kept")
    canonical = stage(
        canonical.select(*DOCUMENT_KEY, F.struct(*DOCUMENT_KEY, "rows").alias(temp_col))
    )
    rows = join_by_document_key(docs, canonical)
    is_duplicate = F.col(temp_col)["rows"] > 1
    return (
        rows.filter(~is_duplicate)
        .union(rows.filter(is_duplicate).dropDuplicates([temp_col]))
        .drop(temp_col)
    )
