"""Near-duplicate detection for embeddings by cosine similarity, using a forest of random-projection spill trees.

Based on Dasgupta and Sinha (2013). Each node splits its vectors along a random direction, and a vector close to the
split goes to both children. Vectors in a leaf are compared exactly, and the links from all trees are unioned. Splits
lie near the median but avoid dense clusters of near-duplicates, whose leaves are processed as described in `links`.

Tree depth grows with the number of vectors, and trees are added until pairs exactly at the threshold share a leaf
with the target recall. Only the splits and the recall estimate come from a sample; every vector is indexed.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    reverse,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tickerloom.distributed.groups import flatten
from tickerloom.distributed.joins import lookup_join, salted_join
from tickerloom.llm.arrays import lengths_to_offsets, offsets_to_run_ids, concat_ranges
from tickerloom.llm.links import (
    NO_CORE,
    Tile,
    assign_clusters,
    compare_tiles,
    core_links,
    deduplicate_items,
)
from tickerloom.workspace import materialize, scratch_tables

NUM_PROBES = 4000
ROUTING_BATCH_SIZE = 2000
# Minimum sample size for fitting a split. Smaller nodes use the sample of their nearest ancestor that has enough.
SAMPLE_PER_SPLIT = 32


@dataclass(frozen=True)
class SpillForest:
    """Configuration for the similarity threshold and the spill tree index.

    A vector within `spill` of a split goes to both children, where `spill` is in units of the typical projected
    distance between two vectors at the `threshold`. Splits are fitted on at most `sample_values` vector components.
    A leaf larger than `block_vectors` is split into blocks of about that size. Vectors are shuffled for
    `trees_per_pass` trees at a time, which bounds disk usage.
    """

    threshold: float = 0.95
    target_recall: float = 0.999
    leaf_vectors: int = 256
    spill: float = 0.25
    block_vectors: int = 1024
    sample_values: int = 1 << 20
    trees_per_pass: int = 2
    seed: int = 1


@dataclass(frozen=True)
class SpillTree:
    """A spill tree with one projection direction per level, and split points indexed by level and path prefix."""

    directions: np.ndarray
    splits: list[np.ndarray]
    margin: float

    @classmethod
    def grow(
        cls,
        sample: np.ndarray,
        depth: int,
        forest: SpillForest,
        rng: np.random.Generator,
    ) -> "SpillTree":
        """Fit a tree to a sample of unit vectors."""
        typical_distance = math.sqrt((2 - 2 * forest.threshold) / sample.shape[1])
        directions = _l2_normalize(rng.standard_normal((depth, sample.shape[1])))
        nodes, splits = [np.arange(len(sample))], []
        for projections in directions @ sample.T:
            splits.append(
                np.array(
                    [
                        _choose_split(
                            projections[node], max(forest.spill, 0.5) * typical_distance
                        )
                        for node in nodes
                    ]
                )
            )
            if 2 * len(nodes) * SAMPLE_PER_SPLIT <= len(sample):
                node_masks = (
                    (node, projections[node] < split)
                    for node, split in zip(nodes, splits[-1])
                )
                children = (
                    (node, child)
                    for node, is_left in node_masks
                    for child in (node[is_left], node[~is_left])
                )
                nodes = [
                    child if len(child) >= SAMPLE_PER_SPLIT else node
                    for node, child in children
                ]
        return cls(directions, splits, forest.spill * typical_distance)

    def route(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Route unit vectors to their leaves and return the row index and leaf id of each assignment."""
        row = np.arange(len(vectors))
        path = np.zeros(len(vectors), np.int64)
        for level, (projections, splits) in enumerate(
            zip(self.directions @ vectors.T, self.splits)
        ):
            signed_distance = projections[row] - splits[path * len(splits) >> level]
            left = signed_distance < self.margin
            right = signed_distance >= -self.margin
            row = np.concatenate([row[left], row[right]])
            path = np.concatenate([2 * path[left], 2 * path[right] + 1])
        return row, path


def cluster_by_cosine(
    embeddings: DataFrame, forest: SpillForest = SpillForest()
) -> DataFrame:
    """Cluster (`vec_id`, `embedding`) rows and return `vec_id`, `n_links`, `component_id` and `kept` for each.

    Rows are linked if their cosine similarity, in double precision, is at least the threshold. This includes exact
    duplicates and repeated rows. `component_id` is the smallest id in the connected component, and `kept` flags that
    row. Vectors that are null, empty or zero, or have a null or non-finite component, have no links. Vectors of
    different dimensions are never linked to each other.
    """
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    digest = struct(
        xxhash64(vector).alias("high"),
        xxhash64(size(vector), reverse(vector)).alias("low"),
    )
    rows = embeddings.select(
        "vec_id", "embedding", when(is_valid, digest).alias("digest")
    )

    with scratch_tables(embeddings.sparkSession, "embeddings") as persist:
        vectors = persist(
            deduplicate_items(rows.dropna(subset="digest"), "vec_id", "embedding")
        )
        trees = _grow_trees(vectors, forest)
        indexed = persist(
            vectors.select(
                "id", "copies", "embedding", _leaf_ids(trees).alias("leaves")
            )
        )
        cores = persist(_find_cores(indexed, forest))
        indexed = lookup_join(indexed, cores.drop("copies"), "id", "id", "left").fillna(
            NO_CORE, "core"
        )
        leaves_per_pass = forest.trees_per_pass << len(trees[0].splits)
        pass_starts = range(0, len(trees) << len(trees[0].splits), leaves_per_pass)
        links = [
            persist(
                _find_links_in_leaves(indexed, start, start + leaves_per_pass, forest)
            )
            for start in pass_starts
        ]
        clusters = assign_clusters(
            vectors, reduce(DataFrame.union, links, core_links(cores))
        )

    rows = lookup_join(rows.drop("embedding"), clusters, "digest", "vec_id", "left")
    component_id = coalesce("class_id", "vec_id").cast("long")
    return rows.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(rows.vec_id).alias("kept"),
    )


def _grow_trees(vectors: DataFrame, forest: SpillForest) -> list[SpillTree]:
    num_vectors, dim = vectors.agg(
        count("*"), greatest(F.max(size("embedding")), lit(2))
    ).first()
    sample_size = max(1, forest.sample_values // dim)
    downsampled = vectors.filter(
        pmod("digest.low", lit(max(1, num_vectors // sample_size))) == 0
    )
    collected = (
        downsampled.orderBy("digest")
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    sample = _to_normalized_matrix(collected, dim) if len(collected) else np.eye(1, dim)

    rng = np.random.default_rng(forest.seed)
    probes = sample[rng.integers(len(sample), size=NUM_PROBES)]
    noise = rng.standard_normal(probes.shape)
    noise = _l2_normalize(noise - probes * (noise * probes).sum(axis=1, keepdims=True))
    neighbours = forest.threshold * probes + math.sqrt(1 - forest.threshold**2) * noise

    depth = max(1, math.ceil(math.log2(max(num_vectors, 1) / forest.leaf_vectors)))
    trees, missed = [], np.ones(NUM_PROBES, bool)
    while not trees or missed.mean() > 1 - forest.target_recall:
        trees.append(SpillTree.grow(sample, depth, forest, rng))
        assignments = [
            leaf * NUM_PROBES + row
            for row, leaf in map(trees[-1].route, (probes, neighbours))
        ]
        missed[np.intersect1d(*assignments) % NUM_PROBES] = False
    return trees


def _leaf_ids(trees: list[SpillTree]) -> Column:
    """Return the ids of the leaves that `embedding` is routed to. Ids are unique across trees."""
    depth, dim = trees[0].directions.shape

    def route_batch(embeddings: pa.Array) -> pa.Array:
        vectors = _to_normalized_matrix(embeddings, dim)
        rows, paths = zip(*(tree.route(vectors) for tree in trees))
        row = np.concatenate(rows)
        leaf = np.concatenate(
            [path + (tree << depth) for tree, path in enumerate(paths)]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(row)), leaf[np.argsort(row, kind="stable")]
        )

    @arrow_udf("array<long>")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        starts = range(0, len(embeddings), ROUTING_BATCH_SIZE)
        return pa.concat_arrays(
            [
                route_batch(embeddings.slice(start, ROUTING_BATCH_SIZE))
                for start in starts
            ]
        )

    return assign_leaves("embedding")


def _find_links_in_leaves(
    indexed: DataFrame, start: int, end: int, forest: SpillForest
) -> DataFrame:
    """Find links in leaves [`start`, `end`). Each pair is counted only in the first leaf it shares in the forest."""

    def cosine_similarity(tile: Tile) -> np.ndarray:
        lengths = tile.members["embedding"].value_lengths().to_numpy()
        vectors = _to_normalized_matrix(tile.members["embedding"], lengths.max())
        similarities = vectors[tile.left] @ vectors[tile.right].T
        already_compared = tile.overlaps(*flatten(tile.members["earlier"])) > 0
        similarities[
            already_compared | (lengths[tile.left, None] != lengths[tile.right])
        ] = -np.inf
        return similarities

    assignments = indexed.withColumn(
        "leaf", explode(F.filter("leaves", lambda leaf: leaf.between(start, end - 1)))
    )
    candidates = lookup_join(
        assignments,
        materialize(_find_oversized_leaves(assignments, forest)),
        "leaf",
        "id",
        "left",
    )
    candidates = candidates.fillna({"loose_shares": 1, "core_shares": 0})
    # Blocks of a leaf's largest core are numbered last, and are paired only with blocks outside that core.
    in_core = col("core") == col("main_core")
    n_other_blocks = col("loose_shares")
    n_core_blocks = col("core_shares")
    block_id = when(
        in_core, n_other_blocks + pmod(F.hash("id"), n_core_blocks)
    ).otherwise(pmod(F.hash("id"), n_other_blocks))
    paired_blocks = sequence(
        lit(0),
        when(in_core, n_other_blocks).otherwise(n_other_blocks + n_core_blocks) - 1,
    )
    members = (
        candidates.withColumn("share", block_id)
        .withColumn("partner", explode(paired_blocks))
        .select(
            "leaf",
            least("share", "partner").alias("one"),
            greatest("share", "partner").alias("other"),
            (col("share") > col("partner")).alias("second"),
            F.filter("leaves", lambda leaf: leaf < col("leaf")).alias("earlier"),
            *("id", "copies", "core", "embedding"),
        )
    )
    return compare_tiles(members, cosine_similarity, forest.threshold, scope=["leaf"])


def _find_oversized_leaves(assignments: DataFrame, forest: SpillForest) -> DataFrame:
    """Return each leaf larger than one block, with its largest core and block counts for that core and the rest."""
    core_size = when(col("core") != NO_CORE, col("count"))
    max_core_size = zeroifnull(F.max(core_size))
    leaf_size = F.sum("count")
    by_leaf = assignments.groupBy("leaf", "core").count().groupBy("leaf")
    leaf_stats = by_leaf.agg(
        leaf_size.alias("vectors"),
        max_by("core", core_size).alias("main_core"),
        ceil(max_core_size / forest.block_vectors).alias("core_shares"),
        greatest(
            ceil((leaf_size - max_core_size) / forest.block_vectors), lit(1)
        ).alias("loose_shares"),
    )
    return leaf_stats.filter(col("vectors") > forest.block_vectors)


def _find_cores(indexed: DataFrame, forest: SpillForest) -> DataFrame:
    """Group vectors by first leaf and, in oversized groups, find those within half the threshold angle of a centre."""

    @arrow_udf("boolean")
    def is_near_centre(embeddings: pa.Array, centres: pa.Array) -> pa.Array:
        lengths = np.array([column.value_lengths() for column in (embeddings, centres)])
        cosines = np.vecdot(
            _to_normalized_matrix(embeddings, lengths.max()),
            _to_normalized_matrix(centres, lengths.max()),
        )
        return pa.array(
            (cosines > math.sqrt((1 + forest.threshold) / 2) + 1e-12)
            & (lengths[0] == lengths[1])
        )

    candidates = indexed.withColumn("core", array_min("leaves"))
    centres = candidates.groupBy("core").agg(
        count("*").alias("n"), min_by("embedding", F.hash("id")).alias("centre")
    )
    with_centres = salted_join(
        candidates, centres.filter(col("n") > forest.block_vectors), "core", "id"
    )
    return with_centres.filter(is_near_centre("embedding", "centre")).select(
        "id", "copies", "core"
    )


def _choose_split(projections: np.ndarray, margin: float) -> float:
    """Return the split that minimizes candidate pairs, counting values within `margin` of it on both sides."""
    values = np.sort(projections)
    candidates = np.add.outer(
        [0, -2 * margin, 2 * margin], values[:: 1 + len(values) // 256]
    ).ravel()
    n_left = np.searchsorted(values, candidates + margin)
    n_right = len(values) - np.searchsorted(values, candidates - margin)
    return candidates[np.argmin(n_left**2 + n_right**2)]


def _to_normalized_matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix of L2-normalized rows, zero-padded to `dim` columns."""
    lengths = embeddings.value_lengths().to_numpy()
    vectors = np.zeros((len(lengths), dim))
    vectors[
        offsets_to_run_ids(lengths_to_offsets(lengths)),
        concat_ranges(np.zeros_like(lengths), lengths),
    ] = embeddings.flatten().to_numpy()
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    return _l2_normalize(vectors / np.abs(vectors).max(axis=1, keepdims=True))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
