"""Near-duplicate detection for documents by the Jaccard similarity of their word shingles, using an LSH forest.

Based on Bawa, Condie and Ganesan (2005). Each distinct text gets one label of MinHash values per tree. A tree's
sorted labels represent its prefix trie: the texts under a node are contiguous. The search starts with the texts
that share a full label and compares them exactly. It then shortens the prefix that must match, until pairs exactly
at the threshold are found with the target recall.

Candidate pairs under a node are never materialized. Instead, texts are grouped into blocks, and each pair of blocks
that shares a node is compared once, as a tile (see `links`).
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    asc_nulls_first,
    coalesce,
    col,
    explode,
    first,
    greatest,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from tickerloom.distributed.groups import map_groups
from tickerloom.distributed.joins import lookup_join, salted_join
from tickerloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    chunks,
    flat_bytes,
    offsets_to_run_ids,
)
from tickerloom.llm.documents import text_digest, row_as_struct
from tickerloom.llm.links import (
    NO_CORE,
    Tile,
    assign_clusters,
    compare_tiles,
    core_links,
    deduplicate_items,
    split_groups_by_load,
)
from tickerloom.llm.words import NOT_WHITE_SPACE, Shingles, minhash_permutations
from tickerloom.workspace import PersistFn, scratch_tables

# A label is its tree index followed by its MinHash values, each stored as a symbol of this dtype.
SYMBOL_DTYPE = np.dtype(np.uint16)
# Each block fans out to many rows in a join, so a key is salted as soon as it has more blocks than this.
BLOCKS_PER_SALT = 32
# Number of texts sampled to estimate a large group's centre. A poor estimate affects runtime, but not results.
CENTRE_SAMPLE_SIZE = 9


@dataclass(frozen=True)
class LshForest:
    """Configuration for the similarity threshold and the LSH forest index.

    Texts are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity of `threshold` or
    more. Words are lower-cased and delimited by ASCII whitespace. A block is limited to about `block_texts` texts
    or `block_bytes` bytes.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.999
    trees: int = 24
    depth: int = 8
    block_texts: int = 512
    block_bytes: int = 1 << 20
    seed: int = 1

    @property
    def shingles(self) -> Shingles:
        return Shingles(self.shingle_words, NOT_WHITE_SPACE)

    def recall(self, similarity: float, prefix: int) -> float:
        """Return the probability that two texts with this similarity share a prefix of this length in any tree."""
        return 1 - (1 - similarity**prefix) ** self.trees

    def prefix_for(self, similarity: float) -> int:
        """Return the longest prefix length that achieves the target recall at this similarity."""
        for prefix in range(self.depth, 0, -1):
            if self.recall(similarity, prefix) >= self.target_recall:
                return prefix
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.target_recall} at {similarity}"
        )


def cluster_by_jaccard(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Cluster near-duplicate documents and return `doc_id`, `class_id`, `n_links` and `kept` for each.

    `n_links` counts the other rows a document is linked to, including exact duplicates and repeated rows. `class_id`
    is the smallest id in the connected component, and `kept` flags that document. A text shorter than a shingle
    counts as one shingle. Null, empty and blank texts have no shingles and no links.
    """
    rows = docs.select("doc_id", text_digest().alias("digest"))
    rows = lookup_join(rows, _cluster_texts(docs, forest), "digest", "doc_id", "left")
    class_id = coalesce("class_id", "doc_id")
    n_links = coalesce("n_links", lit(0))
    return rows.select(
        "doc_id",
        class_id.alias("class_id"),
        n_links.alias("n_links"),
        class_id.eqNullSafe(rows.doc_id).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Keep exactly one row per cluster: the one with the smallest id, breaking ties by smallest digest."""
    rows = docs.select(row_as_struct(docs), "doc_id", text_digest().alias("digest"))
    rows = lookup_join(rows, _cluster_texts(docs, forest), "digest", "doc_id", "left")
    min_id_rows = rows.filter("root IS NOT NULL AND doc_id <=> class_id")
    representatives = min_id_rows.groupBy("root").agg(
        min_by("row", "digest").alias("row")
    )
    return (
        rows.filter("root IS NULL")
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def _cluster_texts(docs: DataFrame, forest: LshForest) -> DataFrame:
    min_prefix = forest.prefix_for(forest.threshold)
    rows = docs.select("doc_id", "text", text_digest().alias("digest")).filter(
        col("text").rlike(r"\S")
    )
    with scratch_tables(docs.sparkSession, "jaccard") as persist:
        with_labels = rows.withColumns(
            {"size": octet_length("text"), "labels": _lsh_labels(forest)}
        )
        texts = persist(deduplicate_items(with_labels, "doc_id", "size", "labels"))
        branches = persist(_find_shared_branches(texts, forest, min_prefix))
        members = persist(
            lookup_join(
                rows,
                persist(_assign_anchors(texts, branches, min_prefix, persist)),
                "digest",
                "doc_id",
            )
            .filter("doc_id <=> first_id")
            .groupBy("id", "copies", "size", "anchor")
            .agg(first("text").alias("text"))
        )
        block_assignments = persist(_group_into_blocks(members, forest, persist))
        tiles = persist(
            _build_tiles(
                branches.join(block_assignments, "id"), forest, min_prefix, persist
            )
        )
        members = lookup_join(
            members.select("id", "text"), block_assignments, "id", "id"
        )

        links = [core_links(block_assignments)]
        is_full_match = col("prefix") == forest.depth
        for tile_filter in (is_full_match, ~is_full_match):
            links.append(persist(_verify(tiles.filter(tile_filter), members, forest)))
        return assign_clusters(texts, reduce(DataFrame.union, links))


def _lsh_labels(forest: LshForest) -> Column:
    """Return the concatenated labels of `text` for all trees. The text must contain at least one word."""
    multipliers = minhash_permutations(forest.trees * forest.depth, forest.seed)

    def compute_labels(texts: pa.Array) -> pa.Array:
        hashes, offsets = forest.shingles.hashed(texts)
        minhashes = np.stack(
            [
                np.minimum.reduceat(hashes * multiplier, offsets[:-1])
                for multiplier in multipliers
            ],
            1,
        )
        labels = np.empty((len(texts), forest.trees, 1 + forest.depth), SYMBOL_DTYPE)
        labels[:, :, 0] = np.arange(forest.trees)
        labels[:, :, 1:] = minhashes.reshape(len(texts), forest.trees, forest.depth)
        return to_binary_array(
            labels.ravel(), np.arange(len(texts) + 1) * labels[0].size
        )

    @arrow_udf("binary")
    def minhash_labels(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute_labels(chunk) for chunk in chunks(texts)])

    return minhash_labels("text")


def _trie_node(prefix: Column) -> Column:
    """Return the trie node for `label` at depth `prefix`."""
    return substring("label", lit(1), (prefix + 1) * SYMBOL_DTYPE.itemsize)


def _find_shared_branches(
    texts: DataFrame, forest: LshForest, min_prefix: int
) -> DataFrame:
    """Sort the labels into tries and prune branches that contain only one text at depth `min_prefix`."""
    label_size = (1 + forest.depth) * SYMBOL_DTYPE.itemsize

    def prune_singletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = flat_bytes(batch["label"])[0].reshape(-1, label_size)[
                :, : (1 + min_prefix) * SYMBOL_DTYPE.itemsize
            ]
            # Always keep the first and last labels, which may share a node with a label in another batch.
            same_node = np.concatenate(
                [[True], (nodes[1:] == nodes[:-1]).all(axis=1), [True]]
            )
            yield batch.filter(same_node[1:] | same_node[:-1])

    labels = array(
        *(
            substring("labels", 1 + tree * label_size, label_size)
            for tree in range(forest.trees)
        )
    )
    entries = texts.select(explode(labels).alias("label"), "id")
    return (
        entries.repartitionByRange("label", "id")
        .sortWithinPartitions("label")
        .mapInArrow(prune_singletons, entries.schema)
    )


def _assign_anchors(
    texts: DataFrame, branches: DataFrame, min_prefix: int, keep: PersistFn
) -> DataFrame:
    """Return the texts that share a node, each with the smallest id in any of its nodes as its `anchor`."""
    entries = branches.select(_trie_node(lit(min_prefix)).alias("node"), "id")
    nodes = keep(
        entries.groupBy("node")
        .agg(F.min("id").alias("anchor"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    anchors = (
        lookup_join(entries, nodes, "node", "id")
        .groupBy("id")
        .agg(F.min("anchor").alias("anchor"))
    )
    return texts.drop("labels").join(anchors, "id")


def _group_into_blocks(
    members: DataFrame, forest: LshForest, keep: PersistFn
) -> DataFrame:
    """Group each anchor's texts into a small number of blocks, keeping core and non-core texts separate."""
    load = greatest(col("size") / forest.block_bytes, lit(1 / forest.block_texts))
    cores = _find_cores(
        split_groups_by_load(members, "anchor", load).filter("shares > 1"), forest
    )
    with_cores = members.drop("text").join(cores, "id", "left").fillna(NO_CORE, "core")
    bucketed = split_groups_by_load(
        keep(with_cores.withColumn("group", xxhash64("anchor", "core"))), "group", load
    )
    return bucketed.select(
        "id", "copies", "core", xxhash64("group", "share").alias("block")
    )


def _find_cores(crowded: DataFrame, forest: LshForest) -> DataFrame:
    """Find texts close to their anchor group's centre, defined as the shingles in a majority of its sampled texts."""

    def select_core_members(batch: pa.RecordBatch) -> dict:
        shingle_sets = forest.shingles.exact(batch["text"])
        sample_size = batch["id"].null_count
        centre = {
            shingle
            for shingle, count in Counter(chain(*shingle_sets[:sample_size])).items()
            if 2 * count > sample_size
        }
        similarities = np.array(
            [
                len(shingles & centre) / len(shingles | centre)
                for shingles in shingle_sets[sample_size:]
            ]
        )
        core_members = batch.slice(sample_size).filter(
            similarities > (1 + forest.threshold) / 2
        )
        return {"id": core_members["id"], "core": core_members["anchor"]}

    sample_buckets = crowded.groupBy(
        "anchor", "shares", pmod(xxhash64("id"), lit(CENTRE_SAMPLE_SIZE))
    )
    sample = sample_buckets.agg(min_by("text", "id").alias("text"))
    sample = sample.select(
        "anchor", explode(sequence(lit(0), col("shares") - 1)), lit(None), "text"
    )
    rows = crowded.select("anchor", "share", "id", "text").union(sample)
    return map_groups(
        rows,
        ["anchor", "share"],
        [asc_nulls_first("id")],
        select_core_members,
        "id long, core long",
    )


def _build_tiles(
    entries: DataFrame, forest: LshForest, min_prefix: int, keep: PersistFn
) -> DataFrame:
    """Return the pairs of blocks that share a trie node, each with its longest matching `prefix`."""
    entries = entries.withColumn(
        "prefix", explode(sequence(lit(min_prefix), lit(forest.depth)))
    )
    node_blocks = keep(
        entries.select(
            _trie_node(col("prefix")).alias("node"), "prefix", "block", "core"
        ).distinct()
    )
    other_blocks = node_blocks.selectExpr(
        "node", "block AS other", "core AS other_core"
    )
    pairs = salted_join(
        node_blocks, other_blocks, "node", "block", rows_per_salt=BLOCKS_PER_SALT
    )
    pairs = pairs.filter(f"block <= other AND (core != other_core OR core = {NO_CORE})")
    return pairs.groupBy(col("block").alias("one"), "other").agg(
        F.max("prefix").alias("prefix")
    )


def _verify(tiles: DataFrame, members: DataFrame, forest: LshForest) -> DataFrame:
    def jaccard_similarity(tile: Tile) -> np.ndarray:
        shingle_sets = forest.shingles.exact(tile.members["text"])
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingle_to_id = {}
        shingle_ids = np.fromiter(
            map(shingle_to_id.setdefault, chain(*shingle_sets), range(sizes.sum())),
            np.int64,
        )
        intersection_sizes = tile.overlaps(
            offsets_to_run_ids(lengths_to_offsets(sizes)), shingle_ids
        )
        return intersection_sizes / (
            sizes[tile.left, None] + sizes[tile.right] - intersection_sizes
        )

    blocks = explode(array_distinct(array("one", "other")))
    tile_blocks = tiles.select(
        "one", "other", xxhash64("one", "other").alias("tile"), blocks.alias("block")
    )
    rows = salted_join(
        tile_blocks, members, "block", "tile", rows_per_salt=BLOCKS_PER_SALT
    )
    rows = rows.select(
        "one",
        "other",
        (rows.block != rows.one).alias("second"),
        "id",
        "copies",
        "core",
        "text",
    )
    return compare_tiles(rows, jaccard_similarity, forest.threshold)
