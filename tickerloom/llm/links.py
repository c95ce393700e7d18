"""Compute link counts and clusters from candidate groups without materializing a row per pair.

Candidates are partitioned into blocks of bounded size. A tile is a pair of blocks, or one block paired with itself,
which a task compares as a similarity matrix. For each member it emits only the link count and the smallest id in
its local connected component, so thousands of near-duplicates yield rows in proportion to tiles, not to pairs.

A group's `core` is the set of members within half the threshold distance of one centre. By the triangle inequality
they are all linked to each other, so their links are counted without comparison, and a dense group takes linear time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
)

from tickerloom.distributed.components import connected_components
from tickerloom.distributed.graphs import local_spanning_forest
from tickerloom.distributed.groups import map_groups
from tickerloom.distributed.joins import lookup_join
from tickerloom.llm.arrays import offsets_to_run_ids, find_run_offsets
from tickerloom.workspace import materialize

CELLS_PER_PRODUCT = 1 << 21
NO_CORE = -1


@dataclass(frozen=True)
class Tile:
    """A tile's members, and the slices of them that form the rows and columns of its similarity matrix."""

    members: pa.RecordBatch
    left: slice
    right: slice

    def overlaps(self, member_indices: np.ndarray, item_ids: np.ndarray) -> np.ndarray:
        """Count the items each left member shares with every other right member. Input pairs must be distinct."""
        order = np.argsort(item_ids)
        item_counts = np.diff(find_run_offsets(item_ids[order]))
        order = order[np.repeat(item_counts > 1, item_counts)]
        member_indices = member_indices[order]
        offsets = find_run_offsets(item_ids[order])
        column_indices = offsets_to_run_ids(offsets)
        chunk_width = max(1, CELLS_PER_PRODUCT // len(self.members))
        counts = np.zeros(
            (self.left.stop - self.left.start, self.right.stop - self.right.start)
        )
        for start in range(0, len(offsets) - 1, chunk_width):
            end = min(start + chunk_width, len(offsets) - 1)
            chunk = slice(offsets[start], offsets[end])
            incidence = np.zeros((len(self.members), end - start), np.float32)
            incidence[member_indices[chunk], column_indices[chunk] - start] = 1
            counts += incidence[self.left] @ incidence[self.right].T
        return counts


def deduplicate_items(df: DataFrame, id_col: str, *payload_cols: str) -> DataFrame:
    """Deduplicate by `digest`, adding a new `id`, `copies` and `first_id`. Persist the result to keep ids stable."""
    payload_aggs = [first(name).alias(name) for name in payload_cols]
    items = df.groupBy("digest").agg(
        F.min(id_col).alias("first_id"), count("*").alias("copies"), *payload_aggs
    )
    return items.withColumn("id", monotonically_increasing_id())


def split_groups_by_load(members: DataFrame, group_col: str, load: Column) -> DataFrame:
    """Hash each group into `shares` buckets with a load of about one each. `share` is the member's bucket."""
    oversized = (
        members.groupBy(group_col)
        .agg(ceil(F.sum(load)).cast("int").alias("shares"))
        .filter("shares > 1")
    )
    with_bucket_counts = lookup_join(
        members, materialize(oversized), group_col, "id", "left"
    ).fillna(1, "shares")
    return with_bucket_counts.withColumn("share", pmod(F.hash("id"), "shares"))


def compare_tiles(
    members: DataFrame,
    similarity: Callable[[Tile], np.ndarray],
    threshold: float,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the `links` count and connected component `root` of each linked member, per tile.

    `members` must have the tile key (the `scope` columns and the blocks `one` and `other`), plus `id`, `copies`,
    `core` and `second`, which is true in the second of two blocks. A link to a member counts once for each of its
    copies. Links within a core are handled by `core_links`.
    """

    def compare_tile(batch: pa.RecordBatch) -> dict | None:
        left_size = batch["second"].false_count
        is_diagonal = batch["one"][0] == batch["other"][0]
        tile = Tile(
            batch,
            slice(0, left_size),
            slice(0 if is_diagonal else left_size, len(batch)),
        )
        scores = similarity(tile)
        core = batch["core"].to_numpy()
        is_linked = (scores >= threshold) & (
            (core[tile.left, None] != core[tile.right]) | (core[tile.right] == NO_CORE)
        )
        left, right = np.nonzero(np.triu(is_linked, 1) if is_diagonal else is_linked)
        if not len(left):
            return None
        right += tile.right.start
        ids = batch["id"].to_numpy()
        copies = batch["copies"].to_numpy()
        link_counts = np.bincount(left, copies[right], len(batch)) + np.bincount(
            right, copies[left], len(batch)
        )
        _, component = local_spanning_forest(left, right, len(batch))
        roots = np.full(len(batch), ids.max())
        np.minimum.at(roots, component, ids)
        linked_indices = np.flatnonzero(link_counts)
        return {
            "id": ids[linked_indices],
            "links": link_counts[linked_indices].astype(np.int64),
            "root": roots[component[linked_indices]],
        }

    schema = "id long, links long, root long"
    return map_groups(
        members, [*scope, "one", "other"], ["second", "id"], compare_tile, schema
    )


def core_links(members: DataFrame) -> DataFrame:
    """Count the links within each core, with the same output schema as `compare_tiles`."""
    members = members.select("id", "copies", "core").filter(col("core") != NO_CORE)
    cores = materialize(
        members.groupBy("core").agg(
            F.sum("copies").alias("total"), F.min("id").alias("root")
        )
    )
    return lookup_join(members, cores, "core", "id").selectExpr(
        "id", "total - copies links", "root"
    )


def assign_clusters(items: DataFrame, links: DataFrame) -> DataFrame:
    """Return `digest`, `n_links`, `root` and `class_id` (the cluster's smallest row id) per linked or duplicated item."""
    link_counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(links.select("id", "root")).toDF("id", "root")
    linked = (
        items.select("id", "digest", "first_id", "copies")
        .join(link_counts, "id", "left")
        .join(roots, "id", "left")
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    linked = linked.select(
        "digest",
        "first_id",
        n_links.alias("n_links"),
        coalesce("root", "id").alias("root"),
    )
    linked = materialize(linked.filter("n_links > 0"))
    cluster_ids = materialize(
        linked.groupBy("root").agg(F.min("first_id").alias("class_id"))
    )
    return materialize(
        lookup_join(linked, cluster_ids, "root", "digest").select(
            "digest", "n_links", "root", "class_id"
        )
    )
