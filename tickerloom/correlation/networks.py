"""Exact nearest peers, clusters and maximum spanning forest. Each tile emits only a few rows per ticker."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, row_number

from tickerloom.correlation.tiles import Tile, map_tiles
from tickerloom.distributed.components import connected_components
from tickerloom.distributed.graphs import (
    EDGE_SCHEMA,
    local_spanning_forest,
    spanning_forest,
)
from tickerloom.distributed.joins import lookup_join
from tickerloom.workspace import materialize

# Shorter series are prone to spurious correlations.
MIN_BARS = 60
DEFAULT_PEER_COUNT = 5
LINK_THRESHOLD = 0.7

# Edges per series in a tile's first batch of strongest edges. This usually connects nearly the whole tile.
INITIAL_EDGES_PER_SERIES = 8


def find_nearest_peers(
    series: DataFrame, peer_count: int = DEFAULT_PEER_COUNT
) -> DataFrame:
    """Return the most highly correlated peers for each ticker, breaking ties by peer name."""

    def find_tile_peers(tile: Tile) -> dict:
        _, matrix = tile.correlate()
        views = [(matrix, tile.rows, tile.columns)]
        if tile.on_diagonal:
            np.fill_diagonal(matrix, np.nan)
        else:
            views.append((matrix.T, tile.columns, tile.rows))
        tile_candidates = []
        for view, ticker_indices, peer_indices in views:
            row, column = _top_k_per_row(view, peer_count)
            tile_candidates.append(
                (ticker_indices[row], peer_indices[column], view[row, column])
            )
        ticker, peer, correlation = map(np.concatenate, zip(*tile_candidates))
        return {
            "ticker": tile.tickers(ticker),
            "peer": tile.tickers(peer),
            "correlation": correlation,
        }

    candidates = map_tiles(
        series, find_tile_peers, "ticker string, peer string, correlation double"
    )
    rank = row_number().over(
        Window.partitionBy("ticker").orderBy(desc("correlation"), "peer")
    )
    top_peers = candidates.withColumn("place", rank).filter(col("place") <= peer_count)
    return top_peers.withColumn("place", col("place").cast("bigint"))


def _top_k_per_row(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's `k` largest correlations, skipping NaN. Ties go to the earlier column."""
    column_count = matrix.shape[1]
    sort_keys = np.arange(column_count) - np.rint(matrix * 1e4) * column_count
    sort_keys = np.nan_to_num(sort_keys, nan=np.inf)
    threshold = (
        np.partition(sort_keys, k - 1, axis=1)[:, [k - 1]]
        if column_count > k
        else np.inf
    )
    return np.nonzero((sort_keys <= threshold) & ~np.isnan(matrix))


def find_clusters(
    series: DataFrame, min_correlation: float = LINK_THRESHOLD
) -> DataFrame:
    """Cluster tickers into connected components, linking pairs with a correlation of at least `min_correlation`.

    Each cluster is named after its first ticker. A tile emits only each ticker's local degree and
    component, so a large, fully connected cluster produces no more rows than a sparse one.
    """

    def find_tile_components(tile: Tile) -> dict:
        _, src, dst = tile.pairs(tile.correlate()[1] >= min_correlation)
        degrees = np.bincount(np.append(src, dst), minlength=len(tile.series))
        _, component = local_spanning_forest(src, dst, len(tile.series))
        linked_nodes = np.flatnonzero(degrees)
        return {
            "ticker": tile.tickers(linked_nodes),
            "anchor": tile.tickers(component[linked_nodes]),
            "links": degrees[linked_nodes],
        }

    tile_components = materialize(
        map_tiles(
            series, find_tile_components, "ticker string, anchor string, links bigint"
        )
    )
    roots = connected_components(tile_components.select("ticker", "anchor"))
    cluster_sizes = roots.groupBy(col("root").alias("cluster_id")).agg(
        (count("*") + 1).alias("cluster_size")
    )
    members = series.select("ticker").join(
        roots.toDF("ticker", "root"), "ticker", "left"
    )
    members = members.withColumn("cluster_id", coalesce("root", "ticker"))
    return (
        lookup_join(members, materialize(cluster_sizes), "cluster_id", "ticker", "left")
        .join(
            tile_components.groupBy("ticker").agg(F.sum("links").alias("links")),
            "ticker",
            "left",
        )
        .select("ticker", "cluster_id", "cluster_size", "links")
        .fillna({"cluster_size": 1, "links": 0})
    )


def build_max_spanning_forest(series: DataFrame) -> DataFrame:
    """Build the maximum spanning forest. An edge outside its tile's forest cannot be in the global forest."""

    def build_tile_forest(tile: Tile) -> dict:
        src, dst, correlation = _find_forest_edges(tile)
        return {
            "ticker_a": tile.tickers(src),
            "ticker_b": tile.tickers(dst),
            "correlation": correlation,
        }

    return spanning_forest(map_tiles(series, build_tile_forest, EDGE_SCHEMA))


def _find_forest_edges(tile: Tile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the edge endpoints and correlations of a tile's maximum spanning forest without sorting all pairs.

    Edges are processed strongest first in batches of increasing size, with ties in the same batch. An edge whose
    endpoints are already connected by stronger edges cannot be in the forest, so it is pruned before sorting.
    """
    (_, matrix), node_count = tile.correlate(), len(tile.series)
    pending_mask = ~np.isnan(matrix)
    batch_size = INITIAL_EDGES_PER_SERIES * node_count
    src, dst, correlation = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    while len(weights := matrix[pending_mask]):
        threshold = (
            np.partition(weights, -batch_size)[-batch_size]
            if len(weights) > batch_size
            else -np.inf
        )
        cells, batch_src, batch_dst = tile.pairs(pending_mask & (matrix >= threshold))
        src, dst, correlation = (
            np.append(src, batch_src),
            np.append(dst, batch_dst),
            np.append(correlation, matrix[cells]),
        )
        sort_order = np.argsort(
            (-np.rint(correlation * 1e4).astype(np.int64) * node_count + src)
            * node_count
            + dst
        )
        forest_edges, component = local_spanning_forest(
            src[sort_order], dst[sort_order], node_count
        )
        src, dst, correlation = (
            column[sort_order[forest_edges]] for column in (src, dst, correlation)
        )
        pending_mask &= (matrix < threshold) & (
            component[tile.rows, None] != component[tile.columns]
        )
        batch_size *= 2
    return src, dst, correlation
