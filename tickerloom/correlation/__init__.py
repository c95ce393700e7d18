"""Return correlations within watchlists and across the market.

A self-join on bars would produce one row per ticker pair and date. Instead, each series is packed into one
row, the rows are partitioned into blocks of bounded size, and each pair of blocks (a tile) is computed as one
matrix product in a single task. Jobs that do not need the full matrix reduce each tile within its task.
"""
