"""DataFrame transformations that can be called directly or through `DataFrame.transform`.

Landed rows may be arbitrarily skewed. Cleaning deduplicates them to one bar per ticker and timestamp, which
limits each ticker to a few hundred rows a year. Per-ticker windows are applied only after deduplication.
"""
