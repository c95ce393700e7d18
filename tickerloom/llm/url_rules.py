"""URL allow and block rules, applied in two sort-based prefix matching passes using only built-in Spark functions.

Reversing a host's labels makes each parent domain a prefix: `org.example.www.` starts with `org.example.`.
The first pass finds the rule hosts matching a URL's host, and the second finds the longest matching path for each.
Rules are never collected to the driver or evaluated one by one, so there can be as many rules as URLs.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    length,
    lit,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
    to_json,
    translate,
    xxhash64,
)

from tickerloom.distributed.joins import salted_join
from tickerloom.llm.documents import row_as_struct
from tickerloom.llm.prefix_sweep import match_prefixes
from tickerloom.workspace import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page as a `row` struct with the `host` and `path` of its `url`, the matched `rule` and a `verdict`.

    The host runs from the first `://` to `/`, `?`, `#` or the end, with ASCII letters lowercased. The path runs from
    there to `?`, `#` or the end. Both are empty if the URL is null or has no `://`.

    `rules` has columns `host`, `path` and `verdict`. A rule matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest rule (host plus path) takes precedence; ties go to the longer host, then to
    block. A null rule path is treated as empty, and rules without a host or verdict are ignored. If no rule matches,
    `rule` is null and `verdict` is `default`. Duplicate pages are preserved.
    """
    rules = rules.select(
        _ascii_lower("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rules = rules.filter("host != '' AND verdict IS NOT NULL").groupBy("host", "path")
    rules = materialize(rules.agg(F.max("verdict").alias("verdict")))

    url = coalesce("url", lit(""))
    host = _ascii_lower(regexp_extract(url, HOST_AND_PATH, 1))
    path = regexp_extract(url, HOST_AND_PATH, 2)
    parsed_pages = pages.select(
        row_as_struct(pages),
        struct(host.alias("host"), path.alias("path")).alias("item"),
    )

    host_prefixes = rules.select(
        _reverse_host("host").alias("prefix"), col("host").alias("value")
    ).distinct()
    distinct_urls = (
        parsed_pages.select("item")
        .distinct()
        .withColumn("key", _reverse_host("item.host"))
    )
    host_matches = match_prefixes(distinct_urls, host_prefixes).select(
        "item", explode("stack").alias("host")
    )

    rule = concat("host", "path")
    ranked_rule = struct(
        length(rule).alias("length"),
        length("host").alias("reach"),
        rule.alias("rule"),
        "verdict",
    )
    path_prefixes = rules.select(
        _host_path_key("host", "path").alias("prefix"), ranked_rule.alias("value")
    )
    path_matches = match_prefixes(
        host_matches.select("item", _host_path_key("host", "item.path").alias("key")),
        path_prefixes,
    )
    best_matches = (
        path_matches.filter(size("stack") > 0)
        .groupBy("item")
        .agg(F.max(element_at("stack", -1)).alias("best"))
    )

    joined = salted_join(
        parsed_pages.withColumn("draw", xxhash64(to_json("row"))),
        best_matches,
        "item",
        "draw",
        "left",
    )
    return joined.select(
        "row",
        "item.*",
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the pages allowed by `apply_url_rules`."""
    return (
        apply_url_rules(pages, rules, default)
        .filter(col("verdict") == ALLOW)
        .select("row.*")
    )


def _ascii_lower(host: Column | str) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _reverse_host(host: str) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _host_path_key(host: str, path: str) -> Column:
    """Build a prefix key from the reversed host and the path. The `#` delimiter never occurs in a URL's host."""
    return concat(_reverse_host(host), lit("#"), path)
