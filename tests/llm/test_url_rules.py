import random
import re

from tests.llm.support import (
    SMALL_BATCH_CONF,
    sort_rows,
    only_spark_functions,
    with_conflicting_columns,
)
from tests.support import make_df, settings, collect_tuples
from tickerloom.llm import queries
from tickerloom.llm.prefix_sweep import match_prefixes
from tickerloom.llm.url_rules import filter_allowed_pages, apply_url_rules


def make_pages_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "page_id long, url string"))


def make_rules_df(spark, rules):
    return make_df(spark, rules, "host string, path string, verdict string")


def collect_verdicts(spark, rows, rules):
    verdicts_df = apply_url_rules(
        make_pages_df(spark, rows), make_rules_df(spark, rules)
    )
    return collect_tuples(verdicts_df, "row.page_id", "host", "path", "rule", "verdict")


def brute_force_verdicts(rows, rules):
    for page_id, url in rows:
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, slash, path = host_and_path.partition("/")
        host, path = host.encode().lower().decode(), slash + path
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        yield page_id, host, path, best_rule and best_rule[0] + best_rule[1], (
            best_rule[2] if best_rule else "allow"
        )


def test_match_prefixes_returns_all_matches_across_range_partitions(spark):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("aé\U0010ffff", k=rng.randrange(7))) for _ in range(500)
    ]
    prefixes = sorted(set(words[:150]))
    keys = [*words[100:], *["aa"] * 300]
    with settings(spark, SMALL_BATCH_CONF):
        prefixes_df = make_df(
            spark, zip(prefixes, prefixes), "prefix string, value string"
        )
        actual = collect_tuples(
            match_prefixes(
                make_df(spark, enumerate(keys), "item int, key string"), prefixes_df
            )
        )
    assert actual == [
        (item, [prefix for prefix in prefixes if key.startswith(prefix)])
        for item, key in enumerate(keys)
    ]


def test_applies_longest_matching_rule_without_python_udfs(spark):
    rng = random.Random(2)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/xy"], k=rng.randrange(4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    rows = [
        (page_id, "http://" + "".join(generate_host_and_path()))
        for page_id in range(900)
    ] + [(0, "http://a.b/x")] * 1200
    with settings(spark, SMALL_BATCH_CONF), only_spark_functions(spark):
        assert collect_verdicts(spark, rows, rules) == sort_rows(
            brute_force_verdicts(rows, rules)
        )


def test_parses_and_matches_edge_case_urls(spark):
    cases = [
        (None, "", "", None),
        ("example.org/es/", "", "", None),
        ("https://example.org", "example.org", "", None),
        (
            "https://WWW.Example.ORG/es/1?a=/en/",
            "www.example.org",
            "/es/1",
            "example.org/es/",
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/"),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/"),
        ("https://example.org?next=/es/", "example.org", "", None),
        ("https://example.org:80/es/", "example.org:80", "/es/", None),
        ("x://ÉX.com/de/http://y#z", "Éx.com", "/de/http://y", "com/de/"),
        ("://org/en/1" + "9" * 100_000, "org", "/en/1" + "9" * 100_000, "org/"),
    ]
    rules = [
        *queries.URL_RULES,
        (None, "/", "block"),
        ("", None, "block"),
        ("org", "/ES", None),
    ]
    actual = collect_verdicts(
        spark, [(page_id, case[0]) for page_id, case in enumerate(cases)], rules
    )
    assert [row[1:4] for row in actual] == [case[1:] for case in cases]


def test_allowed_pages_preserve_columns_and_unmatched_urls_use_default_verdict(spark):
    pages_df = make_pages_df(
        spark, [(1, "http://a.com/de/"), (None, "http://a.com/fr/"), (3, None)]
    )
    allowed_df = filter_allowed_pages(
        pages_df,
        make_rules_df(spark, [("COM", None, "allow"), ("com", "/de", "block")]),
        default="block",
    )
    assert allowed_df.dtypes == pages_df.dtypes and collect_tuples(
        allowed_df, "url", "host"
    ) == [("http://a.com/fr/", "host")]
    assert collect_verdicts(spark, [(1, "http://a/")], []) == [
        (1, "a", "/", None, "allow")
    ]
    assert collect_verdicts(spark, [], queries.URL_RULES) == []


def test_sample_page_verdicts_match_brute_force(spark, medium_dir):
    rows = collect_tuples(queries.read(spark, medium_dir, "pages"), "page_id", "url")
    assert collect_tuples(queries.url_verdicts(spark, medium_dir)) == list(
        brute_force_verdicts(rows, queries.URL_RULES)
    )
