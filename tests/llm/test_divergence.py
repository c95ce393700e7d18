import random
import re
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
from pyspark.sql.functions import col

from tests.llm.support import (
    SMALL_BATCH_CONF,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, settings, collect_tuples
from tickerloom.llm import divergence, queries
from tickerloom.llm.divergence import compute_source_divergence, compute_term_counts
from tickerloom.llm.statements import SOURCE_AUDIT


def make_source_docs_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "lang string, source string, text string")
    )


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force_divergence(rows, min_documents=10):
    """Yield the expected divergence rows, computed from dense distributions with arbitrary-precision integers."""
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        counts[lang or ""][source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))

    def compute_distribution(term_counts, vocabulary):
        total = sum(term_counts[term] for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 2) // (total + 2 * len(vocabulary))
            for term in vocabulary
        }

    def term_divergence(p, q):
        return (p - q) ** 2 // (p + q)

    for lang, source_counts in counts.items():
        vocabulary = [
            term for term, count in doc_freqs[lang].items() if count >= min_documents
        ]
        overall_dist = compute_distribution(
            sum(source_counts.values(), Counter()), vocabulary
        )
        source_dists = {
            source: compute_distribution(term_counts, vocabulary)
            for source, term_counts in source_counts.items()
        }
        for source, p in source_dists.items():
            pairs = [
                (-sum(term_divergence(p[t], q[t]) for t in vocabulary), other)
                for other, q in source_dists.items()
                if other != source
            ]
            terms = [
                (-term_divergence(p[t], overall_dist[t]), t)
                for t in vocabulary
                if source_counts[source][t] and p[t] > overall_dist[t]
            ]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                yield from (
                    (lang, source, part, item, -value, rank)
                    for rank, (value, item) in enumerate(items, 1)
                )


def test_tokenizer_splits_on_and_lowercases_only_ascii(spark):
    rows = [
        ("l", "s", "It's ÉTÉ_été, it4IT\x7f“x”\xa0y"),
        ("l", "s", "it"),
        ("l", "s", None),
    ]
    assert collect_tuples(
        compute_term_counts(make_source_docs_df(spark, rows)),
        "term",
        "count",
        "documents",
    ) == [
        ("it", 4, 2),
        ("s", 1, 1),
        ("ÉtÉ", 1, 1),
        ("été", 1, 1),
        ("“x”\xa0y", 1, 1),
    ]


def test_early_flush_of_partial_counts_preserves_totals(monkeypatch):
    monkeypatch.setattr(divergence, "TOKENIZE_BYTES", 500)
    monkeypatch.setattr(divergence, "MAX_HELD_COUNTS", 150)
    rows = [
        {"lang": "l", "source": str(seed % 7), "text": generate_text(seed, 30).encode()}
        for seed in range(60)
    ]
    batches = list(divergence._count_terms([pa.RecordBatch.from_pylist(rows)]))
    actual = Counter()
    for row in pa.Table.from_batches(batches).to_pylist():
        actual[row["source"], row["term"]] += row["count"]
    assert len(batches) > 5 and actual == Counter(
        (row["source"], term) for row in rows for term in row["text"].split()
    )


def test_tiled_divergence_matches_brute_force_on_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", 3)
    monkeypatch.setattr(divergence, "TERMS_PER_SLICE", 8)
    rng = random.Random(1)
    rows = [
        ("en", rng.choice(["hot"] * 5 + [*"abcdef", None, ""]), generate_text(seed, 40))
        for seed in range(300)
    ]
    rows += [
        (lang, "odd", text)
        for _, text in make_edge_case_rows()
        for lang in ("en", None)
    ]
    # Cover identical sources that tie, a source with no terms, and languages with an empty vocabulary or one source.
    rows += [("en", source, "ka lo mi") for source in ("Ａ", "\U0001f600")] + [
        ("en", "digits", "1 2 3")
    ]
    rows += (
        [("bare", source, "too rare") for source in "xyz"]
        + [("", "b", "ka")]
        + [("one", "only", "ka")] * 12
    )
    with settings(spark, SMALL_BATCH_CONF):
        actual = collect_tuples(
            compute_source_divergence(make_source_docs_df(spark, rows))
        )
    assert actual == sorted(brute_force_divergence(rows))
    assert ("bare", "y", "pair", "z", 0, 2) in actual


def test_scaled_probability_is_exact_for_counts_in_the_trillions(spark):
    counts_df = make_df(
        spark,
        [(7 * 10**12 + 1, 9 * 10**13, 10**8)],
        "count long, size long, vocabulary long",
    )
    expected = 1 + 10**9 * (7 * 10**12 + 3) // (9 * 10**13 + 2 * 10**8)
    assert collect_tuples(
        counts_df.select(divergence._scaled_probability("count", "size").alias("p"))
    ) == [(expected,)]


def test_empty_input_returns_no_rows(spark):
    result_df = compute_source_divergence(make_source_docs_df(spark, []))
    assert collect_tuples(result_df) == [] and [
        dtype for _, dtype in result_df.dtypes
    ] == [*["string"] * 4, "bigint", "int"]


def test_sample_corpus_matches_brute_force_and_duckdb(spark, medium_dir):
    rows = collect_tuples(
        queries.read(spark, medium_dir, "documents"), "lang", "source", "text"
    )
    result_df = queries.source_audit(spark, medium_dir)
    assert (
        collect_tuples(result_df) == sorted(brute_force_divergence(rows))
        and not result_df.filter(col("rank") > 10).isEmpty()
    )
    connection = duckdb.connect().execute(
        f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
    )
    assert collect_tuples(result_df) == sorted(connection.sql(SOURCE_AUDIT).fetchall())
