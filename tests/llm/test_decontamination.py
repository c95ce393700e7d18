import re

import pytest

from tests.llm.support import (
    SMALL_BATCH_CONF,
    make_documents_df,
    mutate_text,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    shingles,
    with_conflicting_columns,
)
from tests.support import make_df, settings, collect_tuples
from tickerloom.llm import queries
from tickerloom.llm.decontamination import (
    ContainmentSearch,
    detect_contamination,
    drop_contaminated,
)


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "item_id long, text string"))


def brute_force_contamination(rows, items):
    def tokenize(text):
        return re.findall(r"[一-鿿]|[^\W一-鿿]+", (text or "").lower())

    shingles_by_item = {
        item_id: shingles(tokenize(text)) for item_id, text in items if tokenize(text)
    }
    for doc_id, text in rows:
        doc_shingles = set().union(
            *(shingles(tokenize(text), size) for size in range(1, 6))
        )
        containment = {
            item_id: len(item_shingles & doc_shingles) / len(item_shingles)
            for item_id, item_shingles in shingles_by_item.items()
        }
        matches = {
            item_id: score for item_id, score in containment.items() if score >= 0.8
        }
        yield doc_id, bool(matches), sorted(matches), max(matches.values(), default=0.0)


@pytest.mark.parametrize("filter_bits", [1 << 12, 1 << 28])
def test_detects_contamination_across_item_and_document_sizes(spark, filter_bits):
    items = [
        (size, generate_text(f"item {size}", size))
        for size in (5, 6, 9, 13, 20, 21, 37, 60, 150, 900)
    ]
    texts = [
        f"{generate_text(seed, 3**seed)} {text} {generate_text(-seed, seed)}"
        for seed in range(10)
        for _, text in items
    ]
    texts += [
        mutate_text(text, size, n_changes)
        for size, text in items
        for n_changes in (0, 1, 3)
    ]
    # Cover an uppercased item with different punctuation, an item split in two, and two items in one text.
    words = items[7][1].split()
    texts += [
        ",\n".join(words).upper(),
        " ".join([*words[:30], generate_text("gap", 5000), *words[30:]]),
    ]
    texts += [f"{items[2][1]}. {items[3][1]}"]
    rows, items = list(enumerate(texts)) + make_edge_case_rows(), [
        *items,
        items[3],
        (1, None),
        (2, ""),
        (3, "ka lo"),
    ]
    with settings(spark, SMALL_BATCH_CONF):
        search = ContainmentSearch(filter_bits=filter_bits)
        actual = collect_tuples(
            detect_contamination(
                make_documents_df(spark, rows), make_benchmark_df(spark, items), search
            )
        )
    assert actual == sort_rows(brute_force_contamination(rows, items))
    assert 115 < sum(bool(set(item_ids) - {3}) for _, _, item_ids, _ in actual) < 130


def test_detects_short_cjk_and_smart_quoted_items(spark):
    # These questions are synthetic test data.
    items = [
        "Who wrote Hamlet? Shakespeare",
        "世界上最长的河流是哪一条？",
        generate_text("quoted", 10),
        "Quetzal",
        "?!",
    ]
    texts = [
        f"{generate_text(1, 50)} {items[0]}.",
        f"老师问{items[1]}学生答",
        f"so—“{items[2]}”—they say",
        "«QUETZAL»",
    ]
    texts += [
        "Who wrote Hamlet? Not Shakespeare?!",
        "世界上最长的桥是哪一座？",
        "Quetzals",
    ]
    result_df = detect_contamination(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(items)),
    )
    assert collect_tuples(result_df.filter("contaminated")) == [
        (i, True, [i], 1.0) for i in range(4)
    ]


def test_drops_only_contaminated_rows(spark):
    item = generate_text("item", 30)
    docs = make_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            (9021, f"Question: {item}?"),
            (None, item),
            (1, item),
            (1, item),
        ],
    )
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, [(None, item)]))
    assert clean_df.dtypes == docs.dtypes
    assert collect_tuples(clean_df, "doc_id", "text") == sort_rows(
        make_edge_case_rows()
    )


def test_detects_long_repetitive_item_among_many_short_documents(spark):
    item = "again and " * 3000 + generate_text("ending", 6)
    rows = [
        (0, f"{generate_text(1, 40)} {item}"),
        *((doc_id, "again") for doc_id in range(1, 3000)),
    ]
    result_df = detect_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, [(7, item), (8, generate_text("long", 9000))]),
    )
    assert collect_tuples(result_df.filter("contaminated")) == [(0, True, [7], 1.0)]


def test_empty_inputs_report_no_contamination(spark):
    assert collect_tuples(
        detect_contamination(
            make_documents_df(spark, [(1, "text")]), make_benchmark_df(spark, [])
        )
    ) == [(1, False, [], 0.0)]
    assert (
        collect_tuples(
            detect_contamination(
                make_documents_df(spark, []),
                make_benchmark_df(spark, [(1, generate_text(1, 9))]),
            )
        )
        == []
    )


def test_sample_corpus_matches_brute_force(spark, medium_dir):
    rows = collect_tuples(
        queries.read(spark, medium_dir, "documents"), "doc_id", "text"
    )
    expected = list(
        brute_force_contamination(
            rows, collect_tuples(queries.read(spark, medium_dir, "benchmark"))
        )
    )
    assert collect_tuples(queries.benchmark_overlap(spark, medium_dir)) == expected
    assert any(contaminated for _, contaminated, _, _ in expected)
