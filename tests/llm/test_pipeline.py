import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import mutate_text, make_edge_case_rows, generate_text
from tests.support import make_arrow_table, collect_tuples
from tickerloom.llm import queries

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key string, digest string"
ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 90)
SHORT_WORDS = " ".join(map(str, range(51)))


def write_data_folder(data_dir, rows, labels):
    docs = [
        dict(doc_id=doc_id, text=text, n_chars=len(text or ""), row="r", key="k")
        for doc_id, text in rows
    ]
    tables = {
        "documents": make_arrow_table(docs, DOCUMENTS_SCHEMA),
        "labels": make_arrow_table(
            [dict(doc_id=doc_id, toxic=toxic) for doc_id, toxic in labels],
            "doc_id long, toxic int",
        ),
        "benchmark": make_arrow_table(
            [dict(item_id=1, text=ITEM)] if rows else [], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    # "grubnik" is an insult made up for the test.
    labels = [(seed, int(seed % 4 == 0)) for seed in range(200)]
    rows = [
        (seed, generate_text(seed, 80) + " grubnik" * toxic) for seed, toxic in labels
    ]
    rows += [
        (301, "what a grubnik"),
        (302, rows[1][1]),
        (303, mutate_text(rows[2][1], 1, 1)),
    ]
    rows += [(304, f"{generate_text(304, 99)} {ITEM}")]
    rows += [
        (305, f"{generate_text(305, 99)}<{PASSAGE}"),
        (306, f"{PASSAGE}>{generate_text(306, 99)}"),
        *make_edge_case_rows(),
    ]
    rows += [(seed, f"{generate_text(seed, 99)} {SHORT_WORDS}") for seed in (307, 308)]
    data_dir = write_data_folder(tmp_path, rows, labels)
    pieces_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage_df.dtypes == queries.read(spark, data_dir, "documents").dtypes
        for stage_df in stage_dfs
    )
    rows_by_stage = [
        set(rows),
        *(set(collect_tuples(stage_df, "doc_id", "text")) for stage_df in stage_dfs),
    ]
    affected_ids = [
        sorted(doc_id for doc_id, _ in before - after)
        for before, after in zip(rows_by_stage, rows_by_stage[1:])
    ]
    assert affected_ids == [
        [*range(0, 200, 4), 301],
        [302, 303],
        [305, 306, 307, 308],
        [304],
    ]
    assert collect_tuples(
        stage_dfs[-1].filter("doc_id = 305"), "text", "n_chars", "row"
    ) == [(f"{generate_text(305, 99)}<", len(generate_text(305, 99)) + 1, "r")]
    assert collect_tuples(pieces_df.filter("start = 0"), "doc_id") == collect_tuples(
        stage_dfs[-1], "doc_id"
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_corpus_and_null_or_empty_text(spark, tmp_path, rows):
    pieces_df = corpus_pipeline.run(spark, write_data_folder(tmp_path, rows, []))
    assert collect_tuples(pieces_df, "doc_id", "length") == [
        (doc_id, 1) for doc_id, _ in rows
    ]
