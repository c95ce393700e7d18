"""Helpers for building small test corpora and the edge-case rows that every operator must handle."""

import random
import re
from contextlib import contextmanager

from pyspark.sql.functions import create_map, lit

from tests.brute_force import kruskal
from tests.support import make_df

# Use multiple partitions and tiny Arrow batches so that small inputs still cross partition and batch boundaries.
SMALL_BATCH_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "id",
        "digest",
        "score",
        "toxic",
        "size",
        "spans",
        "kept",
        "bytes",
        "ids",
        "root",
        "shard",
    ),
    *(
        "place",
        "draw",
        "item",
        "host",
        "level",
        "lane",
        "group",
        "copies",
        "_salt",
        "a.b",
        "odd name",
    ),
)


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ren", "to", "su", "vé", "an", "or", "ith"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def mutate_text(text, seed, n_changes):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


def make_edge_case_rows(first_id=9000):
    """Return rows covering null, empty, blank and very long texts, a null id, a duplicate row and an id with two texts."""
    texts = [
        None,
        None,
        "",
        " \n\t",
        "42 ?!",
        "é",
        "\0 nul \0",
        generate_text("long", 60_000),
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_row = (first_id + 20, generate_text("twice", 90))
    return [
        *rows,
        (None, generate_text("no id", 90)),
        duplicate_row,
        duplicate_row,
        *((first_id + 21, generate_text(seed, 90)) for seed in "ab"),
    ]


def with_conflicting_columns(df):
    return df.withColumns(
        {
            **{name: lit(name) for name in CONFLICTING_COLUMNS},
            "tags": create_map(lit(1), lit(2)),
        }
    )


def make_documents_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def brute_force_components(ids, is_linked):
    """Return (id, degree, smallest id in component) per row by calling `is_linked` on every pair of row indices."""
    edges = [(i, j) for i in range(len(ids)) for j in range(i) if is_linked(i, j)]
    _, components = kruskal(edges)

    def get_component_id(index):
        return min(
            {ids[member] for member in components.get(index, [index])} - {None},
            default=None,
        )

    return sort_rows(
        (ids[index], sum(index in edge for edge in edges), get_component_id(index))
        for index in range(len(ids))
    )


def shingles(words, size=5):
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


@contextmanager
def only_spark_functions(spark):
    """Assert that the block runs queries and that no plan has a Python UDF, Cartesian product or nested loop join."""

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(executions)

    last_execution_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    yield
    plans = [
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() > last_execution_id
    ]
    assert plans and not any(
        re.search("EvalPython|InArrow|InPandas|Cartesian|NestedLoop", plan)
        for plan in plans
    )
