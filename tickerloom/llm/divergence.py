"""Measure how far each source's term distribution diverges from other sources in the same language.

A single `bytes.translate` lowercases a text and replaces separators with spaces, `bytes.split` tokenizes it, and a
`Counter` per document gives both term frequencies and, through its keys, document frequencies. Only terms that
occur in a source are shuffled. Distributions are compared by triangular discrimination in fixed-point integers
scaled by 1e9, so results do not depend on summation order.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tickerloom.distributed.groups import map_groups
from tickerloom.distributed.joins import lookup_join
from tickerloom.llm.arrays import split_batches_by_bytes
from tickerloom.llm.words import SPACE
from tickerloom.workspace import materialize, scratch_tables

# Lowercase ASCII letters and keep non-ASCII bytes; every other byte is a term separator.
TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)
).lower()

PROBABILITY_SCALE = 1_000_000_000
# Additive smoothing: a pseudocount added to every vocabulary term so that none has zero probability.
SMOOTHING = 2

TOKENIZE_BYTES = 4 << 20
# A task flushes its partial counts once it has buffered this many.
MAX_HELD_COUNTS = 1_000_000
# Tile dimensions. Each tile compares two blocks of sources over one slice of terms; the slice size is approximate.
SOURCES_PER_BLOCK = 64
TERMS_PER_SLICE = 4096


def compute_source_divergence(
    docs: DataFrame, min_documents: int = 10, top_terms: int = 10
) -> DataFrame:
    """Compute the pairwise divergence between sources and each source's most overrepresented terms.

    `docs` has `lang`, `source` and `text`. The result has `lang`, `source`, `part`, `item`, `value` and `rank`.

    A language's vocabulary is the V terms that appear in at least `min_documents` of its documents. Among N
    occurrences of these terms, one with count c has the scaled probability 1 + floor(1e9 (c + 2) / (N + 2V)). The
    divergence between two probabilities p and q is floor((p - q)² / (p + q)).

    - Part 'pair' has one item per other source in the language, with the divergence summed over the vocabulary.
    - Part 'term' has the source's `top_terms` most overrepresented observed terms, relative to its whole language.

    Ranks start at 1 and are ordered by descending value, with ties broken by item. A null text, language or source is
    treated as empty, and duplicate rows count as separate documents. Sources with no vocabulary terms still get pair
    rows. A pair's value is 0 if the language's vocabulary is empty or the distributions are identical.
    """
    docs = docs.select(
        *(col(name).cast("string") for name in ("lang", "source", "text"))
    ).fillna("")
    with scratch_tables(docs.sparkSession, "divergence") as save_scratch:
        term_counts = save_scratch(_count_vocabulary_terms(docs, min_documents))
        group_sizes = save_scratch(_compute_group_sizes(docs, term_counts))
        term_probs = lookup_join(term_counts, group_sizes, "group", "term").withColumn(
            "p", _scaled_probability("count", "size")
        )
        ranked_terms = _rank_items(
            _score_overrepresented_terms(term_probs), "term"
        ).filter(col("rank") <= top_terms)
        return materialize(
            _rank_items(
                _sum_pairwise_divergence(term_probs, group_sizes), "pair"
            ).union(ranked_terms)
        )


def compute_term_counts(docs: DataFrame) -> DataFrame:
    """Return the term frequency (`count`) and document frequency (`documents`) per `lang`, `source` and `term`.

    Counts are pre-aggregated in each task, so frequent terms and large sources do not skew the shuffle.
    """
    texts = docs.select("lang", "source", col("text").cast("binary"))
    partial_counts = texts.mapInArrow(
        _count_terms,
        "lang string, source string, term binary, count long, documents long",
    )
    partial_counts = partial_counts.withColumn(
        "term", col("term").cast("string")
    ).repartition("lang", "term")
    return partial_counts.groupBy("lang", "term", "source").agg(
        *(F.sum(name).alias(name) for name in ("count", "documents"))
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group_to_id, buffer = {}, []

    def flush() -> Iterator[pa.RecordBatch]:
        partial_counts = buffer.pop()
        lang, source = (
            pa.array(names, pa.string()).take(partial_counts["group"])
            for names in zip(*group_to_id)
        )
        group_to_id.clear()
        yield from partial_counts.drop_columns("group").add_column(
            0, "source", source
        ).add_column(0, "lang", lang).to_batches()

    for batch in split_batches_by_bytes(batches, "text", TOKENIZE_BYTES):
        group_ids = []
        terms_per_doc = []
        terms = []
        counts = []
        for lang, source, text in zip(*batch.to_pydict().values()):
            term_counts = Counter(
                (text or b"").translate(TERM_TRANSLATION_TABLE).split()
            )
            group_ids.append(group_to_id.setdefault((lang, source), len(group_to_id)))
            terms_per_doc.append(len(term_counts))
            terms += term_counts
            counts += term_counts.values()
        columns = {
            "group": np.repeat(group_ids, terms_per_doc),
            "term": pa.array(terms, pa.binary()),
            "count": pa.array(counts, pa.int64()),
            "documents": np.ones(len(terms), np.int64),
        }
        grouped = pa.concat_tables([*buffer, pa.table(columns)]).group_by(
            ["group", "term"], use_threads=False
        )
        buffer[:] = [
            grouped.aggregate([("count", "sum"), ("documents", "sum")]).rename_columns(
                list(columns)
            )
        ]
        if len(buffer[0]) + len(group_to_id) >= MAX_HELD_COUNTS:
            yield from flush()
    if buffer:
        yield from flush()


def _count_vocabulary_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return each vocabulary term's `count` per `group` and its `lang_count`. `first` flags one row per term."""
    term_window = Window.partitionBy("lang", "term")
    term_counts = compute_term_counts(docs).select(
        struct("lang", "source").alias("group"),
        *("term", "count"),
        F.sum("count").over(term_window).alias("lang_count"),
        F.sum("documents").over(term_window).alias("documents"),
        (col("source") == F.min("source").over(term_window)).alias("first"),
    )
    return term_counts.filter(col("documents") >= min_documents).drop("documents")


def _compute_group_sizes(docs: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Return each `group` with its token count (`size`) and its index within the language (`number`).

    Each row also has the language's token count (`lang_size`), `vocabulary` size and number of `sources`.
    """
    all_groups = (
        docs.select("lang", "source")
        .distinct()
        .select(struct("lang", "source"), lit(0), lit(False))
    )
    grouped = (
        term_counts.select("group", "count", "first").union(all_groups).groupBy("group")
    )
    lang_window = Window.partitionBy("group.lang")
    return grouped.agg(
        F.sum("count").alias("size"), count_if("first").alias("firsts")
    ).select(
        *("group", "size"),
        (row_number().over(lang_window.orderBy("group.source")) - 1).alias("number"),
        F.sum("size").over(lang_window).alias("lang_size"),
        F.sum("firsts").over(lang_window).alias("vocabulary"),
        F.count("*").over(lang_window).alias("sources"),
    )


def _scaled_probability(count: str, size: str) -> Column:
    """Return the smoothed probability as a fixed-point integer.

    The product uses a decimal because a count above about nine billion would overflow a bigint.
    """
    numerator = f"(CAST({count} AS decimal(20, 0)) + {SMOOTHING}) * {PROBABILITY_SCALE}"
    return expr(f"1 + {numerator} div greatest({size} + {SMOOTHING} * vocabulary, 1)")


def _score_overrepresented_terms(term_probs: DataFrame) -> DataFrame:
    overrepresented_terms = term_probs.withColumn(
        "q", _scaled_probability("lang_count", "lang_size")
    ).filter("p > q")
    return overrepresented_terms.selectExpr(
        "group.*", "term AS item", "(p - q) * (p - q) div (p + q) AS value"
    )


def _sum_pairwise_divergence(
    term_probs: DataFrame, group_sizes: DataFrame
) -> DataFrame:
    """Return the divergence of every ordered pair of sources in a language, summed over tiles of bounded size."""
    num_slices = greatest(ceil(col("vocabulary") / TERMS_PER_SLICE), lit(1))
    observed_terms = term_probs.withColumn("slice", pmod(xxhash64("term"), num_slices))
    # The empty term is a sentinel for a source's unseen terms and ensures the source appears in each of its tiles.
    sentinel_terms = group_sizes.withColumns(
        {"term": lit(""), "p": _scaled_probability("0", "size")}
    )
    sentinel_terms = sentinel_terms.withColumn(
        "slice", explode(sequence(lit(0), num_slices - 1))
    )
    source_block, last_block = (
        floor(source_index / SOURCES_PER_BLOCK)
        for source_index in (col("number"), col("sources") - 1)
    )
    tile_rows = observed_terms.unionByName(
        sentinel_terms, allowMissingColumns=True
    ).filter("sources > 1")
    tile_rows = tile_rows.withColumn(
        "against", explode(sequence(lit(0), last_block))
    ).select(
        *("group.*", "number", "vocabulary", "slice", "term", "p"),
        source_block.alias("block"),
        least(source_block, "against").alias("one"),
        greatest(source_block, "against").alias("other"),
    )
    schema = "lang string, source string, item string, value long"
    partial_sums = map_groups(
        tile_rows,
        ["lang", "one", "other", "slice"],
        ["term", "number"],
        _compare_tile,
        schema,
    )
    return partial_sums.groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value")
    )


def _compare_tile(tile: pa.RecordBatch) -> dict:
    """Compute a tile's contribution to the divergence of each source pair.

    Each term contributes its divergence minus the baseline for a term unseen in both sources. Slice 0 adds that
    baseline back for all V vocabulary terms.
    """
    term_indices = tile["term"].dictionary_encode().indices.to_numpy()
    source_indices = tile["number"].to_numpy()
    probs = tile["p"].to_numpy()
    tile_sources = source_indices[term_indices == 0]
    prob_matrix = np.repeat(
        probs[term_indices == 0, None], term_indices[-1] + 1, axis=1
    )
    prob_matrix[np.searchsorted(tile_sources, source_indices), term_indices] = probs
    baseline_weight = (
        tile["vocabulary"][0].as_py() if tile["slice"][0].as_py() == 0 else 0
    ) - int(term_indices[-1])

    pair_divergences = np.zeros((len(tile_sources), len(tile_sources)), np.int64)
    block_ids = tile["block"].to_numpy()[term_indices == 0]
    pair_mask = np.triu(
        (block_ids[:, None] != block_ids) | (block_ids[0] == block_ids[-1]), 1
    )
    for row, row_mask in enumerate(pair_mask):
        term_divergences = (prob_matrix[row] - prob_matrix[row_mask]) ** 2 // (
            prob_matrix[row] + prob_matrix[row_mask]
        )
        pair_divergences[row, row_mask] = (
            term_divergences[:, 1:].sum(axis=1)
            + baseline_weight * term_divergences[:, 0]
        )
    left_indices, right_indices = np.nonzero(pair_mask | pair_mask.T)
    source_pairs = {
        "source": tile["source"].take(left_indices),
        "item": tile["source"].take(right_indices),
    }
    return {
        "lang": tile["lang"].take(left_indices),
        **source_pairs,
        "value": (pair_divergences + pair_divergences.T)[left_indices, right_indices],
    }


def _rank_items(rows: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("lang", "source").orderBy(desc("value"), "item")
    )
    return rows.select(
        "lang", "source", lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
