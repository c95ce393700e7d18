"""Queries that apply the operators, with production settings, to the tables in a data directory.

The directory contains `documents`, `labels`, `benchmark`, `embeddings` and `pages`, each as `<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    inline,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    size,
    struct,
)

from tickerloom.llm.decontamination import detect_contamination
from tickerloom.llm.divergence import compute_source_divergence
from tickerloom.llm.documents import text_digest, text_or_empty
from tickerloom.llm.embedding_dedup import cluster_by_cosine
from tickerloom.llm.extraction import fit_extractor
from tickerloom.llm.jaccard_join import cluster_by_jaccard
from tickerloom.llm.language import fit_language_model
from tickerloom.llm.packing import pack_documents
from tickerloom.llm.repeats import cut_repeated_spans
from tickerloom.llm.sharding import assign_shards
from tickerloom.llm.tokens import Vocabulary
from tickerloom.llm.toxicity import ToxicityModel, fit_toxicity_model
from tickerloom.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from tickerloom.sources.landed import table_path

NUM_FOLDS = 5
TOXICITY_THRESHOLD = 0.5
# A passage of this many short words can fall well below the 400-byte threshold.
PASSAGE_WORDS = 51
VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SHARDS = 40
BYTES_PER_RECORD = 16
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def held_out() -> Column:
    """Return whether a row is in the 20% holdout split. Rows with a null `doc_id` are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(True))


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the `docs` that appear in the `labels` table, excluding the holdout split."""
    return fit_toxicity_model(
        docs, read(docs.sparkSession, data_dir, "labels").filter(~held_out())
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` into 4,096-token sequences and return the pieces with checksums.

    `tokenizer_dir` defaults to `$TOKENIZER_DIR`.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    pieces = pack_documents(
        docs, Vocabulary.read(docs.sparkSession, path), END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_by_jaccard(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model fitted on the training split."""
    docs = read(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out()))
    predictions = docs.select(
        "doc_id",
        held_out().alias("held_out"),
        model.identify(col("text")).alias("found"),
    )
    return predictions.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings from each document and return byte counts, remaining text and its digest.

    The digest covers the raw bytes. In `text`, partially removed UTF-8 sequences become replacement characters.
    `has_repeats`, `n_repeated` (in bytes) and `text_without_repeats` also account for repeated passages over 50 words.
    """
    n_bytes = coalesce(octet_length("row.text"), lit(0)).cast("long")
    return cut_repeated_spans(
        read(spark, data_dir, "documents").select("doc_id", "text"), words=PASSAGE_WORDS
    ).select(
        "row.doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("verbatim.kept")).alias("n_removed"),
        size("verbatim.spans").cast("long").alias("n_spans"),
        sha2("verbatim.kept", 256).alias("kept_sha256"),
        make_valid_utf8(col("verbatim.kept").cast("string")).alias("text"),
        (size("spans") > 0).alias("has_repeats"),
        (n_bytes - length("kept")).alias("n_repeated"),
        make_valid_utf8(col("kept").cast("string")).alias("text_without_repeats"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model fitted on the training split."""
    docs = read(spark, data_dir, "documents")
    score = train_toxicity_model(docs, data_dir).score(col("text"))
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL. Unmatched pages are allowed."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rules_array))
        .toDF("host", "path", "verdict")
    )
    verdicts = apply_url_rules(
        read(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("row.page_id", "host", "path", "rule", "verdict")


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links (cosine similarity of at least 0.95) and its connected component."""
    return cluster_by_cosine(read(spark, data_dir, "embeddings"))


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return packed_pieces(read(spark, data_dir, "documents")).drop("ids")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts."""
    records = read(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + BYTES_PER_RECORD).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        text_digest().alias("digest"),
    )
    return assign_shards(records, col("digest"), col("size"), shards=SHARDS).select(
        *("row.doc_id", "row.size", "row.text_crc32"),
        lit("bytes").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    return detect_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source, rank same-language sources by term divergence and list its ten most overrepresented terms."""
    return compute_source_divergence(read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page with a classifier fitted on the crawl."""
    pages = read(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", fit_extractor(pages).main_text(col("html")).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))
