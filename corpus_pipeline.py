"""Pipeline that turns raw documents into packed training sequences. Part of `tickerloom.llm`.

Each stage takes the session, the previous stage's output and the data directory. All but the last return documents.
Each stage's output is written to Parquet, so losing an executor requires recomputing at most one stage.

Every stage processes full texts without truncation and returns no rows for empty input. Ids may be null or
duplicated. Stages that return documents pass extra columns through unchanged, regardless of their names and values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickerloom.llm.decontamination import drop_contaminated
from tickerloom.llm.jaccard_join import drop_near_duplicates
from tickerloom.llm.queries import (
    PASSAGE_WORDS,
    TOXICITY_THRESHOLD,
    packed_pieces,
    read,
    train_toxicity_model,
)
from tickerloom.llm.repeats import deduplicate_substrings
from tickerloom.llm.toxicity import drop_toxic
from tickerloom.workspace import new_temp_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop documents scoring at least `TOXICITY_THRESHOLD`.

    Duplicate rows are kept or dropped together. Null and empty texts score the same as any text with no
    informative n-grams. If there are no labels, all documents are kept.
    """
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Duplicate rows are reduced to one, and ties on id are broken by text digest. Null, empty and blank texts are
    always kept.
    """
    return drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes or more than 50 words, and recompute `n_chars`.

    All occurrences are removed, including those in duplicate rows. Documents left empty are kept, and null texts
    remain null.
    """
    deduped_df = deduplicate_substrings(docs, words=PASSAGE_WORDS)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`.

    Duplicate rows are kept or dropped together. Null and empty texts are kept. An empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks of token ids and assign each chunk a position in a sequence.

    Duplicate rows are each packed. A null or empty text yields only the end-of-document token, and a long
    text is split across several sequences.
    """
    return packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeats),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks.

    Each stage writes to `<output_dir>/<stage name>`. `output_dir` defaults to a new path in the shared directory.
    """
    output_dir = output_dir or new_temp_path(spark, "corpus")
    df = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, df, sf_dir).write.parquet(f"{output_dir}/{name}")
        df = spark.read.parquet(f"{output_dir}/{name}")
    return df
