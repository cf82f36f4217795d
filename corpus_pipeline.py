"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full
output of the previous stage. Every stage except the last preserves its input columns, including extra
columns with arbitrary names. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from filmhouse.llm import plans
from filmhouse.llm.jaccard_join import drop_near_duplicates
from filmhouse.llm.mixing import mix_sources
from filmhouse.llm.suffix_dedup import drop_repeated_passages
from filmhouse.workspace import materialize

# Minimum length of a duplicate passage to remove (about 50 short words).
PASSAGE_BYTES = 240


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Only the text is scored, and null text is treated as empty. If there are no labels, all documents are kept.
    """
    return plans.train_quality_model(spark, sf_dir).keep_good(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Documents with a null id or no words are kept, and identical rows are collapsed into one.
    """
    return drop_near_duplicates(docs)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once and recompute ``n_chars``.

    Documents left with no text, such as long duplicate rows, are dropped. Null and empty inputs are unchanged.
    """
    return drop_repeated_passages(docs, PASSAGE_BYTES).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target weight and return the documents in random order.

    A null source is treated as a separate source, and null or empty text counts as one byte.
    """
    return mix_sources(docs, plans.MIX_RECIPE, numbered=False)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as token ids. Null or empty text produces no tokens."""
    encoded = docs.select(
        "doc_id",
        "lang",
        "source",
        plans.load_byte_bpe(spark).encode("text").alias("ids"),
    )
    return encoded.selectExpr("*", "bigint(size(ids)) AS n_tokens")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", deduplicate_documents),
    ("suffix_array_dedup", remove_duplicate_passages),
    ("source_mixing", mix_to_target_weights),
    ("byte_level_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = plans.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
