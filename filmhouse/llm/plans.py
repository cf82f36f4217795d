"""Preconfigured pipelines that run the corpus operators on a data directory.

Each plan takes ``(spark, data_dir)`` and processes a whole table. Where an operator's output is large,
the plan returns its sizes and checksums instead, so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, length, sha2, xxhash64

from filmhouse.llm.batches import to_utf8_bytes
from filmhouse.llm.byte_bpe import ByteBpe
from filmhouse.llm.extraction import BlockLabeller
from filmhouse.llm.jaccard_join import find_similarity_groups
from filmhouse.llm.mixing import MixConfig, mix_sources
from filmhouse.llm.quality import QualityModel
from filmhouse.llm.quantized_search import nearest_neighbours
from filmhouse.llm.sharding import assign_shards
from filmhouse.llm.sorted_list_search import top_inner_products
from filmhouse.llm.suffix_dedup import bytes_outside_spans, with_repeated_spans
from filmhouse.llm.text_encoder import TextEncoder
from filmhouse.llm.token_store import TokenStore
from filmhouse.sources.datasets import dataset_path
from filmhouse.workspace import materialize_if_large, new_scratch_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

IS_QUERY = "vec_id % 20 = 0"
N_NEIGHBOURS = 20
N_SHARDS = 8
MIN_REPEAT_BYTES = 400
# Weight each source by the square root of its size in bytes, which upsamples small sources.
MIX_RECIPE = MixConfig(temperature=2.0)
# Hold out a third of the labels from training to evaluate the classifier.
IS_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"
SIZE_CLASS = "floor(log2(coalesce(octet_length(text), 0) + 1))"

# File names in the tokenizer directory, and the token id that terminates each stored document.
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
EOS_TOKEN_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES`` from a data directory."""
    return spark.read.schema(TABLES[name]).parquet(dataset_path(data_dir, name))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_byte_bpe(spark: SparkSession, tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the multilingual byte-level BPE tokenizer."""
    return ByteBpe.from_file(spark, get_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the training split, with text size class as its only metadata feature."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return QualityModel.fit(
        docs, labels.filter(f"NOT {IS_HELD_OUT}"), metadata=[SIZE_CLASS]
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter(IS_QUERY), embeddings, N_NEIGHBOURS)


def embedding_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 integer inner products for every 20th embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(
        embeddings.filter(IS_QUERY), embeddings, N_NEIGHBOURS, scale=64
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by bytes, keeping identical texts adjacent."""
    doc_sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(to_utf8_bytes("text")).cast("long") + 1).alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        xxhash64(to_utf8_bytes("text")).alias("content"),
    )
    sharded = assign_shards(
        materialize_if_large(doc_sizes),
        N_SHARDS,
        key="content",
        tiebreak="doc_id",
        size="size",
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the documents to their sources' target weights and shuffle them."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"), MIX_RECIPE)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = pages.select(
        "page_id", "url", BlockLabeller.fit(pages).main_text().alias("text")
    )
    return extracted.selectExpr("*", "bigint(length(text)) AS n_chars")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", train_quality_model(spark, data_dir).score().alias("score")
    )
    return scored.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    return find_similarity_groups(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document lies in repeated spans of at least 400 bytes, and a checksum of the rest."""
    return with_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        expr(
            "aggregate(spans, 0L, (n, span) -> n + span.stop - span.start) AS n_removed"
        ),
        expr("bigint(size(spans)) AS n_spans"),
        sha2(bytes_outside_spans("text", "spans"), 256).alias("kept_sha256"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and checksums of its token ids and decoded text."""
    round_trip = load_byte_bpe(spark, tokenizer_dir).round_trip("text").alias("trip")
    encoded = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", round_trip
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(trip.ids)) AS n_tokens",
        "sha2(btrim(to_json(trip.ids), '[]'), 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a scratch token store, then read back each one's offset, token count and checksum."""
    encoder = TextEncoder(
        spark,
        get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
        by_word=True,
    )
    store = TokenStore.write(
        read_corpus_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "tokens"),
        encoder,
    )
    return store.read(spark).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )
