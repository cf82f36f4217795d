"""Score document quality with a factorization machine.

The features are hashed words from the full text, structural text statistics, and hashed metadata.
Pairwise terms capture feature interactions: for example, low lexical diversity suggests poor quality in a
short text but is normal in a long one. Features are always computed on the executors; scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, broadcast, struct, xxhash64

from filmhouse.functions.sql import exprs
from filmhouse.llm.batches import RaggedArray, concat_ranges, chunk_texts, to_utf8_bytes
from filmhouse.llm.factorization_machine import FactorizationMachine, SparseRows
from filmhouse.llm.words import distinct, hash_words
from filmhouse.workspace import materialize

# Maximum number of labelled documents used for training.
MAX_TRAINING_DOCS = 8000

WORD_BUCKETS = 1 << 14
METADATA_BUCKETS = 1 << 10
# Byte classes whose relative frequencies are used as structural features.
BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "spaces": b" \t",
    "line ends": b"\n",
    "stops": b".?",
    "pauses": b",;:",
    "exclamations": b"!",
    "quotes and brackets": b"\"'()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}
N_STATISTICS = len(BYTE_CLASSES) + 6
N_FEATURES = WORD_BUCKETS + METADATA_BUCKETS + N_STATISTICS

_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in BYTE_CLASSES.values()] for byte in range(256)],
    np.float64,
)
_CHUNK_BYTES = 256 << 10
# Clipping limit for z-scores, and the minimum standard deviation used to compute them.
_MAX_DEVIATIONS, _MIN_DEVIATION = 4, 0.05


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. ``metadata`` holds the SQL expressions over document columns used as features."""

    machine: FactorizationMachine
    means: np.ndarray
    deviations: np.ndarray
    metadata: Sequence[str]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        metadata: Sequence[str] = (),
        max_docs: int = MAX_TRAINING_DOCS,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> QualityModel:
        """Fit on at most ``max_docs`` labelled documents, sampled by a hash of their ids.

        Labels other than 0 and 1, labels with no matching document, and ids with conflicting labels are ignored.
        If there are no valid labels, every score is 0.5. Training is deterministic.
        """
        labels_df = labels.select(
            labels[id_column].alias("id"),
            labels[label_column].cast("int").alias("label"),
        )
        inputs_df = docs.select(
            docs[id_column].alias("id"),
            _build_inputs(docs[text_column], metadata).alias("inputs"),
        )
        sampled = (
            labels_df.filter("label IN (0, 1)")
            .groupBy("id")
            .agg(*exprs("min(label) AS label", "max(label) AS highest"))
            .filter("label = highest")
            .join(inputs_df.select("id"), "id", "left_semi")
            .orderBy(xxhash64("id"), "id")
            .limit(max_docs)
        )
        schema = "turn long, label int, features array<int>, values array<float>, statistics array<float>"
        examples = inputs_df.join(broadcast(sampled), "id").selectExpr(
            "xxhash64(id, inputs) AS turn", "label", "inputs"
        )
        train = (
            materialize(examples.mapInArrow(_featurize_batches, schema))
            .limit(max_docs)
            .toArrow()
            .sort_by("turn")
        )

        statistics = RaggedArray.of_lists(train["statistics"]).values.reshape(
            -1, N_STATISTICS
        )
        scaling_stats = (
            statistics if len(statistics) else np.zeros((1, N_STATISTICS), np.float32)
        )
        means = scaling_stats.mean(axis=0)
        stddevs = np.maximum(scaling_stats.std(axis=0), _MIN_DEVIATION)
        hashed = SparseRows(
            RaggedArray.of_lists(train["features"]),
            RaggedArray.of_lists(train["values"]).values,
        )
        rows = _append_statistics(hashed, (statistics - means) / stddevs)
        return cls(
            FactorizationMachine.fit(rows, train["label"].to_numpy(), N_FEATURES),
            means,
            stddevs,
            metadata,
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of high quality. Null text is treated as empty, and null metadata as a category."""
        model = self.machine
        means = self.means
        stddevs = self.deviations

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for inputs in batches:
                for chunk in chunk_texts(inputs.field("text"), _CHUNK_BYTES):
                    hashed, statistics = _describe(inputs[chunk])
                    yield pa.array(
                        model.probabilities(
                            _append_statistics(hashed, (statistics - means) / stddevs)
                        )
                    )

        return arrow_udf(score_batches, "double")(_build_inputs(text, self.metadata))

    def keep_good(
        self, docs: DataFrame, threshold: float = 0.5, *, text_column: str = "text"
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving duplicates and all columns."""
        return docs.filter(self.score(docs[text_column]) >= threshold)


def _build_inputs(text: Column | str, metadata: Sequence[str]) -> Column:
    """Build the input struct. Each metadata expression gets its own bucket range to avoid duplicate features in a row."""
    width = METADATA_BUCKETS // max(len(metadata), 1)
    buckets = [
        f"{WORD_BUCKETS + i * width} + pmod(xxhash64({expr}), {width})"
        for i, expr in enumerate(metadata)
    ]
    return struct(
        to_utf8_bytes(text).alias("text"),
        array(*exprs(*buckets)).cast("array<long>").alias("metadata"),
    )


def _describe(inputs: pa.StructArray) -> tuple[SparseRows, np.ndarray]:
    """Extract hashed features and a row of text statistics for each document in a batch."""
    data = RaggedArray.of_bytes(inputs.field("text"))
    words = hash_words(inputs.field("text"))
    hashes = (words.values >> 32).astype(np.uint32)
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.offsets[:-1][words.sizes > 0]] = 0
    buckets, counts = distinct(
        RaggedArray(hashes % np.uint32(WORD_BUCKETS), words.offsets)
    )
    bigrams, _ = distinct(
        RaggedArray(hashes + np.uint32(3) * prev_hashes, words.offsets)
    )

    n_words = np.maximum(words.sizes, 1)
    term_freqs = (counts / np.repeat(n_words, buckets.sizes)).astype(np.float32)
    byte_class_counts = (
        np.array([np.bincount(text, minlength=256) for text in data.rows()])
        @ _BYTE_CLASS_MATRIX
    )
    statistics = np.column_stack(
        [
            np.sqrt(byte_class_counts / np.maximum(data.sizes, 1)[:, None]),
            np.log1p(words.sizes),
            np.log1p(data.sizes / n_words),
            buckets.sizes / n_words,
            bigrams.sizes / n_words,
            words.sums(hashes == prev_hashes) / n_words,
            np.sqrt(buckets.sums(term_freqs * term_freqs)),
        ]
    )
    metadata = RaggedArray.of_lists(inputs.field("metadata")).values.reshape(
        len(inputs), -1
    )
    hashed = _append_features(
        SparseRows(buckets, np.sqrt(term_freqs)), metadata, np.ones(metadata.shape)
    )
    return hashed, statistics.astype(np.float32)


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["inputs"].field("text"), _CHUNK_BYTES):
            (features, values), statistics = _describe(batch["inputs"][chunk])
            feature_columns = {
                "features": features._replace(
                    values=features.values.astype(np.int32)
                ).to_arrow(),
                "values": features._replace(values=values).to_arrow(),
                "statistics": pa.array(list(statistics)),
            }
            yield pa.record_batch(
                {"turn": batch["turn"][chunk], "label": batch["label"][chunk]}
                | feature_columns
            )


def _append_statistics(hashed: SparseRows, standardized: np.ndarray) -> SparseRows:
    features = np.broadcast_to(
        np.arange(N_FEATURES - N_STATISTICS, N_FEATURES), standardized.shape
    )
    return _append_features(
        hashed, features, np.clip(standardized, -_MAX_DEVIATIONS, _MAX_DEVIATIONS)
    )


def _append_features(
    rows: SparseRows, features: np.ndarray, values: np.ndarray
) -> SparseRows:
    """Append a fixed number of features to each row, given matrices of feature indices and values."""
    sizes = rows.features.sizes
    combined = RaggedArray.of_sizes(
        np.empty(sizes.sum() + features.size, np.intp), sizes + features.shape[1]
    )
    all_values = np.empty(len(combined.values), np.float32)
    existing_positions = concat_ranges(combined.offsets[:-1], sizes)
    new_positions = (combined.offsets[:-1] + sizes)[:, None] + np.arange(
        features.shape[1]
    )
    combined.values[existing_positions], all_values[existing_positions] = (
        rows.features.values,
        rows.values,
    )
    combined.values[new_positions], all_values[new_positions] = features, values
    return SparseRows(combined, all_values)
