"""Extract the main text of web pages with a recurrent block labeller.

Each leaf block is encoded as a feature vector of its tag path, hashed words and length. A bidirectional
LSTM runs over a page's blocks, so each one is classified in the context of the whole page: an unmarked
paragraph is boilerplate next to a marked-up article, but is the main content on a page without one.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from filmhouse.llm.batches import RaggedArray, make_text_udf, to_valid_utf8
from filmhouse.llm.bilstm import BiLstm
from filmhouse.llm.html_blocks import PATH_BITS, Block, extract_leaf_blocks
from filmhouse.llm.page_labels import (
    labels_from_markup,
    generate_synthetic_page,
    strip_semantic_tags,
)
from filmhouse.llm.words import hash_words

# Training set size: the maximum count and size of crawled pages, and the number of synthetic pages.
MAX_TRAINING_PAGES = 400
MAX_TRAINING_PAGE_BYTES = 256 << 10
N_SYNTHETIC_PAGES = 3000
# Longer training pages are truncated to this many blocks by dropping the middle. Inference uses all blocks.
MAX_TRAINING_BLOCKS = 48
ROLE_DROPOUT_RATE = 0.25
WORD_BUCKETS = 64

_CHUNK_BYTES = 1 << 20
_SYNTHETIC_WORD_COUNT = 50_000
# Synthetic articles must cover every word bucket even without a crawl, or unseen words would look like boilerplate.
_FILLER_WORDS = [f"word{n}" for n in range(16 * WORD_BUCKETS)]


@dataclass(frozen=True)
class BlockLabeller:
    """Separates a page's main content from menus, headers, footers, sidebars, notices, ads, forms and comments."""

    network: BiLstm

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        *,
        html_column: str = "html",
        max_pages: int = MAX_TRAINING_PAGES,
        seed: int = 0,
    ) -> BlockLabeller:
        """Fit on a hash-based sample of at most ``max_pages`` pages, plus synthetic pages; see ``page_labels``.

        If ``pages`` is empty or no page marks up its article, only the synthetic pages are used.
        """
        sample_filter = (
            f"pmod(xxhash64(html), {pages.count() // (2 * max_pages) + 1}) = 0"
        )
        sample = (
            pages.select(to_valid_utf8(pages[html_column]).alias("html"))
            .filter(
                f"{sample_filter} AND octet_length(html) <= {MAX_TRAINING_PAGE_BYTES}"
            )
            .distinct()
            .orderBy(xxhash64("html"))
            .limit(max_pages)
        )
        crawled = [extract_leaf_blocks(row.html) for row in sample.collect()]
        words = chain.from_iterable(
            block.text.split() for page in crawled for block in page
        )
        vocabulary = [*_FILLER_WORDS, *islice(words, _SYNTHETIC_WORD_COUNT)]
        rng = random.Random(seed)
        synthetic = (
            extract_leaf_blocks(generate_synthetic_page(vocabulary, rng))
            for _ in range(N_SYNTHETIC_PAGES)
        )

        examples, labels = [], []
        for blocks in chain(crawled, synthetic):
            if block_labels := labels_from_markup(blocks):
                middle = slice(MAX_TRAINING_BLOCKS // 2, -(MAX_TRAINING_BLOCKS // 2))
                del blocks[middle], block_labels[middle]
                examples.append(
                    strip_semantic_tags(blocks, rng)
                    if rng.random() < ROLE_DROPOUT_RATE
                    else blocks
                )
                labels += block_labels
        return cls(BiLstm.fit(extract_block_features(examples), np.array(labels), seed))

    def main_text(self, html: Column | str = "html") -> Column:
        """Return the main content blocks in page order, joined by single spaces. Long pages are not truncated.

        The result is empty if the page is null, empty or has no article. Rows are processed independently
        and without a shuffle, so duplicate rows, other columns and empty tables need no special handling.
        """
        return make_text_udf(self._extract, "string", _CHUNK_BYTES)(to_valid_utf8(html))

    def _extract(self, html: pa.Array) -> pa.Array:
        pages = [extract_leaf_blocks(page) for page in html.to_pylist()]
        features = extract_block_features(pages)
        is_content = features._replace(
            values=self.network.probabilities(features) >= 0.5
        )
        articles = (
            compress(blocks, labels)
            for blocks, labels in zip(pages, is_content.rows(), strict=True)
        )
        return pa.array(
            [" ".join(block.text for block in article) for article in articles],
            pa.string(),
        )


def extract_block_features(pages: Sequence[Sequence[Block]]) -> RaggedArray:
    """Return each page's block features: path bits, hashed word frequencies, length and link density."""
    blocks = list(chain.from_iterable(pages))
    paths = np.array([block.path for block in blocks], np.int64)
    words = hash_words(pa.array([block.text for block in blocks], pa.string()))
    bucket_idx = words.owners() * WORD_BUCKETS + (
        words.values % np.uint64(WORD_BUCKETS)
    ).view(np.int64)

    features = np.empty((len(blocks), PATH_BITS + WORD_BUCKETS + 2), np.float32)
    features[:, :PATH_BITS] = paths[:, None] >> np.arange(PATH_BITS) & 1
    features[:, PATH_BITS:-2] = np.bincount(
        bucket_idx, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    # Smooth the denominator so that a single word in a short block does not get full weight.
    features[:, PATH_BITS:-2] /= words.sizes[:, None] + 8
    features[:, -2] = np.minimum(np.log1p(words.sizes) / 5, 1)
    features[:, -1] = [block.link_share for block in blocks]
    return RaggedArray.of_sizes(features, [len(page) for page in pages])
