"""Encode texts as serialized token ids, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from filmhouse.llm.batches import RaggedArray, WorkerLocal
from filmhouse.llm.piece_memo import (
    CachedPieceEncoder,
    split_texts,
    as_single_pieces,
    is_letter,
)

# Synthetic text used to check whether a tokenizer encodes each word independently.
_PROBE_TEXT = " One  two,\tit's\n\n3 4.   É e.g. www.example.com\n\n\n"
_WORDS_PER_TEXT = 200


class TextEncoder:
    """Encodes texts without special tokens and appends ``end_id`` to each. Only the driver needs the tokenizer file.

    With ``by_word``, each distinct word is encoded once per worker, which is several times faster. This is only
    valid for tokenizers that discard whitespace and never merge a letter with a following period or comma.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, *, by_word: bool = False
    ) -> None:
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        full_text_ids, *per_word_ids = _encode_batch(
            tokenizer,
            [
                _PROBE_TEXT,
                *map(str.strip, _split_words(pa.array([_PROBE_TEXT]))[0].as_py()),
            ],
        )
        if by_word and full_text_ids != list(chain.from_iterable(per_word_ids)):
            raise ValueError(f"{path} does not encode each word on its own.")
        self.end_id = end_id
        self.id_type = (
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )
        self._cut = _split_words if by_word else as_single_pieces
        self._memo = WorkerLocal(
            spark, lambda: CachedPieceEncoder(_PieceEncoder(tokenizer_json, by_word))
        )

    def serialize(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text as bytes."""
        ids = self._memo.get().encode(self._cut(texts))
        end_bytes = np.array(self.end_id, self.id_type).tobytes()
        return [
            row.tobytes() + end_bytes
            for row in ids._replace(values=ids.values.astype(self.id_type)).rows()
        ]


class _PieceEncoder:
    def __init__(self, tokenizer_json: str, by_word: bool) -> None:
        # Spark allocates one core per task, so tokenizer threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        suffix = by_word and getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab() if suffix else {}
        self._word_ends = np.array(
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)],
            np.int32,
        )

    def __call__(self, pieces: pa.Array) -> pa.ListArray:
        can_concat = pc.utf8_is_alpha(pc.ascii_trim_whitespace(pieces)).to_numpy(
            zero_copy_only=False
        )
        can_concat &= len(self._word_ends) > 0
        ids = pa.concat_arrays(
            [
                self._singly(pieces.filter(~can_concat)),
                self._together(pieces.filter(can_concat)),
            ]
        )
        return ids.take(np.argsort(np.argsort(can_concat, kind="stable")))

    def _singly(self, pieces: pa.Array) -> pa.ListArray:
        return pa.array(
            _encode_batch(self._tokenizer, pieces.to_pylist()), pa.list_(pa.int32())
        )

    def _together(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated words to amortize per-text overhead, then split the ids at end-of-word tokens."""
        texts = [
            " ".join(batch)
            for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_TEXT)
        ]
        ids = np.fromiter(
            chain.from_iterable(_encode_batch(self._tokenizer, texts)), np.int32
        )
        ends = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
        return (
            RaggedArray(ids, np.append(0, ends)).to_arrow()
            if len(ends) == len(words)
            else self._singly(words)
        )


def _split_words(texts: pa.Array) -> pa.ListArray:
    def is_boundary(
        prev_byte: np.ndarray, byte: np.ndarray, _: np.ndarray
    ) -> np.ndarray:
        is_space = (byte == ord(" ")) | (byte == ord("\n"))
        is_punctuation = (byte == ord(".")) | (byte == ord(","))
        return is_space | is_punctuation & is_letter(prev_byte)

    return split_texts(texts, is_boundary)


def _encode_batch(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
