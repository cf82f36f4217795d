"""On-disk token id storage, with each document compressed independently using a shared zstandard dictionary.

Short documents compress poorly on their own, and compressing many together would require decompressing
all of them to read one. A dictionary trained on the serialized ids gives both small frames and random access.

A store is a directory containing:

* ``dictionary.zdict``, the compression dictionary;
* ``*.bin``, the shards: the magic bytes and the dictionary's SHA-256, followed by one zstandard frame of
  little-endian token ids per document, sorted by ascending document id across all shards;
* ``index``, Parquet rows with each frame's ``doc_id``, ``shard``, ``file``, ``offset`` and ``length``;
* ``manifest.json``, written last: the dictionary hash, the token id dtype and each shard's token count.

Each task attempt writes to a uniquely named file, and only files in the committed index belong to the
store, so failed or retried tasks cannot corrupt it.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import approx_percentile, arrow_udf, count, xxhash64

from filmhouse.llm.batches import (
    RaggedArray,
    chunk_by_size,
    find_run_boundaries,
    chunk_texts,
    to_valid_utf8,
)
from filmhouse.llm.text_encoder import TextEncoder
from filmhouse.operators.joins import get_shuffle_partitions
from filmhouse.sources.storage import Storage

MAGIC = b"TOKZDICT"
COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 110 << 10
# Maximum count and size of the documents sampled to train the dictionary. Short documents benefit most from it.
SAMPLE_DOCS = 2000
SAMPLE_DOC_BYTES = 8 << 10

_CHUNK_BYTES = 6 << 20
_READ_BYTES = 1 << 20
_INDEX_SCHEMA = "doc_id long, shard int, n_tokens long, file string, offset long, length long, first_token long"


@dataclass(frozen=True)
class TokenStore:
    """A committed token store. ``shard_starts`` holds the global token offset of each shard."""

    uri: str
    dictionary: bytes
    id_type: str
    shard_starts: Sequence[int]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        encoder: TextEncoder,
        *,
        n_shards: int | None = None,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> TokenStore:
        """Tokenize each text in full and write a new store, by default with one shard per shuffle partition.

        A null or empty text is stored as just the end id. Every row is stored: null ids sort first, and
        rows with the same id are ordered by their frame bytes. Other columns are ignored, and empty input
        produces an empty store. Raises ``FileExistsError`` if the directory is not empty.
        """
        spark = docs.sparkSession
        storage = Storage(spark, path)
        if storage.names():
            raise FileExistsError(f"{path} is not empty.")
        uri, n_shards = storage.uri, n_shards or get_shuffle_partitions(spark)
        texts = docs.select(
            docs[id_column].cast("long").alias("doc_id"),
            to_valid_utf8(docs[text_column]).alias("text"),
        )
        quantiles = [n / n_shards for n in range(1, n_shards + 1)]
        n_docs, upper_bounds = texts.agg(
            count("*"), approx_percentile("doc_id", quantiles, 100 * n_shards)
        ).first()
        dictionary = _train_dictionary(texts, n_docs, encoder)

        compress = partial(
            _compress_batches,
            encoder,
            dictionary,
            np.array((upper_bounds or [])[:-1], np.int64),
        )
        frames = texts.mapInArrow(
            compress, "doc_id long, shard int, n_tokens long, frame binary"
        )
        sorted_frames = frames.repartitionById(n_shards, "shard").sortWithinPartitions(
            "shard", "doc_id", "frame"
        )
        _write_bytes(f"{uri}/dictionary.zdict", dictionary)
        sorted_frames.mapInArrow(
            partial(_write_shards, uri, _build_header(dictionary)), _INDEX_SCHEMA
        ).write.parquet(f"{uri}/index")

        token_counts = dict(
            _read_index(spark, uri).groupBy("shard").sum("n_tokens").collect()
        )
        manifest = {
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "id_type": encoder.id_type,
            "end_id": encoder.end_id,
            "shard_tokens": [token_counts.get(shard, 0) for shard in range(n_shards)],
        }
        _write_bytes(f"{uri}/manifest.json", json.dumps(manifest).encode())
        return cls.open(spark, uri)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenStore:
        """Open a store and validate its dictionary against the checksum in the manifest."""
        uri = Storage(spark, path).uri
        manifest = json.loads(_read_bytes(f"{uri}/manifest.json"))
        dictionary = _read_bytes(f"{uri}/dictionary.zdict")
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(f"The dictionary of {path} does not match its manifest.")
        return cls(
            uri,
            dictionary,
            manifest["id_type"],
            list(accumulate(manifest["shard_tokens"], initial=0)),
        )

    def index(self, spark: SparkSession) -> DataFrame:
        """Return each document's frame location and ``n_tokens``."""
        return _read_index(spark, self.uri)

    def read(self, spark: SparkSession, where: Column | str = "true") -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for the documents whose index rows match ``where``.

        ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit
        integers. Only matching frames are fetched, and reads of adjacent frames are coalesced.
        """
        read_frames = partial(
            _read_frames,
            self.uri,
            self.dictionary,
            self.id_type,
            np.array(self.shard_starts),
        )
        return (
            self.index(spark)
            .filter(where)
            .mapInArrow(read_frames, "doc_id long, start long, ids binary")
        )


def _train_dictionary(texts: DataFrame, n_docs: int, encoder: TextEncoder) -> bytes:
    """Train a dictionary on sampled documents, falling back to their raw content if the sample is too small."""

    def serialize(batch: pa.Array) -> pa.Array:
        return pa.array(encoder.serialize(batch), pa.binary())

    sample_filter = f"pmod(xxhash64(doc_id), {n_docs // SAMPLE_DOCS + 1}) = 0 AND octet_length(text) <= {SAMPLE_DOC_BYTES}"
    sampled_texts = (
        texts.filter(sample_filter)
        .orderBy(xxhash64("doc_id", "text"))
        .limit(SAMPLE_DOCS)
    )
    samples = sorted(
        bytes(ids)
        for (ids,) in sampled_texts.select(
            arrow_udf(serialize, "binary")("text")
        ).collect()
    )
    content = b"".join(samples)
    if len(content) <= DICTIONARY_BYTES:
        return MAGIC + content
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=256, d=6, level=COMPRESSION_LEVEL
    ).as_bytes()


def _compress_batches(
    encoder: TextEncoder,
    dictionary: bytes,
    upper_bounds: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    ).compress
    for batch in batches:
        for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
            doc_ids = batch["doc_id"][chunk]
            serialized = encoder.serialize(batch["text"][chunk])
            shards = np.searchsorted(
                upper_bounds, doc_ids.fill_null(-(2**63)).to_numpy()
            ).astype(np.int32)
            n_tokens = (
                np.array(list(map(len, serialized)))
                // np.dtype(encoder.id_type).itemsize
            )
            frames = list(map(compress, serialized))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "shard": shards,
                    "n_tokens": n_tokens,
                    "frame": frames,
                }
            )


def _write_shards(
    uri: str, header: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write sorted frames to one file per shard, and yield their index rows."""
    parts = (
        batch[a:b]
        for batch in batches
        for a, b in pairwise(find_run_boundaries(batch["shard"].to_numpy()))
    )
    for shard, shard_parts in groupby(parts, lambda part: part["shard"][0].as_py()):
        filename = f"shard-{shard:06d}-{uuid.uuid4().hex}.bin"
        fs, path = _resolve_uri(f"{uri}/{filename}")
        with fs.open_output_stream(path, compression=None) as file:
            n_bytes, n_tokens = file.write(header), 0
            for part in shard_parts:
                frames, token_counts = (
                    RaggedArray.of_bytes(part["frame"]),
                    part["n_tokens"].to_numpy(),
                )
                locations = {
                    "file": pa.repeat(filename, len(part)),
                    "offset": n_bytes + frames.offsets[:-1],
                    "length": frames.sizes,
                    "first_token": n_tokens + np.cumsum(token_counts) - token_counts,
                }
                n_bytes, n_tokens = (
                    n_bytes + file.write(frames.values),
                    n_tokens + token_counts.sum(),
                )
                yield pa.record_batch(
                    {column: part[column] for column in ("doc_id", "shard", "n_tokens")}
                    | locations
                )


def _read_frames(
    uri: str,
    dictionary: bytes,
    id_type: str,
    shard_starts: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    header = _build_header(dictionary)
    for filename, runs in groupby(
        _group_adjacent_frames(batches), lambda run: run["file"][0].as_py()
    ):
        fs, path = _resolve_uri(f"{uri}/{filename}")
        with fs.open_input_file(path) as file:
            if file.read(len(header)) != header:
                raise ValueError(
                    f"{filename} was not written with this store's dictionary."
                )
            for run in runs:
                lengths = run["length"].to_numpy()
                data = file.read_at(lengths.sum(), run["offset"][0].as_py())
                frames = RaggedArray.of_sizes(np.frombuffer(data, np.uint8), lengths)
                ids = (
                    np.frombuffer(decompress(frame), id_type) for frame in frames.rows()
                )
                starts = (
                    shard_starts[run["shard"].to_numpy()]
                    + run["first_token"].to_numpy()
                )
                uint32_ids = [row.astype("<u4").tobytes() for row in ids]
                yield pa.record_batch(
                    {"doc_id": run["doc_id"], "start": starts, "ids": uint32_ids}
                )


def _group_adjacent_frames(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group index rows into size-limited runs whose frames are contiguous within one file."""
    for batch in batches:
        shards, offsets, lengths = (
            batch[name].to_numpy() for name in ("shard", "offset", "length")
        )
        bounds = (
            np.flatnonzero(
                (shards[1:] != shards[:-1]) | (offsets[1:] != (offsets + lengths)[:-1])
            )
            + 1
        )
        for start, stop in pairwise([0, *bounds, len(batch)]):
            yield from (
                batch[start:stop][chunk]
                for chunk in chunk_by_size(lengths[start:stop], _READ_BYTES)
            )


def _read_index(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{uri}/index")


def _build_header(dictionary: bytes) -> bytes:
    return MAGIC + hashlib.sha256(dictionary).digest()


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(re.sub("^file:/+", "/", re.sub("^s3[an]:", "s3:", uri)))


def _write_bytes(uri: str, content: bytes) -> None:
    fs, path = _resolve_uri(uri)
    fs.create_dir(path.rpartition("/")[0])
    with fs.open_output_stream(path, compression=None) as file:
        file.write(content)


def _read_bytes(uri: str) -> bytes:
    fs, path = _resolve_uri(uri)
    with fs.open_input_file(path) as file:
        return file.read()
