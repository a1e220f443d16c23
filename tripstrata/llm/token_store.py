"""On-disk token id storage, compressed per document with a shared Zstandard dictionary.

Directory layout:

    dictionary.zdict   trained on the serialized ids of short documents, which compress poorly on their own
    shards/*.bin       a magic number, the dictionary's SHA-256, then one frame per document, sorted by doc_id
    index/             Parquet, one row per document: shard file, byte offset, byte length and token count
    manifest.json      dictionary and tokenizer hashes, the token id dtype, and each shard's starting token offset

Each task attempt writes a uniquely named shard file, and only files referenced by the committed index belong
to the store, so failed or retried tasks are safe. The manifest is written last and marks the store as complete.
"""

import hashlib
import json
import math
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from tripstrata import filesystem
from tripstrata.llm.batches import (
    as_binary,
    split_batches,
    split_balanced_ranges,
    limit_arrow_batch_size,
    lengths_to_offsets,
    sanitize_text,
)
from tripstrata.llm.sampling import bounded_sample
from tripstrata.llm.tokenizing import (
    ENCODER_BATCH_BYTES,
    ID_TYPE,
    Encoder,
    read_tokenizer,
)

_MAGIC = b"TOKZSTD1"
_FRAME_SCHEMA = "shard int, doc_id long, n_tokens long, frame binary"
_INDEX_SCHEMA = "doc_id long, shard int, file string, offset long, n_bytes long, n_tokens long, start_in_shard long"
# Longer documents gain little from a shared dictionary.
_SHORT_DOCUMENT_BYTES = 8192
_MIN_TRAINING_SAMPLES = 16
_SAMPLED_IDS_PER_SHARD = 32
_TOKENS_PER_BATCH = 2**21


@dataclass(frozen=True)
class Manifest:
    dictionary_sha256: str
    tokenizer_sha256: str
    id_type: str
    end_id: int
    n_documents: int
    n_tokens: int
    shard_starts: list[int]


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    documents_per_shard: int = 50_000,
    dictionary_bytes: int = 2**16,
    dictionary_sample_size: int = 2_000,
    level: int = 3,
) -> Manifest:
    """Tokenize each document's full `text`, append `end_id`, and write the token ids sorted by `doc_id`.

    The dictionary is trained on at most `dictionary_sample_size` short documents. Texts are tokenized once, and
    only the compressed frames are shuffled. `folder` must be new or empty, on storage that pyarrow can access
    from every executor: a shared mount, HDFS, S3 or GCS.

    Each text is stored as one frame regardless of length, and a null or empty text as `end_id` only. Null `doc_id`
    values sort first. Rows with duplicate ids are all kept, ordered by frame bytes. Empty input gives an empty store.
    """
    spark = documents.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    if filesystem.glob_paths(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    texts = limit_arrow_batch_size(
        documents.select(col("doc_id").cast("long"), sanitize_text())
    )
    tokenizer_json = read_tokenizer(tokenizer_path)
    encoder = Encoder(tokenizer_json, end_id)
    id_type = "<u2" if encoder.largest_id < 2**16 else "<u4"
    sample = bounded_sample(
        texts.filter(octet_length("text") <= _SHORT_DOCUMENT_BYTES),
        dictionary_sample_size,
    )
    ids, offsets = encoder.encode(sample.toArrow()["text"].combine_chunks())
    dictionary = _train_dictionary(
        as_binary(ids.astype(id_type), offsets).to_pylist(), dictionary_bytes, level
    )
    _write_file(f"{folder}/dictionary.zdict", dictionary)

    n_documents = texts.count()
    n_shards = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_documents / documents_per_shard),
    )
    bounds = _compute_shard_bounds(texts, n_shards)

    def encode_and_compress(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json, end_id)
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            level, compression_dict, write_checksum=True, write_dict_id=False
        )
        for batch in split_batches(batches, ENCODER_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            frames = [
                compressor.compress(document)
                for document in np.split(ids.astype(id_type), offsets[1:-1])
            ]
            shards = np.searchsorted(
                bounds, batch["doc_id"].fill_null(-(2**63)).to_numpy()
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "shard": shards,
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "frame": frames,
                }
            )

    sharded_frames = texts.mapInArrow(
        encode_and_compress, _FRAME_SCHEMA
    ).repartitionById(len(bounds) + 1, "shard")
    write_shard = partial(_write_shard, folder, _build_header(dictionary))
    sharded_frames.sortWithinPartitions("doc_id", "frame").mapInArrow(
        write_shard, _INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")

    tokens_by_shard = dict(
        _read_index(spark, folder).groupBy("shard").agg(F.sum("n_tokens")).collect()
    )
    *shard_starts, n_tokens = lengths_to_offsets(
        [tokens_by_shard.get(shard, 0) for shard in range(len(bounds) + 1)]
    ).tolist()
    hashes = (
        hashlib.sha256(content).hexdigest()
        for content in (dictionary, tokenizer_json.encode())
    )
    manifest = Manifest(*hashes, id_type, end_id, n_documents, n_tokens, shard_starts)
    _write_file(f"{folder}/manifest.json", json.dumps(asdict(manifest)).encode())
    return manifest


def read_token_store(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read the stored documents as `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `where` filters the index on `doc_id` or `n_tokens`, so only matching frames are read. `ids` are
    little-endian 32-bit integers. A corrupt frame, or a shard written with a different dictionary, raises an error.
    """
    folder = filesystem.qualify_path(spark, folder)
    manifest = Manifest(**json.loads(_read_file(f"{folder}/manifest.json")))
    dictionary = _read_file(f"{folder}/dictionary.zdict")
    if hashlib.sha256(dictionary).hexdigest() != manifest.dictionary_sha256:
        raise ValueError(f"{folder} was written with another dictionary")
    index = _read_index(spark, folder).filter(lit(True) if where is None else where)
    sharded_index = index.repartitionById(
        len(manifest.shard_starts), "shard"
    ).sortWithinPartitions("shard", "offset")
    read_documents = partial(_read_documents, folder, manifest, dictionary)
    return sharded_index.mapInArrow(
        read_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    """Train a Zstandard dictionary, or use the samples as a raw-content dictionary if there is too little data."""
    if len(samples) < _MIN_TRAINING_SAMPLES or sum(map(len, samples)) <= size:
        return bytes(8) + b"".join(samples)[:size]
    return zstandard.train_dictionary(size, samples, k=64, d=6, level=level).as_bytes()


def _compute_shard_bounds(texts: DataFrame, n_shards: int) -> np.ndarray:
    """Return the inclusive upper `doc_id` bound of every shard except the last.

    Spark's range partitioning would tokenize every text just to sample the bounds.
    """
    doc_ids = bounded_sample(
        texts.select("doc_id").dropna(), _SAMPLED_IDS_PER_SHARD * n_shards
    ).toArrow()["doc_id"]
    doc_ids = np.sort(doc_ids.to_numpy())
    return (
        np.unique(doc_ids[np.arange(1, n_shards) * len(doc_ids) // n_shards])
        if len(doc_ids)
        else doc_ids
    )


def _write_shard(
    folder: str, header: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream the sorted frames of one shard to a new file and yield their index rows."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard_file = f"shards/{first_batch['shard'][0].as_py():06d}-{uuid.uuid4().hex}.bin"
    byte_offset, token_offset = len(header), 0
    with _open_output_stream(f"{folder}/{shard_file}") as file:
        file.write(header)
        for batch in chain([first_batch], batches):
            sizes = [file.write(frame.as_buffer()) for frame in batch["frame"]]
            byte_offsets, token_offsets = byte_offset + lengths_to_offsets(
                sizes
            ), token_offset + lengths_to_offsets(batch["n_tokens"].to_numpy())
            byte_offset, token_offset = byte_offsets[-1], token_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "file": pa.repeat(shard_file, len(batch)),
                    "offset": byte_offsets[:-1],
                    "n_bytes": sizes,
                    "n_tokens": batch["n_tokens"],
                    "start_in_shard": token_offsets[:-1],
                }
            )


def _read_documents(
    folder: str,
    manifest: Manifest,
    dictionary: bytes,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    header = _build_header(dictionary)
    shard_starts = np.array(manifest.shard_starts)
    for batch in batches:
        for start, end in split_balanced_ranges(
            batch["n_tokens"].to_numpy(), _TOKENS_PER_BATCH
        ):
            entries = batch.slice(start, end - start)
            frames = _read_frames(folder, header, entries)
            documents = [
                np.frombuffer(decompressor.decompress(frame), manifest.id_type)
                for frame in frames
            ]
            offsets = lengths_to_offsets([len(ids) for ids in documents])
            yield pa.record_batch(
                {
                    "doc_id": entries["doc_id"],
                    "start": shard_starts[entries["shard"].to_numpy()]
                    + entries["start_in_shard"].to_numpy(),
                    "n_tokens": np.diff(offsets),
                    "ids": as_binary(np.concatenate(documents, dtype=ID_TYPE), offsets),
                }
            )


def _read_frames(
    folder: str, header: bytes, entries: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield the frames for sorted index entries, coalescing contiguous frames into a single read."""
    offsets = entries["offset"].to_numpy()
    sizes = entries["n_bytes"].to_numpy()
    shard_files = entries["file"].to_pylist()
    for shard_file, indices in groupby(range(len(entries)), shard_files.__getitem__):
        indices = np.fromiter(indices, np.int64)
        fs, path = _resolve_filesystem(f"{folder}/{shard_file}")
        with fs.open_input_file(path) as file:
            if file.read_at(len(header), 0) != header:
                raise ValueError(f"{shard_file} was written with another dictionary")
            gaps = np.flatnonzero(np.diff(offsets[indices]) != sizes[indices[:-1]])
            for run in np.split(indices, gaps + 1):
                frame_offsets = lengths_to_offsets(sizes[run])
                yield from np.split(
                    np.frombuffer(
                        file.read_at(frame_offsets[-1], offsets[run[0]]), np.uint8
                    ),
                    frame_offsets[1:-1],
                )


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def _build_header(dictionary: bytes) -> bytes:
    return _MAGIC + hashlib.sha256(dictionary).digest()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return FileSystem.from_uri(re.sub("^file:/+", "/", uri))
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _open_output_stream(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None, buffer_size=2**20)


def _write_file(uri: str, content: bytes) -> None:
    with _open_output_stream(uri) as file:
        file.write(content)


def _read_file(uri: str) -> bytes:
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_file(path) as file:
        return file.read()
