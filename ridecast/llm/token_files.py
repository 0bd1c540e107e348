"""Store a tokenized corpus in seekable files with random access to individual documents.

    FOLDER/shards/*.zst   documents in ascending order of ``doc_id``, one Zstandard frame each
    FOLDER/manifest       Parquet, one row per shard: file name, ``doc_id`` range and token offset

A frame holds little-endian token ids of two bytes, or four if the vocabulary requires it. A shard's
metadata is that width followed by the document ids, as 64-bit integers. Each task attempt writes
unique file names, and the manifest, which Spark commits, is the source of truth. A lost executor or
a speculative task can therefore leave an orphaned file, but cannot corrupt the corpus.
"""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.seekable import FrameReader, FrameWriter
from ridecast.llm.text import Ragged, chunk_slices, release_freed_memory
from ridecast.llm.token_encoder import TokenEncoder
from ridecast.operators.ranks import with_running_totals
from ridecast.sources import folders
from ridecast.sources.workspace import materialize, scratch_space

# Encoding uses more than ten times as much memory as the input text.
ENCODING_CHUNK_BYTES = 2**20
TOKENS_PER_BATCH = 2**20

_SHARD_SCHEMA = (
    "shard long, file string, first_id long, last_id long, documents long, tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
_FILES_PER_TASK = 2**20


@dataclass(frozen=True)
class ShardSettings:
    """Settings for writing token shards.

    ``end_id`` is appended to every document. Files roll over at ``shard_tokens`` tokens. Each task
    encodes about ``task_bytes`` of text; larger tasks get a higher encoder cache hit rate.
    """

    end_id: int = 0
    shard_tokens: int = 2**26
    task_bytes: int = 192 * 2**20
    level: int = 3


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    settings: ShardSettings = ShardSettings(),
) -> "TokenCorpus":
    """Tokenize each text in full and write the corpus to a folder that does not already have one.

    A null or empty text produces only the end id. Rows with a null ``doc_id`` cannot be ordered and
    are dropped. Rows with duplicate ids are all written, sorted by text. An empty table produces a
    corpus with no shards. Executors access the folder through PyArrow's file systems.
    """
    spark = docs.sparkSession
    corpus = TokenCorpus(spark, folder)
    if folders.exists(spark, corpus.manifest_path):
        raise FileExistsError(f"{folder} already holds a corpus")
    folders.make_folder(spark, f"{folder}/shards")
    tokenizer = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    uri = corpus.shard_uri

    def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _encode_documents(batches, tokenizer.value, settings)
        for shard, shard_docs in groupby(documents, itemgetter(0)):
            yield pa.RecordBatch.from_pylist(
                [_write_shard(uri, shard, shard_docs, settings.level)]
            )

    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, -(-text_bytes // settings.task_bytes)
    )
    # Including a text prefix in the range key lets a heavily skewed doc_id span partitions.
    ordered = texts.repartitionByRange(
        n_partitions, "doc_id", F.left("text", F.lit(64))
    )
    ordered = ordered.sortWithinPartitions("doc_id", "text")
    with scratch_space(spark):
        with_partition_id = ordered.withColumn("task", F.spark_partition_id())
        shards = materialize(with_partition_id.mapInArrow(write_shards, _SHARD_SCHEMA))
        with_totals = with_running_totals(shards, [], "shard", ["tokens"])
        start = (F.col("tokens_so_far") - F.col("tokens")).alias("start")
        with_totals.select(*shards.columns, start).write.parquet(corpus.manifest_path)
    tokenizer.destroy()
    return corpus


class TokenCorpus:
    """Reads a corpus written by ``write_token_files``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.manifest_path = f"{folder}/manifest"
        fs, shards_path = folders.resolve_hadoop_path(spark, f"{folder}/shards")
        uri = fs.makeQualified(shards_path).toUri()
        scheme = {"s3a": "s3"}.get(uri.getScheme(), uri.getScheme())
        self.shard_uri = f"{scheme}://{uri.getAuthority() or ''}{quote(uri.getPath())}"

    def manifest(self) -> DataFrame:
        """Return one row per shard. ``start`` is the shard's token offset in the corpus."""
        return self._spark.read.parquet(self.manifest_path)

    def read(
        self, doc_ids: Iterable[int] | None = None, with_ids: bool = True
    ) -> DataFrame:
        """Read all documents, or only ``doc_ids`` without reading or decompressing the others.

        Columns: ``doc_id``; ``start``, the document's token offset in the corpus; ``n_tokens``;
        ``ids_crc32``, over the ids as little-endian 32-bit integers; and ``ids`` if ``with_ids``.
        A corrupt frame fails the job.
        """
        shards, requested_ids = self.manifest(), None
        if doc_ids is not None:
            requested_ids = np.unique(np.fromiter(doc_ids, np.int64))
        read_shards = partial(
            _read_shards, uri=self.shard_uri, wanted=requested_ids, with_ids=with_ids
        )
        schema = f"{_DOCUMENT_SCHEMA}, ids array<int>" if with_ids else _DOCUMENT_SCHEMA
        return shards.repartition(max(shards.count(), 1)).mapInArrow(
            read_shards, schema
        )


def _encode_documents(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, settings: ShardSettings
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(shard, doc_id, token_ids)`` for each document in a partition."""
    encoder, token_offset = None, 0
    for batch in batches:
        encoder = encoder or TokenEncoder(tokenizer_json)
        id_dtype = (
            "<u2" if max(encoder.id_count - 1, settings.end_id) < 2**16 else "<u4"
        )
        first_shard = batch["task"][0].as_py() * _FILES_PER_TASK
        for rows in chunk_slices(batch["text"], ENCODING_CHUNK_BYTES):
            release_freed_memory()
            encoded = encoder.encode(batch["text"][rows])
            terminated = encoded.like(encoded.values.astype(id_dtype)).ended_with(
                settings.end_id
            )
            for doc_id, ids in zip(batch["doc_id"][rows].to_pylist(), terminated):
                yield first_shard + token_offset // settings.shard_tokens, doc_id, ids
                token_offset += len(ids)
    del encoder
    release_freed_memory()


def _write_shard(uri: str, shard: int, documents: Iterable[tuple], level: int) -> dict:
    fs, folder = FileSystem.from_uri(uri)
    filename = f"{shard:013d}-{uuid.uuid4().hex}.zst"
    doc_ids, n_tokens = [], 0
    with fs.open_output_stream(
        f"{folder}/{filename}", compression=None, buffer_size=2**20
    ) as file:
        writer = FrameWriter(file, level)
        for _, doc_id, ids in documents:
            writer.add(ids.tobytes())
            doc_ids.append(doc_id)
            n_tokens += len(ids)
        writer.finish(np.array([ids.itemsize, *doc_ids], "<i8").tobytes())
    return {
        "shard": shard,
        "file": filename,
        "first_id": doc_ids[0],
        "last_id": doc_ids[-1],
        "documents": len(doc_ids),
        "tokens": n_tokens,
    }


def _read_shards(
    batches: Iterable[pa.RecordBatch],
    uri: str,
    wanted: np.ndarray | None,
    with_ids: bool,
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for shard in (row for batch in batches for row in batch.to_pylist()):
        if wanted is None or np.any(
            (wanted >= shard["first_id"]) & (wanted <= shard["last_id"])
        ):
            with fs.open_input_file(f"{folder}/{shard['file']}") as file:
                yield from _read_shard(
                    FrameReader(file), shard["start"], wanted, with_ids
                )


def _read_shard(
    reader: FrameReader, token_offset: int, wanted: np.ndarray | None, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    metadata = np.frombuffer(reader.metadata(), "<i8")
    width, doc_ids = int(metadata[0]), metadata[1:]
    lengths = reader.plain_sizes // width
    starts = token_offset + np.cumsum(lengths) - lengths
    selected = (
        np.arange(len(doc_ids))
        if wanted is None
        else np.flatnonzero(np.isin(doc_ids, wanted))
    )
    splits = (
        np.flatnonzero(np.diff(np.cumsum(lengths[selected]) // TOKENS_PER_BATCH)) + 1
    )
    for indices in filter(len, np.split(selected, splits)):
        id_arrays = [
            np.frombuffer(reader.content(i), f"<u{width}").astype("<i4")
            for i in indices
        ]
        columns = {
            "doc_id": doc_ids[indices],
            "start": starts[indices],
            "n_tokens": lengths[indices],
            "ids_crc32": [zlib.crc32(ids) for ids in id_arrays],
        }
        if with_ids:
            columns["ids"] = Ragged.with_lengths(
                np.concatenate(id_arrays), lengths[indices]
            ).to_lists()
        yield pa.record_batch(columns)
