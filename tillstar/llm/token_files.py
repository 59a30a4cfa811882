"""Write a corpus as flat files of token ids that a training job can memory-map.

A folder holds the documents in ascending ``doc_id`` order. Each shard consists of three little-endian files:

- ``NAME.ids``: the concatenated token ids, as uint16 if the vocabulary fits and uint32 otherwise;
- ``NAME.offsets``: the start offset of each document, plus the end offset of the last one, as uint64;
- ``NAME.docs``: each ``doc_id`` as int64. Documents with a null id come last and have no entry.

The Parquet table ``manifest`` lists the shards, each with its ``base``: the token count of all preceding shards.
Every task attempt writes under a unique name and the manifest is written last, so files left by a failed or
speculative attempt are never read.
"""

from __future__ import annotations

import itertools
import math
import re
import uuid
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.arrays import slice_by_cost
from tillstar.llm.documents import doc_id, valid_utf8_text
from tillstar.llm.steps import store
from tillstar.llm.texts import text_slices
from tillstar.llm.tokenizing import TextEncoder
from tillstar.operators.joins import repartition_for_fanout
from tillstar.operators.ordering import running_totals
from tillstar.sources.files import Folder

_SHARD_SCHEMA = (
    "shard bigint, name string, id_type string, documents bigint, tokens bigint"
)
_TEXT_BYTES_PER_BATCH = 4 << 20
_IDS_PER_BATCH = 1 << 20


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^(file:)?/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class TokenShard(NamedTuple):
    """A shard's arrays, usable without Spark. Document ``i`` is ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray

    @classmethod
    def open(cls, folder: str, name: str, id_type: str) -> TokenShard:
        """Memory-map the shard's files, or read them in full if they are not on a mounted file system."""
        filesystem, path = _resolve_filesystem(folder)

        def load_array(suffix: str, dtype: str) -> np.ndarray:
            with filesystem.open_input_file(f"{path}/{name}.{suffix}") as file:
                return np.frombuffer(file.read_buffer(), dtype)

        return cls(
            load_array("ids", id_type),
            load_array("offsets", "<u8").astype(np.int64),
            load_array("docs", "<i8"),
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    text_bytes_per_shard: int = 128 << 20,
) -> None:
    """Tokenize each document in full, append ``end_id``, and write the shards to the new, shared folder ``path``.

    ``tokenizer_file`` is read only on the driver. Null or empty text is encoded as just ``end_id``. Rows with
    a duplicate or null ``doc_id`` are all written, ordered by a hash of their text. Empty input produces
    an empty manifest.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if "manifest" in folder.names():
        raise FileExistsError(f"{path} already holds token files")
    folder.create()
    uri = folder.qualified_path
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    id_type = (
        "<u2"
        if max(TextEncoder(tokenizer_json.value).highest_id, end_id) < 1 << 16
        else "<u4"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in itertools.islice(batches, 1):
            shard_id = first_batch["shard"][0].as_py()
            name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
            encoded = _encode_batches(
                itertools.chain([first_batch], batches),
                TextEncoder(tokenizer_json.value),
                end_id,
            )
            counts = _write_shard(encoded, f"{uri}/{name}", id_type)
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_id, "name": name, "id_type": id_type, **counts}]
            )

    texts = docs.select(
        doc_id(),
        valid_utf8_text().alias("text"),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    shards = store(
        # Including the source partition in the range key lets even identical rows be split across shards.
        texts.repartitionByRange(
            _shard_count(docs, text_bytes_per_shard), *sort_keys, "origin"
        )
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", F.spark_partition_id().alias("shard"))
        .mapInArrow(write_partition, _SHARD_SCHEMA)
    )
    totals = running_totals(shards, [], ["shard"], base=F.col("tokens"))
    totals.withColumn("base", F.col("base") - F.col("tokens")).write.parquet(
        f"{path}/manifest"
    )


def _shard_count(docs: DataFrame, text_bytes_per_shard: int) -> int:
    """Return the shard count for the target size, rounded up to a multiple of the default parallelism."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    text_bytes = docs.agg(F.sum(F.octet_length(valid_utf8_text()) + 1)).first()[0] or 1
    return parallelism * math.ceil(text_bytes / text_bytes_per_shard / parallelism)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[TokenShard]:
    for batch in batches:
        for row_slice in text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
            encoded = encoder.encode(batch["text"][row_slice])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
            yield TokenShard(
                ids,
                offsets + np.arange(len(offsets)),
                batch["doc_id"][row_slice].drop_null().to_numpy(),
            )


def _write_shard(
    chunks: Iterator[TokenShard], uri: str, id_type: str
) -> dict[str, int]:
    filesystem, path_prefix = _resolve_filesystem(uri)
    doc_count = token_count = 0
    with (
        filesystem.open_output_stream(f"{path_prefix}.ids") as ids_file,
        filesystem.open_output_stream(f"{path_prefix}.offsets") as offsets_file,
        filesystem.open_output_stream(f"{path_prefix}.docs") as doc_ids_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for chunk in chunks:
            ids_file.write(chunk.ids.astype(id_type))
            offsets_file.write((chunk.offsets[1:] + token_count).astype("<u8"))
            doc_ids_file.write(chunk.doc_ids.astype("<i8"))
            doc_count, token_count = doc_count + len(
                chunk.offsets
            ) - 1, token_count + len(chunk.ids)
    return {"documents": doc_count, "tokens": token_count}


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard: ``shard``, ``name``, ``id_type``, ``documents``, ``tokens`` and ``base``."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, base bigint").parquet(
        f"{path}/manifest"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values, regardless of the width stored in the files.
    """
    uri = Folder(spark, path).qualified_path

    def read_shards(
        manifest_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in manifest_batches:
            for entry in batch.to_pylist():
                yield from _iter_document_batches(
                    TokenShard.open(uri, entry["name"], entry["id_type"]), entry["base"]
                )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return repartition_for_fanout(read_manifest(spark, path), "shard").mapInArrow(
        read_shards, schema
    )


def _iter_document_batches(
    shard: TokenShard, base_offset: int
) -> Iterator[pa.RecordBatch]:
    lengths = np.diff(shard.offsets)
    doc_ids = pa.concat_arrays(
        [
            pa.array(shard.doc_ids),
            pa.nulls(len(lengths) - len(shard.doc_ids), pa.int64()),
        ]
    )
    for row_slice in slice_by_cost(lengths, _IDS_PER_BATCH):
        offsets = shard.offsets[row_slice.start : row_slice.stop + 1]
        buffers = (4 * (offsets - offsets[0])).astype(np.int32), shard.ids[
            offsets[0] : offsets[-1]
        ].astype("<u4")
        ids = pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
        )
        columns = {
            "doc_id": doc_ids[row_slice],
            "start": base_offset + offsets[:-1],
            "n_tokens": lengths[row_slice],
            "ids": ids,
        }
        yield pa.record_batch(columns)
