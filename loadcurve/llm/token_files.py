"""Token ids in flat binary files with 64-bit document offsets.

Layout of a data set: every shard has ``<shard>.ids``, the ids of its documents on
end as little-endian unsigned integers (16-bit if the vocabulary fits, else 32-bit),
and ``<shard>.idx``, three runs of 64-bit values: the n + 1 offsets of its n documents
within the shard, their keys, and 1 where the key is NULL. Documents ascend by key
within and across shards. A Parquet table of shards names the files that belong to the
data set, so files of lost or repeated tasks are never read; a shard's base, the number
of ids before it, is the prefix sum of the shards' sizes.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.llm.common import slices, whole_text
from loadcurve.llm.encoding import word_encoder
from loadcurve.session import ship_package

#: Bytes of text encoded at a time, and ids read at a time.
TEXT_SLICE = 4 << 20
READ_SLICE = 1 << 20

_SHARD = "shard int, path string, id_bytes int, n_docs bigint, n_tokens bigint"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path in it; local files are memory-mapped."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    if path.startswith("/"):
        return fs.LocalFileSystem(use_mmap=True), path
    return fs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the ids in key order; returns the table of shards.

    NULL text is empty text and gives the end id alone; NULL keys come first; rows with
    equal keys stay separate documents; an empty table gives no shard. Other columns are
    not read. ``folder`` is on storage that all executors share.
    """
    ship_package(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        kind = "<u2" if max(end_id + 1, encoder.tokenizer.get_vocab_size()) <= 1 << 16 else "<u4"
        system, root = file_system(folder)
        name = f"{root}/{uuid.uuid4().hex}"
        sizes, keys = [0], []
        out = None
        for batch in batches:
            texts = batch.column(1).to_pylist()
            keys += batch.column(0).to_pylist()
            for i, j in slices([len(t) for t in texts], TEXT_SLICE):
                if out is None:
                    system.create_dir(root, recursive=True)
                    out = system.open_output_stream(f"{name}.ids")
                for ids in encoder.encode(texts[i:j]):
                    ids = np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id)).astype(kind)
                    out.write(ids.tobytes())
                    sizes.append(len(ids))
        if out is None:
            return
        out.close()
        offsets = np.cumsum(sizes, dtype="<u8")
        with system.open_output_stream(f"{name}.idx") as index:
            index.write(offsets.tobytes())
            index.write(np.array([k or 0 for k in keys], "<i8").tobytes())
            index.write(np.array([k is None for k in keys], "<i8").tobytes())
        yield pa.RecordBatch.from_pylist(
            [{"shard": TaskContext.get().partitionId(), "path": name, "id_bytes": int(kind[-1]), "n_docs": len(keys),
              "n_tokens": int(offsets[-1])}],
            pa.schema([("shard", pa.int32()), ("path", pa.string()), ("id_bytes", pa.int32()), ("n_docs", pa.int64()),
                       ("n_tokens", pa.int64())]))

    ordered = docs.select(F.col(key).cast("bigint").alias("key"), whole_text(text).alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(write, _SHARD).write.parquet(f"{folder}/shards")
    return docs.sparkSession.read.schema(_SHARD).parquet(f"{folder}/shards")


def read_token_files(shards: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """One row per document, read back from the files: key, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it in the data set; ``ids_crc32`` is
    the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    ship_package(shards.sparkSession)
    # One row per shard, so this window stays small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    based = shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    tasks = max(1, int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            n, path = shard["n_docs"], f"{root}/{shard['path'].rsplit('/', 1)[-1]}"
            with system.open_input_file(f"{path}.idx") as index:
                values = np.frombuffer(index.read(), "<i8")
            offsets, keys, null = values[: n + 1], values[n + 1 : 2 * n + 1], values[2 * n + 1 :]
            with system.open_input_file(f"{path}.ids") as ids:
                for i, j in slices(np.diff(offsets).tolist(), READ_SLICE):
                    data = ids.read_at(int(offsets[j] - offsets[i]) * shard["id_bytes"], int(offsets[i]) * shard["id_bytes"])
                    wide = np.frombuffer(data, f"<u{shard['id_bytes']}").astype("<u4")
                    cuts = (offsets[i : j + 1] - offsets[i]).tolist()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[i:j], mask=null[i:j] != 0), pa.array(offsets[i:j] + shard["base"]),
                         pa.array(np.diff(offsets[i : j + 1])),
                         pa.array([zlib.crc32(wide[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)], pa.int64())],
                        [key, "start", "n_tokens", "ids_crc32"])

    return based.repartition(tasks).mapInArrow(read, f"{key} bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
