"""Best-fit packing of documents into training sequences of a fixed number of tokens.

Hierarchical residual packing: groups of items are packed on their own by best fit,
nearly full sequences are done, and the underfull ones become items of fewer, merged
groups, round after round. Only lengths are packed; ids stay where they are.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.common import map_batches, slices, stored, whole_text
from loadcurve.llm.encoding import word_encoder

#: Items or underfull sequences that one task packs; tokens a finished sequence may lack; groups merged into one.
GROUP_ROWS = 50_000
NEARLY_FULL = 8
MERGED_GROUPS = 4
_TEXT_SLICE = 4 << 20


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The documents' ids, each with ``end_id`` behind it, as pieces of at most ``capacity`` ids.

    Only longer documents are cut, and then the first piece is the short one. NULL text
    is empty text: one piece holding the end id. Returns doc_id, piece, start, length and
    the checksum of the piece's ids as little-endian unsigned 32-bit integers.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        rows = []
        for i, j in slices([len(t) for t in texts], _TEXT_SLICE):
            for key, ids in zip(keys[i:j], word_encoder(tokenizer).encode(texts[i:j]), strict=True):
                ids += end
                n = len(ids) // 4
                first = (n - 1) % capacity + 1
                starts = [0, *range(first, n, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n], strict=True)):
                    rows.append((key, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
        columns = zip(*rows, strict=True)
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          ["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text")),
                       "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint", cut)


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indexes of the items in each bin: longest first, each into the bin it fills best."""
    bins: list[list[int]] = []
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit s is set if a bin with space s exists
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[i]
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            at = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
            bins[at].append(i)
        else:
            space, at = capacity, len(bins)
            bins.append([i])
        by_space[space - size].append(at)
        spaces |= 1 << (space - size)
    return bins


def pack(items: DataFrame, capacity: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to items that have a ``length`` of 1 to ``capacity``.

    Every row is placed once; rows of one sequence lie without gaps from offset 0. Equal
    rows are separate items. An empty table gives an empty result. The last round ends
    when one group is left or merging groups no longer fills sequences, so no task ever
    holds more than about ``group_rows`` underfull sequences.
    """
    names = items.columns
    bins = items.select(F.col("length").cast("bigint").alias("fill"), F.array(F.struct("*")).alias("members"))
    done = [bins.where(F.col("fill") >= capacity)]
    rest = bins.where(F.col("fill") < capacity)
    schema = "fill bigint, members " + bins.schema["members"].dataType.simpleString()

    def merge(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        fill = group["fill"].to_numpy()
        placed = best_fit(fill.tolist(), capacity)
        order = np.array([i for b in placed for i in b])
        cuts = np.concatenate([[0], np.cumsum([len(b) for b in placed])])
        members = group["members"].combine_chunks().take(pa.array(order))
        ends = np.concatenate([[0], np.cumsum(members.value_lengths().to_numpy())])
        flat = members.flatten()
        rows = pa.StructArray.from_arrays([flat.field(i) for i in range(len(names))], names)  # with columns that may be NULL
        lists = pa.ListArray.from_arrays(pa.array(ends[cuts], pa.int32()), rows)
        return pa.table({"fill": np.add.reduceat(fill[order], cuts[:-1]), "members": lists})

    rows, groups = rest.count(), None
    while rows:
        least = math.ceil(rows / group_rows)
        groups = least if groups is None else max(least, groups // MERGED_GROUPS, 1)
        spread = F.pmod(F.xxhash64("fill", F.col("members")[0]), F.lit(groups))
        packed = stored(rest.withColumn("group", spread).groupBy("group").applyInArrow(
            lambda table: merge(table.select(["fill", "members"])), schema), "packing")
        nearly = F.col("fill") >= capacity - NEARLY_FULL
        left = packed.where(~nearly).count()
        if groups == 1 or left > 0.98 * rows:
            done.append(packed)
            break
        done.append(packed.where(nearly))
        rest, rows = packed.where(~nearly), left
    sequences = done[0]
    for more in done[1:]:
        sequences = sequences.unionByName(more)

    def unpack(batch: pa.RecordBatch) -> pa.Table:
        members = batch.column(1)
        flat = members.flatten()
        counts = members.value_lengths().to_numpy()
        lengths = flat.field(names.index("length")).to_numpy(zero_copy_only=False).astype(np.int64)
        before = np.cumsum(lengths) - lengths
        firsts = np.cumsum(counts) - counts
        columns = {name: flat.field(i) for i, name in enumerate(names)}
        columns["sequence_id"] = np.repeat(batch.column(0).to_numpy(), counts)
        columns["offset"] = before - np.repeat(before[firsts], counts)
        return pa.table(columns)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)
    numbered = sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    return map_batches(numbered, f"{fields}, sequence_id bigint, offset bigint", unpack)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack all their ids into sequences of ``capacity``."""
    return pack(stored(token_pieces(docs, tokenizer, end_id, capacity), "pieces"), capacity)
