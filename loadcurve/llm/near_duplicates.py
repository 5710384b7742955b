"""Near-duplicate join: texts whose five-word shingles have a Jaccard similarity of 0.8 or more.

Texts with equal shingle sets are one node. MinHash bands bring nodes together that may
be similar; inside such a neighbourhood, pairs are compared MinHash by MinHash and
dropped as soon as the posterior probability of reaching the threshold is negligible.
The rest is compared exactly. Only sums and a spanning forest leave a task, never the
pairs, so a large group of copies costs comparisons but no rows.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.common import map_batches, slices, stored
from loadcurve.llm.words import hash_words, mix, text_bytes, windows
from loadcurve.session import ship_package

WIDTH, THRESHOLD = 5, 0.8
#: A pair at the threshold shares a band with probability 0.9993.
BANDS, BAND_ROWS = 24, 6
#: A pair is dropped when its posterior probability of reaching the threshold is below this.
TOLERANCE = 1e-6
#: MinHash values compared between two prunings; nodes of a neighbourhood compared in one task; nodes per task otherwise.
STEP, BLOCK, CELL_ROWS = 16, 256, 500
_TEXT_SLICE = 1 << 20


def shingles(texts: pa.Array, width: int = WIDTH) -> list[np.ndarray]:
    """The sorted set of shingle hashes of each text; shorter texts are one shingle, empty ones have none."""
    out = []
    for i, j in slices(np.diff(text_bytes(texts)[1]).tolist(), _TEXT_SLICE):
        hashes, first = windows(*hash_words(*text_bytes(texts[i:j])), width)
        out += [np.unique(hashes[a:b]) for a, b in zip(first, first[1:], strict=False)]
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The MinHash values of each non-empty set, one row each."""
    draw = np.random.default_rng(5)
    factors = draw.integers(0, 1 << 31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(values * a + b, starts) for a, b in zip(factors, shifts, strict=True)], axis=1)


def _bands(signature: np.ndarray) -> np.ndarray:
    """A 64-bit bucket for each band of each row."""
    parts = signature.reshape(len(signature), BANDS, BAND_ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(BAND_ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return key.view(np.int64)


@lru_cache(1)
def fewest_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """For n compared MinHash values, the fewest matches with which a pair is kept.

    With a uniform prior, the probability that the similarity reaches the threshold is
    that of at most m successes in n + 1 draws at the threshold.
    """
    least = []
    for n in range(BANDS * BAND_ROWS + 1):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return least


def similar_pairs(left: np.ndarray, right: np.ndarray, sets_left: list, sets_right: list, same: bool,
                  threshold: float = THRESHOLD) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs whose sets reach the threshold; ``same`` compares a block with itself, each pair once."""
    least = fewest_matches()
    matches = np.zeros((len(left), len(right)), np.int16)
    for k in range(STEP):
        matches += left[:, k, None] == right[None, :, k]
    alive = matches >= least[STEP]
    i, j = np.nonzero(np.triu(alive, 1) if same else alive)
    found = matches[i, j].astype(np.int64)
    for k in range(STEP, left.shape[1], STEP):
        found += (left[i, k : k + STEP] == right[j, k : k + STEP]).sum(axis=1)
        keep = found >= least[k + STEP]
        i, j, found = i[keep], j[keep], found[keep]
    if not len(i):
        return i, j
    # Exact similarity, one left set against all its candidates at a time.
    vocabulary = np.unique(np.concatenate([sets_left[x] for x in np.unique(i)]))
    marked = np.zeros(len(vocabulary) + 1, bool)
    places = {y: np.where(vocabulary[np.minimum(at := np.searchsorted(vocabulary, sets_right[y]), len(vocabulary) - 1)] == sets_right[y],
                          at, len(vocabulary)) for y in np.unique(j).tolist()}
    cuts = np.flatnonzero(np.diff(i, prepend=-1))
    keep = np.zeros(len(i), bool)
    for a, b in zip(cuts, [*cuts[1:], len(i)], strict=True):
        own = np.searchsorted(vocabulary, sets_left[i[a]])
        marked[own] = True
        sizes = np.array([len(places[y]) for y in j[a:b].tolist()])
        shared = np.add.reduceat(marked[np.concatenate([places[y] for y in j[a:b].tolist()])].astype(np.int64),
                                 np.cumsum(sizes) - sizes)
        keep[a:b] = shared >= threshold * (len(own) + sizes - shared) - 1e-9
        marked[own] = False
    return i[keep], j[keep]


def _compare(rows: pa.Table) -> pa.Table:
    """Links within the blocks of one cell: for each node their number, and one node it hangs together with."""
    columns = {c: rows[c].to_numpy() for c in ("root", "low", "high", "block", "node", "copies")}
    signature = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint32).reshape(len(rows), -1)
    sets = shingles(rows["text"].combine_chunks())
    order = np.lexsort([columns[c] for c in ("node", "block", "high", "low", "root")])
    keys = np.stack([columns[c][order] for c in ("root", "low", "high")])
    cuts = np.flatnonzero(np.concatenate([[True], (np.diff(keys) != 0).any(axis=0)]))
    out = []
    for a, b in zip(cuts, [*cuts[1:], len(order)], strict=True):
        at = order[a:b]
        same = columns["low"][at[0]] == columns["high"][at[0]]
        split = len(at) if same else int((columns["block"][at] == columns["low"][at[0]]).sum())
        left, right = (at, at) if same else (at[:split], at[split:])
        if not len(left) or not len(right):
            continue
        i, j = similar_pairs(signature[left], signature[right], [sets[x] for x in left], [sets[x] for x in right], same)
        links: dict[int, int] = {}
        parent: dict[int, int] = {}

        def top(x: int, parent: dict[int, int] = parent) -> int:
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for x, y in zip(left[i].tolist(), right[j].tolist(), strict=True):
            links[x] = links.get(x, 0) + int(columns["copies"][y])
            links[y] = links.get(y, 0) + int(columns["copies"][x])
            parent[top(x)] = top(y)
        out += [(int(columns["node"][x]), int(columns["node"][top(x)]), n) for x, n in links.items()]
    nodes, tops, counts = zip(*out, strict=True) if out else ((), (), ())
    return pa.table({"a": pa.array(nodes, pa.int64()), "b": pa.array(tops, pa.int64()), "links": pa.array(counts, pa.int64())})


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node ``root`` of its connected component, for all nodes of ``edges`` (a, b).

    Alternately hangs every node's larger neighbours, then its smaller ones, on its
    smallest neighbour, until nothing changes.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(smallest, "a")
        edges = stored(joined.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                       .select("e.*").where("a != b").distinct(), "edges")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` in a struct ``doc``, with their class of near-duplicates.

    ``class_id`` is the smallest doc_id of the class, ``first`` is true for one document
    of each class, and ``n_links`` counts the other documents at or above the threshold,
    copies included. Classes are connected through such links. One row per input row;
    texts that differ only in case, punctuation or spacing are copies; texts of under
    five words are compared whole; texts without words, NULLs among them, stay alone.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def sketch(batch: pa.RecordBatch) -> pa.Table:
        texts = batch.column(2)
        digests: list[bytes | None] = [None] * len(texts)
        signs: list[bytes | None] = [None] * len(texts)
        buckets: list[np.ndarray | None] = [None] * len(texts)
        for i, j in slices(np.diff(text_bytes(texts)[1]).tolist(), _TEXT_SLICE):
            sets = shingles(texts[i:j])
            full = [k for k, s in enumerate(sets) if len(s)]
            if full:
                signature = signatures([sets[k] for k in full])
                for k, own, bands in zip(full, signature, _bands(signature), strict=True):
                    digests[i + k] = hashlib.blake2b(sets[k].tobytes(), digest_size=16).digest()
                    signs[i + k], buckets[i + k] = own.tobytes(), bands
        return pa.table([*batch.columns, pa.array(digests, pa.binary()), pa.array(signs, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                        ["row", "doc", "text", "digest", "signature", "bands"])

    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), others.alias("doc"), F.col("text").cast("string"))
    texts = stored(map_batches(
        numbered, f"row bigint, doc {numbered.schema['doc'].dataType.simpleString()}, text string, digest binary, "
                  "signature binary, bands array<bigint>", sketch), "sketches")
    nodes = stored(texts.where("digest is not null").groupBy("digest").agg(
        F.min("row").alias("node"), F.min("doc.doc_id").alias("class_id"), F.count("*").alias("copies")), "nodes")

    banded = texts.select(F.col("row").alias("node"), "bands").join(nodes.select("node"), "node", "left_semi")
    banded = banded.select("node", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    near = components(banded.join(shared, "bucket").select(F.col("node").alias("a"), "b"))

    near = stored(near, "neighbourhoods")
    blocks = near.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = near.join(blocks, "root").join(nodes.select("node", "copies"), "node")
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    members = members.join(texts.select(F.col("row").alias("node"), "text", "signature"), "node")
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    members = members.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    cells = max(1, near.count() // CELL_ROWS)
    cell = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(cells))).otherwise(F.xxhash64("root", "low", "high"))
    links = stored(members.select("root", "low", "high", "block", "node", "copies", "signature", "text", cell.alias("cell"))
                   .groupBy("cell").applyInArrow(_compare, "a bigint, b bigint, links bigint"), "links")

    classes = components(links.select("a", "b"))
    named = nodes.join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    labels = named.groupBy("root").agg(F.min("class_id").alias("class_id"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = named.drop("class_id").join(labels, "root").join(counts, "node", "left")
    result = texts.select("row", "doc", "text", "digest").join(named, "digest", "left")
    return result.select(
        "doc", "text", F.coalesce("class_id", "doc.doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("bigint").alias("n_links"),
        _first(F.col("row"), F.col("root")).alias("first"))


def _first(row: Column, root: Column) -> Column:
    """Whether a row stands for its class: the root is the smallest row of its component."""
    return F.coalesce(row == root, F.lit(True))
