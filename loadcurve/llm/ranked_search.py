"""Ranked lexical search: the documents that best match the words of each query, exactly.

A document is a sparse vector of term scores, a query one of term weights, and a match
their inner product in whole numbers. Every task keeps blocks of documents in ball trees:
no document of a ball can score more than the query's product with the centre plus its
length times the radius. Balls are opened best first, until none can beat the matches
found so far.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.llm.common import map_batches, slices, stored, whole_text
from loadcurve.llm.words import hash_words, text_bytes
from loadcurve.session import ship_package

#: Bytes of query texts looked up in one pass over the documents; documents in a leaf.
BLOCK_BYTES = 1 << 18
LEAF_ROWS = 64
_TEXT_SLICE = 4 << 20


class Query(NamedTuple):
    """Terms of one query as places in the block's vocabulary, and how often each occurs."""

    item_id: str | None
    terms: np.ndarray
    counts: np.ndarray


def _queries(items: DataFrame) -> Iterator[tuple[np.ndarray, list[Query]]]:
    """The queries in blocks of bounded size, each with the sorted hashes of its terms."""
    block: list[tuple[str | None, str]] = []
    size = 0
    for row in items.select(F.col("item_id").cast("string"), whole_text().alias("text")).toLocalIterator():
        if block and size + len(row["text"]) > BLOCK_BYTES:
            yield _block(block)
            block, size = [], 0
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
    if block:
        yield _block(block)


def _block(items: list[tuple[str | None, str]]) -> tuple[np.ndarray, list[Query]]:
    words, first = hash_words(*text_bytes(pa.array([text for _, text in items], pa.string())))
    vocabulary, places = np.unique(words, return_inverse=True)
    return vocabulary, [Query(item, *np.unique(places[a:b], return_counts=True))
                        for (item, _), a, b in zip(items, first, first[1:], strict=False)]


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, n_terms (of the whole text) and the vocabulary's terms in it with their counts; texts without terms are left out."""

    def count(batch: pa.RecordBatch) -> pa.Table:
        out = []
        for i, j in slices(np.diff(text_bytes(batch.column(1))[1]).tolist(), _TEXT_SLICE):
            words, first = hash_words(*text_bytes(batch.column(1)[i:j]))
            at = np.minimum(np.searchsorted(vocabulary, words), max(0, len(vocabulary) - 1))
            known = vocabulary[at] == words if len(vocabulary) else np.zeros(len(words), bool)
            doc = np.repeat(np.arange(j - i), np.diff(first))[known]
            cells, counts = np.unique(doc * len(vocabulary) + at[known], return_counts=True)
            doc, term = np.divmod(cells, max(1, len(vocabulary)))
            ends = pa.array(np.searchsorted(doc, np.arange(j - i + 1)), pa.int32())
            out.append(pa.table({
                "doc_id": batch.column(0)[i:j], "n_terms": pa.array(np.diff(first), pa.int64()),
                "terms": pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())),
                "counts": pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))}))
        return pa.concat_tables(out)

    rows = docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
    return map_batches(rows, "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>", count).where("n_terms > 0")


class Vectors(NamedTuple):
    """Sparse rows on end: row i has the values from ``starts[i]`` to ``starts[i + 1]``; none is empty."""

    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = self.starts[rows + 1] - self.starts[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return Vectors(starts, self.terms[at], self.values[at])

    def dot(self, other: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * other[self.terms], self.starts[:-1])


class BallTree:
    """Balls of documents, each split between two documents far apart, down to leaves of ``LEAF_ROWS``."""

    def __init__(self, vectors: Vectors, keys: np.ndarray, width: int):
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.halves: list[tuple[int, int] | None] = []
        self.leaves: dict[int, tuple[np.ndarray, Vectors]] = {}
        lengths = np.add.reduceat(vectors.values.astype(float) ** 2, vectors.starts[:-1])
        waiting = [(np.arange(len(keys)), -1)]
        while waiting:
            rows, above = waiting.pop()
            own = vectors.take(rows)
            centre = np.bincount(own.terms, own.values, width) / len(rows)
            distance = self._distances(own, lengths[rows], centre)
            ball = len(self.radii)
            self.centres.append(centre)
            self.radii.append(float(distance.max()))
            self.halves.append(None)
            if above >= 0:
                self.halves[above] = (*(self.halves[above] or ()), ball)
            if len(rows) > LEAF_ROWS:
                one = self._distances(own, lengths[rows], self._dense(own, distance.argmax(), width))
                other = self._distances(own, lengths[rows], self._dense(own, one.argmax(), width))
                near = one < other
                if not 0 < near.sum() < len(rows):  # equal documents
                    near = np.arange(len(rows)) < len(rows) // 2
                waiting += [(rows[near], ball), (rows[~near], ball)]
            else:
                self.leaves[ball] = keys[rows], own
        self.by_term = np.array(self.centres).T.copy()
        self.spread = np.array(self.radii)

    @staticmethod
    def _dense(vectors: Vectors, row: int, width: int) -> np.ndarray:
        a, b = vectors.starts[row], vectors.starts[row + 1]
        out = np.zeros(width)
        out[vectors.terms[a:b]] = vectors.values[a:b]
        return out

    @staticmethod
    def _distances(vectors: Vectors, lengths: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Distances of the rows from a point, never too small: rounding is covered by a share of the squares."""
        point_length = point @ point
        squares = lengths - 2 * vectors.dot(point) + point_length
        return np.sqrt(np.maximum(squares, 0) + 1e-9 * (lengths + point_length))

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], most: int) -> None:
        """Add this tree's documents to ``best``, a heap of at most ``most`` pairs of score and negative key."""
        bounds = weights @ self.by_term[terms] + math.sqrt(float(weights @ weights)) * self.spread
        bounds = (bounds * (1 + 1e-9) + 1).tolist()
        dense = np.zeros(len(self.by_term), np.int64)
        dense[terms] = weights
        balls = [(-bounds[0], 0)]
        while balls:
            bound, ball = heapq.heappop(balls)
            if len(best) == most and -bound < best[0][0]:
                return
            if halves := self.halves[ball]:
                for half in halves:
                    heapq.heappush(balls, (-bounds[half], half))
                continue
            keys, vectors = self.leaves[ball]
            scores = vectors.dot(dense)
            for i in np.flatnonzero(scores >= max(1, best[0][0] if len(best) == most else 1)).tolist():
                match = int(scores[i]), -int(keys[i])
                if len(best) < most:
                    heapq.heappush(best, match)
                elif match > best[0]:
                    heapq.heapreplace(best, match)


def search_documents(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best documents of every row of ``items`` (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case.
    A term's weight falls with the number of documents that hold it, its score in a
    document rises with its count there and falls with the document's length. Documents
    with score 0 never match; equal scores rank by ascending doc_id, a NULL one last.
    Repeated rows are documents or queries of their own. NULL texts have no terms, and
    items without a match no rows. Queries are looked up in blocks of bounded size, one
    pass over the documents each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    results = [spark.createDataFrame([], "item_id string, rank int, doc_id bigint, score bigint")]
    results += [_search_block(docs, vocabulary, queries, most) for vocabulary, queries in _queries(items)]
    found = results.pop()
    for more in results:
        found = found.unionByName(more)
    return found.withColumn("item_id", F.col("item_id").cast(items.schema["item_id"].dataType))


def _search_block(docs: DataFrame, vocabulary: np.ndarray, queries: list[Query], most: int) -> DataFrame:
    counted = stored(term_counts(docs, vocabulary), "term-counts")
    n_docs, all_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # One row per term of the queries comes back.
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    weighted = [weight[q.terms] * q.counts for q in queries]
    last = (1 << 63) - 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            keys, lengths, terms, counts = (batch.column(c) for c in range(4))
            sizes = terms.value_lengths().to_numpy()
            if not sizes.sum():
                continue
            held = sizes > 0
            length = 100 - 25 + 25 * lengths.to_numpy() * n_docs // all_terms
            times = counts.flatten().to_numpy().astype(np.int64)
            values = 1_000_000_000 * times // (1000 * times + 12 * np.repeat(length, sizes))
            vectors = Vectors(np.concatenate([[0], np.cumsum(sizes[held])]), terms.flatten().to_numpy(), values)
            tree = BallTree(vectors, keys.fill_null(last).to_numpy()[held], len(vocabulary))
            for query, weights, own in zip(queries, weighted, best, strict=True):
                if len(weights):
                    tree.search(query.terms, weights, own, most)
        rows = [(i, None if key == -last else -key, score) for i, own in enumerate(best) for score, key in own]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["query", "doc_id", "score"])

    matches = counted.where("size(terms) > 0").mapInArrow(search, "query bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    names = docs.sparkSession.createDataFrame([(i, q.item_id) for i, q in enumerate(queries)], "query bigint, item_id string")
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")
