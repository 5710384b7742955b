"""Benchmark text in training documents, found through a positional inverted index.

The index is split by document: every task lists, for each benchmark word, where it
stands in the task's documents. A passage is looked up from its rarest word: the lists
of its words, shifted by their places in the passage, are intersected, so that only
places where all words stand in order are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.common import map_batches, slices, stored, whole_text
from loadcurve.llm.words import hash_words, text_bytes

#: Bytes of documents indexed at a time, and of benchmark texts looked up in one pass.
INDEX_BYTES = 8 << 20
BLOCK_BYTES = 4 << 20


class Passages:
    """Windows of ``width`` words of benchmark items; shorter items are one window."""

    def __init__(self, items: list[tuple[str | None, str]], width: int):
        self.items = [item for item, _ in items]
        words, first = hash_words(*text_bytes(pa.array([text for _, text in items], pa.string())))
        self.terms, ids = np.unique(words, return_inverse=True)
        self.windows: list[tuple[int, np.ndarray]] = []
        for item, (a, b) in enumerate(zip(first, first[1:], strict=False)):
            self.windows += [(item, ids[i : i + min(width, b - a)]) for i in range(a, max(b - width, a) + 1) if b > a]


class Postings:
    """Places of the benchmark's terms in one run of documents."""

    def __init__(self, words: np.ndarray, first: np.ndarray, terms: np.ndarray):
        self.first = first
        ids = np.minimum(np.searchsorted(terms, words), max(0, len(terms) - 1))
        places = np.flatnonzero(terms[ids] == words) if len(terms) else np.empty(0, np.int64)
        ids = ids[places].astype(np.uint16 if len(terms) < 1 << 16 else np.int64)
        self.places = places[np.argsort(ids, kind="stable")]
        self.counts = np.bincount(ids, minlength=len(terms))
        self.ends = np.cumsum(self.counts)
        # The same places with each document's number in the upper half, so that no two documents are near each other.
        self.apart = self.places + (self.document(self.places) << 32)

    def of(self, term: int, offset: int) -> np.ndarray:
        """Where a passage would start that has the term at ``offset``, ascending."""
        return self.places[self.ends[term] - self.counts[term] : self.ends[term]] - offset

    def document(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, places, "right") - 1

    def phrase(self, passage: np.ndarray) -> np.ndarray:
        """Starts of all exact occurrences within a document."""
        order = np.argsort(self.counts[passage], kind="stable")
        starts = self.of(passage[order[0]], order[0])
        for k in order[1:]:
            if not len(starts):
                break
            starts = _within(starts, self.of(passage[k], k), 0)
        starts = starts[starts >= 0]
        return starts[self.document(starts) == self.document(starts + len(passage) - 1)]

    def near(self, passage: np.ndarray, slop: int) -> np.ndarray:
        """Documents where, for some start, nine tenths of the words stand at most ``slop`` words from their places.

        One of the ``missing`` + 1 rarest words must be among them, so only their places are
        looked at. Which words are rare here decides the effort, not the result.
        """
        missing = len(passage) // 10
        order = np.argsort(self.counts[passage], kind="stable")
        places = [self.apart[self.ends[t] - self.counts[t] : self.ends[t]] for t in passage]
        found = [np.empty(0, np.int64)]
        for before, k in enumerate(order[: missing + 1]):
            around, lacking = places[k] - k, np.full(len(places[k]), before)
            for other in order[before + 1 :]:
                if not len(around):
                    break
                lacking = lacking + ~_near(around + other, places[other], 2 * slop)
                around, lacking = around[lacking <= missing], lacking[lacking <= missing]
            if len(around):
                tried = (around[:, None] + np.arange(-slop, slop + 1)).ravel()
                enough = sum(_near(tried + j, own, slop).astype(np.int64) for j, own in enumerate(places)) >= len(passage) - missing
                found.append(np.repeat(around + k >> 32, 2 * slop + 1)[enough])
        return np.unique(np.concatenate(found))


def _near(values: np.ndarray, among: np.ndarray, slop: int) -> np.ndarray:
    """Which values have one of ``among`` (ascending) at most ``slop`` away."""
    at = np.searchsorted(among, values - slop)
    found = at < len(among)
    found[found] = among[at[found]] <= values[found] + slop
    return found


def _within(values: np.ndarray, among: np.ndarray, slop: int) -> np.ndarray:
    return values[_near(values, among, slop)]


def _blocks(benchmark: DataFrame, width: int) -> Iterator[Passages]:
    """The benchmark in blocks of bounded size, one at least."""
    rows = benchmark.select(F.col("item_id").cast("string"), whole_text().alias("text"))
    block: list[tuple[str | None, str]] = []
    size, made = 0, False
    for row in rows.toLocalIterator():
        if block and size + len(row["text"]) > BLOCK_BYTES:
            yield Passages(block, width)
            block, size, made = [], 0, True
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
    if block or not made:
        yield Passages(block, width)


_FOUND = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    ("items", pa.list_(pa.string())), ("near_items", pa.list_(pa.string()))])
_FOUND_SQL = ("struct<n_words bigint, hits array<struct<start bigint, end bigint>>, items array<string>, "
              "near_items array<string>>")


def _look_up(block: Passages, texts: pa.Array, before: list[dict | None], slop: int) -> list[dict]:
    """What one run of documents holds of a block, added to what earlier blocks have found."""
    words, first = hash_words(*text_bytes(texts))
    index = Postings(words, first, block.terms)
    edges = np.zeros(len(words) + 1, np.int64)
    exact = [set(b["items"]) if b else set() for b in before]
    near = [set(b["near_items"]) if b else set() for b in before]
    for base, b in zip(first, before, strict=False):
        for hit in b["hits"] if b else ():
            edges[base + hit["start"]] += 1
            edges[base + hit["end"]] -= 1
    for item, passage in block.windows:
        if np.count_nonzero(index.counts[passage] == 0) > len(passage) // 10:
            continue
        starts = index.phrase(passage)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + len(passage), -1)
        name = block.items[item]
        if name is not None:
            for doc in np.unique(index.document(starts)).tolist():
                exact[doc].add(name)
            for doc in index.near(passage, slop).tolist():
                near[doc].add(name)
    hit = np.cumsum(edges) > 0
    out = []
    for doc, (a, b) in enumerate(zip(first, first[1:], strict=False)):
        turns = np.flatnonzero(np.diff(np.concatenate([[False], hit[a:b], [False]]).astype(np.int8))) if hit[a:b].any() else ()
        out.append({"n_words": int(b - a), "hits": [{"start": int(x), "end": int(y)} for x, y in zip(turns[::2], turns[1::2], strict=True)],
                    "items": sorted(exact[doc]), "near_items": sorted(near[doc] - exact[doc])})
    return out


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 5,
                        keep_text: bool = False) -> DataFrame:
    """``docs`` with a struct ``found``: n_words, hit word ranges, items found exactly, and items found nearby.

    A range is [start, end) in words and covers every occurrence of ``width`` consecutive
    words of an item (of all its words, if it has fewer). ``near_items`` have nine
    tenths of the words of such a passage within ``slop`` words of their places, but no exact occurrence. One row per input
    row; the text is dropped unless ``keep_text``. NULL and empty texts have no words and
    no hits. Benchmark rows with a NULL item_id give hits but no item. The benchmark is
    looked up in blocks of bounded size, one pass over the documents for each; every pass but
    the last is stored, so that no more than two blocks are held at a time.
    """
    blocks = _blocks(benchmark, width)
    block = next(blocks)
    others = [c for c in docs.columns if c not in ("text", "found")]
    result = docs.select(*(f"`{c}`" for c in others), F.col("text").cast("string"), F.lit(None).cast(_FOUND_SQL).alias("found"))
    while block:
        after = next(blocks, None)
        names = others if after is None and not keep_text else [*others, "text"]

        def search(batch: pa.RecordBatch, block=block, names=names) -> pa.RecordBatch:
            texts, before = batch.column(len(others)), batch.column(len(others) + 1).to_pylist()
            sizes = np.diff(text_bytes(texts)[1]).tolist()
            found = [row for i, j in slices(sizes, INDEX_BYTES) for row in _look_up(block, texts[i:j], before[i:j], slop)]
            return pa.RecordBatch.from_arrays([*batch.columns[: len(names)], pa.array(found, _FOUND)], [*names, "found"])

        fields = "".join(f"`{c}` {result.schema[c].dataType.simpleString()}, " for c in names)
        result = map_batches(result, f"{fields}found {_FOUND_SQL}", search)
        if after is not None:
            result = stored(result, "benchmark-pass")
        block = after
    return result
