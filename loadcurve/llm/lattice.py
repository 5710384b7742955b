"""Unigram language model over subword pieces, summed over all segmentations of a text.

The pieces and their scores come from an existing sentencepiece vocabulary. A text's
probability is the sum over all ways to write it as pieces. Pieces never reach past a
white space, so that sum is the product of the words' own sums, and each distinct word
needs its forward recursion only once, however often it occurs.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.common import map_batches, stored, whole_text
from loadcurve.session import ship_package

#: Frequent words whose scores every task holds; the others are joined. Words counted before a task passes them on.
HEAD_WORDS, COUNTED_WORDS = 200_000, 300_000
#: Words in one recursion, the length beyond which a word is done alone, and the weight of the vocabulary's own scores.
WORDS_AT_ONCE, LONG_WORD, PRIOR_PIECES = 4096, 256, 1000.0
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Stands for the end of a text where words are counted; no word is empty.
END = ""


def _log_sum(terms: list[float]) -> float:
    """The logarithm of the sum of numbers given by their logarithms."""
    most = max(terms, default=-math.inf)
    return most + math.log(sum(math.exp(t - most) for t in terms)) if most > -math.inf else most


class Pieces:
    """Pieces as bytes, with a space for the mark of a word's start, and their natural-log probabilities."""

    def __init__(self, pieces: list[bytes], logs: np.ndarray):
        self.pieces, self.logs = pieces, logs
        self.ids = {p: i for i, p in enumerate(pieces)}
        values = np.frombuffer(b"".join(pieces), np.uint8)
        lengths = np.array([len(p) for p in pieces])
        starts = np.cumsum(lengths) - lengths
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in np.unique(lengths).tolist():
            own = np.flatnonzero(lengths == length)
            hashes = np.zeros(len(own), np.uint64)
            for k in range(length):
                hashes = hashes * _BASE + values[starts[own] + k] + np.uint64(1)
            order = np.argsort(hashes)
            self.by_length[length] = hashes[order], own[order]

    def _ending(self, word: bytes, end: int) -> list[tuple[int, int]]:
        """Start and id of every piece that ends at one place of a word."""
        return [(end - n, i) for n in self.by_length if n <= end and (i := self.ids.get(word[end - n : end])) is not None]

    def log_probability(self, word: bytes, count: float = 0, expected: np.ndarray | None = None) -> float:
        """The marginal of one word, position by position; with ``expected``, also adds the piece uses of ``count`` such words."""
        ahead = [0.0] + [-math.inf] * len(word)
        for end in range(1, len(word) + 1):
            ahead[end] = _log_sum([ahead[start] + self.logs[i] for start, i in self._ending(word, end)])
        if expected is not None:
            behind = [-math.inf] * len(word) + [0.0]
            for end in range(len(word), 0, -1):
                for start, i in self._ending(word, end):
                    through = self.logs[i] + behind[end]
                    behind[start] = _log_sum([behind[start], through])
                    expected[i] += count * math.exp(ahead[start] + through - ahead[-1])
        return ahead[-1]

    def _arcs(self, words: list[bytes], lengths: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Start, end, words and pieces of all arcs of the words' lattices, by ascending end."""
        longest = int(lengths.max())
        letters = np.frombuffer(b"".join(w.ljust(longest, b"\0") for w in words), np.uint8).reshape(len(words), longest).T
        hashes = np.zeros((longest + 1, len(words)), np.uint64)
        for k in range(longest):
            hashes[k + 1] = hashes[k] * _BASE + letters[k] + np.uint64(1)
        power = {n: np.uint64(pow(int(_BASE), n, 1 << 64)) for n in self.by_length}
        for end in range(1, longest + 1):
            inside = np.flatnonzero(lengths >= end)
            for n, (known, ids) in self.by_length.items():
                if n <= end:
                    value = hashes[end, inside] - hashes[end - n, inside] * power[n]
                    at = np.minimum(np.searchsorted(known, value), len(known) - 1)
                    hit = known[at] == value
                    if hit.any():
                        yield end - n, end, inside[hit], ids[at[hit]]

    def log_probabilities(self, words: list[bytes], counts: np.ndarray | None = None, expected: np.ndarray | None = None) -> np.ndarray:
        """The marginals of all words; with ``expected``, also adds how often each piece is used in ``counts`` words."""
        out = np.zeros(len(words))
        sizes = np.array([len(w) for w in words])
        order = np.argsort(sizes, kind="stable")
        short = order[sizes[order] <= LONG_WORD]
        for i in order[len(short) :].tolist():
            out[i] = self.log_probability(words[i], 0 if counts is None else counts[i], expected)
        for at in range(0, len(short), WORDS_AT_ONCE):
            own = short[at : at + WORDS_AT_ONCE]
            lengths = sizes[own]
            arcs = list(self._arcs([words[i] for i in own.tolist()], lengths))
            ahead = np.full((int(lengths.max()) + 1, len(own)), -np.inf)
            ahead[0] = 0
            for start, end, rows, ids in arcs:
                ahead[end, rows] = np.logaddexp(ahead[end, rows], ahead[start, rows] + self.logs[ids])
            total = ahead[lengths, np.arange(len(own))]
            out[own] = total
            if expected is not None:
                behind = np.full(ahead.shape, -np.inf)
                behind[lengths, np.arange(len(own))] = 0
                weights = counts[own]
                for start, end, rows, ids in reversed(arcs):
                    through = self.logs[ids] + behind[end, rows]
                    behind[start, rows] = np.logaddexp(behind[start, rows], through)
                    expected += np.bincount(ids, weights[rows] * np.exp(ahead[start, rows] + through - total[rows]), len(expected))
        return out


def vocabulary(path: str) -> Pieces:
    """The pieces of a sentencepiece file, weighted by their existing scores, plus every single byte and the end of a text.

    Scores of merge-based vocabularies are negative ranks; a piece of rank r gets a weight of 1 / (r + 10).
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    weights: dict[bytes, float] = {bytes([b]): 1e-4 for b in range(256)}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)):
            piece = model.id_to_piece(i).replace("▁", " ").encode()
            weights[piece] = max(weights.get(piece, 0), 1 / (10 - min(0.0, model.get_score(i))))
    weights[b"\n"] = 0.01  # never inside a word: the end
    values = np.array(list(weights.values()))
    return Pieces(list(weights), np.log(values / values.sum()))


def _as_pieces(word: str) -> bytes:
    return b"\n" if word == END else b" " + word.encode()


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and its occurrences ``n`` in rows that are not ``held_out`` (0 for words only found in others)."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            for word in others.difference(counts):
                counts[word] = 0
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())],
                                              ["word", "n"])

        counts: Counter[bytes] = Counter()
        others: set[bytes] = set()
        for batch in batches:
            for held_out, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = text.encode().lower().split()
                if held_out:
                    others.update(words)
                    others.add(b"")
                else:
                    counts.update(words)
                    counts[b""] += 1
                if len(counts) + len(others) > COUNTED_WORDS:
                    yield flush()
                    counts.clear()
                    others.clear()
        if counts or others:
            yield flush()

    return docs.select("held_out", "text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def train(words: DataFrame, start: Pieces, rounds: int = 3) -> Pieces:
    """Piece probabilities from how often all segmentations of the counted words use each piece.

    Every round weights the segmentations by the last one's probabilities. At most one row
    per piece comes to the driver.
    """
    model = start
    for _ in range(rounds):
        counts = PRIOR_PIECES * np.exp(start.logs) + _expected_pieces(words, model)
        model = Pieces(start.pieces, np.log(counts / counts.sum()))
    return model


def _expected_pieces(words: DataFrame, model: Pieces) -> np.ndarray:
    """How often each piece is used in all counted words, in expectation."""

    def expect(batch: pa.RecordBatch) -> pa.RecordBatch:
        expected = np.zeros(len(model.pieces))
        model.log_probabilities([*map(_as_pieces, batch.column(0).to_pylist())], batch.column(1).to_numpy().astype(float), expected)
        used = np.flatnonzero(expected)
        return pa.RecordBatch.from_arrays([pa.array(used), pa.array(expected[used])], ["piece", "n"])

    used = map_batches(words.where("n > 0").select("word", "n"), "piece bigint, n double", expect).groupBy("piece").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(model.pieces))
    for row in used.collect():
        counts[row["piece"]] = row["n"]
    return counts


def score_documents(docs: DataFrame, pieces_file: str, smoothing: float = 0.1) -> DataFrame:
    """Log10 probabilities of whole texts under a model learned from the rows that are not ``held_out``.

    ``docs`` has doc_id, text and held_out. Words are runs of characters other than white
    space, with A-Z lower-cased; every text ends with one end token, so NULL and empty
    texts have one token. Returns n_tokens, n_known (tokens seen in training),
    train_tokens, ``base_score`` of a smoothed word model, and ``score``, the marginal
    over all segmentations. One row per input row; without training rows, scores follow
    from the vocabulary alone.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), whole_text().alias("text"))
    counted = stored(count_words(docs), "word-counts")
    total, distinct, size = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1)), F.count("*")).first()
    model = train(counted, vocabulary(pieces_file))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        n = batch.column(1).to_numpy()
        base = np.log10((n + smoothing) / (total + smoothing * (distinct + 1)))
        own = model.log_probabilities([*map(_as_pieces, batch.column(0).to_pylist())]) / math.log(10)
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(base), pa.array(own)], ["word", "n", "base", "own"])

    words = stored(map_batches(counted, "word string, n bigint, base double, own double", score), "word-scores")
    # The count that at most about HEAD_WORDS words exceed; only those words come to the driver.
    usual = counted.agg(F.percentile_approx("n", 1 - HEAD_WORDS / size)).first()[0] if size > HEAD_WORDS else -1
    frequent = words.where(F.col("n") > usual).toArrow()
    scores = [np.append(frequent[c].to_numpy(), 0.0) for c in ("n", "base", "own")]
    head = spark.sparkContext.broadcast(([w.encode() for w in frequent["word"].to_pylist()], (scores[0] > 0).astype(float), *scores[1:]))
    end = words.where(F.col("word") == END).first()
    ends = (float(end["n"] > 0), end["base"], end["own"]) if end else (0.0, 0.0, 0.0)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, known, base, own = head.value
        ids = {w: i for i, w in enumerate(names)}
        for batch in batches:
            rows, rare = [], []
            for text in batch.column(3).to_pylist():
                tokens = text.encode().lower().split()
                at = np.array([ids.get(t, -1) for t in tokens], np.int64)
                rows.append((len(tokens) + 1, known[at].sum() + ends[0], base[at].sum() + ends[1], own[at].sum() + ends[2]))
                rare.append([tokens[i] for i in np.flatnonzero(at < 0).tolist()])
            n, seen, first, second = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(n, pa.int64()), pa.array(seen, pa.float64()), pa.array(first, pa.float64()),
                 pa.array(second, pa.float64()), pa.array(rare, pa.list_(pa.binary())).cast(pa.list_(pa.string()))],
                ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "own", "rare"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    partial = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text").mapInArrow(
        look_up, f"row bigint, doc_id {id_type}, held_out boolean, n_tokens bigint, n_known double, base double, own double, "
                 "rare array<string>"), "partial-scores")
    rare = partial.select("row", F.explode("rare").alias("word")).join(words, "word")
    rare = rare.groupBy("row").agg(F.count(F.when(F.col("n") > 0, 1)).alias("rare_known"), F.sum("base").alias("rare_base"),
                                   F.sum("own").alias("rare_own"))
    zero = F.lit(0)
    return partial.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", zero)).cast("bigint").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), (F.col("base") + F.coalesce("rare_base", zero)).alias("base_score"),
        (F.col("own") + F.coalesce("rare_own", zero)).alias("score"))
