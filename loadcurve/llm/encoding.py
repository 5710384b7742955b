"""Token ids of whole texts, with the ids of repeated words kept in memory."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

#: Stands between words, and before a text's first word. Texts that hold one of them are encoded whole.
_BREAK, _START = "\0", "\1"
_DOUBLE_SPACE = re.compile(r"\s\s")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: Latin letters, perhaps at the start of a text or line, and punctuation behind them: every
#: tokenizer that splits at spaces and punctuation takes the three parts on their own.
_SIMPLE = re.compile(r"([\x01\n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
_LETTERS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Words encoded in one call.
_JOINED = 500


def _byte_characters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def _parts(word: str) -> tuple[str, ...]:
    """What a tokenizer takes on its own in a word; parts without a space before them are marked."""
    if simple := _SIMPLE.fullmatch(word):
        before, letters, after = simple.groups()
        line = (_START + "\n",) if before == "\n" else ()
        return line + (_START + letters if before else letters,) + ((_START + after,) if after else ())
    return (_START + "\n", _START + word[1:]) if word[:1] == "\n" else (word,)


class WordEncoder:
    """Encodes texts word by word with a byte-level tokenizer file of the tokenizers library.

    Meant for tokenizers that pre-split on white space and between letters and
    punctuation: a single space between two visible characters then always starts
    a new piece, and the ids equal those of the whole text. Words met in two batches
    stay in memory, up to ``kept`` of them, and about twice as many others until they
    are forgotten together. A special token's string in a text gives
    that token, or is ordinary text with ``special_as_text``.
    """

    def __init__(self, path: str, special_as_text: bool = False, kept: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks share the cores already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        self.whole = (_BREAK, _START, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values()))
        self.kept = kept
        self.known: dict[str, bytes] = {}
        self.recent: dict[str, bytes] = {}  # words met in one batch so far
        self.by_part = Tokenizer.from_file(path)
        self.by_part.add_special_tokens([_BREAK])
        self.break_id = self.by_part.token_to_id(_BREAK)
        characters = _byte_characters()
        self.characters = characters
        self.mark = characters[ord("\n")]
        self.by_letters = Tokenizer(self.tokenizer.model)
        self.by_letters.pre_tokenizer = pre_tokenizers.Split(self.mark, "isolated")
        self.mark_id = self.by_letters.encode(self.mark, add_special_tokens=False).ids[-1]
        self.lower = self._ids("A") == self._ids("a")
        self.lead = characters[32] if self._ids(" a") != self._ids("a") else ""

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _letters(self, words: list[str], lead: str) -> list[bytes]:
        """Ids of words of Latin letters, straight from the vocabulary's merges."""
        out = []
        for i in range(0, len(words), _JOINED):
            joined = "\n".join(words[i : i + _JOINED])
            joined = (joined.lower() if self.lower else joined).encode().decode("latin-1").translate(self.characters)
            out += _cut(self.by_letters, lead + joined.replace(self.mark, self.mark + lead), self.mark_id)
        return out

    def _learn(self, words: list[str]) -> list[bytes]:
        """Ids of words behind a space, or at the start of a text where they are marked so; adds them to the recent ones."""
        known, recent = self.known, self.recent
        letters = [w for w in words if w.isalpha() and _LETTERS.fullmatch(w)]
        recent.update(zip(letters, self._letters(letters, self.lead), strict=True))
        mixed = {w: _parts(w) for w in words if w not in recent}
        parts = {p for own in mixed.values() for p in own if p not in recent and p not in known}
        inner = [p for p in parts if p.isalpha() and _LETTERS.fullmatch(p)]
        first = [p for p in parts if p[:1] == _START and _LETTERS.fullmatch(p, 1)]
        recent.update(zip(inner, self._letters(inner, self.lead), strict=True))
        recent.update(zip(first, self._letters([p[1:] for p in first], ""), strict=True))
        others = list(parts.difference(inner, first))
        for i in range(0, len(others), _JOINED):
            some = others[i : i + _JOINED]
            joined = _BREAK.join(p[1:] if p[:1] == _START else " " + p for p in some)
            recent.update(zip(some, _cut(self.by_part, joined, self.break_id), strict=True))
        recent.update((w, b"".join([recent[p] if p in recent else known[p] for p in own])) for w, own in mixed.items())
        return [recent[w] for w in words]

    def _look_up(self, words: list[str]) -> list[bytes]:
        known, recent = self.known, self.recent
        if len(recent) > 2 * self.kept:
            recent.clear()
        found = list(map(known.get, words))
        new = []
        for i in [i for i, ids in enumerate(found) if ids is None]:
            word = words[i]
            if word not in recent:
                new.append(i)
            else:
                found[i] = recent[word]
                if len(known) < self.kept:
                    known[word] = recent.pop(word)
        for i, ids in zip(new, self._learn([words[i] for i in new]), strict=True):
            found[i] = ids
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        whole = {i: self._ids(t) for i, t in enumerate(texts) if any(s in t for s in self.whole)}
        marked = [_START if i in whole else _START + (_BETWEEN_WORDS.sub(_BREAK, t) if _DOUBLE_SPACE.search(t)
                                                      else t.replace("\n", " \n").replace(" ", _BREAK)) for i, t in enumerate(texts)]
        words = pc.split_pattern(pa.array(marked, pa.large_string()), _BREAK)
        coded = words.flatten().dictionary_encode()
        ids = pa.array(self._look_up(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(coded.indices)
        _, ends, data = ids.buffers()
        cuts = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist() if texts else []
        data = memoryview(data) if data else b""
        return [whole[i] if i in whole else bytes(data[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]


def _cut(tokenizer: Tokenizer, joined: str, mark: int) -> list[bytes]:
    """The ids between the marks in a joined text."""
    ids = np.array(tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
    data, out, begin = ids.tobytes(), [], 0
    for end in [*np.flatnonzero(ids == mark).tolist(), len(ids)]:
        out.append(data[4 * begin : 4 * end])
        begin = end + 1
    return out


@lru_cache(2)
def word_encoder(path: str, special_as_text: bool = False) -> WordEncoder:
    """One encoder for each tokenizer file and Python worker."""
    return WordEncoder(path, special_as_text)
