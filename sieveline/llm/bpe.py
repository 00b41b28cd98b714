"""Byte-level BPE: texts to token ids and back, with the vocabulary of a tokenizer file.

All words of a batch that were not met before are merged together: their symbols
lie in one flat array, and each turn finds every word's pair of lowest rank by
binary search over the sorted pair keys and merges it everywhere at once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from sieveline.llm.words import running_sums, span_hashes

# Words are runs of letters, of digits or of other marks, each with the blank before it,
# contractions, and what white space is left: the split of byte-level BPE vocabularies.
SPACE, LETTER, DIGIT, OTHER = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
MAX_KNOWN_WORDS = 200_000
SLOTS = 1 << 20
PORTION = 500_000  # bytes or ids that are handled at once
NO_RANK = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves; the others take letters from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class BpeVocabulary:
    """Merges, token bytes and special tokens of a byte-level BPE tokenizer file (JSON)."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocabulary, letters = parts["model"]["vocab"], _byte_letters()
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.size = 1 + max([*vocabulary.values(), *self.special.values()])
        self.tokens = [b""] * self.size
        for token, number in vocabulary.items():
            if token not in self.special:
                self.tokens[number] = bytes(letters[c] for c in token)
        for token, number in self.special.items():
            self.tokens[number] = token.encode()
        self.first = np.array([vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, merged[order]
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
                                   + ")") if self.special else None

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and how many each word has.  No word is empty."""
        symbols = self.first[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_symbols, done_words = [], []
        while len(symbols):
            rank, at = self._ranks(symbols, word)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(rank, starts)
            counts = np.diff(starts, append=len(word))
            open_ = np.repeat(lowest < NO_RANK, counts)
            done_symbols.append(symbols[~open_])
            done_words.append(word[~open_])
            hit = np.flatnonzero(open_ & (rank == np.repeat(lowest, counts)))
            # In a run of the same symbol pairs overlap: every other one merges, from the left.
            run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            place = np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))
            hit = hit[place % 2 == 0]
            symbols = symbols.copy()
            symbols[hit] = self.merged[at[hit]]
            keep = open_
            keep[hit + 1] = False
            symbols, word = symbols[keep], word[keep]
        if not done_words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        found = np.concatenate(done_words)
        order = np.argsort(found, kind="stable")
        return np.concatenate(done_symbols)[order], np.bincount(found, minlength=len(words))

    def _ranks(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each symbol with the one after it, and its place among the pair keys."""
        rank = np.full(len(symbols), NO_RANK)
        pair = symbols[:-1] * self.size + symbols[1:]
        at = np.zeros(len(symbols), np.int64)
        at[:-1] = np.searchsorted(self.keys, pair).clip(max=max(len(self.keys) - 1, 0))
        if len(self.keys):
            known = (self.keys[at[:-1]] == pair) & (word[1:] == word[:-1])
            rank[:-1][known] = self.ranks[at[:-1][known]]
        return rank, at


def _character_classes() -> np.ndarray:
    """The class of every code point."""
    classes = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            first = ord(run[0][0])
            classes[first:first + len(run[0])] = kind
    return classes


def word_starts(codes: np.ndarray, text_starts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Whether a word begins at each character of the texts, which lie one after the other."""
    size = len(codes)
    kind = np.concatenate([classes[codes], [SPACE] * 3])
    fresh = np.zeros(size + 3, bool)
    fresh[text_starts] = True
    fresh[size:] = True
    starts = fresh.copy()
    starts[1:size] |= kind[1:size] != kind[:size - 1]
    # The last white space before a word is apart from the rest; a blank joins the word.
    last = np.flatnonzero((kind[:size] == SPACE) & (kind[1:size + 1] != SPACE) & ~fresh[1:size + 1])
    starts[last] = True
    starts[last[codes[last] == 32] + 1] = False
    # An apostrophe that begins a word of its own takes the ending after it along.
    mark = np.flatnonzero((codes == 39) & starts[:size] & (kind[1:size + 1] == LETTER) & ~fresh[1:size + 1])
    after = np.concatenate([codes, [0] * 3])
    for ending in CONTRACTIONS:
        fits = np.ones(len(mark), bool)
        for i, letter in enumerate(ending, 1):
            fits &= (after[mark + i] == ord(letter)) & ~fresh[mark + i]
        starts[mark[fits] + 1] = False
        starts[mark[fits] + len(ending) + 1] = True
    return starts[:size]


class _Encoder:
    """Remembers the ids of the words it has met, up to a bound that only saves time.

    Words are found by their hash and then compared character by character.
    """

    def __init__(self, vocabulary: BpeVocabulary):
        self.vocabulary = vocabulary
        self.classes = _character_classes()
        self.forget()

    def forget(self) -> None:
        """Know the special tokens only."""
        special = self.vocabulary.special
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.codes, self.places, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for token, number in special.items():
            codes = np.frombuffer(token.encode("utf-32-le"), np.uint32)
            self._learn(span_hashes(running_sums(codes), np.array([0]), np.array([len(codes)])),
                        codes, np.array([len(codes)]), np.array([number]), np.array([1]))

    def _learn(self, hashes: np.ndarray, codes: np.ndarray, lengths: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        places = len(self.codes) + np.cumsum(lengths) - lengths
        starts = len(self.ids) + np.cumsum(counts) - counts
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.slots = np.zeros(SLOTS, np.int64)
        self.slots[(self.hashes & np.uint64(SLOTS - 1)).astype(np.int64)] = np.arange(len(order))
        self.starts = np.concatenate([self.starts, starts])[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.places = np.concatenate([self.places, places])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]
        self.codes, self.ids = np.concatenate([self.codes, codes]), np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many each text has."""
        if len(self.hashes) > MAX_KNOWN_WORDS:
            self.forget()
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        if not len(codes):
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        special = self._special(texts, ends)
        begins = np.concatenate([[0], ends, *special])
        starts = word_starts(codes, begins[begins < len(codes)], self.classes)
        for first, last in special:
            starts[first + 1:last] = False
        start = np.flatnonzero(starts)
        end = np.append(start[1:], len(codes))
        hashes = span_hashes(running_sums(codes), start, end)
        at = self._places(hashes)
        new = np.flatnonzero(at < 0)
        if len(new):
            some, where = np.unique(hashes[new], return_index=True)
            new, lengths = new[where], (end - start)[new[where]]
            words = [joined[start[i]:end[i]].encode() for i in new]
            self._learn(some, _gather(codes, start[new], lengths), lengths, *self.vocabulary.merge(words))
            at = self._places(hashes)
        ids, first, counts = self.ids, self.starts[at], self.counts[at]
        other = self._others(codes, start, end - start, at)
        if len(other):
            more, sizes = self.vocabulary.merge([joined[start[i]:end[i]].encode() for i in other])
            first[other], counts[other] = len(ids) + np.cumsum(sizes) - sizes, sizes
            ids = np.concatenate([ids, more])
        total = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(start, ends)]
        return _gather(ids, first, counts), np.diff(total, prepend=0)

    def _others(self, codes: np.ndarray, start: np.ndarray, lengths: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Words that are not the known word of the same hash."""
        other = self.lengths[at] != lengths
        same = np.flatnonzero(~other)
        own, known = _gather(codes, start[same], lengths[same]), _gather(self.codes, self.places[at[same]], lengths[same])
        apart = np.flatnonzero(own != known)
        if len(apart):
            other[same[np.searchsorted(np.cumsum(lengths[same]), apart, "right")]] = True
        return np.flatnonzero(other)

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        """Where each word is among the known ones, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = self.slots[(hashes & np.uint64(SLOTS - 1)).astype(np.int64)]
        rest = np.flatnonzero(self.hashes[at] != hashes)  # unknown, or their slot went to another word
        found = np.searchsorted(self.hashes, hashes[rest]).clip(max=len(self.hashes) - 1)
        at[rest] = np.where(self.hashes[found] == hashes[rest], found, -1)
        return at

    def _special(self, texts: list[str], ends: np.ndarray) -> list[tuple[int, int]]:
        """Where special tokens are written in the texts."""
        split = self.vocabulary.split
        if split is None:
            return []
        return [(int(end) - len(text) + m.start(), int(end) - len(text) + m.end())
                for text, end in zip(texts, ends, strict=True)
                if any(token in text for token in self.vocabulary.special) for m in split.finditer(text)]


def _gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The stretches ``values[start:start + count]``, one after the other."""
    ends = np.cumsum(counts)
    return values[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]


def _portions(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Stretches of rows with about ``most`` units each; one larger row is a stretch of its own."""
    bounds = np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1
    for a, b in zip([0, *bounds], [*bounds, len(sizes)], strict=True):
        if b > a:
            yield int(a), int(b)


def _encoded(encoder: _Encoder, texts: pa.Array) -> pa.Array:
    """The ids of whole texts; NULL has none."""
    texts = texts.fill_null("")
    found, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for a, b in _portions(np.array(pc.binary_length(texts), np.int64), PORTION):
        some, each = encoder.encode(texts.slice(a, b - a).to_pylist())
        found.append(some.astype(np.int32))
        counts.append(each)
    return pa.ListArray.from_arrays(np.cumsum(np.concatenate(counts)).astype(np.int32), np.concatenate(found))


def _decoded(vocabulary: BpeVocabulary, ids: pa.Array) -> pa.Array:
    """The texts of arrays of ids; NULL is empty."""
    sizes = np.array(pc.fill_null(pc.list_value_length(ids), 0), np.int64)
    out = []
    for a, b in _portions(sizes, PORTION):
        numbers = ids.slice(a, b - a).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        if len(numbers) and (numbers.min() < 0 or numbers.max() >= vocabulary.size):
            raise ValueError("token id outside the vocabulary")
        tokens = [vocabulary.tokens[i] for i in numbers.tolist()]
        start, texts = 0, []
        for end in np.cumsum(sizes[a:b]).tolist():
            texts.append(b"".join(tokens[start:end]).decode(errors="replace"))
            start = end
        out.append(pa.array(texts, pa.string()))
    return pa.concat_arrays(out) if out else pa.array([], pa.string())


def encode(text: Column, definition: str) -> Column:
    """Token ids (array of int) of whole texts under a tokenizer definition; NULL encodes as empty.

    Special tokens written in a text become their ids; none are added.
    """

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(BpeVocabulary(definition))
        for batch in batches:
            yield _encoded(encoder, batch)

    return ids(text)


def decode(ids: Column, definition: str) -> Column:
    """The text of each array of token ids; bytes that are no UTF-8 become U+FFFD, NULL becomes empty.

    Special tokens are written out.  Ids outside the vocabulary are refused.
    """

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = BpeVocabulary(definition)
        for batch in batches:
            yield _decoded(vocabulary, batch)

    return texts(ids)


def round_trip(text: Column, definition: str) -> Column:
    """A struct of the ``ids`` of each text and the text that they ``decoded`` to, with one vocabulary for both."""

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(BpeVocabulary(definition))
        for batch in batches:
            ids = _encoded(encoder, batch)
            yield pa.StructArray.from_arrays([ids, _decoded(encoder.vocabulary, ids)], ["ids", "decoded"])

    return both(text)
