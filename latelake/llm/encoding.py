"""Byte-pair encoding of words with an array of ranks, and decoding.

A word's parts lie in a short array of boundaries, beside the rank of the
merge of each part with the next. The encoder scans for the lowest rank,
deletes the boundary there and looks up the two ranks beside it. For words of
ordinary length a scan beats any clever structure; very long runs of signs or
letters use a heap, which gives the same parts.
"""

from __future__ import annotations

import hashlib
import heapq
import unicodedata
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

from latelake.llm.splitting import bare, splitter
from latelake.llm.texts import measured, strings
from latelake.llm.vocabulary import Vocabulary, byte_letters, received, share

#: Words that a worker remembers with their tokens; beyond it, those used least recently go.
REMEMBERED = 300_000
#: Symbols from which a word's lowest rank is found with a heap.
LONG_WORD = 200
_NONE = 1 << 60


class Remembered(dict):
    """Results of a function by its argument, of which the recently used are kept."""

    def __init__(self, make: Callable, most: int):
        self.make, self.half, self.older = make, most // 2, {}

    def __missing__(self, key):
        value = self.older[key] if key in self.older else self.make(key)
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class WordEncoder:
    """Encodes texts with a vocabulary whose words end in a mark."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.ids = vocabulary.ids
        self.names = {i: t for t, i in self.ids.items()} | {i: t for t, i in vocabulary.added.items()}
        # Merges as numbers: the rank of each pair of ids, and the id that each rank makes.
        merges = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in vocabulary.merges]
        self.ranks = {a << 32 | b: rank for rank, (a, b, _) in reversed(list(enumerate(merges)))}
        self.merged = [made for _, _, made in merges]
        end = vocabulary.parsed["model"].get("end_of_word_suffix") or ""
        self.inner, self.final = [self.ids[x] for x in byte_letters()], [self.ids[x + end] for x in byte_letters()]
        self.known = Remembered(self._ids, REMEMBERED)
        self.written = Remembered(lambda ids: self.decode(map(int, ids.split())), REMEMBERED)
        tokenizer = vocabulary.tokenizer
        self.normalise = tokenizer.normalizer.normalize_str
        self.split = splitter(bare, lambda text: [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)])

    def parts(self, word: str) -> list[int]:
        """The token ids of one word."""
        letters = word.encode("utf-8")
        parts = [*map(self.inner.__getitem__, letters[:-1]), self.final[letters[-1]]]
        return self._scanned(parts) if len(parts) < LONG_WORD else self._heaped(parts)

    def _scanned(self, parts: list[int]) -> list[int]:
        rank_of, merged = self.ranks.get, self.merged
        ranks = [rank_of(a << 32 | b, _NONE) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) != _NONE:
            i = ranks.index(lowest)
            parts[i] = merged[lowest]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of(parts[i] << 32 | parts[i + 1], _NONE)
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] << 32 | parts[i], _NONE)
        return parts

    def _heaped(self, parts: list[int]) -> list[int]:
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        heap = [(self.ranks[pair], i, pair) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (pair := a << 32 | b) in self.ranks]
        heapq.heapify(heap)
        while heap:
            rank, i, found = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j < 0 or parts[i] << 32 | parts[j] != found:
                continue
            parts[i], parts[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (pair := parts[a] << 32 | parts[b]) in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], a, pair))
        return [p for p in parts if p >= 0]

    def words(self, text: str) -> list[str]:
        """A text's words; added tokens of the vocabulary stand as words of their own."""
        if not any(token in text for token in self.vocabulary.added):
            return self._plain(text)
        parts = self.vocabulary.added_pattern.split(text)
        return [w for i, part in enumerate(parts) for w in ([f"\n{part}"] if i % 2 else self._plain(part))]

    def _plain(self, text: str) -> list[str]:
        # Splitting drops white space, so that it needs no normalising.
        if text.isascii():
            return self.split(text.lower())
        if any(unicodedata.category(c) == "Cn" for c in set(text)):
            return self.split(self.normalise(text))
        return self.split(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _ids(self, word: str) -> str:
        """A word's ids; an added token comes with a line break, which no word has."""
        ids = [self.vocabulary.added[word[1:]]] if word[0] == "\n" else self.parts(word)
        return " ".join(map(str, ids))

    def encode(self, text: str) -> list[str]:
        """The ids of each word, joined by blanks."""
        return [*map(self.known.__getitem__, self.words(text))]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids: this kind of vocabulary joins its tokens by blanks."""
        return " ".join(map(self.names.__getitem__, ids))


_encoders: dict[int, WordEncoder] = {}


def _encoder(vocabulary: Vocabulary) -> WordEncoder:
    if id(vocabulary) not in _encoders:
        _encoders[id(vocabulary)] = WordEncoder(vocabulary)
    return _encoders[id(vocabulary)]


def _with_encoder(docs: DataFrame, path: str, key: str, text: str, fields: str,
                  make: Callable[[WordEncoder, list[str]], list[pa.Array]]) -> DataFrame:
    shared = share(docs.sparkSession, path)
    return measured(docs, key, text, lambda texts: make(_encoder(received(shared)), strings(texts)), fields)


def encode_texts(docs: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every text: key and ``ids``, an array. A null text is empty."""

    def make(encoder: WordEncoder, texts: list[str]) -> list[pa.Array]:
        return [pa.array([[int(i) for ids in encoder.encode(t) for i in ids.split()] for t in texts], pa.list_(pa.int32()))]

    return _with_encoder(docs, vocabulary_path, key, text, "ids array<int>", make)


def decode_ids(encoded: DataFrame, vocabulary_path: str, key: str = "doc_id") -> DataFrame:
    """The text of each row's ``ids``: key and ``text``. Null ids are taken as none."""
    shared = share(encoded.sparkSession, vocabulary_path)

    def run(batches):
        for batch in batches:
            encoder = _encoder(received(shared))
            found = [encoder.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], names=[key, "text"])

    return encoded.select(key, "ids").mapInArrow(run, encoded.select(key, encoded[key].cast("string").alias("text")).schema)


def digests(encoder: WordEncoder, texts: list[str]) -> list[pa.Array]:
    """Number of tokens, digest of the ids and digest of the text decoded from these ids, for each text."""
    n, ids, decoded = [], [], []
    for found in map(encoder.encode, texts):
        joined = " ".join(found)
        n.append(joined.count(" ") + 1 if joined else 0)
        ids.append(hashlib.sha256(joined.encode()).hexdigest())
        # Tokens are joined by blanks, so words can be decoded one by one.
        decoded.append(hashlib.sha256(" ".join(map(encoder.written.__getitem__, found)).encode()).hexdigest())
    return [pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())]


def encoding_digests(docs: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Digests of every text's encoding and of its decoding.

    Returns the key, n_tokens, ids_sha256 (of the decimal ids, joined by
    blanks) and decoded_sha256 (of the text decoded from them), both in hexadecimal.
    Null and empty texts have no tokens and the digests of empty texts. Each
    row gives one row, repeated rows and null keys included.
    """
    return _with_encoder(docs, vocabulary_path, key, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)
