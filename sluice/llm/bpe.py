"""Byte-pair encoding and decoding with forced boundaries.

The vocabulary is a ``tokenizers`` JSON file of a byte-level BPE with word ends.  Merges only ever build
strings that lie inside some vocabulary entry, so two neighbouring bytes that no entry holds side by
side are never joined.  Each word is cut at such pairs; the fragments are encoded on their own and their
tokens put together.  Fragments repeat far more often than words, so few merges are ever carried out.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from sys import getsizeof

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.samples import read_table

VOCABULARY = "word_bpe_49k.json"
# About so many bytes of fragments and words, with their tokens, a worker remembers; beyond that it starts afresh.
REMEMBERED = 64_000_000
# What an entry takes in the memory's own table.
_ENTRY = 100


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class _Memory(dict):
    """A memo of ``compute(key)``, bounded by the size of its keys and values."""

    def __init__(self, compute):
        self.compute, self.size = compute, 0

    def __missing__(self, key):
        value = self.compute(key)
        self.size += _ENTRY + getsizeof(key) + getsizeof(value)
        if self.size > REMEMBERED:
            self.clear()
            self.size = 0
        else:
            self[key] = value
        return value


class BytePairCodec:
    """Encodes and decodes texts with the vocabulary, merges and special tokens of ``spec``.

    A symbol is a vocabulary id; a pair of symbols is one integer.
    """

    def __init__(self, spec: str):
        content = json.loads(spec)
        model = content["model"]
        ids, self.end = model["vocab"], model["end_of_word_suffix"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {self._pair(ids[a], ids[b]): i for i, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        letters = byte_letters()
        self.inner = [ids[c] for c in letters]
        self.last = [ids[c + self.end] for c in letters]
        self.joined = set()
        for token in ids:
            symbols = [ids[s] for s in self._letters(token)]
            self.joined.update(map(self._pair, symbols, symbols[1:]))
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        names = {i: t for t, i in ids.items()} | {i: t for t, i in self.special.items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        splits = [p["pattern"]["Regex"] for p in content["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.words = regex.compile(splits[0])
        self.fragments = _Memory(self._merge)
        self.chunks = _Memory(self._encode_chunk)

    @staticmethod
    def _pair(left: int, right: int) -> int:
        return left << 24 | right

    def _letters(self, token: str) -> list[str]:
        """A token's bytes, the last one with the mark of a word's end if the token has it."""
        if token.endswith(self.end) and token != self.end:
            body = token[: -len(self.end)]
            return [*body[:-1], body[-1] + self.end]
        return list(token) if "<|" not in token else []

    def _merge(self, symbols: Sequence[int]) -> list[int]:
        """The tokens of one fragment: merge the pair learned first until no pair can be merged.

        Pairs wait in a heap by rank, then place.  Symbols are linked to their neighbours, so a merge takes the
        same time in a string of any length; a pair whose symbols have changed since is passed over.
        """
        parts, rank = list(symbols), self.ranks.get
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting = [r << 32 | i for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := rank(a << 24 | b)) is not None]
        heapify(waiting)
        while waiting:
            best = heappop(waiting)
            i, best = best & 0xFFFFFFFF, best >> 32
            j = after[i]
            if parts[i] < 0 or j >= len(parts) or rank(parts[i] << 24 | parts[j]) != best:
                continue
            parts[i], parts[j] = self.merged[best], -1
            after[i] = following = after[j]
            if following < len(parts):
                before[following] = i
                if (r := rank(parts[i] << 24 | parts[following])) is not None:
                    heappush(waiting, r << 32 | i)
            if (previous := before[i]) >= 0 and (r := rank(parts[previous] << 24 | parts[i])) is not None:
                heappush(waiting, r << 32 | previous)
        return [part for part in parts if part >= 0]

    def _encode_chunk(self, chunk: str) -> bytes:
        """Tokens of a text without white space: those of its words, which are remembered as well."""
        words = [chunk] if chunk.isalpha() else self.words.findall(chunk)
        return self._encode_word(words[0]) if len(words) == 1 else b"".join([self.chunks[w] for w in words])

    def _encode_word(self, word: str) -> bytes:
        """Tokens of one word, cut first wherever no vocabulary entry holds two bytes side by side."""
        octets = word.encode()
        symbols = [self.inner[b] for b in octets]
        symbols[-1] = self.last[octets[-1]]
        cuts = [i for i, (a, b) in enumerate(zip(symbols, symbols[1:]), 1) if a << 24 | b not in self.joined]
        if not cuts:
            return array("I", self._merge(symbols)).tobytes()
        fragments = [tuple(symbols[start:end]) for start, end in zip([0, *cuts], [*cuts, len(symbols)])]
        return array("I", [token for f in fragments for token in self.fragments[f]]).tobytes()

    def _split(self, text: str) -> Iterator[bytes]:
        for piece in self.special_split.split(text) if "<|" in text else [text]:
            if piece in self.special:
                yield array("I", [self.special[piece]]).tobytes()
                continue
            if not piece.isascii():
                piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")  # lower-cased letter by letter
            piece = piece.lower()
            # str.split() also cuts at these four, which are no white space to the vocabulary's pattern.
            odd = any(c in piece for c in "\x1c\x1d\x1e\x1f")
            yield from map(self.chunks.__getitem__, self.words.findall(piece) if odd else piece.split())

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; none for a null or empty one."""
        return np.frombuffer(b"".join(self._split(text or "")), np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts, put together as the vocabulary's own library does without a decoder."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


_codecs: dict[str, BytePairCodec] = {}


def _codec(spec: str) -> BytePairCodec:
    """One codec per vocabulary and worker process, so that its memory outlives a task."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _codecs:
        _codecs[key] = BytePairCodec(spec)
    return _codecs[key]


def vocabulary(spark: SparkSession, folder: str | None = None):
    """The vocabulary file's content for all executors; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())  # a file of fixed size, about 2 MB


def encode_texts(rows: DataFrame, vocabulary, text: str = "text", tokens: str = "token_ids") -> DataFrame:
    """``rows`` with the token ids of ``text`` as an array of int.

    A null or empty text has an empty array.  Special tokens written out in a text become their ids.
    Texts are encoded whole.  A column that is named like the new one is replaced.
    """

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(vocabulary.value)
        for batch in batches:
            yield pd.Series([codec.encode(t).astype(np.int32) for t in batch], dtype=object)

    return rows.withColumn(tokens, encoded(F.col(text)))


def encode_round_trip(rows: DataFrame, vocabulary, text: str = "text") -> DataFrame:
    """``rows`` with ``token_ids`` and ``decoded_sha256``, the digest of the text that those decode to.

    Both come from one pass, so that a task needs a single worker with the vocabulary.  Nulls and names as in
    ``encode_texts``.
    """

    @F.pandas_udf("token_ids array<int>, decoded_sha256 string")
    def both_ways(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(vocabulary.value)
        for batch in batches:
            tokens = [codec.encode(t) for t in batch]
            digests = [hashlib.sha256(codec.decode(ids).encode()).hexdigest() for ids in tokens]
            yield pd.DataFrame({"token_ids": pd.Series([ids.astype(np.int32) for ids in tokens], dtype=object), "decoded_sha256": digests})

    found = rows.drop("token_ids", "decoded_sha256").withColumn("_both", both_ways(F.col(text)))
    return found.select(*[c for c in found.columns if c != "_both"], "_both.*")


def decode_tokens(rows: DataFrame, vocabulary, tokens: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``rows`` with the text that the token ids stand for; null ids count as none."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(vocabulary.value)
        for batch in batches:
            yield pd.Series(["" if ids is None else codec.decode(np.asarray(ids)) for ids in batch], dtype=object)

    return rows.withColumn(text, decoded(F.col(tokens)))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of both results."""
    words = vocabulary(spark)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(words.value)
        for batch in batches:
            rows = []
            for text in batch:
                ids = codec.encode(text)
                decoded = codec.decode(ids)
                rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    documents = read_table(spark, folder, "documents").select("doc_id", digests("text").alias("found"))
    return documents.select("doc_id", "found.*")
