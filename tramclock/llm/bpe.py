"""Byte-pair encoding and decoding with a word-end vocabulary.

A pair of neighbouring symbols that occurs inside no vocabulary token can never be merged, so every such
pair marks a certain cut. A word is split at its cuts, each fragment is merged on its own, and the results
are joined. Fragments are short even in very long words, and each distinct word is encoded once per task.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tramclock.runtime import ship_package

WORD_END = "</w>"
#: The tokenizer's split pattern, applied after lower-casing; white space belongs to no piece.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: Characters that ``str.split`` takes for white space and the tokenizer does not.
SEPARATORS = re.compile("[\x1c-\x1f]")
CACHED_WORDS = 400_000
CACHED_LENGTH = 64
LONG_FRAGMENT = 40
SLICE = 500
UNRANKED = 1 << 60
ENCODED_TYPE = "token_ids binary, decoded string"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordBpe(dict):
    """Maps a lower-cased, white-space-free word to its packed token ids; unseen words are encoded on lookup."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.joined = {pair for token in self.vocab for pair in neighbours(symbols_of(token))}
        self.symbols = byte_symbols()
        names = {i: token for token, i in [*self.vocab.items(), *self.special.items()]}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]

    def __missing__(self, word: str) -> bytes:
        pieces = [word] if word.isalpha() else PIECES.findall(word)
        ids = [i for piece in pieces for i in self.encode_piece(piece)]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode_piece(self, piece: str) -> list[int]:
        symbols = [*piece] if piece.isascii() and piece.isalpha() else [self.symbols[b] for b in piece.encode()]
        symbols[-1] += WORD_END
        cuts = [i for i, pair in enumerate(neighbours(symbols), 1) if pair not in self.joined]
        fragments = (symbols[a:b] for a, b in zip([0, *cuts], [*cuts, len(symbols)]))
        return [self.vocab[s] for fragment in fragments for s in merge(fragment, self.ranks)]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        if "<" not in text:
            return self.encode_plain(text)
        parts = self.split_special.split(text)
        return b"".join(
            struct.pack("<I", self.special[p]) if i % 2 else self.encode_plain(p) for i, p in enumerate(parts)
        )

    def encode_plain(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        words = WHITE_SPACE.split(text) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """Token names joined by spaces, which is what a vocabulary without a decoder gives."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def symbols_of(token: str) -> list[str]:
    """The symbols a token is merged from; the word end belongs to the last one."""
    if token.endswith(WORD_END) and token != WORD_END:
        body = token[: -len(WORD_END)]
        return [*body[:-1], body[-1] + WORD_END]
    return [*token]


def neighbours(symbols: list[str]) -> Iterator[tuple[str, str]]:
    return zip(symbols, symbols[1:])


def merge(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Merge the lowest-ranked neighbouring pair, leftmost first, until none is left."""
    if len(symbols) > LONG_FRAGMENT:
        return merge_long(symbols, ranks)
    found = [ranks.get(pair, UNRANKED) for pair in neighbours(symbols)]
    while found and (lowest := min(found)) < UNRANKED:
        i = found.index(lowest)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        del found[i]
        if i:
            found[i - 1] = ranks.get((symbols[i - 1], symbols[i]), UNRANKED)
        if i < len(found):
            found[i] = ranks.get((symbols[i], symbols[i + 1]), UNRANKED)
    return symbols


def merge_long(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """``merge`` with a queue of pairs, so that time grows with n log n."""
    before, after = [*range(-1, len(symbols) - 1)], [*range(1, len(symbols) + 1)]
    queue = [(ranks[p], i, p) for i, p in enumerate(neighbours(symbols)) if p in ranks]
    heapq.heapify(queue)
    parts: list[str | None] = [*symbols]
    while queue:
        _, i, (left, right) = heapq.heappop(queue)
        j = after[i]
        if parts[i] != left or j >= len(parts) or parts[j] != right:
            continue
        parts[i], parts[j], after[i] = left + right, None, after[j]
        if after[i] < len(parts):
            before[after[i]] = i
        for a in (before[i], i):
            b = after[a] if a >= 0 else len(parts)
            if b < len(parts) and (pair := (parts[a], parts[b])) in ranks:
                heapq.heappush(queue, (ranks[pair], a, pair))
    return [p for p in parts if p is not None]


def converted(spark: SparkSession, text: Column, tokenizer_json: str, convert: Callable[[WordBpe, list[str]], pa.Array], kind: str) -> Column:
    """Texts turned into a column of type ``kind`` by ``convert``, some hundred at a time, which bounds what a task holds."""
    ship_package(spark)
    spark.sparkContext.addFile(tokenizer_json)
    name = tokenizer_json.rsplit("/", 1)[-1]

    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with open(SparkFiles.get(name), encoding="utf-8") as file:
            bpe = WordBpe(json.load(file))
        for texts in batches:
            for start in range(0, len(texts), SLICE):
                yield convert(bpe, [text.as_py() or "" for text in texts.slice(start, SLICE)])

    return F.arrow_udf(convert_batches, kind)(text)


def token_ids(spark: SparkSession, text: Column, tokenizer_json: str) -> Column:
    """The text's token ids, packed as little-endian 32-bit integers; otherwise as ``encoded``."""
    return converted(spark, text, tokenizer_json, lambda bpe, texts: pa.array(map(bpe.encode, texts), pa.binary()), "binary")


def encoded(spark: SparkSession, text: Column, tokenizer_json: str) -> Column:
    """A struct column with the text's ``token_ids`` (packed little-endian 32-bit) and the ``decoded`` ids.

    ``tokenizer_json`` is a tokenizer file of the driver; Spark sends it to the executors. Null and empty
    texts, and texts of white space alone, give no ids and an empty decoded text. Special-token names inside
    a text become their own ids.
    """

    def both(bpe: WordBpe, texts: list[str]) -> pa.Array:
        ids = [*map(bpe.encode, texts)]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())], names=["token_ids", "decoded"])

    return converted(spark, text, tokenizer_json, both, ENCODED_TYPE)
