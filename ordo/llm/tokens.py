"""Texts as token ids in compressed shard files, in the order of their documents."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordo.llm.wavelet import WaveletMatrix

END = 0
#: A shard is written once it holds this many ids, so a task needs memory for about one.
SHARD_TOKENS = 4_000_000
#: A process keeps the ids of words at hand whose characters add up to this, and as many older ones.
KNOWN_CHARACTERS = 4_000_000
#: How byte-level vocabularies write a space.
BYTE_SPACE = "\u0120"
#: Where the tokenizer cuts a word: between letters, digits, other signs and a line end. Words with other characters, or an apostrophe, are left to it.
PIECE = re.compile(r"[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+|[0-9]+|[!-&(-/:-@\[-`{-~]+|\n(?!\s)")
WORD_START = re.compile(r" (?=\S)")


class _Spaced(Exception):
    """A cut between two white space characters, which the tokenizer may join."""


class _Words(dict):
    """The ids, as bytes, of a space and a word; a word is encoded when it is first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        self.split, self.model = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model
        self.older: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}  # the ids of what follows the first piece of a word, such as a comma
        self.held = 0

    def _encode(self, text: str) -> bytes:
        pieces = [text] if text.isascii() and text.isalpha() else [x for x, _ in self.split(text)]
        return array("I", [t.id for x in pieces for t in self.model.tokenize(x)]).tobytes()

    def _piece(self, text: str) -> bytes:
        ids = self.pieces.get(text)
        if ids is None:
            self.held += len(text)
            ids = self.pieces[text] = self._encode(text)
        return ids

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise _Spaced
        ids = self.older.get(word)
        if ids is None:
            if word.isascii() and word.isalpha():
                ids = array("I", [t.id for t in self.model.tokenize(BYTE_SPACE + word)]).tobytes()
            else:
                first, *rest = PIECE.findall(word) or [""]
                if rest and len(first) + sum(map(len, rest)) == len(word):
                    ids = self[first] + b"".join(map(self._piece, rest))
                else:
                    ids = self._encode(" " + word)
        self.held += len(word)
        if self.held > KNOWN_CHARACTERS:  # words in use come back from the older ones
            self.older = self.copy()
            self.clear()
            self.pieces.clear()
            self.held = len(word)
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts as the tokenizer of a vocabulary file does, word by word.

    A byte-level tokenizer never joins a space and what follows it to the text
    before, so texts can be cut there and each different word is encoded only
    once. Texts with a special token's string, and tokenizers of other kinds,
    are encoded whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a Spark task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = self.tokenizer.normalizer is None and type(self.tokenizer.pre_tokenizer).__name__ == "ByteLevel"
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = _Words(self.tokenizer) if self.by_word else None

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        if not self.by_word or any(x in text for x in self.special):
            return self._whole(text)
        first, *words = text.split(" ")
        try:
            found = b"".join(map(self.words.__getitem__, words))
        except _Spaced:  # white space before a space belongs to the word before
            first, *words = WORD_START.split(text)
            found = b"".join(map(self.words.__getitem__, words))
        return np.frombuffer(self._whole(first).tobytes() + found, np.uint32)


_encoders: dict[str, TextEncoder] = {}


def _encoder(path: str) -> TextEncoder:
    """One encoder for each process, so that its known words serve the next task too."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Write the ids of all texts in order of doc_id, one file for each shard; returns the shards as written.

    Each text's ids are followed by id 0. A shard has ``piece`` and ``part``
    (its place in the order), ``doc_ids`` and ``ends`` (where each document
    ends in the shard), and ``ids``, a ``WaveletMatrix`` as bytes. A document
    is never split. ``tokenizer`` is a vocabulary file that every executor can
    read.

    Null texts are encoded as empty ones. Null ids come first; rows that share
    a doc_id stand side by side in order of their texts.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = _encoder(tokenizer), 0
        doc_ids, held, size = [], [], 0

        def shard() -> pd.DataFrame:
            ids = WaveletMatrix.build(np.concatenate(held)).to_bytes()
            return pd.DataFrame({"part": [part], "doc_ids": [doc_ids], "ends": [np.cumsum([len(x) for x in held])], "ids": [ids]})

        for b in batches:
            for doc_id, text in zip(b["doc_id"].astype(object), b["text"]):
                doc_ids.append(None if pd.isna(doc_id) else doc_id)
                held.append(np.append(encoder.encode(text or ""), np.uint32(END)))
                size += len(held[-1])
                if size >= shard_tokens:
                    yield shard()
                    doc_ids, held, size, part = [], [], 0, part + 1
        if held:
            yield shard()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInPandas(run, f"part int, doc_ids array<{key}>, ends array<bigint>, ids binary")
    shards.withColumn("piece", F.spark_partition_id()).write.mode("errorifexists").option("maxRecordsPerFile", 1).parquet(path)
    return docs.sparkSession.read.schema(f"part int, doc_ids array<{key}>, ends array<bigint>, ids binary, piece int").parquet(path)


def read_token_spans(shards: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the shards.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    checksum of its ids as little-endian 32-bit integers.
    """
    key = shards.schema["doc_ids"].dataType.elementType.simpleString()
    # One short row per shard.
    before = Window.orderBy("piece", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("piece", "part", F.element_at("ends", -1).alias("size")).select("piece", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for piece, part, doc_ids, ends, data in zip(b["piece"], b["part"], b["doc_ids"], b["ends"], b["ids"]):
                ids = WaveletMatrix.from_bytes(data).to_array().astype("<u4")
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                sums = [zlib.crc32(ids[i:j]) for i, j in zip(starts, ends)]
                yield pd.DataFrame({"piece": piece, "part": part, "doc_id": pd.Series(list(doc_ids), dtype=object), "at": starts, "n_tokens": ends - starts, "ids_crc32": sums})

    read = shards.mapInPandas(run, f"piece int, part int, doc_id {key}, at bigint, n_tokens bigint, ids_crc32 bigint")
    return read.join(starts, ["piece", "part"]).select("doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
