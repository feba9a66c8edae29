"""Near-duplicate classes of documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordo.llm.components import connected_components
from ordo.session import checkpoint_root

SEED = 42
#: Fingerprints that differ in at most this many bits are linked.
MAX_BITS = 2
#: Blocks with more members than this are linked through midpoints instead of pair by pair.
CROWDED = 16


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """64-bit SimHash of a text: each bit is set if it is set in over half the shingles' hashes.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. Shorter texts are one shingle; a text without words gives 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    n = min(words_per_shingle, len(words))
    hashes = [digest(b" ".join(s), SEED) for s in zip(*(words[i:] for i in range(n)))]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounds the memory of very long texts
        part = np.array(hashes[at : at + (1 << 16)], dtype="<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id, fp`` for every row; fp is the fingerprint's 64 bits as a signed bigint."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            fp = np.array([fingerprint(t, words_per_shingle) for t in b["text"]], dtype=np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": b["doc_id"], "fp": fp})

    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fp bigint")


def _block_keys(fp: Column) -> Column:
    """The fingerprint's four 16-bit blocks, two at a time: two changed bits leave two blocks whole."""
    masks = [0xFFFF << (16 * i) for i in range(4)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return F.array(*(F.struct(F.lit(i).alias("i"), fp.bitwiseAND(F.lit(signed(a | b))).alias("v")) for i, (a, b) in enumerate(combinations(masks, 2))))


def close_links(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most two bits apart.

    ``prints`` has one row per distinct fingerprint ``fp`` with its label
    ``rep``. Fingerprints meet where they share a block key. Members of small
    blocks are compared pair by pair. In a crowded block that would grow with
    the square of its size; its members are instead listed under each value
    one bit away, and two of them share such a midpoint exactly if they are
    at most two bits apart. At most 65 fingerprints surround a midpoint, and
    each is linked to the smallest of them, so the links grow in proportion.
    """
    keyed = prints.select("fp", "rep", F.explode(_block_keys(F.col("fp"))).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = keyed.join(sizes, "key")

    block = met.where(F.col("n") <= CROWDED).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("fp", "rep"))).alias("m"))
    pairs = block.select(F.posexplode("m").alias("i", "x"), "m").select("x", F.explode(F.expr("slice(m, i + 2, size(m))")).alias("y"))
    near = pairs.where(F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= MAX_BITS).select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b"))

    flips = F.array(F.lit(0).cast("bigint"), *(F.lit((1 << i) - ((1 << 64) if i == 63 else 0)).cast("bigint") for i in range(64)))
    crowded = met.where(F.col("n") > CROWDED).select("fp", "rep").distinct()
    around = crowded.select("rep", F.col("fp"), F.explode(flips).alias("flip")).select("rep", F.col("fp").bitwiseXOR(F.col("flip")).alias("mid"))
    hubs = around.groupBy("mid").agg(F.collect_list("rep").alias("m")).where(F.size("m") > 1)
    through = hubs.select(F.explode("m").alias("a"), F.array_min("m").alias("b")).where("a <> b")
    return near.union(through).distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The near-duplicate class of every document: ``doc_id, fp, component_id``.

    Two documents are linked if their fingerprints differ in at most two bits
    (the only distance offered: blocks and midpoints are built for it); a
    class is everything that links reach, named by its smallest doc_id.
    Equal fingerprints are one node of the graph, so a text copied a million
    times adds no links.

    Null, empty and blank texts have fingerprint 0 and are linked like any
    other. Repeated rows each return a row. A row with a null doc_id gets the
    class of its fingerprint, null if nothing in it has an id. Only
    ``doc_id`` and ``text`` are read.
    """
    if max_bits != MAX_BITS:
        raise ValueError(f"max_bits must be {MAX_BITS}")
    checkpoint_root(docs.sparkSession)
    found = fingerprints(docs, words_per_shingle).checkpoint()
    prints = found.groupBy("fp").agg(F.min("doc_id").alias("rep"))
    linked = connected_components(close_links(prints.where("rep is not null")))
    classes = (
        prints.join(linked, prints["rep"] == linked["node"], "left")
        .select(F.struct("fp").alias("k"), F.coalesce("component", "rep").alias("component_id"))
    )
    return found.withColumn("k", F.struct("fp")).join(classes, "k").select("doc_id", "fp", "component_id")


def one_per_class(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents whose id names their near-duplicate class, with all their columns.

    Of rows repeated under one doc_id, one stays. Rows without a doc_id all
    stay, as no class can be named by them.
    """
    found = near_duplicates(docs, words_per_shingle, max_bits)
    kept = found.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).union(docs.where("doc_id is null"))
