"""Phrases whose words occur together far more often than apart, the best of each language."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordo.operators.joins import split_join
from ordo.session import checkpoint_root

LONGEST = 4
MIN_COUNT = 30
#: A phrase goes if a longer one holds it in this share (fifths) of its occurrences.
HELD_FIFTHS = 4
#: Bits of a filter; its size never grows, and a wrong hit only costs a count.
FILTER_BITS = 1 << 26
#: Texts are counted in portions of about this many bytes.
PORTION = 1 << 20

BREAK = b"\xff"  # no text holds this byte; it stands where phrases may not cross
_LOWER = bytes(range(256)).translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 10))


def _mix(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of word hashes, telling their order."""
    h = np.zeros(len(parts[0]), np.uint64)
    for x in parts:
        h = (h ^ x) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(32)
    return h


def _word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(lang.encode())
    return np.array([xxhash.xxh64_intdigest(w, seed) for w in words], np.uint64)


def _hits(bits: np.ndarray, h: np.ndarray) -> np.ndarray:
    at = h % np.uint64(FILTER_BITS)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """A bit set that holds every phrase of ``phrases`` (``lang, phrase``, all of one length); others may hit by chance."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for lang, found in b.groupby("lang")["phrase"]:
                words = [p.encode().split(b" ") for p in found]
                at = _mix([_word_hashes(lang, list(part)) for part in zip(*words)]) % np.uint64(FILTER_BITS)
                yield pd.DataFrame({"block": (at >> np.uint64(6)).astype(np.int64), "bits": (np.uint64(1) << (at & np.uint64(63))).view(np.int64)})

    blocks = phrases.select("lang", "phrase").mapInPandas(run, "block bigint, bits bigint").groupBy("block").agg(F.bit_or("bits").alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS >> 6, np.int64)
    bits[blocks["block"]] = blocks["bits"]
    return bits.view(np.uint64)


Chosen = Callable[[int, list[np.ndarray]], np.ndarray]


def _count_portion(lang: str, texts: list[str], sizes: tuple[int, ...], chosen: Chosen | None) -> pd.DataFrame:
    """``phrase, n`` of the chosen phrases in some texts of one language."""
    joined = BREAK.join([t.encode().translate(_LOWER) for t in texts] + [b""])
    words = np.array(joined.replace(BREAK, b" " + BREAK + b" ").split(), dtype=object)  # only spaces are left of what split() drops
    codes, known = pd.factorize(words)
    inside = np.array([w != BREAK for w in known])[codes]
    hashes = _word_hashes(lang, list(known))[codes] if chosen else codes
    phrases, counts = [], []
    for size in sizes:
        m = len(codes) - size + 1
        if m <= 0:
            continue
        ok = np.logical_and.reduce([inside[i : i + m] for i in range(size)])
        at = np.flatnonzero(ok)
        if chosen:
            at = at[chosen(size, [hashes[at + i] for i in range(size)])]
        if not len(at):
            continue
        which = codes[at]
        for i in range(1, size):  # dense numbers keep the products small
            which = pd.factorize(which * len(known) + codes[at + i])[0]
        which = pd.factorize(which)[0]
        first = np.empty(which.max() + 1, np.int64)
        first[which[::-1]] = at[::-1]
        phrases += [b" ".join(words[i : i + size]).decode() for i in first]
        counts.append(np.bincount(which))
    if sizes == (1,):
        phrases.append("")
        counts.append([inside.sum()])
    n = np.concatenate(counts) if counts else np.array([], np.int64)
    return pd.DataFrame({"lang": np.full(len(n), lang, dtype=object), "phrase": np.array(phrases, dtype=object), "n": n}, dtype=object).astype({"n": np.int64})


def count_phrases(docs: DataFrame, sizes: tuple[int, ...], chosen: Chosen | None = None, least: int = MIN_COUNT) -> DataFrame:
    """``lang, phrase, n``: the phrases of the given lengths that occur ``least`` times, counted over all texts.

    ``docs`` has ``lang`` and ``text``. Counts of single words come with a
    row for the empty phrase: the number of all words. ``chosen`` picks
    occurrences by the hashes of their words; it must pick all or none of a phrase.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for lang, texts in b.groupby("lang")["text"]:
                held, size = [], 0
                for t in texts:
                    held.append(t)
                    size += len(t)
                    if size > PORTION:
                        yield _count_portion(lang, held, sizes, chosen)
                        held, size = [], 0
                yield _count_portion(lang, held, sizes, chosen)

    counted = docs.mapInPandas(run, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= least) | (F.col("phrase") == ""))


SCORE = "(cast(2000000 as decimal(7,0)) * cast({a} as decimal(19,0))) div (cast({l} as decimal(20,0)) + {r})"  # products may pass 64 bits


def _score_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of phrases whose parts are all in ``counts``: the cut of the lowest score, the first of several."""
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.size(F.split("phrase", " ")).alias("size")).select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substr(phrase, length(first) + 2)"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = split_join(cuts, counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    lowest = cuts.withColumn("score", F.expr(SCORE.format(a="a", l="l", r="r"))).groupBy("lang", "phrase", "a", "size").agg(F.count("*").alias("known"), F.min(F.struct("score", "k", "l", "r")).alias("x"))
    return lowest.where("known = size - 1").select("lang", "phrase", "a", "x.l", "x.r", "x.score")


def _not_held(scored: DataFrame, longer: DataFrame) -> DataFrame:
    """The phrases that no longer one holds in most places; one word more is enough to look at, as it occurs at least as often as two more."""
    parts = F.array(F.expr("substring_index(phrase, ' ', size(split(phrase, ' ')) - 1)"), F.expr("substr(phrase, instr(phrase, ' ') + 1)"))
    most = longer.select("lang", "n", F.explode(parts).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    return split_join(scored, most, ["lang", "phrase"], "left").where(f"within is null or 5 * within < {HELD_FIFTHS} * a").drop("within")


def best_phrases(docs: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are cut at ``.,;:!?`` and line ends, and words at spaces and tabs; A-Z
    count as lower case. Phrases of two to four words that occur 30 times or
    more (``a``) are candidates. Cut in two, a phrase scores two million
    times ``a`` over the occurrences of both parts (``l`` and ``r``); its
    lowest score counts. A phrase goes if a longer one holds it in at least
    four fifths of its places. ``n`` counts all words of the language.

    Pairs are counted first. A longer phrase occurs at most as often as its
    first pair and its last, which bounds its score from above. So only pairs
    whose bound reaches the score of a promising rank are grown, best first.
    If fewer than ``top`` phrases of a language survive at that score, the
    rank asked for is doubled and the pairs newly in reach are grown; ties of
    the last place are then all known. Each step reads the texts once more.

    Null texts have no words; a null language is ``und``. Repeated rows count
    each time. Only ``lang`` and ``text`` are read.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    words = count_phrases(texts, (1,)).checkpoint()
    often = phrase_filter(words.where("phrase <> ''"))
    pairs = count_phrases(texts, (2,), lambda size, h: _hits(often, _mix(h[:1])) & _hits(often, _mix(h[1:]))).checkpoint()
    scored = _score_cuts(pairs, words).withColumn("bound", F.expr(SCORE.format(a="a", l="least(l, r)", r="a"))).checkpoint()
    linked, grown, longer, rank = phrase_filter(pairs), None, None, top
    unsettled = pairs.select("lang").distinct()
    while True:
        rank *= 2
        steps = scored.groupBy("lang", "score").count().withColumn("place", F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("score"))))
        floors = pairs.select("lang").distinct().join(steps.where(F.col("place") >= rank).groupBy("lang").agg(F.max("score").alias("floor")), "lang", "left").fillna(0, ["floor"])
        reach = phrase_filter(scored.join(floors.join(unsettled, "lang", "left_semi"), "lang").where("bound >= floor"))
        before = grown if grown is not None else np.zeros_like(reach)

        def chosen(size: int, h: list[np.ndarray], reach=reach, before=before) -> np.ndarray:
            both = [_mix(h[i : i + 2]) for i in range(size - 1)]
            ends = both[0], both[-1]
            new = (_hits(reach, ends[0]) | _hits(reach, ends[1])) & ~(_hits(before, ends[0]) | _hits(before, ends[1]))
            return np.logical_and.reduce([new, *(_hits(linked, x) for x in both)])

        found = count_phrases(texts, tuple(range(3, LONGEST + 1)), chosen).checkpoint()
        longer = found if longer is None else longer.union(found)
        grown = before | reach
        every = scored.drop("bound").union(_score_cuts(longer, words.union(pairs).union(longer)))
        kept = _not_held(every.join(floors, "lang").where("score >= floor"), longer).checkpoint()
        enough = kept.groupBy("lang").count().where(F.col("count") >= top).select("lang")
        unsettled = floors.where("floor > 0").select("lang").join(enough, "lang", "left_anti").checkpoint()
        if unsettled.isEmpty():
            break
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    total = words.where("phrase = ''").select("lang", F.col("n"))
    return (
        kept.withColumn("rank", place.cast("bigint")).where(F.col("rank") <= top).join(total, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
