"""Language spans of mixed-language text, and the main language of each document."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordo.llm import ngrams

#: Texts of at most about this many labelled documents are counted to fit the model.
FIT_DOCUMENTS = 20_000
#: What a change of language costs, in the units of the word scores (logs).
SWITCH = 12.0
UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
#: Texts scored at a time.
ROWS = 500

#: First code points of script ranges and the script that starts there.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "other"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"),
)
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_STARTS = np.array([start for start, _ in SCRIPTS])
_SCRIPT = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])


def _words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def _scripts(words: list[str]) -> np.ndarray:
    return _SCRIPT[np.searchsorted(_STARTS, [ord(w[0]) for w in words], side="right") - 1]


class LanguageModel:
    """Word scores per language, and which languages each script may be."""

    def __init__(self, languages: list[str], odds: np.ndarray, uses: np.ndarray):
        self.languages, self.odds, self.uses = languages, odds, uses

    def scores(self, words: list[str]) -> np.ndarray:
        """Log scores of distinct words; languages that do not use the word's script are out of the question."""
        s = ngrams.word_scores(words, self.odds)
        allowed = self.uses[_scripts(words)]
        allowed[~allowed.any(axis=1)] = True  # a script that no language was learned with
        return np.where(allowed, s, -1e3)


def fit_languages(labelled: DataFrame, max_documents: int = FIT_DOCUMENTS) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang`` of rows where both are given.

    If there are more than ``max_documents`` rows, an even sample of about
    that many is counted, chosen by a hash of id and text. Only counts by
    language and n-gram bucket, or by language and script, reach the driver.
    """
    rows = labelled.select("doc_id", "text", F.col("lang").cast("string").alias("label")).where("text is not null and label is not null")
    n = rows.count()
    if n > max_documents:
        rows = rows.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < round(1_000_000 * max_documents / n))
    rows = rows.drop("doc_id")
    counts = ngrams.count_by_class(rows, _words).toPandas()
    if counts.empty:
        return LanguageModel([UNDETERMINED], np.zeros((ngrams.BUCKETS, 1), np.float32), np.ones((len(SCRIPT_NAMES), 1), bool))
    languages, odds = ngrams.log_odds(counts)

    def scripts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for label, texts in b.groupby("label")["text"]:
                words = [w for t in texts for w in _words(t)]
                if words:
                    found, times = np.unique(_scripts(words), return_counts=True)
                    yield pd.DataFrame({"label": label, "script": found, "n": times})

    seen = rows.mapInPandas(scripts, "label string, script int, n bigint").groupBy("label", "script").agg(F.sum("n").alias("n")).toPandas()
    uses = np.zeros((len(SCRIPT_NAMES), len(languages)))
    uses[seen["script"], seen["label"].map({x: i for i, x in enumerate(languages)})] = seen["n"]
    return LanguageModel(languages, odds, uses > 0.02 * uses.sum(axis=0))


def best_path(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language index of each word that maximises the sum of scores less ``switch`` for each change (Viterbi).

    Most texts are in one language, which a short proof shows without the
    search: if no run of words gains more than half a switch by leaving the
    language with the best total, no path beats staying in it.
    """
    best = int(scores.sum(axis=0).argmax())
    gain = np.cumsum(scores - scores[:, best : best + 1], axis=0)
    low = np.minimum.accumulate(np.vstack([np.zeros((1, gain.shape[1])), gain[:-1]]), axis=0)
    if (gain - low).max() <= switch / 2:
        return np.full(len(scores), best)
    rows = scores.tolist()
    value, langs = rows[0], range(scores.shape[1])
    came: list[list[int]] = []
    for row in rows[1:]:
        top = max(value)
        leader = value.index(top)
        floor = top - switch
        came.append([j if value[j] >= floor else leader for j in langs])
        value = [max(value[j], floor) + row[j] for j in langs]
    path = [value.index(max(value))]
    for back in reversed(came):
        path.append(back[path[-1]])
    return np.array(path[::-1])


def _tokens(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    found = [(m.group().lower(), m.span()) for m in WORD.finditer(text)]
    return [w for w, _ in found], [s for _, s in found]


def _main_languages(m: LanguageModel, texts: list[str | None], spans: bool, known_scripts: bool = False) -> Iterator[tuple[str, float, list]]:
    """Main language, its share of letters and, if asked for, the spans of each text.

    With ``known_scripts``, a text has no language if most of its letters are of scripts that no learned language uses.
    """
    split = [_tokens(t or "") if spans else (_words(t or ""), None) for t in texts]
    codes, distinct = pd.factorize(np.array([w for words, _ in split for w in words], dtype=object))
    table = m.scores(list(distinct)) if len(distinct) else None
    letters = np.array([sum(map(str.isalpha, w)) for w in distinct])
    strange = letters * ~m.uses[_scripts(list(distinct))].any(axis=1) if known_scripts and len(distinct) else np.zeros(len(distinct))
    at = 0
    for words, places in split:
        own = codes[at : at + len(words)]
        at += len(words)
        if not len(own) or not (size := letters[own]).any() or 2 * strange[own].sum() > size.sum():
            yield UNDETERMINED, 0.0, []
            continue
        path = best_path(table[own])
        share = np.bincount(path, weights=size, minlength=len(m.languages))
        top = int(share.argmax())
        runs = []
        if spans:
            cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
            runs = [{"lang": m.languages[path[i]], "start": places[i][0], "end": places[j - 1][1]} for i, j in zip(cuts, cuts[1:])]
        yield m.languages[top], float(share[top] / share.sum()), runs


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        yield from (b.iloc[at : at + ROWS].reset_index(drop=True) for at in range(0, len(b), ROWS))


def detect_languages(docs: DataFrame, model: LanguageModel, spans: bool = True) -> DataFrame:
    """``doc_id, lang_pred, score`` and, if asked for, ``spans`` for every row of ``docs``.

    ``lang_pred`` is the language of most letters and ``score`` its share of
    them. ``spans`` lists runs of words in one language as structs of lang,
    start and end (code points, end exclusive). A text that is null or has no
    letter is ``und`` with score 0 and no spans. Rows are scored by
    themselves, repeated or not; only ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in _pieces(batches):
            lang, score, runs = zip(*_main_languages(shared.value, list(b["text"]), spans))
            out = pd.DataFrame({"doc_id": b["doc_id"], "lang_pred": lang, "score": score})
            yield out.assign(spans=list(runs)) if spans else out

    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    kind += ", spans array<struct<lang: string, start: int, end: int>>" if spans else ""
    return docs.select("doc_id", "text").mapInPandas(run, kind)


def keep_languages(docs: DataFrame, model: LanguageModel, accepted: Collection[str] | None = None) -> DataFrame:
    """The documents, with all their columns, whose main language is accepted: by default any that the model knows.

    Texts that are null or have no letter go, and so do those written mostly
    in scripts that no learned language uses. Repeated rows are judged alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    wanted = frozenset(model.languages if accepted is None else accepted) - {UNDETERMINED}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:  # Arrow keeps every value of the other columns as it is
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                b = batch.slice(at, ROWS)
                texts = b.column(b.schema.get_field_index("text")).to_pylist()
                yield b.filter(pa.array([lang in wanted for lang, _, _ in _main_languages(shared.value, texts, False, known_scripts=True)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
