"""Documents that hold benchmark questions, also with other numbers, names or units filled in."""

from __future__ import annotations

import struct
from itertools import product

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordo.llm.words import window_hashes, words
from ordo.operators.joins import split_join

PUNCTUATION = ".,;:!?\"()[]{}«»“”„…"
WINDOW = 5
#: No line of fewer than WINDOW ordinary words is as long as this.
SHORT_CHARACTERS = 1000
#: A text holds an item if it repeats this share of the item's words, or so many words in a row.
MIN_COVERAGE, LONG_RUN = 0.8, 13
#: Benchmarks of at most this many windows (16 bytes each) are sent to every executor; larger ones are joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000

UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters "
    "mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons "
    "ml l litre litres liter liters gallon gallons cup cups "
    "s sec min h second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars cent cents euro euros percent degree degrees mph kmh"
).split()
SLOTS = ("<name>", "<num>", "<unit>")
#: A capitalised word inside a sentence: surely a name.
INSIDE = r"(?<=[\p{L}\p{N},] )\p{Lu}[\p{L}'’]*\p{Ll}[\p{L}'’]*"


def _template(text: Column) -> Column:
    """The text's words with numbers, names and units as typed placeholders, lower case, without punctuation.

    A word stays one word, so positions agree with ``words(text, PUNCTUATION)``.
    Every capitalised word counts as a name, as a question's sentences may begin with one.
    """
    t = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    t = F.regexp_replace(t, r"\p{Lu}(?<![^ \"(\[{«“„].)[\p{L}'’]*\p{Ll}[\p{L}'’]*", "<name>")
    numbers = F.regexp_replace(t, r"(?<![^ ])[^ \p{Nd}]*+\p{Nd}[^ ]*+", "<num>")
    units = F.regexp_replace(numbers, rf"<num> (?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", "<num> <unit>")
    return words(F.lower(F.when(t.rlike(r"\p{Nd}"), units).otherwise(t)), PUNCTUATION)


def _written(text: Column) -> Column:
    """The text's words as they are, in lower case and without punctuation."""
    return words(F.lower(text), PUNCTUATION)


def _hash_of(words: tuple[str, ...]) -> int:
    """What ``xxhash64`` gives for the hashes of some words."""
    signed = lambda h: h - (1 << 64) if h >> 63 else h
    seed = 42
    for w in words:
        seed = xxhash.xxh64_intdigest(struct.pack("<q", signed(xxhash.xxh64_intdigest(w.encode(), 42))), seed)
    return signed(seed)


#: Hashes of windows that hold nothing but placeholders and would meet everywhere.
EMPTY = [_hash_of(words) for words in product(SLOTS, repeat=WINDOW)]


def _windows(df: DataFrame, *ids: str) -> DataFrame:
    """``pos, h``: a hash of every run of WINDOW words of the text's template; none for shorter texts.

    Runs of placeholders alone are hashed as written.
    """
    hashed = df.select(*ids, "text", F.transform(_template(F.col("text")), lambda w: F.xxhash64(w)).alias("w")).withColumn("h", window_hashes("w", WINDOW))
    bare = F.exists("h", lambda h: h.isin(EMPTY))
    hashed = hashed.withColumn("w", F.when(bare, F.transform(_written(F.col("text")), lambda w: F.xxhash64(w)))).withColumn("w", F.when(F.col("w").isNotNull(), window_hashes("w", WINDOW)))
    told = F.when(F.col("w").isNull(), F.col("h")).otherwise(F.zip_with("h", "w", lambda h, w: F.when(h.isin(EMPTY), w).otherwise(h)))
    return hashed.select(*ids, F.posexplode(told).alias("pos", "h"))


def _short_leaks(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Items of fewer than WINDOW words that fill a line of a text: ``text_hash, item, coverage, n_changed``."""
    written = F.array_join(_written(F.col("text")), " ")
    lines = texts.select("text_hash", F.explode(F.split("text", "[\n\r]+")).alias("text")).where(F.length("text") < SHORT_CHARACTERS)
    return lines.select("text_hash", written.alias("line")).join(items.select("item", written.alias("line")), "line").select("text_hash", "item", F.lit(1.0).alias("coverage"), F.lit(0).alias("n_changed")).distinct()


def _found(runs: DataFrame) -> DataFrame:
    """Texts and items whose ``runs`` (alignments) hold enough of the item's ``n`` words, or many in a row."""
    return (
        runs.groupBy("text_hash", "item", "n").agg(F.collect_list(F.struct("shift", "at", "near", "n_changed")).alias("runs"))
        .withColumn("coverage", F.size(F.array_distinct(F.flatten("runs.near"))) / F.col("n"))
        .where((F.col("coverage") >= MIN_COVERAGE) | F.exists("runs", lambda r: _in_a_row(r["at"])))
    )


def _in_a_row(at: Column) -> Column:
    """Whether sorted window positions hold LONG_RUN words without a gap."""
    more = LONG_RUN - WINDOW
    return F.exists(F.sequence(F.lit(0), F.size(at)), lambda i: F.coalesce(F.get(at, i + more) == F.get(at, i) + more, F.lit(False)))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Texts that repeat a benchmark item: ``text_hash, item_id, coverage, n_changed``.

    Both sides become templates (numbers, names and units are placeholders),
    and equal windows of five words meet by hash. Windows at one distance
    between text and item form an alignment. Equal words up to five words
    away from such a window belong to it, so a changed word does not break it.
    An alignment counts only if its slots are filled consistently: equal
    values of the item are equal in the text. Words capitalised only where
    sentences begin may be ordinary ones and are not held to this. More than
    two changed values for each ordinary word are a list, not a question.

    An item is found if consistent alignments hold at least 0.8 of its words
    (``coverage``), or if one holds 13 words in a row. ``n_changed`` counts slot
    values that differ: 0 for a verbatim copy, more for a re-parameterised one.

    ``text_hash`` is ``xxhash64(text)``, so repeated texts count once. Null
    and blank texts hold nothing. Items of fewer than five words are ordinary
    phrases in most texts; they are found only as written, and where they fill
    a line. Items repeated with id and text count once.
    """
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    items = items.select(F.struct("item_id", F.xxhash64("text").alias("h")).alias("item"), "text", F.size(_written(F.col("text"))).alias("n"))
    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text")
    short = items.where(F.col("n").between(1, WINDOW - 1))
    wanted = _windows(items, "item", "n").select("item", "n", F.col("pos").alias("at"), "h")
    if wanted.count() <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)

    aligned = (
        _windows(texts, "text_hash").join(wanted, "h")
        .groupBy("text_hash", "item", "n", (F.col("pos") - F.col("at")).alias("shift")).agg(F.sort_array(F.collect_set("at")).alias("at"))
        .withColumn("near", F.expr(f"array_distinct(flatten(transform(at, p -> sequence(greatest(p - {WINDOW}, 0), least(p + {2 * WINDOW - 1}, n - 1)))))"))
    )
    likely = _found(aligned.withColumn("n_changed", F.lit(0))).select("text_hash", "item", "n", F.explode("runs").alias("run"))

    # Few texts get this far. Only their words are read again, to compare them with the item's.
    read = split_join(texts, likely.select("text_hash").distinct(), ["text_hash"]).dropDuplicates(["text_hash"])
    names = F.transform(F.regexp_extract_all("text", F.lit(INSIDE), F.lit(0)), F.lower).alias("names")
    placed = (
        likely.select("text_hash", "item", "n", "run.shift", "run.at", "run.near")
        .join(read.select("text_hash", _written(F.col("text")).alias("d"), _template(F.col("text")).alias("v")), "text_hash")
        .join(items.select("item", _written(F.col("text")).alias("q"), _template(F.col("text")).alias("w"), names), "item")
        .withColumn("near", F.expr("filter(near, p -> get(w, p) = get(v, p + shift) or get(q, p) = get(d, p + shift))"))
    )
    bare = lambda x: F.regexp_replace(x, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    filled = placed.select(
        "text_hash", "item", "n", "shift", "at", "near", "names",
        F.expr(f"filter(transform(near, p -> struct(get(w, p) as kind, get(q, p) as item, get(d, p + shift) as text)), x -> x.kind in {SLOTS})").alias("s"),
    )
    filled = filled.withColumn("ordinary", F.size("near") - F.size("s")).withColumn(
        "s", F.array_distinct(F.transform("s", lambda x: F.struct(x["kind"].alias("kind"), bare(x["item"]).alias("item"), bare(x["text"]).alias("text"))))
    )
    sure = F.filter("s", lambda x: (x["kind"] != "<name>") | F.array_contains("names", x["item"]))
    consistent = F.size(sure) == F.size(F.array_distinct(F.transform(sure, lambda x: F.struct(x["kind"], x["item"]))))
    changed = F.size(F.filter("s", lambda x: x["item"] != x["text"]))
    kept = filled.where(consistent).withColumn("n_changed", changed).where(F.col("n_changed") <= 2 * F.col("ordinary"))
    found = _found(kept).select("text_hash", "item", "coverage", F.array_max("runs.n_changed").alias("n_changed"))
    if not short.isEmpty():
        found = found.union(_short_leaks(texts, short))
    return found.select("text_hash", F.col("item.item_id").alias("item_id"), "coverage", "n_changed")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document that repeats benchmark items: ``doc_id, item_ids, coverage, n_changed`` (see ``find_leaks``).

    Rows that share a doc_id are one document.
    """
    leaks = find_leaks(docs, benchmark).groupBy("text_hash").agg(
        F.collect_set("item_id").alias("item_ids"), F.max("coverage").alias("coverage"), F.max("n_changed").alias("n_changed")
    )
    return split_join(docs.select("doc_id", F.xxhash64("text").alias("text_hash")), leaks, ["text_hash"]).groupBy("doc_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"), F.max("coverage").alias("coverage"), F.max("n_changed").alias("n_changed")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark item, with all their columns; null texts stay."""
    leaks = find_leaks(docs, benchmark).select(F.struct("text_hash").alias("_leak")).distinct()
    # On a struct, so that Spark may split the copies of one text, or the many without text, over tasks.
    return docs.join(leaks, F.struct(F.xxhash64(docs["text"]).alias("text_hash")) == leaks["_leak"], "left_anti")
