"""Text statistics and quality rules whose cutoffs are proven not to reject good documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordo.llm.words import window_hashes, words
from ordo.session import checkpoint_root

#: At most this share of good documents of any stratum may be rejected by the fitted cutoffs together ...
MAX_FALSE_REJECTION = 0.05
#: ... which holds for all strata at once, unless an event of this probability has happened.
ERROR = 0.05
#: Rule values lie between 0 and 1; cutoffs are tried at every multiple of one over this.
STEPS = 50
#: The cutoffs of at most this many strata are sent to every executor.
BROADCAST_STRATA = 10_000

MIN_WORDS = 50
RULES = ("symbols", "repeats", "copied_lines", "capitals", "short_of_words")


def text_statistics(docs: DataFrame, *columns: str) -> DataFrame:
    """Counts over each whole text, and the given columns of ``docs``.

    ``n_words`` and ``word_chars``: runs of characters other than ASCII white
    space, and their code points. ``n_symbols``: characters of
    ``#*$%&|<>``. ``n_dup_lines``: lines with a word that equal an earlier
    line. ``n_repeat_words``: words inside 3-word windows that occur at least
    twice in the text. ``n_capitals``: upper-case letters.
    ``n_short_words``: words of one to three letters. All are 0 for null or
    blank texts.

    Windows are compared by 64-bit hash. Their positions are sorted only in
    texts that repeat one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select(
        *columns,
        text.alias("t"),
        words(text).alias("w"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    n = F.size("w")
    hashed = base.withColumn("h", F.transform("w", lambda w: F.xxhash64(w))).withColumn("h", window_hashes("h", 3))
    found = hashed.select("*", (F.size(F.array_distinct("h")) < F.size("h")).alias("repeats")).select(
        "*", F.when(F.col("repeats"), F.sort_array(F.transform("h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("s")
    )
    # Beside an equal hash on either side, a window is one of several.
    none = F.struct(F.lit(None).cast("bigint").alias("h"), F.lit(None).cast("int").alias("i"))
    before = F.concat(F.array(none), F.slice("s", F.lit(1), F.greatest(F.size("s") - 1, F.lit(0))))
    after = F.concat(F.slice("s", F.lit(2), F.greatest(F.size("s"), F.lit(1))), F.array(none))
    equal = F.zip_with(
        F.zip_with("s", before, lambda a, b: F.struct(a["h"].alias("h"), a["i"].alias("i"), F.coalesce(a["h"] == b["h"], F.lit(False)).alias("e"))),
        after,
        lambda a, b: F.when(a["e"] | F.coalesce(a["h"] == b["h"], F.lit(False)), a["i"]),
    )
    covered = F.size(F.array_distinct(F.flatten(F.transform(F.filter(equal, lambda i: i.isNotNull()), lambda i: F.array(i, i + 1, i + 2)))))
    return found.select(
        *columns,
        n.cast("bigint").alias("n_words"),
        F.length(F.translate("t", " \t\n\x0b\x0c\r", "")).cast("bigint").alias("word_chars"),
        (F.length("t") - F.length(F.translate("t", "#*$%&|<>", ""))).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(F.col("repeats"), covered).otherwise(0).cast("bigint").alias("n_repeat_words"),
        F.length(F.regexp_replace("t", r"\P{Lu}+", "")).cast("bigint").alias("n_capitals"),
        F.size(F.filter("w", lambda w: F.length(w) <= 3)).cast("bigint").alias("n_short_words"),
        F.size("lines").cast("bigint").alias("n_lines"),
    )


def _fails_base() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _rule_values() -> Column:
    """One value from 0 (fine) to 1 (suspect) for each of RULES."""
    share = lambda a, b: F.least(F.lit(1.0), F.col(a) / F.greatest(F.col(b), F.lit(1)))
    values = {
        "symbols": share("n_symbols", "n_words"),
        "repeats": share("n_repeat_words", "n_words"),
        "copied_lines": share("n_dup_lines", "n_lines"),
        "capitals": share("n_capitals", "word_chars"),
        "short_of_words": 1 - share("n_short_words", "n_words"),
    }
    return F.array(*(F.struct(F.lit(k).alias("rule"), F.floor(values[k] * STEPS).cast("int").alias("step")) for k in RULES))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial(n, p) and k below the mean, exact to about ten digits.

    The largest term comes from Stirling's series; each earlier term follows
    from the one after it. Terms more than ten standard deviations away are
    below the precision of a double and end the sum.
    """

    def log_factorial(x: Column) -> Column:
        y = x + 11.0  # the series is exact enough from 11 on; the product brings it back
        series = (y - 0.5) * F.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * F.pow(y, F.lit(3))) + 1 / (1260 * F.pow(y, F.lit(5)))
        return series - sum((F.log(x + float(i)) for i in range(1, 11)), F.lit(0.0))

    k, n = k.cast("double"), n.cast("double")
    log_last = log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p))
    terms = F.least(k, 10 * F.sqrt(n * p) + 50).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"), k.alias("k"), n.alias("n"))

    def add(s: Column, i: Column) -> Column:
        term = s["term"] * (s["k"] - i + 1) / (s["n"] - s["k"] + i) * ((1 - p) / p)
        return F.struct(term.alias("term"), (s["total"] + term).alias("total"), s["k"].alias("k"), s["n"].alias("n"))

    steps = F.when(terms > 0, F.sequence(F.lit(1), terms)).otherwise(F.array().cast("array<int>"))
    return F.exp(log_last) * F.aggregate(steps, start, add, lambda s: s["total"])


def fit_cutoffs(holdout: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """Cutoffs ``stratum, rule, cutoff, rejected_good, good``: a document fails a rule if its value reaches the cutoff.

    ``holdout`` has the text statistics, ``stratum`` and ``good`` (boolean).
    For each stratum and rule, cutoffs are tested from the mildest down. One
    is proven while so few good documents would be so likely rejected by
    chance only if the true share were below the limit (exact binomial
    bound); the first failure ends the sequence, which therefore needs no
    correction. The limit is divided among the rules, and the error among all
    stratum and rule pairs (Bonferroni). Of the proven cutoffs the one that
    best separates bad from good documents is taken, the mildest if several
    do. Strata with too few labels to prove anything get no cutoff.
    """
    limit = max_false_rejection / len(RULES)
    values = holdout.where("good is not null and not coalesce(base_failed, false)").select("stratum", "good", F.explode(_rule_values()).alias("v")).select("stratum", "good", "v.*")
    counts = values.groupBy("stratum", "rule", "step").agg(F.count_if("good").alias("g"), F.count_if(~F.col("good")).alias("b"))
    # From here on a table of at most strata x rules x steps rows.
    own = Window.partitionBy("stratum", "rule")
    milder = own.orderBy(F.desc("step"))
    tried = counts.select(
        "stratum", "rule", F.col("step").alias("cutoff"),
        F.sum("g").over(milder).alias("rejected_good"), F.sum("b").over(milder).alias("rejected_bad"), F.sum("g").over(own).alias("good"), F.sum("b").over(own).alias("bad"),
    ).crossJoin(F.broadcast(counts.agg(F.count_distinct("stratum").alias("strata"))))
    below = F.col("rejected_good") < F.col("good") * limit
    chance = F.when(below, binomial_tail(F.when(below, F.col("rejected_good")).otherwise(0), F.greatest("good", F.lit(1)), limit)).otherwise(1.0)
    tested = tried.withColumn("failed", (chance > error / (F.col("strata") * len(RULES))).cast("int")).withColumn("failures", F.sum("failed").over(own.orderBy(F.desc("cutoff"))))
    gain = F.col("rejected_bad") / F.greatest("bad", F.lit(1)) - F.col("rejected_good") / F.greatest("good", F.lit(1))
    best = tested.where("failures = 0").withColumn("gain", gain).where("gain > 0")
    return best.groupBy("stratum", "rule").agg(F.max_by(F.struct("cutoff", "rejected_good", "good"), F.struct("gain", "cutoff")).alias("x")).select("stratum", "rule", "x.*")


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **limits: float) -> DataFrame:
    """The text statistics of every document with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of them repeated.
    Others are kept unless they reach a cutoff fitted (``fit_cutoffs``) on
    the documents that ``labels`` (``doc_id``, ``quality`` 1 or 0) covers.
    Copies of a text prove nothing more: each text counts once in a stratum,
    and the limit on false rejection holds for different texts.

    Null texts fail the base rule. A null stratum is a stratum of its own.
    Labels without document, or null, are ignored; a doc_id labelled both
    ways counts as both. Repeated rows are judged alike.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))
    stats = text_statistics(rows, "doc_id", "text_hash", "stratum").withColumn("base_failed", _fails_base()).checkpoint()
    good = labels.where("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good")).distinct()
    proof = stats.join(good, "doc_id").dropDuplicates(["stratum", "text_hash", "good"])
    cutoffs = fit_cutoffs(proof, **limits).groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")).checkpoint()
    if cutoffs.count() <= BROADCAST_STRATA:
        cutoffs = F.broadcast(cutoffs)
    judged = stats.join(cutoffs, "stratum", "left").withColumn("v", _rule_values())
    fails = F.expr("exists(v, x -> coalesce(x.step >= cutoffs[x.rule], false))")
    return judged.withColumn("kept", ~F.col("base_failed") & ~fails).drop("stratum", "text_hash", "cutoffs", "v")
