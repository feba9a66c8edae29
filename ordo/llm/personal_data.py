"""Personal data and credentials in texts: fixed formats, and identifiers found by what stands before them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordo.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
EMAIL_REST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: No address starts inside a run of digits: what fails from its first digit fails from any.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
#: What may be an identifier: a token with a digit or an at sign, and groups of digits that follow it.
CANDIDATE = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*[0-9@][^\x20\x09-\x0D]*(?:\x20[0-9][0-9().-]+(?![^\x20\x09-\x0D.,;:!?]))*")
EDGE = re.compile(r"^[^\w+@]+|[^\w]+$")
#: A name that a value is given to, as in ``phone: ...`` or ``"token" = "..."``.
NAME_BEFORE = re.compile(r"([A-Za-z][\w-]*)[\"']?\x20{0,3}[:=]\x20{0,3}[\"']?$")
NAME_INSIDE = re.compile(r"[^\w]*[A-Za-z][\w-]*[\"']?[:=](?!//)[\"']?")

SECRET = "secret"
#: Published formats of credentials: cloud access keys, code host and chat tokens, signed web tokens.
SECRET_FORMATS = re.compile(
    r"(?<![\w-])(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[oprsu]_[0-9A-Za-z]{36}|xox[abprs]-[0-9A-Za-z-]{10,}|AIza[\w-]{35}|eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+)(?![\w-])"
)
#: What is given to a name that ends so is a credential, if it has 8 characters or more.
SECRET_NAMES = ("password", "passwd", "pwd", "secret", "token", "api_key", "api-key", "apikey", "access_key", "access-key")

#: What an identifier of a kind looks like when it lacks the kind's format: a phone number without a prefix, an obscured address.
LOOKS = {
    "email": r"^[^ ]*[A-Za-z0-9][@._#-]+[A-Za-z0-9][^ ]*$",
    "ip": r"^[0-9A-Fa-f]*([.:]+[0-9A-Fa-f]+){2,}$",
    "card": r"^([ -]?[0-9]){12,19}$",
    "phone": r"^([ ().+/-]*[0-9]){7,15}$",
    SECRET: r"^(?=[^ ]*[0-9])(?=[^ ]*[A-Za-z])[^ ]{8,}$",
}

#: A pattern is trusted if it holds at least this many different known instances ...
MIN_INSTANCES = 5
#: ... they make up this share of those that are known or cannot be of their kind ...
MIN_PRECISION = 0.8
#: ... and this share of all.
MIN_KNOWN = 0.5


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their at signs, so that long runs of letters cost nothing."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in EMAIL_NAME:
            start -= 1
        rest = EMAIL_REST.match(text, at) if start < at else None
        if rest:
            end = rest.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def find_formats(text: str | None) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of emails, IP addresses, payment cards and phone numbers, in order of start, then kind."""
    found: list[tuple[int, int, str]] = []
    if not text:
        return found
    found += [(a, b, "email") for a, b in _emails(text)]
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x) <= 255 for x in m.group().split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m.group()) if len(m.group()) < 40 else ""
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m.group())) <= 15]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def _words_before(text: str, at: int) -> list[str]:
    """The two words before a place, in lower case; fewer at the start of a text."""
    reach = 40
    while True:
        found = TOKEN.findall(text[max(0, at - reach) : at])
        if len(found) > 2 or reach >= at:  # the first of them may be cut
            return [w.lower() for w in found[-2:]]
        reach *= 2


def _secrets(text: str, base: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Credentials of a published format that overlap no span of ``base``."""
    spans = [m.span() for m in SECRET_FORMATS.finditer(text)]
    return [(a, b, SECRET) for a, b in spans if not any(x < b and a < y for x, y, _ in base)]


def _contexts(text: str, base: list[tuple[int, int, str]]) -> Iterator[dict]:
    """Each known or possible identifier with its pattern: the name it is given to, else the two words before it."""
    places = sorted(base + _secrets(text, base))
    covered = [(a, b) for a, b, _ in places]
    k = 0
    for m in CANDIDATE.finditer(text):
        a, b = m.span()
        while k < len(covered) and covered[k][1] <= a:
            k += 1
        if k < len(covered) and covered[k][0] < b:
            continue
        name = NAME_INSIDE.match(text, a, b)
        if name:
            a = name.end()
        core = EDGE.sub("", text[a:b])
        if len(core) > 3:
            a = text.index(core, a)
            places.append((a, a + len(core), None))
    for a, b, kind in places:
        name = NAME_BEFORE.search(text, max(0, a - 60), a)
        before = [name[1].lower() + "="] if name else _words_before(text, a)
        if name and not kind and b - a >= 8 and before[0][:-1].endswith(SECRET_NAMES):
            kind = SECRET
        if name or len(before) == 2 or kind == SECRET:
            yield {"start": a, "end": b, "kind": kind, "pattern": " ".join(before), "instance": text[a:b]}


def learn_patterns(edges: DataFrame) -> DataFrame:
    """``pattern, kind``: contexts that announce one kind of identifier.

    ``edges`` has one row per place: the ``pattern`` (what stands before it),
    the ``instance`` found there, and its ``kind`` if the format settles it.
    Instances of known kind are the seeds. A pattern is trusted with a kind if
    enough of its different instances are known to be of it. Those that only
    may be of it (``LOOKS``) are what the pattern is to discover, so they are
    no errors; those of other kinds or looks are. An instance becomes known
    through a trusted pattern, which lets others be trusted in the next round,
    until a round trusts no new one. Patterns and instances are counted once
    for each pair, so copies of a document prove nothing.
    """
    graph = edges.groupBy("pattern", "instance").agg(F.max("kind").alias("kind"))
    looks = F.array_compact(F.array(*(F.when(F.col("instance").rlike(p), F.lit(kind)) for kind, p in LOOKS.items())))
    graph = graph.withColumn("looks", looks).checkpoint()
    seeds = graph.where("kind is not null").select("instance", "kind").distinct()
    open_ends = graph.where("kind is null").select("pattern", "instance", F.explode("looks").alias("kind"))
    known, count = seeds, -1
    while True:
        kinds = known.groupBy(F.struct("instance").alias("k")).agg(F.collect_set("kind").alias("kinds"))
        linked = graph.select("pattern", "looks", F.struct("instance").alias("k")).join(kinds, "k", "left")
        sizes = linked.groupBy("pattern").agg(F.count("*").alias("all"))
        votes = linked.select("pattern", F.col("kinds").isNotNull().alias("sure"), F.explode(F.coalesce("kinds", "looks")).alias("kind"))
        votes = votes.groupBy("pattern", "kind").agg(F.count_if("sure").alias("n"), F.count_if(~F.col("sure")).alias("open")).where(F.col("n") >= MIN_INSTANCES)
        enough = (F.col("n") >= MIN_PRECISION * (F.col("all") - F.col("open"))) & (F.col("n") >= MIN_KNOWN * F.col("all"))
        trusted = votes.join(sizes, "pattern").where(enough).select("pattern", "kind").checkpoint()
        if (now := trusted.count()) <= count or not now:
            return trusted
        count = now
        known = seeds.union(open_ends.join(trusted, ["pattern", "kind"]).select("instance", "kind")).distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, found`` for every row: spans by format, and spans that only their context gives away.

    Spans are structs of start, end (code points, end exclusive) and kind, in
    order. ``found`` has credentials (kind ``secret``), and identifiers of
    unknown format where trusted patterns (``learn_patterns``) announce them
    and they look like their kind. It never overlaps ``base``.

    Null and empty texts have no spans. Repeated rows each return a row, and
    texts that share a doc_id keep their own spans. Only ``doc_id`` and
    ``text`` are read.
    """
    checkpoint_root(docs.sparkSession)
    span = "struct<start: int, end: int, kind: string>"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            base = [find_formats(t) for t in b["text"]]
            yield pd.DataFrame({
                "doc_id": b["doc_id"],
                "base": [[{"start": x, "end": y, "kind": kind} for x, y, kind in spans] for spans in base],
                "places": [list(_contexts(t, spans)) if t else [] for t, spans in zip(b["text"], base)],
            })

    place = "struct<start: int, end: int, kind: string, pattern: string, instance: string>"
    key = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInPandas(run, f"doc_id {key}, base array<{span}>, places array<{place}>").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    places = rows.select("row", F.explode("places").alias("x")).select("row", "x.*")
    trusted = learn_patterns(places.select("pattern", "instance", "kind"))
    unseen = places.where("kind is null").drop("kind").join(trusted, "pattern")
    alike = F.coalesce(*(F.when(F.col("kind") == kind, F.col("instance").rlike(p)) for kind, p in LOOKS.items()))
    span_columns = ["row", "start", "end", "kind"]
    found = places.where(F.col("kind") == SECRET).select(span_columns).union(unseen.where(alike).select(span_columns))
    found = found.groupBy("row", "start", "end").agg(F.min("kind").alias("kind"))
    found = found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("found"))
    return rows.select("row", "doc_id", "base").join(found, "row", "left").select("doc_id", "base", F.coalesce("found", F.array().cast(f"array<{span}>")).alias("found"))
