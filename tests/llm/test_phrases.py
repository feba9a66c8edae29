"""Phrase mining against counts of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from ordo.llm.collocations import best_phrases


def brute(rows, top):
    times, total, found = Counter(), Counter(), {}
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            times.update((lang, *words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    often = [k for k in times if len(k) > 2 and times[k] >= 30]
    held = {(k[0], *k[i:j]) for k in often for i in range(1, len(k)) for j in range(i + 2, len(k) + 1) if j - i < len(k) - 1 and 100 * times[k] >= 80 * times[(k[0], *k[i:j])]}
    for k in set(often) - held:
        cuts = [(times[k[:c]], times[(k[0], *k[c:])]) for c in range(2, len(k))]
        score, _, left, right = min((2_000_000 * times[k] // (a + b), i, a, b) for i, (a, b) in enumerate(cuts))
        found.setdefault(k[0], []).append((-score, -times[k], " ".join(k[1:]).encode(), left, right))
    return {(lang, i, p.decode(), -a, left, right, total[lang], -s) for lang, x in found.items() for i, (s, a, p, left, right) in enumerate(sorted(x)[:top], 1)}


def test_best_phrases_match_brute_force(spark):
    rnd = random.Random(6)
    words = ["Red", "green", "blue", "é", "to", "go", "by\x1cway", "a\x00b", "of", "the"]
    fixed = ["in the long run", "red tape", "by and large we say", "go home"]

    def text():
        parts = [rnd.choice(words) if rnd.random() < 0.7 else rnd.choice(fixed) for _ in range(60)]
        return "".join(p + rnd.choice([" ", " ", "  ", "\t", ". ", "\n"]) for p in parts)

    rows = [(rnd.choice(["en", "it", None]), text()) for _ in range(90)] + [("en", None), ("en", ""), ("xx", "too few words"), ("en", "long run " * 4000)]
    docs = spark.createDataFrame([(lang, t, 1, "x") for lang, t in rows], "lang string, text string, n int, phrase string")
    for top in (4, 1000):
        assert {tuple(r) for r in best_phrases(docs, top).collect()} == brute(rows, top)
    assert best_phrases(docs.limit(0)).count() == 0
