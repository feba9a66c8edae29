"""Conversations with missing, broken or misplaced turns: what is wrong with them, and their cheapest repair."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordo.llm.role_repair import apply_edits, repair_roles
from ordo.session import new_run_dir

BLANK = " \t\n\x0b\x0c\r"
LEGAL = ("su", "ua", "au")
#: Turns are dealt over tasks by this much of their text at most; equal starts are told apart by their place in the input.
SORTED_CHARS = 200


class Repair(NamedTuple):
    """``report`` has one row per conversation, ``turns`` the repaired turns in pieces."""

    report: DataFrame
    turns: DataFrame


def _marks(turns: list) -> tuple[str, str]:
    """Role initials and faults of consecutive turns: ``b`` blank, ``d`` repeats an earlier turn, ``t`` ends too early, ``.`` fine."""
    seen, faults = set(), []
    for role, text in turns:
        said = text.strip(BLANK)
        again = (role, text) in seen
        seen.add((role, text))
        faults.append("b" if not said else "d" if again else "." if said[-1] in ".!?" else "t")
    return "".join(role[:1] or " " for role, _ in turns), "".join(faults)


def _report(pieces: list) -> dict:
    """Counts, cost and edits of one conversation from the marks of its pieces, in order."""
    marks = [list(p["faults"]) for p in pieces]
    for p, faults in zip(pieces, marks):
        for i in () if p["again"] is None else p["again"]:  # a blank turn stays one
            faults[i] = "b" if faults[i] == "b" else "d"
    marks = ["".join(x) for x in marks]
    initials, faults = "".join(p["initials"] for p in pieces), "".join(marks)
    numbered = [p for p in pieces if p["n_numbers"]]
    joined = sum(a["last"] == b["first"] for a, b in zip(numbered, numbered[1:]))
    gaps = numbered[-1]["last"] - numbered[0]["first"] + 1 - sum(p["n_numbers"] for p in numbered) + joined if numbered else 0
    signs = str.maketrans("bdt", "!!~")
    cost, edits = repair_roles([(p["initials"], x.translate(signs)) for p, x in zip(pieces, marks)])
    return {
        "gaps": gaps, "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
        "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])), "cost": cost, "audit": "".join(e for _, e in edits),
        "edits": [{"piece": p["piece"], "state": s, "edits": e} for p, (s, e) in zip(pieces, edits)],
    }


def repair_conversations(turns: DataFrame) -> Repair:
    """Find the faults of every conversation and the cheapest edits that repair it.

    ``turns`` has ``conv_id, turn, role, text``. Its rows are taken by turn,
    null first, then role and text. A turn's first fault counts: ``blank`` (only white
    space), ``duplicate`` (role and text stood earlier), ``truncated`` (no
    full stop, question or exclamation mark at its end). ``gaps`` are missing
    turn numbers, ``illegal`` neighbours whose roles may not follow each other.

    Edits keep a turn, give it another role (2), delete it (3) or insert an
    empty one (2), so that an optional system turn and then pairs of user and
    assistant are left. Blank and repeated turns must go; a truncated turn
    that stays costs 1. ``audit`` has the edits' initials, in order, of the
    cheapest repair, the first in ASCII order of several.

    ``report``: ``conv_id``, these counts, ``cost`` and ``audit``. ``turns``:
    ``conv_id, piece, n_pieces, turns``, the repaired role and text in order.
    A long conversation is spread over pieces, so no task holds all its
    texts. Null texts and roles count as empty, a null conv_id as one
    conversation. The pieces are written to the session's output folder.
    """
    spark = turns.sparkSession
    key = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, SORTED_CHARS), F.monotonically_increasing_id()).withColumn("piece", F.spark_partition_id())
    path = new_run_dir(spark, "conversation_repair") + "/pieces"
    dealt.groupBy("conv_id", "piece").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")).write.mode("errorifexists").parquet(path)
    pieces = spark.read.parquet(path).withColumn("at", F.struct("conv_id", "piece"))

    # Turns that stood in an earlier piece. Few conversations have several pieces: at most one more than there are pieces.
    spread = pieces.groupBy(F.struct("conv_id").alias("k")).count().where("count > 1").select("k")
    said = pieces.withColumn("k", F.struct("conv_id")).join(spread, "k", "left_semi").select("k", "piece", "at", F.posexplode("turns").alias("i", "x"))
    said = said.select("at", "piece", "i", F.struct("k", F.sha2(F.to_json(F.struct("x.role", "x.text")), 256)).alias("said"))
    first = said.groupBy("said").agg(F.min("piece").alias("first"))
    earlier = said.join(first, "said").where("piece > first").groupBy("at").agg(F.collect_list("i").alias("again"))

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for conv_id, piece, turns in zip(b["conv_id"], b["piece"], b["turns"]):
                numbers = [int(x["turn"]) for x in turns if not pd.isna(x["turn"])]
                initials, faults = _marks([(x["role"], x["text"]) for x in turns])
                out.append((conv_id, piece, initials, faults, len(set(numbers)), numbers[0] if numbers else None, numbers[-1] if numbers else None))
            yield pd.DataFrame(out, columns=["conv_id", "piece", "initials", "faults", "n_numbers", "first", "last"], dtype=object)

    marked = pieces.select("conv_id", "piece", "turns").mapInPandas(mark, f"conv_id {key}, piece int, initials string, faults string, n_numbers bigint, first bigint, last bigint")
    marked = marked.withColumn("at", F.struct("conv_id", "piece")).join(earlier, "at", "left")
    whole = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("piece", "initials", "faults", "n_numbers", "first", "last", "again"))).alias("pieces"))

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = pd.DataFrame([_report(list(p)) for p in b["pieces"]], index=b.index)
            yield pd.concat([b[["conv_id"]].astype(object), found], axis=1)

    counts = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint"
    report = whole.mapInPandas(repair, f"conv_id {key}, {counts}, audit string, edits array<struct<piece: int, state: int, edits: string>>").checkpoint()

    def edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            done = [apply_edits(s, e, [(x["role"], x["text"]) for x in turns]) for s, e, turns in zip(b["state"], b["edits"], b["turns"])]
            yield b[["conv_id", "piece", "n_pieces"]].assign(turns=[[{"role": r, "text": t} for r, t in x] for x in done])

    edits = report.select("conv_id", F.size("edits").alias("n_pieces"), F.explode("edits").alias("x")).select(F.struct("conv_id", "x.piece").alias("at"), "n_pieces", "x.state", "x.edits")
    repaired = pieces.join(edits, "at").select("conv_id", "piece", "n_pieces", "turns", "state", "edits").mapInPandas(
        edit, f"conv_id {key}, piece int, n_pieces int, turns array<struct<role: string, text: string>>"
    )
    return Repair(report.drop("edits"), repaired)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of repaired conversations: their turns as ``role:text``, joined by line ends.

    A conversation in one piece is hashed where it is; the pieces of longer
    ones pass through one task in order, which holds one batch of them at a time.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    text = turns.select("conv_id", "piece", "n_pieces", F.size("turns").alias("n"), F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit(":"), x["text"])), "\n").alias("text"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, h, empty = None, None, True
        for b in batches:
            for conv_id, text in zip(b["conv_id"].astype(object), b["text"]):
                conv_id = None if pd.isna(conv_id) else conv_id
                if h is None or conv_id != current:
                    if h is not None:
                        yield pd.DataFrame({"conv_id": pd.Series([current], dtype=object), "sha256": [h.hexdigest()]})
                    current, h, empty = conv_id, hashlib.sha256(), True
                if text is not None:
                    h.update((text if empty else "\n" + text).encode())
                    empty = False
        if h is not None:
            yield pd.DataFrame({"conv_id": pd.Series([current], dtype=object), "sha256": [h.hexdigest()]})

    long = text.where("n_pieces > 1").select("conv_id", "piece", F.when(F.col("n") > 0, F.col("text")).alias("text"))
    hashed = long.repartition("conv_id").sortWithinPartitions("conv_id", "piece").select("conv_id", "text").mapInPandas(digest, f"conv_id {key}, sha256 string")
    return text.where("n_pieces = 1").select("conv_id", F.sha2("text", 256).alias("sha256")).union(hashed)
