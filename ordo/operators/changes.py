"""Batch changes that keep keys, references and counts consistent.

Tables are immutable DataFrames: every change returns new tables (and the
rows it refused) instead of updating in place. Deletes are anti joins,
cascades are semi joins parent-first, updates are left joins to a mapping
followed by ``coalesce``. Nothing here collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordo.operators.checks import RowRule, failing_rules


def _cols(cols: Sequence[str] | str) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# ---------------------------------------------------------------- deletes and cascades

def keys_of(df: DataFrame, cols: Sequence[str], as_cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-null key values of ``df``, optionally renamed."""
    cols = _cols(cols)
    as_cols = _cols(as_cols) if as_cols is not None else cols
    return df.select(*[F.col(c).alias(a) for c, a in zip(cols, as_cols)]).where(_all_not_null(as_cols)).distinct()


def found_keys(table: DataFrame, cols: Sequence[str], batch: DataFrame, as_cols: Sequence[str] | None = None) -> DataFrame:
    """Those distinct keys of ``table`` that ``batch`` names, under the names that it has there.

    The table is filtered by the batch before anything is aggregated, so for a
    batch small enough to be broadcast the table is only read, not shuffled.
    """
    cols = _cols(cols)
    as_cols = _cols(as_cols) if as_cols is not None else cols
    keys = table.select(*[F.col(c).alias(a) for c, a in zip(cols, as_cols)])
    return keys.join(batch.select(*as_cols).distinct(), as_cols, "left_semi").distinct()


def delete_keys(table: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``table`` not matching ``keys`` on ``on`` (rows with a null key part never match)."""
    return table.join(keys, on=_cols(on), how="left_anti")


def matching_rows(table: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    return table.join(keys, on=_cols(on), how="left_semi")


def rename_values(table: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values of ``column`` found in ``mapping`` (columns ``old``, ``new``); others stay.

    Adds boolean ``_renamed`` so callers can count changed rows.
    """
    m = mapping.select(F.col("old").alias(column), F.col("new").alias("_new"))
    out = table.join(m, on=column, how="left")
    cols = [F.coalesce(F.col("_new"), F.col(column)).alias(column) if c == column else F.col(c) for c in table.columns]
    return out.select(*cols, F.col("_new").isNotNull().alias("_renamed"))


def orphaned_parents(touched: DataFrame, remaining_children: DataFrame, fk: str, parent_key: str) -> DataFrame:
    """Parent keys that lost a child and have none left (keys named ``parent_key``)."""
    left = remaining_children.select(F.col(fk).alias(parent_key))
    return touched.select(F.col(touched.columns[0]).alias(parent_key)).distinct().join(left, parent_key, "left_anti")


def changed_keys(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys whose set of distinct rows differs between two versions of a table, with ``change``.

    ``change`` is 'added' if the old version has no row of the key, 'removed'
    if the new one has none, else 'changed'. Nulls equal nulls, and copies of
    an identical row count once. Both steps are plain aggregations, so a key
    with many rows is combined before any shuffle.
    """
    key = _cols(key)
    sides = old.withColumn("_side", F.lit(1)).unionByName(new.withColumn("_side", F.lit(2)))
    rows = sides.groupBy(*old.columns).agg(F.bit_or("_side").alias("_side"))
    keys = rows.groupBy(*key).agg(F.bit_or("_side").alias("_held"), F.bool_or(F.col("_side") != 3).alias("_differs"))
    change = F.when(F.col("_held") == 2, "added").when(F.col("_held") == 1, "removed").otherwise("changed")
    return keys.where("_differs").select(*key, change.alias("change"))


# ---------------------------------------------------------------- validated inserts

@dataclass
class BatchRules:
    """Rules a batch must meet before it is appended to ``table``.

    ``key``: primary key, new and not repeated in the batch. ``unique``:
    columns whose values must be new and not repeated. ``references``:
    (columns, parent DataFrame, parent columns); a reference with a null part
    passes. ``row_rules``: value rules judged on each row.
    """

    key: Sequence[str]
    row_rules: Sequence[RowRule] = field(default_factory=list)
    unique: Sequence[str] = field(default_factory=list)
    references: Sequence[tuple[Sequence[str], DataFrame, Sequence[str]]] = field(default_factory=list)


def batch_rejects(table: DataFrame, batch: DataFrame, rules: BatchRules, unit: Sequence[str]) -> DataFrame:
    """Reasons why rows of ``batch`` may not be appended, as (``unit`` columns, reason).

    ``unit`` names the batch columns that identify what is accepted or refused
    as a whole (the row's key, or the key of the parent it belongs to). Rows of
    a batch that collide with each other are all refused.
    """
    unit = _cols(unit)
    key = _cols(rules.key)
    frames = []
    if rules.row_rules:
        frames.append(batch.select(*unit, F.explode(failing_rules(rules.row_rules)).alias("reason")))
    frames.append(batch.where(~_all_not_null(key)).select(*unit, F.lit("key_null").alias("reason")))
    frames.append(batch.join(found_keys(table, key, batch), key, "left_semi").select(*unit, F.lit("key_exists").alias("reason")))
    repeated = batch.where(_all_not_null(key)).groupBy(*key).count().where("count > 1").drop("count")
    frames.append(batch.join(repeated, key, "left_semi").select(*unit, F.lit("key_repeated").alias("reason")))
    for c in rules.unique:
        frames.append(batch.join(found_keys(table, [c], batch), [c], "left_semi").select(*unit, F.lit(f"{c}_exists").alias("reason")))
        rep = batch.where(F.col(c).isNotNull()).groupBy(c).count().where("count > 1").drop("count")
        frames.append(batch.join(rep, [c], "left_semi").select(*unit, F.lit(f"{c}_repeated").alias("reason")))
    for cols, parent, pcols in rules.references:
        cols = _cols(cols)
        dangling = batch.where(_all_not_null(cols)).join(found_keys(parent, pcols, batch, cols), cols, "left_anti")
        frames.append(dangling.select(*unit, F.lit(",".join(cols) + "_unknown").alias("reason")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def insert_validated(table: DataFrame, batch: DataFrame, rules: BatchRules) -> tuple[DataFrame, DataFrame]:
    """Append the batch rows that pass their rules; return the new table and the refused rows with reasons.

    Rows are judged against the table and against each other (a key or
    unique value repeated inside the batch refuses every row holding it).
    """
    key = _cols(rules.key)
    reasons = batch_rejects(table, batch, rules, key)
    refused = reasons.groupBy(*key).agg(F.sort_array(F.collect_set("reason")).alias("reasons"))
    accepted = batch.join(refused.select(*key), key, "left_anti")
    rejected = batch.join(refused, key, "inner")
    return table.unionByName(accepted.select(*table.columns)), rejected


def update_where(table: DataFrame, changes: DataFrame, key: Sequence[str], assignments: Mapping[str, str]) -> DataFrame:
    """Set columns of the rows matching ``changes`` on ``key``; unmatched rows and columns stay.

    ``changes`` holds one row per key; ``assignments`` maps a table column to
    the ``changes`` column giving its new value. An unmatched change is a
    no-op. The table is streamed through a left join, so the changes side is
    broadcast when it is small.
    """
    key = _cols(key)
    renamed = changes.select(*key, *[F.col(src).alias(f"_set_{dst}") for dst, src in assignments.items()], F.lit(True).alias("_hit"))
    joined = table.join(renamed, key, "left")
    return joined.select(
        *[F.when(F.col("_hit"), F.col(f"_set_{c}")).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c) for c in table.columns]
    )


@dataclass
class InsertResult:
    parent: DataFrame
    child: DataFrame
    rejected: DataFrame  # parent key columns + reason


def insert_with_children(
    parent: DataFrame, new_parents: DataFrame, parent_rules: BatchRules,
    child: DataFrame, new_children: DataFrame, child_rules: BatchRules, fk: Sequence[str],
) -> InsertResult:
    """Append parents together with their children, all or nothing per parent.

    A parent goes in only when it and every child pointing to it (through
    ``fk``, the child columns matching the parent key) pass their rules; a
    refused parent takes its children with it.
    """
    pkey, fk = _cols(parent_rules.key), _cols(fk)
    parent_reasons = batch_rejects(parent, new_parents, parent_rules, pkey)
    child_reasons = batch_rejects(child, new_children, child_rules, fk).select(
        *[F.col(f).alias(p) for f, p in zip(fk, pkey)], F.concat(F.lit("child_"), F.col("reason")).alias("reason")
    )
    reasons = parent_reasons.unionByName(child_reasons)
    refused = reasons.select(*pkey).distinct()
    accepted_parents = new_parents.join(refused, pkey, "left_anti")
    accepted_children = new_children.join(
        accepted_parents.select(*[F.col(p).alias(f) for p, f in zip(pkey, fk)]), fk, "left_semi"
    )
    return InsertResult(
        parent=parent.unionByName(accepted_parents.select(*parent.columns)),
        child=child.unionByName(accepted_children.select(*child.columns)),
        rejected=reasons,
    )


# ---------------------------------------------------------------- maintained counts

def signed_deltas(changes: DataFrame, op: str = "op", old: str = "old_degree", new: str = "new_degree", key: str = "degree",
                  keep: Sequence[str] = ()) -> DataFrame:
    """One (key, delta) row per effect of a change on a stored count.

    'insert' +1 on the new value; 'delete' -1 on the old; 'update' -1 on the
    old and +1 on the new unless they are equal. Other ops and null sides add
    nothing. ``keep`` columns of the change are carried onto its effects.
    Works on batch and streaming DataFrames alike.
    """
    o, n, kind = F.col(old), F.col(new), F.col(op)
    moved = ~o.eqNullSafe(n)
    effects = F.array(
        F.when(((kind == "delete") | ((kind == "update") & moved)) & o.isNotNull(), F.struct(o.alias(key), F.lit(-1).alias("delta"))),
        F.when(((kind == "insert") | ((kind == "update") & moved)) & n.isNotNull(), F.struct(n.alias(key), F.lit(1).alias("delta"))),
    )
    return changes.select(*keep, F.inline(F.array_compact(effects)))


def apply_deltas(parent: DataFrame, deltas: DataFrame, parent_key: str, count_col: str, delta_key: str = "degree") -> DataFrame:
    """Add summed deltas to a stored count; deltas for keys absent from ``parent`` are dropped.

    Deltas are summed per key first (combined map-side), so the join sees one
    row per key however skewed the changes are.
    """
    summed = deltas.groupBy(delta_key).agg(F.sum("delta").alias("_delta")).withColumnRenamed(delta_key, parent_key)
    cols = [(F.col(count_col) + F.coalesce(F.col("_delta"), F.lit(0))).cast(parent.schema[count_col].dataType).alias(count_col)
            if c == count_col else F.col(c) for c in parent.columns]
    return parent.join(summed, parent_key, "left").select(*cols)


# ---------------------------------------------------------------- sequential moves per key

FOLD_SCHEMA = "student string, request_id bigint, accepted boolean, degree string"


def _fold_moves(batches):
    """Apply each student's move requests in order to that student's set of degrees.

    Input rows arrive sorted by (student, kind, requested_at, request_id):
    kind 0 rows are the current pairs, kind 1 rows the requests. State is only
    the current student's set, so memory stays bounded however many requests
    one student has; a request is decided as it streams past.
    """
    import pandas as pd

    current, held = None, set()

    def frame(rows):
        students, ids, accepted, degrees = zip(*rows)
        return pd.DataFrame({"student": students, "request_id": pd.array(ids, dtype="Int64"), "accepted": accepted, "degree": degrees})

    def flush(student, degrees):
        return [(student, None, None, d) for d in sorted(degrees)]

    for pdf in batches:
        out = []
        for s, kind, rid, frm, to in zip(pdf["student"], pdf["kind"], pdf["request_id"], pdf["from_degree"], pdf["to_degree"]):
            if s != current:
                if current is not None:
                    out.extend(flush(current, held))
                current, held = s, set()
            if kind == 0:
                held.add(frm)
            else:
                ok = frm in held and to not in held
                if ok:
                    held.discard(frm)
                    held.add(to)
                out.append((s, int(rid), ok, None))
        if out:
            yield frame(out)
    if held:
        yield frame(flush(current, held))


def fold_moves(pairs: DataFrame, requests: DataFrame, partitions: int | None = None) -> DataFrame:
    """Decide ordered move requests against per-student state, in parallel across students.

    ``pairs``: (student, degree) current memberships of the students that have
    requests. ``requests``: (student, request_id, requested_at, from_degree,
    to_degree), already cleared of refusals that do not depend on state.
    Returns rows of ``FOLD_SCHEMA``: one per request (accepted set) and one
    per final pair (degree set). Students are hash-partitioned so each is
    handled by one task, sorted by Spark (spilling if needed), then folded.
    """
    events = pairs.select(
        "student", F.lit(0).alias("kind"), F.lit(None).cast("timestamp").alias("requested_at"),
        F.lit(0).cast("bigint").alias("request_id"), F.col("degree").alias("from_degree"), F.lit(None).cast("string").alias("to_degree"),
    ).unionByName(
        requests.select("student", F.lit(1).alias("kind"), "requested_at", "request_id", "from_degree", "to_degree")
    )
    # On a struct, so that this shuffle is not left out as done by joins before it: they may have dealt the two parts differently.
    key = F.struct("student")
    spread = events.repartition(partitions, key) if partitions else events.repartition(key)
    ordered = spread.sortWithinPartitions("student", "kind", "requested_at", "request_id")
    return ordered.mapInPandas(_fold_moves, FOLD_SCHEMA)


# ---------------------------------------------------------------- cascading deletes

Reference = tuple[str, Sequence[str], str, Sequence[str], str]


@dataclass
class CascadeResult:
    tables: dict[str, DataFrame]  # new version of every table the delete touched
    deleted: dict[str, DataFrame]  # rows removed, per table
    nulled: dict[str, DataFrame]  # rows whose reference was set to null, as they were
    blocked: DataFrame  # root keys withdrawn because a restricting reference still points at them


def _reachable_order(references: Sequence[Reference], root: str) -> list[str]:
    """Tables reachable from ``root`` through references, parents before children."""
    children: dict[str, set[str]] = {}
    for child, _, parent, _, _ in references:
        children.setdefault(parent, set()).add(child)
    seen, stack = {root}, [root]
    while stack:
        for c in children.get(stack.pop(), ()):
            if c not in seen:
                seen.add(c)
                stack.append(c)
    indegree = {t: 0 for t in seen}
    for child, _, parent, _, _ in references:
        if parent in seen and child in seen:
            indegree[child] += 1
    order, ready = [], sorted(t for t, d in indegree.items() if d == 0)
    while ready:
        t = ready.pop(0)
        order.append(t)
        for child, _, parent, _, _ in references:
            if parent == t and child in seen:
                indegree[child] -= 1
                if indegree[child] == 0:
                    ready.append(child)
    return order


def delete_cascade(tables: Mapping[str, DataFrame], references: Sequence[Reference], root: str, root_keys: DataFrame) -> CascadeResult:
    """Delete ``root`` rows matching ``root_keys`` and apply every reference's ON DELETE action.

    ``references`` are (child, child columns, parent, parent columns, action)
    with action 'cascade', 'set_null' or 'restrict'. Doomed rows carry the
    root key they descend from, through every path (a child reached by two
    references collects both). A restricting reference that still points at
    a doomed row blocks that row's roots, and a blocked root is withdrawn
    whole: none of its dependants change. Each step is a join of a table with
    the distinct doomed keys of its parent, which the planner broadcasts when
    they are few; nothing is collected to the driver. Doomed and blocked keys
    are checkpointed, so every output starts from them.

    Restrictions are judged on the tables before the delete: a referencing
    row blocks even if another cascade path in the same delete would remove
    it. The references must form an acyclic graph.
    """
    root_cols = list(root_keys.columns)
    tag = F.struct(*[F.col(c) for c in root_cols]).alias("_root")
    doomed: dict[str, DataFrame] = {root: tables[root].join(root_keys.distinct(), root_cols, "inner").select("*", tag)}
    incoming: list[tuple[str, list[str], DataFrame, str]] = []
    blocked_parts: list[DataFrame] = []
    for table in _reachable_order(references, root):
        if table not in doomed:
            continue
        rows = doomed[table]
        for child, cols, parent, pcols, action in references:
            if parent != table:
                continue
            cols, pcols = list(cols), list(pcols)
            keys = rows.select(*[F.col(p).alias(c) for p, c in zip(pcols, cols)], "_root").where(_all_not_null(cols)).distinct().checkpoint()
            if action == "restrict":
                blocked_parts.append(tables[child].join(keys, cols, "inner").select("_root"))
                continue
            incoming.append((child, cols, keys, action))
            if action == "cascade":
                hit = tables[child].join(keys, cols, "inner")
                doomed[child] = doomed[child].unionByName(hit) if child in doomed else hit

    spark = root_keys.sparkSession
    if blocked_parts:
        blocked = blocked_parts[0]
        for b in blocked_parts[1:]:
            blocked = blocked.unionByName(b)
        blocked = blocked.distinct().checkpoint()
    else:
        blocked = spark.createDataFrame([], root_keys.select(tag).schema)

    def standing(keys: DataFrame, cols: list[str]) -> DataFrame:
        return keys.join(blocked, "_root", "left_anti").select(*cols).distinct()

    # Flag each touched row once per incoming reference, then split: removed, nulled, kept.
    out_tables: dict[str, DataFrame] = {}
    deleted: dict[str, DataFrame] = {}
    nulled: dict[str, DataFrame] = {}
    root_ok = standing(doomed[root].select(*root_cols, "_root"), root_cols).withColumn("_del_root", F.lit(True))
    flagged = {root: tables[root].join(root_ok, root_cols, "left")}
    del_flags = {root: ["_del_root"]}
    null_flags: dict[str, list[tuple[str, list[str]]]] = {}
    for i, (child, cols, keys, action) in enumerate(incoming):
        flag = f"_{action}_{i}"
        base = flagged.get(child, tables[child])
        flagged[child] = base.join(standing(keys, cols).withColumn(flag, F.lit(True)), cols, "left")
        if action == "cascade":
            del_flags.setdefault(child, []).append(flag)
        else:
            null_flags.setdefault(child, []).append((flag, cols))
    for table, df in flagged.items():
        cols = list(tables[table].columns)
        gone = F.lit(False)
        for f in del_flags.get(table, []):
            gone = gone | F.coalesce(F.col(f), F.lit(False))
        deleted[table] = df.where(gone).select(*cols)
        kept = df.where(~gone)
        freed = F.lit(False)
        nulls = {}
        for f, fcols in null_flags.get(table, []):
            hit = F.coalesce(F.col(f), F.lit(False))
            freed = freed | hit
            for c in fcols:
                nulls[c] = nulls[c] | hit if c in nulls else hit
        if nulls:
            nulled[table] = kept.where(freed).select(*cols)
        out_tables[table] = kept.select(
            *[F.when(nulls[c], F.lit(None).cast(tables[table].schema[c].dataType)).otherwise(F.col(c)).alias(c) if c in nulls else F.col(c) for c in cols]
        )
    return CascadeResult(out_tables, deleted, nulled, blocked.select("_root.*"))
