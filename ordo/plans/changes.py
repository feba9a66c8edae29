"""Rule-preserving batch changes of the timetable: inserts, moves, deletes, renames and counts.

Every core function takes the current tables and returns a ``Change``: the
tables it altered, extra outputs (refused requests, quarantine) and its
result. The jobs named like the changes take ``(spark, root)``, publish the
altered tables together with the extras and the result as one set in a new
run folder (see ``ordo.sources.tables.publish_tables``) and return the result
as written, so what a caller reads is what was published.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordo.functions import formats
from ordo.functions.scalar import parse_day
from ordo.operators import changes as ch
from ordo.operators.checks import any_rule_fails, failing_rules, value_rule
from ordo.operators.joins import key_hashes, rows_by_hash, split_join
from ordo.plans import catalog
from ordo.plans.audits import audit, find_double_bookings
from ordo.operators.checks import foreign_key_violations, unknown_references
from ordo.session import checkpoint_root, new_run_dir
from ordo.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, TIMETABLE
from ordo.sources.tables import checkpoint_table, checkpoint_tables, load_rows, load_tables, publish_tables

Tables = Mapping[str, DataFrame]


Derived = Callable[[Mapping[str, DataFrame]], DataFrame]


@dataclass
class Change:
    """What a change produced.

    ``tables`` and ``extras`` are written as they are; ``derived`` outputs and
    a callable ``result`` are computed from the written outputs (by name) once
    those exist.
    """

    tables: dict[str, DataFrame]
    result: DataFrame | Derived
    extras: dict[str, DataFrame] = field(default_factory=dict)
    derived: dict[str, Derived] = field(default_factory=dict)


def publish_change(spark: SparkSession, job: str, change: Change, result_table: str | None = None) -> DataFrame:
    """Publish altered tables, extras, derived outputs and the result as one set; return the result as written."""
    outputs = dict(change.tables)
    outputs.update(change.extras)
    derived = dict(change.derived)
    if result_table is None:
        result_table = "result"
        if callable(change.result):
            derived["result"] = change.result
        else:
            outputs["result"] = change.result
    paths = publish_tables(spark, outputs, new_run_dir(spark, job), derived)
    return spark.read.parquet(paths[result_table])


def _count_rows(spark: SparkSession, labelled: list[tuple[tuple[str, ...], DataFrame]], names: tuple[str, ...]) -> DataFrame:
    """One row per label with the number of rows of its DataFrame (zero kept), in one Spark job."""
    parts = [df.select(*[F.lit(v).alias(n) for n, v in zip(names, label)], F.lit(1).alias("_one")) for label, df in labelled]
    zeros = spark.createDataFrame([label for label, _ in labelled], ", ".join(f"{n} string" for n in names))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.unionByName(zeros.withColumn("_one", F.lit(0)))
    return rows.groupBy(*names).agg(F.sum("_one").cast("bigint").alias("n_rows"))


# ---------------------------------------------------------------- parents with their first child

NEW_BUILDING = ("Plesso Nuovo Est", "Via delle Ginestre 21, 80125", "+390817000111", None)
NEW_BUILDING_ROOM = ("Aula N2", "Plesso Nuovo Est", 1, 120)
NEW_DEGREE = ("Scienze Nautiche", 0, "BRNTTV71C52Z404K")
NEW_DEGREE_COURSE = ("Navigazione Costiera", "Scienze Nautiche", "BRNTTV71C52Z404K")


def add_building_with_room_change(t: Tables, buildings: DataFrame, rooms: DataFrame) -> Change:
    """New buildings with their first rooms, all or nothing per building."""
    b_rules = ch.BatchRules(
        key=["name"],
        row_rules=catalog.rules_for("building", ["address", "phone"]),
        unique=["address", "phone"],
    )
    r_rules = ch.BatchRules(key=["name", "building"], row_rules=catalog.rules_for("room", ["min_values"]))
    res = ch.insert_with_children(t["building"], buildings, b_rules, t["room"], rooms, r_rules, fk=["building"])
    return Change({"building": res.parent, "room": res.child}, res.parent, {"rejected": res.rejected})


def add_degree_with_course_change(t: Tables, degrees: DataFrame, courses: DataFrame) -> Change:
    """New degrees with their first courses, all or nothing per degree."""
    teacher = t["teacher"]
    d_rules = ch.BatchRules(key=["name"], references=[(["head"], teacher, ["tax_code"])])
    c_rules = ch.BatchRules(key=["name", "degree"], references=[(["teacher"], teacher, ["tax_code"])])
    res = ch.insert_with_children(t["degree"], degrees, d_rules, t["course"], courses, c_rules, fk=["degree"])
    return Change({"degree": res.parent, "course": res.child}, res.parent, {"rejected": res.rejected})


# ---------------------------------------------------------------- deletes

def remove_room_change(t: Tables, room_name: str = "Auditorium", building: str = "Edificio 000000") -> Change:
    """Remove one room: its lessons first, then the room."""
    gone = (F.col("room") == room_name) & (F.col("building") == building)
    lesson = t["lesson"].where(~F.coalesce(gone, F.lit(False)))
    room_gone = (F.col("name") == room_name) & (F.col("building") == building)
    room = t["room"].where(~F.coalesce(room_gone, F.lit(False)))
    return Change({"lesson": lesson, "room": room}, lesson)


def delete_buildings_change(t: Tables, degree_name: str = "Scienze della Formazione Primaria") -> Change:
    """Buildings of a degree, cascading to their rooms and to the lessons in those rooms."""
    spark = t["building"].sparkSession
    roots = t["building"].where(F.col("degree") == degree_name).select("name").distinct()
    res = ch.delete_cascade(t, FOREIGN_KEYS, "building", roots)
    counts = _count_rows(spark, [((name,), res.deleted[name]) for name in ("building", "room", "lesson")], ("table_name",))
    return Change(res.tables, counts.withColumnRenamed("n_rows", "n_deleted"))


def degrees_to_delete(degree: DataFrame) -> DataFrame:
    """Default parameter of the degree delete: names ending in '0)' or '1)'."""
    return degree.where(F.col("name").endswith("0)") | F.col("name").endswith("1)")).select("name").distinct()


def delete_degrees_change(t: Tables, targets: DataFrame | None = None) -> Change:
    """Delete degrees with their enrolments and courses, free their buildings, drop orphaned students.

    The declared reference actions drive it: enrolments and courses cascade,
    buildings are set free, and a lesson still referring to a doomed course
    restricts the delete, which withdraws that degree with all its dependants.
    Students left without any enrolment are removed afterwards.
    """
    spark = t["degree"].sparkSession
    targets = degrees_to_delete(t["degree"]) if targets is None else targets.select("name").distinct()
    res = ch.delete_cascade(t, FOREIGN_KEYS, "degree", targets)
    gone_enrol = res.deleted["enrolment"]
    orphans = ch.orphaned_parents(gone_enrol.select("student"), res.tables["enrolment"], "student", "tax_code")
    tables = dict(res.tables)
    tables["student"] = ch.delete_keys(t["student"], orphans, ["tax_code"])
    counts = _count_rows(
        spark,
        [
            (("degree", "blocked"), ch.matching_rows(t["degree"], res.blocked, ["name"])),
            (("degree", "deleted"), res.deleted["degree"]),
            (("enrolment", "deleted"), gone_enrol),
            (("course", "deleted"), res.deleted["course"]),
            (("building", "nulled"), res.nulled["building"]),
            (("student", "deleted"), ch.matching_rows(t["student"], orphans, ["tax_code"])),
        ],
        ("table_name", "action"),
    )
    return Change(tables, counts, {"blocked": res.blocked})


def delete_teachers_restricted_change(t: Tables, first_name: str = "Ottavia") -> Change:
    """Delete the requested teachers unless a degree head or a course still refers to them."""
    requested = t["teacher"].where(F.col("first_name") == first_name).select("tax_code").distinct()
    res = ch.delete_cascade(t, FOREIGN_KEYS, "teacher", requested)
    flagged = requested.join(res.blocked.withColumn("blocked", F.lit(True)), "tax_code", "left").select(
        "tax_code", F.coalesce("blocked", F.lit(False)).alias("blocked")
    )
    return Change({"teacher": res.tables["teacher"]}, flagged)


def remove_orphan_students_change(t: Tables, degree_name: str = "Scienze Biologiche (sede 000001)") -> Change:
    """Delete a degree's enrolments, then the students left with none."""
    hit = F.coalesce(F.col("degree") == degree_name, F.lit(False))
    enrolment = t["enrolment"].where(~hit)
    orphans = ch.orphaned_parents(t["enrolment"].where(hit).select("student"), enrolment, "student", "tax_code")
    removed = ch.keys_of(t["student"], ["tax_code"]).join(orphans, "tax_code", "left_semi")
    return Change({"enrolment": enrolment, "student": ch.delete_keys(t["student"], orphans, ["tax_code"])}, removed)


# ---------------------------------------------------------------- key updates

DEGREE_REFERENCES = (("degree", "name"), ("enrolment", "degree"), ("course", "degree"), ("building", "degree"), ("lesson", "degree"))


def rename_degree_change(t: Tables, old: str = "Ingegneria Civile (sede 000000)", new: str = "Ingegneria Civile e Ambientale (sede 000000)") -> Change:
    """Rename a degree key in the degree table and every table referring to it.

    The rename is withdrawn when the new name already names a degree. Stored
    counts stay as they are.
    """
    spark = t["degree"].sparkSession
    mapping = spark.createDataFrame([(old, new)], "old string, new string")
    mapping = mapping.join(t["degree"].select(F.col("name").alias("new")), "new", "left_anti")
    return rename_keys(t, DEGREE_REFERENCES, mapping)


def rename_keys(t: Tables, references, mapping: DataFrame) -> Change:
    """Apply an (old, new) key mapping to each (table, column) of ``references``; count renamed rows."""
    spark = mapping.sparkSession
    tables, counted = {}, []
    for table, column in references:
        renamed = ch.rename_values(t[table], column, mapping)
        tables[table] = renamed.drop("_renamed")
        counted.append(((table,), renamed.where("_renamed")))
    counts = _count_rows(spark, counted, ("table_name",)).withColumnRenamed("n_rows", "n_changed")
    return Change(tables, counts)


def rekey_students_change(t: Tables) -> Change:
    """Upper-case student tax codes that only fail their format by case, in student and enrolment.

    A mapping is withdrawn when its new code is already a student's or a
    teacher's tax code, or when another code would become the same one.
    """
    codes = ch.keys_of(t["student"], ["tax_code"])
    fixable = codes.where(~formats.is_tax_code("tax_code") & formats.is_tax_code(F.upper("tax_code")))
    mapping = fixable.select(F.col("tax_code").alias("old"), F.upper("tax_code").alias("new"))
    taken = (
        ch.found_keys(t["student"], ["tax_code"], mapping, ["new"]).union(ch.found_keys(t["teacher"], ["tax_code"], mapping, ["new"]))
        .union(mapping.groupBy("new").count().where("count > 1").select("new")).distinct()
    )
    flagged = mapping.join(taken.withColumn("_taken", F.lit(True)), "new", "left").select(
        F.col("old").alias("old_tax_code"), F.col("new").alias("new_tax_code"), F.col("_taken").isNull().alias("applied")
    )
    applied = flagged.where("applied").select(F.col("old_tax_code").alias("old"), F.col("new_tax_code").alias("new"))
    change = rename_keys(t, (("student", "tax_code"), ("enrolment", "student")), applied)
    return Change(change.tables, flagged)


# ---------------------------------------------------------------- enrolment counts and the change feed

def maintain_enrolment_counts_change(t: Tables, log: DataFrame) -> Change:
    """Stored counts plus the signed deltas of a batch of changes, each change_id counted once."""
    once = log.dropDuplicates(["change_id"])
    degree = ch.apply_deltas(t["degree"], ch.signed_deltas(once), "name", "n_enrolled")
    result = degree.select("name", F.col("n_enrolled").cast("bigint").alias("n_enrolled"))
    return Change({"degree": degree}, result)


def enrolment_effects(log: DataFrame) -> DataFrame:
    """What each change of the feed does to a pair: ``student, degree, present, at``.

    A change adds a pair (``present``), removes one, or both in turn; ``at``
    orders the effects by (changed_at, change_id), removal first. A repeated
    change_id yields the same effect twice, which changes nothing.
    """
    o, n, kind = F.col("old_degree"), F.col("new_degree"), F.col("op")

    def order(seq: int):
        return F.struct(F.lit(1).alias("phase"), F.col("changed_at"), F.col("change_id"), F.lit(seq).alias("seq"))

    effects = F.array(
        F.when(kind.isin("delete", "update") & o.isNotNull(), F.struct(o.alias("degree"), F.lit(False).alias("present"), order(0).alias("at"))),
        F.when(kind.isin("insert", "update") & n.isNotNull(), F.struct(n.alias("degree"), F.lit(True).alias("present"), order(1).alias("at"))),
    )
    return log.select("student", F.inline(F.array_compact(effects)))


def merge_enrolment_log(enrolment: DataFrame, log: DataFrame) -> DataFrame:
    """Apply the change feed to the enrolment pairs in (changed_at, change_id) order.

    Adding and removing a pair are idempotent, so the final state of a pair is
    the last effect on it, picked by one ``max_by`` per (student, degree). No
    sort of the whole feed and no per-student sequence.
    """
    start = enrolment.select("student", "degree").distinct().select(
        "student", "degree", F.lit(True).alias("present"),
        F.struct(F.lit(0).alias("phase"), F.lit(None).cast("timestamp").alias("changed_at"),
                 F.lit(None).cast("bigint").alias("change_id"), F.lit(0).alias("seq")).alias("at"),
    )
    last = start.unionByName(enrolment_effects(log)).groupBy("student", "degree").agg(F.max_by("present", "at").alias("present"))
    return last.where("present").select("student", "degree")


def apply_enrolment_log_change(t: Tables, log: DataFrame) -> Change:
    merged = merge_enrolment_log(t["enrolment"], log)
    return Change({"enrolment": merged}, merged)


# ---------------------------------------------------------------- new students

def enrol_new_students_change(t: Tables, intake: DataFrame) -> Change:
    """Applicants (intake rows sharing a tax code) become students with enrolments, or not at all.

    Refusal reasons are gathered per intake row and per applicant; one reason
    refuses every row of the applicant. Accepted applicants add one student
    row, one enrolment per distinct degree, and one to each degree's count per
    new enrolment.
    """
    checkpoint_root(intake.sparkSession)
    required = ["tax_code", "first_name", "last_name", "email", "student_no"]
    row_rules = [value_rule("missing_value", c, lambda v: F.lit(True), "is missing", null_passes=False) for c in required]
    row_rules += catalog.rules_for("student", ["tax_code", "email", "person_name"])
    row_rules.append(value_rule("student_no_format", "student_no", lambda v: formats.is_digits(v) & v.try_cast("bigint").isNotNull(), "is not a registration number"))
    # Numbers compare as numbers ('0105' is '105'), other text as typed.
    same_no = F.when(formats.is_digits("student_no"), F.regexp_replace("student_no", "^0+(?=[0-9])", "")).otherwise(F.col("student_no"))
    rows = intake.withColumn("_no", F.col("student_no").try_cast("bigint")).withColumn("_typed", same_no)

    per_row = rows.select("tax_code", F.explode(failing_rules(row_rules)).alias("reason"))
    people = ch.found_keys(t["student"], ["tax_code"], rows).union(ch.found_keys(t["teacher"], ["tax_code"], rows))
    mails = ch.found_keys(t["student"], ["email"], rows).union(ch.found_keys(t["teacher"], ["email"], rows))
    numbers = ch.found_keys(t["student"], ["student_no"], rows, ["_no"])
    degrees = ch.found_keys(t["degree"], ["name"], rows, ["degree"])

    def shared(col: str) -> DataFrame:
        owners = rows.where(F.col(col).isNotNull() & F.col("tax_code").isNotNull()).select(col, "tax_code").distinct()
        many = owners.groupBy(col).count().where("count > 1").drop("count")
        return owners.join(many, col, "left_semi").select("tax_code")

    differing = (
        rows.groupBy("tax_code")
        .agg(F.count_distinct(F.struct("first_name", "last_name", "email", "_typed")).alias("_variants"))
        .where("_variants > 1")
        .select("tax_code")
    )
    reasons = [
        per_row,
        rows.join(people, "tax_code", "left_semi").select("tax_code", F.lit("tax_code_taken").alias("reason")),
        rows.join(mails, "email", "left_semi").select("tax_code", F.lit("email_taken").alias("reason")),
        rows.join(numbers, "_no", "left_semi").select("tax_code", F.lit("student_no_taken").alias("reason")),
        shared("email").withColumn("reason", F.lit("email_shared")),
        shared("_typed").withColumn("reason", F.lit("student_no_shared")),
        rows.join(degrees, "degree", "left_anti").select("tax_code", F.lit("unknown_degree").alias("reason")),
        differing.withColumn("reason", F.lit("inconsistent_rows")),
    ]
    why = reasons[0]
    for r in reasons[1:]:
        why = why.unionByName(r)
    refused = why.where(F.col("tax_code").isNotNull()).groupBy("tax_code").agg(F.sort_array(F.collect_set("reason")).alias("reasons"))

    decided = checkpoint_table(rows.join(refused, "tax_code", "left").withColumn(
        "accepted", F.col("tax_code").isNotNull() & F.col("reasons").isNull()
    ))
    accepted = decided.where("accepted")
    # An accepted applicant's rows agree on these values, so min picks the one value deterministically.
    new_students = accepted.groupBy("tax_code").agg(
        F.min("first_name").alias("first_name"), F.min("last_name").alias("last_name"),
        F.min("email").alias("email"), F.min("_no").alias("student_no"),
    )
    new_enrolments = accepted.select(F.col("tax_code").alias("student"), "degree").distinct()
    deltas = new_enrolments.select("degree", F.lit(1).alias("delta"))
    tables = {
        "student": t["student"].unionByName(new_students.select(*t["student"].columns)),
        "enrolment": t["enrolment"].unionByName(new_enrolments),
        "degree": ch.apply_deltas(t["degree"], deltas, "name", "n_enrolled"),
    }
    rejected = decided.where(~F.col("accepted")).select(
        *intake.columns, F.coalesce("reasons", F.array(F.lit("missing_value"))).alias("reasons")
    )
    return Change(tables, decided.select("intake_id", "accepted"), {"rejected_intake": rejected})


# ---------------------------------------------------------------- new enrolments

def insert_enrolments_change(t: Tables, log: DataFrame) -> Change:
    """Add the pairs that the feed's inserts ask for, in order of time; refuse those that break a rule of the table.

    Outcomes, the first that applies: 'null' (no degree), 'format' (of the
    tax code or the degree's name), 'student' or 'degree' (unknown), 'exists'
    (enrolled already, or by an earlier change), else 'added'. A repeated
    change counts once. The tables are filtered by the batch before they are
    joined, and of equal pairs only the first change is looked for, so a pair
    asked for a million times is no more work than another.
    """
    checkpoint_root(log.sparkSession)
    batch = log.where("op = 'insert'").dropDuplicates(["change_id"]).select("change_id", "changed_at", "student", F.col("new_degree").alias("degree"))
    known = lambda table, key, col, flag: ch.found_keys(t[table], [key], batch, [col]).withColumn(flag, F.lit(True))
    judged = split_join(batch, known("student", "tax_code", "student", "_student"), ["student"], "left")
    judged = split_join(judged, known("degree", "name", "degree", "_degree"), ["degree"], "left")
    bad_format = ~formats.passes(formats.is_tax_code("student")) | ~formats.within_length("degree")
    fault = (
        F.when(F.col("degree").isNull(), "null").when(bad_format, "format")
        .when(F.col("_student").isNull(), "student").when(F.col("_degree").isNull(), "degree")
    )
    judged = judged.select("change_id", "changed_at", "student", "degree", fault.alias("outcome"))
    pair = ["student", "degree"]
    first = judged.where("outcome is null").groupBy(*pair).agg(F.min(F.struct("changed_at", "change_id")).alias("_first"))
    first = first.join(ch.found_keys(t["enrolment"], pair, batch), pair, "left_anti")
    added = F.col("_first.change_id") == F.col("change_id")
    judged = checkpoint_table(split_join(judged, first, pair, "left").select(
        "change_id", *pair, F.coalesce("outcome", F.when(added, F.lit("added")), F.lit("exists")).alias("outcome")
    ))
    new = judged.where("outcome = 'added'").select(*pair)
    tables = {
        "enrolment": t["enrolment"].unionByName(new),
        "degree": ch.apply_deltas(t["degree"], new.select("degree", F.lit(1).alias("delta")), "name", "n_enrolled"),
    }
    return Change(tables, judged, {"rejected_enrolments": judged.where("outcome <> 'added'")})


# ---------------------------------------------------------------- transfers

def transfer_students_change(t: Tables, transfers: DataFrame) -> Change:
    """Move enrolments between degrees in request order, refusing moves that cannot apply.

    Checks that do not depend on earlier moves (target missing, equal to the
    source, or no degree) are joins, and so are all checks of students with one
    request left. Where several are left, they depend on each other, so the
    student's pairs and requests are folded in order; this runs in parallel
    across students. Accepted moves lower the source count
    and raise the target count by one.
    """
    checkpoint_root(transfers.sparkSession)
    pairs = t["enrolment"].select("student", "degree").distinct()
    degrees = ch.keys_of(t["degree"], ["name"], ["to_degree"]).withColumn("_known", F.lit(True))
    req = transfers.select("request_id", "requested_at", "student", "from_degree", "to_degree").join(degrees, "to_degree", "left")
    statically_ok = F.col("to_degree").isNotNull() & (F.col("to_degree") != F.col("from_degree")) & F.col("_known").isNotNull()
    live = req.where(statically_ok).drop("_known")
    dead = req.where(~F.coalesce(statically_ok, F.lit(False))).select("request_id", F.lit(False).alias("accepted"))

    counts = live.where(F.col("student").isNotNull()).groupBy("student").count()
    movers = counts.where("count > 1").select("student")
    folded = checkpoint_table(ch.fold_moves(pairs.join(movers, "student", "left_semi"), live.join(movers, "student", "left_semi")))

    # A student's only request depends on no other one: it applies if the student is in the one degree and not in the other.
    single = live.join(counts.where("count = 1").select("student"), "student", "left_semi")
    held = ch.found_keys(pairs, ["student", "degree"], single.select("student", F.col("from_degree").alias("degree")).union(single.select("student", "to_degree")))
    source = held.select("student", F.col("degree").alias("from_degree"), F.lit(True).alias("_in"))
    target = held.select("student", F.col("degree").alias("to_degree"), F.lit(True).alias("_there"))
    single = single.join(source, ["student", "from_degree"], "left").join(target, ["student", "to_degree"], "left")
    single = checkpoint_table(single.withColumn("accepted", F.col("_in").isNotNull() & F.col("_there").isNull()))
    gone = single.where("accepted").select("student", F.col("from_degree").alias("degree"))

    decisions = folded.where(F.col("request_id").isNotNull()).select("request_id", "accepted").unionByName(single.select("request_id", "accepted")).unionByName(dead)
    decisions = decisions.unionByName(live.where(F.col("student").isNull()).select("request_id", F.lit(False).alias("accepted")))
    enrolment = (
        pairs.join(movers, "student", "left_anti").join(gone, ["student", "degree"], "left_anti")
        .unionByName(single.where("accepted").select("student", F.col("to_degree").alias("degree")))
        .unionByName(folded.where(F.col("degree").isNotNull()).select("student", "degree"))
    )
    moved = live.join(decisions.where("accepted"), "request_id", "left_semi")
    deltas = moved.select(F.col("from_degree").alias("degree"), F.lit(-1).alias("delta")).unionByName(
        moved.select(F.col("to_degree").alias("degree"), F.lit(1).alias("delta"))
    )
    degree = ch.apply_deltas(t["degree"], deltas, "name", "n_enrolled")
    refused = transfers.join(decisions.where(~F.col("accepted")), "request_id", "left_semi")
    return Change({"enrolment": enrolment, "degree": degree}, decisions, {"rejected_transfers": refused})


# ---------------------------------------------------------------- lesson moves

LESSON_KEY = ("course", "degree", "day", "slot_key")
TARGET = ("new_room", "new_building", "day", "slot_key")


def lessons_asked_for(moves: DataFrame) -> DataFrame:
    """The requests with the key of the lesson that each one names; no other lesson can change."""
    return moves.select(
        "move_id", "requested_at", "course", "degree", F.col("day").alias("day_text"), parse_day("day").alias("day"),
        F.lower("slot").alias("slot_key"), "new_room", "new_building",
    )


def reassign_lesson_rooms_change(t: Tables, moves: DataFrame) -> Change:
    """Move lessons to other rooms, refusing requests that cannot apply or would double-book.

    Outcomes, first that applies: bad_day, no_room, no_lesson, clash (the
    target room, day and slot is held by another lesson, or wanted by another
    request still standing), else moved. Every check is a join between the
    requests and the lesson or room table. Lessons are first narrowed by the
    hashes of the requests' keys, so only those asked for are shuffled.
    """
    checkpoint_root(moves.sparkSession)
    lesson = t["lesson"].withColumn("slot_key", F.lower("slot"))
    req = lessons_asked_for(moves)
    hashes = key_hashes(req, LESSON_KEY)
    asked = rows_by_hash(lesson, hashes, LESSON_KEY)
    rooms = ch.keys_of(t["room"], ["name", "building"], ["new_room", "new_building"]).withColumn("_room", F.lit(True))
    matched = req.join(asked.select(*LESSON_KEY), list(LESSON_KEY), "inner").select("move_id").distinct().withColumn("_lesson", F.lit(True))
    staged = req.join(rooms, ["new_room", "new_building"], "left").join(matched, "move_id", "left")
    first = (
        F.when(F.col("day").isNull(), "bad_day")
        .when(F.col("_room").isNull(), "no_room")
        .when(F.col("_lesson").isNull(), "no_lesson")
    )
    staged = staged.withColumn("outcome", first)
    standing = staged.where(F.col("outcome").isNull())

    place = ("room", "building", "day", "slot_key")
    targets = key_hashes(req.select(F.col("new_room").alias("room"), F.col("new_building").alias("building"), "day", "slot_key"), place)
    occupants = rows_by_hash(lesson, targets, place).select(
        F.col("room").alias("new_room"), F.col("building").alias("new_building"), "day", "slot_key",
        F.col("course").alias("_o_course"), F.col("degree").alias("_o_degree"),
    )
    held = (
        standing.join(occupants, list(TARGET), "inner")
        .where(~(F.col("_o_course").eqNullSafe(F.col("course")) & F.col("_o_degree").eqNullSafe(F.col("degree"))))
        .select("move_id")
    )
    wanted_twice = standing.groupBy(*TARGET).count().where("count > 1").drop("count")
    contested = standing.join(wanted_twice, list(TARGET), "left_semi").select("move_id")
    clashes = held.unionByName(contested).distinct().withColumn("_clash", F.lit(True))
    decided = checkpoint_table(staged.join(clashes, "move_id", "left").withColumn(
        "outcome", F.coalesce("outcome", F.when(F.col("_clash"), F.lit("clash")), F.lit("moved"))
    ))
    # When several accepted requests match one lesson, the latest request wins.
    assign = (
        decided.where(F.col("outcome") == "moved")
        .groupBy(*LESSON_KEY)
        .agg(F.max_by(F.struct("new_room", "new_building"), F.struct("requested_at", "move_id")).alias("_to"))
        .select(*LESSON_KEY, F.col("_to.new_room").alias("new_room"), F.col("_to.new_building").alias("new_building"))
    )
    moved = ch.update_where(asked, assign, LESSON_KEY, {"room": "new_room", "building": "new_building"})
    moved_lesson = moved.unionByName(rows_by_hash(lesson, hashes, LESSON_KEY, asked=False)).drop("slot_key")
    refused = moves.join(decided.where(F.col("outcome") != "moved").select("move_id", "outcome"), "move_id", "inner")
    room = t["room"]
    derived = {
        # Rechecks run on the lesson table as written.
        "double_bookings": lambda w: find_double_bookings(w["lesson"]),
        "dangling_rooms": lambda w: foreign_key_violations(
            w["lesson"], "lesson", ["room", "building"], checkpoint_table(unknown_references(w["lesson"], ["room", "building"], room, ["name", "building"])),
            "room", PRIMARY_KEYS["lesson"], SCHEMAS["lesson"],
        ),
    }
    return Change({"lesson": moved_lesson}, decided.select("move_id", "outcome"), {"rejected_moves": refused}, derived)


# ---------------------------------------------------------------- ingest

def ingest_change(t: Tables) -> Change:
    """Split each table into rows that pass every row rule and rows quarantined with the rules they break.

    Row rules are column expressions, so each table is judged in one pass with
    no shuffle; key, uniqueness and reference rules are left to the audit. The
    summary counts the rows read and the rows of both outputs as written.
    """
    tables, extras = {}, {}
    for name in TIMETABLE:
        rules = catalog.rules_for(name, catalog.QUARANTINE_FAMILIES)
        bad = any_rule_fails(rules)
        tables[name] = t[name].where(~bad)
        extras[f"quarantine_{name}"] = t[name].where(bad).withColumn("rules", failing_rules(rules))

    def summary(w: Mapping[str, DataFrame]) -> DataFrame:
        spark = next(iter(w.values())).sparkSession
        counted = []
        for name in TIMETABLE:
            counted += [((name, "in"), t[name]), ((name, "kept"), w[name]), ((name, "quarantined"), w[f"quarantine_{name}"])]
        counts = _count_rows(spark, counted, ("table_name", "what"))
        return counts.groupBy("table_name").agg(
            F.sum(F.when(F.col("what") == "in", F.col("n_rows"))).alias("rows_in"),
            F.sum(F.when(F.col("what") == "kept", F.col("n_rows"))).alias("rows_kept"),
            F.sum(F.when(F.col("what") == "quarantined", F.col("n_rows"))).alias("rows_quarantined"),
        )

    return Change(tables, summary, extras)


# ---------------------------------------------------------------- jobs over (spark, root)

def _load(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return load_tables(spark, root, names)


def add_building_with_room(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root, ("building", "room"))
    change = add_building_with_room_change(t, load_rows(spark, "building", [NEW_BUILDING]), load_rows(spark, "room", [NEW_BUILDING_ROOM]))
    return publish_change(spark, "add_building_with_room", change, result_table="building")


def add_degree_with_course(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root, ("degree", "course", "teacher"))
    change = add_degree_with_course_change(t, load_rows(spark, "degree", [NEW_DEGREE]), load_rows(spark, "course", [NEW_DEGREE_COURSE]))
    return publish_change(spark, "add_degree_with_course", change, result_table="degree")


def remove_room(spark: SparkSession, root: str) -> DataFrame:
    change = remove_room_change(_load(spark, root, ("lesson", "room")))
    return publish_change(spark, "remove_room", change, result_table="lesson")


def delete_buildings(spark: SparkSession, root: str) -> DataFrame:
    return publish_change(spark, "delete_buildings", delete_buildings_change(_load(spark, root, ("building", "room", "lesson"))))


def delete_degrees(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root, ("degree", "enrolment", "course", "building", "student", "lesson"))
    return publish_change(spark, "delete_degrees", delete_degrees_change(t))


def delete_teachers_restricted(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root, ("teacher", "degree", "course"))
    return publish_change(spark, "delete_teachers_restricted", delete_teachers_restricted_change(t))


def remove_orphan_students(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root, ("enrolment", "student"))
    return publish_change(spark, "remove_orphan_students", remove_orphan_students_change(t))


def rename_degree(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root, ("degree", "enrolment", "course", "building", "lesson"))
    return publish_change(spark, "rename_degree", rename_degree_change(t))


def rekey_students(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root, ("student", "teacher", "enrolment"))
    return publish_change(spark, "rekey_students", rekey_students_change(t))


def maintain_enrolment_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root, ("degree", "enrolment_log"))
    return publish_change(spark, "maintain_enrolment_counts", maintain_enrolment_counts_change(t, t["enrolment_log"]))


def apply_enrolment_log(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root, ("enrolment", "enrolment_log"))
    return publish_change(spark, "apply_enrolment_log", apply_enrolment_log_change(t, t["enrolment_log"]), result_table="enrolment")


def enrol_new_students(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root, ("student_intake", "student", "teacher", "enrolment", "degree"))
    return publish_change(spark, "enrol_new_students", enrol_new_students_change(t, t["student_intake"]))


def insert_enrolments(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root, ("enrolment_log", "enrolment", "student", "degree"))
    return publish_change(spark, "insert_enrolments", insert_enrolments_change(t, t["enrolment_log"]))


def transfer_students(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root, ("transfers", "enrolment", "degree"))
    return publish_change(spark, "transfer_students", transfer_students_change(t, t["transfers"]))


def reassign_lesson_rooms(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root, TIMETABLE + ("lesson_moves",))
    return publish_change(spark, "reassign_lesson_rooms", reassign_lesson_rooms_change(t, t["lesson_moves"]))


def ingest_timetable(spark: SparkSession, root: str) -> DataFrame:
    """Read the eight tables by their declared schemas, quarantine rows breaking row rules, publish the rest."""
    return publish_change(spark, "ingest_timetable", ingest_change(_load(spark, root, TIMETABLE)))


def run_night(t: Tables, intake: DataFrame, transfers: DataFrame, moves: DataFrame) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Intake, then transfers, then lesson moves, each on the previous step's tables.

    Returns the tables after the last step, and each step's result and refused
    requests. A step's tables are checkpointed to the shared checkpoint folder,
    which cuts the lineage between steps so a lost executor recomputes one
    step, not the night.
    """
    checkpoint_root(intake.sparkSession)
    state, extras = dict(t), {}
    for step, apply, requests in (
        ("enrol", enrol_new_students_change, intake),
        ("transfer", transfer_students_change, transfers),
        ("move", reassign_lesson_rooms_change, moves),
    ):
        c = apply(state, requests)
        state.update(checkpoint_tables(c.tables))
        extras.update({k: v for k, v in c.extras.items() if k.startswith("rejected")})
        extras[f"{step}_result"] = c.result
    return state, extras


def nightly_change_batch_change(t: Tables, intake: DataFrame, transfers: DataFrame, moves: DataFrame) -> Change:
    """The three steps of a night (``run_night``), then the full audit of the resulting tables."""
    state, extras = run_night(t, intake, transfers, moves)

    def violations(w: Mapping[str, DataFrame]) -> DataFrame:
        return audit({n: w[n] for n in TIMETABLE})

    return Change({n: state[n] for n in TIMETABLE}, violations, extras, {"violations": violations})


def nightly_change_batch(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root, TIMETABLE + ("student_intake", "transfers", "lesson_moves"))
    change = nightly_change_batch_change(t, t["student_intake"], t["transfers"], t["lesson_moves"])
    return publish_change(spark, "nightly_change_batch", change, result_table="violations")

