"""Reference SQL (DuckDB dialect) stating what each query returns, for tests.

Each constant is a self-contained query over views named like the tables.
They are written from the logical definitions (NOT EXISTS, EXCEPT, windows
over whole tables), independent of the Spark reformulations, and run
single-node over small scales only. Regular expressions here are RE2, where
``$`` already means the very end of the text.
"""

from __future__ import annotations

from ordo.sources.schemas import SCHEMAS, TIMETABLE

# Row keys of the eight tables: key columns joined by '|', null as '', day as yyyy-MM-dd.
RK = {
    "teacher": "coalesce(tax_code, '')",
    "student": "coalesce(tax_code, '')",
    "degree": "coalesce(name, '')",
    "enrolment": "coalesce(student, '') || '|' || coalesce(degree, '')",
    "course": "coalesce(name, '') || '|' || coalesce(degree, '')",
    "building": "coalesce(name, '')",
    "room": "coalesce(name, '') || '|' || coalesce(building, '')",
    "lesson": "coalesce(course, '') || '|' || coalesce(degree, '') || '|' || coalesce(strftime(day, '%Y-%m-%d'), '') || '|' || coalesce(slot, '')",
}

# Required columns of the eight tables (all but degree.head and building.degree).
REQUIRED = {
    "teacher": ["tax_code", "first_name", "last_name", "email", "phone"],
    "student": ["tax_code", "first_name", "last_name", "email", "student_no"],
    "degree": ["name", "n_enrolled"],
    "enrolment": ["student", "degree"],
    "course": ["name", "degree", "teacher"],
    "building": ["name", "address", "phone"],
    "room": ["name", "building", "floor", "seats"],
    "lesson": ["course", "degree", "day", "slot", "room", "building"],
}

TAX_CODE_RE = "^[A-Z]{6}[0-9]{2}[A-EHLMPR-T][0-9]{2}[A-Z][0-9]{3}[A-Z]$"
EMAIL_RE = "^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$"
PHONE_RE = "^([+]?39)?[0-9]{10}$"
ADDRESS_RE = "^(via|piazza|largo|viale|corso|vicolo)[ \\t\\n\\f\\r\\v]((?s:.+)),[ \\t\\n\\f\\r\\v]([0-9]+)(,[ \\t\\n\\f\\r\\v]piano[ \\t\\n\\f\\r\\v](-1|[0-9]+))?$"
NAME_RE = "^[A-Za-zÀ-ÿ0-9][A-Za-zÀ-ÿ0-9 \\t\\n\\f\\r\\v]*$"


def _txt(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), 'null')"


def _value_check(rule: str, table: str, col: str, bad: str, describe: str) -> str:
    return (
        f"SELECT '{rule}' AS rule, '{table}' AS table_name, '{col}' AS column_name, {RK[table]} AS row_key, "
        f"'{col} ' || {_txt(col)} || ' {describe}' AS message FROM {table} WHERE {col} IS NOT NULL AND ({bad})"
    )


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL = _union([
    f"SELECT 'not_null' AS rule, '{t}' AS table_name, '{c}' AS column_name, {RK[t]} AS row_key, "
    f"'{c} null is missing' AS message FROM {t} WHERE {c} IS NULL"
    for t, cs in REQUIRED.items() for c in cs
])

CHECK_TAX_CODES = _union([
    _value_check("tax_code", t, c, f"NOT regexp_full_match({c}, '{TAX_CODE_RE}')", "is not a tax code")
    for t, c in [("teacher", "tax_code"), ("student", "tax_code"), ("degree", "head"), ("enrolment", "student"), ("course", "teacher")]
])

CHECK_EMAILS = _union([
    _value_check("email", t, "email", f"NOT regexp_full_match(email, '{EMAIL_RE}') OR length(email) > 100", "is not a valid email")
    for t in ("teacher", "student")
])

CHECK_PHONES = _union([
    _value_check("phone", t, "phone", f"NOT regexp_full_match(phone, '{PHONE_RE}')", "is not a phone number")
    for t in ("teacher", "building")
])

CHECK_MIN_VALUES = _union([
    _value_check("student_no_min", "student", "student_no", "student_no < 0", "is below 0"),
    _value_check("floor_min", "room", "floor", "floor < -1", "is below -1"),
    _value_check("seats_min", "room", "seats", "seats <= 0", "is not above 0"),
    _value_check("count_min", "degree", "n_enrolled", "n_enrolled < 0", "is below 0"),
])

CHECK_ADDRESSES = _value_check(
    "address", "building", "address", f"NOT regexp_full_match(address, '{ADDRESS_RE}', 'i') OR length(address) > 100",
    "is not a valid address",
)

CHECK_SLOTS = _value_check("slot", "lesson", "slot", "lower(slot) NOT IN ('prima', 'seconda', 'terza', 'quarta')", "is not a slot name")

CHECK_PERSON_NAMES = _union([
    _value_check("person_name", t, c, f"NOT regexp_full_match({c}, '{NAME_RE}', 'i') OR length({c}) NOT BETWEEN 2 AND 50", "is not a valid name")
    for t in ("teacher", "student") for c in ("first_name", "last_name")
])

CHECK_NAME_LENGTHS = _union([
    _value_check("max_length", t, c, f"length({c}) > 100", "is longer than 100 characters")
    for t, c in [
        ("degree", "name"), ("course", "name"), ("course", "degree"), ("building", "name"), ("building", "degree"),
        ("room", "name"), ("room", "building"), ("enrolment", "degree"), ("lesson", "course"), ("lesson", "degree"),
        ("lesson", "room"), ("lesson", "building"),
    ]
])

PRIMARY_KEYS = {
    "teacher": ["tax_code"], "student": ["tax_code"], "degree": ["name"], "enrolment": ["student", "degree"],
    "course": ["name", "degree"], "building": ["name"], "room": ["name", "building"], "lesson": ["course", "degree", "day", "slot"],
}


def _pk(t: str, key: list[str]) -> str:
    cols = ", ".join(key)
    any_null = " OR ".join(f"{c} IS NULL" for c in key)
    return (
        f"SELECT 'pk_null' AS rule, '{t}' AS table_name, '{','.join(key)}' AS column_name, {RK[t]} AS row_key, "
        f"'primary key ({','.join(key)}) has a null part' AS message FROM {t} WHERE {any_null}\nUNION ALL\n"
        f"SELECT 'pk_repeat', '{t}', '{','.join(key)}', {RK[t]}, 'primary key shared by ' || n || ' rows' FROM "
        f"(SELECT *, count(*) OVER (PARTITION BY {cols}) AS n FROM {t} WHERE NOT ({any_null})) WHERE n > 1"
    )


CHECK_PRIMARY_KEYS = _union([_pk(t, k) for t, k in PRIMARY_KEYS.items()])

CHECK_UNIQUE_VALUES = _union([
    f"SELECT 'unique' AS rule, '{t}' AS table_name, '{c}' AS column_name, {RK[t]} AS row_key, "
    f"'{c} ' || {_txt(c)} || ' is not unique' AS message FROM "
    f"(SELECT *, count(*) OVER (PARTITION BY {c}) AS n FROM {t} WHERE {c} IS NOT NULL) WHERE n > 1"
    for t, c in [("teacher", "email"), ("student", "email"), ("student", "student_no"), ("building", "address"), ("building", "phone")]
])

_FKS = [
    ("degree", ["head"], "teacher", ["tax_code"]),
    ("enrolment", ["student"], "student", ["tax_code"]),
    ("enrolment", ["degree"], "degree", ["name"]),
    ("course", ["degree"], "degree", ["name"]),
    ("course", ["teacher"], "teacher", ["tax_code"]),
    ("building", ["degree"], "degree", ["name"]),
    ("room", ["building"], "building", ["name"]),
    ("lesson", ["course", "degree"], "course", ["name", "degree"]),
    ("lesson", ["room", "building"], "room", ["name", "building"]),
]


def _fk(child: str, cols: list[str], parent: str, pcols: list[str]) -> str:
    nn = " AND ".join(f"c.{c} IS NOT NULL" for c in cols)
    eq = " AND ".join(f"p.{p} = c.{c}" for c, p in zip(cols, pcols))
    shown = " || ',' || ".join(_txt(f"c.{c}") for c in cols)
    return (
        f"SELECT 'foreign_key' AS rule, '{child}' AS table_name, '{','.join(cols)}' AS column_name, {RK[child]} AS row_key, "
        f"'({','.join(cols)}) = (' || {shown} || ') matches no {parent} row' AS message "
        f"FROM {child} c WHERE {nn} AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {eq})"
    )


DANGLING_REFERENCES = _union([_fk(*fk) for fk in _FKS])

LESSONS_OUTSIDE_DEGREE_BUILDINGS = f"""
SELECT 'lesson_building_degree' AS rule, 'lesson' AS table_name, 'degree,building' AS column_name, {RK['lesson']} AS row_key,
       'lesson of degree ' || {_txt('degree')} || ' is held in building ' || {_txt('building')} || ' of another degree or none' AS message
FROM lesson l
WHERE EXISTS (SELECT 1 FROM building b WHERE b.name = l.building AND (b.degree IS NULL OR b.degree <> l.degree))
"""

DOUBLE_BOOKINGS = """
SELECT room, building, day, lower(slot) AS slot, count(*) AS n_lessons
FROM lesson GROUP BY room, building, day, lower(slot) HAVING count(*) >= 2
"""

STUDENT_TEACHER_OVERLAP = """
SELECT s.tax_code AS student_tax_code, t.tax_code AS teacher_tax_code,
       bool_or(s.tax_code = t.tax_code) AS tax_code_match,
       bool_or(s.email IS NOT NULL AND s.email = t.email) AS email_match
FROM student s JOIN teacher t ON s.tax_code = t.tax_code OR (s.email IS NOT NULL AND s.email = t.email)
GROUP BY s.tax_code, t.tax_code
"""

STUDENTS_WITHOUT_ENROLMENT = """
SELECT DISTINCT tax_code FROM student s WHERE NOT EXISTS (SELECT 1 FROM enrolment e WHERE e.student = s.tax_code)
"""

MISSING_REQUIRED_CHILDREN = """
SELECT 'degree_without_course' AS rule, 'degree' AS table_name, name FROM degree d WHERE NOT EXISTS (SELECT 1 FROM course c WHERE c.degree = d.name)
UNION ALL
SELECT 'degree_without_building', 'degree', name FROM degree d WHERE NOT EXISTS (SELECT 1 FROM building b WHERE b.degree = d.name)
UNION ALL
SELECT 'building_without_room', 'building', name FROM building b WHERE NOT EXISTS (SELECT 1 FROM room r WHERE r.building = b.name)
"""

HEADS_NOT_TEACHING = """
SELECT name, head FROM degree d WHERE head IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM course c WHERE c.degree = d.name AND c.teacher = d.head)
"""

STALE_ENROLMENT_COUNTS = """
SELECT name, n_enrolled AS stored, derived FROM (
  SELECT d.name, d.n_enrolled, (SELECT count(DISTINCT e.student) FROM enrolment e WHERE e.degree = d.name) AS derived FROM degree d
) WHERE n_enrolled IS NULL OR n_enrolled <> derived
"""

DEGREE_PROFILE = """
SELECT d.name, d.head, d.n_enrolled AS stored_count,
       (SELECT count(DISTINCT e.student) FROM enrolment e WHERE e.degree = d.name) AS n_enrolled
FROM degree d
"""

COURSE_STUDENT_COUNTS = """
SELECT c.name AS course, c.degree, (SELECT count(DISTINCT e.student) FROM enrolment e WHERE e.degree = c.degree) AS n_students
FROM (SELECT DISTINCT name, degree FROM course) c
"""

ROOMS_PER_BUILDING = """
SELECT b.name AS building, (SELECT count(DISTINCT r.name) FROM room r WHERE r.building = b.name) AS n_rooms FROM building b
"""

TEACHER_STUDENT_REACH = """
SELECT t.tax_code, (
  SELECT count(DISTINCT e.student) FROM enrolment e
  WHERE EXISTS (SELECT 1 FROM student s WHERE s.tax_code = e.student)
    AND EXISTS (SELECT 1 FROM course c WHERE c.teacher = t.tax_code AND c.degree = e.degree)
) AS n_students
FROM (SELECT DISTINCT tax_code FROM teacher) t
"""

TEACHERS_BY_HEAD = """
SELECT t.tax_code, t.first_name, t.last_name FROM teacher t
WHERE (SELECT count(DISTINCT c.name) FROM course c
       WHERE c.teacher = t.tax_code AND c.degree IN (
         SELECT d.name FROM degree d JOIN teacher h ON d.head = h.tax_code
         WHERE regexp_matches(h.first_name, 'ottavia', 'i') AND regexp_matches(h.last_name, 'brancaleoni', 'i'))) >= 2
"""

COURSES_WITH_MOST_ROOMS = """
WITH n AS (SELECT course, degree, count(DISTINCT (room, building)) AS n_rooms FROM lesson GROUP BY course, degree)
SELECT course, degree, n_rooms FROM n WHERE n_rooms = (SELECT max(n_rooms) FROM n)
"""

COURSES_COVERING_ROOMS = """
SELECT c.name, c.degree FROM (SELECT DISTINCT name, degree FROM course) c
WHERE NOT EXISTS (
  SELECT 1 FROM lesson l
  WHERE regexp_matches(l.course, '\\(classe 00-0\\)', 'i') AND regexp_matches(l.degree, 'formazione primaria', 'i')
    AND NOT EXISTS (SELECT 1 FROM lesson x WHERE x.course = c.name AND x.degree = c.degree AND x.room = l.room AND x.building = l.building)
)
"""

STUDENTS_REACHED_BY_TEACHER = """
SELECT DISTINCT s.first_name, s.last_name FROM student s JOIN enrolment e ON s.tax_code = e.student
WHERE EXISTS (
  SELECT 1 FROM teacher t JOIN course c ON t.tax_code = c.teacher
  WHERE regexp_matches(t.first_name, 'ottavia', 'i') AND regexp_matches(t.last_name, 'brancaleoni', 'i') AND c.degree = e.degree
)
"""

# Two courses have equal room sets when neither set has a room the other lacks.
COURSE_PAIRS_SAME_ROOMS = """
WITH r AS (SELECT DISTINCT course, degree, room, building FROM lesson),
     c AS (SELECT DISTINCT course, degree FROM lesson),
     n AS (SELECT course, degree, count(*) AS k FROM r GROUP BY course, degree),
     shared AS (
       SELECT a.course AS ca, a.degree AS da, b.course AS cb, b.degree AS db, count(*) AS k
       FROM r a JOIN r b ON a.room = b.room AND a.building = b.building
       WHERE a.course < b.course OR (a.course = b.course AND a.degree < b.degree)
       GROUP BY 1, 2, 3, 4)
SELECT s.ca AS course_a, s.da AS degree_a, s.cb AS course_b, s.db AS degree_b
FROM shared s JOIN n na ON na.course = s.ca AND na.degree = s.da JOIN n nb ON nb.course = s.cb AND nb.degree = s.db
WHERE s.k = na.k AND s.k = nb.k
"""

SIMILAR_ROOM_SETS = """
WITH s AS (SELECT course, degree, list_sort(list(DISTINCT {'room': room, 'building': building})) AS rooms FROM lesson GROUP BY course, degree),
     k AS (SELECT rooms, min({'course': course, 'degree': degree}) AS m FROM s GROUP BY rooms),
     r AS (SELECT m, len(rooms) AS n, unnest(rooms) AS room FROM k),
     p AS (SELECT a.m AS a, b.m AS b, a.n AS na, b.n AS nb, count(*) AS shared FROM r a JOIN r b ON a.room = b.room AND a.m < b.m GROUP BY 1, 2, 3, 4)
SELECT a.course AS course_a, a.degree AS degree_a, b.course AS course_b, b.degree AS degree_b, na AS n_items_a, nb AS n_items_b, shared AS n_shared
FROM p WHERE 5 * shared >= 4 * (na + nb - shared)
"""

COURSE_ROOM_SETS = """
SELECT course, degree, list_sort(list(DISTINCT {'room': room, 'building': building})) AS rooms,
       count(DISTINCT (room, building)) AS n_rooms
FROM lesson GROUP BY course, degree
"""

ROOM_SET_CLASSES = """
WITH s AS (SELECT course, degree, list_sort(list(DISTINCT {'room': room, 'building': building})) AS rooms FROM lesson GROUP BY course, degree),
     k AS (SELECT rooms, min({'course': course, 'degree': degree}) AS m, count(*) AS class_size FROM s GROUP BY rooms)
SELECT s.course, s.degree, k.m.course AS class_course, k.m.degree AS class_degree, k.class_size FROM s JOIN k ON s.rooms = k.rooms
"""

LESSON_INTERVALS = """
SELECT course, degree, room, building,
       CAST(day AS TIMESTAMP) + to_hours(CASE lower(slot) WHEN 'prima' THEN 8 WHEN 'seconda' THEN 10 WHEN 'terza' THEN 13 ELSE 15 END) AS starts_at,
       CAST(day AS TIMESTAMP) + to_hours(CASE lower(slot) WHEN 'prima' THEN 10 WHEN 'seconda' THEN 12 WHEN 'terza' THEN 15 ELSE 17 END) AS ends_at
FROM lesson WHERE lower(slot) IN ('prima', 'seconda', 'terza', 'quarta')
"""

BUILDING_ADDRESS_PARTS = f"""
SELECT name,
       regexp_extract(address, '(?i){ADDRESS_RE}', 1) AS street_type,
       regexp_extract(address, '(?i){ADDRESS_RE}', 2) AS street,
       regexp_extract(address, '(?i){ADDRESS_RE}', 3) AS number,
       nullif(regexp_extract(address, '(?i){ADDRESS_RE}', 5), '') AS floor
FROM building
WHERE address IS NULL OR (regexp_full_match(address, '{ADDRESS_RE}', 'i') AND length(address) <= 100)
"""

STUDENT_CONTACT_CHANGES = """
SELECT i.intake_id, i.tax_code,
       NOT bool_or(i.email IS NOT DISTINCT FROM s.email) AS email_changed,
       NOT bool_or(i.first_name IS NOT DISTINCT FROM s.first_name AND i.last_name IS NOT DISTINCT FROM s.last_name) AS name_changed
FROM student_intake i JOIN student s ON s.tax_code = i.tax_code
GROUP BY i.intake_id, i.tax_code
HAVING NOT bool_or(i.email IS NOT DISTINCT FROM s.email AND i.first_name IS NOT DISTINCT FROM s.first_name
                   AND i.last_name IS NOT DISTINCT FROM s.last_name)
"""

UNPARSEABLE_MOVE_DAYS = """
SELECT move_id, day FROM lesson_moves
WHERE day IS NULL OR NOT regexp_full_match(day, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
   OR try_strptime(day, '%Y-%m-%d') IS NULL
"""

PARTS_MOST_SUPPLIERS = """
WITH n AS (SELECT l_partkey, count(DISTINCT l_suppkey) AS n_suppliers FROM lineitem GROUP BY l_partkey)
SELECT * FROM n WHERE n_suppliers = (SELECT max(n_suppliers) FROM n)
"""

ORDER_PAIRS_SAME_SUPPLIERS = """
WITH s AS (SELECT l_orderkey, list_sort(list(DISTINCT l_suppkey)) AS sup FROM lineitem
           WHERE l_orderkey IS NOT NULL AND l_suppkey IS NOT NULL GROUP BY l_orderkey)
SELECT a.l_orderkey AS order_a, b.l_orderkey AS order_b FROM s a JOIN s b ON a.sup = b.sup AND a.l_orderkey < b.l_orderkey
"""

CUSTOMERS_COVERING_PRIORITIES = """
SELECT DISTINCT c.c_custkey FROM customer c
WHERE NOT EXISTS (
  SELECT 1 FROM orders d WHERE d.o_custkey = (SELECT min(o_custkey) FROM orders) AND d.o_orderpriority IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM orders o WHERE o.o_custkey = c.c_custkey AND o.o_orderpriority = d.o_orderpriority)
)
"""

SUPPLIERS_WITH_TWO_PART_NAMES = """
SELECT s.s_suppkey, s.s_name FROM supplier s
WHERE (SELECT count(DISTINCT p.p_name) FROM lineitem l JOIN part p ON p.p_partkey = l.l_partkey
       WHERE l.l_suppkey = s.s_suppkey AND p.p_brand = 'Brand#13') >= 2
"""

LINEITEM_KEY_REPEATS = """
SELECT l_orderkey, l_linenumber, count(*) AS n_rows, (l_orderkey IS NULL OR l_linenumber IS NULL) AS has_null
FROM lineitem GROUP BY l_orderkey, l_linenumber
HAVING count(*) > 1 OR l_orderkey IS NULL OR l_linenumber IS NULL
"""

ORDERS_WITHOUT_LINES = """
SELECT 'order_without_line' AS rule, o_orderkey AS id FROM orders o WHERE NOT EXISTS (SELECT 1 FROM lineitem l WHERE l.l_orderkey = o.o_orderkey)
UNION ALL
SELECT 'customer_without_order', c_custkey FROM customer c WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.o_custkey = c.c_custkey)
"""

LINE_NATION_MISMATCH = """
SELECT l.l_orderkey, l.l_linenumber, c.c_nationkey, s.s_nationkey
FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey JOIN customer c ON c.c_custkey = o.o_custkey
JOIN supplier s ON s.s_suppkey = l.l_suppkey
WHERE c.c_nationkey IS NULL OR s.s_nationkey IS NULL OR c.c_nationkey <> s.s_nationkey
"""

SUPPLIER_DAY_CLASHES = """
SELECT l_suppkey, CAST(l_shipdate AS DATE) AS day, l_linenumber % 4 AS slot, count(*) AS n_rows
FROM lineitem GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

DELETE_BUILDINGS = """
WITH b AS (SELECT * FROM building WHERE degree = 'Scienze della Formazione Primaria'),
     r AS (SELECT * FROM room WHERE building IN (SELECT name FROM b)),
     l AS (SELECT * FROM lesson x WHERE EXISTS (SELECT 1 FROM r WHERE r.name = x.room AND r.building = x.building))
SELECT 'building' AS table_name, (SELECT count(*) FROM b) AS n_deleted
UNION ALL SELECT 'room', (SELECT count(*) FROM r)
UNION ALL SELECT 'lesson', (SELECT count(*) FROM l)
"""

REMOVE_ROOM = """
SELECT * FROM lesson WHERE NOT (room = 'Auditorium' AND building = 'Edificio 000000') OR room IS NULL OR building IS NULL
"""

RENAME_DEGREE = """
WITH go AS (SELECT NOT EXISTS (SELECT 1 FROM degree WHERE name = 'Ingegneria Civile e Ambientale (sede 000000)') AS ok)
SELECT 'degree' AS table_name, CASE WHEN (SELECT ok FROM go) THEN (SELECT count(*) FROM degree WHERE name = 'Ingegneria Civile (sede 000000)') ELSE 0 END AS n_changed
UNION ALL SELECT 'enrolment', CASE WHEN (SELECT ok FROM go) THEN (SELECT count(*) FROM enrolment WHERE degree = 'Ingegneria Civile (sede 000000)') ELSE 0 END
UNION ALL SELECT 'course', CASE WHEN (SELECT ok FROM go) THEN (SELECT count(*) FROM course WHERE degree = 'Ingegneria Civile (sede 000000)') ELSE 0 END
UNION ALL SELECT 'building', CASE WHEN (SELECT ok FROM go) THEN (SELECT count(*) FROM building WHERE degree = 'Ingegneria Civile (sede 000000)') ELSE 0 END
UNION ALL SELECT 'lesson', CASE WHEN (SELECT ok FROM go) THEN (SELECT count(*) FROM lesson WHERE degree = 'Ingegneria Civile (sede 000000)') ELSE 0 END
"""

DELETE_TEACHERS_RESTRICTED = """
SELECT DISTINCT t.tax_code,
       (EXISTS (SELECT 1 FROM degree d WHERE d.head = t.tax_code) OR EXISTS (SELECT 1 FROM course c WHERE c.teacher = t.tax_code)) AS blocked
FROM teacher t WHERE t.first_name = 'Ottavia'
"""

REMOVE_ORPHAN_STUDENTS = """
SELECT DISTINCT s.tax_code FROM student s
WHERE EXISTS (SELECT 1 FROM enrolment e WHERE e.student = s.tax_code AND e.degree = 'Scienze Biologiche (sede 000001)')
  AND NOT EXISTS (SELECT 1 FROM enrolment e WHERE e.student = s.tax_code AND (e.degree <> 'Scienze Biologiche (sede 000001)' OR e.degree IS NULL))
"""

REKEY_STUDENTS = f"""
SELECT DISTINCT tax_code AS old_tax_code, upper(tax_code) AS new_tax_code,
       NOT (upper(tax_code) IN (SELECT tax_code FROM student WHERE tax_code IS NOT NULL)
            OR upper(tax_code) IN (SELECT tax_code FROM teacher WHERE tax_code IS NOT NULL)
            OR upper(tax_code) IN (SELECT upper(tax_code) FROM student WHERE tax_code <> upper(tax_code) GROUP BY 1 HAVING count(DISTINCT tax_code) > 1)) AS applied
FROM student
WHERE tax_code IS NOT NULL AND NOT regexp_full_match(tax_code, '{TAX_CODE_RE}') AND regexp_full_match(upper(tax_code), '{TAX_CODE_RE}')
"""

# Deltas per change: +1 new on insert, -1 old on delete, both on an update that moves.
_DELTAS = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM enrolment_log),
     d AS (
  SELECT new_degree AS degree, 1 AS delta FROM c WHERE op = 'insert' AND new_degree IS NOT NULL
  UNION ALL SELECT old_degree, -1 FROM c WHERE op = 'delete' AND old_degree IS NOT NULL
  UNION ALL SELECT old_degree, -1 FROM c WHERE op = 'update' AND old_degree IS NOT NULL AND old_degree IS DISTINCT FROM new_degree
  UNION ALL SELECT new_degree, 1 FROM c WHERE op = 'update' AND new_degree IS NOT NULL AND old_degree IS DISTINCT FROM new_degree)
"""

MAINTAIN_ENROLMENT_COUNTS = _DELTAS + """
SELECT g.name, CAST(g.n_enrolled + coalesce((SELECT sum(delta) FROM d WHERE d.degree = g.name), 0) AS BIGINT) AS n_enrolled FROM degree g
"""

STREAM_ENROLMENT_COUNTS = _DELTAS + """
SELECT degree, CAST(sum(delta) AS BIGINT) AS delta FROM d GROUP BY degree
"""

STREAM_DOUBLE_BOOKINGS = DOUBLE_BOOKINGS

# A pair is present after the feed when its last effect, in (changed_at, change_id) order, adds it.
APPLY_ENROLMENT_LOG = """
WITH e AS (
  SELECT student, old_degree AS degree, false AS present, changed_at, change_id, 0 AS seq FROM enrolment_log
    WHERE op IN ('delete', 'update') AND old_degree IS NOT NULL
  UNION ALL
  SELECT student, new_degree, true, changed_at, change_id, 1 FROM enrolment_log
    WHERE op IN ('insert', 'update') AND new_degree IS NOT NULL),
last AS (SELECT student, degree, arg_max(present, (changed_at, change_id, seq)) AS present FROM e GROUP BY student, degree)
SELECT DISTINCT student, degree FROM enrolment x
  WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.student IS NOT DISTINCT FROM x.student AND l.degree IS NOT DISTINCT FROM x.degree)
UNION
SELECT student, degree FROM last WHERE present
"""

STREAM_STUDENT_INTAKE = f"""
SELECT intake_id,
       coalesce(tax_code IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
         AND student_no IS NOT NULL AND degree IS NOT NULL
         AND regexp_full_match(tax_code, '{TAX_CODE_RE}')
         AND regexp_full_match(email, '{EMAIL_RE}') AND length(email) <= 100
         AND regexp_full_match(first_name, '{NAME_RE}', 'i') AND length(first_name) BETWEEN 2 AND 50
         AND regexp_full_match(last_name, '{NAME_RE}', 'i') AND length(last_name) BETWEEN 2 AND 50
         AND regexp_full_match(student_no, '[0-9]+'), false) AS valid
FROM student_intake
"""


# A new building and its first room go in together when every rule holds.
ADD_BUILDING_WITH_ROOM = f"""
WITH nb AS (SELECT 'Plesso Nuovo Est' AS name, 'Via delle Ginestre 21, 80125' AS address, '+390817000111' AS phone, CAST(NULL AS VARCHAR) AS degree),
     nr AS (SELECT 'Aula N2' AS name, 'Plesso Nuovo Est' AS building, 1 AS floor, 120 AS seats),
     ok AS (SELECT
       (SELECT regexp_full_match(address, '{ADDRESS_RE}', 'i') AND length(address) <= 100 AND regexp_full_match(phone, '{PHONE_RE}') FROM nb)
       AND NOT EXISTS (SELECT 1 FROM building b, nb WHERE b.name = nb.name OR b.address = nb.address OR b.phone = nb.phone)
       AND (SELECT floor >= -1 AND seats > 0 FROM nr)
       AND NOT EXISTS (SELECT 1 FROM room r, nr WHERE r.name = nr.name AND r.building = nr.building) AS go)
SELECT * FROM building UNION ALL SELECT * FROM nb WHERE (SELECT go FROM ok)
"""

# A new degree and its first course go in together when every rule holds.
ADD_DEGREE_WITH_COURSE = """
WITH nd AS (SELECT 'Scienze Nautiche' AS name, 0 AS n_enrolled, 'BRNTTV71C52Z404K' AS head),
     ok AS (SELECT NOT EXISTS (SELECT 1 FROM degree WHERE name = 'Scienze Nautiche')
       AND EXISTS (SELECT 1 FROM teacher WHERE tax_code = 'BRNTTV71C52Z404K')
       AND NOT EXISTS (SELECT 1 FROM course WHERE name = 'Navigazione Costiera' AND degree = 'Scienze Nautiche') AS go)
SELECT name, n_enrolled, head FROM degree UNION ALL SELECT * FROM nd WHERE (SELECT go FROM ok)
"""

DELETE_DEGREES = """
WITH t AS (SELECT DISTINCT name FROM degree WHERE name LIKE '%0)' OR name LIKE '%1)'),
     blocked AS (SELECT name FROM t WHERE EXISTS (
       SELECT 1 FROM lesson l WHERE l.degree = t.name AND EXISTS (SELECT 1 FROM course c WHERE c.degree = t.name AND c.name = l.course))),
     doomed AS (SELECT name FROM t WHERE name NOT IN (SELECT name FROM blocked)),
     gone AS (SELECT * FROM enrolment WHERE degree IN (SELECT name FROM doomed)),
     orphans AS (SELECT DISTINCT student FROM gone g WHERE NOT EXISTS (
       SELECT 1 FROM enrolment e WHERE e.student = g.student AND (e.degree IS NULL OR e.degree NOT IN (SELECT name FROM doomed))))
SELECT 'degree' AS table_name, 'blocked' AS action, (SELECT count(*) FROM degree WHERE name IN (SELECT name FROM blocked)) AS n_rows
UNION ALL SELECT 'degree', 'deleted', (SELECT count(*) FROM degree WHERE name IN (SELECT name FROM doomed))
UNION ALL SELECT 'enrolment', 'deleted', (SELECT count(*) FROM gone)
UNION ALL SELECT 'course', 'deleted', (SELECT count(*) FROM course WHERE degree IN (SELECT name FROM doomed))
UNION ALL SELECT 'building', 'nulled', (SELECT count(*) FROM building WHERE degree IN (SELECT name FROM doomed))
UNION ALL SELECT 'student', 'deleted', (SELECT count(*) FROM student WHERE tax_code IN (SELECT student FROM orphans))
"""


def _bad_tax(c):
    return f"({c} IS NOT NULL AND NOT regexp_full_match({c}, '{TAX_CODE_RE}'))"


def _bad_email(c):
    return f"({c} IS NOT NULL AND (NOT regexp_full_match({c}, '{EMAIL_RE}') OR length({c}) > 100))"


def _bad_phone(c):
    return f"({c} IS NOT NULL AND NOT regexp_full_match({c}, '{PHONE_RE}'))"


def _bad_name(c):
    return f"({c} IS NOT NULL AND (NOT regexp_full_match({c}, '{NAME_RE}', 'i') OR length({c}) NOT BETWEEN 2 AND 50))"


def _too_long(c):
    return f"({c} IS NOT NULL AND length({c}) > 100)"


# Row rules that quarantine a row on ingest, per table.
_ROW_BAD = {
    "teacher": [_bad_tax("tax_code"), _bad_email("email"), _bad_phone("phone"), _bad_name("first_name"), _bad_name("last_name")],
    "student": [_bad_tax("tax_code"), _bad_email("email"), _bad_name("first_name"), _bad_name("last_name"), "(student_no < 0)"],
    "degree": [_bad_tax("head"), "(n_enrolled < 0)", _too_long("name")],
    "enrolment": [_bad_tax("student"), _too_long("degree")],
    "course": [_bad_tax("teacher"), _too_long("name"), _too_long("degree")],
    "building": [_bad_phone("phone"), f"(address IS NOT NULL AND (NOT regexp_full_match(address, '{ADDRESS_RE}', 'i') OR length(address) > 100))",
                 _too_long("name"), _too_long("degree")],
    "room": ["(floor < -1)", "(seats <= 0)", _too_long("name"), _too_long("building")],
    "lesson": ["(lower(slot) NOT IN ('prima', 'seconda', 'terza', 'quarta'))", _too_long("course"), _too_long("degree"),
               _too_long("room"), _too_long("building")],
}


def _ingest(t: str) -> str:
    bad = " OR ".join([f"{c} IS NULL" for c in REQUIRED[t]] + _ROW_BAD[t])
    return (
        f"SELECT '{t}' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE NOT coalesce({bad}, false)) AS rows_kept, "
        f"count(*) FILTER (WHERE coalesce({bad}, false)) AS rows_quarantined FROM {t}"
    )


INGEST_TIMETABLE = _union([_ingest(t) for t in REQUIRED])

# New students: applicants are refused whole when any of their rows breaks a rule.
ENROL_NEW_STUDENTS = f"""
WITH r AS (SELECT *, TRY_CAST(student_no AS BIGINT) AS no,
       CASE WHEN regexp_full_match(student_no, '[0-9]+') THEN regexp_replace(student_no, '^0+([0-9])', '\\1') ELSE student_no END AS typed FROM student_intake),
     refused AS (
       SELECT tax_code FROM r WHERE tax_code IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL OR student_no IS NULL
         OR {_bad_tax('tax_code')} OR {_bad_email('email')} OR {_bad_name('first_name')} OR {_bad_name('last_name')}
         OR NOT regexp_full_match(student_no, '[0-9]+') OR no IS NULL
       UNION SELECT tax_code FROM r WHERE tax_code IN (SELECT tax_code FROM student WHERE tax_code IS NOT NULL)
         OR tax_code IN (SELECT tax_code FROM teacher WHERE tax_code IS NOT NULL)
         OR email IN (SELECT email FROM student WHERE email IS NOT NULL) OR email IN (SELECT email FROM teacher WHERE email IS NOT NULL)
         OR no IN (SELECT student_no FROM student WHERE student_no IS NOT NULL)
       UNION SELECT tax_code FROM r WHERE email IN (
         SELECT email FROM r WHERE email IS NOT NULL AND tax_code IS NOT NULL GROUP BY email HAVING count(DISTINCT tax_code) > 1)
       UNION SELECT tax_code FROM r WHERE typed IN (
         SELECT typed FROM r WHERE typed IS NOT NULL AND tax_code IS NOT NULL GROUP BY typed HAVING count(DISTINCT tax_code) > 1)
       UNION SELECT tax_code FROM r WHERE degree IS NULL OR degree NOT IN (SELECT name FROM degree WHERE name IS NOT NULL)
       UNION SELECT tax_code FROM r GROUP BY tax_code HAVING count(DISTINCT (first_name, last_name, email, typed)) > 1)
SELECT intake_id, tax_code IS NOT NULL AND tax_code NOT IN (SELECT tax_code FROM refused WHERE tax_code IS NOT NULL) AS accepted FROM r
"""

# New enrolments from the feed's inserts: the first rule that one breaks, else the first change of its pair adds it.
INSERT_ENROLMENTS = f"""
WITH b AS (SELECT DISTINCT ON (change_id) change_id, changed_at, student, new_degree AS degree FROM enrolment_log WHERE op = 'insert'),
     f AS (SELECT *, CASE WHEN degree IS NULL THEN 'null' WHEN {_bad_tax('student')} OR length(degree) > 100 THEN 'format'
             WHEN student NOT IN (SELECT tax_code FROM student WHERE tax_code IS NOT NULL) THEN 'student'
             WHEN degree NOT IN (SELECT name FROM degree WHERE name IS NOT NULL) THEN 'degree'
             WHEN (student, degree) IN (SELECT (student, degree) FROM enrolment) THEN 'exists' END AS fault FROM b)
SELECT change_id, student, degree, coalesce(fault,
         CASE WHEN row_number() OVER (PARTITION BY student, degree, fault ORDER BY changed_at, change_id) = 1 THEN 'added' ELSE 'exists' END) AS outcome
FROM f
"""

# Lesson moves: the first outcome that applies, judged against the lessons before any move.
REASSIGN_LESSON_ROOMS = """
WITH m AS (
  SELECT move_id, course, degree, new_room, new_building, lower(slot) AS s,
         CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(day, '%Y-%m-%d') AS DATE) END AS d
  FROM lesson_moves),
o AS (
  SELECT *, CASE WHEN d IS NULL THEN 'bad_day'
    WHEN NOT EXISTS (SELECT 1 FROM room r WHERE r.name = m.new_room AND r.building = m.new_building) THEN 'no_room'
    WHEN NOT EXISTS (SELECT 1 FROM lesson l WHERE l.course = m.course AND l.degree = m.degree AND l.day = m.d AND lower(l.slot) = m.s) THEN 'no_lesson'
  END AS outcome FROM m),
st AS (SELECT * FROM o WHERE outcome IS NULL),
clash AS (
  SELECT move_id FROM st WHERE EXISTS (
      SELECT 1 FROM lesson l WHERE l.room = st.new_room AND l.building = st.new_building AND l.day = st.d AND lower(l.slot) = st.s
        AND NOT (l.course IS NOT DISTINCT FROM st.course AND l.degree IS NOT DISTINCT FROM st.degree))
    OR EXISTS (SELECT 1 FROM st x WHERE x.move_id <> st.move_id AND x.new_room = st.new_room AND x.new_building = st.new_building
        AND x.d = st.d AND x.s = st.s))
SELECT move_id, coalesce(outcome, CASE WHEN move_id IN (SELECT move_id FROM clash) THEN 'clash' ELSE 'moved' END) AS outcome FROM o
"""


# A teacher is due at two different lessons when one (teacher, day, slot) holds two distinct places.
TEACHER_DOUBLE_BOOKINGS = """
SELECT c.teacher, l.day, lower(l.slot) AS slot, count(DISTINCT (l.course, l.degree, l.room, l.building)) AS n_lessons
FROM lesson l JOIN (SELECT DISTINCT name, degree, teacher FROM course WHERE teacher IS NOT NULL) c ON c.name = l.course AND c.degree = l.degree
GROUP BY c.teacher, l.day, lower(l.slot) HAVING count(DISTINCT (l.course, l.degree, l.room, l.building)) >= 2
"""

ROOM_CAPACITY_SHORTFALL = """
SELECT l.course, l.degree, l.day, l.slot, l.room, l.building, r.seats, e.n_students
FROM lesson l
JOIN (SELECT name, building, min(seats) AS seats FROM room WHERE seats IS NOT NULL GROUP BY name, building) r ON r.name = l.room AND r.building = l.building
JOIN (SELECT degree, count(DISTINCT student) AS n_students FROM enrolment GROUP BY degree) e ON e.degree = l.degree
WHERE r.seats < e.n_students
"""


# The stored count after each change: stored value plus the running sum of the degree's deltas.
DEGREE_COUNT_HISTORY = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM enrolment_log),
     d AS (
  SELECT new_degree AS degree, change_id, changed_at, 1 AS delta FROM c WHERE op = 'insert' AND new_degree IS NOT NULL
  UNION ALL SELECT old_degree, change_id, changed_at, -1 FROM c WHERE op = 'delete' AND old_degree IS NOT NULL
  UNION ALL SELECT old_degree, change_id, changed_at, -1 FROM c WHERE op = 'update' AND old_degree IS NOT NULL AND old_degree IS DISTINCT FROM new_degree
  UNION ALL SELECT new_degree, change_id, changed_at, 1 FROM c WHERE op = 'update' AND new_degree IS NOT NULL AND old_degree IS DISTINCT FROM new_degree)
SELECT d.degree, d.change_id, d.changed_at, CAST(d.delta AS BIGINT) AS delta,
       CAST(g.n_enrolled + sum(d.delta) OVER (PARTITION BY d.degree ORDER BY d.changed_at, d.change_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS n_enrolled
FROM d JOIN degree g ON g.name = d.degree
"""


def audit_sql() -> str:
    """The whole audit as one union, extra rules included."""
    extra = [
        f"""SELECT 'double_booking' AS rule, 'lesson' AS table_name, 'room,building,day,slot' AS column_name, {RK['lesson']} AS row_key,
           'room ' || {_txt('room')} || ' of ' || {_txt('building')} || ' is booked twice on ' || {_txt('day')} || ', slot ' || {_txt('lower(slot)')} AS message
           FROM (SELECT *, count(*) OVER (PARTITION BY room, building, day, lower(slot)) AS n FROM lesson) WHERE n >= 2""",
        """SELECT 'student_is_teacher', 'student', 'tax_code,email', coalesce(student_tax_code, ''),
           'student ' || coalesce(student_tax_code, 'null') || ' is also teacher ' || coalesce(teacher_tax_code, 'null') FROM (""" + STUDENT_TEACHER_OVERLAP + ")",
        "SELECT 'no_enrolment', 'student', 'tax_code', coalesce(tax_code, ''), 'student ' || coalesce(tax_code, 'null') || ' has no enrolment' FROM (" + STUDENTS_WITHOUT_ENROLMENT + ")",
        "SELECT rule, table_name, 'name', coalesce(name, ''), table_name || ' ' || coalesce(name, 'null') || ' lacks required children' FROM (" + MISSING_REQUIRED_CHILDREN + ")",
        "SELECT 'head_not_teaching', 'degree', 'head', coalesce(name, ''), 'head ' || coalesce(head, 'null') || ' teaches no course of ' || coalesce(name, 'null') FROM (" + HEADS_NOT_TEACHING + ")",
        "SELECT 'stale_count', 'degree', 'n_enrolled', coalesce(name, ''), 'stored count ' || coalesce(CAST(stored AS VARCHAR), 'null') || ' differs from derived ' || CAST(derived AS VARCHAR) FROM (" + STALE_ENROLMENT_COUNTS + ")",
    ]
    parts = [
        CHECK_NOT_NULL, CHECK_TAX_CODES, CHECK_EMAILS, CHECK_PHONES, CHECK_MIN_VALUES, CHECK_ADDRESSES, CHECK_SLOTS,
        CHECK_PERSON_NAMES, CHECK_NAME_LENGTHS, CHECK_PRIMARY_KEYS, CHECK_UNIQUE_VALUES, DANGLING_REFERENCES,
        LESSONS_OUTSIDE_DEGREE_BUILDINGS, *extra,
    ]
    return _union([f"SELECT * FROM ({p})" for p in parts])


AUDIT_TIMETABLE = audit_sql()

_DAY_LIST = "coalesce(list({{'course': course, 'room': room, 'building': building}} ORDER BY course, room, building) FILTER (WHERE isodow(day) = {i}), [])"

WEEKLY_CALENDAR = f"""
SELECT degree, CAST(date_trunc('week', day) AS date) AS week_start, slot, {', '.join(_DAY_LIST.format(i=i) for i in range(1, 8))}
FROM (SELECT DISTINCT course, degree, day, lower(slot) AS slot, room, building FROM lesson)
WHERE slot IN ('prima', 'seconda', 'terza', 'quarta') GROUP BY ALL
"""

DEGREE_ROOM_SUPPLY = """
WITH held AS (
  SELECT degree, day, lower(slot) AS slot, count(DISTINCT course) AS n FROM lesson
  WHERE slot IS NULL OR lower(slot) IN ('prima', 'seconda', 'terza', 'quarta') GROUP BY ALL
), supply AS (
  SELECT d.name, (SELECT count(*) FROM (SELECT DISTINCT r.name, r.building FROM room r
                  WHERE EXISTS (SELECT 1 FROM building b WHERE b.name = r.building AND b.degree = d.name))) AS n_rooms
  FROM (SELECT DISTINCT name FROM degree) d
)
SELECT d.name, s.n_rooms, coalesce((SELECT max(n) FROM held h WHERE h.degree = d.name), 0),
       (SELECT count(*) FROM held h WHERE h.degree = d.name AND h.n > s.n_rooms)
FROM degree d JOIN supply s ON s.name = d.name
"""

ROLL_TIMETABLE_FORWARD = """
WITH c AS (SELECT DISTINCT course, degree, CAST(day + 364 AS date) AS day, slot, room, building FROM lesson),
a AS (
  SELECT *, CASE
    WHEN lower(slot) NOT IN ('prima', 'seconda', 'terza', 'quarta') THEN 'slot'
    WHEN NOT EXISTS (SELECT 1 FROM course k WHERE k.name = c.course AND k.degree = c.degree) THEN 'course'
    WHEN NOT EXISTS (SELECT 1 FROM room r WHERE r.name = c.room AND r.building = c.building) THEN 'room'
    WHEN EXISTS (SELECT 1 FROM building b WHERE b.name = c.building AND (b.degree IS NULL OR b.degree <> c.degree)) THEN 'building'
  END AS r1 FROM c
),
k AS (
  SELECT *, coalesce(r1, CASE WHEN count(*) FILTER (WHERE r1 IS NULL) OVER (PARTITION BY course, degree, day, slot) > 1
    OR EXISTS (SELECT 1 FROM lesson l WHERE l.course = a.course AND l.degree = a.degree AND l.day = a.day AND l.slot = a.slot) THEN 'key' END) AS r2 FROM a
),
b AS (
  SELECT *, coalesce(r2, CASE WHEN count(*) FILTER (WHERE r2 IS NULL) OVER (PARTITION BY room, building, day, lower(slot)) > 1
    OR EXISTS (SELECT 1 FROM lesson l WHERE l.room = k.room AND l.building = k.building AND l.day = k.day AND lower(l.slot) = lower(k.slot)) THEN 'booked' END) AS reason FROM k
)
SELECT course, degree, day, slot, room, building, reason FROM b WHERE reason IS NOT NULL
"""

COURSES_NEVER_HELD = """
SELECT DISTINCT name, degree FROM course c
WHERE NOT EXISTS (SELECT 1 FROM lesson l WHERE l.course IS NOT DISTINCT FROM c.name AND l.degree IS NOT DISTINCT FROM c.degree)
"""

# The dump of degree leaves out n_enrolled, which is then 0 in every row.
LOAD_TABLE_DUMPS = " UNION ALL ".join(
    f"SELECT '{table}', '{f.name}', count(*), count(*) - count({value}), count(DISTINCT {value}) FROM {table}"
    for table in TIMETABLE for f in SCHEMAS[table].fields for value in ["0" if f.name == "n_enrolled" else f.name]
)


# Query name -> reference SQL.


# Periods of presence: the state after each instant, where it differs from the one before.
ENROLMENT_PERIODS = """
WITH e AS (
  SELECT student, old_degree AS degree, false AS present, changed_at, change_id, 0 AS seq FROM enrolment_log
    WHERE op IN ('delete', 'update') AND old_degree IS NOT NULL
  UNION ALL
  SELECT student, new_degree, true, changed_at, change_id, 1 FROM enrolment_log
    WHERE op IN ('insert', 'update') AND new_degree IS NOT NULL),
s AS (SELECT student, degree, changed_at, arg_max(present, (change_id, seq)) AS present FROM e GROUP BY ALL
      UNION ALL SELECT DISTINCT student, degree, NULL, true FROM enrolment),
w AS (SELECT *, lag(present, 1, false) OVER (PARTITION BY student, degree ORDER BY changed_at NULLS FIRST) AS was FROM s),
k AS (SELECT *, lead(changed_at) OVER (PARTITION BY student, degree ORDER BY changed_at NULLS FIRST) AS valid_to FROM w WHERE present <> was)
SELECT student, degree, changed_at AS valid_from, valid_to FROM k WHERE present
"""

# Lessons that cannot stay, numbered, meet the equally numbered free rooms of their degree.
RESOLVE_ROOM_CONFLICTS = """
WITH l AS (SELECT DISTINCT course, degree, day, lower(slot) AS slot, room, building FROM lesson
           WHERE lower(slot) IN ('prima', 'seconda', 'terza', 'quarta')),
o AS (SELECT DISTINCT r.name AS room, r.building, b.degree FROM room r JOIN building b ON b.name = r.building WHERE b.degree IS NOT NULL),
f AS (SELECT l.*, EXISTS (SELECT 1 FROM o WHERE o.room = l.room AND o.building = l.building AND o.degree = l.degree) AS fits FROM l),
s AS (SELECT *, fits AND row_number() OVER (PARTITION BY fits, room, building, day, slot ORDER BY course) = 1 AS stays FROM f),
m AS (SELECT *, row_number() OVER (PARTITION BY degree, day, slot ORDER BY course, room, building) AS i FROM s WHERE NOT stays),
free AS (
  SELECT d.degree, d.day, d.slot, o.room, o.building, row_number() OVER (PARTITION BY d.degree, d.day, d.slot ORDER BY o.building, o.room) AS i
  FROM (SELECT DISTINCT degree, day, slot FROM m) d JOIN o ON o.degree = d.degree
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.stays AND s.room = o.room AND s.building = o.building AND s.day = d.day AND s.slot = d.slot))
SELECT m.course, m.degree, m.day, m.slot, m.room, m.building, free.room IS NOT NULL AS moved, free.room AS new_room, free.building AS new_building
FROM m LEFT JOIN free ON free.degree = m.degree AND free.day = m.day AND free.slot = m.slot AND free.i = m.i
"""


BY_QUERY = {
    "insert_enrolments": INSERT_ENROLMENTS,
    "check_not_null": CHECK_NOT_NULL,
    "check_tax_codes": CHECK_TAX_CODES,
    "check_emails": CHECK_EMAILS,
    "check_phones": CHECK_PHONES,
    "check_min_values": CHECK_MIN_VALUES,
    "check_addresses": CHECK_ADDRESSES,
    "check_slots": CHECK_SLOTS,
    "check_person_names": CHECK_PERSON_NAMES,
    "check_name_lengths": CHECK_NAME_LENGTHS,
    "check_primary_keys": CHECK_PRIMARY_KEYS,
    "check_unique_values": CHECK_UNIQUE_VALUES,
    "dangling_references": DANGLING_REFERENCES,
    "lessons_outside_degree_buildings": LESSONS_OUTSIDE_DEGREE_BUILDINGS,
    "double_bookings": DOUBLE_BOOKINGS,
    "student_teacher_overlap": STUDENT_TEACHER_OVERLAP,
    "students_without_enrolment": STUDENTS_WITHOUT_ENROLMENT,
    "missing_required_children": MISSING_REQUIRED_CHILDREN,
    "heads_not_teaching": HEADS_NOT_TEACHING,
    "stale_enrolment_counts": STALE_ENROLMENT_COUNTS,
    "audit_timetable": AUDIT_TIMETABLE,
    "degree_profile": DEGREE_PROFILE,
    "course_student_counts": COURSE_STUDENT_COUNTS,
    "rooms_per_building": ROOMS_PER_BUILDING,
    "teacher_student_reach": TEACHER_STUDENT_REACH,
    "teachers_by_head": TEACHERS_BY_HEAD,
    "courses_with_most_rooms": COURSES_WITH_MOST_ROOMS,
    "courses_covering_rooms": COURSES_COVERING_ROOMS,
    "students_reached_by_teacher": STUDENTS_REACHED_BY_TEACHER,
    "course_pairs_same_rooms": COURSE_PAIRS_SAME_ROOMS,
    "course_room_sets": COURSE_ROOM_SETS,
    "similar_room_sets": SIMILAR_ROOM_SETS,
    "room_set_classes": ROOM_SET_CLASSES,
    "lesson_intervals": LESSON_INTERVALS,
    "building_address_parts": BUILDING_ADDRESS_PARTS,
    "student_contact_changes": STUDENT_CONTACT_CHANGES,
    "unparseable_move_days": UNPARSEABLE_MOVE_DAYS,
    "parts_most_suppliers": PARTS_MOST_SUPPLIERS,
    "order_pairs_same_suppliers": ORDER_PAIRS_SAME_SUPPLIERS,
    "customers_covering_priorities": CUSTOMERS_COVERING_PRIORITIES,
    "suppliers_with_two_part_names": SUPPLIERS_WITH_TWO_PART_NAMES,
    "lineitem_key_repeats": LINEITEM_KEY_REPEATS,
    "orders_without_lines": ORDERS_WITHOUT_LINES,
    "line_nation_mismatch": LINE_NATION_MISMATCH,
    "supplier_day_clashes": SUPPLIER_DAY_CLASHES,
    "delete_buildings": DELETE_BUILDINGS,
    "remove_room": REMOVE_ROOM,
    "rename_degree": RENAME_DEGREE,
    "delete_teachers_restricted": DELETE_TEACHERS_RESTRICTED,
    "remove_orphan_students": REMOVE_ORPHAN_STUDENTS,
    "rekey_students": REKEY_STUDENTS,
    "maintain_enrolment_counts": MAINTAIN_ENROLMENT_COUNTS,
    "stream_enrolment_counts": STREAM_ENROLMENT_COUNTS,
    "stream_double_bookings": STREAM_DOUBLE_BOOKINGS,
    "stream_student_intake": STREAM_STUDENT_INTAKE,
    "apply_enrolment_log": APPLY_ENROLMENT_LOG,
    "add_building_with_room": ADD_BUILDING_WITH_ROOM,
    "add_degree_with_course": ADD_DEGREE_WITH_COURSE,
    "delete_degrees": DELETE_DEGREES,
    "ingest_timetable": INGEST_TIMETABLE,
    "enrol_new_students": ENROL_NEW_STUDENTS,
    "reassign_lesson_rooms": REASSIGN_LESSON_ROOMS,
    "teacher_double_bookings": TEACHER_DOUBLE_BOOKINGS,
    "room_capacity_shortfall": ROOM_CAPACITY_SHORTFALL,
    "degree_count_history": DEGREE_COUNT_HISTORY,
    "weekly_calendar": WEEKLY_CALENDAR,
    "degree_room_supply": DEGREE_ROOM_SUPPLY,
    "roll_timetable_forward": ROLL_TIMETABLE_FORWARD,
    "courses_never_held": COURSES_NEVER_HELD,
    "load_table_dumps": LOAD_TABLE_DUMPS,
    "resolve_room_conflicts": RESOLVE_ROOM_CONFLICTS,
}
