"""A small hand-made timetable with the edge cases the queries must handle.

All names, codes and addresses are made up for the tests. Shapes covered:
one teacher teaching one course name in two degrees; two course names that
differ by a trailing space; one room name in two buildings; a tie for most
rooms; equal room sets and a strict superset; a course without lessons; a
student in two degrees; a NULL head and a NULL building degree; a slot in
mixed case; a double booking spelled in two cases.
"""

from __future__ import annotations

import datetime

from ordo.sources.schemas import SCHEMAS

D = datetime.date

HEAD = "BRNTTV71C52Z404K"  # the head matched by first and last name
T2 = "RSSMRA80A01H501U"
T3 = "VRDLGU75B02F205X"
T4 = "BNCNNA82C43L219Y"

TEACHERS = [
    (HEAD, "Ottavia", "Brancaleoni", "o.brancaleoni@uni.example", "0810000001"),
    (T2, "Mario", "Rossi", "m.rossi@uni.example", "0810000002"),
    (T3, "Luigi", "Verdi", "l.verdi@uni.example", "0810000003"),
    (T4, "Anna", "Bianchi", "a.bianchi@uni.example", "0810000004"),
]

STUDENTS = [
    ("STDAAA00A01A001A", "Ada", "Alfa", "ada@uni.example", 1),
    ("STDBBB00A01A001B", "Bruno", "Beta", "bruno@uni.example", 2),
    ("STDCCC00A01A001C", "Carla", "Gamma", "carla@uni.example", 3),
    ("STDDDD00A01A001D", "Ada", "Alfa", "ada2@uni.example", 4),  # a namesake of the first student
    ("STDEEE00A01A001E", "Elio", "Delta", "elio@uni.example", 5),  # enrolled nowhere
]

DEGREES = [
    ("Ingegneria", 2, HEAD),
    ("Lettere", 1, HEAD),
    ("Fisica", 0, None),
]

ENROLMENTS = [
    ("STDAAA00A01A001A", "Ingegneria"),
    ("STDBBB00A01A001B", "Ingegneria"),
    ("STDBBB00A01A001B", "Lettere"),  # a student in two degrees
    ("STDCCC00A01A001C", "Fisica"),
    ("STDDDD00A01A001D", "Lettere"),
]

COURSES = [
    ("Analisi", "Ingegneria", T2),
    ("Analisi", "Lettere", T2),  # one course name in two degrees: counts once
    ("Analisi ", "Ingegneria", T3),  # differs by a trailing space
    ("Geometria", "Ingegneria", T3),
    ("Storia", "Lettere", T4),
    ("Latino", "Lettere", T4),
    ("Ottica", "Fisica", HEAD),  # no lessons
]

BUILDINGS = [
    ("Edificio A", "Via Roma 1, 10", "0811111111", "Ingegneria"),
    ("Edificio B", "Piazza Dante 2, 20", "0812222222", "Lettere"),
    ("Edificio C", "Largo Porta 3, 30", "0813333333", None),
]

ROOMS = [
    ("Aula 1", "Edificio A", 0, 100),
    ("Aula 2", "Edificio A", 1, 50),
    ("Aula 1", "Edificio B", 0, 80),  # same room name in another building
    ("Aula 3", "Edificio B", -1, 40),
]

LESSONS = [
    # Analisi/Ingegneria: rooms {A1, A2, B1}
    ("Analisi", "Ingegneria", D(2026, 1, 5), "prima", "Aula 1", "Edificio A"),
    ("Analisi", "Ingegneria", D(2026, 1, 6), "prima", "Aula 2", "Edificio A"),
    ("Analisi", "Ingegneria", D(2026, 1, 7), "prima", "Aula 1", "Edificio B"),
    # Storia/Lettere: rooms {A1, A2, B1} too (a tie, and an equal set)
    ("Storia", "Lettere", D(2026, 1, 5), "seconda", "Aula 1", "Edificio A"),
    ("Storia", "Lettere", D(2026, 1, 6), "seconda", "Aula 2", "Edificio A"),
    ("Storia", "Lettere", D(2026, 1, 7), "Seconda", "Aula 1", "Edificio B"),
    # Geometria/Ingegneria: rooms {A1, A2}, used twice in one room
    ("Geometria", "Ingegneria", D(2026, 1, 8), "terza", "Aula 1", "Edificio A"),
    ("Geometria", "Ingegneria", D(2026, 1, 9), "terza", "Aula 1", "Edificio A"),
    ("Geometria", "Ingegneria", D(2026, 1, 10), "terza", "Aula 2", "Edificio A"),
    # Latino/Lettere: {B1}; double-booked with Analisi on 2026-01-07 prima, spelled 'Prima'
    ("Latino", "Lettere", D(2026, 1, 7), "Prima", "Aula 1", "Edificio B"),
    # Analisi /Ingegneria (trailing space): {A1}
    ("Analisi ", "Ingegneria", D(2026, 1, 12), "quarta", "Aula 1", "Edificio A"),
]


def tables(spark) -> dict:
    rows = {
        "teacher": TEACHERS, "student": STUDENTS, "degree": DEGREES, "enrolment": ENROLMENTS,
        "course": COURSES, "building": BUILDINGS, "room": ROOMS, "lesson": LESSONS,
    }
    return {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()}
