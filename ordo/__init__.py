"""ordo: set-valued queries, integrity audits and rule-preserving batch changes on Spark.

The library works on related tables held as Parquet and processed with the
DataFrame and Structured Streaming APIs. A university timetable (teachers,
students, degrees, enrolments, courses, buildings, rooms, lessons) is the
worked example; the operators take table and key-column arguments so they
apply to any schema.

Packages:

* ``ordo.sources``   – declared schemas, table reading, conforming and publishing.
* ``ordo.functions`` – column expressions: value formats, dates, slots, addresses.
* ``ordo.operators`` – generic operators: set queries, checks, keyed changes.
* ``ordo.plans``     – the named jobs over the timetable and order tables.
* ``ordo.streaming`` – continuous versions of counting, booking and intake jobs.
"""

__version__ = "0.1.0"
