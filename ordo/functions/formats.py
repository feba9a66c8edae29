"""Value formats of the timetable domains, as boolean column expressions.

Patterns are Java regular expressions run by ``rlike``. Three points of the
Java dialect matter: ``$`` would also match before a final newline, so every
pattern ends with ``\\z``; ``(?i)`` folds ASCII only, so case-insensitive rules
use ``(?iu)``; and ``.`` must be told with ``(?s)`` to match a newline.

Each ``is_*`` function returns a column that is true when the value has the
format, false when not, and null for a null value; ``passes`` turns that into
the SQL convention that a null passes a domain check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Personal tax code: 6 capitals, 2 digits, a month letter, 2 digits, a capital, 3 digits, a capital.
TAX_CODE_PATTERN = r"^[A-Z]{6}[0-9]{2}[A-EHLMPR-T][0-9]{2}[A-Z][0-9]{3}[A-Z]\z"

# Email: local part, '@', host, '.', a suffix of two or more letters.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
EMAIL_MAX_LENGTH = 100

# Phone: optional '+39' or '39', then exactly ten digits.
PHONE_PATTERN = r"^(\+?39)?[0-9]{10}\z"

# Street types accepted at the start of an address, and the word introducing a floor.
STREET_TYPES = ("Via", "Piazza", "Largo", "Viale", "Corso", "Vicolo")
FLOOR_WORD = "piano"

# Address: street type, whitespace, any text, ', ', a number, optionally ', piano <floor>'; any case.
# Groups: 1 street type, 2 street, 3 number, 5 floor.
ADDRESS_PATTERN = (
    r"(?ius)^(" + "|".join(STREET_TYPES) + r")\s(.+),\s([0-9]+)(,\s" + FLOOR_WORD + r"\s(-1|[0-9]+))?\z"
)
ADDRESS_MAX_LENGTH = 100

# Person name: Latin letters, U+00C0..U+00FF, digits or whitespace, compared ignoring case;
# the first character is not whitespace.
PERSON_NAME_PATTERN = r"(?iu)^[A-Za-zÀ-ÿ0-9][A-Za-zÀ-ÿ0-9\s]*\z"
PERSON_NAME_LENGTH = (2, 50)

# The four named lesson slots and their hours: (name, start hour, end hour).
SLOTS = (("prima", 8, 10), ("seconda", 10, 12), ("terza", 13, 15), ("quarta", 15, 17))
SLOT_NAMES = tuple(s[0] for s in SLOTS)

# Names of things hold at most this many characters.
NAME_MAX_LENGTH = 100

# Only decimal digits: a registration number as typed.
DIGITS_PATTERN = r"^[0-9]+\z"

# A day as typed: four-digit year, one- or two-digit month and day.
DAY_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def passes(check: Column) -> Column:
    """SQL domain semantics: a null value passes."""
    return F.coalesce(check, F.lit(True))


def is_tax_code(c: str | Column) -> Column:
    return _col(c).rlike(TAX_CODE_PATTERN)


def is_email(c: str | Column) -> Column:
    v = _col(c)
    return v.rlike(EMAIL_PATTERN) & (F.char_length(v) <= EMAIL_MAX_LENGTH)


def is_phone(c: str | Column) -> Column:
    return _col(c).rlike(PHONE_PATTERN)


def is_address(c: str | Column) -> Column:
    v = _col(c)
    return v.rlike(ADDRESS_PATTERN) & (F.char_length(v) <= ADDRESS_MAX_LENGTH)


def is_person_name(c: str | Column) -> Column:
    v = _col(c)
    low, high = PERSON_NAME_LENGTH
    return v.rlike(PERSON_NAME_PATTERN) & F.char_length(v).between(low, high)


def is_slot(c: str | Column) -> Column:
    return F.lower(_col(c)).isin(*SLOT_NAMES)


def within_length(c: str | Column, n: int = NAME_MAX_LENGTH) -> Column:
    return F.char_length(_col(c)) <= n


def is_digits(c: str | Column) -> Column:
    return _col(c).rlike(DIGITS_PATTERN)


def at_least(c: str | Column, low: int, *, strict: bool = False) -> Column:
    v = _col(c)
    return v > low if strict else v >= low
