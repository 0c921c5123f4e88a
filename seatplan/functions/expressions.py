"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHITESPACE_EDGES = r"^\s+|\s+$"

# Accepted sign-up time layouts (after trimming) and their rewrite into the
# canonical text "yyyy-M-d H:mm:ss", marked with a leading control character:
#   d/M/yyyy H:mm:ss, d/M/yyyy H:mm, d/M/yyyy, yyyy-MM-dd HH:mm:ss, yyyy-MM-dd
_MARK = "\u0001"
_DAY_FIRST = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
_ISO_DATE = r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
SIGNUP_LAYOUTS = [
    (rf"^{_DAY_FIRST} ([0-9]{{1,2}}):([0-9]{{2}}):([0-9]{{2}})$", _MARK + "$3-$2-$1 $4:$5:$6"),
    (rf"^{_DAY_FIRST} ([0-9]{{1,2}}):([0-9]{{2}})$", _MARK + "$3-$2-$1 $4:$5:00"),
    (rf"^{_DAY_FIRST}$", _MARK + "$3-$2-$1 00:00:00"),
    (rf"^{_ISO_DATE} ([0-9]{{2}}):([0-9]{{2}}):([0-9]{{2}})$", _MARK + "$1-$2-$3 $4:$5:$6"),
    (rf"^{_ISO_DATE}$", _MARK + "$1-$2-$3 00:00:00"),
]


def trimmed(col: Column | str) -> Column:
    """Text with leading and trailing white space removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _WHITESPACE_EDGES, "")


def is_blank(col: Column | str) -> Column:
    """True when the text is NULL or holds only white space."""
    return F.coalesce(trimmed(col) == F.lit(""), F.lit(True))


def with_signup_time(df: DataFrame, source: str = "data_inscricao", out: str = "data_inscricao_ts") -> DataFrame:
    """Add ``out``: the sign-up text in ``source`` parsed into ``timestamp_ntz``.

    ``d/M/yyyy[ H:mm[:ss]]`` or ``yyyy-MM-dd[ HH:mm:ss]``; the date must exist
    in the calendar, the hour is 0-23, minutes and seconds 0-59, and a missing
    time means midnight.  Anything else (empty text, words, a bare year,
    impossible dates, NULL) gives NULL.

    The trimmed text is rewritten into one marked canonical layout; a text in
    any other layout stays as it is and so carries no mark (texts that hold
    the mark character themselves are rejected).  Spark's string-to-timestamp
    cast then validates the calendar and the clock.  The rewritten text is
    its own projection, so it is computed once per row.
    """
    canonical = "_signup_canonical"
    text = trimmed(source)
    for pattern, replacement in SIGNUP_LAYOUTS:
        text = F.regexp_replace(text, pattern, replacement)
    staged = df.withColumn(canonical, text)
    c = F.col(canonical)
    body = F.substring(c, 2, 32)
    rewritten = c.startswith(_MARK) & ~F.col(source).contains(_MARK) & ~body.startswith("0000")
    parsed = F.when(rewritten, body.try_cast("timestamp_ntz"))
    return staged.withColumn(out, parsed).drop(canonical)


def next_grade_enrolled(serie_atual: Column, reprova: Column, within_year: int) -> Column:
    """Projected grade of an enrolled student: up one unless repeating or replanning the year."""
    return serie_atual + (F.lit(1) - reprova) * F.lit(1 - within_year)


def next_grade_applicant(serie_id: Column, ano_referencia: Column, year: int, within_year: int) -> Column:
    """Projected grade of an applicant: shift by the years between the form's year and the planned year."""
    return serie_id + (F.lit(year) - ano_referencia) * F.lit(1 - within_year)


def cpf_digits(col: Column | str) -> Column:
    """The national number with every non-ASCII-digit character removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"[^0-9]", "")


# Letters that name the first four rooms generated from an existing class.
ROOM_LETTERS = ["A", "B", "C", "D"]


def class_name(region_name: Column, grade_name: Column, room: Column) -> Column:
    """``<region>_<first letter of grade><room letter>``; NULL past the fourth room or when a part is missing."""
    letters = F.array(*[F.lit(x) for x in ROOM_LETTERS])
    letter = F.when(room.between(1, len(ROOM_LETTERS)), F.element_at(letters, room.cast("int")))
    return F.concat(region_name, F.lit("_"), F.substring(grade_name, 1, 1), letter)
