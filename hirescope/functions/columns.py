"""Row-level expressions on posting fields.

All are built-in Spark expressions, so they run inside whole-stage codegen;
none needs a Python UDF. Each takes a column name or a Column and returns a
Column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case title substrings that mark an internship ("international" matches
# too, since the test is a plain substring test).
INTERNSHIP_KEYWORDS: tuple[str, ...] = ("intern", "praktikum", "praktikant", "internship")

# Lower-case substring of location or work type that marks remote work.
REMOTE_KEYWORD = "remote"

# Separator between the parts of "city, region, country".
LOCATION_SEPARATOR = ", "

# posted_at text that reads as a date: yyyy-MM-dd, optionally followed by a
# space or T and HH:mm:ss, an optional fraction and an optional zone suffix.
# Group 1 is the date, group 2 the clock time with its fraction.
POSTED_AT_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?\z"
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def extract_city(location: str | Column) -> Column:
    """Text before the first ", "; the whole text if there is none; null for null or empty."""
    loc = F.nullif(_c(location), F.lit(""))
    return F.substring_index(loc, LOCATION_SEPARATOR, 1)


def extract_country(location: str | Column) -> Column:
    """Text after the last ", "; the whole text if there is none; null for null or empty.

    A trailing separator ("Berlin, ") gives an empty country, not null.
    """
    loc = F.nullif(_c(location), F.lit(""))
    return F.substring_index(loc, LOCATION_SEPARATOR, -1)


def parse_posted_date(posted_at: str | Column) -> Column:
    """posted_at as a zone-less timestamp, or null when it does not read as a date.

    Each row is parsed on its own. A zone suffix is ignored and the clock time
    kept; relative ("3 days ago") and day-first ("01.02.2026") texts give null,
    as do impossible dates such as 2026-02-30.
    """
    text = _c(posted_at)
    day = F.regexp_extract(text, POSTED_AT_PATTERN, 1)
    clock = F.regexp_extract(text, POSTED_AT_PATTERN, 2)
    stamp = F.when(clock == "", day).otherwise(F.concat(day, F.lit(" "), clock))
    return F.when(text.rlike(POSTED_AT_PATTERN), stamp.try_cast("timestamp_ntz"))


def employment_type(job_insights: str | Column) -> Column:
    """First insight label, null for a null or empty list. Not normalised."""
    return F.get(_c(job_insights), 0)


def _contains_any(text: Column, keywords: Iterable[str]) -> Column:
    lowered = F.lower(text)
    cond = None
    for kw in keywords:
        term = lowered.contains(kw.lower())
        cond = term if cond is None else (cond | term)
    if cond is None:
        return F.lit(False)
    return F.coalesce(cond, F.lit(False))


def flag_internship(
    title: str | Column, keywords: Sequence[str] = INTERNSHIP_KEYWORDS
) -> Column:
    """True when the lower-cased title contains any keyword; false for a null title."""
    return _contains_any(_c(title), keywords)


def flag_remote(
    location: str | Column, work_type: str | Column, keyword: str = REMOTE_KEYWORD
) -> Column:
    """True when location or work type, lower-cased, contains the keyword; nulls are false."""
    return _contains_any(_c(location), [keyword]) | _contains_any(_c(work_type), [keyword])


def parse_applicants(applicant_count: str | Column) -> Column:
    """First run of ASCII digits anywhere in the text as a long; null if none.

    "over 100 applicants" gives 100, "Be among the first 25 applicants" 25.
    """
    digits = F.regexp_extract(_c(applicant_count), "([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("long"))


# The number at the start of a text, after ASCII white space.
NUMBER_PATTERN = r"^[ \t-\r]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def leading_number(applicant_count: str | Column) -> Column:
    """Numeric value of the text the way a SQL store averages text.

    The longest start that reads as a decimal number ("2.5 applicants" is 2.5, "1e3"
    1000) as a double; 0 when the text starts otherwise ("over 100 applicants" is 0);
    null for null.
    """
    text = _c(applicant_count).cast("string")
    value = F.coalesce(F.regexp_extract(text, NUMBER_PATTERN, 1).try_cast("double"), F.lit(0.0))
    return F.when(text.isNotNull(), value)


def ascii_lower(text: str | Column) -> Column:
    """Lower-case A-Z only; every other character, non-ASCII letters included, is kept."""
    return F.translate(_c(text), _UPPER, _LOWER)


def like_literal_backslash(keyword: str) -> str:
    """LIKE pattern ``%keyword%`` where % and _ stay wildcards and a backslash is literal."""
    folded = keyword.translate(str.maketrans(_UPPER, _LOWER))
    return "%" + folded.replace("\\", "\\\\") + "%"


def phrase_words(phrase: str) -> list[str]:
    """Words of a search phrase: trimmed, lower-cased and split on white space."""
    return phrase.strip().lower().split()


def phrase_match(title: str | Column, phrases: Iterable[str]) -> Column:
    """True when the lower-cased title contains every word of at least one phrase.

    Null titles never match. A phrase with no words matches nothing.
    """
    lowered = F.lower(_c(title))
    wanted = [words for words in map(phrase_words, phrases) if words]
    if not wanted:
        return F.lit(False)
    lists = F.array(*[F.array(*map(F.lit, words)) for words in wanted])
    return F.coalesce(F.exists(lists, lambda words: has_all_words(lowered, words)), F.lit(False))


def has_all_words(lowered: Column, words: Column) -> Column:
    """True when a text contains every element of an array of words."""
    return F.forall(words, lambda word: F.contains(lowered, word))


def elapsed_micros(start: Column, end: Column) -> Column:
    """Microseconds between two zone-less times, whatever the session's time zone."""
    gap = end - start
    days, hours, minutes = (F.extract(F.lit(unit), gap).cast("long") for unit in ("DAY", "HOUR", "MINUTE"))
    return ((days * 24 + hours) * 60 + minutes) * 60_000_000 + (F.extract(F.lit("SECOND"), gap) * 1_000_000).cast("long")
