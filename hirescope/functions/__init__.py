"""Column expressions for deriving and comparing posting fields."""

from hirescope.functions.columns import (
    INTERNSHIP_KEYWORDS,
    REMOTE_KEYWORD,
    ascii_lower,
    employment_type,
    extract_city,
    extract_country,
    flag_internship,
    flag_remote,
    leading_number,
    like_literal_backslash,
    parse_applicants,
    parse_posted_date,
    phrase_match,
    phrase_words,
)

__all__ = [
    "INTERNSHIP_KEYWORDS",
    "REMOTE_KEYWORD",
    "ascii_lower",
    "employment_type",
    "extract_city",
    "extract_country",
    "flag_internship",
    "flag_remote",
    "leading_number",
    "like_literal_backslash",
    "parse_applicants",
    "parse_posted_date",
    "phrase_match",
    "phrase_words",
]
