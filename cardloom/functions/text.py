"""Column expressions for tokenizing free text and parsing years and numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    substr,
    substring,
    upper,
    when,
)

from cardloom.functions.values import null_if_non_finite, default_if_null

# (?U) makes \s match all Unicode whitespace, including non-breaking and full-width spaces.
WORD_PATTERN = r"(?U)\S+"
TRIMMED_TEXT_PATTERN = r"(?Us)\S(.*\S)?"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def words(text: Column) -> Column:
    """Tokenize text on whitespace; null gives an empty array."""
    return regexp_extract_all(default_if_null(text, ""), lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in the text; 0 for null."""
    return size(words(text))


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_extract(text, TRIMMED_TEXT_PATTERN, 0)


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def extract_year(date_text: Column, default: int) -> Column:
    """Extract the leading four-digit year; ``default`` for null input, null if there is no match."""
    return when(date_text.isNull(), default).when(
        date_text.rlike(r"\A[0-9]{4}"), substring(date_text, 1, 4).try_cast("int")
    )


def as_integer(text: Column) -> Column:
    """Parse an optionally signed string of ASCII digits as a 64-bit integer; null if invalid."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def as_decimal(text: Column) -> Column:
    """Parse text such as '.5', '+4' or '2.5E1' as a finite double; null if invalid.

    A plain cast would also accept padding, 'NaN' and type suffixes as in '12d'.
    """
    return when(
        text.rlike(DECIMAL_PATTERN), null_if_non_finite(text.try_cast("double"))
    )
