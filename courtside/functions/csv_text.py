"""CSV parsing, validation and type inference.

Spark's schema inference treats "12:34" as a timestamp, and its casts accept "3d" as a number and "no" as a
boolean. A column's type determines how nulls are imputed, so this module matches values against strict patterns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

SUPPORTED_TYPES = ("bigint", "double", "boolean", "date", "string")

INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
NUMBER_PATTERN = r"\A[+-]?[0-9]++(\.[0-9]++)?([eE][+-]?[0-9]++)?\z"
BOOLEAN_PATTERN = r"(?i)\A(true|false)\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"

# Supported date formats, as (pattern, replacement) pairs that normalize to year-month-day.
_DATE_FORMATS = (
    (r"\A(?!0000)(\d{4})([-/.])(\d\d?)\2(\d\d?)\z", "$1-$3-$4"),
    (r"\A(\d\d?)([-/.])(\d\d?)\2(?!0000)(\d{4})\z", "$4-$1-$3"),
    (r"\A(?!0000)(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3"),
)
_TIME_OF_DAY_PATTERN = (
    r"(?i)[T ]\d\d?:\d\d(:\d\d(\.\d+)?)?( ?[AP]M)?( ?(Z|UTC|[+-]\d\d(:?\d\d)?))?\z"
)

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas. Possessive
# quantifiers ensure linear matching time and constant stack depth for lines of any length.
_FIELD = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_LINE_PATTERN = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), quoted_fields
    )


def count_fields(line: Column) -> Column:
    """Count the fields :func:`split_fields` would return, using unquoted commas instead of splitting the line."""
    without_quoted = F.regexp_replace(line, '"[^"]*+"', "")
    unquoted_text = F.when(~line.contains('"'), line).when(
        line.rlike(_LINE_PATTERN), without_quoted
    )
    return (
        F.octet_length(unquoted_text)
        - F.octet_length(F.replace(unquoted_text, F.lit(",")))
        + 1
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape its inner quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def unless_missing(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def parse(text: Column, type_name: str) -> Column:
    """Parse text as one of the ``SUPPORTED_TYPES``, returning null if the format does not match."""
    if type_name == "string":
        return text
    if type_name == "date":
        return F.when(
            text.rlike(DATE_PATTERN), F.substring(text, 1, 10).try_cast("date")
        )
    pattern = {
        "bigint": INTEGER_PATTERN,
        "double": NUMBER_PATTERN,
        "boolean": BOOLEAN_PATTERN,
    }[type_name]
    return F.when(text.rlike(pattern), text.try_cast(type_name))


def parse_flexible_date(text: Column) -> Column:
    """Parse dates like 2021-01-05, 2021/1/5, 20210105, 01/05/2021 or 1-5-2021; return null if unsupported or invalid.

    The month precedes the day. Any trailing time of day is discarded along with its time zone.
    """
    date = F.regexp_replace(F.trim(text), _TIME_OF_DAY_PATTERN, "")
    candidates = (
        F.when(date.rlike(pattern), F.regexp_replace(date, pattern, iso))
        for pattern, iso in _DATE_FORMATS
    )
    return F.coalesce(*candidates).try_cast("date")


_MISSING = 1
_INTEGER = 2
_FRACTION = 4
_BOOLEAN = 8
_TEXT = 16


def value_type_flag(text: Column) -> Column:
    """Return a bit flag for the value's type. Pass the bitwise OR over a column to :func:`inferred_type`."""
    # Cheap comparisons select the pattern to try, so most values need only one regex match.
    return (
        F.when(text.isNull(), _MISSING)
        .when(
            text >= "A", F.when(text.rlike(BOOLEAN_PATTERN), _BOOLEAN).otherwise(_TEXT)
        )
        .when(~text.contains(".") & text.rlike(INTEGER_PATTERN), _INTEGER)
        .when(text.rlike(NUMBER_PATTERN), _FRACTION)
        .otherwise(_TEXT)
    )


def with_missing_flag(forms: Column) -> Column:
    """Set the missing-value bit in a column's type flags, treating null flags as 0."""
    return F.zeroifnull(forms).bitwiseOR(_MISSING)


def inferred_type(forms: Column) -> Column:
    """Infer the narrowest type (long, double, boolean or string) compatible with a column's type flags.

    Only doubles and strings are nullable, so integer columns with nulls and all-null columns are inferred as double.
    """
    return (
        F.when(forms == _INTEGER, "long")
        .when(forms.bitwiseAND(_BOOLEAN | _TEXT) == 0, "double")
        .when(forms == _BOOLEAN, "boolean")
        .otherwise("string")
    )
