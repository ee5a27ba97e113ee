"""Conversions from a parsed JSON value (a VARIANT) to typed Spark values, as SQL expressions.

The validator is built from these expressions as SQL text and handed to Spark with one
``F.expr`` per column: Catalyst parses and optimises it exactly like the equivalent DataFrame
calls, without thousands of round trips to the JVM while the plan is built.

Each converter takes SQL text for a present value ``v`` (not absent and not JSON null) and its
kind ``k`` (from ``schema_of_variant``: STRING, BOOLEAN, BIGINT, DECIMAL(p,s), DOUBLE,
OBJECT<...>, ARRAY<...>, VOID) and returns SQL for the typed value, which is null when the value
cannot be converted. Everything is a built-in Spark expression, so conversions run inside
whole-stage code generation and also inside lambdas over list elements.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ERROR_TYPE = "struct<code:string,path:string,detail:string>"

# Failure codes, in the words of the error table.
MALFORMED_JSON = "MALFORMED_JSON"
NOT_AN_OBJECT = "NOT_AN_OBJECT"
MISSING_REQUIRED = "MISSING_REQUIRED"
EXPECTED_RECORD = "EXPECTED_RECORD"
EXPECTED_LIST = "EXPECTED_LIST"
BAD_VALUE = "BAD_VALUE"
BAD_ENCODING = "BAD_ENCODING"

# Kinds reported by schema_of_variant for JSON numbers.
NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
FLOAT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# \z, not $: a final line break is no part of a date. There is no year 0.
DATE_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Batch date-times: space or 'T' between date and time, optional fraction.
BATCH_DATETIME_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]+)?\z"
# Stream date-times: exactly year-month-day hour:minute:second with one space.
STREAM_DATETIME_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
# Leading or trailing Unicode white space (tabs, no-break spaces, line breaks).
OUTER_WHITE_SPACE = r"(?U)^\s+|\s+$"
# Epoch seconds that stay within years 1 to 9999.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300800

NULL_STRING = "CAST(NULL AS STRING)"


def q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def no_error() -> str:
    return f"CAST(NULL AS {ERROR_TYPE})"


def error(code: str, path: str = NULL_STRING, detail: str = NULL_STRING) -> str:
    return f"named_struct('code', {q(code)}, 'path', {path}, 'detail', {detail})"


def kind(v: str) -> str:
    return f"schema_of_variant({v})"


def is_object(k: str) -> str:
    """True when the kind ``k`` is an object (false for absent values)."""
    return f"coalesce(startswith({k}, 'OBJECT'), false)"


def as_text(v: str) -> str:
    """Any JSON value as text; objects and lists become JSON text."""
    return f"try_variant_get({v}, '$', 'string')"


def strip_ws(s: str) -> str:
    return f"regexp_replace({s}, {q(OUTER_WHITE_SPACE)}, '')"


def present(v: str) -> str:
    return f"({v} IS NOT NULL AND NOT is_variant_null({v}))"


def snippet(v: str, expected: str) -> str:
    """Error detail: the expected type and the first 50 characters of the value."""
    return f"concat({q('expected ' + expected + ', got ')}, '''', substring({as_text(v)}, 1, 50), '''')"


def _numeric_kind(k: str) -> str:
    return f"(rlike({k}, {q(NUMBER_KIND)}) OR {k} = 'BOOLEAN')"


def to_integer(v: str, k: str) -> str:
    """Numbers truncate toward zero, booleans give 1 or 0, text must be an integer after trimming."""
    text = strip_ws(as_text(v))
    return (f"CASE WHEN {_numeric_kind(k)} THEN try_variant_get({v}, '$', 'bigint') "
            f"WHEN {k} = 'STRING' AND rlike({text}, {q(INTEGER_TEXT)}) THEN try_cast({text} AS BIGINT) END")


def to_float(v: str, k: str, target: str = "double") -> str:
    """Finite numbers, booleans and numeric text."""
    text = strip_ws(as_text(v))
    raw = (f"CASE WHEN {_numeric_kind(k)} THEN try_variant_get({v}, '$', {q(target)}) "
           f"WHEN {k} = 'STRING' AND rlike({text}, {q(FLOAT_TEXT)}) THEN try_cast({text} AS {target}) END")
    if target != "double":
        return raw
    return f"CASE WHEN isnan({raw}) OR abs({raw}) = double('inf') THEN NULL ELSE {raw} END"


def to_boolean_strict(v: str, k: str) -> str:
    """A boolean, or the text true/false in any case without trimming; anything else is rejected."""
    low = f"lower({as_text(v)})"
    return (f"CASE WHEN {k} = 'BOOLEAN' THEN try_variant_get({v}, '$', 'boolean') "
            f"WHEN {k} = 'STRING' AND {low} IN ('true', 'false') THEN {low} = 'true' END")


def to_boolean_lenient(v: str, k: str) -> str:
    """True for boolean true or the text true in any case, false for anything else; never rejects."""
    return (f"CASE WHEN {k} = 'BOOLEAN' THEN try_variant_get({v}, '$', 'boolean') "
            f"WHEN {k} = 'STRING' THEN lower({as_text(v)}) = 'true' ELSE false END")


def to_string(v: str, k: str) -> str:
    """Any value as text; objects and lists become their JSON text. Never rejects."""
    return as_text(v)


def ntz_as_utc_sql(ntz: str) -> str:
    """Read a zone-less date-time as a UTC instant, whatever the session time zone."""
    return (f"make_timestamp(year({ntz}), month({ntz}), day({ntz}), hour({ntz}), minute({ntz}), "
            f"date_part('SECOND', {ntz}), 'UTC')")


def text_to_ntz(text: str, pattern: str) -> str:
    """A date-time text of the given shape as a zone-less timestamp; null if not a real calendar time."""
    return f"CASE WHEN rlike({text}, {q(pattern)}) THEN try_cast({text} AS TIMESTAMP_NTZ) END"


def epoch_to_timestamp_sql(seconds: str) -> str:
    """Epoch seconds (fractions kept) as a UTC instant; null outside years 1 to 9999."""
    return (f"CASE WHEN {seconds} >= {MIN_EPOCH_SECONDS} AND {seconds} < {MAX_EPOCH_SECONDS} "
            f"THEN timestamp_seconds({seconds}) END")


def to_timestamp(v: str, k: str, datetime_text: str) -> str:
    """Numbers are epoch seconds in UTC; text is a date-time of the rule's shape, taken as UTC."""
    seconds = f"try_variant_get({v}, '$', 'decimal(38,6)')"
    return (f"CASE WHEN rlike({k}, {q(NUMBER_KIND)}) THEN {epoch_to_timestamp_sql(seconds)} "
            f"WHEN {k} = 'STRING' THEN {ntz_as_utc_sql(text_to_ntz(as_text(v), datetime_text))} END")


def to_datetime(v: str, k: str, datetime_text: str) -> str:
    """Text of the rule's date-time shape that is a real calendar time; anything else is rejected."""
    return f"CASE WHEN {k} = 'STRING' THEN {text_to_ntz(as_text(v), datetime_text)} END"


def to_date(v: str, k: str) -> str:
    """Text year-month-day (1 or 2 digit month and day) naming a real calendar day."""
    text = as_text(v)
    return f"CASE WHEN {k} = 'STRING' AND rlike({text}, {q(DATE_TEXT)}) THEN try_cast({text} AS DATE) END"


# Column forms of the helpers used outside the validator.


def strip_ws_col(c: Column) -> Column:
    """Remove leading and trailing Unicode white space from a string column."""
    return F.regexp_replace(c, OUTER_WHITE_SPACE, "")


def ntz_as_utc(ntz: Column) -> Column:
    """Read a zone-less date-time column as a UTC instant, whatever the session time zone."""
    return F.make_timestamp(
        F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.minute(ntz),
        F.date_part(F.lit("SECOND"), ntz), F.lit("UTC"),
    )


def is_object_col(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
