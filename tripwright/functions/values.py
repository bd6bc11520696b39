"""Null tokens, checked numeric casts and the file-driven type rule."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.functions.timestamps import wall_clock_or_null

# The strings pandas' read_csv treats as missing by default (keep_default_na=True).
PANDAS_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Numbers as CSV files write them.  A cast alone would also take "4D", "7F" or "NAN".
NUMBER_TEXT = r"^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))\s*$"
# Doubles beyond this magnitude no longer hold every whole number exactly.
_EXACT_WHOLE_LIMIT = float(2**53)


def null_tokens_to_null(text: Column, tokens: Iterable[str] = PANDAS_NULL_TOKENS) -> Column:
    """NULL for any of ``tokens``, the text itself otherwise."""
    return F.when(~text.isin(list(tokens)), text)


def _fail(column: str, what: str, text: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"column {column}: {what}: "), text))


def number_or_null(text: Column) -> Column:
    """The double that a text writes, NULL if it is not a number."""
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))


def checked_double(text: Column, column: str) -> Column:
    """Text to double; a non-null value that is not a number fails the job."""
    value = number_or_null(text)
    return F.when(text.isNotNull() & value.isNull(), _fail(column, "not a number", text)).otherwise(
        value
    )


def bigint_or_null(text: Column) -> Column:
    """The whole number that a text writes, also as ``1.0``; NULL if it is none."""
    direct = text.try_cast("bigint")
    as_double = number_or_null(text)
    whole = (as_double == F.floor(as_double)) & (F.abs(as_double) < F.lit(_EXACT_WHOLE_LIMIT))
    return F.when(direct.isNotNull(), direct).when(whole, as_double.cast("bigint"))


def checked_bigint(text: Column, column: str) -> Column:
    """Text to bigint, accepting whole values written as ``1.0``; fractions fail the job."""
    value = bigint_or_null(text)
    return F.when(text.isNotNull() & value.isNull(), _fail(column, "not a whole number", text)).otherwise(value)


def cast_checked(text: Column, column: str, dtype: T.DataType) -> Column:
    """Checked cast of text to one of the loader types (bigint, double or string)."""
    if isinstance(dtype, T.LongType):
        return checked_bigint(text, column)
    if isinstance(dtype, T.DoubleType):
        return checked_double(text, column)
    if isinstance(dtype, T.StringType):
        return text
    raise TypeError(f"column {column}: no checked cast to {dtype.simpleString()}")


def cast_or_null(text: Column, dtype: T.DataType) -> Column:
    """The same casts, with NULL for a value that the checked ones refuse."""
    if isinstance(dtype, T.LongType):
        return bigint_or_null(text)
    if isinstance(dtype, T.DoubleType):
        return number_or_null(text)
    if isinstance(dtype, T.TimestampNTZType):
        return wall_clock_or_null(text)
    return text


def type_evidence(text: Column, column: str) -> list[Column]:
    """Aggregates that decide a column's type from its non-null values (see ``infer_type``)."""
    present = text.isNotNull()
    return [
        F.max(F.when(present, F.lit(True)).otherwise(F.lit(False))).alias(f"{column}|any"),
        F.max(
            F.when(present & (~text.rlike(INTEGER_TEXT) | text.try_cast("bigint").isNull()), True)
            .otherwise(False)
        ).alias(f"{column}|fraction"),
        F.max(
            F.when(present & number_or_null(text).isNull(), True).otherwise(False)
        ).alias(f"{column}|text"),
    ]


def infer_type(evidence: dict, column: str) -> T.DataType:
    """The file-driven rule: whole numbers without a decimal point are bigint, other numbers
    (or a column with no value at all) are double, anything else is string."""
    any_value = bool(evidence.get(f"{column}|any"))
    not_integer = bool(evidence.get(f"{column}|fraction"))
    not_number = bool(evidence.get(f"{column}|text"))
    if not any_value:
        return T.DoubleType()
    if not not_integer:
        return T.LongType()
    if not not_number:
        return T.DoubleType()
    return T.StringType()
