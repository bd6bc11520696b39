"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it.

    Spark may paste an expression into every place that refers to it, also inside functions that
    run for each element of an array; a lambda's argument is bound to its value.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def content_key(text: Column, *others: Column) -> Column:
    """A digest that rows share only if their texts and other values are equal, nulls included.

    It finds the rows again that a decision was made for, whether or not they have an id of their own.
    """
    values = [F.sha2(text, 256), *others]
    return F.sha2(F.to_json(F.struct(*(value.alias(f"v{i}") for i, value in enumerate(values)))), 256)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Elements of a long array that are handled together, so that work grows little faster than its length.
BLOCK = 256


def blocks(values: Column, body: Callable[[Column, Column], Column]) -> Column:
    """``body`` of each run of ``BLOCK`` elements and its number; empty for an empty array."""
    numbers = F.when(F.size(values) > 0, F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int"))).otherwise(F.array().cast("array<int>"))
    return F.transform(numbers, lambda n: let(F.slice(values, n * BLOCK + 1, F.lit(BLOCK)), lambda part: body(part, n)))


def before_each(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array of integers, all elements before it combined, starting from 0."""

    def carried(part: Column) -> Column:
        first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(part, first, lambda state, x: F.struct(combine(state["at"], x).alias("at"), F.concat(state["all"], F.array(state["at"])).alias("all")))

    def joined(parts: Column) -> Column:
        starts = carried(F.transform(parts, lambda part: part["at"]))["all"]
        return let(starts, lambda s: F.flatten(F.transform(parts, lambda part, n: F.transform(part["all"], lambda x: combine(F.get(s, n), x)))))

    return let(blocks(values, lambda part, _: carried(part)), joined)
