"""Column expressions over strings and arrays, all evaluated in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    lit,
    log2,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    when,
    zip_with,
)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    An expression inlined in a lambda function would be re-evaluated for every array element.
    """
    return transform(array(value), lambda x: body(x))[0]


def sequence_from_one(stop: Column) -> Column:
    """Return the integers from 1 to ``stop`` inclusive, or an empty array if ``stop`` is less than 1."""
    return when(stop >= 1, sequence(lit(1), stop)).otherwise(array().cast("array<int>"))


def total(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Return the prefix sums of an integer array in O(log n) passes."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = F.pow(2, step - 1).cast("int")
        return zip_with(
            sums,
            F.slice(concat(array_repeat(lit(0), offset), sums), 1, size(sums)),
            _add,
        )

    return let(
        values,
        lambda arr: aggregate(
            sequence_from_one(ceil(log2(size(arr))).cast("int")), arr, add_shifted
        ),
    )


def _add(first: Column, second: Column) -> Column:
    return first + second
