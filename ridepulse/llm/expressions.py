"""Column expressions over arrays and texts that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_BLOCK = 512


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def sums_before(numbers: Column) -> Column:
    """For each element of a long array, the sum of those before it; blocks keep this cheap for long arrays."""
    block = F.lit(SUM_BLOCK)

    def placed(n: Column, blocks: Column) -> Column:
        return F.transform(n, lambda x, i: F.get(blocks, F.floor(i / block).cast("int"))
                           + total(F.slice(n, (F.floor(i / block) * block + 1).cast("int"), (i % block).cast("int"))))

    def offsets(n: Column) -> Column:
        sums = F.transform(F.sequence(F.lit(0), F.floor((F.size(n) - 1) / block).cast("int")),
                           lambda b: total(F.slice(n, (b * block + 1).cast("int"), block)))
        return bind(sums, lambda s: F.transform(s, lambda x, i: total(F.slice(s, F.lit(1), i))))

    return F.when(F.size(numbers) > 0, bind(numbers, lambda n: bind(offsets(n), lambda b: placed(n, b)))).otherwise(
        F.array().cast("array<long>"))


def matches(text: Column, pattern: str) -> Column:
    """Non-overlapping matches from the left: array of (start, stop, value), in code points, stop exclusive."""
    def located(values: Column, gaps: Column) -> Column:
        sizes = F.zip_with(F.transform(gaps, lambda g: F.length(g).cast("long")), F.transform(values, lambda v: F.length(v).cast("long")),
                           lambda g, v: g + F.coalesce(v, F.lit(0)))
        return bind(sums_before(sizes), lambda before: F.transform(values, lambda v, i: F.struct(
            (F.get(before, i) + F.length(F.get(gaps, i))).alias("start"),
            (F.get(before, i) + F.length(F.get(gaps, i)) + F.length(v)).alias("stop"), v.alias("value"))))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return bind(found, lambda values: F.when(F.size(values) > 0, bind(F.split(text, pattern, -1), lambda gaps: located(values, gaps)))
                .otherwise(F.array().cast("array<struct<start:bigint,stop:bigint,value:string>>")))
