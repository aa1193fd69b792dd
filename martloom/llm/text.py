"""Column expressions shared by the text operators; all of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.session import new_run_dir

SPACE = r"[\x20\x09-\x0D]+"

# Prefix sums are taken in blocks of this many values, so that a text with
# very many matches does not copy one growing list again and again.
_BLOCK = 256


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """Runs of characters other than space, tab and line breaks; a NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def running_totals(values: Column) -> Column:
    """Inclusive prefix sums of an array of integers."""

    def within(block: Column, base: Column) -> Column:
        sums = F.aggregate(block, F.array(base), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))
        return F.slice(sums, F.lit(2), F.size(block))

    def join_blocks(all_values: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(all_values) - 1) / _BLOCK).cast("int"))
        blocks = F.transform(starts, lambda b: F.slice(all_values, b * _BLOCK + 1, F.lit(_BLOCK)))
        zero = F.lit(0).cast("long")
        totals = F.transform(blocks, lambda block: F.aggregate(block, zero, lambda a, x: a + x))
        return bind(
            F.struct(blocks.alias("blocks"), F.concat(F.array(zero), within(totals, zero)).alias("before")),
            lambda s: F.flatten(F.transform(s["blocks"], lambda block, b: within(block, F.get(s["before"], b)))),
        )

    return F.when(F.size(values) > 0, bind(values, join_blocks)).otherwise(F.array().cast("array<bigint>"))


def fold(values: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column, Column]]) -> Column:
    """A list of ``kind`` built value by value, of which each step copies a short part only.

    ``step`` gets the list's last element (NULL at first) and a value. It returns the new
    element, whether to add it, and whether it takes the last one's place instead.
    """

    def grow(made: Column, value: Column) -> Column:
        new, add, replace = step(F.try_element_at(made, F.lit(-1)), value)
        return (F.when(add, F.concat(made, F.array(new)))
                .when(replace, F.concat(F.slice(made, F.lit(1), F.size(made) - 1), F.array(new))).otherwise(made))

    def join(done: Column, block: Column) -> Column:
        return F.concat(F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))),
                        F.aggregate(block, F.slice(done, F.lit(-1), F.lit(1)), grow))

    blocks = bind(values, lambda every: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(every) / _BLOCK).cast("int")), lambda b: F.slice(every, b * _BLOCK + 1, F.lit(_BLOCK))))
    return F.aggregate(blocks, F.array().cast(f"array<{kind}>"), join)


def match_spans(text: Column, pattern: Column, measure: Callable[[Column], Column]) -> Column:
    """Leftmost non-overlapping matches as ``array<struct<start, stop, match>>``.

    ``measure`` gives the length of a piece of text (characters, or words) as a
    bigint; ``start`` and ``stop`` (exclusive) count in it. The pattern must not
    match the empty string.
    """
    none = F.array().cast("array<struct<start:bigint,stop:bigint,match:string>>")

    def located(found: Column) -> Column:
        between = F.split(text, pattern, -1)
        steps = F.flatten(F.zip_with(F.slice(between, F.lit(1), F.size(found)), found,
                                     lambda gap, match: F.array(measure(gap), measure(match))))
        return bind(running_totals(steps), lambda ends: F.transform(found, lambda match, k: F.struct(
            F.get(ends, 2 * k).alias("start"), F.get(ends, 2 * k + 1).alias("stop"), match.alias("match"))))

    return bind(F.regexp_extract_all(text, pattern, F.lit(0)),
                lambda found: F.when(F.size(found) > 0, located(found)).otherwise(none))


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    This cuts the lineage, survives lost executors, and tells the optimizer the
    true size, so that a later join broadcasts the table only if it is small.
    """
    path = new_run_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def labelled_sample(docs: DataFrame, label: str, text: str, rows: int) -> DataFrame:
    """About ``rows`` documents of each label, or all if it has fewer, to fit a classifier on.

    A document is chosen by a hash of its text, so that the choice is the same on every run.
    """
    labelled = docs.filter(F.col(label).isNotNull())
    large = labelled.groupBy(label).count().filter(F.col("count") > rows).collect()
    if not large:
        return labelled
    steps = 1 << 40
    limits = F.create_map(*[F.lit(x) for name, n in large for x in (name, steps * rows // n)])
    return labelled.filter(F.pmod(F.xxhash64(F.col(text)), F.lit(steps)) < F.coalesce(
        F.try_element_at(limits, F.col(label)), F.lit(steps)))
