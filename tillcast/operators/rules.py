"""Cleaning by rules given as data: what is rejected, in which order, and how often."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillcast.operators.partitions import dealt_by

CLEAN, REPEAT = "clean", "repeat"


@dataclass(frozen=True)
class Rule:
    """Rejects rows that lack a value in ``column``, or, with bounds, have one outside them."""

    column: str
    low: float | None = None
    high: float | None = None

    @property
    def name(self) -> str:
        return f"{'null' if self.low is None and self.high is None else 'range'}:{self.column}"

    def rejects(self) -> Column:
        value = F.col(self.column)
        if self.low is None and self.high is None:
            return value.isNull()
        outside = F.lit(False)
        if self.low is not None:
            outside = outside | (value < F.lit(self.low))
        if self.high is not None:
            outside = outside | (value > F.lit(self.high))
        return F.coalesce(outside, F.lit(False))


def first_failure(rules: Iterable[tuple[str, Column]], otherwise: str | None = None) -> Column:
    """Name of the first rule whose condition holds for a row."""
    return F.coalesce(*(F.when(condition, F.lit(name)) for name, condition in rules), F.lit(otherwise).cast("string"))


def counted_by(df: DataFrame, column: str, names: Sequence[str], rows: Column | None = None) -> tuple[DataFrame, Observation]:
    """The same rows, and counts per value of ``column`` that are known once an action has passed over them."""
    seen = Observation()
    amount = F.lit(1) if rows is None else rows
    return df.observe(seen, *(F.coalesce(F.sum(F.when(F.col(column) == n, amount)), F.lit(0)).cast("long").alias(n) for n in names)), seen


def different_rows(df: DataFrame) -> DataFrame:
    """Each different row once, nulls being equal, and its number in ``copies``."""
    return dealt_by(df, *df.columns).groupBy(*df.columns).agg(F.count("*").alias("copies"))


def clean_records(df: DataFrame, rules: Sequence[Rule], where: str) -> dict[str, int]:
    """Split a table by its rules into folders under ``where`` and count the rows that each rule rejects.

    All but one of the rows that are equal in every column, nulls included, are
    rejected as repeats; of what stays, each row goes to the first rule that
    rejects it, or to ``clean``.  NaN counts as null.  Equal rows are counted
    after they have met, so a task holds the different rows of one small
    partition, and copies only add to a number.  The table is written
    partitioned by ``rule``; rejected rows have their number in ``n_rows``.
    Counts are taken as the rows are written, without another pass.
    """
    numbers = {f.name for f in df.schema if f.dataType.typeName() in ("double", "float")}
    plain = df.select(*(F.when(~F.isnan(c), F.col(c)).alias(c) if c in numbers else F.col(c) for c in df.columns))
    copies = different_rows(plain)
    verdict = first_failure(((r.name, r.rejects()) for r in rules), CLEAN)
    split = F.filter(F.array(F.struct(verdict.alias("rule"), F.lit(1).cast("long").alias("n_rows")),
                             F.struct(F.lit(REPEAT).alias("rule"), (F.col("copies") - 1).alias("n_rows"))), lambda x: x.n_rows > 0)
    names = [REPEAT, *(r.name for r in rules), CLEAN]
    rows, counts = counted_by(copies.select(*df.columns, F.inline(split)), "rule", names, F.col("n_rows"))
    rows.write.partitionBy("rule").parquet(where)
    return {n: counts.get[n] for n in names}
