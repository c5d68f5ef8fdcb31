"""Matrices of a visit's series in the order of a list of codes that all visits share.

Each series stays one array from the window to the matrix: a visit gathers as
many rows as it has codes, not one for each bucket of each code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.operators.joins import broadcast_if_bounded


def code_positions(series: DataFrame, code: str) -> DataFrame:
    """``position`` of each distinct code, from 0 in sorted order. The codes of
    a modality come from one coding system, so one small pass ranks them."""
    codes = series.select(code).distinct()
    return codes.withColumn("position", (F.row_number().over(Window.orderBy(code)) - 1).cast("int"))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body``."""
    return F.transform(F.array(value), body)[0]


def aligned(visits: DataFrame, series: DataFrame, code: str, positions: DataFrame, size: int, nb: int,
            channels: list[str]) -> DataFrame:
    """The only column of ``visits``, a key, with a matrix for each of the
    ``channels`` of ``cells``: ``size`` rows by position and ``nb`` columns,
    zeros where the visit has no series. ``positions`` is a written table."""
    key = visits.columns[0]
    placed = series.join(broadcast_if_bounded(positions, materialize=False), code).select(
        key, "position", F.struct(*[F.col(f"cells.{c}").alias(c) for c in channels]).alias("series"))
    own = F.when(F.col("position").isNotNull(), F.struct("position", "series"))  # collect_list leaves out nulls
    gathered = visits.join(placed, key, "left").groupBy(key).agg(F.collect_list(own).alias("own"))
    cells = series.schema["cells"].dataType.elementType

    def matrix(channel: str) -> Column:
        kind = cells[channel].dataType
        nothing = F.array_repeat(F.lit(0).cast(kind), nb)
        rows = lambda m: F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.coalesce(
            F.try_element_at(m, i)[channel], nothing))
        return _let(F.map_from_entries("own"), rows) if size else F.array().cast(f"array<array<{kind.simpleString()}>>")

    return gathered.select(key, *[matrix(c).alias(c) for c in channels])


def by_bucket(matrix: Column, nb: int) -> Column:
    """A matrix turned round: for each bucket the values of all codes."""
    return _let(matrix, lambda m: F.transform(F.sequence(F.lit(0), F.lit(nb - 1)),
                                              lambda t: F.transform(m, lambda row: F.get(row, t))))
