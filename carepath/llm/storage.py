"""Intermediate tables in the shared working folder.

A written table cuts the lineage, survives lost executors and gives the
planner real sizes, so it broadcasts only what has been measured as small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.session import new_output_dir


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back."""
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def together(columns: list[str]) -> Column:
    """``columns`` in one struct, also if there are none."""
    filler = "_" * (1 + max(map(len, columns), default=0))  # longer than any name, so it can't clash
    return F.struct(F.lit(0).alias(filler), *columns)


def packed(rows: DataFrame, own: list[str]) -> DataFrame:
    """The columns ``own``, and all others in one column ``others``: helper
    columns may then have any name but these."""
    return rows.select(*own, together([c for c in rows.columns if c not in own]).alias("others"))


def unpacked(own: list[str], columns: list[str]) -> list[Column]:
    """The original ``columns`` of :func:`packed` rows."""
    return [F.col(c) if c in own else F.col("others")[c].alias(c) for c in columns]
