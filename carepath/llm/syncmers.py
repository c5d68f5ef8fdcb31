"""Document fingerprints from closed syncmers.

A text is cut into units (white-space separated words, in pieces of at most
four characters). Each window of ``K`` units is a k-mer; it is an anchor when
the unit with the smallest hash lies at either edge of the window. Whether a
k-mer is an anchor depends on its own units only, so the same passage yields
the same anchors wherever it stands and whatever surrounds it.

Everything here is a column expression that stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT = r"[^\x20\x09-\x0D]{1,4}"
K = 4
SKETCH_SIZE = 64


def _hash(*cols) -> Column:
    return F.hash(*cols).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body``."""
    return F.transform(F.array(value), body)[0]


def anchors(text: Column, k: int = K) -> Column:
    """Anchors of a text in order: array<struct<position: int, hash: long>>.

    ``position`` counts units from 0. A text of fewer than ``k`` units is one
    anchor as a whole; a null, empty or blank text has none.
    """
    units = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT), F.lit(0))
    hashes = F.transform(units, lambda u: F.hash(u))

    def chosen(h: Column) -> Column:
        def at_edge(i: Column) -> Column:
            edge = F.least(F.get(h, i), F.get(h, i + (k - 1)))
            return edge <= F.least(*[F.get(h, i + j) for j in range(1, k - 1)])

        starts = F.filter(F.sequence(F.lit(0), F.size(h) - k), at_edge)
        kmers = F.transform(starts, lambda i: F.struct(
            i.alias("position"), _hash(*[F.get(h, i + j) for j in range(k)]).alias("hash")))
        whole = F.array(F.struct(F.lit(0).alias("position"), _hash(h).alias("hash")))
        return (F.when(F.size(h) >= k, kmers)
                .when(F.size(h) > 0, whole)
                .otherwise(F.slice(whole, 1, 0)))

    return _let(hashes, chosen)


def sketch(text: Column, size: int = SKETCH_SIZE) -> Column:
    """The ``size`` smallest distinct anchor hashes in ascending order. Texts
    with fewer anchors keep them all; equal texts have equal sketches."""
    hashes = F.transform(anchors(text), lambda a: a["hash"])
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def fingerprint(sketched: Column) -> Column:
    """A sketch as text: eight hex digits per hash."""
    return F.array_join(F.transform(sketched, lambda h: F.lpad(F.hex(h), 8, "0")), "")


def likeness(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of anchors that two sketched texts have in common, 0 to 1.

    Exact when both texts have few anchors; two texts without anchors are alike (1.0).
    """
    def shared(union: Column) -> Column:
        both = F.array_intersect(F.array_intersect(union, a), b)
        return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(F.size(both) / F.size(union))

    return _let(F.slice(F.sort_array(F.array_union(a, b)), 1, size), shared)
