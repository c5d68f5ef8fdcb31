"""Fill-in-the-middle examples from whole texts.

A text is cut into units: each run of ASCII letters, and every other code
point by itself. The offsets at which a unit starts, and the end of the text,
are its boundaries. They are kept like a compressed bitmap: containers of
``WIDTH`` offsets, each a list of offsets, a bitmap or a list of runs,
whichever is smallest, and all of them with the number of boundaries before.
The offset of the k-th boundary is then found in the container that holds it,
without looking at the others, so a text can be cut again and again without
being cut into units again.

Everything here is a column expression that stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.llm.storage import together

WIDTH = 8192
WORD = 64
UNIT_START = r"[^A-Za-z]|(?<![A-Za-z])[A-Za-z]"
MARKERS = ("<P>", "<S>", "<M>")
COLUMNS = ("n", "form", "prefix_chars", "middle_chars", "output")

_RUNS = "array<struct<before: int, start: int>>"
_CONTAINERS = f"array<struct<before: int, start: int, kind: string, words: array<bigint>, runs: {_RUNS}>>"


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body``."""
    return F.transform(F.array(value), body)[0]


def _pieces(bits: Column, pattern: str) -> Column:
    return F.regexp_extract_all(bits, F.lit(pattern), F.lit(0))


def _words(bits: Column) -> Column:
    """A string of 0 and 1 as numbers of 64 bits, the first offset in the highest bit."""
    return F.transform(_pieces(bits, f".{{1,{WORD}}}+"), lambda w: F.conv(F.rpad(w, WORD, "0"), 2, -10).cast("bigint"))


def _total(words: Column, count) -> Column:
    return F.aggregate(words, F.lit(0), lambda n, w: n + count(w))


def _runs(runs: Column) -> Column:
    """Start and boundaries before it of each run, given as some 0 and the 1 that follow them."""
    def add(so_far: Column, run: Column) -> Column:
        zeros = F.instr(run, "1") - 1
        found = F.struct(so_far["ones"].alias("before"), (so_far["start"] + zeros).alias("start"))
        return F.struct((so_far["ones"] + F.length(run) - zeros).alias("ones"),
                        (so_far["start"] + F.length(run)).alias("start"),
                        F.concat(so_far["runs"], F.array(found)).alias("runs"))

    none = F.struct(F.lit(0).alias("ones"), F.lit(0).alias("start"), F.array().cast(_RUNS).alias("runs"))
    return F.aggregate(runs, none, add, lambda done: done["runs"])


def _container(bits: Column) -> Column:
    """The smallest of three forms for up to ``WIDTH`` offsets: 16 bits for each
    boundary, 32 for each run of them, or one for each offset."""
    def sizes(words: Column) -> Column:
        ones = _total(words, F.bit_count)
        runs = _total(words, lambda w: F.bit_count(w.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(w, 1)))))
        return _let(F.struct(ones.alias("ones"), (runs * 32).alias("run"), F.length(bits).alias("bitmap")),
                    lambda size: smallest(words, size))

    def smallest(words: Column, size: Column) -> Column:
        array = size["ones"] * 16
        kind = (F.when(size["bitmap"] <= F.least(array, size["run"]), "bitmap")
                .when(array <= size["run"], "array").otherwise("run"))
        return _let(kind, lambda kind: F.struct(
            size["ones"].alias("ones"), kind.alias("kind"), F.when(kind == "bitmap", words).alias("words"),
            F.when(kind == "array", _runs(_pieces(bits, "0*1")))
            .when(kind == "run", _runs(_pieces(bits, "0*1+"))).alias("runs")))

    return _let(_words(bits), sizes)


def boundaries(text: Column) -> Column:
    """The boundary set of a text: struct<n: int, containers: array>.

    ``n`` is the number of units. A null text is taken as empty: it has no
    unit and one boundary, its end.
    """
    starts = F.regexp_replace(F.coalesce(text, F.lit("")), UNIT_START, "1")
    bits = F.concat(F.regexp_replace(starts, "[A-Za-z]", "0"), F.lit("1"))

    def add(so_far: Column, c: Column) -> Column:
        placed = F.struct(so_far["ones"].alias("before"), (F.size(so_far["containers"]) * WIDTH).alias("start"),
                          c["kind"].alias("kind"), c["words"].alias("words"), c["runs"].alias("runs"))
        return F.struct((so_far["ones"] + c["ones"]).alias("ones"),
                        F.concat(so_far["containers"], F.array(placed)).alias("containers"))

    none = F.struct(F.lit(0).alias("ones"), F.array().cast(_CONTAINERS).alias("containers"))
    return F.aggregate(F.transform(_pieces(bits, f".{{1,{WIDTH}}}+"), _container), none, add,
                       lambda done: F.struct((done["ones"] - 1).alias("n"), done["containers"].alias("containers")))


def _holding(entries: Column, k: Column, find) -> Column:
    """``find(entry, rest)`` in the last entry with at most ``k`` boundaries before it."""
    last = F.slice(F.filter(entries, lambda e: e["before"] <= k), -1, 1)
    return F.transform(last, lambda e: e["start"] + find(e, k - e["before"]))[0]


def _select(words: Column, k: Column) -> Column:
    """Offset of the ``k``-th 1 (from 0) in a bitmap."""
    start = F.struct(k.alias("rest"), F.lit(0).alias("start"), F.lit(None).cast("bigint").alias("word"))

    def step(at: Column, word: Column) -> Column:
        skipped = F.struct((at["rest"] - F.bit_count(word)).alias("rest"), (at["start"] + WORD).alias("start"), at["word"])
        return (F.when(at["word"].isNotNull(), at).when(F.bit_count(word) <= at["rest"], skipped)
                .otherwise(F.struct(at["rest"], at["start"], word.alias("word"))))

    def in_word(at: Column) -> Column:
        is_set = lambda i: F.getbit(at["word"], F.lit(WORD - 1) - i) == 1
        return at["start"] + F.get(F.filter(F.sequence(F.lit(0), F.lit(WORD - 1)), is_set), at["rest"])

    return F.aggregate(words, start, step, in_word)


def offset(bounds: Column, k: Column) -> Column:
    """Code points in the first ``k`` units: container search, then selection inside the container."""
    in_container = lambda c, k: F.when(c["kind"] == "bitmap", _select(c["words"], k)).otherwise(
        _holding(c["runs"], k, lambda run, k: k))
    return _let(k.cast("int"), lambda k: _holding(bounds["containers"], k, in_container))


def examples(docs: DataFrame, keep: list[str], key: str = "doc_id", seed: int = 1, percent_plain: int = 10,
             percent_suffix_first: int = 20, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Every document of ``docs`` as a training example: ``keep`` and the columns ``COLUMNS``.

    The text is cut at two random boundaries into prefix, middle and suffix.
    ``form`` says how the ``output`` is put together, with the markers of the
    three parts: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``, the text as it is. Plain are ``percent_plain`` in a
    hundred texts, empty and null texts, and texts that hold a marker;
    their lengths of prefix and middle are null. All chances follow from
    ``seed`` and ``key`` (a null one counts as empty), so a second run gives the
    same examples, and rows with equal keys and texts are cut alike. A kept
    column that has the name of a new one gives way to it.
    """
    kept = [c for c in keep if c.lower() not in COLUMNS]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    cut = docs.select(together(kept).alias("kept"), text.alias("text"), boundaries(text).alias("bounds"),
                      F.array(*draws).alias("draw"))
    ends = [F.col("draw")[i] % (F.col("bounds.n") + 1) for i in range(2)]
    has_marker = F.lit(False)
    for m in markers:
        has_marker |= F.contains("text", F.lit(m))
    form = (F.when((F.col("text") == "") | has_marker | (F.col("draw")[2] % 100 >= 100 - percent_plain), "plain")
            .when(F.col("draw")[3] % 100 < percent_suffix_first, "spm").otherwise("psm"))
    cut = cut.select("kept", "text", F.col("bounds.n").alias("n"), form.alias("form"),
                     offset(F.col("bounds"), F.least(*ends)).alias("a"), offset(F.col("bounds"), F.greatest(*ends)).alias("b"))
    prefix = F.concat(F.lit(markers[0]), F.substr("text", F.lit(1), F.col("a")))
    middle = F.concat(F.lit(markers[2]), F.substr("text", F.col("a") + 1, F.col("b") - F.col("a")))
    suffix = F.concat(F.lit(markers[1]), F.substr("text", F.col("b") + 1))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle)))
    is_cut = F.col("form") != "plain"
    return cut.select(*[F.col("kept")[c].alias(c) for c in kept], F.col("n").cast("long").alias("n"), "form",
                      F.when(is_cut, F.col("a")).cast("long").alias("prefix_chars"),
                      F.when(is_cut, F.col("b") - F.col("a")).cast("long").alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in markers), -1)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1])))
