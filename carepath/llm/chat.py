"""Chat formatting of typed content parts.

Each turn holds parts of type ``text``, ``image``, ``audio`` or ``document``.
A visitor folds them, in order, into one body: text is escaped, every other
part becomes a placeholder, and its reference and the tokens it will expand to
are recorded. Everything here stays in the JVM.

Template of a turn::

    <|im_start|>ROLE
    BODY<|im_end|>

Control strings inside texts are defused by a backslash between ``<`` and
``|``; strings that already have one get one more, so reading removes exactly
what writing added. Roles cannot hold a line break or ``<``; these are
percent-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = ("array<struct<type:string,text:string,uri:string,"
         "width:int,height:int,seconds:double,pages:int>>")
START, END = "<|im_start|>", "<|im_end|>\n"
TURN_END = r"(?<=<\|im_end\|>\n)"
TURN = r"(?s)^<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n$"

PATCH = 28  # pixels along the side of an image patch, one token each
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 800


def text_part(text: Column) -> Column:
    """A plain text as the only part of its turn."""
    part = F.struct(F.lit("text"), text, *[F.lit(None)] * 5)
    return F.array(part).cast(PARTS)


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _encode_role(role: Column) -> Column:
    role = F.coalesce(role, F.lit(""))
    for char, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(char), F.lit(code))
    return role


def _decode_role(role: Column) -> Column:
    for code, char in (("%3C", "<"), ("%0A", "\n"), ("%25", "%")):
        role = F.replace(role, F.lit(code), F.lit(char))
    return role


def expanded_tokens(part: Column) -> Column:
    """Tokens that an attachment expands to in the model's input; 0 where its size is unknown."""
    patches = F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)
    return F.coalesce(
        F.when(part["type"] == "image", patches)
        .when(part["type"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND))
        .when(part["type"] == "document", part["pages"] * TOKENS_PER_PAGE),
        F.lit(0)).cast("long")


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def _body(parts: Column) -> Column:
    def visit(body: Column, part: Column) -> Column:
        text = _escape(F.coalesce(part["text"], F.lit("")))
        # A control string may be cut in two by the border between text parts.
        joined = F.when(body.rlike(r"<\\*\z"), F.regexp_replace(text, r"\A(\\*)\|", r"$1\\|")).otherwise(text)
        placeholder = F.concat(F.lit("<|"), F.regexp_replace(part["type"], r"[^A-Za-z0-9_]", "_"), F.lit("|>"))
        return F.concat(body, F.when(_is_text(part), joined).otherwise(placeholder))

    return F.aggregate(F.coalesce(parts, F.array().cast(PARTS)), F.lit(""), visit)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, parts).

    Returns conv_id; ``formatted``; ``loss_spans``, the assistant bodies as
    struct<turn, start, length> in code points from 1 within the turn's own
    stretch of the output; and ``attachments``, struct<turn, part, type, uri,
    tokens> in order, counted from 0.

    Turns are ordered by ``turn``, ties by role and then by body; repeated
    rows are repeated turns. A null turn comes first, a null role or text is
    empty, and rows with a null conv_id form one conversation. Other columns
    are ignored.
    """
    parts = F.coalesce(F.col("parts").cast(PARTS), F.array().cast(PARTS))
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"))
    attachments = F.filter(
        F.transform("parts", lambda p, i: F.when(~_is_text(p), F.struct(
            i.alias("part"), p["type"].alias("type"), p["uri"].alias("uri"),
            expanded_tokens(p).alias("tokens")))),
        lambda a: a.isNotNull())
    rows = turns.select("conv_id", F.struct("turn", "role", _body(F.col("parts")).alias("body"),
                                            attachments.alias("attachments")).alias("row"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def stretch(r: Column) -> Column:
        return F.concat(F.lit(START), _encode_role(r["role"]), F.lit("\n"), r["body"], F.lit(END))

    spans = F.filter(
        F.transform("rows", lambda r, i: F.when(r["role"] == "assistant", F.struct(
            i.alias("turn"), F.lit(len(START + "assistant\n") + 1).alias("start"),
            F.length(r["body"]).alias("length")))),
        lambda s: s.isNotNull())
    listed = F.flatten(F.transform("rows", lambda r, i: F.transform(r["attachments"], lambda a: F.struct(
        i.alias("turn"), a["part"].alias("part"), a["type"].alias("type"), a["uri"].alias("uri"),
        a["tokens"].alias("tokens")))))
    return grouped.select("conv_id", F.array_join(F.transform("rows", stretch), "").alias("formatted"),
                          spans.alias("loss_spans"), listed.alias("attachments"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: conv_id, ``turns`` as
    array<struct<role, text>> and ``loss_texts``, the texts under the loss mask."""
    stretches = F.filter(F.split("formatted", TURN_END, -1), lambda s: s != "")
    cut = formatted.select("conv_id", "formatted", "loss_spans", stretches.alias("stretches"))
    turns = F.transform("stretches", lambda s: F.struct(
        _decode_role(F.regexp_extract(s, TURN, 1)).alias("role"),
        unescape(F.regexp_extract(s, TURN, 2)).alias("text")))
    loss = F.transform("loss_spans", lambda s: unescape(
        F.substr(F.get(F.col("stretches"), s["turn"]), s["start"], s["length"])))
    return cut.select("conv_id", "formatted", turns.alias("turns"), loss.alias("loss_texts"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what a formatted conversation says, read back from its
    output, to compare it with the turns it was made from."""
    back = read_conversations(formatted).withColumn("loss_text", F.array_join("loss_texts", ""))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
