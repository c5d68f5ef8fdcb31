"""Byte-level BPE with a sentencepiece model made from a rank file.

The vocabulary is written out as a sentencepiece BPE model: every byte stands
for one character, every token is a piece whose score is its negative rank,
and nothing is normalised. Merging the best-scored pair first is then the same
as merging the lowest rank first. Texts are cut by the split pattern, each
piece is encoded by itself, and decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

#: How the vocabulary's authors cut texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The byte b is written as the character FIRST_CHAR + b, which no rule of sentencepiece touches.
FIRST_CHAR = 0x100
REMEMBERED = 200_000  # pre-tokens whose ids a task keeps at hand
ROWS_AT_ONCE = 500


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """Tokens in the order of their ranks from a rank file ("base64 rank" per
    line). A vocabulary is a few megabytes at most, whatever the corpus.

    ``path`` is a local file of the caller or, with a scheme, any file Spark reads.
    """
    if "://" in path:
        lines = [r["value"] for r in spark.read.text(path).collect()]
    else:
        with open(path) as f:
            lines = f.read().splitlines()
    ranks = {int(rank): base64.b64decode(token) for token, rank in (x.split() for x in lines if x.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def _as_piece(token: bytes) -> str:
    return "".join(chr(FIRST_CHAR + b) for b in token)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """The vocabulary as a serialised sentencepiece model; ids are ranks, and
    one id past the last is the unknown piece, which byte-mapped text never needs."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=_as_piece(token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Encoder:
    """Encodes texts with a serialised model; one per Python worker."""

    def __init__(self, model: bytes, pattern: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(pattern).findall
        self.whole = {self.processor.id_to_piece(i): i for i in range(self.processor.get_piece_size() - 1)}
        self.known: dict[str, list[int]] = {}

    def _learn(self, pretokens: list[str]) -> None:
        """A pre-token that is itself a token is one id; the others are merged."""
        pieces = [_as_piece(t.encode("utf-8", "surrogatepass")) for t in pretokens]
        merged = self.processor.encode([p for p in pieces if p not in self.whole], out_type=int, num_threads=1)
        rest = iter(merged)
        self.known.update((t, [self.whole[p]] if p in self.whole else next(rest))
                          for t, p in zip(pretokens, pieces))

    def encode(self, text: str) -> list[int]:
        pretokens = self.split(text)
        new = list({t for t in pretokens if t not in self.known})
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known = {}
                new = list(set(pretokens))
            self._learn(new)
        ids: list[int] = []
        for t in pretokens:
            ids += self.known[t]
        return ids


@lru_cache(maxsize=2)
def _encoder(model: bytes, pattern: str) -> Encoder:
    return Encoder(model, pattern)


def encode(df: DataFrame, tokens: list[bytes], keep: list[str], pattern: str = PATTERN) -> DataFrame:
    """The columns ``keep`` and ``ids``, the token ids of ``text``.

    Special tokens get no treatment: their strings are ordinary text. A null
    or empty text has no ids. Repeated rows are encoded like any other.
    """
    model = sentencepiece_model(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model, pattern)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                ids = [encoder.encode(t or "") for t in rows["_text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in keep), pa.array(ids, pa.list_(pa.int32()))],
                                                 [*keep, "ids"])

    schema = df.select(*keep, F.array().cast("array<int>").alias("ids")).schema
    return df.select(*keep, F.col("text").alias("_text")).mapInArrow(run, schema)


def decoder(tokens: list[bytes]):
    """A column function from ids to the bytes they stand for; null ids give empty bytes."""
    @F.pandas_udf(BinaryType())
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: b"".join([tokens[i] for i in x.tolist()]) if x is not None else b"")
    return decode
