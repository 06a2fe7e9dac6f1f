"""Byte-level BPE encoding and decoding of document text."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.llm.transducer import BpeTransducer

#: How text is cut into pieces that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded texts that a worker remembers, and the longest one worth remembering: at most some 100 MB.
MAX_TEXTS, MAX_TEXT = 500_000, 40


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with a base64 token and a rank on each line."""
    rows = spark.read.text(path).where("value <> ''").collect()  # a vocabulary: tens of thousands of lines
    return {base64.b64decode(token): int(rank) for token, rank in (r[0].split() for r in rows)}


class Memory(dict):
    """Ids of the first texts met, which hold nearly all frequent ones; it starts anew once many others have come."""

    missed = 0

    def keep(self, text: str, ids: bytes) -> bytes:
        if len(self) < MAX_TEXTS:
            if len(text) <= MAX_TEXT:
                self[text] = ids
        else:
            self.missed += 1
            if self.missed > 8 * MAX_TEXTS:
                self.clear()
                self.missed = 0
        return ids


class ByteCodec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.bytes = {r: t for t, r in ranks.items()}
        self.split = regex.compile(split)
        self.pieces = Memory()
        self.steps: dict[bytes, dict[int, tuple[str, bytes]]] = {b"": {}}

    @cached_property
    def tokens(self) -> dict[str, int]:
        return {t.decode("latin-1"): r for r, t in self.bytes.items()}

    @cached_property
    def transducer(self) -> BpeTransducer:
        tokens = self.tokens
        return BpeTransducer(tokens, lambda left, right: tokens.get(left + right))

    def _piece(self, piece: str) -> bytes:
        symbols = piece.encode().decode("latin-1")
        whole = self.tokens.get(symbols)
        ids = array("I", [whole] if whole is not None else self.transducer.encode(symbols)).tobytes()
        return self.pieces.keep(piece, ids)

    def encode(self, text: str) -> array:
        """Token ids of a text."""
        known = self.pieces.get
        ids = array("I")
        ids.frombytes(b"".join([known(p) or self._piece(p) for p in self.split.findall(text)]))
        return ids

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Text of a stream of ids, piece by piece; a character split between tokens comes with its last byte.

        The state between two tokens is the begun character's bytes, at most three.  Transitions are worked
        out once per state and token.  Bytes that can't be UTF-8 give U+FFFD.
        """
        held, step = b"", self.steps[b""]
        for i in ids:
            found = step.get(i)
            if found is None:
                found = step[i] = decode_step(held, self.bytes[i])
            text, now = found
            if now != held:
                held, step = now, self.steps.setdefault(now, {})
            if text:
                yield text
        if held:
            yield "�"


#: First bytes of UTF-8 characters: (lowest, highest, bytes that follow, range of the next byte).
LEADS = ((0x00, 0x7F, 0, (0, 0)), (0xC2, 0xDF, 1, (0x80, 0xBF)), (0xE0, 0xE0, 2, (0xA0, 0xBF)), (0xE1, 0xEC, 2, (0x80, 0xBF)),
         (0xED, 0xED, 2, (0x80, 0x9F)), (0xEE, 0xEF, 2, (0x80, 0xBF)), (0xF0, 0xF0, 3, (0x90, 0xBF)), (0xF1, 0xF3, 3, (0x80, 0xBF)),
         (0xF4, 0xF4, 3, (0x80, 0x8F)))


def _lead(byte: int) -> tuple[int, tuple[int, int]] | None:
    return next(((more, second) for low, high, more, second in LEADS if low <= byte <= high), None)


def decode_step(held: bytes, more: bytes) -> tuple[str, bytes]:
    """Text completed by ``more`` after the begun character ``held``, and the character begun now."""
    out: list[str] = []
    for byte in more:
        if held:
            length, second = _lead(held[0])
            low, high = second if len(held) == 1 else (0x80, 0xBF)
            if low <= byte <= high:
                held += bytes([byte])
                if len(held) > length:
                    out.append(held.decode())
                    held = b""
                continue
            out.append("�")
            held = b""
        lead = _lead(byte)
        if lead is None:
            out.append("�")
        elif lead[0]:
            held = bytes([byte])
        else:
            out.append(chr(byte))
    return "".join(out), held


@lru_cache(maxsize=2)
def _codec(vocabulary: tuple, split: str) -> ByteCodec:
    return ByteCodec(dict(vocabulary), split)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], split: str = SPLIT, decoded: bool = False) -> DataFrame:
    """Per document: doc_id, ids (binary, little-endian unsigned 32-bit), n_tokens.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty and has no ids.  Other columns are
    ignored.  With ``decoded``, ``text`` is what the ids decode to, worked out in the same step, so that a task needs one
    worker with one vocabulary.  The vocabulary travels once per executor, as a broadcast of its fixed size.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(ranks.items()))

    def encode(batches):
        codec = _codec(vocabulary.value, split)
        for batch in batches:
            ids = [codec.encode(t.as_py() or "") for t in batch.column("text")]
            columns = {"doc_id": batch.column("doc_id"), "ids": pa.array([i.tobytes() for i in ids], pa.binary()),
                       "n_tokens": pa.array([len(i) for i in ids], pa.int64())}
            if decoded:
                columns["text"] = pa.array(["".join(codec.decode(i)) for i in ids], pa.string())
            yield pa.record_batch(columns)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids binary, n_tokens long" + (", text string" if decoded else ""))


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (doc_id, ids, n_tokens) with the decoded ``text``."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(tuple(ranks.items()))

    def decode(batches):
        codec = _codec(vocabulary.value, SPLIT)
        for batch in batches:
            texts = ["".join(codec.decode(memoryview(i.as_py()).cast("I"))) for i in batch.column("ids")]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return encoded.select("doc_id", "ids", "n_tokens").mapInArrow(decode, "doc_id long, ids binary, n_tokens long, text string")
