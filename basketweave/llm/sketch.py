"""Count-min prefilter for hashes that occur at least twice in a corpus.

The corpus is dealt into chunks of bounded size.  Each chunk sends a sparse sketch of its hashes, split
into ranges of cells; a range is merged in one task and sends back to each chunk those of the chunk's cells
that are hit at least twice.  Cells may collide, so counts are over- but never underestimated: every hash
that occurs twice is among those reported.  The sketch has one row of many cells, because its sparse form
costs about two bytes a hash at any width.  Nothing is broadcast or held whole anywhere: the number of
chunks, ranges and cells follows the input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text per chunk, about; one task holds one chunk at a time.
CHUNK_BYTES = 4_000_000
#: Cells per range, and cells per hash expected (one in 16 unrepeated hashes is reported as well).
RANGE_BITS, CELLS_PER_HASH = 25, 16
FLAGS = "chunk int, part int, cells binary"


@dataclass(frozen=True)
class Layout:
    """Chunks of the corpus and bits of a cell number."""

    chunks: int
    cell_bits: int

    @property
    def parts(self) -> int:
        return 1 << (self.cell_bits - RANGE_BITS)

    def cells(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - self.cell_bits)


def plan_layout(docs: DataFrame, text: str = "text") -> Layout:
    """Sizes from the bytes of text (five bytes a word, so words are not underestimated by much)."""
    size = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    cells = max(1, size // 5) * CELLS_PER_HASH
    return Layout(ceil(size / CHUNK_BYTES) + 1, max(RANGE_BITS, cells.bit_length()))


def deal(docs: DataFrame, layout: Layout, key: str, text: str) -> DataFrame:
    """``docs`` with the number of their chunk, which depends on nothing but the row."""
    return docs.withColumn("chunk", F.pmod(F.xxhash64(key, text), F.lit(layout.chunks)).cast("int"))


def pack(numbers: np.ndarray) -> bytes:
    """Sorted 32-bit numbers as differences, equal bytes side by side so that shuffles compress them."""
    return np.diff(numbers.astype("<u4"), prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.uint32)


def split_ranges(sorted_numbers: np.ndarray, shift: int):
    """(range number, slice) for every range of numbers equal above ``shift`` bits."""
    ranges = (sorted_numbers >> np.uint64(shift)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(ranges)) + 1
    for lo, hi in zip([0, *cuts], [*cuts, len(ranges)]):
        if hi > lo:
            yield int(ranges[lo]), slice(lo, hi)


def repeated_cells(chunks: DataFrame, layout: Layout, hashes_of: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Per chunk and range, the chunk's cells that the whole corpus hits at least twice.

    ``chunks`` comes from :func:`deal`; ``hashes_of`` gives the hashes of one chunk's rows.
    """
    low = np.uint64((1 << RANGE_BITS) - 1)

    def sketch(key, rows):
        cells, hits = np.unique(layout.cells(hashes_of(rows)), return_counts=True)
        cells = np.repeat(cells, np.minimum(hits, 2))
        found = [(part, pack(cells[at] & low)) for part, at in split_ranges(cells, RANGE_BITS)]
        return pa.table({"chunk": pa.array([key[0].as_py()] * len(found), pa.int32()),
                         "part": pa.array([p for p, _ in found], pa.int32()),
                         "cells": pa.array([c for _, c in found], pa.binary())})

    def merge(rows):
        sent = [unpack(c.as_py()) for c in rows["cells"]]
        cells, hits = np.unique(np.concatenate(sent), return_counts=True)
        repeated = hits > 1
        own = [np.unique(s) for s in sent]
        return rows.set_column(rows.schema.get_field_index("cells"), "cells", pa.array(
            [pack(s[repeated[np.searchsorted(cells, s)]]) for s in own], pa.binary()))

    sketches = chunks.groupBy("chunk").applyInArrow(sketch, FLAGS)
    return sketches.groupBy("part").applyInArrow(merge, FLAGS)


def among(flags: pa.Table, layout: Layout, hashes: np.ndarray) -> np.ndarray:
    """Which of a chunk's ``hashes`` are reported as repeated by the chunk's rows of :func:`repeated_cells`."""
    if not flags.num_rows:
        return np.zeros(len(hashes), bool)
    cells = np.sort(np.concatenate([unpack(c.as_py()).astype(np.uint64) + np.uint64(p.as_py() << RANGE_BITS)
                                    for p, c in zip(flags["part"], flags["cells"])]))
    if not len(cells):
        return np.zeros(len(hashes), bool)
    own = layout.cells(hashes)
    return cells[np.minimum(np.searchsorted(cells, own), len(cells) - 1)] == own
