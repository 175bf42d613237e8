"""Compression of vectors to one byte per part, by codebooks that all rows fit.

A vector is cut into parts, and each part becomes the index of the nearest entry of its own
codebook. Parts are looked up in a grid: within a cell, an entry can't be nearest if its least
distance to the cell is above another entry's greatest. The entries that remain are worked out
once for each cell and kept, and only they are compared with the parts in it. The result is that
of comparing all entries.

Everything is whole-number arithmetic, so codes don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bilby.llm.vectors import matrix, sums_over_tasks, usable_vectors
from bilby.session import materialize

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Components are multiplied by this and rounded down. Results beyond the limit count as the
# limit, so that squared distances fit a long.
SCALE = 256
LIMIT = 2**27
# Grid cells along the widest side of a codebook, and the most cells that a task keeps.
CELLS_ACROSS = 8
MAX_CELLS = 50_000


class GridSearch:
    """The nearest of ``entries`` (a row each, at least one), the first of equally near ones."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.side = max(1, int((entries.max(axis=0) - entries.min(axis=0)).max()) // CELLS_ACROSS)
        self.cells: dict[bytes, np.ndarray] = {}

    def candidates(self, cells: np.ndarray) -> list[np.ndarray]:
        """For each grid cell, the entries that may be nearest to some whole-number point in it."""
        low = cells[:, None] * self.side
        high = low + self.side - 1
        least = np.maximum(0, np.maximum(low - self.entries, self.entries - high))
        most = np.maximum(abs(self.entries - low), abs(self.entries - high))
        kept = (least**2).sum(axis=2) <= (most**2).sum(axis=2).min(axis=1, keepdims=True)
        return [np.flatnonzero(row) for row in kept]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry to each row of ``points``, and the squared distance."""
        cells, cell_of = np.unique(points // self.side, axis=0, return_inverse=True)
        keys = [cell.tobytes() for cell in cells]
        if len(self.cells) > MAX_CELLS:
            self.cells.clear()
        new = np.array([i for i, key in enumerate(keys) if key not in self.cells], dtype=np.int64)
        for some in np.array_split(new, len(new) // 1024 + 1):
            self.cells.update(zip([keys[i] for i in some], self.candidates(cells[some])))
        found = [self.cells[key] for key in keys]
        counts = np.array([len(x) for x in found], dtype=np.int64)
        table = np.zeros((len(found), max(counts, default=0)), dtype=np.int64)
        for row, x in zip(table, found):
            row[:len(x)] = x
        index, error = np.zeros(len(points), dtype=np.int64), np.full(len(points), np.iinfo(np.int64).max)
        rows, cell = np.arange(len(points)), cell_of.ravel()
        for rank in range(table.shape[1]):
            more = counts[cell] > rank
            rows, cell = rows[more], cell[more]
            entry = table[cell, rank]
            distance = ((points[rows] - self.entries[entry]) ** 2).sum(axis=1)
            nearer = distance < error[rows]
            index[rows[nearer]], error[rows[nearer]] = entry[nearer], distance[nearer]
        return index, error


@dataclass
class Codebooks:
    """``entries[part, index]`` is a codebook entry's components."""
    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers, comma-joined, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def searches(self) -> list[GridSearch]:
        return [GridSearch(x) for x in self.entries]


def nearest_parts(searches: list[GridSearch], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry index and squared distance of each part (columns) of the vectors in ``x`` (rows)."""
    found = [s.nearest(part) for s, part in zip(searches, np.split(x.astype(np.int64), len(searches), axis=1))]
    return np.stack([i for i, _ in found], axis=1), np.stack([e for _, e in found], axis=1)


def _whole_numbers(vector: str) -> F.Column:
    return F.transform(vector, lambda c: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(c.cast("double") * SCALE))).cast("int"))


def fit_codebooks(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                  parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks after ``rounds`` of assigning all vectors and moving each entry to the mean of its parts.

    They start as the vectors of the least ids. An entry that no part is assigned to stays.
    Vectors that are null or have null, NaN or infinite components take no part; with none left,
    there are no codebooks. The length of the vectors must be a multiple of ``parts``.
    """
    kept = usable_vectors(rows, vector).select(F.col(vec_id).alias("id"), _whole_numbers(vector).alias("x"))
    first = kept.orderBy(F.col("id").asc_nulls_last(), "x").limit(entries).toPandas()
    if first.empty:
        return None
    start = np.stack(first["x"]).astype(np.int64)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components can't be cut into {parts} equal parts")
    books = np.stack(np.split(start, parts, axis=1))
    size, width = books.shape[1:]
    for _ in range(rounds):
        searches = Codebooks(books).searches()

        def sums(x: np.ndarray, searches: list[GridSearch] = searches) -> np.ndarray:
            index, _ = nearest_parts(searches, x)
            total = np.zeros((parts, size, width + 1), dtype=np.int64)
            for part, values in enumerate(np.split(x.astype(np.int64), parts, axis=1)):
                np.add.at(total[part, :, :width], index[:, part], values)
                total[part, :, width] = np.bincount(index[:, part], minlength=size)
            return total

        total = sums_over_tasks(kept.select("x"), sums, "long").reshape(parts, size, width + 1)
        count = total[:, :, width:]
        books = np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books)
    return Codebooks(books)


def encode_vectors(rows: DataFrame, books: Codebooks, vector: str = "embedding") -> DataFrame:
    """``rows`` with usable vectors, and the struct ``encoded``: ``code``, two hex digits for each part's
    entry, and ``error``, the squared distance to those entries. It replaces a column of that name."""
    searches = books.searches()

    @F.arrow_udf("code string, error long")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            if not len(batch):
                yield pa.array([], pa.struct({"code": pa.string(), "error": pa.int64()}))
                continue
            index, error = nearest_parts(searches, matrix(batch))
            yield pa.StructArray.from_arrays([pa.array([row.tobytes().hex() for row in index.astype(np.uint8)]),
                                              pa.array(error.sum(axis=1))], ["code", "error"])
    return usable_vectors(rows, vector).withColumn("encoded", encode(_whole_numbers(vector)))


def coded_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Per usable vector: ``vec_id``, ``code``, ``error``, ``label_error`` (the errors of its label added
    up, null being a label too) and ``codebooks_sha256``. Without usable vectors the result is empty."""
    books = fit_codebooks(rows, vec_id, vector) or Codebooks(np.zeros((PARTS, 1, 1), dtype=np.int64))
    coded = materialize(encode_vectors(rows.select(vec_id, vector, F.col(label).alias("label")), books, vector)
                        .select(F.col(vec_id).alias("vec_id"), "encoded.*", "label"), "codes")
    sums = materialize(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "code-errors")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
