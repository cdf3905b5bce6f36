"""Short codes for vectors: each part of a vector is replaced by the number of the nearest entry in its codebook.

Vectors are whole numbers and every distance is exact, so the codes do not depend
on how rows are spread or in which order they are added up. The inner products
run as float64 matrix products over limbs small enough to be exact, and are put
together again in 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statemint.session import materialize


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """`values` as float64 digits in base 2**bits, lowest first; only the last one has a sign."""
    limbs, limit = [], 1 << bits
    while values.size and (values.min() < -limit or values.max() > limit):
        limbs.append((values & (limit - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of `a` with all rows of `b`, modulo 2**64, for int64 matrices."""
    # Sums of `width` products of two limbs stay at or below 2**53, where float64 still holds every whole number.
    bits = (53 - (a.shape[1] - 1).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(_limbs(b, bits)):
            if bits * (i + j) < 64:
                total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of the nearest entries to each vector, and its squared distance."""
    apart = (entries ** 2).sum(axis=1) - 2 * exact_products(vectors, entries)
    nearest = apart.argmin(axis=1)
    return nearest, apart[np.arange(len(vectors)), nearest] + (vectors ** 2).sum(axis=1)


def _matrix(batch: pa.RecordBatch, dimension: int) -> np.ndarray:
    vectors = batch["vector"].flatten().to_numpy().reshape(-1, dimension)
    # Squared distances over the whole vector must fit in 64 bits.
    if vectors.size and max(-int(vectors.min()), int(vectors.max())) ** 2 * 4 * dimension >= 1 << 63:
        raise ValueError("vector components are too large for exact 64-bit distances; use a smaller scale")
    return vectors


def _totals(codebooks: np.ndarray):
    """For each cell of the codebooks, the sum of what was assigned to it; a last cell in each entry counts the vectors."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch, parts * width).reshape(-1, parts, width)
            for k in range(parts):
                code, _ = nearest_entries(vectors[:, k], codebooks[k])
                order = np.argsort(code, kind="stable")
                used, first = np.unique(code[order], return_index=True)
                if len(used):
                    sums[k, used, :width] += np.add.reduceat(vectors[order, k], first)
                    sums[k, :, width] += np.bincount(code, minlength=entries)
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], ["cell", "total"])
    return add


def _encode(codebooks: np.ndarray, keep: list[str]):
    parts, _, width = codebooks.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch, parts * width).reshape(-1, parts, width)
            codes, errors = np.empty((len(vectors), parts), np.int32), np.zeros(len(vectors), np.int64)
            for k in range(parts):
                codes[:, k], error = nearest_entries(vectors[:, k], codebooks[k])
                errors += error
            code = pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * parts, pa.int32()), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), code, pa.array(errors)], [*keep, "code", "error"])
    return encode


def compress_vectors(vectors: DataFrame, vector: Column, keep: tuple[str, ...] = (), parts: int = 4, entries: int = 256,
                     rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that they refer to.

    `vector` gives each row's vector as an array of whole numbers. It is cut into
    `parts` equal parts. The codebook of a part starts as that part of the rows with
    the `entries` smallest vec_ids. Each round assigns every part to the nearest
    entry (of equals, the first), then moves each entry to the mean of its parts,
    rounded down; an entry without parts stays.

    Returns vec_id, the columns named in `keep`, code (an array with one entry
    number for each part) and error (the squared distance to the entries), and the
    codebooks as an array of parts x entries x components. Rows whose vector is null
    or has another length than that of the smallest vec_id get no code. Repeated rows
    count each time. Fewer rows than entries give smaller codebooks; an empty table
    gives no rows and empty codebooks. A length that `parts` doesn't divide is an error.

    Only sums for each entry, a number fixed by the codebooks' size, leave the tasks.
    """
    columns = ["vec_id", *keep]
    rows = materialize(vectors.select(*columns, vector.alias("vector")).where(F.size("vector") > 0))
    order = [F.asc_nulls_last("vec_id"), "vector"]
    first = rows.orderBy(*order).select(F.size("vector")).first()
    dimension = first[0] if first else 0
    if dimension % parts:
        raise ValueError(f"vectors of {dimension} components can't be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == dimension)
    start = rows.orderBy(*order).select("vector").limit(entries).toArrow()["vector"].to_pylist()
    codebooks = np.array(start, np.int64).reshape(len(start), parts, dimension // parts).transpose(1, 0, 2).copy()
    for _ in range(rounds if start else 0):
        found = (rows.select("vector").mapInArrow(_totals(codebooks), "cell long, total long")
                 .groupBy("cell").agg(F.sum("total").alias("total")).toArrow())
        sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        sums.ravel()[found["cell"].to_numpy()] = found["total"].to_numpy()
        count = sums[:, :, -1:]
        codebooks = np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), codebooks)
    schema = ", ".join(f"`{c}` {t}" for c, t in rows.select(*columns).dtypes)
    return rows.mapInArrow(_encode(codebooks, columns), f"{schema}, code array<int>, error long"), codebooks


def restore_vectors(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """vec_id and `vector`, the entries that each row's `code` names, one part after the other."""
    parts = np.arange(len(codebooks))

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = batch["code"].flatten().to_numpy().reshape(-1, len(parts))
            found = codebooks[parts, code].reshape(len(code), -1)
            vector = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], vector], ["vec_id", "vector"])

    return codes.select("vec_id", "code").mapInArrow(restore, f"vec_id {dict(codes.dtypes)['vec_id']}, vector array<long>")
