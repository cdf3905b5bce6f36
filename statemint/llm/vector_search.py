"""Exact search for the vectors with the highest inner product, by pivot-table elimination.

Each vector's distances to a few pivots are worked out once. For a query and a
candidate, the largest difference between their distances to one pivot is at most
their own distance, which bounds their inner product from above. Candidates are
evaluated from the highest bound down until no bound reaches the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statemint.session import materialize

PIVOTS = 16
PIVOT_SAMPLE = 1024
BLOCK = 2048
QUERY_BLOCK = 256
STEP = 256


def scaled(vector: str, scale: int = 1024) -> Column:
    """floor(scale * x) for each component, in double precision; null if any component is null or not finite."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(good & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def choose_pivots(vectors: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors far from each other: each next pivot is the one farthest from those chosen."""
    chosen = [0]
    nearest = np.full(len(vectors), np.inf)
    while len(chosen) < min(count, len(vectors)):
        nearest = np.minimum(nearest, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(nearest.argmax()))
    return vectors[chosen]


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors[:, None, :].astype(np.float64) - pivots[None]) ** 2).sum(axis=2))


def _rows(column, dimension: int) -> np.ndarray:
    return np.frombuffer(column, np.int64).reshape(-1, dimension)


def _pack(dimension: int, pivots: np.ndarray, block: int):
    """Vectors in blocks, as binary columns, with their distances to the pivots."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, block):
                batch = whole.slice(at, block)
                vectors = batch["vector"].flatten().to_numpy().reshape(-1, dimension)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes()], pa.binary()) for x in (batch["vec_id"].to_numpy(), vectors, _distances(vectors, pivots))],
                    ["ids", "vectors", "distances"])
    return pack


def _search(dimension: int, top: int):
    """The best candidates of each query among all blocks that a task gets; what is found raises the bar for later blocks."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        none = np.zeros(0, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                vectors, queries = _rows(row["vectors"], dimension), _rows(row["query_vectors"], dimension)
                near, far = (np.frombuffer(row[x], np.float64).reshape(n, -1) for x, n in (("distances", len(ids)), ("query_distances", len(query_ids))))
                norms, query_norms = ((x.astype(np.float64) ** 2).sum(axis=1) for x in (vectors, queries))
                for k, query in enumerate(query_ids.tolist()):
                    apart = np.abs(near - far[k]).max(axis=1)
                    # A little slack keeps rounding from hiding a candidate.
                    most = (norms + query_norms[k] - apart ** 2) / 2 + 1 + 1e-9 * (norms + query_norms[k])
                    most[ids == query] = -np.inf
                    order = np.argsort(-most)
                    found, scores = best.get(query, (none, none))
                    for at in range(0, len(order), STEP):
                        some = order[at : at + STEP]
                        some = some[most[some] >= (scores[-1] if len(scores) == top else np.finfo(np.float64).min)]
                        if not len(some):
                            break
                        found, scores = np.concatenate((found, ids[some])), np.concatenate((scores, vectors[some] @ queries[k]))
                        keep = np.lexsort((found, -scores))[:top]
                        found, scores = found[keep], scores[keep]
                    best[query] = found, scores
        for query, (found, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), query)), pa.array(found), pa.array(scores)], ["query_id", "vec_id", "score"])
    return search


def top_inner_products(vectors: DataFrame, queries: Column, top: int = 10) -> DataFrame:
    """For each row where `queries` holds, the `top` other rows with the highest inner product, ties to the smaller vec_id.

    `vectors` has vec_id and vector, an array of whole numbers. Returns query_id,
    rank (from 1), vec_id and score. Rows with a null vec_id or vector take no
    part. Vectors meet only others of the same length. A query's own vec_id is no
    candidate; other repeated rows are. Inner products must fit in 64 bits.
    Queries and candidates meet block by block, so no task holds all of either.
    """
    spark = vectors.sparkSession
    rows = materialize(vectors.where("vec_id is not null and vector is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "vector",
                                                                                        queries.alias("query")))
    found = None
    for dimension, in rows.select(F.size("vector")).distinct().collect():
        same = rows.where(F.size("vector") == dimension)
        sample = same.orderBy(F.xxhash64("vec_id")).select("vector").limit(PIVOT_SAMPLE).toArrow()["vector"]
        pivots = choose_pivots(np.array(sample.to_pylist(), np.float64))
        columns = "ids binary, vectors binary, distances binary"
        asked = same.where("query").select("vec_id", "vector").mapInArrow(_pack(dimension, pivots, QUERY_BLOCK), columns)
        asked = materialize(asked.select(*(F.col(c).alias(f"query_{c}") for c in ("ids", "vectors", "distances")))
                            .withColumn("number", F.row_number().over(Window.orderBy(F.xxhash64("query_ids"))) - 1))
        blocks = asked.count()
        if not blocks:
            continue
        packed = same.select("vec_id", "vector").mapInArrow(_pack(dimension, pivots, BLOCK), columns)
        met = packed.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(asked, "number")
        part = met.drop("number").mapInArrow(_search(dimension, top), "query_id long, vec_id long, score long")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
