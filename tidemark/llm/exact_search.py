"""Exact nearest neighbours by inner product, with vectors stored dimension by dimension.

Vectors are whole numbers.  Queries and candidates are dealt to the cells of a
grid, so that each pair meets once.  In a cell the scores of one query grow
by a block of dimensions at a time over all candidates; the mass that is left
in the other dimensions bounds what a candidate can still gain, and candidates
that can't reach the k-th best any more are dropped from the columns.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

SCALE = 64
TOP = 20
QUERY_EVERY = 20
# Vectors in one cell of the grid: bounds a task's memory and the rows that carry a vector twice.
CELL_QUERIES = 4096
CELL_CANDIDATES = 16384
BLOCK_DIMENSIONS = 8
SEED_CANDIDATES = 512

RESULT = "query_id long, vec_id long, score long"


def scaled(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of each component; null if the vector or one of its components is null or not finite."""
    good = F.forall(vector, lambda x: F.coalesce((x > float("-inf")) & (x < float("inf")) & ~F.isnan(x), F.lit(False)))
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as columns, one row per dimension; missing dimensions are 0."""
    out = np.zeros((width, len(vectors)), np.int64)
    for i, v in enumerate(vectors):
        out[:len(v), i] = v
    return out


def best_in_cell(queries: pd.DataFrame, candidates: pd.DataFrame, top: int) -> pd.DataFrame:
    """The ``top`` best candidates of each query, itself left out; equal scores go to the smaller vec_id."""
    empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    if not len(queries) or not len(candidates):
        return empty
    candidates = candidates.sort_values("vec_id", kind="stable")
    ids = candidates["vec_id"].to_numpy()
    width = max(candidates["v"].map(len).max(), queries["v"].map(len).max())
    columns, asked = _matrix(candidates["v"], width), _matrix(queries["v"], width)
    # Doubles hold every sum exactly below 2 ** 53 and multiply much faster.
    largest = float(np.abs(columns).max(initial=0)) * float(np.abs(asked).max(initial=0)) * max(width, 1)
    kind = np.float64 if largest < 2 ** 52 else np.int64
    columns, asked = columns.astype(kind), asked.astype(kind)

    starts = range(0, width, BLOCK_DIMENSIONS)
    # Length of what is left of each vector from each block on.
    rest = [np.sqrt((columns[s:].astype(np.float64) ** 2).sum(0)) for s in starts]
    rest_asked = [np.sqrt((asked[s:].astype(np.float64) ** 2).sum(0)) for s in starts]
    found = []
    for q, query_id in enumerate(queries["query_id"].to_numpy()):
        query = asked[:, q]
        sample = query @ columns[:, :SEED_CANDIDATES]
        sample = sample[ids[:SEED_CANDIDATES] != query_id]
        floor = np.partition(sample, -top)[-top] if len(sample) >= top else -np.inf
        alive = np.flatnonzero(ids != query_id)
        scores = np.zeros(len(alive), kind)
        for block, start in enumerate(starts):
            able = scores + rest[block][alive] * rest_asked[block][q] * (1 + 1e-9) + 1e-6 >= floor
            if not able.all():
                alive, scores = alive[able], scores[able]
            part = columns[start:start + BLOCK_DIMENSIONS]
            part = part if len(alive) == len(ids) else part[:, alive]
            scores = scores + query[start:start + BLOCK_DIMENSIONS] @ part
            if len(alive) > top:
                # Every candidate still gains at least minus its remaining mass.
                next_rest = rest[block + 1][alive] * rest_asked[block + 1][q] if block + 1 < len(starts) else 0
                floor = max(floor, np.partition(scores - next_rest, -top)[-top] - 1e-6)
        order = np.lexsort((ids[alive], -scores))[:top]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[alive[order]],
                                   "score": scores[order].astype(np.int64)}))
    return pd.concat(found, ignore_index=True)


def top_neighbours(queries: DataFrame, candidates: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` candidates with the highest inner product for each query, all if there are fewer.

    Both tables have ``vec_id`` and ``v``, an array of whole numbers; rows with
    null in either take no part.  A candidate with a query's own id is left
    out, repeated rows count once and shorter vectors are filled with zeros.
    Returns query_id, rank (from 1), vec_id and score.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select("vec_id", "v").where("vec_id is not null and v is not null")

    queries, candidates = usable(queries), usable(candidates)
    down = max(1, math.ceil(queries.count() / CELL_QUERIES))
    across = max(1, math.ceil(candidates.count() / CELL_CANDIDATES))

    def deal(rows: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))))

    left = deal(queries.withColumnRenamed("vec_id", "query_id").withColumn("vec_id", F.col("query_id")),
                "row", down, "col", across).drop("vec_id")
    right = deal(candidates, "col", across, "row", down)

    def search(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        return best_in_cell(q.drop_duplicates("query_id"), c.drop_duplicates("vec_id"), top)

    cells = left.groupBy("row", "col").cogroup(right.groupBy("row", "col")).applyInPandas(search, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return cells.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all embeddings."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").cast("long"), scaled(F.col("embedding")).alias("v"))
    return top_neighbours(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
