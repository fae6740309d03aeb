"""Exact search for the vectors with the highest inner products, by histogram selection.

Every query is scored against every vector in blocks, as integer matrices.  The
first pass counts scores in coarse bins and so locates the bin that holds each
query's k-th highest score; further passes count within that bin, until it is one
value wide.  A last pass returns the vectors that reach this value, and ties go to smaller ids.

Queries are sent to the vectors in blocks of bounded size, one after another, so the vectors stay where they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanlane.sources.lake import materialize

_BINS = 2048
_QUERIES_AT_ONCE = 128


def quantized(vectors: DataFrame, scale: int = 256, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """vec_id and an integer vector, floor(scale * x); without vectors that are null or hold a null or non-finite component."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return vectors.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull() & finite).select(
        F.col(vec_id).cast("bigint").alias("vec_id"), whole.alias("vector")
    )


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, size)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the vectors of one length in each batch."""
    for batch in batches:
        sizes = np.asarray(batch.column(1).value_lengths())
        for size in np.unique(sizes):
            own = batch.filter(pa.array(sizes == size))
            vectors = _matrix(own.column(1), int(size)) if size else np.zeros((len(own), 0), np.int64)
            columns = [pa.array([int(size)], pa.int32()), pa.array([own.column(0).to_numpy().tobytes()]), pa.array([vectors.tobytes()])]
            yield pa.RecordBatch.from_arrays(columns, ["size", "ids", "vectors"])


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; by floating point where that is exact."""
    most = queries.shape[1] * float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    if most < 2**53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, dict[str, np.ndarray]]]:
    """Vector ids, scores by query and vector, which of them count, and the queries' columns."""
    for batch in batches:
        for row in range(len(batch)):
            ids, vectors, queries = (batch.column(name)[row] for name in ("ids", "vectors", "queries"))
            ids = np.frombuffer(ids.as_py(), np.int64)
            vectors = np.frombuffer(vectors.as_py(), np.int64).reshape(len(ids), -1)
            queries = queries.values
            for at in range(0, len(queries), _QUERIES_AT_ONCE):
                part = queries[at : at + _QUERIES_AT_ONCE]
                own = {name: part.field(name).to_numpy() for name in ("vec_id", "low", "width", "needed")}
                scores = _products(_matrix(part.field("vector"), vectors.shape[1]), vectors)
                yield ids, scores, own["vec_id"][:, None] != ids, own


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of scores in each query's bins, from the highest bin down to where the block alone has enough."""
    for _, scores, counted, own in _scored(batches):
        bins = (scores - own["low"][:, None]) // own["width"][:, None]
        counted &= (bins >= 0) & (bins < _BINS)
        query = np.broadcast_to(np.arange(len(scores))[:, None], scores.shape)
        counts = np.bincount(query[counted] * _BINS + bins[counted], minlength=len(scores) * _BINS).reshape(-1, _BINS)
        above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, bins = np.nonzero((counts > 0) & (above < own["needed"][:, None]))
        columns = [pa.array(own["vec_id"][query]), pa.array(bins.astype(np.int64)), pa.array(counts[query, bins].astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["vec_id", "bin", "n"])


def _highest(k: int):
    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query's scores that reach its k-th highest; of ties in a block, the k smallest ids."""
        for ids, scores, counted, own in _scored(batches):
            query, at = np.nonzero(counted & (scores >= own["low"][:, None]))
            score = scores[query, at]
            order = np.lexsort((ids[at], -score, query))
            query, at, score = query[order], at[order], score[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            query, at, score = (x[place < k] for x in (query, at, score))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own["vec_id"][query], ids[at], score)], ["query_id", "vec_id", "score"])

    return highest


def _answers(vectors: DataFrame, state: DataFrame, k: int, passes: int) -> DataFrame:
    """The k best vectors for each query of one block; ``state`` has a query's vector, the low end of its bins and how many are needed."""
    width = _BINS ** (passes - 1)

    def meetings() -> DataFrame:
        query = F.struct("vec_id", "vector", "low", F.lit(width).cast("bigint").alias("width"), "needed")
        together = state.groupBy("size").agg(F.collect_list(query).alias("queries"))
        return vectors.join(F.broadcast(together), "size").select("ids", "vectors", "queries")

    for _ in range(passes):
        counts = meetings().mapInArrow(_histograms, "vec_id bigint, bin bigint, n bigint").groupBy("vec_id", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("vec_id").orderBy(F.desc("bin"))
        upto = counts.select("vec_id", "bin", "n", F.sum("n").over(down).alias("upto"), F.sum("n").over(Window.partitionBy("vec_id")).alias("held"))
        reached = upto.join(state.select("vec_id", "needed"), "vec_id").withColumn("needed", F.least("needed", "held"))
        found = reached.where("upto >= needed AND upto - n < needed").select("vec_id", "bin", (F.col("needed") - F.col("upto") + F.col("n")).alias("left"))
        low = (F.col("low") + F.col("bin") * width).alias("low")
        state = materialize(state.join(found, "vec_id").select("vec_id", "vector", "size", low, F.col("left").alias("needed")))
        width = max(1, width // _BINS)
    best = meetings().mapInArrow(_highest(k), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 5, query_block: int = 2048) -> DataFrame:
    """query_id, rank from 1, vec_id and score: the k vectors with the highest inner product to each query.

    Both tables have vec_id and an integer ``vector`` (see ``quantized``).  Vectors with the
    query's own id don't count, and only vectors of the query's length do.  Fewer than k are
    returned if there are no more.  A repeated query id is answered once.  About ``query_block`` queries
    are broadcast at a time.
    """
    packed = materialize(vectors.select("vec_id", "vector").mapInArrow(_packed, "size int, ids binary, vectors binary"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    longest = vectors.agg(F.coalesce(F.max(length), F.lit(0.0))).first()[0]
    queries = queries.dropDuplicates(["vec_id"]).withColumn("length", length)
    count, most = queries.agg(F.count("*"), F.coalesce(F.max("length"), F.lit(0.0))).first()
    # No score is beyond the product of the two greatest lengths.
    bound = math.ceil(longest * most * (1 + 1e-9)) + 1
    passes = max(1, math.ceil(math.log(2 * bound + 1, _BINS)))
    n_blocks = max(1, math.ceil(count / query_block))
    state = materialize(
        queries.select(
            "vec_id",
            "vector",
            F.size("vector").alias("size"),
            F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias("block"),
            F.lit(-bound).cast("bigint").alias("low"),
            F.lit(k).cast("bigint").alias("needed"),
        ).repartition("block")
    )
    answers = (_answers(packed, state.where(F.col("block") == block).drop("block"), k, passes) for block in range(n_blocks))
    return next(answers) if n_blocks == 1 else reduce(DataFrame.unionByName, map(materialize, answers))
