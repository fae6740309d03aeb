"""Find documents with the same text by sorting all texts.

Texts are dealt to tasks in ranges, between splitters that Spark samples, and sorted there, spilling to disk
where memory ends.  Equal texts then stand next to each other, so comparing neighbours finds every copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scanlane.sources.lake import materialize

_PREFIX = 16
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@F.arrow_udf(StringType())
def lower_ascii(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A-Z as a-z, and nothing else changed: one table lookup per byte, over all texts of a batch at once."""
    for texts in batches:
        validity, offsets, data = texts.buffers()
        if data is not None:
            data = pa.py_buffer(_LOWER[np.frombuffer(data, np.uint8)])
        yield pa.Array.from_buffers(texts.type, len(texts), [validity, offsets, data], offset=texts.offset)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold sorted rows into runs of equal texts.  A run gives one row per batch that it spans, so none is ever held whole."""
    part, run, piece, previous = TaskContext.get().partitionId(), -1, 0, None
    for batch in batches:
        texts = batch.column("text")
        if not len(texts):
            continue
        differs = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        differs = np.concatenate([[previous is None or previous != texts[0]], differs]).astype(bool)
        # A copy of its own, as the text would keep the whole batch in memory.
        previous = pa.scalar(texts[-1].as_py(), texts.type)
        starts = np.flatnonzero(differs)
        if not differs[0]:
            starts = np.concatenate([[0], starts])
        runs = run + np.cumsum(differs)[starts]
        ids = pa.ListArray.from_arrays(pa.array(np.append(starts, len(texts)), pa.int32()), batch.column("doc_id"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(starts), part)), pa.array(runs), pa.array(piece + np.arange(len(starts))), batch.column("text_sha256").take(pa.array(starts)), ids],
            ["part", "run", "piece", "text_sha256", "ids"],
        )
        run, piece = int(runs[-1]), piece + len(starts)


def exact_copies(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every document.

    ``documents`` has doc_id and text; other columns are left out.  Texts are equal when they are identical once A-Z are
    lower-cased; a null text counts as empty.  Of a group of equal texts one row is kept, the one with the
    'smallest' or 'largest' doc_id; of repeated rows with that doc_id one is kept, and a null doc_id only if the group has no other.

    Rows are ranged by the first characters of their text, then by its digest and doc_id.  So splitters stay short however
    long texts are, and a group of copies that is larger than a task's share is spread over several.  Where a
    group crosses from one task to the next, the digests of the two texts are compared.
    """
    ids = {"smallest": F.asc_nulls_last("doc_id"), "largest": F.desc_nulls_last("doc_id")}[keep]
    texts = documents.select("doc_id", lower_ascii(F.coalesce("text", F.lit(""))).alias("text")).withColumn("text_sha256", F.sha2("text", 256))
    order = [F.substring("text", 1, _PREFIX), F.col("text_sha256"), ids]
    id_type = documents.schema["doc_id"].dataType.simpleString()
    pieces = materialize(
        texts.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_neighbours, f"part bigint, run bigint, piece bigint, text_sha256 string, ids array<{id_type}>")
    )

    # One row per task: which run its first one continues, if any.
    tasks = Window.orderBy("part")
    edges = (
        pieces.groupBy("part")
        .agg(F.min_by("text_sha256", "run").alias("first"), F.max_by("text_sha256", "run").alias("last"), F.max("run").alias("runs"))
        .withColumn("continues", F.coalesce(F.col("first") == F.lag("last").over(tasks), F.lit(False)))
        .withColumn("begun", F.when((F.col("runs") > 0) | ~F.col("continues"), F.struct("part", F.col("runs").alias("run"))))
        .withColumn("begun", F.last("begun", ignorenulls=True).over(tasks.rowsBetween(Window.unboundedPreceding, -1)))
        .where("continues")
        .select("part", F.lit(0).cast("bigint").alias("run"), "begun")
    )
    group = Window.partitionBy(F.coalesce("begun", F.struct("part", "run")))
    place = F.struct("part", "piece")
    found = pieces.join(F.broadcast(edges), ["part", "run"], "left").select(
        "ids",
        "text_sha256",
        F.min_by(F.col("ids")[0], place).over(group).alias("keep_id"),
        F.sum(F.size("ids")).over(group).alias("group_size"),
        (F.min(place).over(group) == place).alias("leads"),
    )
    rows = found.select("*", F.posexplode("ids").alias("at", "doc_id"))
    return rows.select("doc_id", "keep_id", "group_size", (F.col("leads") & (F.col("at") == 0)).alias("kept"), "text_sha256")


def without_copies(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """The documents that are kept, with all their columns."""
    digest = "_" * (1 + max(map(len, documents.columns)))
    kept = exact_copies(documents, keep).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text"))
    texts = documents.withColumn(digest, F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256))
    same = texts["doc_id"].eqNullSafe(kept["kept_id"]) & (texts[digest] == kept["kept_text"])
    return texts.join(kept, same, "left_semi").dropDuplicates(["doc_id", digest]).drop(digest)
