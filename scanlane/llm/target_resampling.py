"""Draw the documents that read most like a target set: importance resampling on hashed word runs.

Each run of words is a feature, hashed into a bucket by its CRC.  How much more often a bucket occurs in the target
than in the documents gives its gain; a document weighs the mean gain of its features, and random noise of the
Gumbel distribution turns "highest scores first" into a draw without replacement by these weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from scanlane.functions.ids import rank_in_order
from scanlane.sources.lake import materialize

_CHUNK = 4 << 20
_LONG = 64

_BYTES = np.arange(256, dtype=np.uint8)
#: A-Z become lower case; all that is neither digit, letter nor part of a character beyond ASCII becomes a space.
_FOLDED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_FOLDED[(_FOLDED < 48) | ((_FOLDED > 57) & (_FOLDED < 97)) | ((_FOLDED > 122) & (_FOLDED < 128))] = 32


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32_of_slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of many slices of ``data``.

    Slices of equal length stand below each other in a matrix, and each column of bytes moves all their CRCs on
    at once.  Slices over 64 bytes are gathered by powers of two instead, so that lengths which occur once don't each
    cost as many steps as they have bytes; a row leaves the matrix when it ends.
    """
    result = np.empty(len(starts), np.uint32)
    bins = np.where(lengths <= _LONG, lengths, 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64))
    order = np.argsort(bins, kind="stable")
    edges = np.flatnonzero(np.diff(bins[order])) + 1
    for rows in np.split(order, edges) if len(order) else []:
        rows = rows[np.argsort(-lengths[rows], kind="stable")]
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        begin, length = starts[rows], lengths[rows]
        shortest, longest = int(length[-1]), int(length[0])
        matrix = np.lib.stride_tricks.sliding_window_view(data, shortest)[begin]
        for column in range(shortest):
            crc = (crc >> 8) ^ _CRC[(crc ^ matrix[:, column]) & 0xFF]
        left = len(rows)
        for column in range(shortest, longest):
            while length[left - 1] <= column:
                left -= 1
            crc[:left] = (crc[:left] >> 8) ^ _CRC[(crc[:left] ^ data[begin[:left] + column]) & 0xFF]
        result[rows] = ~crc
    return result


def feature_buckets(texts: list[bytes], most_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words in each text; of all features, the place of their text, and their bucket."""
    data = _FOLDED[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    inside = np.concatenate([[False], data != 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    owner = np.searchsorted(text_ends, starts, side="right")
    # The words again with exactly one space between them, so that a run of words is one slice.
    lengths = ends - starts
    after = data.copy()
    kept = inside[1:-1].copy()
    kept[ends] = True  # a space follows each word, as texts are joined by one and end with one
    data = after[kept]
    starts = np.cumsum(lengths + 1) - (lengths + 1)
    ends = starts + lengths

    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)]
    )
    word = pc.dictionary_encode(words).indices.to_numpy(zero_copy_only=False).astype(np.int64) if len(words) else np.zeros(0, np.int64)
    owners, found = [], []
    run = word
    for size in range(1, most_words + 1):
        if size > 1:
            run = run[:-1] * (int(word.max(initial=0)) + 1) + word[size - 1 :]
            run = pd.factorize(run)[0].astype(np.int64)
        n = len(run)
        # Where each distinct run occurs first: only these are hashed.
        first = np.full(int(run.max(initial=-1)) + 1, -1, np.int64)
        first[run[::-1]] = np.arange(n - 1, -1, -1)
        crc = crc32_of_slices(data, starts[first], ends[first + size - 1] - starts[first])
        whole = owner[:n] == owner[size - 1 :]
        owners.append(owner[:n][whole])
        found.append((crc % np.uint32(buckets))[run][whole].astype(np.int64))
    return np.bincount(owner, minlength=len(texts)), np.concatenate(owners), np.concatenate(found)


def _chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Texts as bytes, a few million at a time; a longer text comes alone."""
    chunk, size = [], 0
    for value in texts:
        text = (value.as_py() or "").encode()
        if chunk and size + len(text) > _CHUNK:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


@dataclass(frozen=True)
class Features:
    """Runs of 1 to ``most_words`` consecutive words, in ``buckets`` buckets."""

    most_words: int = 1
    buckets: int = 10_000


def bucket_counts(texts: DataFrame, features: Features) -> np.ndarray:
    """How many features of all texts fall in each bucket.  Every task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for chunk in _chunks(batch.column(0)):
                total += np.bincount(feature_buckets(chunk, features.most_words, features.buckets)[2], minlength=features.buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "count"])

    counts = texts.select("text").mapInArrow(count, "bucket bigint, count bigint").groupBy("bucket").agg(F.sum("count").alias("count"))
    total = np.zeros(features.buckets, np.int64)
    for row in counts.collect():
        total[row["bucket"]] = row["count"]
    return total


def bucket_gains(held: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the wanted texts, as a logarithm in thousandths, rounded down."""
    n = len(held)
    of_held, of_wanted = float(held.sum() + n), float(wanted.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1) * of_held / ((s + 1) * of_wanted))) for s, t in zip(held.tolist(), wanted.tolist(), strict=True)])


_WEIGHED = StructType().add("n_words", LongType()).add("n_features", LongType()).add("weight", LongType())


def _weighed(text: Column, gains: np.ndarray, features: Features) -> Column:
    @F.arrow_udf(_WEIGHED)
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [np.zeros((3, 0), np.int64)]
            for chunk in _chunks(texts):
                words, owner, bucket = feature_buckets(chunk, features.most_words, features.buckets)
                number = np.bincount(owner, minlength=len(chunk))
                total = np.zeros(len(chunk), np.int64)
                np.add.at(total, owner, gains[bucket])
                parts.append(np.stack([words, number, total // np.maximum(number, 1)]))
            yield pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(parts, axis=1)], _WEIGHED.names)

    return weigh(text)


def score_like_target(documents: DataFrame, target: DataFrame, features: Features = Features(), seed: int = 2024) -> DataFrame:
    """Add n_words, n_features, weight and score to every document.

    ``documents`` has doc_id and text, ``target`` text; columns of ``documents`` named like the new ones are replaced.
    Words are runs of digits, letters and characters beyond ASCII; A-Z count as a-z.  weight is the mean gain of the document's features,
    rounded down, and 0 without any, as for a null text.  score adds the noise, a function of the seed and doc_id: repeated rows score
    alike, and a null doc_id is drawn for as an empty one.  An empty target makes all gains depend on the documents alone.  Each text is
    held whole in one task, at about ten times its size.
    """
    gains = bucket_gains(bucket_counts(documents, features), bucket_counts(target, features))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    kept = documents.drop(*_WEIGHED.names, "score")
    name = "_" * (1 + max(map(len, kept.columns)))
    weighed = kept.withColumn(name, _weighed(F.col("text"), gains, features))
    return weighed.select(*[F.col(f"`{c}`") for c in kept.columns], f"{name}.*", (F.col(f"{name}.weight") + noise).alias("score"))


def draw_highest(scored: DataFrame, percent: int = 10, least_words: int = 20) -> DataFrame:
    """Add rank: 1, 2, 3 ... for the drawn documents, null for the others.

    Drawn are the highest scores among documents of ``least_words`` words or more, ``percent`` of their number rounded down.  Ties go to the
    smaller doc_id.  The rows are sorted in ranges and written; leave out the text if it isn't needed.
    """
    scored = materialize(scored.drop("rank"))
    eligible = F.col("n_words") >= least_words
    drawn = scored.where(eligible).count() * percent // 100
    ranked = rank_in_order(scored.where(eligible), [F.col("score").desc(), F.col("doc_id").asc_nulls_last()])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~eligible).withColumn("rank", F.lit(None).cast("bigint")))


def resample(documents: DataFrame, target: DataFrame, features: Features = Features(), percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """The drawn documents with all their columns, and how they scored and ranked."""
    return draw_highest(score_like_target(documents, target, features, seed), percent, least_words).where("rank IS NOT NULL")
