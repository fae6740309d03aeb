"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct word shingles.  ``near_duplicates`` links
documents whose sets have at least the wanted Jaccard similarity:

1. Every text is read once and reduced to the minima of many hash functions.
   Groups of minima give band keys; of each minimum, only the low bits are
   kept, packed into a short sketch.
2. Documents with equal sets fold into the one with the smallest id.  The
   others share a band with each near copy, but for the stated ``miss`` rate.
3. Each band key is led by its most connected document, mostly the original
   that others were copied from, so the key's documents meet in the leader's group.
4. Within a group, only documents that share one of their rarest shingles can be
   similar enough.  Their sketches are compared by counting equal bits, corrected for
   chance, and promising pairs are confirmed on the full sets.  Documents that are already
   connected are not compared again, and only links that connect something
   new leave the task, never all pairs of a group.
5. Connected components over these links are the groups of near copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlane.llm.components import connected_components
from scanlane.llm.words import mix, run_hashes, texts_of, word_hashes
from scanlane.sources.lake import materialize


@dataclass(frozen=True)
class Similarity:
    """What counts as a near copy, and how it is searched.

    ``percent``: least Jaccard similarity, in hundredths.  ``miss``: chance that a
    pair at exactly that similarity shares no band.  ``low_bits``: bits kept of each minimum.
    ``group_shingles``: shingles that one task compares at once; larger groups
    are compared in blocks of this size.
    """

    shingle_words: int = 5
    percent: int = 80
    miss: float = 1e-5
    band_rows: int = 6
    low_bits: int = 2
    group_shingles: int = 4_000_000

    @property
    def bands(self) -> int:
        return math.ceil(math.log(self.miss) / math.log(1 - (self.percent / 100) ** self.band_rows))


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """The distinct shingles of a text, A-Z folded; a shorter text is one shingle."""
    words = word_hashes(text.lower())
    return np.unique(run_hashes(words, min(size, len(words)))) if len(words) else words


def signatures(documents: DataFrame, like: Similarity, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles, set_hash, bands and sketch of every document with an id; without words, nulls but for n_shingles 0."""
    n_bands, rows, planes, size = like.bands, like.band_rows, like.low_bits, like.shingle_words
    n_minima = n_bands * rows
    draw = np.random.default_rng(7)
    factors = draw.integers(0, 1 << 31, n_minima, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    masks = draw.integers(0, 1 << 32, n_minima, dtype=np.uint32)

    def minima(own: np.ndarray) -> np.ndarray:
        low = np.full(n_minima, 0xFFFFFFFF, np.uint32)
        for at in range(0, len(own), 512):
            np.minimum(low, ((own[at : at + 512, None] ^ masks) * factors).min(axis=0), out=low)
        return low

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [shingle_set(x, size) for x in texts_of(batch.column(1))]
            low = np.array([minima((x >> np.uint64(32)).astype(np.uint32)) for x in own]).reshape(-1, n_minima)
            keys = np.zeros((len(own), n_bands), np.uint64)
            for row in range(rows):
                keys = mix(keys + low[:, row::rows] + np.arange(n_bands, dtype=np.uint64))
            bits = [np.packbits((low >> np.uint32(k) & np.uint32(1)).astype(np.uint8), axis=1) for k in range(planes)]
            filled = [len(x) > 0 for x in own]
            columns = [
                batch.column(0),
                pa.array([len(x) for x in own], pa.int64()),
                pa.array([blake2b(x, digest_size=16).digest() if len(x) else None for x in own], pa.binary()),
                pa.array([k.view(np.int64) if f else None for k, f in zip(keys, filled, strict=True)], pa.list_(pa.int64())),
                pa.array([b.tobytes() if f else None for b, f in zip(np.hstack(bits), filled, strict=True)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_hash", "bands", "sketch"])

    return (
        documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
        .where("doc_id IS NOT NULL")
        .mapInArrow(sign, "doc_id bigint, n_shingles bigint, set_hash binary, bands array<bigint>, sketch binary")
    )


def _meetings(signed: DataFrame, like: Similarity) -> DataFrame:
    """Which groups each document is compared in: doc_id, leader, part, home and sketch.

    A group of more than ``group_shingles`` is cut into blocks by id, and every two of its
    blocks meet in one ``part``.
    """
    keys = signed.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    shared = keys.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(keys.join(shared, ["band", "key"]))
    known = members.groupBy("doc_id").agg(F.sum("size").alias("known"))
    leaders = (
        members.join(known, "doc_id")
        .groupBy("band", "key")
        .agg(F.max(F.struct("known", (-F.col("doc_id")).alias("id"))).alias("top"))
        .select("band", "key", (-F.col("top.id")).alias("leader"))
    )
    groups = materialize(members.join(leaders, ["band", "key"]).select("leader", "doc_id", "n_shingles").distinct())
    blocks = groups.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / like.group_shingles).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (
        groups.join(blocks, "leader")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("leader", "doc_id", F.concat_ws("-", F.least("block", "other"), F.greatest("block", "other")).alias("part"))
    )


def _rare_sharers(shingles: np.ndarray, first: np.ndarray, percent: int):
    """A function from a document's number to those that may be similar enough, or None where that is no fewer than all.

    Documents so similar share one of their rarest shingles, if of each document's n as many are taken as
    a similar one may lack, and one more.
    """
    sizes = np.diff(first)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    count = np.bincount(shingles)
    order = np.lexsort((shingles, count[shingles], doc))
    place = np.arange(len(shingles)) - first[doc]
    taken = place < (sizes - -(-percent * sizes // 100) + 1)[doc]
    rare, owner = shingles[order][taken], doc[taken]
    begins = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(sizes)))])
    by_shingle = np.argsort(rare, kind="stable")
    sharers = owner[by_shingle]
    ends = np.cumsum(np.bincount(rare, minlength=len(count)))

    def sharing(i: int) -> np.ndarray | None:
        own = rare[begins[i] : begins[i + 1]]
        spans = [(ends[x - 1] if x else 0, ends[x]) for x in own]
        if sum(b - a for a, b in spans) >= len(sizes):
            return None
        return np.unique(np.concatenate([sharers[a:b] for a, b in spans]))

    return sharing


def _links_of_group(like: Similarity):
    """A function that returns the links that connect one group's documents."""
    n_minima, planes = like.bands * like.band_rows, like.low_bits
    by_chance = 0.5**planes
    # Five standard errors of the estimate below the wanted similarity.
    wanted = like.percent / 100
    equal = by_chance + (1 - by_chance) * wanted
    least = (equal - 5 * math.sqrt(equal * (1 - equal) / n_minima) - by_chance) / (1 - by_chance)

    def link(group: pa.Table) -> pa.Table:
        order = np.argsort(group["doc_id"].to_numpy())
        ids = group["doc_id"].to_numpy()[order]
        own = [shingle_set(x, like.shingle_words) for x in texts_of(group["text"])]
        own = [own[i] for i in order]
        sizes = np.array([len(x) for x in own])
        first = np.concatenate([[0], np.cumsum(sizes)])
        values, shingles = np.unique(np.concatenate(own), return_inverse=True)
        bits = np.array([np.frombuffer(x, np.uint8) for x in group["sketch"].to_pylist()])[order]
        bits = bits.reshape(len(ids), planes, -1)
        sharing = _rare_sharers(shingles, first, like.percent)
        component, marked, found = np.arange(len(ids)), np.zeros(len(values), bool), []

        def connect(i: int) -> None:
            """Link document i with its near copies in other components."""
            others = sharing(i)
            others = np.flatnonzero(component != component[i]) if others is None else others[component[others] != component[i]]
            fits = 100 * np.minimum(sizes[others], sizes[i]) >= like.percent * np.maximum(sizes[others], sizes[i])
            others = others[fits]
            differ = np.bitwise_or.reduce(bits[others] ^ bits[i], axis=1)
            unequal = np.bitwise_count(differ).sum(axis=1, dtype=np.int64)
            others = others[(1 - unequal / n_minima - by_chance) / (1 - by_chance) >= least]
            if not len(others):
                return
            marked[shingles[first[i] : first[i + 1]]] = True
            for j in others:
                if component[i] != component[j]:
                    common = int(np.count_nonzero(marked[shingles[first[j] : first[j + 1]]]))
                    if 100 * common >= like.percent * int(sizes[i] + sizes[j] - common):
                        found.append((ids[i], ids[j]))
                        component[component == component[j]] = component[i]
            marked[shingles[first[i] : first[i + 1]]] = False

        leader = np.flatnonzero(ids == group["leader"][0].as_py())
        for i in [*leader, *range(len(ids))]:
            connect(i)
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return link


def near_duplicates(documents: DataFrame, like: Similarity | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group near copies: doc_id, n_shingles, component_id (its smallest doc_id) and kept (the group's first document).

    Words are split at ASCII white space, and A-Z is folded.  A text with fewer words than a shingle is one
    shingle; a null or empty text has none and is linked with nothing.
    Rows without an id are left out.  Rows that repeat an id give a row each and share a component.
    Other columns are ignored, whatever their names.
    """
    like = like or Similarity()
    signed = materialize(signatures(documents, like, doc_id, text))
    same = signed.where("n_shingles > 0").groupBy("n_shingles", "set_hash").agg(F.min("doc_id").alias("first_id"))
    firsts = signed.join(same, F.col("doc_id") == F.col("first_id"), "left_semi").dropDuplicates(["doc_id"])
    texts = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    meetings = _meetings(firsts, like)
    sketches = firsts.select("doc_id", "sketch")
    linked = (
        meetings.join(sketches, "doc_id")
        .join(texts, "doc_id")
        .groupBy("leader", "part")
        .applyInArrow(_links_of_group(like), "a bigint, b bigint")
    )
    components = connected_components(linked)
    first = F.coalesce("component", "first_id", "doc_id")
    return (
        signed.join(same, ["n_shingles", "set_hash"], "left")
        .join(components, F.coalesce("first_id", "doc_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", first.alias("component_id"), (F.col("doc_id") == first).alias("kept"))
    )
