"""Remove passages that occur earlier in the corpus, by suffix trees split over tasks.

A passage counts from ``window`` words on, so the trees are cut at that depth: every
window stands for the suffix of its document's words that starts with it.  Suffixes are grouped by a prefix: the run of
``prefix`` words with the smallest hash among those that the window holds, so
that neighbouring windows mostly share a group and travel as one row.  A phrase may be common in ever
different surroundings.  Prefixes that lead to more windows than a task should hold are lengthened, step by step and at most to
the whole window, so every group's subtree fits in memory.  Within a group, windows with equal
words are one inner node at the cut; all of its leaves but the
earliest are repeats.  Neighbouring repeats join into maximal repeated spans.

Nodes are told apart by hashes, 112 bits with the prefix's, and not by stored words.
Groups are streamed in sorted order; only their distinct windows are held.  Before the shuffle, each batch of
documents keeps only the first of its own equal windows, so a passage that a third
of all documents share reaches its group once per batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlane.llm.words import mix, run_hashes, texts_of, word_count, word_hashes

_WORD = re.compile(rb"\S+\s*")
_PRINT = 6  # bytes kept of a window's hash; its prefix hash adds eight more
_SPAN = "prefix bigint, doc_id bigint, start bigint, windows bigint, prints binary"
_BATCH_WORDS = 2_000_000
_GROUPS = 1 << 16
#: Prefixes are counted in 2**16 slots first, and those of crowded slots again in 2**24.
_SLOT_BITS = (16, 24)


def _least_of(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of the ``size`` values from each one on."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


class Prefixes:
    """How long the prefix of each window is; it depends on the window's words alone."""

    def __init__(self, window: int, prefix: int, crowded: tuple[np.ndarray, ...] = ()):
        self.window = window
        self.lengths = [prefix, (prefix + window + 1) // 2, window]
        self.crowded = crowded  # for each length but the last, the slots whose prefixes are lengthened

    def hashes(self, words: np.ndarray) -> np.ndarray:
        """One number for the prefix of each window of a text."""
        keys = self._least(words, self.lengths[0])
        for length, slots in zip(self.lengths[1:], self.crowded, strict=False):
            crowded = np.isin(slots_of(keys, _SLOT_BITS[-1]), slots)
            if crowded.any():
                keys = np.where(crowded, self._least(words, length), keys)
        return keys

    def _least(self, words: np.ndarray, length: int) -> np.ndarray:
        return _least_of(run_hashes(words, length), self.window - length + 1)


def slots_of(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys & np.uint64((1 << bits) - 1)).astype(np.int32)


def _crowded_slots(texts: DataFrame, prefixes: Prefixes, most: int) -> np.ndarray:
    """Slots of prefixes with more than ``most`` windows in the whole corpus."""
    crowded = None
    for bits in _SLOT_BITS:
        counts = texts.select("text").mapInArrow(_slot_counts(prefixes, bits, crowded), "slot int, windows bigint")
        above = counts.groupBy("slot").agg(F.sum("windows").alias("windows")).where(F.col("windows") > most)
        crowded = np.sort(above.select("slot").toArrow().column(0).to_numpy())
        if not len(crowded):
            break
    return crowded


def _slot_counts(prefixes: Prefixes, bits: int, within: np.ndarray | None):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for text in texts_of(batch.column(0)):
                words = word_hashes(text)
                if len(words) >= prefixes.window:
                    keys = prefixes.hashes(words)
                    found.append(keys if within is None else keys[np.isin(slots_of(keys, _SLOT_BITS[0]), within)])
                    size += len(words)
                if size >= _BATCH_WORDS:
                    yield counted(found)
                    found, size = [], 0
            if found:
                yield counted(found)

    def counted(found: list[np.ndarray]) -> pa.RecordBatch:
        slots, windows = np.unique(slots_of(np.concatenate(found), bits), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(slots), pa.array(windows.astype(np.int64))], ["slot", "windows"])

    return count


def fitting_prefixes(texts: DataFrame, window: int, prefix: int, most: int) -> Prefixes:
    """Lengthen prefixes until none leads to more than ``most`` windows, or is a whole window."""
    prefixes = Prefixes(window, prefix)
    while len(prefixes.crowded) < len(prefixes.lengths) - 1:
        slots = _crowded_slots(texts, prefixes, most)
        if not len(slots):
            break
        prefixes = Prefixes(window, prefix, (*prefixes.crowded, slots))
    return prefixes


def _later(windows: np.ndarray, doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows have an equal one before them, at another place (a repeated row is the same place)."""
    _, first, of = np.unique(windows, return_index=True, return_inverse=True)
    first = first[of]
    return (doc_id[first] != doc_id) | (start[first] != start)


def _rows(prefix, doc_id, start, windows, prints: np.ndarray | None) -> pa.RecordBatch:
    """One batch of spans; ``prints`` holds the windows' hashes in order, or none if they are known repeats."""
    if prints is None:
        packed = pa.nulls(len(start), pa.binary())
    else:
        data = np.ascontiguousarray(prints.view(np.uint8).reshape(-1, 8)[:, :_PRINT])
        ends = np.concatenate([[0], np.cumsum(windows)]).astype(np.int32) * _PRINT
        packed = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    columns = [pa.array(np.ascontiguousarray(x).view(np.int64)) for x in (prefix, doc_id, start, windows)]
    return pa.RecordBatch.from_arrays([*columns, packed], ["prefix", "doc_id", "start", "windows", "prints"])


def _suffix_groups(prefixes: Prefixes):
    """Turn (doc_id, text) batches into spans of windows for their groups."""

    def spans(own: list[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        own.sort(key=lambda x: x[0])
        sizes = np.array([len(x[1]) for x in own])
        doc_id = np.repeat(np.array([x[0] for x in own], np.int64), sizes)
        start = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        prints, keys = np.concatenate([x[1] for x in own]), np.concatenate([x[2] for x in own])
        first = ~_later(prints, doc_id, start)
        for new in (True, False):
            at = np.flatnonzero(first == new)
            if not len(at):
                continue
            opens = np.ones(len(at), bool)
            opens[1:] = (np.diff(at) > 1) | (doc_id[at][1:] != doc_id[at][:-1])
            if new:
                opens[1:] |= keys[at][1:] != keys[at][:-1]
            runs = np.flatnonzero(opens)
            windows = np.diff(np.append(runs, len(at)))
            lead = at[runs]
            # Known repeats are spread over all tasks; they only pass through.
            to = keys[lead] if new else mix((doc_id[lead] ^ start[lead] << 40).view(np.uint64))
            yield _rows(to, doc_id[lead], start[lead], windows, prints[at] if new else None)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), strict=True):
                words = word_hashes(text)
                if len(words) >= prefixes.window:
                    own.append((doc_id, run_hashes(words, prefixes.window), prefixes.hashes(words)))
                    size += len(words)
                if size >= _BATCH_WORDS:
                    yield from spans(own)
                    own, size = [], 0
            if own:
                yield from spans(own)

    return group


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read spans sorted by prefix, doc_id and start; return those whose windows came before."""
    last, seen = None, ()
    for batch in (batch[at : at + _GROUPS] for batch in batches for at in range(0, len(batch), _GROUPS)):
        prefix, doc_id, start, windows = (batch.column(i).to_numpy() for i in range(4))
        known = np.asarray(batch.column(4).is_null())
        if known.any():
            yield _rows(prefix[known], doc_id[known], start[known], windows[known], None)
        new = ~known
        if not new.any():
            continue
        data = np.frombuffer(b"".join(x.as_py() for x in batch.column(4).filter(pa.array(new))), np.uint8).reshape(-1, _PRINT)
        prints = np.zeros((len(data), 8), np.uint8)
        prints[:, :_PRINT] = data
        prints = prints.view(np.uint64)[:, 0]
        prefix, doc_id, start, windows = prefix[new], doc_id[new], start[new], windows[new]
        changes = np.concatenate([[False], prefix[1:] != prefix[:-1]])
        group = np.repeat(np.cumsum(changes), windows).astype(np.uint64)
        offset = np.arange(len(prints)) - np.repeat(np.cumsum(windows) - windows, windows)
        row = np.repeat(np.arange(len(windows)), windows)
        doc, place = doc_id[row], start[row] + offset
        if prefix[0] == last:
            # The group goes on: its first windows so far stand before those of this batch.
            prints, group = np.concatenate([seen[0], prints]), np.concatenate([np.zeros(len(seen[0]), np.uint64), group])
            doc, place = np.concatenate([seen[1], doc]), np.concatenate([seen[2], place])
        # There are at most 2**16 groups here, so group and print fit one number.
        repeat = _later(prints | group << np.uint64(8 * _PRINT), doc, place)
        final = np.flatnonzero(group == group[-1])
        final = final[np.unique(prints[final], return_index=True)[1]]
        seen = prints[final], doc[final], place[final]
        repeat = repeat[len(repeat) - len(row) :]
        last = prefix[-1]
        at = np.flatnonzero(repeat)
        row = row[at]
        if len(at):
            opens = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(row) > 0)]))
            lead = row[opens]
            yield _rows(prefix[lead], doc_id[lead], start[lead] + offset[at[opens]], np.diff(np.append(opens, len(at))), None)


def suffix_groups(texts: DataFrame, window: int = 20, prefix: int = 8, most_windows: int = 2_000_000) -> DataFrame:
    """Spans of windows by the prefix that groups them; ``prints`` is null where a span is known to repeat."""
    return texts.mapInArrow(_suffix_groups(fitting_prefixes(texts, window, prefix, most_windows)), _SPAN)


def repeated_spans(documents: DataFrame, window: int = 20, prefix: int = 8, most_windows: int = 2_000_000) -> DataFrame:
    """doc_id, start and windows: runs of windows that occur earlier, in a smaller doc_id or further up.

    A task holds up to ``most_windows`` distinct windows at once, at about 100 bytes each.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    return (
        suffix_groups(texts, window, prefix, most_windows)
        .repartition("prefix")
        .sortWithinPartitions("prefix", "doc_id", "start")
        .mapInArrow(_repeats, _SPAN)
        .select("doc_id", "start", "windows")
    )


def _cut(window: int):
    """A column function that removes the words under repeated windows from a text."""

    @F.arrow_udf("text string, n_words bigint, n_removed bigint")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            rows = []
            for value, text, own in zip(texts, texts_of(texts), spans, strict=True):
                words = [] if not own.is_valid else _WORD.findall(text)
                if not words:
                    rows.append((value.as_py(), word_count(text), 0))
                    continue
                edges = np.zeros(len(words) + 1, np.int64)
                for span in own.as_py():
                    edges[span["start"]] += 1
                    edges[span["start"] + span["windows"] + window - 1] -= 1
                kept = np.cumsum(edges)[:-1] == 0
                left = b"".join(word for word, keep in zip(words, kept, strict=True) if keep)
                rows.append((left.decode(), len(words), int(len(words) - kept.sum())))
            text, n_words, n_removed = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [pa.array(text, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            yield pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])

    return cut


def remove_repeats(documents: DataFrame, window: int = 20, most_windows: int = 2_000_000) -> DataFrame:
    """Documents without the words of windows that occur earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or further up in the same one.  Windows
    are judged on the texts as they came.  Returns doc_id, text, n_words (before) and n_removed; other columns
    are left out.  White space after a removed word goes with it.  A null text stays null and has no words.
    Rows without a doc_id are kept as they are and compared with nothing; rows
    that repeat a doc_id are the same document, and lose the same places.
    """
    spans = repeated_spans(documents, window, most_windows=most_windows)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    cut = _cut(window)(F.col("text"), F.col("spans"))
    return texts.join(spans, "doc_id", "left").select("doc_id", cut.alias("cut")).select("doc_id", "cut.*")
