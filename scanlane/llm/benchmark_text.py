"""Find benchmark passages in documents by Wu-Manber search over words.

Every run of ``window`` words of a benchmark item is a search string.  A shift
table over blocks of words says how far the search may jump: if the block under the
cursor ends no search string, the places until the next possible end are skipped.
Otherwise the block's bucket names the few strings that end with it, and comparing
their words settles the match.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlane.llm.words import pieces, texts_of
from scanlane.sources.lake import materialize

_LETTERS = {*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)}
#: Lower-cases A-Z; ASCII characters that are neither letters nor digits become spaces.
_FOLD = bytes(ord(chr(b).lower()) if b < 0x80 and b in _LETTERS else b if b in _LETTERS else 0x20 for b in range(256))
_BLOCK = 3

FOUND = "struct<n_words:bigint,spans:array<struct<first:bigint,after:bigint>>,items:array<string>>"


class Strings:
    """Search strings of one length, in words."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.block = min(_BLOCK, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: defaultdict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)

    def add(self, words: tuple[bytes, ...], item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            block, jump = words[end - self.block : end], self.length - end
            self.shift[block] = min(jump, self.shift.get(block, jump))
        owners = self.buckets[words[-self.block :]].setdefault(words, set())
        if item is not None:
            owners.add(item)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """First word of each occurrence, and the items that it belongs to."""
        end, size, block, shift = self.length, len(words), self.block, self.shift
        farthest = self.length - block + 1
        while end <= size:
            under = tuple(words[end - block : end])
            jump = shift.get(under, farthest)
            if jump:
                end += jump
                continue
            owners = self.buckets[under].get(tuple(words[end - self.length : end]))
            if owners is not None:
                yield end - self.length, owners
            end += 1


def search_strings(items: list[tuple[str | None, str | None]], window: int) -> list[Strings]:
    """Search strings of (item, text) rows by length; an item shorter than the window is one string."""
    by_length: dict[int, Strings] = {}
    for item, text in items:
        words = (text or "").encode().translate(_FOLD).split()
        length = min(window, len(words))
        if length:
            strings = by_length.setdefault(length, Strings(length))
            for first in range(len(words) - length + 1):
                strings.add(tuple(words[first : first + length]), item)
    return list(by_length.values())


def search(text: bytes, strings: list[Strings]) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, merged spans of words in any occurrence, and items that occur."""
    keep = max((x.length for x in strings), default=1) - 1
    words: list[bytes] = []
    n_words, hits, items = 0, [], set()
    for piece in pieces(text.translate(_FOLD)):
        words = words[len(words) - min(keep, len(words)) :]
        first = n_words - len(words)
        words += piece.split()
        n_words = first + len(words)
        for own in strings:
            for at, owners in own.search(words):
                hits.append((first + at, first + at + own.length))
                items |= owners
    return n_words, _merged(hits), items


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, after in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(after, merged[-1][1]))
        else:
            merged.append((first, after))
    return merged


def _item_blocks(benchmark: DataFrame, most_chars: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark in blocks of bounded size, one at a time."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if block and size + len(row.text or "") > most_chars:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text or "")
    yield block


def find_benchmark_text(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, most_chars: int = 2_000_000, found: str = "found"
) -> DataFrame:
    """Add a struct ``found`` to each document: n_words, spans of words in benchmark passages, and the items' ids.

    Letters A-Z are folded, and words are runs of ASCII letters, digits and anything beyond ASCII.
    ``benchmark`` has item_id and text.  It is sent to all tasks in blocks of at most
    ``most_chars`` characters (or one longer item), with one pass over the documents for each; the search tables take about 130 bytes a character in every Python worker.
    Null and empty texts have no words.  Items without an id are searched but not listed.  Rows are judged one by one, so repeated
    rows each get their result; other columns stay, but one named as ``found`` is replaced.
    """
    context = documents.sparkSession.sparkContext
    documents = documents.withColumn(found, F.lit(None).cast(FOUND))
    for number, block in enumerate(_item_blocks(benchmark, most_chars)):
        if number:
            documents = materialize(documents)
        shared = context.broadcast(block)
        documents = documents.withColumn(found, _search_with(shared, window)(F.col("text"), F.col(found)))
    return documents


def _search_with(shared, window: int):
    @F.arrow_udf(FOUND)
    def look(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        strings = search_strings(shared.value, window)
        for texts, before in batches:
            rows = []
            for text, known in zip(texts_of(texts), before, strict=True):
                n_words, spans, items = search(text, strings)
                if known.is_valid:
                    spans = _merged(spans + [(x["first"], x["after"]) for x in known["spans"].as_py()])
                    items |= set(known["items"].as_py())
                rows.append({"n_words": n_words, "spans": [{"first": a, "after": b} for a, b in spans], "items": sorted(items)})
            span = pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())]))
            yield pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", span), ("items", pa.list_(pa.string()))]))

    return look
