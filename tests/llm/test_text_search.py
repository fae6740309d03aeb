"""Benchmark search, repeated passages and near copies against plain versions."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from scanlane.llm import benchmark_text, repeated_text
from scanlane.llm.near_duplicates import Similarity, near_duplicates

from .conftest import ODD_TEXTS, documents, made_up_texts

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def folded(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain_overlap(text, items, size=10):
    words = LETTERS.findall(folded(text))
    hit, found = set(), set()
    for item, other in items:
        strings = LETTERS.findall(folded(other))
        length = min(size, len(strings))
        windows = {tuple(strings[i : i + length]) for i in range(len(strings) - length + 1)} if length else set()
        for i in range(len(words) - length + 1):
            if length and tuple(words[i : i + length]) in windows:
                hit.update(range(i, i + length))
                if item is not None:
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("most_chars", [10**6, 900])
def test_benchmark_passages(spark, corpus, most_chars):
    texts = [text for _, text in corpus]
    items = [(i, " ".join((texts[i] or "").split()[3:40]).upper() + "!") for i in range(0, 60, 4)]
    items += [(100, "one"), (101, None), (102, ""), (103, "b. a"), (None, texts[5]), (0, texts[9]), (8, items[2][1])]
    found = benchmark_text.find_benchmark_text(
        documents(spark, corpus + corpus[:3]), spark.createDataFrame(items, "item_id int, text string"), most_chars=most_chars
    )
    got = {}
    for row in found.collect():
        covered = sum(x.after - x.first for x in row.found["spans"])
        got.setdefault(row.doc_id, []).append((row.found.n_words, covered, row.found["items"]))
    assert {k: len(v) for k, v in got.items()} == {i: 2 if i < 3 else 1 for i, _ in corpus}
    for doc_id, text in corpus:
        assert got[doc_id][0] == plain_overlap(text, items), doc_id
    assert set(found.columns) == {"doc_id", "text", "source", "n_chars", "spans", "row", "found"}


def test_long_text_is_searched_across_pieces():
    passage = [f"w{i}" for i in range(12)]
    text = ("filler " * 149_700 + " ".join(passage) + " filler" * 200_000).encode()
    strings = benchmark_text.search_strings([("7", " ".join(passage))], 10)
    n_words, spans, items = benchmark_text.search(text, strings)
    assert (n_words, spans, items) == (349_712, [(149_700, 149_712)], {"7"})


def plain_without_repeats(rows, size=20):
    words = {doc_id: SPACED.findall(text or "") for doc_id, text in rows}
    seen, kept = set(), {}
    for doc_id in sorted(words):
        own, gone = words[doc_id], set()
        for i in range(len(own) - size + 1):
            window = tuple(own[i : i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        kept[doc_id] = (len(own), len(gone), [w for i, w in enumerate(own) if i not in gone])
    return kept


@pytest.mark.parametrize("most_windows", [2_000_000, 300, 1])
def test_repeated_passages(spark, corpus, most_windows):
    left = repeated_text.remove_repeats(documents(spark, corpus), most_windows=most_windows)
    got = {row.doc_id: (row.n_words, row.n_removed, SPACED.findall(row.text or "")) for row in left.collect()}
    wanted = plain_without_repeats(corpus)
    assert got == wanted
    assert sum(removed > 0 for _, removed, _ in wanted.values()) > 50


def test_common_phrase_is_split_into_groups_that_fit(spark):
    """A phrase in a third of all documents, with other words around it each time."""
    draw = random.Random(6)
    phrase = [f"common{i}" for i in range(19)]
    rows = []
    for doc_id in range(900):
        words = [f"w{draw.randrange(10**6)}" for _ in range(60)]
        if doc_id % 3 == 0:
            words[30:30] = phrase
        rows.append((doc_id, " ".join(words)))
    rows += [(900 + i, rows[3 * i][1]) for i in range(20)]
    texts = documents(spark, rows).select("doc_id", "text")

    def largest(most):
        groups = repeated_text.suffix_groups(texts, most_windows=most).where("prints IS NOT NULL").groupBy("prefix")
        return groups.agg(F.sum("windows").alias("windows")).agg(F.max("windows")).first()[0]

    assert largest(10**6) > 1000
    assert largest(200) <= 200
    got = {row.doc_id: row.n_removed for row in repeated_text.remove_repeats(texts, most_windows=200).collect()}
    assert got == {doc_id: removed for doc_id, (_, removed, _) in plain_without_repeats(rows).items()}


def test_repeats_without_id_or_with_equal_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text), (1, text), (1, text), (2, text), (3, "other " + text)]
    got = sorted((row.doc_id or 0, row.n_removed) for row in repeated_text.remove_repeats(documents(spark, rows)).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, 30), (3, 30)]


def plain_groups(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        words = SPACED.findall(folded(text))
        length = min(size, len(words))
        sets[doc_id] = {tuple(words[i : i + length]) for i in range(len(words) - length + 1)} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if v == old else v for k, v in group.items()}
    return {doc_id: (len(sets[doc_id]), group[doc_id], group[doc_id] == doc_id) for doc_id in sets}


@pytest.mark.parametrize("like", [Similarity(3, 85), Similarity(), Similarity(3, 85, group_shingles=2000)])
def test_near_copies(spark, like):
    rows = list(enumerate(made_up_texts(250, seed=3) + ODD_TEXTS))
    wanted = plain_groups(rows, like.shingle_words, like.percent)
    got = near_duplicates(documents(spark, rows), like)
    assert {row.doc_id: tuple(row)[1:] for row in got.collect()} == wanted
    assert sum(not kept for _, _, kept in wanted.values()) > 50


def test_short_notices_with_a_common_phrase(spark):
    """Notices that share most words, but only some of them enough."""
    draw = random.Random(5)
    phrase = " ".join(f"common{i}" for i in range(30))
    texts = [f"{phrase} " + " ".join(f"own{draw.randrange(900)}" for _ in range(draw.randint(3, 9))) for _ in range(150)]
    texts += [text + " end" * draw.randint(1, 2) for text in texts[:40]]
    like = Similarity(3, 85)
    wanted = plain_groups(list(enumerate(texts)), 3, 85)
    assert {row.doc_id: tuple(row)[1:] for row in near_duplicates(documents(spark, list(enumerate(texts))), like).collect()} == wanted
    assert 30 < sum(not kept for _, _, kept in wanted.values()) < 150


def test_empty_tables(spark):
    none = documents(spark, [(1, "a b c")]).where("doc_id = 2")
    benchmark = none.select(F.col("doc_id").alias("item_id"), "text")
    assert near_duplicates(none).count() == 0
    assert repeated_text.remove_repeats(none).count() == 0
    assert benchmark_text.find_benchmark_text(none, benchmark).count() == 0
    (row,) = benchmark_text.find_benchmark_text(documents(spark, [(1, "a b c")]), benchmark).collect()
    assert (row.found.n_words, row.found["spans"]) == (3, [])
