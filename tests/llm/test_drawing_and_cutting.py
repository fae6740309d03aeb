"""Exact copies, resampling towards a target and fill-in-the-middle examples, each against a plain version."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanlane.llm import exact_copies as copies_module
from scanlane.llm.exact_copies import exact_copies, without_copies
from scanlane.llm.fill_in_middle import Gaps, SkipList, fill_in_middle, restored
from scanlane.llm.jobs import run_exact_copies, run_fill_in_middle, run_target_resampling
from scanlane.llm.target_resampling import Features, crc32_of_slices, feature_buckets, resample

from .conftest import documents


def lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory):
    """A folder with the odd corpus, some of it in capitals, and benchmark items, one of them null."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = corpus + [(i + 1000, text.upper()) for i, text in corpus if text and i % 7 == 0] + [(2000 + i, "É many copies Z") for i in range(400)]
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    items = [("a", corpus[3][1]), ("b", None), ("c", "one two Three")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, rows, [text for _, text in items]


def test_copies_equal_grouping_by_text(spark, folder):
    path, rows, _ = folder
    groups: dict[str, list[int]] = {}
    for doc_id, text in rows:
        groups.setdefault(lower(text), []).append(doc_id)
    wanted = {i: (max(ids), len(ids), i == max(ids), digest(text)) for text, ids in groups.items() for i in ids}
    got = run_exact_copies(spark, path).collect()
    assert len(got) == len(rows)
    assert {row[0]: tuple(row[1:]) for row in got} == wanted


def test_groups_of_copies_may_cross_tasks(spark):
    """Groups over many small batches and several tasks, repeated rows, null ids and an empty table."""
    rows = [(i, "Same text") for i in range(3000)] + [(i, f"other {i % 50}") for i in range(3000, 3200)]
    rows += [(7, "twice"), (7, "twice"), (None, "twice"), (None, "alone"), (5000, None), (5001, "")]
    docs = documents(spark, rows)
    names = {"spark.sql.adaptive.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        got = exact_copies(docs).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert Counter((row.doc_id, row.text_sha256) for row in got) == Counter((i, digest(lower(text))) for i, text in rows)
    of = {text: [row for row in got if row.text_sha256 == digest(text)] for text in ("same text", "twice", "alone", "other 7", "")}
    assert {(row.keep_id, row.group_size, row.kept) for row in of["same text"] if row.doc_id} == {(0, 3000, False)}
    assert [sum(row.kept for row in rows) for rows in of.values()] == [1] * 5
    assert {(row.keep_id, row.group_size) for row in of["twice"]} == {(7, 3)}
    assert [tuple(row)[:4] for row in of["alone"]] == [(None, None, 1, True)]
    assert exact_copies(docs.where("doc_id < 0")).count() == 0
    left = without_copies(docs, "largest")
    assert left.columns == docs.columns
    assert sorted((lower(row.text), row.doc_id or 0) for row in left.collect())[:2] == [("", 5001), ("alone", 0)]
    assert left.count() == 54


def test_neighbours_are_compared_whole(monkeypatch, spark):
    """Texts with the same first characters stay apart, and so would texts whose digests collide."""
    monkeypatch.setattr(copies_module.F, "sha2", lambda column, bits: F.lit("collision"))
    docs = spark.createDataFrame([(i, "x" * 40 + str(i)) for i in range(5)], "doc_id bigint, text string").coalesce(1)
    assert {row.group_size for row in exact_copies(docs).collect()} == {1}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def plain_draw(rows, targets, most: int, buckets: int, percent: int, least: int, seed: int):
    def features(text):
        words = words_of(text)
        return [crc32(" ".join(words[i : i + n]).encode()) % buckets for n in range(1, most + 1) for i in range(len(words) - n + 1)]

    held = Counter(x for _, text in rows for x in features(text))
    wanted = Counter(x for text in targets for x in features(text))
    of_held, of_wanted = held.total() + buckets, wanted.total() + buckets
    scored = {}
    for doc_id, text in rows:
        own = features(text)
        gains = [math.floor(1000 * math.log((wanted[x] + 1) * of_held / ((held[x] + 1) * of_wanted))) for x in own]
        weight = sum(gains) // len(own) if own else 0
        chance = (int(digest(f"{seed}:{doc_id}")[:8], 16) + 0.5) / 4294967296
        scored[doc_id] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None]
    able = sorted((i for i, text in rows if len(words_of(text)) >= least), key=lambda i: (-scored[i][2], i))
    for rank, doc_id in enumerate(able[: len(able) * percent // 100], 1):
        scored[doc_id][3] = rank
    return {i: tuple(row) for i, row in scored.items()}


def test_resampling_equals_a_plain_draw(spark, folder):
    path, rows, targets = folder
    got = {row[0]: tuple(row[1:]) for row in run_target_resampling(spark, path).collect()}
    assert got == plain_draw(rows, targets, 1, 10_000, 10, 20, 2024)
    table, target = (spark.read.parquet(f"{path}/{name}.parquet") for name in ("documents", "benchmark"))
    drawn = resample(table, target, Features(3, 997), percent=50, least_words=2, seed=5)
    assert drawn.columns == [*table.columns, "n_words", "n_features", "weight", "score", "rank"]
    wanted = {i: row for i, row in plain_draw(rows, targets, 3, 997, 50, 2, 5).items() if row[3]}
    assert {row.doc_id: (row.n_features, row.weight, row.score, row.rank) for row in drawn.collect()} == wanted
    assert resample(table.where("doc_id < 0"), target).count() == 0
    assert resample(table, target.where("item_id = ''")).count() > 0
    odd = spark.createDataFrame([(None, "a " * 30), (None, "a " * 30), (1, None)], "doc_id bigint, text string")
    assert sorted(row.rank for row in resample(odd, target, percent=100).collect()) == [1, 2]


def test_crc_of_slices_of_any_length():
    data = np.frombuffer(np.random.default_rng(1).bytes(20_000), np.uint8)
    lengths = np.array([1, 2, 2, 3, 63, 64, 65, 66, 100, 127, 128, 129, 5000, 4097, 4096, 1])
    starts = np.arange(len(lengths)) * 7
    assert crc32_of_slices(data, starts, lengths).tolist() == [crc32(data[a : a + n].tobytes()) for a, n in zip(starts, lengths, strict=True)]
    assert [x.tolist() for x in feature_buckets([b"", b" -"], 2, 10)] == [[0, 0], [], []]


def test_skip_list_reaches_every_rank():
    lengths = np.random.default_rng(1).integers(0, 9, 3000)
    for size in (0, 1, 31, 32, 33, 1024, 1025, 3000):
        units = SkipList(lengths[:size])
        assert [units.code_points_before(rank) for rank in range(size + 1)] == [0, *np.cumsum(lengths[:size]).tolist()]


def test_examples_are_cut_as_drawn_and_restored(spark, folder):
    path, rows, _ = folder
    rows = [*rows, (9000, "has <P> inside"), (9001, "ends with <"), (9002, "<M"), (9003, "S>")]
    documents(spark, rows).write.parquet(f"{path}/more/documents.parquet")
    got = {row.doc_id: row for row in run_fill_in_middle(spark, f"{path}/more").collect()}
    assert len(got) == len(rows)
    forms = Counter()
    for doc_id, text in rows:
        text, row, draws = text or "", got[doc_id], digest(f"1:{doc_id}")
        h1, h2, h3, h4 = (int(draws[at : at + 8], 16) for at in (0, 8, 16, 24))
        a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            wanted = ("plain", None, None, text)
        elif h4 % 100 < 20:
            wanted = ("spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
        else:
            wanted = ("psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")
        assert tuple(row)[1:] == (len(text), *wanted[:3], digest(wanted[3]), digest(text))
        forms[row.form] += 1
    assert min(forms.values()) > 20


def test_cuts_between_words_and_lines(spark, corpus):
    docs = documents(spark, [*corpus, (None, "a b c"), (None, "a b c")])
    for pattern in (r"\s*\S+|\s+", r"[^\n]*\n|[^\n]+"):
        gaps = Gaps(unit=pattern, percent=100, suffix_first=50, prefix="<pre>", suffix="<post>", middle="<gap>")
        made = fill_in_middle(docs, gaps)
        assert made.columns == [*docs.columns, "n", "form", "prefix_chars", "middle_chars", "output"]
        for row in made.withColumn("back", restored(F.col("output"), F.col("form"), gaps)).collect():
            text = row.text or ""
            assert row.back == text and row.n == len(re.findall(pattern, text))
            if text:
                ends = {0, *(found.end() for found in re.finditer(pattern, text))}
                assert {row.prefix_chars, row.prefix_chars + row.middle_chars} <= ends
    assert fill_in_middle(docs.where("doc_id < 0")).count() == 0
    with pytest.raises(ValueError):
        Gaps(prefix="<S>")
