"""Toxic texts by character n-grams scaled with naive Bayes log-count ratios.

A text's features are the character n-grams that occur in it.  Each feature
counts as its naive Bayes log-count ratio: how much more often toxic training
texts contain it than others.  A logistic regression over these scaled
features gives the score.  Only labelled texts decide what is toxic; no word
list is built in.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLICE = 1 << 18


@dataclass(frozen=True)
class Training:
    """How the classifier is fitted.

    ``per_label``: most training texts of each label, taken in order of a hash of their ids, and
    ``most_chars``: the longest of them.  They and their n-grams are all that the driver holds.  Every text is scored, whatever its length.
    ``bits``: n-grams are hashed to 2**bits numbers.  ``features``: n-grams kept, by how
    well their presence tells the labels apart.  ``ridge``: penalty on squared weights.
    """

    lengths: tuple[int, ...] = (4, 5, 6)
    per_label: int = 2000
    most_chars: int = 200_000
    bits: int = 20
    features: int = 5000
    least_texts: int = 3
    ridge: float = 10.0
    steps: int = 300


def ngrams(texts: list[str | None], how: Training, table: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Which hashed character n-grams each text has: text numbers and n-grams, with repeats.

    Texts are lower-cased and their white space is folded.  With a ``table``, only n-grams that it marks are returned.
    """
    longest = max(how.lengths)
    spaced = [" " + " ".join((text or "").lower().split()) + " " for text in texts]
    ends = np.cumsum([len(x) for x in spaced])
    whole = "".join(spaced)
    for at in range(0, len(whole), _SLICE):
        codes = np.frombuffer(whole[at : at + _SLICE + longest - 1].encode("utf-32-le", "surrogatepass"), np.uint32)
        value = np.zeros(len(codes), np.uint32)
        for n in range(1, min(longest, len(codes)) + 1):
            value = value[: len(codes) - n + 1] * np.uint32(0x01000193)
            value += codes[n - 1 :]
            if n in how.lengths:
                grams = value ^ (value >> np.uint32(15))
                grams *= np.uint32(0x2C1B3C6D)
                grams >>= np.uint32(32 - how.bits)
                grams = grams[:_SLICE]
                starts = np.arange(len(grams)) if table is None else np.flatnonzero(table[grams])
                text = np.searchsorted(ends, at + starts, "right")
                inside = at + starts + n <= ends[text]
                yield text[inside], grams[starts[inside]]


def features(texts: list[str | None], how: Training, table: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, as text numbers and n-grams."""
    pairs = [np.unique(text.astype(np.int64) << how.bits | grams) for text, grams in ngrams(texts, how, table)]
    pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *pairs]))
    return pairs >> how.bits, pairs & ((1 << how.bits) - 1)


@dataclass
class Classifier:
    weights: np.ndarray
    bias: float
    how: Training

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Chance that each text is toxic; null counts as empty."""
        text, grams = features(texts, self.how, self.weights != 0)
        total = self.bias + np.bincount(text, self.weights[grams], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit(rows: Iterable[tuple[str | None, int]], how: Training) -> Classifier:
    """Fit the classifier on (text, label) rows, label 1 for toxic."""
    rows = list(rows)
    labels = np.array([label for _, label in rows], np.float64)
    size = 1 << how.bits
    if not 0 < labels.sum() < len(labels):
        return Classifier(np.zeros(size, np.float32), 20.0 if len(labels) and labels[0] else -20.0, how)

    texts = [text for text, _ in rows]
    counts = np.zeros((2, size))
    for text, label in rows:
        present = np.zeros(size, bool)
        for _, grams in ngrams([text], how):
            present[grams] = True
        counts[int(label)] += present
    clean, toxic = counts + 1
    ratio = np.log(toxic / toxic.sum()) - np.log(clean / clean.sum())
    # Difference of the two shares of texts, in standard errors, ranks the features.
    n_clean, n_toxic = len(labels) - labels.sum(), labels.sum()
    share = counts.sum(axis=0) / len(labels)
    error = np.sqrt(share * (1 - share) * (1 / n_clean + 1 / n_toxic)) + 1e-9
    telling = np.abs(counts[1] / n_toxic - counts[0] / n_clean) / error
    telling[counts.sum(axis=0) < how.least_texts] = 0
    kept = np.flatnonzero(telling >= max(2.0, np.partition(telling, -how.features)[-how.features]))
    place = np.full(size, -1)
    place[kept] = np.arange(len(kept))

    of_row, grams = features(texts, how, place >= 0)
    columns = place[grams]
    scaled = ratio[kept][columns]
    balance = np.where(labels == 1, 0.5 / n_toxic, 0.5 / n_clean) * len(labels)
    weights, bias = np.zeros(len(kept)), 0.0
    memory, rate = np.zeros(len(kept) + 1), 0.5
    for _ in range(how.steps):
        margin = bias + np.bincount(of_row, scaled * weights[columns], len(rows))
        error = balance * (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - labels)
        slope = np.bincount(columns, scaled * error[of_row], len(kept)) + how.ridge * weights
        slope = np.append(slope, error.sum())
        memory += slope**2
        step = rate * slope / (np.sqrt(memory) + 1e-9)
        weights, bias = weights - step[:-1], bias - step[-1]
    dense = np.zeros(size, np.float32)
    dense[kept] = ratio[kept] * weights
    return Classifier(dense, float(bias), how)


def train(documents: DataFrame, labels: DataFrame, how: Training | None = None) -> Classifier:
    """Fit on the labelled documents, at most ``per_label`` of each label.

    ``documents`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; other
    values and nulls are left out).  A doc_id labelled twice counts as toxic if any label says so.
    """
    how = how or Training()
    truth = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    of_label = [truth.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(how.per_label) for k in (0, 1)]
    # At most twice per_label ids, so they can go to every task; texts stay where they are.
    chosen = F.broadcast(of_label[0].unionByName(of_label[1]))
    texts = documents.select("doc_id", "text").where(F.coalesce(F.length("text"), F.lit(0)) <= how.most_chars)
    rows = texts.join(chosen, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.max("label").alias("label")).collect()
    return fit([(row.text, row.label) for row in sorted(rows, key=lambda row: row.doc_id)], how)


def toxicity(text: Column, classifier: Classifier) -> Column:
    """The score of each text, from 0 to 1."""
    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast(classifier)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for batch in texts:
            found = [known.scores(batch[at : at + 500].to_pylist()) for at in range(0, len(batch), 500)]
            yield pa.array(np.concatenate([np.zeros(0), *found]))

    return score(text)
