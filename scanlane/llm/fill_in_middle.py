"""Turn documents into fill-in-the-middle examples: a model sees what stands before and after a gap, then the gap.

Where a text is cut is drawn in units (code points, words, lines), but text is sliced by code points.  A skip
list over the text's units translates one into the other without walking through all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

_STRIDE = 32


class SkipList:
    """The units of a text in lanes: a step in one lane spans 32 steps of the lane below.

    Every step carries how many units and how many code points it passes.  The lowest lane passes one unit a step.
    """

    def __init__(self, lengths: np.ndarray):
        """``lengths`` has the code points of each unit, in order."""
        self.units = len(lengths)
        self.lanes = [(np.broadcast_to(np.int64(1), len(lengths)), lengths)]
        while len(self.lanes[-1][0]) > _STRIDE:
            starts = np.arange(0, len(self.lanes[-1][0]), _STRIDE)
            units, points = (np.add.reduceat(widths, starts, dtype=np.int64) for widths in self.lanes[-1])
            self.lanes.append((units, points))

    def code_points_before(self, rank: int) -> int:
        """How many code points the first ``rank`` units have."""
        step = points = passed = 0
        for unit_widths, point_widths in reversed(self.lanes):
            step *= _STRIDE
            while step < len(unit_widths) and passed + unit_widths[step] <= rank:
                passed += int(unit_widths[step])
                points += int(point_widths[step])
                step += 1
        return points


@dataclass(frozen=True)
class Gaps:
    """How examples are made.

    ``unit`` is a pattern whose matches, from left to right, are the units that texts are cut into; it has to cover the
    whole text (None: single code points).  ``percent`` of the texts get a gap, and ``suffix_first`` percent of these
    begin with their suffix.  The markers begin with ``<``, end with ``>`` and have neither inside.
    """

    unit: str | None = None
    percent: int = 90
    suffix_first: int = 20
    seed: int = 1
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle

    def __post_init__(self):
        if len(set(self.markers)) < 3 or not all(re.fullmatch("<[^<>]+>", x) for x in self.markers):
            raise ValueError("markers must differ and look like <name>")


def _lengths(text: str, unit: re.Pattern | None) -> np.ndarray:
    if unit is None:
        return np.broadcast_to(np.int64(1), len(text))
    lengths = np.fromiter((len(found[0]) for found in unit.finditer(text)), np.int64)
    if lengths.sum() != len(text):
        raise ValueError("the unit pattern must cover the whole text")
    return lengths


def cut(text: str, doc_id: int | None, gaps: Gaps, unit: re.Pattern | None = None) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, code points of prefix and middle, and the example made of one text."""
    lengths = _lengths(text, unit)
    n = len(lengths)
    draws = sha256(f"{gaps.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, gap, order = (int(draws[at : at + 8], 16) for at in (0, 8, 16, 24))
    if not text or gap % 100 >= gaps.percent or any(marker in text for marker in gaps.markers):
        return n, "plain", None, None, text
    units = SkipList(lengths)
    start, end = (units.code_points_before(rank) for rank in sorted((first % (n + 1), second % (n + 1))))
    before, after = gaps.prefix + text[:start], gaps.suffix + text[end:]
    form = "spm" if order % 100 < gaps.suffix_first else "psm"
    sides = after + before if form == "spm" else before + after
    return n, form, start, end - start, sides + gaps.middle + text[start:end]


_EXAMPLE = (
    StructType().add("n", LongType()).add("form", StringType()).add("prefix_chars", LongType()).add("middle_chars", LongType()).add("output", StringType())
)


def _cut_column(doc_id: Column, text: Column, gaps: Gaps) -> Column:
    @F.arrow_udf(_EXAMPLE)
    def examples(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        unit = re.compile(gaps.unit) if gaps.unit else None
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for ids, texts in batches:
            rows = (cut(text.as_py() or "", own.as_py(), gaps, unit) for own, text in zip(ids, texts, strict=True))
            columns = list(zip(*rows, strict=True)) or [()] * len(types)
            yield pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], _EXAMPLE.names)

    return examples(doc_id, text)


def fill_in_middle(documents: DataFrame, gaps: Gaps = Gaps()) -> DataFrame:
    """Add n, form, prefix_chars, middle_chars and output to every document.

    ``documents`` has doc_id and text; columns named like the new ones are replaced.  n counts the
    text's units.  The form is 'psm' (prefix, suffix, middle), 'spm' (suffix, prefix, middle) or
    'plain': the text as it is, for texts without a gap, empty ones and those that hold a marker.  Lengths are in code
    points, null if plain.  A null text is empty.  Cuts depend on the seed, doc_id and n alone, so repeated
    rows give equal examples; a null doc_id is drawn for as an empty one.  Each text is held whole in one task.
    """
    made = _cut_column(F.col("doc_id"), F.col("text"), gaps)
    kept = documents.drop(*_EXAMPLE.names)
    # The example is named apart from the columns that documents may have.
    name = "_" * (1 + max(map(len, kept.columns)))
    return kept.withColumn(name, made).select(*[F.col(f"`{c}`") for c in kept.columns], f"{name}.*")


def restored(output: Column, form: Column, gaps: Gaps = Gaps()) -> Column:
    """The text that an example was made of."""
    parts = F.split(output, "|".join(map(re.escape, gaps.markers)), -1)
    before = F.when(form == "psm", parts[1]).otherwise(parts[2])
    after = F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(before, parts[3], after))
