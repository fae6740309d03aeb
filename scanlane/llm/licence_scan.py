"""Name the licence families that documents state, by a trained paragraph classifier.

Wrapped lines are joined into paragraphs, and of a paragraph only the stretches around words
such as "licensed" or "permission" are judged.  A logistic regression over a stretch's word n-grams (one to three
words) names its licence family, an ``unknown`` licence, or none.  Its confidence is calibrated on
held-out paragraphs.  A named family counts only if the stretch also holds enough of what sets one of that family's notices
apart from others; else the licence is unknown.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

FOUND = "array<struct<line:bigint,family:string,probability:double,overlap:double>>"
UNKNOWN, NONE = "unknown", "none"
_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
_CUE = re.compile(r"licen[cs]|spdx|permission|permitted|redistribut|public domain|waive|unlicen", re.IGNORECASE)
_AROUND = 12  # words judged before and after a cue
#: Comment signs before a line's text.
_MARGIN = re.compile(r"^[\s#*/;%>|-]*")
_ENDS = re.compile(r"[.!?:]\W*$")
#: Stands for every word that occurs in no notice.
_OTHER = "*"

#: Names of each licence family, as notices give them.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0", "Apache 2.0 License"],
    "MIT": ["MIT License", "MIT"],
    "BSD": ["BSD 3-Clause License", "BSD 2-Clause License", "BSD License", "BSD-3-Clause", "BSD-2-Clause", "BSD-style license"],
    "ISC": ["ISC License", "ISC"],
    "Zlib": ["zlib License", "zlib/libpng License", "Zlib"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License", "BSL-1.0"],
    "GPL": ["GNU General Public License, version 3", "GNU General Public License v2.0", "GNU GPL", "GPL v2", "GPLv3", "GPL-3.0-or-later", "GPL-2.0-only"],
    "LGPL": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License", "LGPL", "LGPLv3", "LGPL-2.1-or-later"],
    "AGPL": ["GNU Affero General Public License, version 3", "GNU Affero General Public License", "AGPL", "AGPLv3", "AGPL-3.0-only"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL-2.0", "MPL 2.0"],
    "EPL": ["Eclipse Public License 2.0", "Eclipse Public License v1.0", "EPL-2.0", "EPL-1.0"],
    "EUPL": ["European Union Public Licence 1.2", "European Union Public License", "EUPL-1.2", "EUPL"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License", "Artistic-2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License", "OFL-1.1"],
    "Unlicense": ["Unlicense", "The Unlicense"],
    "WTFPL": ["WTFPL", "Do What The Fuck You Want To Public License"],
    "CC0": ["CC0 1.0 Universal", "CC0-1.0", "CC0", "Creative Commons Zero"],
    "CC-BY": ["Creative Commons Attribution 4.0 International License", "Creative Commons Attribution License", "CC BY 4.0", "CC-BY-3.0", "CC BY"],
    "CC-BY-SA": ["Creative Commons Attribution-ShareAlike 4.0 International License", "Creative Commons Attribution-ShareAlike License", "CC BY-SA 4.0", "CC-BY-SA-3.0"],
    "CC-BY-NC": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0", "CC BY-NC-SA 4.0", "CC BY-NC-ND 4.0", "CC-BY-NC-4.0"],
}
#: Sentences of licence texts and notices that tell the family without its name.
SENTENCES = {
    "Apache-2.0": ["you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"],
    "BSL-1.0": ["to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"],
    "GPL": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "LGPL": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "AGPL": ["you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
}
#: How notices state a licence by name.
FRAMES = [
    "{}", "License: {}", "Licence: {}", "SPDX-License-Identifier: {}", "Licensed under the {}.", "Licensed under {}.", "Released under the {}.",
    "This work is licensed under the {}.", "This work is licensed under a {}.", "This project is licensed under the terms of the {}, see the LICENSE file for details.",
    "Distributed under the {}.", "Text is available under the {}.", "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "made available under the terms of the {}", "license = \"{}\"",
]
#: Ordinary phrases with the same words.
HARMLESS = [
    "a driving licence", "his licence to drive", "the license plate of the car", "poetic licence", "a licensed pilot", "the licence fee", "without permission",
    "asked for permission to leave", "with the permission of the author", "permission denied", "permission to enter the building", "is not permitted here",
    "smoking is permitted", "he waived his right", "waived the fee", "lost her license", "the license expired", "a fishing license", "licensed under",
    "redistribution of income", "redistribute the wealth", "check file permissions", "the pub has a licence", "license agreement talks", "the licence of a poet, free of charge",
]


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _grams(words: list[str]) -> set[tuple[str, ...]]:
    grams = {tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}
    return {gram for gram in grams if set(gram) != {_OTHER}}


def _templates(family: str) -> list[list[str]]:
    """A family's names, and its sentences in overlapping parts of up to twelve words."""
    found = [_words(name) for name in NAMES[family]]
    for words in map(_words, SENTENCES.get(family, [])):
        found += [words[at : at + 12] for at in range(0, max(1, len(words) - 8), 4)]
    return found


def example_paragraphs(per_family: int = 120, seed: int = 0) -> list[tuple[list[str], str]]:
    """Training paragraphs made up from names, sentences and frames, with other words around them.

    Unknown licences have made-up names, partly of words that other names use.
    """
    draw = random.Random(seed)
    parts = sorted({word for names in NAMES.values() for name in names for word in _words(name)} - {"mit", "isc", "zlib", "wtfpl", "unlicense"})
    plain = sorted({word for frame in FRAMES for word in _words(frame)} - {"license", "licence", "licensed"})

    def around(words: list[str]) -> list[str]:
        before, after = ([draw.choice([_OTHER, _OTHER, draw.choice(plain)]) for _ in range(draw.randint(0, _AROUND))] for _ in range(2))
        return before + words + after if draw.random() < 0.7 else words

    found = []
    for family, names in NAMES.items():
        for _ in range(per_family):
            if family in SENTENCES and draw.random() < 0.4:
                words = _words(draw.choice(SENTENCES[family]))
                first = draw.randint(0, max(0, len(words) - 12))
                words = words[first : first + draw.randint(12, 30)]
            else:
                words = _words(draw.choice(FRAMES).format(draw.choice(names)))
            found.append((around(words), family))
    for _ in range(6 * per_family):
        name = [_OTHER] * draw.randint(1, 3) + draw.choice([[], [draw.choice(parts)], ["public"], ["general", "public"], ["software"], ["community"]])
        name += draw.choice([["license"], ["licence"], ["license", draw.choice(["1.0", "2.0", "3.0", "version"])]])
        found.append((around(_words(draw.choice(FRAMES[1:]).format("0")[:-1].replace("0", "")) + name), UNKNOWN))
        found.append((around(_words(draw.choice(HARMLESS))), NONE))
    draw.shuffle(found)
    return found


@dataclass
class Licences:
    """The fitted classifier: known words, n-gram numbers, their weights by family, and what a paragraph must reach."""

    families: list[str]
    words: frozenset[str]
    numbers: dict[tuple[str, ...], int]
    weights: np.ndarray
    bias: np.ndarray
    heat: float
    templates: dict[str, list[dict[tuple[str, ...], float]]]
    least_probability: float
    least_overlap: float

    def overlap(self, grams: set[tuple[str, ...]], family: str) -> float:
        """Largest share of a template in the paragraph; words that many families use count little."""
        shares = (sum(w for gram, w in own.items() if gram in grams) / sum(own.values()) for own in self.templates[family])
        return max(shares, default=0.0)

    def judge(self, words: list[str]) -> tuple[str, float, float] | None:
        """Family, probability and overlap of a paragraph that states a licence, else None."""
        grams = _grams([word if word in self.words else _OTHER for word in words])
        known = [self.numbers[gram] for gram in grams if gram in self.numbers]
        chances = _softmax((self.bias + self.weights[known].sum(axis=0))[None] / self.heat)[0]
        best = int(chances[:-2].argmax())
        family, chance = self.families[best], float(chances[best])
        if chance >= self.least_probability and (overlap := self.overlap(grams, family)) >= self.least_overlap:
            return family, chance, overlap
        stated = 1 - float(chances[-1])
        return (UNKNOWN, stated, 0.0) if stated >= self.least_probability else None


def _softmax(margins: np.ndarray) -> np.ndarray:
    odds = np.exp(margins - margins.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _weighted_templates() -> dict[str, list[dict[tuple[str, ...], float]]]:
    """Each template's words and word pairs, weighted by how few families use them."""
    own = {family: [{g for g in _grams(words) if len(g) < 3} for words in _templates(family)] for family in NAMES}
    users = Counter(gram for sets in own.values() for gram in set().union(*sets))
    return {family: [{gram: math.log(len(own) / users[gram]) for gram in grams} for grams in sets] for family, sets in own.items()}


def train(least_probability: float = 0.6, least_overlap: float = 0.6, least_count: int = 4, steps: int = 150, seed: int = 0) -> Licences:
    """Fit the classifier on made-up examples; a fifth of them calibrates its confidence."""
    examples = example_paragraphs(seed=seed)
    families = [*NAMES, UNKNOWN, NONE]
    counts = Counter(gram for words, _ in examples for gram in _grams(words))
    numbers = {gram: i for i, gram in enumerate(sorted(gram for gram, n in counts.items() if n >= least_count))}
    own = [[numbers[gram] for gram in _grams(words) if gram in numbers] for words, _ in examples]
    rows, columns = np.repeat(np.arange(len(own)), [len(x) for x in own]), np.concatenate(own).astype(np.int64)
    truth = np.array([families.index(family) for _, family in examples])
    aim = np.eye(len(families), dtype=np.float32)[truth]
    held = len(examples) // 5
    fitted = rows >= held
    by_gram = np.argsort(columns[fitted], kind="stable")
    examples_of, grams_of = rows[fitted][by_gram], columns[fitted][by_gram]
    present, first_of_gram = np.unique(grams_of, return_index=True)
    first_of_row = np.searchsorted(rows, np.arange(len(own)))
    weights, bias = np.zeros((len(numbers), len(families)), np.float32), np.zeros(len(families), np.float32)
    squares = np.full_like(weights, 1e-8)
    for _ in range(steps):
        error = _softmax(np.add.reduceat(weights[columns], first_of_row) + bias) - aim
        error[:held] = 0
        slope = 1e-4 * weights
        slope[present] += np.add.reduceat(error[examples_of], first_of_gram) / (len(own) - held)
        squares += slope**2
        weights -= 0.2 * slope / np.sqrt(squares)
        bias -= error.sum(axis=0) / (len(own) - held)
    margins = (np.add.reduceat(weights[columns], first_of_row) + bias)[:held]
    loss = {heat: -np.log(_softmax(margins / heat)[np.arange(held), truth[:held]] + 1e-12).mean() for heat in np.geomspace(0.2, 5, 33)}
    words = frozenset(word for gram in numbers for word in gram) - {_OTHER}
    return Licences(families, words, numbers, weights, bias, min(loss, key=loss.get), _weighted_templates(), least_probability, least_overlap)


def paragraphs(text: str) -> Iterator[tuple[int, str]]:
    """First line's number and text of each paragraph: lines up to one that ends a sentence, or to an empty one."""
    first, own = 0, []
    for number, line in enumerate(text.split("\n")):
        line = line[_MARGIN.match(line).end() :]
        if own and not line:
            yield first, "\n".join(own)
            own = []
        if line:
            first = first if own else number
            own.append(line)
            if _ENDS.search(line[-8:]):
                yield first, "\n".join(own)
                own = []
    if own:
        yield first, "\n".join(own)


def stretches(paragraph: str) -> Iterator[tuple[int, list[str]]]:
    """Lines before, and words, of each part of a paragraph that lies around cues."""
    spans: list[list[int]] = []
    words = [match.span() for match in _WORD.finditer(paragraph.lower())]
    starts = [first for first, _ in words]
    cues = np.searchsorted(starts, [match.start() for match in _CUE.finditer(paragraph)], side="right") - 1
    for cue in cues.tolist():
        if spans and cue - spans[-1][1] <= _AROUND:
            spans[-1][1] = cue
        else:
            spans.append([cue, cue])
    for first, last in spans:
        own = words[max(0, first - _AROUND) : last + _AROUND + 1]
        yield paragraph.count("\n", 0, own[0][0]), [paragraph[a:b].lower() for a, b in own]


def scan(text: str, licences: Licences) -> list[dict]:
    """Every licence statement: the number of its first line from 0, family, probability and overlap."""
    if not _CUE.search(text):
        return []
    near = ((line + skipped, licences.judge(words)) for line, own in paragraphs(text) if _CUE.search(own) for skipped, words in stretches(own))
    return [{"line": line, "family": x[0], "probability": x[1], "overlap": x[2]} for line, x in near if x]


def find_licences(text: Column, licences: Licences) -> Column:
    """Licence statements in each text, read whole however long; one of no known family is ``unknown``.

    Null and empty texts have none.  Rows are judged one by one, so repeated rows get equal results, and an empty table gives none.
    """
    shared = SparkSession.active().sparkContext.broadcast(licences)

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("line", pa.int64()), ("family", pa.string()), ("probability", pa.float64()), ("overlap", pa.float64())])
        for texts in batches:
            yield pa.array([scan(x.as_py() or "", shared.value) for x in texts], pa.list_(kind))

    return find(text)
