"""Recognise licence notices, alone in a paragraph or among other text.

A sparse logistic regression over a paragraph's words and word pairs tells the
licence families apart. It is trained on excerpts of each family's usual
wording, with words exchanged and left out, against paragraphs of the corpus
itself as an unknown class, and its probabilities are calibrated by temperature.
What it predicts is confirmed by comparing the paragraph with the family's
wording; words that set close relatives apart, such as "Lesser" or
"NonCommercial", must be there for the families that have them and for no
other. In a paragraph with other text, the same is done for each run of words
that agrees best with a family's wording.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import hashed_share, map_rows, read
from ledgerline.llm.toxicity import segments
from ledgerline.llm.words import WordHasher, windows

#: Usual wording of the notices of each family.
WORDING = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT license. See the LICENSE file in the project root for license information.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.",
        "SPDX-License-Identifier: MIT",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
        "SPDX-License-Identifier: GPL-2.0-only",
        "SPDX-License-Identifier: GPL-2.0-or-later",
        "SPDX-License-Identifier: GPL-3.0-only",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ],
    "CC-BY-ND": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
    ],
    "CC-BY-NC-SA": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-SA-4.0",
    ],
    "CC-BY-NC-ND": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-ND-4.0",
    ],
    "CC0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "This work is marked with CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "LGPL": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) "
        "any later version.",
        "SPDX-License-Identifier: LGPL-2.1-only",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version.",
        "SPDX-License-Identifier: AGPL-3.0-only",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "EPL": [
        "Licensed under the Eclipse Public License, Version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0/",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC",
    ],
}

#: Words that name each family.
NAMES = {"MIT": "mit", "Apache-2.0": "apache", "GPL": "gnu gpl", "BSD": "bsd", "MPL-2.0": "mozilla mpl", "CC-BY": "cc creative",
         "CC-BY-NC": "cc creative", "CC-BY-SA": "cc creative", "CC-BY-ND": "cc creative", "CC-BY-NC-SA": "cc creative",
         "CC-BY-NC-ND": "cc creative", "CC0": "cc0", "LGPL": "gnu lgpl", "AGPL": "gnu agpl", "EPL": "eclipse epl", "ISC": "isc"}

#: Words that tell relatives apart, with what they say. A notice of a family has
#: what FAMILY_TERMS lists for it and nothing else of this, but for its own name.
TERMS = {"noncommercial": "nc", "nc": "nc", "sharealike": "sa", "sa": "sa", "noderivatives": "nd", "noderivs": "nd", "nd": "nd",
         "lesser": "lesser", "lgpl": "lesser", "affero": "affero", "agpl": "affero", "apache": "apache", "bsd": "bsd",
         "mozilla": "mpl", "mpl": "mpl", "eclipse": "epl", "epl": "epl", "isc": "isc", "cc0": "cc0"}
FAMILY_TERMS = {"CC-BY-NC": {"nc"}, "CC-BY-SA": {"sa"}, "CC-BY-ND": {"nd"}, "CC-BY-NC-SA": {"nc", "sa"}, "CC-BY-NC-ND": {"nc", "nd"},
                "LGPL": {"lesser"}, "AGPL": {"affero"}}
OWN_NAME = {"Apache-2.0": "apache", "BSD": "bsd", "MPL-2.0": "mpl", "EPL": "epl", "ISC": "isc", "CC0": "cc0"}
#: Pairs of words that deny a licence.
DENIALS = ("not licensed", "not released", "not available", "not covered", "longer licensed")

SLOTS = 1 << 12
EXCERPTS = 300  # made of each family
#: Corpus paragraphs that stand for the unknown class, at most.
UNKNOWN_ROWS = 4_000
#: Share of a paragraph's words and pairs that the family's wording must hold.
LEAST_COMMON = 0.6
#: What a word or pair adds to a run if the wording holds it, and if not: runs
#: with a positive total have more than LEAST_COMMON in common.
HELD, OTHER = 2.0, -3.0
#: Least total of a run among other text that names its family, and of one that doesn't.
LEAST_NAMED, LEAST_UNNAMED = 6.0, 40.0
#: The words of a text as WordHasher separates them with ``marks="space"``.
WORD = re.compile(r"[^\t-\r !-/:-@\[-`{-~]+")


def _features(hashed: WordHasher, text: str) -> np.ndarray:
    """Hashes of the paragraph's words, each pair between its two words."""
    words = hashed(text)
    found = np.empty(max(0, 2 * words.size - 1), np.uint64)
    found[::2], found[1::2] = words, windows(words, 2)
    return found


def _slots(features: np.ndarray) -> np.ndarray:
    return (features % np.uint64(SLOTS)).astype(np.int64)


def excerpts(rng: np.random.Generator, wording: list[str], n: int) -> list[str]:
    """Runs of words of the wording; one in twenty words is left out or doubled."""
    out = []
    for i in range(n):
        words = wording[i % len(wording)].split()
        size = int(rng.integers(min(4, len(words)), len(words) + 1)) if i % 3 else len(words)
        at = int(rng.integers(0, len(words) - size + 1))
        times = rng.choice([0, 1, 2], len(words), p=[0.04, 0.95, 0.01]) if i % 2 else np.ones(len(words), int)
        out.append(" ".join(w for w, t in zip(words[at:at + size], times) for _ in range(t)))
    return out


@dataclass
class LicenceModel:
    families: list[str]
    weights: np.ndarray
    offsets: np.ndarray
    temperature: float
    wording: dict[str, np.ndarray]
    known: np.ndarray  # sorted, its last value stands for none
    marks: np.ndarray  # of each known feature, a bit for each wording with it, then for each family it names
    terms: dict[int, str]  # what the words of TERMS say, and "denied" for DENIALS, by feature

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """For the unknown class, then each family."""
        scores = self.weights[_slots(features)].sum(axis=0) / max(1.0, np.sqrt(features.size)) + self.offsets
        chances = np.exp((scores - scores.max()) / self.temperature)
        return chances / chances.sum()

    def _fits(self, family: str, said: set[str]) -> bool:
        return said - {OWN_NAME.get(family)} == FAMILY_TERMS.get(family, set())

    def recognise(self, features: np.ndarray, before: np.ndarray = np.empty(0, np.uint64)) -> tuple[str, float, float] | None:
        """The family, its probability and the share of the paragraph that its
        wording holds; None if unknown or not confirmed. ``before`` are the
        features in front of the notice, which may deny it."""
        said = {self.terms[f] for f in features.tolist() if f in self.terms}
        if "denied" in said or any(self.terms.get(f) == "denied" for f in before.tolist()):
            return None
        chances = self.probabilities(features) * np.array([True, *(self._fits(f, said) for f in self.families)])
        best = int(np.argmax(chances))
        if not best or chances[best] < 0.5 * chances.sum():
            return None
        family = self.families[best - 1]
        common = float(np.isin(features, self.wording[family]).mean())
        return (family, float(chances[best] / chances.sum()), common) if common >= LEAST_COMMON else None

    def notices(self, features: np.ndarray) -> list[tuple]:
        """First word, end, family, probability and common share of each notice;
        one that fills most of the paragraph has the whole of it."""
        at = np.searchsorted(self.known, features)
        marks = np.where(self.known[at] == features, self.marks[at], 0)
        held = marks != 0
        common = np.count_nonzero(held)
        whole = self.recognise(features) if common >= LEAST_COMMON * features.size else None
        named = np.bitwise_or.reduce(marks) >> len(self.families)
        runs = []
        if named or HELD * common >= LEAST_UNNAMED:
            total = np.cumsum(np.where(held, HELD, OTHER))
            most = (total - np.minimum(np.minimum.accumulate(total), 0)).max()
            if most >= (LEAST_NAMED if named else LEAST_UNNAMED):
                searched = [k for k in range(len(self.families)) if most >= LEAST_UNNAMED or named >> k & 1]
                runs = self._runs(features, marks, searched)
        if whole and all(run[2] == whole[0] for run in runs):
            return [(0, features.size // 2 + 1, *whole)]
        return runs

    def _runs(self, features: np.ndarray, marks: np.ndarray, searched: list[int]) -> list[tuple]:
        """The runs that agree best with a wording, as long as one is left."""
        scores = {k: np.where(marks >> k & 1, HELD, OTHER) for k in searched}
        runs = []
        while True:
            found = []
            for k in searched:
                names = np.concatenate([[0], np.cumsum(marks >> (len(self.families) + k) & 1)])
                starts, ends, totals = segments(scores[k])
                good = totals >= np.where(names[ends] > names[starts], LEAST_NAMED, LEAST_UNNAMED)
                found += zip(totals[good].tolist(), (-starts[good]).tolist(), ends[good].tolist())
            if not found:
                return sorted(runs)
            taken = np.zeros(features.size, bool)
            for _, a, b in sorted(found, reverse=True):
                a, free = -a, not taken[-a:b].any()
                taken[a:b] = True  # what overlaps a better run is searched again without it
                if not free:
                    continue
                notice = self.recognise(features[a:b], features[max(0, a - 3):a])
                if notice:
                    runs.append(((a + 1) // 2, (b + 1) // 2, *notice))
                for k in searched:
                    scores[k][a:b] = OTHER * features.size  # no other run reaches across


def train(unknown: list[str], seed: int = 11) -> LicenceModel:
    """Fit the classifier on made excerpts of all families and on ``unknown``."""
    rng, hashed = np.random.default_rng(seed), WordHasher(marks="space")
    wording = {f: np.unique(np.concatenate([_features(hashed, t) for t in texts])) for f, texts in WORDING.items()}
    known = np.unique(np.concatenate(list(wording.values())))
    held = [*wording.values(), *(hashed(names) for names in NAMES.values())]
    terms = {int(hashed(word)[0]): says for word, says in TERMS.items()}
    terms |= {int(windows(hashed(pair), 2)[0]): "denied" for pair in DENIALS}
    marks = sum(np.isin(known, features).astype(np.int64) << k for k, features in enumerate(held))
    rows = [(_features(hashed, t), k + 1) for k, texts in enumerate(WORDING.values()) for t in excerpts(rng, texts, EXCERPTS)]
    plain = [_features(hashed, t) for t in [*unknown, "", "All rights reserved.", "See the license terms of the vendor."]]
    rows += [(x, 0) for x in plain if not x.size or np.isin(x, known).mean() < LEAST_COMMON]
    x, y = np.zeros((len(rows), SLOTS), np.float32), np.array([k for _, k in rows])
    for i, (features, _) in enumerate(rows):
        np.add.at(x[i], _slots(features), 1 / max(1.0, np.sqrt(features.size)))
    target = np.eye(len(WORDING) + 1, dtype=np.float32)[y]
    held = rng.random(y.size) < 0.2
    w, b = np.zeros((SLOTS, target.shape[1]), np.float32), np.zeros(target.shape[1], np.float32)
    fit, goal = x[~held], target[~held]
    for _ in range(200):
        scores = fit @ w + b
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = (chances / chances.sum(axis=1, keepdims=True) - goal) / len(goal)
        w -= 20 * (fit.T @ error + 1e-5 * w)
        b -= 20 * error.sum(axis=0)
    scores = x[held] @ w + b

    def loss(temperature: float) -> float:
        s = (scores - scores.max(axis=1, keepdims=True)) / temperature
        return float((np.log(np.exp(s).sum(axis=1)) - (s * target[held]).sum(axis=1)).mean())

    return LicenceModel(list(WORDING), w, b, float(min(np.exp(np.linspace(-1.5, 1.5, 31)), key=loss)), wording,
                        np.append(known, np.uint64(2 ** 64 - 1)), np.append(marks, 0), terms)


def find_licences(docs: DataFrame, limit: int = UNKNOWN_ROWS) -> DataFrame:
    """Licence notices in ``docs`` (doc_id, text).

    Returns a row per notice: doc_id, its start and end in code points, licence
    family, probability, and the share of its words and word pairs that the
    family's wording holds. Paragraphs are lines; a notice that fills most of
    one has the whole line. NULL and empty texts have none. The unknown class is
    learned from one line each of at most ``limit`` documents, chosen by their
    hash; of such a line, the first 2,000 characters.
    """
    lines = F.split("text", "\n")
    sample = hashed_share(docs.where("text IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "text"), F.col("doc_id"), limit).select(
        F.substring(F.element_at(lines, F.pmod(F.xxhash64("doc_id"), F.size(lines)).cast("int") + 1), 1, 2000).alias("line"))
    model = docs.sparkSession.sparkContext.broadcast(train(sorted(r.line for r in sample.collect())))

    def run(rows: Iterator[dict]) -> Iterator[tuple]:
        hashed = WordHasher(marks="space")
        for row in rows:
            start = 0
            for line in (row["text"] or "").split("\n"):
                features = _features(hashed, line)
                found = model.value.notices(features) if features.size else []
                words = [m.span() for m in WORD.finditer(line)] if found else []
                for first, end, *notice in found:
                    whole = end - first == len(words)
                    yield (row["doc_id"], start if whole else start + words[first][0],
                           start + (len(line) if whole else words[end - 1][1]), *notice)
                start += len(line) + 1

    return map_rows(docs.select("doc_id", "text"), run,
                    "doc_id long, start long, end long, licence string, probability double, common double")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licences(read(spark, base_dir, "documents"))
