"""Licence notices in texts, found by MinHash bands over overlapping windows.

A notice of n shingles lies whole in a window of twice the next power of two, and then makes
up at least ``n / window`` of it.  There are as many one-row bands as it takes for such a
window to share a minimum with the notice with probability COLLIDE.  Windows that do are
compared shingle by shingle.  Punctuation around words and words of nothing else, such as
comment marks, do not count.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.store import in_batches
from kestrel.llm.words import Words, hash_words, mix, runs, slices, words_of
from kestrel.sources.tables import read_table

SHINGLE_WORDS = 5
COLLIDE = 0.9999

#: Short notices by SPDX identifier, as authors commonly write them.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met:",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published "
        "by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} as published "
        "by the Free Software Foundation; either version {1} of the License, or (at your option) any later version.",
        "under the terms of the GNU {0} version {1}", "licensed under the GNU {0} v{1}", "licensed under the GNU {0}, version {1}")
_CC = ("licensed under a Creative Commons {0} 4.0 International License", "licensed under the Creative Commons {0} 4.0 International License",
       "licensed under Creative Commons {0} 4.0", "licensed under CC {1} 4.0", "licensed under a CC {1} 4.0 license",
       "available under the CC {1} 4.0 license", "licensed under the CC-{1} 4.0 license")
_NAMED = ("released under the {0} License", "licensed under the {0} License", "distributed under the {0} License",
          "available under the {0} License", "provided under the {0} License", "under the terms of the {0} License",
          "governed by the {0} License", "released under the {0} Licence", "licensed under the {0} Licence")

#: Standard headers and other common wordings by SPDX identifier.
WORDINGS = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
        'law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
        "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.", *(w.format("Apache 2.0") for w in _NAMED), "under the Apache License 2.0"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
                "under the Mozilla Public License 2.0", "under the Mozilla Public License, version 2.0"],
    "MIT": [w.format("MIT") for w in _NAMED],
    "ISC": [w.format("ISC") for w in _NAMED],
    "BSD-2-Clause": [w.format(name) for w in _NAMED for name in ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD")],
    "BSD-3-Clause": [w.format(name) for w in _NAMED for name in ("BSD 3-Clause", "3-Clause BSD", "New BSD")],
    **{f"{short}-{version}": [w.format(name, version.removesuffix(".0")) for w in _GNU] for short, name, version in (
        ("GPL", "General Public License", "2.0"), ("GPL", "General Public License", "3.0"),
        ("LGPL", "Lesser General Public License", "2.1"), ("LGPL", "Lesser General Public License", "3.0"),
        ("AGPL", "Affero General Public License", "3.0"))},
    **{f"CC-{short}-4.0": [w.format(name, short) for w in _CC] for short, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))},
}

_WORD = np.array([c > 127 or chr(c).isalnum() for c in range(256)])


def known_licenses() -> dict[str, list[str]]:
    """Whole texts, standard headers and short notices by SPDX identifier."""
    found = {name: [text] for name, text in NOTICES.items()}
    for name, wordings in WORDINGS.items():
        found.setdefault(name, []).extend(wordings)
    for file in sorted(resources.files("kestrel.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return found


def _bare(words: Words) -> tuple[Words, np.ndarray]:
    """The words without ASCII punctuation at their ends, and which of ``words`` are left."""
    solid = np.flatnonzero(_WORD[words.data])
    low, high = np.searchsorted(solid, words.starts), np.searchsorted(solid, words.ends)
    left = np.flatnonzero(low < high)
    starts, ends, hashes = solid[low[left]], solid[high[left] - 1] + 1, words.hashes[left]
    changed = np.flatnonzero((starts != words.starts[left]) | (ends != words.ends[left]))
    hashes[changed] = hash_words(words.data, starts[changed], ends[changed])
    return Words(hashes, words.rows[left], starts, ends, words.data), left


def bands_for(share: float) -> int:
    """One-row bands that let sets of this Jaccard similarity collide with probability COLLIDE."""
    return 1 if share >= 1 else math.ceil(math.log(1 - COLLIDE) / math.log(1 - share))


def _factor(band: int) -> np.uint64:
    return mix(np.array([band + 1], np.uint64))[0] | np.uint64(1)


class Catalogue:
    """Shingles and band minima of all notices, by window size."""

    def __init__(self, notices: Mapping[str, str | Sequence[str]], contained: float):
        self.names, self.own = [], []
        for name, wordings in notices.items():
            for text in [wordings] if isinstance(wordings, str) else wordings:
                found, _ = runs(_bare(words_of(pa.array([text])))[0], SHINGLE_WORDS)
                if not len(found):
                    raise ValueError(f"{name}: a notice needs {SHINGLE_WORDS} words")
                self.names.append(name)
                self.own.append(np.unique(found))
        #: Notices that hold notice k, or that name the same licence.
        self.around = [{j for j, other in enumerate(self.own) if self.names[j] == self.names[k]
                        or np.isin(own, other).sum() >= contained * len(own)} for k, own in enumerate(self.own)]
        self.by_half: dict[int, list[int]] = defaultdict(list)
        for k, own in enumerate(self.own):
            self.by_half[1 << (len(own) - 1).bit_length()].append(k)

    def candidates(self, found: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(notice, from, to): windows of shingles that share a band minimum with a notice."""
        for half, members in self.by_half.items():
            heads = np.arange(0, len(found), half)
            hit = {k: np.zeros(len(heads), bool) for k in members}
            for band in range(bands_for(min(len(self.own[k]) for k in members) / (2 * half))):
                low = np.minimum.reduceat(found * _factor(band), heads)
                low[:-1] = np.minimum(low[:-1], low[1:])
                for k in members:
                    hit[k] |= low == (self.own[k] * _factor(band)).min()
            for k in members:
                for at in heads[hit[k]]:
                    yield k, int(at), int(min(at + 2 * half, len(found)))


def _widest(found: list[tuple], catalogue: Catalogue) -> list[tuple]:
    """Less the notices (row, notice, from, to, share) that are parts of others, as a header in a whole text is."""
    kept: dict[int, list[tuple]] = defaultdict(list)
    for match in sorted(found, key=lambda m: (-round(m[4] * len(catalogue.own[m[1]])), -m[4], m[:4])):
        row, k, first, last, _ = match
        if not any(j in catalogue.around[k] and first <= end and start <= last for _, j, start, end, _ in kept[row]):
            kept[row].append(match)
    return sorted(m for matches in kept.values() for m in matches)


def scan(docs: DataFrame, notices: Mapping[str, str | Sequence[str]], contained: float = 0.8) -> DataFrame:
    """(doc_id, license, first_word, last_word, containment) of each notice in ``docs`` (doc_id, text).

    A notice counts if a window holds at least ``contained`` of its five-word shingles.  Case
    and punctuation around words are ignored.  Of notices within one another, the longest counts.  Null, empty and shorter texts have none; repeated rows repeat.
    ``notices`` goes to every task, so it should stay a catalogue and not become a corpus.
    """
    catalogue = Catalogue(notices, contained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            written = words_of(batch.column("text"))
            words, left = _bare(written)
            found, whole = runs(words, SHINGLE_WORDS)
            places = np.flatnonzero(whole)
            best: dict[tuple[int, int, int], tuple[float, int]] = {}
            for k, low, high in catalogue.candidates(found[places]) if len(places) else ():
                at = places[low:high]
                at = at[np.isin(found[at], catalogue.own[k])]
                for row in np.unique(words.rows[at]):
                    mine = at[words.rows[at] == row]
                    share = len(np.unique(found[mine])) / len(catalogue.own[k])
                    if share >= contained:
                        key = (int(row), k, int(mine[0]))
                        best[key] = max(best.get(key, (0.0, 0)), (share, int(mine[-1]) + SHINGLE_WORDS - 1))
            heads = np.searchsorted(written.rows, np.arange(batch.num_rows))
            ids = batch.column("doc_id").to_pylist()
            matches = _widest([(r, k, a, b, share) for (r, k, a), (share, b) in best.items()], catalogue)
            rows = [(ids[r], catalogue.names[k], int(left[a] - heads[r]), int(left[b] - heads[r]), share)
                    for r, k, a, b, share in matches]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()))],
                    ["doc_id", "license", "first_word", "last_word", "containment"])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(
        in_batches, run, "doc_id long, license string, first_word long, last_word long, containment double")


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in the whole ``documents`` table."""
    return scan(read_table(spark, base, "documents"), known_licenses())
