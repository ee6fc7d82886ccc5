"""Licence notices in documents, by MinHash retrieval and exact verification.

Texts are read as lower-case words without punctuation and compared by five-word
shingles.  For every template, windows as long as the template slide over the text with
an overlap of at least seven eighths.  A window retrieves the templates with which it
shares a band of MinHash values.  Since a notice may begin between two windows, the text is
then compared over the window and one step on both sides; templates whose shingles it
contains to 0.8 or more are kept.

At the lowest accepted overlap (containment 0.8, window off by half a step) the Jaccard
similarity is above 0.55.  With ``BANDS`` bands of ``ROWS`` values a template is then
retrieved with a probability above 0.9999.  A window without any shingle of a template
cannot share a MinHash value with it, so only windows around known shingles are hashed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.8
BANDS, ROWS = 28, 2

_GRANT = "under the terms of the GNU {} as published by the Free Software Foundation"
_REDISTRIBUTION = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met"
)
_BSD_CONDITIONS = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list "
    "of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
    "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE "
    "OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH "
    "DAMAGE."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction"
)


def _gnu(name: str, version: str, title: str) -> tuple[str, ...]:
    """Notices of a GNU licence, and the title of its full text."""
    grant = _GRANT.format(name)
    return (
        f"licensed under the GNU {name}, version {version}",
        f"licensed under the GNU {name} v{version}",
        f"{grant}, either version {version} of the License, or (at your option) any later version",
        f"{grant}, version {version} of the License",
        f"under the terms of the GNU {name} version {version} as published by the Free Software Foundation",
        f"GNU {name} Version {version}, {title} Free Software Foundation, Inc.",
    )


def _creative_commons(code: str, name: str) -> tuple[str, ...]:
    """Notices of a Creative Commons 4.0 licence, and the opening of its full text."""
    return (
        f"Licensed under CC {code} 4.0",
        f"licensed under a Creative Commons {name} 4.0 International License",
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
        f"conditions of this Creative Commons {name} 4.0 International Public License",
    )


#: Notices that put a text under a licence, by licence identifier.  Short licences are also
#: given in full, long ones by the title or opening of their full text.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ "
        "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ),
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        _MIT_GRANT,
        f"{_MIT_GRANT}, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to "
        "do so, subject to the following conditions: The above copyright notice and this permission notice shall be "
        "included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT "
        "WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, "
        "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE "
        "LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
        "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    "ISC": (
        "Released under the ISC License",
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "GPL-1.0": _gnu("General Public License", "1", "February 1989 Copyright (C) 1989"),
    "GPL-2.0": _gnu("General Public License", "2", "June 1991 Copyright (C) 1989, 1991"),
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007 Copyright (C) 2007"),
    "LGPL-2.0": _gnu("Library General Public License", "2", "June 1991 Copyright (C) 1991"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999 Copyright (C) 1991, 1999"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007 Copyright (C) 2007"),
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007 Copyright (C) 2007"),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License",
        f"{_REDISTRIBUTION}: {_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License",
        _REDISTRIBUTION,
        f"{_REDISTRIBUTION}: {_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    "CC0-1.0": ("Creative Commons Legal Code CC0 1.0 Universal", "Licensed under CC0 1.0 Universal"),
    "MPL-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not "
        "use this file except in compliance with the License. You may obtain a copy of the License at",
        "Mozilla Public License Version 1.1 1. Definitions",
    ),
    "MPL-2.0": (
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License, version 2.0",
        "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\"",
    ),
}

#: Lower-cases ASCII letters and turns ASCII punctuation into spaces.
_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").lower().translate(_WORDS).split()


def _shingles(words: list[bytes]) -> np.ndarray:
    runs = zip(*(islice(words, i, None) for i in range(SHINGLE_WORDS)), strict=False)
    hashes = map(xxhash.xxh3_64_intdigest, map(b" ".join, runs))
    return np.fromiter(hashes, np.uint64, max(len(words) - SHINGLE_WORDS + 1, 0))


def _shortest_cover(shingles: np.ndarray, own: np.ndarray) -> tuple[int, int]:
    """First and last place of the shortest run with all those of ``own`` that occur."""
    places = np.flatnonzero(np.isin(shingles, own)).tolist()
    values = shingles[places].tolist()
    wanted, held, left = len(set(values)), Counter(), 0
    best = (places[0], places[-1])
    for place, value in zip(places, values, strict=True):
        held[value] += 1
        while held[values[left]] > 1:
            held[values[left]] -= 1
            left += 1
        if len(held) == wanted and place - places[left] < best[1] - best[0]:
            best = (places[left], place)
    return best


class LicenceIndex:
    """Banded MinHash index of licence templates."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]] = TEMPLATES):
        rng = np.random.default_rng(11)
        self._factors = rng.integers(1, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
        self._templates = []
        for licence, texts in templates.items():
            for text in texts:
                shingles = np.unique(_shingles(words_of(text)))
                if not len(shingles):
                    raise ValueError(f"a template of {licence} has fewer than {SHINGLE_WORDS} words")
                self._templates.append((licence, shingles, len(_shingles(words_of(text)))))
        self._known = np.unique(np.concatenate([s for _, s, _ in self._templates]))
        self._bands: dict[tuple[int, int, bytes], list[int]] = {}
        for number, (_, shingles, size) in enumerate(self._templates):
            for band, value in enumerate(self._signature(shingles)):
                self._bands.setdefault((size, band, value), []).append(number)
        self._sizes = sorted({size for _, _, size in self._templates})

    def _signature(self, shingles: np.ndarray) -> list[bytes]:
        mixed = shingles[:, None] * self._factors
        mixed ^= mixed >> np.uint64(32)
        low = (mixed * np.uint64(0x9E3779B97F4A7C15)).min(axis=0)
        return [low[i : i + ROWS].tobytes() for i in range(0, len(low), ROWS)]

    def scan(self, text: str | None) -> list[tuple[str, int, int, float]]:
        """Licence, first word, number of words and containment of every notice found.

        A notice reaches from its first known shingle to its last.  Of overlapping notices only
        the best is kept: the one with most shingles found, less those missing.
        """
        words = words_of(text or "")
        shingles = _shingles(words)
        if not len(shingles):
            return []
        place = np.minimum(np.searchsorted(self._known, shingles), len(self._known) - 1)
        near = np.flatnonzero(self._known[place] == shingles)
        found = set()
        for size in self._sizes if len(near) else []:
            step = max(1, size // 8)
            last = max(len(shingles) - size, 0)
            first, stop = np.maximum(near - size + 1, 0) // step, np.minimum(near, last) // step + 1
            starts = {s for a, b in {*zip(first.tolist(), stop.tolist(), strict=True)} for s in range(a, b + 1)}
            for start in sorted({min(s * step, last) for s in starts}):
                window = np.unique(shingles[start : start + size])
                begin = max(start - step, 0)
                around = shingles[begin : start + size + step]
                retrieved = {n for band, value in enumerate(self._signature(window)) for n in self._bands.get((size, band, value), ())}
                for number in retrieved:
                    licence, own, _ = self._templates[number]
                    share = float(np.isin(own, around).mean())
                    if share >= LEAST_CONTAINMENT:
                        first, last = _shortest_cover(around, own)
                        found.add((round(len(own) * (1 - 2 * share)), begin + first, licence, last - first + SHINGLE_WORDS, share))
        kept: list[tuple[str, int, int, float]] = []
        for _, start, licence, count, share in sorted(found):
            if all(start + count <= k[1] or k[1] + k[2] <= start for k in kept):
                kept.append((licence, start, count, share))
        return sorted(kept, key=lambda k: (k[1], k[0]))


def licence_notices(text: Column, templates: Mapping[str, tuple[str, ...]] = TEMPLATES) -> Column:
    """The notices (array of structs) in each text; null and short texts have none."""

    @F.arrow_udf("array<struct<licence: string, first_word: int, words: int, containment: double>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = LicenceIndex(templates)
        kind = pa.struct([("licence", pa.string()), ("first_word", pa.int32()), ("words", pa.int32()), ("containment", pa.float64())])
        names = [field.name for field in kind]
        for batch in batches:
            rows = [[dict(zip(names, hit, strict=True)) for hit in index.scan(value.as_py())] for value in batch]
            yield pa.array(rows, pa.list_(kind))

    return find(text)
