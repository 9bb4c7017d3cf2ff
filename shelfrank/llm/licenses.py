"""Licence texts inside documents, by MinHash over text windows.

Each document is cut into overlapping windows, twice as long as a template and
half a window apart, so that any copy of a template lies whole in one of them.
A window and a template that share a band of their MinHash signatures are
compared exactly: the share of the template's shingles in the window decides.
Bands of one row each are used, so that a window that holds a whole template
misses it with a probability of about (1 - r)^64, r being the template's share
of the window's shingles: below one in 100,000 for r of a sixth or more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.storage import load
from shelfrank.llm.words import PLAIN, mix, split_words, window_hashes

SHINGLE_WORDS = 5
BANDS = 64
CONTAINMENT = 0.8

# How texts name a licence. The words of a name may be followed by a version.
NAMES = {
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL"],
    "Apache": ["Apache License", "Apache Software License", "Apache 2.0 License", "Apache-2.0"],
    "Artistic": ["Artistic License"],
    "BSD": ["BSD License", "BSD 2-Clause", "BSD 3-Clause", "2-Clause BSD", "3-Clause BSD", "BSD-2-Clause",
            "BSD-3-Clause", "New BSD License", "Modified BSD License", "Simplified BSD License"],
    "Boost": ["Boost Software License", "BSL-1.0"],
    "CC0": ["CC0", "Creative Commons Zero", "Creative Commons CC0"],
    "EPL": ["Eclipse Public License", "EPL"],
    "GFDL": ["GNU Free Documentation License", "GFDL"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"],
    "ISC": ["ISC License", "ISC"],
    "LGPL": ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"],
    "MIT": ["MIT License", "MIT Licence", "MIT"],
    "MPL": ["Mozilla Public License", "MPL"],
    "Unlicense": ["Unlicense"],
    "zlib": ["zlib License", "zlib"],
}
# The conditions that a Creative Commons licence can set, short and in full.
CONDITIONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
              "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
              "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
# What stands before the name where a text states its licence.
STATEMENTS = ["licensed under", "licensed under the", "licensed under a", "released under the", "distributed under the",
              "available under the", "under the", "under the terms of the", "subject to the terms of the",
              "SPDX-License-Identifier:"]
# Sentences of the licences and of the notices that belong to them.
SENTENCES = {
    "AGPL": ["GNU Affero General Public License is a free, copyleft license for software and other kinds of works"],
    "Apache": ["Unless required by applicable law or agreed to in writing, software distributed under the License is "
               "distributed on an AS IS BASIS"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related rights"],
    "GPL": ["The GNU General Public License is a free, copyleft license for software and other kinds of works"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely"],
}
# Shorter templates also occur where no licence is stated.
SHORTEST_TEMPLATE = 4


def templates() -> dict[str, list[str]]:
    """Every wording of every licence: all statements with all names, and sentences."""
    names = {name: list(found) for name, found in NAMES.items()}
    for short, full in CONDITIONS.items():
        names[f"CC-{short}"] = [f"CC {short}", f"Creative Commons {short}", f"Creative Commons {full}"]
    return {name: [f"{statement} {x}" for statement in STATEMENTS for x in found] + SENTENCES.get(name, [])
            for name, found in names.items()}


_U = np.uint64


class _Templates:
    """The shingles and signatures of templates, for windows of one length each."""

    def __init__(self, texts: list[tuple[str, str]], size: int, bands: int):
        self.names, self.size = [name for name, _ in texts], size
        self.salts = mix(np.arange(1, bands + 1, dtype=_U))
        words = next(split_words(pa.array([text for _, text in texts]), PLAIN, lower=True))
        hashes = words.hashes()
        self.length = words.counts
        self.shingles = [np.unique(window_hashes(hashes[a:b], size)) for a, b in zip(words.first[:-1], words.first[1:])]
        self.signatures = np.array([[mix(s ^ salt).min() for salt in self.salts] for s in self.shingles])
        self.own = np.unique(np.concatenate(self.shingles))

    def find(self, shingles: np.ndarray, text: np.ndarray, first: np.ndarray, share: float):
        """(template, text, start, end, containment) of the windows that hold
        a template, in word positions."""
        # Only shingles of templates can make a template's minimum.
        known = np.flatnonzero(np.isin(shingles, self.own))
        for length in np.unique(self.length):
            group = np.flatnonzero(self.length == length)
            windows = np.unique(np.concatenate([(known - first[text[known]]) // length,
                                                np.maximum((known - first[text[known]]) // length - 1, 0)])
                                + np.concatenate([text[known], text[known]]) * (1 << 32)) if len(known) else []
            for w in windows:
                doc, k = int(w >> 32), int(w & 0xFFFFFFFF)
                a = int(first[doc] + k * length)
                b = int(min(a + 2 * length, first[doc + 1]))
                part = shingles[a:max(a, b - self.size + 1)]
                if not len(part):
                    continue
                signature = mix(part[None, :] ^ self.salts[:, None]).min(axis=1)
                for t in group[(self.signatures[group] == signature).any(axis=1)]:
                    contained = float(np.isin(self.shingles[t], part).mean())
                    if contained >= share:
                        places = np.flatnonzero(np.isin(part, self.shingles[t]))
                        yield int(t), doc, a + int(places[0]), a + int(places[-1]) + self.size, contained


def _by_size(texts: dict[str, list[str]], shingle_words: int, bands: int) -> list[_Templates]:
    """Templates in groups of one shingle length: one that is shorter than a
    shingle is a single shingle of all its words."""
    groups: dict[int, set[tuple[str, str]]] = {}
    for name, wordings in texts.items():
        for text in wordings:
            n = next(split_words(pa.array([text]), PLAIN, lower=True)).counts[0]
            if n >= min(SHORTEST_TEMPLATE, shingle_words):
                groups.setdefault(min(int(n), shingle_words), set()).add((name, text))
    return [_Templates(sorted(group), size, bands) for size, group in sorted(groups.items())]


def _named(found: list[tuple[int, int, float, str]]) -> list[dict]:
    """One match for each licence, its fullest, of (first, last, containment,
    name). A match inside a longer one says less than that and is left out."""
    best, until = {}, -1
    for first, last, share, name in sorted(found, key=lambda m: (m[0], -m[1], -m[2], m[3])):
        if last <= until:
            continue
        until = last
        old = best.get(name)
        if old is None or (-share, first - last) < (-old["containment"], old["first"] - old["last"]):
            best[name] = {"name": name, "first": first, "last": last, "containment": share}
    return [best[name] for name in sorted(best)]


def find_licenses(docs: DataFrame, wordings: dict[str, list[str]] | None = None, shingle_words: int = SHINGLE_WORDS,
                  bands: int = BANDS, containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` with ``licenses``: (name, first, last, containment) for each
    licence found, with the words it spans (``last`` exclusive).

    Where several templates match the same words, the longest names the
    licence. A licence found at several places is reported once, at its fullest
    match, the longest and then the earliest of equals. Words are runs of letters and
    digits in lower case. Null and empty texts hold no licence, repeated rows
    get equal results, and an empty table stays empty. Templates of fewer than
    ``SHORTEST_TEMPLATE`` words are left out. A column ``licenses`` of ``docs``
    is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_by_size(wordings or templates(), shingle_words, bands))
    kind = pa.list_(pa.struct([("name", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
                               ("containment", pa.float64())]))

    @F.arrow_udf("array<struct<name:string,first:bigint,last:bigint,containment:double>>")
    def licenses(texts: pa.Array) -> pa.Array:
        found: list[list] = [[] for _ in range(len(texts))]
        for words in split_words(texts, PLAIN, lower=True):
            hashes, text_of = words.hashes(), words.text_of()
            for known in shared.value:
                shingles = window_hashes(hashes, known.size)
                for t, doc, a, b, share in known.find(shingles, text_of[:len(shingles)], words.first, containment):
                    at = int(words.first[doc])
                    found[words.rows.start + doc].append((a - at, b - at, share, known.names[t]))
        return pa.array([_named(own) for own in found], kind)

    return docs.drop("licenses").withColumn("licenses", licenses("text"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences stated in every stored document."""
    return find_licenses(load(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "licenses")
