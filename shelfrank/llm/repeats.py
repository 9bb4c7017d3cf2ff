"""Passages that occur more than once, found by recompression.

A text is rewritten in rounds. In each round every symbol falls on one of two
sides by its name alone, and a left one followed by a right one becomes a
single new symbol, named after the two. Equal passages are therefore rewritten
alike, except near their ends where the surroundings matter. A run of one
symbol needs one name only. After three rounds a symbol spans up to eight
words; if one in the middle of a window occurs nowhere else, neither does the
window. Only windows whose inner symbols all recur are named in full and
counted themselves.

Names are counted across the corpus without a row per name: texts are dealt
into chunks, a chunk sends its distinct names packed by name range, and gets
back those that others have too. A passage in a third of all documents is thus
sent once per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.storage import load
from shelfrank.llm.words import Words, _power_tables, mix, split_words

WINDOW_WORDS = 35
ROUNDS = 3
# What lies this many words inside a window is rewritten alike everywhere.
MARGIN = 2**ROUNDS - 1
CHUNK_BYTES = 8_000_000

SENT = "range long, chunk long, once binary, more binary"
_U = np.uint64


def rewrite(hashes: np.ndarray, text: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts after some rounds, and the word each starts at
    (with the number of words at the end)."""
    names, start = hashes, np.arange(len(hashes))
    for k in range(rounds):
        right = (mix(names + _U(k + 1)) & _U(1)).astype(bool)
        joined = ~right[:-1] & right[1:] & (text[start[:-1]] == text[start[1:]])
        first = np.flatnonzero(joined)
        names = names.copy()
        names[first] = mix(names[first] * _U(0x9E3779B97F4A7C15) + names[first + 1])
        keep = np.ones(len(names), bool)
        keep[first + 1] = False
        names, start = names[keep], start[keep]
    return names, np.append(start, len(hashes))


def window_names(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The start of each window that lies in one text, and its name."""
    n = max(0, len(hashes) - size + 1)
    power, inverse = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, _U)
    np.cumsum(hashes * power[:-1], out=sums[1:])
    text = words.text_of()
    at = np.flatnonzero(text[:n] == text[size - 1:]) if n else np.zeros(0, np.int64)
    return at, mix((sums[at + size] - sums[at]) * inverse[at])


def _ranged(names: np.ndarray, chunk: int, ranges: int, bits: int) -> Iterator[dict]:
    """A chunk's distinct names, packed by range; those it has more than once
    are told apart."""
    names, counts = np.unique(names, return_counts=True)
    of = (names % _U(ranges)).astype(np.int64)
    order = np.argsort(of, kind="stable")
    names, counts, of = (names >> _U(64 - bits)).astype(f"<u{bits // 8}")[order], counts[order], of[order]
    cuts = np.flatnonzero(np.diff(of, prepend=-1, append=-1))
    for a, b in zip(cuts[:-1], cuts[1:]):
        once = counts[a:b] == 1
        yield {"range": int(of[a]), "chunk": chunk, "once": names[a:b][once].tobytes(),
               "more": names[a:b][~once].tobytes()}


_SENT_TYPE = pa.schema([("range", pa.int64()), ("chunk", pa.int64()), ("once", pa.binary()), ("more", pa.binary())])


def _meet(sent: DataFrame, bits: int) -> DataFrame:
    """(chunk, range, shared): the names sent once that other chunks have."""
    kind = f"<u{bits // 8}"

    def meet(table: pa.Table) -> pa.Table:
        once = [np.frombuffer(x.as_buffer(), kind) for x in table.column("once")]
        more = [np.frombuffer(x.as_buffer(), kind) for x in table.column("more")]
        _, name, counts = np.unique(np.concatenate(once + more), return_inverse=True, return_counts=True)
        shared = np.split((counts > 1)[name], np.cumsum([len(x) for x in once]))
        found = [x[known].tobytes() for x, known in zip(once, shared)]
        return pa.table({"chunk": table.column("chunk"), "range": table.column("range"),
                         "shared": pa.array(found, pa.binary())})

    return sent.groupBy("range").applyInArrow(meet, "chunk long, range long, shared binary")


def _known(answers: pa.Table, own: np.ndarray, ranges: int, bits: int) -> np.ndarray:
    """Which of a chunk's names occur more than once anywhere."""
    _, inverse, counts = np.unique(own, return_inverse=True, return_counts=True)
    known = counts[inverse] > 1
    short = (own >> _U(64 - bits)).astype(f"<u{bits // 8}")
    if bits == 64:
        shared = b"".join(answers.column("shared").to_pylist())
        return known | np.isin(short, np.frombuffer(shared, short.dtype))
    of = own % _U(ranges)
    order = np.argsort(of, kind="stable")
    for k, shared in zip(answers.column("range").to_pylist(), answers.column("shared").to_pylist()):
        if shared:
            a, b = np.searchsorted(of[order], [_U(k), _U(k + 1)])
            part = order[a:b]
            known[part] |= np.isin(short[part], np.frombuffer(shared, short.dtype))
    return known


def _parts(table: pa.Table) -> Iterator[tuple[Words, np.ndarray]]:
    for words in split_words(table.column("text")):
        yield words, words.hashes()


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, _U)


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs``.

    A word is removed if a window of ``window`` consecutive words around it
    occurs at another place too, in the same text or any other; ``kept`` is
    the other words joined by a space. Words are what ASCII white space
    separates. Null and empty texts have none; of repeated rows all are
    judged, so each long one removes the others.
    """
    if window < 2 * MARGIN + 1:
        raise ValueError(f"windows must have at least {2 * MARGIN + 1} words")
    chunks = max(1, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // chunk_bytes)
    dealt = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"), "doc_id", "text")

    def symbols(table: pa.Table) -> pa.Table:
        names = _joined([rewrite(h, w.text_of())[0] for w, h in _parts(table)])
        return pa.Table.from_pylist(list(_ranged(names, table.column("chunk")[0].as_py(), chunks, 32)), _SENT_TYPE)

    def candidates(table: pa.Table, answers: pa.Table) -> pa.Table:
        parts = [(w, h, *rewrite(h, w.text_of())) for w, h in _parts(table)]
        known, at, names = _known(answers, _joined([p[2] for p in parts]), chunks, 32), 0, []
        for words, hashes, symbol, start in parts:
            single = np.flatnonzero(~known[at:at + len(symbol)])
            at += len(symbol)
            # Windows with this symbol well inside cannot recur.
            first = np.maximum(start[single + 1] + MARGIN - window, 0)
            last = start[single] - MARGIN
            ok = last >= first
            ruled = np.zeros(len(hashes) + 2, np.int64)
            np.add.at(ruled, first[ok], 1)
            np.add.at(ruled, last[ok] + 1, -1)
            where, name = window_names(words, hashes, window)
            names.append(name[np.cumsum(ruled)[where] == 0])
        if not len(table):
            return _SENT_TYPE.empty_table()
        return pa.Table.from_pylist(
            list(_ranged(_joined(names), table.column("chunk")[0].as_py(), chunks, 64)), _SENT_TYPE)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        parts = [(w, *window_names(w, h, window)) for w, h in _parts(table)]
        known, at, removed, n_words, kept = _known(answers, _joined([p[2] for p in parts]), chunks, 64), 0, [], [], []
        for words, where, names in parts:
            starts = where[known[at:at + len(names)]]
            at += len(names)
            steps = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(steps, starts, 1)
            np.add.at(steps, starts + window, -1)
            gone = np.cumsum(steps)[:-1] > 0
            total = np.concatenate([[0], np.cumsum(gone)])
            removed += np.diff(total[words.first]).tolist()
            n_words += words.counts.tolist()
            data = words.data.tobytes()
            for a, b in zip(words.first[:-1], words.first[1:]):
                text = data[words.start[a]:words.end[b - 1]].split() if b > a else []
                kept.append(b" ".join([w for w, x in zip(text, gone[a:b]) if not x]
                                      if total[b] > total[a] else text))
        return pa.table({"doc_id": table.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()),
                         "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    shared = _meet(dealt.groupBy("chunk").applyInArrow(symbols, SENT), 32)
    named = dealt.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(candidates, SENT)
    return (dealt.groupBy("chunk").cogroup(_meet(named, 64).groupBy("chunk"))
            .applyInArrow(remove, "doc_id long, n_words long, n_removed long, kept string"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stored document, how much of it repeats elsewhere and a
    checksum of the rest."""
    return remove_repeats(load(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
