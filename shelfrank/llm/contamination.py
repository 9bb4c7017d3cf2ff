"""Benchmark passages inside documents, by a prefix-filtered join.

An item is cut into windows of ten consecutive words, and a document is
contaminated where it holds a whole window. Seen as a set of shingles, a
window is contained only if each of its shingles is, so it is enough to look
up one necessary shingle: the one that is rarest in the documents. Where it is
found, its place in the window fixes where the window must start and end; what
does not fit into the document is dropped, and the rest is compared word by
word.

The benchmark is a stated query set. It is handled in blocks of bounded size;
each block is sent to the executors and compared with all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.storage import load, stored
from shelfrank.llm.words import PLAIN, Words, split_words, window_hashes, window_starts

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Text bytes of one benchmark block; the tables sent to executors are ~20 times that.
BLOCK_BYTES = 4_000_000

FOUND = "array<struct<item:string,first:bigint,last:bigint>>"


class _Block:
    """The windows of one block of items, as arrays.

    Window w has the word hashes ``words[w, :length[w]]`` and belongs to the
    items ``items[owner[w]:owner[w + 1]]``.
    """

    def __init__(self, ids: pa.Array, texts: pa.Array, window: int, shingle: int):
        found: dict[bytes, set[int]] = {}
        for part in split_words(texts, PLAIN, lower=True):
            hashes = part.hashes()
            for k, (a, b) in enumerate(zip(part.first[:-1], part.first[1:])):
                size = min(window, b - a)
                for i in range(a, b - size + 1 if size else a):
                    found.setdefault(hashes[i:i + size].tobytes(), set()).add(part.rows.start + k)
        keys = sorted(found)
        self.ids = np.array(ids.cast(pa.string()).to_pylist(), object)
        self.length = np.array([len(k) // 8 for k in keys], np.int64)
        self.words = np.zeros((len(keys), window), np.uint64)
        for row, k in zip(self.words, keys):
            row[:len(k) // 8] = np.frombuffer(k, np.uint64)
        self.owner = np.cumsum([0, *(len(found[k]) for k in keys)])
        self.items = np.array([i for k in keys for i in sorted(found[k])], np.int64)
        # Every shingle of every window: its hash, window and place.
        parts = []
        for size in np.unique(self.length):
            rows, s = np.flatnonzero(self.length == size), min(shingle, int(size))
            for at in range(size - s + 1):
                h = window_hashes(self.words[rows, at:at + s].T.copy(), s)[0]
                parts.append((h, rows, np.full(len(rows), at), np.full(len(rows), s)))
        self.shingle, self.window, self.place, self.size = (
            np.concatenate(x) if parts else np.zeros(0, np.int64) for x in (zip(*parts) if parts else [()] * 4))
        self.shingle = self.shingle.astype(np.uint64)

    def keep_rarest(self, counts: dict[int, int]) -> None:
        """Keep one shingle of each window: the one with the lowest count."""
        n = np.array([counts.get(int(h.astype(np.int64)), 0) for h in self.shingle], np.int64)
        order = np.lexsort((self.place, n, self.window))
        first = np.unique(self.window[order], return_index=True)[1]
        keep = order[first]
        keep = keep[np.argsort(self.shingle[keep], kind="stable")]
        self.shingle, self.window, self.place, self.size = (
            x[keep] for x in (self.shingle, self.window, self.place, self.size))


class _Lookup:
    """Finds the positions whose hash is in a sorted array."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.seen = np.zeros(1 << 22, bool)
        self.seen[keys >> np.uint64(42)] = True

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(self.seen[hashes >> np.uint64(42)])
        place = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        return at[self.keys[place] == hashes[at]]


def _shingles(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    starts = window_starts(words, size)
    return starts, window_hashes(hashes, size)[starts]


def _count_shingles(batches: Iterator[pa.RecordBatch], block) -> Iterator[pa.RecordBatch]:
    sizes = [int(s) for s in np.unique(block.value.size)]
    keys = {s: np.unique(block.value.shingle[block.value.size == s]) for s in sizes}
    look = {s: _Lookup(keys[s]) for s in sizes}
    total = {s: np.zeros(len(keys[s]), np.int64) for s in sizes}
    for batch in batches:
        for words in split_words(batch.column(0), PLAIN, lower=True):
            hashes = words.hashes()
            for s in sizes:
                _, h = _shingles(words, hashes, s)
                total[s] += np.bincount(np.searchsorted(keys[s], h[look[s](h)]), minlength=len(keys[s]))
    for s in sizes:
        some = total[s] > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[s][some].view(np.int64)), pa.array(total[s][some])], ["shingle", "n"])


def _find(words: Words, block: _Block, look: dict[int, _Lookup]) -> tuple[np.ndarray, ...]:
    """(text, item, first, last) of every item window found, sorted."""
    hashes, hits = words.hashes(), []
    text = words.text_of()
    for s, lookup in look.items():
        starts, h = _shingles(words, hashes, s)
        at = lookup(h)
        own = np.flatnonzero(block.size == s)
        low = np.searchsorted(block.shingle[own], h[at], "left")
        n = np.searchsorted(block.shingle[own], h[at], "right") - low
        window = own[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        first = np.repeat(starts[at], n) - block.place[window]
        doc = text[np.repeat(starts[at], n)]
        w = block.window[window]
        fits = (first >= words.first[doc]) & (first + block.length[w] <= words.first[doc + 1])
        first, w, doc = first[fits], w[fits], doc[fits]
        for i in range(block.words.shape[1]):
            same = (i >= block.length[w]) | (
                hashes[np.minimum(first + i, len(hashes) - 1)] == block.words[w, i])
            first, w, doc = first[same], w[same], doc[same]
        n = block.owner[w + 1] - block.owner[w]
        item = block.items[np.repeat(block.owner[w] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        first, last = np.repeat(first, n), np.repeat(first + block.length[w], n)
        hits.append(np.stack([np.repeat(doc, n), item, first, last]))
    found = np.concatenate(hits, axis=1) if hits else np.zeros((4, 0), np.int64)
    return tuple(found[:, np.lexsort((found[2], found[1], found[0]))])


def _spans(batches: Iterator[pa.RecordBatch], block) -> Iterator[pa.RecordBatch]:
    """Add the spans that this block's items cover to column ``_found``."""
    b = block.value
    look = {int(s): _Lookup(np.unique(b.shingle[b.size == s])) for s in np.unique(b.size)}
    for batch in batches:
        column = {name: i for i, name in enumerate(batch.schema.names)}
        found = batch.column(column["_found"]).to_pylist()
        n_words = np.zeros(len(found), np.int64)
        for words in split_words(batch.column(column["text"]), PLAIN, lower=True):
            n_words[words.rows] = words.counts
            doc, item, first, last = _find(words, b, look)
            if not len(doc):
                continue
            # Windows of one item that touch or overlap make one span.
            new = np.ones(len(doc), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (first[1:] > last[:-1])
            at = np.flatnonzero(new)
            for d, i, x, y in zip(doc[at].tolist(), b.ids[item[at]], first[at].tolist(),
                                  np.maximum.reduceat(last, at).tolist()):
                own = int(words.first[d])
                found[words.rows.start + d] = [*(found[words.rows.start + d] or []),
                                               {"item": i, "first": x - own, "last": y - own}]
        kind = pa.list_(pa.struct([("item", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))
        yield (batch.set_column(column["_found"], "_found", pa.array(found, kind))
               .set_column(column["_words"], "_words", pa.array(n_words)))


def find_items(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
               shingle_words: int = SHINGLE_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words`` and ``spans``: where each document holds
    windows of ``items`` (item_id, text), as (item, first, last) with ``last``
    exclusive, in words.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z lowered. An item shorter than a window is one window. Null and empty
    texts have no words and match nothing, as do items without words; repeated
    rows of either table count each for themselves. Columns of ``docs`` named
    ``n_words`` or ``spans`` are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "spans")
    names = docs.columns
    result = docs.withColumns({"_words": F.lit(0).cast("long"), "_found": F.lit(None).cast(FOUND)})
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    of_block = F.pmod(F.xxhash64(F.col("item_id"), F.col("text")), F.lit(blocks))
    for k in range(blocks):
        part = items.where(of_block == k).select("item_id", "text").toArrow().combine_chunks()
        empty = not part.num_rows
        block = _Block(*(pa.array([], pa.string()) if empty else part.column(c).combine_chunks()
                         for c in ("item_id", "text")), window_words, shingle_words)
        everywhere = spark.sparkContext.broadcast(block)
        counts = (docs.select("text").mapInArrow(
            lambda batches, b=everywhere: _count_shingles(batches, b), "shingle long, n long")
            .groupBy("shingle").agg(F.sum("n")).collect()) if len(block.shingle) else []
        block.keep_rarest(dict(map(tuple, counts)))
        rarest = spark.sparkContext.broadcast(block)
        result = result.mapInArrow(lambda batches, b=rarest: _spans(batches, b), result.schema)
        if k + 1 < blocks:
            result = stored(result)
    return result.select(*names, F.col("_words").alias("n_words"),
                         F.coalesce("_found", F.array().cast(FOUND)).alias("spans"))


def covered_words(spans):
    """The number of words that lie in any of ``spans``."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["first"], s["last"]))), start,
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["last"]).alias("end"),
            (acc["n"] + F.greatest(F.lit(0).cast("long"), s["last"] - F.greatest(acc["end"], s["first"]))).alias("n")),
        lambda acc: acc["n"])


def clean_documents(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that hold no window of any item."""
    return find_items(docs, items, **options).where(F.size("spans") == 0).select(*docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stored document, how many words and which items of the
    benchmark it shares."""
    found = find_items(load(spark, tables_dir, "documents").select("doc_id", "text"),
                       load(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("spans", lambda s: s["item"])))
    return found.select(
        "doc_id", "n_words", covered_words(F.col("spans")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
