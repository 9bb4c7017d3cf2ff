"""Classes of near-identical documents by DartMinHash and banded joins.

A document is a multiset of five-word shingles. Each unit of a shingle's
weight is a region at which darts are thrown: hashed arrival times, the same
wherever the shingle occurs. Every dart hits one of K coordinates, and the
earliest dart of each coordinate is the signature. Two signatures agree in a
coordinate with a probability equal to the documents' weighted similarity, and
for long documents only the few darts that arrive early are ever made.

Identical texts are one text from the start. Texts that agree in all
coordinates of a band form a group. They are compared exactly, each with a few
centres of its groups instead of with every other text. In later rounds the
largest connected part of a group offers two of its texts to the rest, so a
round joins at most two pairs for each member of a group. Rounds end when every
group is connected, or when one finds few links. The texts of groups that are
still unconnected are then compared wherever two of them can be similar: in an
order of all shingles from rare to frequent, two similar texts share one of
their first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.storage import load, stored
from shelfrank.llm.words import Words, mix, split_words, window_hashes, window_starts

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at the threshold shares no band with probability (1 - 0.8**6)**32 < 1e-4.
BANDS, BAND_ROWS = 32, 6
# Counters that tell rare shingles from frequent ones. Shingles that share a
# counter seem more frequent, which costs time but loses no pair.
COUNTERS = 1 << 22
# Rounds of centres go on while one finds so many links for each open text.
CENTRES_PAY = 0.02
# Bits of the filters that keep most of what is not needed from being shuffled.
# Their size is fixed; a fuller filter lets more through to the exact join after it.
FILTER_BITS = 1 << 27

_U = np.uint64


def weighted_elements(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A key for each unit of weight of each text's shingles, and the texts'
    bounds in it. A text shorter than a shingle is one shingle."""
    hashes, starts = words.hashes(), window_starts(words, size)
    keys = window_hashes(hashes, size)[starts]
    first = np.searchsorted(starts, words.first)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        own = [window_hashes(hashes[words.first[d]:words.first[d + 1]], int(words.counts[d])) for d in short]
        keys = np.insert(keys, first[short], np.concatenate(own))
        first = first + np.searchsorted(short, np.arange(len(first)), "left")
    for a, b in zip(first[:-1], first[1:]):
        keys[a:b].sort()
    at = np.arange(len(keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    new[first[:-1][first[:-1] < len(keys)]] = True
    repeat = at - np.maximum.accumulate(np.where(new, at, 0)) if len(at) else at
    return mix(keys + repeat.astype(_U) * _U(0x9FB21C651E98DF25)), first


def dart_signatures(keys: np.ndarray, first: np.ndarray, coordinates: int) -> np.ndarray:
    """The earliest arrival per text and coordinate; infinite for texts
    without elements. Darts later than a text's horizon are not made; if they
    leave a coordinate empty, the text is done again with twice the horizon."""
    n, weight = len(first) - 1, np.diff(first)
    best = np.full(n * coordinates, np.inf)
    horizon = (coordinates * np.log(coordinates) + 2 * coordinates) / np.maximum(weight, 1)
    text = np.repeat(np.arange(n), weight)
    todo = weight > 0
    while todo.any():
        own = np.flatnonzero(todo[text])
        key, doc = keys[own], text[own]
        time, end, dart = np.zeros(len(own)), horizon[doc], 0
        while len(key):
            dart += 1
            x = mix(key + _U(dart * 0x9E3779B97F4A7C15 % (1 << 64)))
            time = time - np.log(((x >> _U(11)) + _U(1)) * 2.0**-53)
            early = time <= end
            key, doc, time, end, x = key[early], doc[early], time[early], end[early], x[early]
            hit = ((x & _U(2047)) * _U(coordinates) >> _U(11)).astype(np.int64)
            np.minimum.at(best, doc * coordinates + hit, time)
        todo &= np.isinf(best.reshape(n, coordinates)).any(axis=1)
        horizon = horizon * 2
    return best.reshape(n, coordinates)


def _bands(batches: Iterator[pa.RecordBatch], bands: int, rows: int, size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.zeros((len(batch), bands), np.int64)
        empty = np.ones(len(batch), bool)
        for words in split_words(batch.column(2)):
            keys, first = weighted_elements(words, size)
            signature = dart_signatures(keys, first, bands * rows).view(_U).reshape(-1, bands, rows)
            salted = window_hashes(np.moveaxis(signature, 2, 0), rows)[0] + np.arange(bands, dtype=_U)
            found[words.rows], empty[words.rows] = mix(salted).view(np.int64), words.counts == 0
        lists = np.concatenate([[0], np.cumsum(np.where(empty, 0, bands))]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.ListArray.from_arrays(lists, found[~empty].ravel())],
            ["doc_id", "key", "bands"])


def bit(column: str):
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)).alias("bit")


def filter_of(wanted: DataFrame) -> np.ndarray:
    """A bit map of fixed size in which each ``bit`` of ``wanted`` is set."""
    found = (wanted.groupBy(F.expr("bit div 64").alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return bits


def in_filter(bits: np.ndarray, bit: np.ndarray) -> np.ndarray:
    return (bits[bit >> 6] >> (bit & 63) & 1).astype(bool)


def _elements(batches: Iterator[pa.RecordBatch], bits, size: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, key, elements) for those of (doc_id, key, bit, text) that pass
    the filter: the text's weighted elements by 32 bits each, enough to compare
    two texts."""
    for batch in batches:
        batch = batch.filter(pa.array(in_filter(bits.value, batch.column(2).to_numpy())))
        rows = []
        for words in split_words(batch.column(3)):
            keys, first = weighted_elements(words, size)
            short = (keys >> _U(32)).astype(np.uint32)
            rows += [short[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(rows, pa.binary())], ["doc_id", "key", "elements"])


def similar_pairs(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Mark the pairs whose elements have at least the given similarity."""
    for batch in batches:
        same = []
        for a, b in zip(batch.column(2), batch.column(3)):
            both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in (a, b)])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            same.append(common >= similarity * (len(both) - common))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(same, pa.bool_())], ["a", "b", "same"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(counter, n): how many elements fall on each counter."""
    n = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for x in batch.column(0):
            np.add.at(n, np.frombuffer(x.as_buffer(), np.uint32) % COUNTERS, 1)
    used = np.flatnonzero(n)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(n[used])], ["counter", "n"])


def _rarest(batches: Iterator[pa.RecordBatch], counts: np.ndarray, similarity: float) -> Iterator[pa.RecordBatch]:
    """The first elements of each text, from rare to frequent, with the number
    of elements from there on: so many that a similar text has one of them
    among its own first. Elements of no other text are left out."""
    for batch in batches:
        rows = [(np.zeros(0, np.int64),) * 3]
        for x in batch.column(2):
            own = np.frombuffer(x.as_buffer(), np.uint32)
            n = counts[own % COUNTERS]
            order = np.lexsort((own, n))[:len(own) - int(np.ceil(similarity * len(own) - 1e-6)) + 1]
            at = np.flatnonzero(n[order] > 1)
            rows.append((own[order[at]].astype(np.int64), len(own) - at, np.full(len(at), len(own))))
        text = np.repeat(np.arange(len(batch)), [len(r[0]) for r in rows[1:]])
        columns = [pa.array(np.concatenate(c)) for c in zip(*rows)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(text)), batch.column(1).take(pa.array(text)), *columns],
            ["node", "root", "element", "rest", "size"])


def possible_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) of ``texts`` (node, root, elements) with different
    roots that can have the given similarity."""
    found = (texts.select("elements").mapInArrow(_counted, "counter long, n long")
             .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(COUNTERS, np.int64)
    counts[found.column("counter").to_numpy()] = found.column("n").to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(counts)
    first = stored(texts.select("node", "root", "elements").mapInArrow(
        lambda batches: _rarest(batches, shared.value, similarity),
        "node long, root long, element long, rest long, size long"))
    a, b = (first.select("element", *[F.col(c).alias(f"{c}_{s}") for c in ("node", "root", "rest", "size")])
            for s in "ab")
    # At the first element that two texts share, what is left of each must
    # hold all that they have in common.
    needed = similarity / (1 + similarity) * (F.col("size_a") + F.col("size_b")) - 1e-6
    return (a.join(b, "element")
            .where((F.col("node_a") < F.col("node_b")) & (F.col("root_a") != F.col("root_b"))
                   & (F.least("rest_a", "rest_b") >= needed))
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())


def text_key():
    """A 128-bit key of a whole text, null as empty."""
    return F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("key")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected ``links`` (a, b): the
    nodes that links connect share one root.

    Each round joins every node to its smallest neighbour and shrinks the
    links to what still connects different groups; a round at least halves
    the nodes that are left.
    """
    steps = []
    while True:
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
        near = stored(near.select("node", F.least("node", "near").alias("root")))
        if near.isEmpty():
            break
        steps.append(near)
        ends = [near.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab"]
        links = stored(links.join(ends[0], "a").join(ends[1], "b")
                       .select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
                       .where("a != b").distinct())
    if not steps:
        return near
    roots = steps[0]
    for step in steps[1:]:
        onward = step.select(F.col("node").alias("root"), F.col("root").alias("_next"))
        roots = roots.join(onward, "root", "left").select("node", F.coalesce("_next", "root").alias("root"))
    return roots


def _verified_links(docs: DataFrame, texts: DataFrame, size: int, similarity: float) -> list[DataFrame]:
    """Links (a, b) between the nodes of similar texts."""
    groups = texts.select("node", F.explode("bands").alias("band"))
    shared = stored(groups.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"))
    left = stored(groups.join(shared, "band"))
    # The text that meets the most others is likely the one they were copied
    # from, and so the best centre of all groups that it is in.
    ranks = stored(left.groupBy("node").agg(F.struct(F.sum("n").alias("met"), (-F.col("node")).alias("id")).alias("rank")))
    left = stored(left.join(ranks, "node").select("band", "node", "rank"))
    # The texts to compare, each once, found by the row that stands for it.
    wanted = stored(texts.join(left.select("node").distinct(), "node", "left_semi").select("doc_id", "key", "node"))
    bits = docs.sparkSession.sparkContext.broadcast(filter_of(wanted.select(bit("doc_id"))))
    read = docs.select("doc_id", text_key(), bit("doc_id"), "text")
    bodies = stored(read.mapInArrow(lambda batches: _elements(batches, bits, size),
                                    read.select("doc_id", "key", F.lit(b"").alias("elements")).schema)
                    .join(wanted, ["doc_id", "key"]).dropDuplicates(["doc_id", "key"]).select("node", "elements"))

    def compare(pairs: DataFrame) -> DataFrame:
        """The links among ``pairs``."""
        sides = [bodies.select(F.col("node").alias(c), F.col("elements").alias(f"of_{c}")) for c in "ab"]
        compared = stored(pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "of_a", "of_b")
                          .mapInArrow(lambda batches: similar_pairs(batches, similarity), "a long, b long, same boolean"))
        return compared.where("same").select("a", "b")

    # First, each text with one centre: the best of all its groups.
    centres = stored(left.groupBy("band").agg(F.max("rank").alias("centre")))
    found = [compare(left.join(centres, "band").groupBy(F.col("node").alias("a"))
                     .agg((-F.max("centre")["id"]).alias("b")).where("a != b"))]
    roots = stored(components(found[0]))
    left = left.join(roots, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    while True:
        # Only groups that hold several unconnected texts need more work.
        left = stored(left)
        several = left.groupBy("band").agg((F.min("root") != F.max("root")).alias("open")).where("open")
        left = stored(left.join(several, "band", "left_semi"))
        if left.isEmpty():
            return found
        # The largest connected part of a group offers two centres to the rest.
        pick = F.struct(F.xxhash64("node", "band"), "node")
        parts = left.groupBy("band", "root").agg(
            F.count("*").alias("n"), F.min(pick).alias("low"), F.max(pick).alias("high"))
        centres = stored(parts.groupBy("band").agg(F.max(F.struct("n", "root", "low", "high")).alias("part"))
                         .select("band", F.explode(F.array("part.low.node", "part.high.node")).alias("node"),
                                 F.col("part.root").alias("root")).distinct())
        pairs = (left.join(centres.select("band", F.col("node").alias("b"), F.col("root").alias("b_root")), "band")
                 .where("root != b_root").select(F.col("node").alias("a"), "b").distinct())
        links = compare(pairs)
        found.append(links)
        open_texts = stored(left.select("node", "root").distinct())
        if links.count() < CENTRES_PAY * open_texts.count():
            rest = stored(bodies.join(open_texts, "node"))
            return [*found, compare(possible_pairs(rest, similarity))]
        # The new links connect parts; centres have met their whole group and leave it.
        ends = [left.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")).distinct() for c in "ab"]
        joined = stored(components(links.join(ends[0], "a").join(ends[1], "b")
                                   .select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))))
        left = (left.join(centres, ["band", "node"], "left_anti")
                .join(joined.select(F.col("node").alias("root"), F.col("root").alias("_next")), "root", "left")
                .select("band", "node", F.coalesce("_next", "root").alias("root")))


def classify(docs: DataFrame, similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS,
             bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """(doc_id, key, class_id) for every row of ``docs`` (doc_id, text).

    Documents belong to one class if a chain of links connects them, a link
    being a weighted shingle similarity of at least ``similarity``. The class
    id is the smallest doc_id in the class. Words are what ASCII white space
    separates. Null, empty and blank texts resemble nothing and are classes of
    their own, as are documents without links; repeated rows share a class.
    """
    signed = stored(docs.select("doc_id", text_key(), "text").mapInArrow(
        lambda batches: _bands(batches, bands, band_rows, shingle_words),
        docs.select("doc_id", text_key(), F.array(F.lit(0).cast("long")).alias("bands")).schema))
    texts = stored(signed.where(F.size("bands") > 0).groupBy("key")
                   .agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"))
                   .withColumn("node", F.monotonically_increasing_id()))
    links = reduce(DataFrame.unionByName, _verified_links(docs, texts, shingle_words, similarity))
    roots = stored(components(links))
    rooted = texts.join(roots, "node", "left").select("key", "doc_id", F.coalesce("root", "node").alias("root"))
    lowest = stored(rooted.groupBy("root").agg(F.min("doc_id").alias("class_id")))
    classes = stored(rooted.join(lowest, "root").select("key", "class_id"))
    return (signed.select("doc_id", "key").join(classes, "key", "left")
            .select("doc_id", "key", F.coalesce("class_id", "doc_id").alias("class_id")))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each class: the one with the smallest doc_id. Of
    repeated rows one stays."""
    kept = classify(docs, **options).where(F.col("doc_id").eqNullSafe(F.col("class_id")))
    kept = stored(kept.select(F.col("doc_id").alias("_id"), F.col("key").alias("_key")).distinct())
    keyed = docs.withColumn("_own", text_key())
    return (keyed.join(kept, keyed["doc_id"].eqNullSafe(kept["_id"]) & (keyed["_own"] == kept["_key"]), "left_semi")
            .dropDuplicates(["doc_id", "_own"]).drop("_own"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of every stored document."""
    return classify(load(spark, tables_dir, "documents")).select("doc_id", "class_id")
