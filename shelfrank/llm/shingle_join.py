"""Groups of documents that share most of their word sequences, by an exact
Jaccard join with several global orders.

A document is the set of its five-word shingles. If all shingles are put into
one global order, two similar sets share one of their first shingles, whatever
the order is. Each order thus gives a filter that no similar pair fails:

* First the shingles are ordered by their hash, which needs no statistics. A
  few more than the necessary ones are kept, so a similar pair shares several.
* What is kept is counted over all documents and ordered again, from rare to
  frequent. Since several are shared, the rarest of them lie among the first
  here too. Most documents have only shingles of their own there and are done.
* The whole sets of the others are ordered by how rare a shingle is among them.
  Pairs must share a first one here as well, early enough to have the rest in common.

Documents with equal sets are one set from the start. A shingle that many sets
share does not make all their pairs: each set is first compared with the centre
of its groups. Every pair that passes all filters and is not yet connected is
compared after that, so no connection is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.near_duplicates import (FILTER_BITS, bit, components, filter_of, in_filter, possible_pairs,
                                           similar_pairs)
from shelfrank.llm.storage import load, stored
from shelfrank.llm.words import Words, mix, split_words, window_hashes, window_starts

SHINGLE_WORDS = 5
PERCENT = 80
# So many shingles does a similar pair share in the first order, if it is long enough.
SHARED_FIRST = 16

_U = np.uint64


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, and the
    texts' bounds in them. A text shorter than a shingle is one shingle."""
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
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    new[first[:-1][first[:-1] < len(keys)]] = True
    return keys[new], np.concatenate([[0], np.cumsum(new)])[first]


def necessary(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of its first ``n`` shingles a set needs to share one of them
    with every similar set."""
    return n + (-percent * n) // 100 + 1


def _surely_shared(n: np.ndarray) -> np.ndarray:
    return np.clip(n // 4, 1, SHARED_FIRST)


def _set_keys(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 128-bit key of each whole set."""
    lanes = []
    for salt in (1, 2):
        total = np.zeros(len(keys) + 1, _U)
        np.cumsum(mix(keys + _U(salt)), out=total[1:])
        lanes.append(mix(total[first[1:]] - total[first[:-1]] + _U(salt)))
    return np.stack(lanes, axis=1)


def _binaries(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


_SIGNED = "doc_id {id}, key binary, n long, length long, kept long, head array<long>"


def _signed(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Each document's set key and size, its first shingles by hash, and how
    many of those it must keep when they are ordered by rarity."""
    for batch in batches:
        for words in split_words(batch.column(1), lower=True):
            keys, first = shingle_sets(words, size)
            n = np.diff(first)
            length = np.where(n > 0, np.minimum(necessary(n, percent) + _surely_shared(n) - 1, n), 0)
            kept = length - _surely_shared(-(-percent * n // 100)) + 1
            ends = np.concatenate([[0], np.cumsum(length)])
            head = keys[np.repeat(first[:-1] - ends[:-1], length) + np.arange(ends[-1])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[words.rows], _binaries(_set_keys(keys, first), np.arange(len(n) + 1) * 16),
                 pa.array(n), pa.array(length), pa.array(kept),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(head.view(np.int64)))],
                ["doc_id", "key", "n", "length", "kept", "head"])


def _likely_shared(batches: Iterator[pa.RecordBatch], bits) -> Iterator[pa.RecordBatch]:
    """(row, token) for the first shingles that pass the filter."""
    for batch in batches:
        tokens = batch.column(1).flatten().to_numpy()
        row = np.repeat(batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy())
        some = in_filter(bits.value, tokens & (FILTER_BITS - 1))
        yield pa.RecordBatch.from_arrays([pa.array(row[some]), pa.array(tokens[some])], ["row", "token"])


def _whole_sets(batches: Iterator[pa.RecordBatch], bits, size: int) -> Iterator[pa.RecordBatch]:
    """(key, elements) of the documents that pass the filter."""
    for batch in batches:
        batch = batch.filter(pa.array(in_filter(bits.value, batch.column(1).to_numpy())))
        for words in split_words(batch.column(0), lower=True):
            keys, first = shingle_sets(words, size)
            yield pa.RecordBatch.from_arrays(
                [_binaries(_set_keys(keys, first), np.arange(len(first)) * 16),
                 _binaries((keys >> _U(32)).astype(np.uint32), first * 4)], ["key", "elements"])


def _candidates(signed: DataFrame) -> DataFrame:
    """(node, doc_id, key, tokens) for each distinct set that shares one of its
    necessary shingles with another document."""
    spark = signed.sparkSession
    heads = signed.select(F.explode("head").alias("token"))
    counts = stored(heads.groupBy("token").agg(F.count("*").alias("often")).where("often > 1"))
    bits = spark.sparkContext.broadcast(filter_of(
        counts.select(F.col("token").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("bit"))))
    shared = (signed.select("row", "head").mapInArrow(lambda batches: _likely_shared(batches, bits), "row long, token long")
              .join(counts, "token").groupBy("row")
              .agg(F.array_sort(F.collect_list(F.struct("often", "token"))).alias("shared")))
    # Shingles that no other document has are the rarest and come first.
    left = F.col("kept") - (F.col("length") - F.size("shared"))
    return stored(signed.select("row", "doc_id", "key", "length", "kept").join(shared, "row").where(left > 0)
                  .select("doc_id", "key", F.slice("shared", F.lit(1), left.cast("int"))["token"].alias("tokens"))
                  .groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.any_value("tokens").alias("tokens"))
                  .withColumn("node", F.monotonically_increasing_id()))


def _links(docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> list[DataFrame]:
    """Links (a, b) that connect all nodes of similar sets."""
    similarity = percent / 100
    rows = nodes.select("node", F.explode("tokens").alias("token"))
    several = rows.groupBy("token").agg(F.count("*").alias("met")).where("met > 1")
    rows = stored(rows.join(several, "token"))
    # The set that meets the most others is likely the one they were copied from.
    met = rows.groupBy("node").agg(F.struct(F.sum("met").alias("met"), F.col("node").alias("id")).alias("rank"))
    rows = stored(rows.join(met, "node").select("token", "node", "rank"))
    best = rows.groupBy("token").agg(F.max("rank").alias("best"))
    centres = stored(rows.join(best, "token").groupBy("node").agg(F.max("best")["id"].alias("centre")))

    wanted = stored(nodes.select("doc_id", "key", "node").join(centres, "node"))
    bits = docs.sparkSession.sparkContext.broadcast(filter_of(wanted.select(bit("doc_id"))))
    sets = stored(docs.select("text", bit("doc_id")).mapInArrow(
        lambda batches: _whole_sets(batches, bits, size), "key binary, elements binary")
        .dropDuplicates(["key"]).join(wanted.select("key", "node", "centre"), "key").select("node", "centre", "elements"))

    def compared(pairs: DataFrame) -> DataFrame:
        """The similar ones of ``pairs`` (a, b, of_a, of_b)."""
        return stored(pairs.mapInArrow(lambda batches: similar_pairs(batches, similarity), "a long, b long, same boolean")
                      .where("same").select("a", "b"))

    middle = sets.join(centres.select("centre").distinct().withColumnRenamed("centre", "node"), "node", "left_semi")
    first = compared(sets.where("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b"), F.col("elements").alias("of_a"))
                     .join(middle.select(F.col("node").alias("b"), F.col("elements").alias("of_b")), "b")
                     .select("a", "b", "of_a", "of_b"))

    # What shares a shingle and is not connected yet is compared in full.
    roots = stored(components(first))
    rows = rows.join(roots, "node", "left").select("token", "node", F.coalesce("root", "node").alias("root"))
    several = rows.groupBy("token").agg((F.min("root") != F.max("root")).alias("open")).where("open")
    open_sets = stored(sets.select("node", "elements").join(
        stored(rows.join(several, "token", "left_semi").select("node", "root").distinct()), "node"))
    sides = [open_sets.select(F.col("node").alias(c), F.col("elements").alias(f"of_{c}")) for c in "ab"]
    rest = stored(possible_pairs(open_sets, similarity))
    return [first, compared(rest.join(sides[0], "a").join(sides[1], "b").select("a", "b", "of_a", "of_b"))]


def join_similar(docs: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents are linked if their common shingles are at least ``percent``
    of all that either has; the component id is the smallest doc_id that links
    reach. Words are what ASCII white space separates, with A-Z lowered. A text
    shorter than a shingle is one shingle. Null, empty and blank texts have
    none and are linked with nothing. Repeated rows are linked with each other;
    an empty table gives an empty result. Other columns of ``docs`` are ignored.
    """
    signed = stored(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _signed(batches, shingle_words, percent),
        _SIGNED.format(id=docs.schema["doc_id"].dataType.simpleString()))
        .withColumn("row", F.monotonically_increasing_id()))
    nodes = _candidates(signed)
    roots = stored(components(reduce(DataFrame.unionByName, _links(docs, nodes, shingle_words, percent))))
    keys = stored(signed.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("lowest"))
                  .join(nodes.select("key", "node").join(roots, "node").select("key", "root"), "key", "left"))
    reached = keys.where("root IS NOT NULL").groupBy("root").agg(F.min("lowest").alias("reached"))
    ids = keys.join(reached, "root", "left").select("key", F.coalesce("reached", "lowest").alias("component_id"))
    return (signed.select("doc_id", "n", F.when(F.col("n") > 0, F.col("key")).alias("key")).join(ids, "key", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of every stored document."""
    return join_similar(load(spark, tables_dir, "documents"))
