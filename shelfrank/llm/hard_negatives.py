"""Hard negatives for contrastive training: vectors of another label that are
almost as close to an anchor as its own label's are.

Each vector gets a code of one bit for each dimension: the signs after a random
rotation. Beside the code lies its alignment, the cosine between the vector and
the signs. An anchor's product with the signs comes from counting bits. Seen
from the code, the vector is a part along the signs and a rest across them, so
by Cauchy and Schwarz the true product lies in an interval around an estimate.
Only vectors whose interval reaches what an anchor still looks for are scored
with all their components, as whole numbers.

The anchors are a query set. They are handled in blocks of bounded size; each
block is sent to the executors and compared with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.storage import stored

POSITIVES, NEGATIVES = 5, 5
# A negative scores between so many hundredths of the positive's score and all of it.
LOWEST_PERCENT = 80
# Anchors sent to the executors at once.
BLOCK_ANCHORS = 20_000
# Anchors compared with a batch of vectors at once, which bounds a task's memory.
STEP_ANCHORS = 32
# Pairs of an anchor and a vector that are scored in full at once, for the same reason.
STEP_PAIRS = 1 << 16
# Bits of each anchor component when bits are counted.
ANCHOR_BITS = 8

_SEED = 7
# Floating-point error that an interval allows for, relative to the vectors' lengths.
_SLACK = 1e-9


def rotation(dimensions: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(_SEED).standard_normal((dimensions, dimensions)))[0]


@dataclass
class Codes:
    """One-bit codes of vectors: packed signs, lengths, and how well each
    vector and its signs align."""

    signs: np.ndarray
    length: np.ndarray
    alignment: np.ndarray


def encode(vectors: np.ndarray) -> Codes:
    turned = vectors @ rotation(vectors.shape[1])
    length = np.linalg.norm(turned, axis=1)
    along = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
    return Codes(_packed(turned > 0), length, np.divide(along, length, out=np.ones_like(along), where=length > 0))


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    data = np.packbits(bits, axis=1)
    return np.pad(data, ((0, 0), (0, -data.shape[1] % 8))).view(np.uint64)


class Planes:
    """Anchors as bit planes, so that their product with signs is a count of bits."""

    def __init__(self, anchors: np.ndarray):
        turned = anchors @ rotation(anchors.shape[1])
        self.dimensions = anchors.shape[1]
        self.length = np.linalg.norm(turned, axis=1)
        self.low = turned.min(axis=1, initial=0)
        self.step = np.maximum((turned.max(axis=1, initial=0) - self.low) / (2**ANCHOR_BITS - 1), 1e-300)
        level = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        rounded = self.low[:, None] + level * self.step[:, None]
        self.error = np.linalg.norm(turned - rounded, axis=1)
        self.total = rounded.sum(axis=1)
        self.planes = [_packed(level >> b & 1 == 1) for b in range(ANCHOR_BITS)]

    def intervals(self, codes: Codes, part: slice) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest product that each anchor of ``part`` can
        have with each coded vector."""
        levels = np.zeros((len(self.length[part]), len(codes.length)))
        for b, plane in enumerate(self.planes):
            for word in range(plane.shape[1]):
                levels += np.bitwise_count(plane[part, None, word] & codes.signs[None, :, word]) * float(1 << b)
        ones = np.bitwise_count(codes.signs).sum(axis=1)
        # The product with signs of +1 and -1 is twice that with ones, less the total.
        positive = self.low[part, None] * ones + self.step[part, None] * levels
        along = (2 * positive - self.total[part, None]) / np.sqrt(self.dimensions)
        error, length = self.error[part, None], self.length[part, None]
        across = np.sqrt(np.maximum(length**2 - np.maximum(np.abs(along) - error, 0) ** 2, 0))
        middle = codes.alignment * along
        reach = codes.alignment * error + np.sqrt(np.maximum(1 - codes.alignment**2, 0)) * across + _SLACK * length
        return codes.length * (middle - reach), codes.length * (middle + reach)


class _Best:
    """The best few candidates of each slot so far: highest score, then lowest id."""

    def __init__(self, slots: int, size: int):
        self.size = size
        self.slot, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(slots, np.iinfo(np.int64).min)

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(slot):
            return
        slot, score, ids = (np.concatenate(x) for x in ((self.slot, slot), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        new = np.ones(len(slot), bool)
        new[1:] = (slot[1:] != slot[:-1]) | (score[1:] != score[:-1]) | (ids[1:] != ids[:-1])
        slot, score, ids = slot[new], score[new], ids[new]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        keep = place < self.size
        self.slot, self.score, self.id = slot[keep], score[keep], ids[keep]
        full = place[keep] == self.size - 1
        self.least[self.slot[full]] = self.score[full]

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.slot, self.id, self.score)], ["slot", "id", "score"])


@dataclass
class _Anchors:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _vectors(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _encoded(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = encode(_vectors(batch.column(2), dimensions).astype(float))
        signs = [x.tobytes() for x in codes.signs]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(signs, pa.binary()), pa.array(codes.length), pa.array(codes.alignment)],
            ["id", "label", "vector", "signs", "length", "alignment"])


def _read(batch: pa.RecordBatch, dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, Codes]:
    signs = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint64).reshape(len(batch), -1)
    return (batch.column(0).to_numpy(), batch.column(1).to_numpy(), _vectors(batch.column(2), dimensions),
            Codes(signs, batch.column(4).to_numpy(), batch.column(5).to_numpy()))


def _scores(anchors: np.ndarray, a: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> np.ndarray:
    """The integer products of the pairs (a, v)."""
    score = np.zeros(len(a), np.int64)
    for at in range(0, len(a), STEP_PAIRS):
        part = slice(at, at + STEP_PAIRS)
        score[part] = np.einsum("ij,ij->i", anchors[a[part]], vectors[v[part]])
    return score


def _nearest_alike(batches: Iterator[pa.RecordBatch], shared, size: int) -> Iterator[pa.RecordBatch]:
    """This task's best vectors of each anchor's own label."""
    anchors: _Anchors = shared.value
    planes, best = Planes(anchors.vectors), _Best(len(anchors.ids), size)
    for batch in batches:
        ids, labels, vectors, codes = _read(batch, anchors.vectors.shape[1])
        for at in range(0, len(anchors.ids), STEP_ANCHORS):
            part = slice(at, at + STEP_ANCHORS)
            low, high = planes.intervals(codes, part)
            alike = (anchors.labels[part, None] == labels) & (anchors.ids[part, None] != ids)
            # As many vectors surely reach this score, so others must reach it too.
            sure = np.where(alike, low, -np.inf)
            reached = (np.partition(sure, -size, axis=1)[:, -size] if sure.shape[1] >= size
                       else np.full(len(sure), -np.inf))
            a, v = np.nonzero(alike & (high >= np.maximum(reached, best.least[part])[:, None]))
            best.add(a + at, _scores(anchors.vectors, a + at, vectors, v), ids[v])
    yield best.batch()


def _nearest_unlike(batches: Iterator[pa.RecordBatch], shared, size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """This task's best vectors of other labels for each anchor and positive,
    within the positive's range."""
    anchors, owner, most = shared.value
    planes, best = Planes(anchors.vectors), _Best(len(owner), size)
    first = np.searchsorted(owner, np.arange(len(anchors.ids) + 1))
    least = -(-percent * most // 100)
    top = np.full(len(anchors.ids), -np.inf)
    np.maximum.at(top, owner, most)
    for batch in batches:
        ids, labels, vectors, codes = _read(batch, anchors.vectors.shape[1])
        needed = np.full(len(anchors.ids), np.inf)
        np.minimum.at(needed, owner, np.maximum(least, best.least))
        for at in range(0, len(anchors.ids), STEP_ANCHORS):
            part = slice(at, at + STEP_ANCHORS)
            low, high = planes.intervals(codes, part)
            a, v = np.nonzero((anchors.labels[part, None] != labels) & (high >= needed[part, None])
                              & (low <= top[part, None]))
            a += at
            score = _scores(anchors.vectors, a, vectors, v)
            for k in range(int(np.diff(first).max(initial=0))):
                slot = first[a] + k
                own = slot < first[a + 1]
                slot, s, i = slot[own], score[own], ids[v[own]]
                fits = (s >= np.maximum(least, best.least)[slot]) & (s <= most[slot])
                best.add(slot[fits], s[fits], i[fits])
    yield best.batch()


_FOUND = "slot long, id long, score long"


def _ranked(found: DataFrame, size: int) -> DataFrame:
    order = Window.partitionBy("slot").orderBy(F.col("score").desc(), "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def usable(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(id, label, vector) with whole-number components, ``floor(scale * x)``,
    of the rows of ``vectors`` (vec_id, embedding, label) that can take part."""
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
            .where(finite).select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                                  whole.alias("vector")))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         lowest_percent: int = LOWEST_PERCENT, block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score) for the rows of ``vectors`` (vec_id, embedding, label).

    Anchors are the rows where ``is_anchor``, a condition on ``vec_id``, holds.
    An anchor's positives are the other vectors of its label with the highest
    integer products; the negatives of a positive are the best vectors of other
    labels that score at least ``lowest_percent`` of it and no more than it.
    Ties go to the smaller id. Positives without negatives give no rows.

    Rows with a null, or with a component that is null or not finite, take no
    part, nor do vectors of another length than most. Repeated rows count once.
    An empty table gives an empty result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    plain = usable(vectors)
    lengths = plain.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).limit(1).collect()
    dimensions = max(1, lengths[0]["n"]) if lengths else 1
    plain = plain.where(F.size("vector") == dimensions)
    schema = "id long, label long, vector array<long>, signs binary, length double, alignment double"
    coded = stored(plain.mapInArrow(lambda batches: _encoded(batches, dimensions), schema))
    chosen = coded.withColumnRenamed("id", "vec_id").where(is_anchor)
    blocks = max(1, -(-chosen.count() // block_anchors))
    results = []
    for k in range(blocks):
        block = (chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k)
                 .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
                 .select("vec_id", "row.label", "row.vector").orderBy("vec_id").toArrow().combine_chunks())
        ids, labels = (block.column(c).to_numpy() for c in ("vec_id", "label"))
        anchors = _Anchors(ids, labels, _vectors(block.column("vector").combine_chunks(), dimensions)
                           if len(ids) else np.zeros((0, dimensions), np.int64))
        sent = spark.sparkContext.broadcast(anchors)
        alike = _ranked(coded.mapInArrow(lambda batches, b=sent: _nearest_alike(batches, b, positives), _FOUND),
                        positives).orderBy("slot", "rank").toArrow()
        owner, positive, most = (alike.column(c).to_numpy() for c in ("slot", "id", "score"))
        sent = spark.sparkContext.broadcast((anchors, owner, most))
        unlike = _ranked(coded.mapInArrow(
            lambda batches, b=sent: _nearest_unlike(batches, b, negatives, lowest_percent), _FOUND), negatives)
        pairs = spark.createDataFrame(pa.table({"slot": pa.array(np.arange(len(owner))), "anchor_id": pa.array(ids[owner]),
                                                "positive_id": pa.array(positive), "positive_score": pa.array(most)}))
        results.append(stored(pairs.join(unlike, "slot").select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"))))
    result = results[0]
    for part in results[1:]:
        result = result.unionByName(part)
    return result
