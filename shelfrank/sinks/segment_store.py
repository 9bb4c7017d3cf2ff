"""A product index that grows with its catalogue.

Every batch of products adds one segment, which never changes:

* ``rows/``     - the products as they came, the source of the forward index,
* ``postings/`` - ``(term, doc_id, tf)``, sorted by term,
* ``counts/``   - ``(term, cf)``, how often each term occurs in the segment.

A version names all segments that belong to it and the number of rows in them.
It is written after its last segment and so switches readers to the new state at
once; what a reader has opened stays as it is. Weights depend on the whole
catalogue, so they are computed on reading, from the summed counts. A segment
that a failed run left behind is in no version and is never read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import index as ix
from shelfrank.sinks.index_store import complete_versions

_VERSION = "batch long, segments array<string>, n_docs long, tokenizer string"


def _current(spark: SparkSession, path: str) -> dict | None:
    """The newest complete version, or None before the first."""
    done = complete_versions(spark, path)
    if not done:
        return None
    return spark.read.schema(_VERSION).json(os.path.join(path, max(done))).first().asDict()


def add_segment(spark: SparkSession, path: str, products: DataFrame, batch: int,
                tokenizer: ix.Tokenizer | None = None) -> None:
    """Add the rows of one batch to the index under ``path``. A batch that the
    index already has is left out, so it can safely be sent again."""
    before = _current(spark, path)
    if before and before["batch"] >= batch:
        return
    tokenizer = ix.Tokenizer.from_json(before["tokenizer"]) if before else tokenizer or ix.Tokenizer()
    segment = os.path.join("segments", uuid.uuid4().hex)
    rows, postings, counts = (os.path.join(path, segment, part) for part in ("rows", "postings", "counts"))
    products.select("doc_id", "title", "hot").write.parquet(rows)
    added = spark.read.schema(products.select("doc_id", "title", "hot").schema).parquet(rows)
    (ix.tf_rows(ix.product_tokens(added, tokenizer)).repartitionByRange("term", "doc_id")
     .sortWithinPartitions("term", "doc_id").write.parquet(postings))
    (spark.read.schema("term string, doc_id long, tf long").parquet(postings)
     .groupBy("term").agg(F.sum("tf").alias("cf")).write.parquet(counts))
    version = (batch, [*(before["segments"] if before else []), segment],
               added.count() + (before["n_docs"] if before else 0), tokenizer.to_json())
    (spark.createDataFrame([version], _VERSION).coalesce(1)
     .write.json(os.path.join(path, f"v={batch:012d}-{uuid.uuid4().hex[:8]}")))


def load_segments(spark: SparkSession, path: str) -> ix.ProductIndex:
    """The index in its newest version, with weights, norms and the forward
    index as if it had been built from all its products at once."""
    version = _current(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete index under {path}")

    def part(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(*[os.path.join(path, s, name) for s in version["segments"]])

    tokenizer = ix.Tokenizer.from_json(version["tokenizer"])
    cf = part("counts", "term string, cf long").groupBy("term").agg(F.sum("cf").alias("cf"))
    weights = cf.select("term", ix.collection_weight(F.lit(version["n_docs"]), F.col("cf")).alias("weight"))
    postings = (part("postings", "term string, doc_id long, tf long").groupBy("term", "doc_id").agg(F.sum("tf").alias("tf"))
                .join(weights, "term").select("term", "doc_id", "tf", "weight"))
    docs, forward = ix.derive_from_postings(part("rows", "doc_id long, title string, hot string"), tokenizer,
                                            postings, weights)
    return ix.ProductIndex(postings=postings, docs=docs, forward=forward, tokenizer=tokenizer)
