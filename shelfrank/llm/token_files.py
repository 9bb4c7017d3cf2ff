"""Token ids in files of independent zstandard frames.

A file holds one frame per document, in ascending id order, so that a reader
decompresses only the documents it is asked for. The layout follows the
zstandard seekable format:

* one frame per document: its token ids as little-endian unsigned integers of
  two or four bytes;
* a skippable frame with the documents' ids (64-bit, in frame order) and, in
  its last byte, the bytes per token id;
* a skippable frame with the seek table: per frame its compressed size, its
  size and the low 32 bits of its xxh64 checksum; then the number of frames,
  a descriptor byte and the magic number that ends the file.

Plain zstandard tools can read the file too. Tasks write files under names of
their own, and the table of files lists only those of tasks that finished; a
file left by a lost or repeated task is never read.
"""

from __future__ import annotations

import itertools
import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm.storage import load, scratch_dir, stored
from shelfrank.llm.words import text_bytes

SEEKABLE_MAGIC = 0x8F92EAB1
SEEK_TABLE_FRAME = 0x184D2A5E
IDS_FRAME = 0x184D2A50
TABLE_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])

# Encoded words after which a Python worker forgets those it has not met since
# it last did so; it remembers up to twice as many.
REMEMBERED_WORDS = 200_000


# A mark after an ASCII letter or digit or a small letter of Latin-1, where the
# tokenizer always starts a new token.
MARK = re.compile(rb"[!-/:-@\[-`{-~](?:(?<=[a-z0-9].)|(?<=\xc3[\xa0-\xb6\xb8-\xbf].))")


class WordEncoder:
    """Encodes whole texts with a tokenizer that never joins words across
    white space, encoding each distinct word once. Marks are parted from the
    word before them, so that words which differ in them are one."""

    def __init__(self, tokenizer_json: str):
        # Spark gives a task one core; the tokenizer's own threads only add work.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.ids: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab(True)
        suffix = json.loads(tokenizer_json)["model"]["end_of_word_suffix"]
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, i in vocabulary.items():
            self.ends[i] = token.endswith(suffix)

    def _encode(self, words: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def learn(self, words: set[bytes]) -> None:
        """Encode new words. Those of letters go in long rows, whose ids are cut
        where a word ends."""
        plain, other = [], []
        for w in words:
            (plain if w.decode().isalpha() else other).append(w)
        for i in range(0, len(plain), 500):
            row = plain[i:i + 500]
            found = self.tokenizer.encode_batch_fast([b" ".join(row).decode()], add_special_tokens=False)[0].ids
            ids = np.array(found, "<u4")
            cuts = ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()
            if len(cuts) == len(row):
                ids = ids.tobytes()
                self.ids.update(zip(row, [ids[a:b] for a, b in zip([0, *cuts], cuts)]))
            else:  # a letter whose lower case is more than a letter ends a word early
                other += row
        self.ids.update(zip(other, self._encode(other)))

    def encode(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        texts = iter(texts)
        while some := list(itertools.islice(texts, 64)):
            # Lower case is what the tokenizer makes of A-Z; special tokens are kept as written.
            split = [(t if b"<|" in t else MARK.sub(rb" \g<0>", t.lower())).split() for t in some]
            if len(self.ids) > REMEMBERED_WORDS:
                self.ids, self.earlier = {}, self.ids
            new = set().union(*split).difference(self.ids)
            known = new & self.earlier.keys()
            self.ids.update((w, self.earlier[w]) for w in known)
            if len(new) > len(known):
                self.learn(new - known)
            for words in split:
                yield b"".join(map(self.ids.__getitem__, words))


_encoders: dict[int, WordEncoder] = {}


def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of ``uri``; a plain path is local."""
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _skippable(magic: int, body: bytes) -> bytes:
    return struct.pack("<II", magic, len(body)) + body


def write_file(out, documents: Iterator[tuple[int, bytes]], width: int) -> tuple[int, int]:
    """Write (doc_id, ids as 32-bit integers); returns documents and tokens."""
    pack, table, ids, tokens = zstandard.ZstdCompressor(level=3), [], [], 0
    for doc_id, body in documents:
        tokens += len(body) // 4
        if width == 2:
            body = np.frombuffer(body, "<u4").astype("<u2").tobytes()
        frame = pack.compress(body)
        out.write(frame)
        ids.append(doc_id)
        table.append((len(frame), len(body), xxhash.xxh64_intdigest(body) & 0xFFFFFFFF))
    out.write(_skippable(IDS_FRAME, np.array(ids, "<i8").tobytes() + bytes([width])))
    footer = struct.pack("<IBI", len(table), 0x80, SEEKABLE_MAGIC)
    out.write(_skippable(SEEK_TABLE_FRAME, np.array(table, TABLE_ENTRY).tobytes() + footer))
    return len(ids), tokens


class TokenFile:
    """Random access to one file: ``ids`` are its documents' ids in order."""

    def __init__(self, source: pa.NativeFile):
        self.source, size = source, source.size()
        n, descriptor, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != SEEKABLE_MAGIC or descriptor != 0x80:
            raise ValueError("not a seekable file with checksums")
        start = size - 9 - n * TABLE_ENTRY.itemsize
        self.table = np.frombuffer(self._at(start, n * TABLE_ENTRY.itemsize), TABLE_ENTRY)
        self.offsets = np.cumsum([0, *self.table["packed"]], dtype=np.int64)
        body = self._at(int(self.offsets[-1]) + 8, 8 * n + 1)
        self.ids, self.width = np.frombuffer(body[:-1], "<i8"), body[-1]
        self.unpack = zstandard.ZstdDecompressor()

    def _at(self, offset: int, n: int) -> bytes:
        self.source.seek(offset)
        return self.source.read(n)

    def tokens(self, k: int) -> np.ndarray:
        """The token ids of the k-th document; raises if they are damaged."""
        frame = self._at(int(self.offsets[k]), int(self.table["packed"][k]))
        body = self.unpack.decompress(frame, max_output_size=int(self.table["size"][k]))
        if xxhash.xxh64_intdigest(body) & 0xFFFFFFFF != self.table["check"][k]:
            raise ValueError(f"document {self.ids[k]}: its token ids do not match their checksum")
        return np.frombuffer(body, f"<u{self.width}")

    def document(self, doc_id: int) -> np.ndarray:
        """The token ids of one document by its id."""
        k = int(np.searchsorted(self.ids, doc_id))
        if k == len(self.ids) or self.ids[k] != doc_id:
            raise KeyError(doc_id)
        return self.tokens(k)


def write_tokens(docs: DataFrame, tokenizer_json: str, end_id: int, out_dir: str) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write files below
    ``out_dir`` in ascending doc_id order. Returns the table of files: (part,
    path, n_docs, n_tokens, start), ``start`` being the tokens in all earlier
    files.

    A null or empty text is the end id alone. Rows with the same doc_id stay
    separate documents, in text order; a null doc_id is written as the lowest
    64-bit integer. An empty table makes no documents.
    """
    spec = docs.sparkSession.sparkContext.broadcast((tokenizer_json, end_id))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = spec.value
        encoder, mark = word_encoder(tokenizer), np.array([end], "<u4").tobytes()

        def documents():
            for batch in batches:
                data, at = text_bytes(batch.column(1))
                texts = (data[a:b].tobytes() for a, b in zip(at[:-1], at[1:]))
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                    yield doc_id, ids + mark

        store, folder = open_store(out_dir)
        store.create_dir(folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex}.zst"
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            n, tokens = write_file(out, documents(), 2 if max(end, len(encoder.ends)) <= 1 << 16 else 4)
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "path": f"{out_dir}/{name}", "n_docs": n, "n_tokens": tokens}])

    lowest = F.lit(-(1 << 63)).cast("long")
    ordered = (docs.select(F.coalesce(F.col("doc_id"), lowest).alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    files = stored(ordered.mapInArrow(write, "part long, path string, n_docs long, n_tokens long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_tokens(files: DataFrame) -> DataFrame:
    """Read all documents back: (doc_id, start, n_tokens, ids_crc32), with
    ``start`` the tokens before the document and the CRC-32 of its ids as
    little-endian 32-bit integers. Damaged frames raise an error."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["path"])
                with store.open_input_file(path) as source:
                    file = TokenFile(source)
                    tokens = file.table["size"].astype(np.int64) // file.width
                    checks = [zlib.crc32(file.tokens(k).astype("<u4").tobytes()) for k in range(len(tokens))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.ids), pa.array(row["start"] + np.cumsum(tokens) - tokens),
                     pa.array(tokens), pa.array(checks, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    n = max(1, files.count())
    return (files.select("path", "start").repartition(n)
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def tokenized_documents(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None,
                        tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the token files of ``docs`` (all stored documents by default) to
    a new shared folder and return what they hold, read back from them.
    ``tokenizer`` is the path of a tokenizer file; by default the word
    tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as source:
        spec = source.read()
    docs = docs if docs is not None else load(spark, tables_dir, "documents")
    return read_tokens(write_tokens(docs, spec, end_id, scratch_dir(spark)))
