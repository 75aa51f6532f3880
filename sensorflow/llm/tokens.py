"""Tokenised corpora as canonical Huffman blocks.

Token ids are counted over the whole corpus and given canonical prefix codes of
at most 16 bits (more only for vocabularies above 65,536 ids).  The corpus is
written in id order as independent blocks of whole documents.  A block stores
the bit length of every 64 tokens, so a reader can start at any of these points;
decoding follows all of them at once, one table lookup per token.

The files are Parquet: ``codes`` (``id``, ``bits``) and ``blocks`` (``start``,
``doc_ids``, ``lengths``, ``steps``, ``payload``).
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.ordering import carry_totals
from sensorflow.settings import materialize
from sensorflow.shipping import ship_by_value

ship_by_value(__name__)

STEP = 64
BLOCK_TOKENS = 1 << 18
# Text encoded at once, and ids a Python worker remembers before it starts afresh.
CHUNK_BYTES = 4 << 20
REMEMBERED_IDS = 1 << 23
# What a byte of UTF-8 text says about its character.
SPACE, LETTER, MARK, OTHER = 1, 2, 3, 4
KINDS = np.array([OTHER if b > 127 else LETTER if chr(b).isalnum() else MARK if 32 < b < 127 else 0 for b in range(256)], "u1")
KINDS[[9, 10, 11, 12, 13, 32]] = SPACE
# First two bytes of the characters that may be white space outside ASCII.
RARE_SPACES = np.isin(np.arange(1 << 16), [0xC285, 0xC2A0, 0xE19A, 0xE1A0, 0xE280, 0xE281, 0xE380])
BLOCKS = "start long, doc_ids array<long>, lengths array<long>, steps binary, payload binary"


def word_starts(text: np.ndarray) -> np.ndarray:
    """For each byte of a UTF-8 text, whether a byte-level tokenizer surely
    starts a new piece there.

    Such a tokenizer splits a text into runs of letters, of digits and of other
    marks, each with one space before it, and runs of white space, whose last
    character stands alone before a word.  Only borders that ASCII characters
    decide are given, so no table of Unicode letters is needed.
    """
    kind = KINDS[text]
    rare = np.flatnonzero(RARE_SPACES[text[:-1].astype("u2") << 8 | text[1:]])
    for i in range(3):
        kind[np.minimum(rare + i, len(kind) - 1)] = 0
    space, solid = kind == SPACE, kind > SPACE
    starts = np.zeros(len(text), dtype=bool)
    starts[1:] = solid[:-1] & space[1:]
    starts[1:] |= (kind[:-1] == LETTER) & (kind[1:] == MARK)
    starts[1:] |= (space & (text != 32))[:-1] & solid[1:]
    starts[:-1] |= space[:-1] & solid[1:]
    return starts


class WordEncoder:
    """Encodes whole texts with a tokenizer, each different word once.

    A byte-level tokenizer encodes every piece of a text on its own, so the ids
    of a text are those of its words; words seen before are looked up.  A text
    that holds one of the tokenizer's added tokens, such as ``<|endoftext|>``,
    goes to it as a whole, and so does every text of a tokenizer of another kind.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        first = self.tokenizer.pre_tokenizer
        self.by_piece = (
            self.tokenizer.normalizer is None
            and isinstance(first, ByteLevel)
            and first.use_regex
            and not first.add_prefix_space
        )
        # Words are handed over many at a time, which these would cut or fill up.
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)").search
        self._forget()

    def _forget(self) -> None:
        ids = "u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "u4"
        self.words, self.ids, self.sizes = pa.array([], pa.string()), np.zeros(0, ids), np.zeros(0, "i4")

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        raw = [t.encode() for t in texts]
        ends = np.cumsum([0, *map(len, raw)])
        data = np.frombuffer(b"".join(raw), dtype="u1")
        starts = word_starts(data) if self.by_piece else np.zeros(len(data), dtype=bool)
        for i, text in enumerate(texts):
            if self.by_piece and self.added(text):
                starts[ends[i] : ends[i + 1]] = False
        filled = np.diff(ends) > 0
        starts[ends[1:][filled] - 1] = False  # judged by the text after it
        starts[ends[:-1][filled]] = True
        at = np.append(np.flatnonzero(starts), len(data)).astype("i4")
        words = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data)).dictionary_encode()
        place = self._places(words.dictionary)[words.indices.to_numpy()]
        begins = np.cumsum(self.sizes) - self.sizes
        for part in np.split(place, np.searchsorted(at, ends[1:-1])):
            size = self.sizes[part]
            before = np.cumsum(size) - size
            yield self.ids[np.repeat(begins[part] - before, size) + np.arange(size.sum())]

    def _places(self, words: pa.StringArray) -> np.ndarray:
        """Where each of these different words is remembered, new ones included."""
        if len(self.ids) > REMEMBERED_IDS:
            self._forget()
        place = np.full(len(words), -1)
        # Looked up from the remembered side, so that only the words of this chunk are hashed.
        found = pc.index_in(self.words, value_set=words)
        place[found.drop_null().to_numpy()] = np.flatnonzero(found.is_valid())
        unknown = place < 0
        new = words.filter(pa.array(unknown))
        place[unknown] = len(self.words) + np.arange(len(new))
        ids, sizes = [self.ids], [self.sizes]
        for i in range(0, len(new), 4096):
            some = new[i : i + 4096].to_pylist()
            encoded = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(encoded.ids, dtype=self.ids.dtype))
            sizes.append(np.bincount(np.array(encoded.word_ids, dtype="i4"), minlength=len(some)).astype("i4"))
        self.words, self.ids, self.sizes = pa.concat_arrays([self.words, new]), np.concatenate(ids), np.concatenate(sizes)
        return place


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id``, ``n`` and the compressed ``ids`` of every text with
    ``end_id`` appended, checkpointed in ``doc_id`` order (nulls first, equal
    ids by text).  A null text is empty."""
    vocabulary = Path(tokenizer_file).read_text(encoding="utf-8")
    # A Python worker keeps a broadcast value over its tasks, and with it the words it has met.
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary})

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, pack = shared.value, zstandard.ZstdCompressor(level=1)
        if "encoder" not in kept:
            kept["encoder"] = WordEncoder(kept["vocabulary"])
        for batch in batches:
            read = np.cumsum(pc.binary_length(batch.column("text")), dtype="i8")
            firsts = np.unique(read // CHUNK_BYTES, return_index=True)[1].tolist()
            for at, end in pairwise([*firsts, batch.num_rows]):
                part, sizes, packed = batch.slice(at, end - at), [], []
                for ids in kept["encoder"].encode(part.column("text").to_pylist()):
                    ids = np.append(ids, np.uint32(end_id))
                    small = ids.astype("<u2") if ids.max() < 65536 else ids
                    sizes.append(len(ids))
                    packed.append(bytes([small.itemsize]) + pack.compress(small.tobytes()))
                columns = [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "ids"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    laid = texts.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    return materialize(laid.mapInArrow(encode, "doc_id long, n long, ids binary"))


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed[1:]), dtype=f"<u{packed[0]}")


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Bits of an optimal prefix code of at most ``limit`` bits (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, dtype=np.int64)
    order = np.argsort(counts, kind="stable")
    leaves, packages, levels = counts[order].astype(np.float64), np.zeros(0), []
    for _ in range(limit):
        merged = np.concatenate([leaves, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(np.cumsum(rank < n))
        merged = merged[rank]
        half = len(merged) // 2
        packages = merged[: 2 * half : 2] + merged[1 : 2 * half : 2]
    bits, take = np.zeros(n, dtype=np.int64), 2 * n - 2
    for leaf_count in reversed(levels):
        if not take:
            break
        chosen = leaf_count[take - 1]
        bits[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return bits


def canonical_codes(bits: np.ndarray) -> np.ndarray:
    """The code of each entry: counted upwards by length, then by position."""
    order = np.argsort(bits, kind="stable")
    size = bits[order]
    top = int(size[-1]) if len(size) else 0
    steps = np.left_shift(1, top - size)
    codes = np.zeros(len(bits), dtype=np.int64)
    codes[order] = (np.cumsum(steps) - steps) >> (top - size)
    return codes


def encode_block(ids: np.ndarray, codes: np.ndarray, bits: np.ndarray) -> tuple[bytes, bytes]:
    """Bit lengths of every ``STEP`` tokens, and the packed codes."""
    size = bits[ids]
    steps = np.add.reduceat(size, np.arange(0, len(ids), STEP)).astype("<u2")
    ends = np.cumsum(size)
    at = ends - size
    # Codes that start in the same 32 bits are added up; what passes their end belongs to the next 32.
    placed = (codes[ids] << (64 - (at & 31) - size)).view("u8")
    sums = np.add.reduceat(placed, np.flatnonzero(np.diff(at >> 5, prepend=-1)))
    words = np.append(sums >> np.uint64(32), np.uint64(0))
    words[1:] += sums & np.uint64(0xFFFFFFFF)
    return steps.tobytes(), words.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8]


def decoding_table(ids: np.ndarray, bits: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Longest code, and the id and code length for every prefix that long."""
    order = np.argsort(bits, kind="stable")
    top = int(bits.max())
    spans = np.left_shift(1, top - bits[order])
    symbol, length = np.zeros(1 << top, dtype=np.uint32), np.ones(1 << top, dtype=np.int64)
    symbol[: spans.sum()], length[: spans.sum()] = np.repeat(ids[order], spans), np.repeat(bits[order], spans)
    return top, symbol, length


def decode_block(count: int, steps: bytes, payload: bytes, table: tuple[int, np.ndarray, np.ndarray]) -> np.ndarray:
    top, symbol, length = table
    sizes = np.frombuffer(steps, dtype="<u2").astype(np.int64)
    at = np.cumsum(sizes) - sizes
    data = np.frombuffer(payload + bytes(8), dtype=np.uint8).astype(np.int64)
    words = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    out = np.zeros((STEP, len(sizes)), dtype=np.uint32)
    last = len(words) - 1
    for i in range(STEP):
        prefix = words[np.minimum(at >> 3, last)] >> (32 - top - (at & 7)) & (1 << top) - 1
        out[i] = symbol[prefix]
        at += length[prefix]
    return out.T.reshape(-1)[:count]


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> None:
    """Encode every text of ``docs`` and write the token files to ``folder``."""
    laid = tokenize(docs, tokenizer_file, end_id)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for packed in batch.column("ids").to_pylist():
                part = np.bincount(_unpack(packed))
                if len(part) > len(total):
                    total, part = part, total
                total[: len(part)] += part
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    counted = laid.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    rows = sorted(counted.collect())  # one row per id of the vocabulary
    ids, counts = (np.array([r[i] for r in rows], dtype=np.int64) for i in (0, 1))
    limit = max(16, int(np.ceil(np.log2(max(len(ids), 2)))))
    bits = code_lengths(counts, limit)
    spark = docs.sparkSession
    lengths = list(zip(ids.tolist(), bits.tolist(), strict=True))
    spark.createDataFrame(lengths, "id long, bits int").coalesce(1).write.parquet(f"{folder}/codes")
    code_of, bits_of = (np.zeros(int(ids.max()) + 1 if len(ids) else 1, dtype=np.int64) for _ in range(2))
    code_of[ids], bits_of[ids] = canonical_codes(bits), bits

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                held.append(row)
                size += row["n"]
                if size >= BLOCK_TOKENS:
                    yield block(held)
                    held, size = [], 0
        if held:
            yield block(held)

    def block(rows: list[dict]) -> pa.RecordBatch:
        steps, payload = encode_block(np.concatenate([_unpack(r["ids"]) for r in rows]), code_of, bits_of)
        row = {
            "start": rows[0]["start"], "doc_ids": [r["doc_id"] for r in rows], "lengths": [r["n"] for r in rows],
            "steps": steps, "payload": payload,
        }
        kinds = {"start": pa.int64(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64())}
        kinds |= {"steps": pa.binary(), "payload": pa.binary()}
        return pa.RecordBatch.from_pylist([row], schema=pa.schema(kinds.items()))

    placed = carry_totals(laid.withColumn("all", F.lit("")), "all", "n", "start")
    placed.mapInArrow(encode, BLOCKS).write.parquet(f"{folder}/blocks")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` and the token ``ids`` of every document."""
    return _decode(spark, folder, "ids array<long>", lambda i: i.astype(np.int64), pa.list_(pa.int64()))


def read_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of each document's
    ids as little-endian 32-bit integers."""
    return _decode(spark, folder, "ids_crc32 long", lambda i: zlib.crc32(i.astype("<u4").tobytes()), pa.int64())


def _decode(spark: SparkSession, folder: str, column: str, shown, kind: pa.DataType) -> DataFrame:
    codes = sorted(spark.read.parquet(f"{folder}/codes").collect())
    ids, bits = (np.array([r[i] for r in codes], dtype=np.int64) for i in (0, 1))
    name = column.split()[0]

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(ids, bits) if len(ids) else None
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"])
                ends = np.cumsum(lengths)
                tokens = decode_block(int(ends[-1]), row["steps"], row["payload"], table)
                cut = [shown(t) for t in np.split(tokens, ends[:-1])]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(cut, kind)], names=["doc_id", "start", "n_tokens", name])

    return spark.read.parquet(f"{folder}/blocks").mapInArrow(decode, f"doc_id long, start long, n_tokens long, {column}")
