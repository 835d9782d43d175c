"""Token ids of a corpus in compressed, searchable shards.

Each shard holds its ids as a wavelet matrix: one plane of bits per bit of an id, the next
plane ordered by the one above, with running counts of ones.  Any token can be read, and any
id counted or located, without decoding the rest.  Shards are rows of Parquet files, so every
store that Spark writes to can keep them.
"""

from __future__ import annotations

import itertools
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.bpe import byte_characters
from ledgerloom.llm.common import portions
from ledgerloom.plans.workspace import fresh_folder

#: A shard is closed once it has so many ids; a longer document makes a longer shard.
SHARD_IDS = 1 << 20

#: Texts encoded by one task, in bytes.  A task encodes each distinct piece once, so large tasks save work.
TASK_BYTES = 64 << 20

#: The id that ends a document.
END_ID = 0

#: Bits between two stored counts of ones.
_RANK_STEP = 512

_SHARD_SCHEMA = (
    "part int, shard int, doc_ids array<{id}>, lengths array<bigint>, n_ids bigint, planes array<binary>, ones array<binary>"
)


@dataclass
class WaveletMatrix:
    """A sequence of ids as bit planes, highest bit first."""

    size: int
    planes: list[bytes]
    ones: list[bytes]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, ones = [], []
        for bit in reversed(range(max(int(ids.max(initial=0)).bit_length(), 1))):
            high = (ids >> ids.dtype.type(bit)) & ids.dtype.type(1) == 1
            packed = np.packbits(high)
            padded = np.pad(high, (0, -len(high) % _RANK_STEP)).reshape(-1, _RANK_STEP)
            ones.append(np.concatenate([[0], np.cumsum(np.count_nonzero(padded, axis=1))]).astype("<u4").tobytes())
            planes.append(packed.tobytes())
            ids = np.concatenate([ids[~high], ids[high]])
        return cls(len(ids), planes, ones)

    def _ones_before(self, level: int, position: int) -> int:
        counts = np.frombuffer(self.ones[level], "<u4")
        step = position // _RANK_STEP
        bits = np.unpackbits(np.frombuffer(self.planes[level], np.uint8)[step * _RANK_STEP // 8 : -(-position // 8)])
        return int(counts[step]) + int(np.count_nonzero(bits[: position - step * _RANK_STEP]))

    def _total_ones(self, level: int) -> int:
        return int(np.frombuffer(self.ones[level], "<u4")[-1])

    def access(self, position: int) -> int:
        """The id at ``position``."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = plane[position // 8] >> (7 - position % 8) & 1
            before = self._ones_before(level, position)
            position = self.size - self._total_ones(level) + before if bit else position - before
            value = value << 1 | bit
        return value

    def _range_of(self, value: int, end: int) -> tuple[int, int]:
        """Where ``value`` lies in the order below the last plane, up to position ``end`` of the sequence."""
        start, depth = 0, len(self.planes)
        if value >> depth:
            return 0, 0
        for level in range(depth):
            low, high = self._ones_before(level, start), self._ones_before(level, end)
            if value >> (depth - 1 - level) & 1:
                zeros = self.size - self._total_ones(level)
                start, end = zeros + low, zeros + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs before position ``end``."""
        start, stop = self._range_of(value, self.size if end is None else end)
        return stop - start

    def locate(self, value: int) -> np.ndarray:
        """All positions of ``value``, in order."""
        start, stop = self._range_of(value, self.size)
        places = np.arange(start, stop)
        for level in reversed(range(len(self.planes))):
            if not len(places):
                break
            bits = np.unpackbits(np.frombuffer(self.planes[level], np.uint8), count=self.size)
            one = value >> (len(self.planes) - 1 - level) & 1
            places = np.flatnonzero(bits == one)[places - (self.size - self._total_ones(level)) * one]
        return places

    def decode(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for bit, plane in enumerate(reversed(self.planes)):
            high = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.size).view(bool)
            zeros = self.size - int(np.count_nonzero(high))
            above = np.empty_like(ids)
            above[~high] = ids[:zeros]
            above[high] = ids[zeros:] | kind(1 << bit)
            ids = above
        return ids


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer file, each distinct piece of them once.

    Such a tokenizer never joins characters across the start of a gap between words, nor a
    letter with a mark after it.  Texts are therefore cut there, the distinct pieces are
    encoded by the tokenizer, and their ids are strung together.  Texts that contain a special
    token are one piece.
    """

    #: Text cut at a time, in characters, and pieces encoded at a time.
    _CUT_CHARACTERS, _PIECES = 4 << 20, 1000
    #: What the tokenizer's split pattern takes for white space beyond ASCII, each as the number its UTF-8 bytes make.
    _WIDE_SPACES = [int.from_bytes(chr(c).encode(), "big") for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        # The tokenizer doesn't split a word of letters, so its merges can be applied directly.
        self._word = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+" if self._tokenizer.normalizer is None else "(?!)")
        self._characters = dict(enumerate(byte_characters()))

    def _pieces(self, texts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
        """All pieces of ``texts`` in a row, and how many each text has."""
        encoded = [text.encode() for text in texts]
        data, ends = np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)])
        space = (data == 32) | ((data >= 9) & (data <= 13))
        letter = ((data | 32) >= 97) & ((data | 32) <= 122)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (space[1:] & ~space[:-1]) | (letter[:-1] & ~letter[1:] & (data[1:] < 128))
        wide = np.flatnonzero(cut[1:-1] & (data[:-1] >= 128)) + 1
        last_two = data[wide - 2] * np.int64(256) + data[wide - 1]
        cut[wide[np.isin(last_two, self._WIDE_SPACES) | np.isin(data[wide - 3] * np.int64(65536) + last_two, self._WIDE_SPACES)]] = False
        for place, text in enumerate(texts):
            if any(token in text for token in self._special):
                cut[ends[place] : ends[place + 1]] = False
        cut[ends] = True
        starts = np.flatnonzero(cut)
        pieces = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))
        return pieces, np.diff(np.searchsorted(starts, ends))

    def _ids(self, pieces: pa.StringArray) -> pa.LargeListArray:
        """The tokenizer's ids of each piece."""
        found, lengths = [np.empty(0, self.dtype)], [0]
        merge, is_word, characters = self._tokenizer.model.tokenize, self._word.fullmatch, self._characters
        for start in range(0, len(pieces), self._PIECES):
            some = pieces[start : start + self._PIECES].to_pylist()
            split = [piece for piece in some if not is_word(piece)]
            groups = (split[place : place + 100] for place in range(0, len(split), 100))  # the tokenizer's own results are large
            others = (one for group in groups for one in self._tokenizer.encode_batch_fast(group, add_special_tokens=False))
            ids = [
                [token.id for token in merge(piece.encode().decode("latin-1").translate(characters))] if is_word(piece) else next(others).ids
                for piece in some
            ]
            lengths += map(len, ids)
            found.append(np.fromiter(itertools.chain.from_iterable(ids), self.dtype))
        return pa.LargeListArray.from_arrays(np.cumsum(lengths), np.concatenate(found))

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text.  All texts are cut before the first is returned."""
        cut = [self._pieces(some) for some in portions(texts, self._CUT_CHARACTERS)]
        counts = [count for _, count in cut]
        nothing = pa.array([""])  # so that there always is a piece
        pieces = pa.chunked_array([*(piece for piece, _ in cut), nothing]).dictionary_encode().combine_chunks()
        del cut
        ids, start = self._ids(pieces.dictionary), 0
        for count in counts:
            found = ids.take(pieces.indices[start : start + count.sum()])
            ends = found.offsets.to_numpy()[np.cumsum(count)]
            yield from np.split(found.flatten().to_numpy(), ends[:-1])
            start += count.sum()


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """``batches`` together, in tables of at least ``TASK_BYTES`` except the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(one.nbytes for one in held) >= TASK_BYTES:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def write_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode the texts of ``docs`` (null as empty) and write them as shards in order of doc_id.

    Each document's ids are followed by ``end_id``.  Null ids come first, rows of one id in
    the order of a hash of their text.  ``path`` is a new folder in any store of Spark's.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    volume = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = texts.repartitionByRange(max(1, -(-volume // TASK_BYTES)), "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    id_type = pa.int64() if kind == "bigint" else None

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file)
        part, shard = TaskContext.get().partitionId(), 0
        ending = np.array([end_id], encoder.dtype)
        doc_ids: list = []
        parts: list[np.ndarray] = []
        held = 0

        def closed() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate(parts))
            lengths = [len(ids) + 1 for ids in parts[::2]]
            row = [[part], [shard], pa.array([doc_ids], pa.list_(id_type) if id_type else None), [lengths], [matrix.size], [matrix.planes], [matrix.ones]]
            return pa.RecordBatch.from_arrays(
                [pa.array(row[0], pa.int32()), pa.array(row[1], pa.int32()), row[2], pa.array(row[3], pa.list_(pa.int64())),
                 pa.array(row[4], pa.int64()), pa.array(row[5], pa.list_(pa.binary())), pa.array(row[6], pa.list_(pa.binary()))],
                names=["part", "shard", "doc_ids", "lengths", "n_ids", "planes", "ones"],
            )

        for block in _blocks(batches):
            texts = (text.as_py() for text in block.column("text"))
            for doc_id, ids in zip(block.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                doc_ids.append(doc_id)
                parts += [ids, ending]
                held += len(ids) + 1
                if held >= SHARD_IDS:
                    yield closed()
                    doc_ids, parts, held, shard = [], [], 0, shard + 1
        if parts:
            yield closed()

    ordered.mapInArrow(encoded, _SHARD_SCHEMA.format(id=kind)).write.option("compression", "zstd").parquet(path)


def read_documents(shards: DataFrame) -> DataFrame:
    """Each document's place and checksum, from the shards alone: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes the end id, and
    ``ids_crc32`` is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                cell = {name: batch.column(name)[row] for name in batch.schema.names}
                ids = WaveletMatrix(cell["n_ids"].as_py(), cell["planes"].as_py(), []).decode().astype("<u4")
                ends = np.cumsum(lengths := cell["lengths"].values.to_numpy())
                sums = [zlib.crc32(ids[end - length : end]) for end, length in zip(ends, lengths, strict=True)]
                place = pa.repeat(cell["part"], len(ends)), pa.repeat(cell["shard"], len(ends))
                yield pa.RecordBatch.from_arrays(
                    [*place, cell["doc_ids"].values, pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["part", "shard", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    documents = shards.select("part", "shard", "doc_ids", "lengths", "n_ids", "planes").mapInArrow(
        decoded, f"part int, shard int, doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select(
        "part", F.coalesce(F.sum("n_ids").over(before.orderBy("part")), F.lit(0)).alias("part_start")
    )
    within = F.coalesce(F.sum("n_ids").over(before.partitionBy("part").orderBy("shard")), F.lit(0))
    starts = shards.select("part", "shard", within.alias("shard_start")).join(parts, "part")
    return documents.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("start") + F.col("shard_start") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32"
    )


def occurrences(shards: DataFrame, token_id: int) -> DataFrame:
    """Every place of ``token_id``: part, shard, position."""

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                places = WaveletMatrix(row["n_ids"], row["planes"], row["ones"]).locate(token_id)
                yield pa.RecordBatch.from_pydict(
                    {"part": pa.array([row["part"]] * len(places), pa.int32()), "shard": pa.array([row["shard"]] * len(places), pa.int32()), "position": pa.array(places, pa.int64())}
                )

    return shards.select("part", "shard", "n_ids", "planes", "ones").mapInArrow(located, "part int, shard int, position bigint")


def write_and_read(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write ``docs`` as shards to the shared work folder; what :func:`read_documents` reads from them."""
    path = f"{fresh_folder(docs.sparkSession, 'token-files')}/shards"
    write_shards(docs, path, tokenizer_file)
    return read_documents(docs.sparkSession.read.parquet(path))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids written to shards and read back."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return write_and_read(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
