"""Byte-level BPE: texts to token ids and back.

Merges are applied to all distinct words of a batch at once.  An index maps each pair of
neighbouring symbols to every position where it stands; the pairs are taken in order of
their rank, and each merge files the pairs that it creates.  This equals merging word by
word, because a merge can only create pairs that rank after it.
"""

from __future__ import annotations

import heapq
import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What the split pattern of byte-level tokenizers takes for white space.
_GAP = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Texts handled at a time, and bytes of encoded words that a task remembers.
_TEXTS_AT_ONCE = 1024
_REMEMBERED_BYTES = 64 << 20

_NO_PAIR = np.iinfo(np.int32).max


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes take those from
    U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = itertools.count(0x100)
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


def _described(tokenizer_file: str) -> dict:
    with open(tokenizer_file, encoding="utf-8") as file:
        described = json.load(file)
    if described["model"]["type"] != "BPE" or described.get("normalizer") or described["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError(f"{tokenizer_file} describes no byte-level BPE tokenizer without a normalizer")
    return described


class Decoder:
    """The bytes of each token of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_file: str) -> None:
        described = _described(tokenizer_file)
        byte_of = {char: byte for byte, char in enumerate(byte_characters())}
        self._bytes = {i: bytes(byte_of[char] for char in token) for token, i in described["model"]["vocab"].items()}
        self._bytes |= {token["id"]: token["content"].encode() for token in described["added_tokens"]}

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD, unknown ids nothing."""
        table = self._bytes
        return b"".join([table.get(i, b"") for i in ids.tolist()]).decode("utf-8", "replace")


class Encoder:
    """Encodes with the vocabulary and merges of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        described = _described(tokenizer_file)
        model = described["model"]
        self._split = Tokenizer.from_file(tokenizer_file).pre_tokenizer.pre_tokenize_str
        vocabulary: dict[str, int] = model["vocab"]
        self._symbols = np.array([vocabulary[char] for char in byte_characters()], np.int32)
        self._load_merges([m.split(" ") if isinstance(m, str) else m for m in model["merges"]], vocabulary)
        self._special: dict[str, int] = {}
        for token in described["added_tokens"]:
            if token["single_word"] or token["lstrip"] or token["rstrip"] or token["normalized"]:
                raise ValueError(f"added token {token['content']!r} takes its surroundings into account")
            self._special[token["content"]] = token["id"]
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_text = re.compile("(" + ("|".join(map(re.escape, longest_first)) or "(?!)") + ")")
        # No token reaches across the start of a gap, so a text is cut there.
        self._word = re.compile(f"[{_GAP}]*[^{_GAP}]+|[{_GAP}]+")
        self._follows = re.compile(f"[{_GAP}]+[^{_GAP}]")
        self._known: dict[str, bytes] = {}
        self._held = 0

    def _load_merges(self, merges: list[list[str]], vocabulary: dict[str, int]) -> None:
        rank_of: dict[str, int] = {}
        for rank, (left, right) in enumerate(merges):
            if max(rank_of.get(left, -1), rank_of.get(right, -1)) >= rank or left + right in rank_of:
                raise ValueError("merges must be listed after those that make their parts, each token once")
            rank_of[left + right] = rank
        self._ids_by_rank = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        self._base = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self._base + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self._keys, self._ranks = np.append(keys[order], np.iinfo(np.int64).max), np.append(order, _NO_PAIR).astype(np.int32)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self._base + right
        found = np.searchsorted(self._keys, keys)
        return np.where(self._keys[found] == keys, self._ranks[found], _NO_PAIR)

    def _merged(self, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids that ``symbols`` merge into, and which positions hold them.

        ``first`` marks the first symbol of each piece; nothing merges across it.
        """
        n = len(symbols)
        # Position n stands for "no neighbour"; it never forms a pair.
        symbols = np.append(symbols, -1).astype(np.int32)
        after = np.where(np.append(first[1:], True), n, np.arange(1, n + 1)).astype(np.int32)
        before = np.append(np.where(first, n, np.arange(-1, n - 1)), n).astype(np.int32)
        after = np.append(after, np.int32(n))
        alive = np.ones(n, bool)
        merged_now = np.zeros(n + 1, bool)
        rank_at = self._pair_ranks(symbols, symbols[after])
        index: dict[int, list[np.ndarray]] = {}

        def file(positions: np.ndarray) -> list[int]:
            """Add positions to the lists of their pairs; the ranks that had no list."""
            ranks = rank_at[positions]
            positions, ranks = positions[ranks != _NO_PAIR], ranks[ranks != _NO_PAIR]
            if not len(ranks):
                return []
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            starts = np.flatnonzero(np.diff(ranks, prepend=-1))
            new = []
            for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)]):
                if rank not in index:
                    index[rank] = []
                    new.append(rank)
                index[rank].append(positions[start:end])
            return new

        active = file(np.arange(n, dtype=np.int32))
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.sort(np.concatenate(lists))
            at = at[rank_at[at] == rank]  # other merges may have taken a pair apart
            if not len(at):
                continue
            if len(at) > 1 and symbols[at[0]] == symbols[after[at[0]]]:
                # In a run of one symbol, every second pair overlaps the one before.
                starts_run = np.append(True, after[at[:-1]] != at[1:])
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(starts_run, place, 0))) % 2 == 0]
            taken = after[at]
            symbols[at] = self._ids_by_rank[rank]
            alive[taken] = False
            rank_at[taken] = _NO_PAIR
            after[at] = after[taken]
            before[after[at]] = at
            merged_now[at] = True
            previous = before[at]
            changed = np.concatenate([at, previous[~merged_now[previous]]])
            merged_now[at] = False
            rank_at[changed] = self._pair_ranks(symbols[changed], symbols[after[changed]])
            for one in file(changed):
                heapq.heappush(active, one)
        return symbols[:-1][alive], alive

    def _learn(self, words: list[str]) -> None:
        """Encode distinct words and remember their ids."""
        # Words that follow a gap split alike in any company; splitting many at once is faster.
        later = [word for word in words if self._follows.match(word)]
        single = list(set(words).difference(later))
        words = single + later
        together = ["".join(later[start : start + 1000]) for start in range(0, len(later), 1000)]
        sizes = [len(piece) for part in [*single, *together] for piece, _ in self._split(part)]
        data = [word.encode() for word in words]
        symbols = self._symbols[np.frombuffer(b"".join(data), np.uint8)]
        first = np.zeros(len(symbols), bool)
        first[np.cumsum([0, *sizes])[:-1]] = True
        ids, alive = self._merged(symbols, first)
        ends = np.cumsum([0, *map(len, data)])
        kept = (4 * np.append(0, np.cumsum(alive))[ends]).tolist()
        data = ids.astype("<i4").tobytes()
        self._known.update(zip(words, [data[start:end] for start, end in itertools.pairwise(kept)], strict=True))
        self._held += len(data) + 2 * len(symbols) + 160 * len(words)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if self._held > _REMEMBERED_BYTES:
            self._known, self._held = {}, 0
        parts = [self._special_text.split(text) for text in texts]
        cut = [[self._word.findall(part) for part in some[::2]] for some in parts]
        new = {word for some in cut for words in some for word in words}.difference(self._known)
        if new:
            self._learn(list(new))
        known = self._known.__getitem__
        results = []
        for some, plain in zip(parts, cut, strict=True):
            data = [b"".join(map(known, words)) for words in plain]
            for place, special in enumerate(some[1::2]):
                data[place] += np.int32(self._special[special]).astype("<i4").tobytes()
            results.append(np.frombuffer(b"".join(data), "<i4"))
        return results


def encoded(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids", back: str | None = None) -> DataFrame:
    """``docs`` with the token ids of column ``text`` in a new column ``ids``, an array of int.

    With ``back``, a column of that name holds the text decoded from the ids, as a check.

    A null text has the ids of an empty one, none.  Columns named ``ids`` or ``back`` are replaced.  Texts
    of any length are encoded whole; rows keep their order and partition.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_file)
        decoder = Decoder(tokenizer_file) if back else None
        for whole in batches:
            for start in range(0, len(whole), _TEXTS_AT_ONCE):
                batch = whole.slice(start, _TEXTS_AT_ONCE)
                found = encoder.encode([one or "" for one in batch.column(text).to_pylist()])
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found), pa.int32()))
                new = {ids: column}
                if back:
                    new[back] = pa.array(map(decoder.decode, found), pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns, *new.values()], names=[*batch.schema.names, *new])

    kept = docs.drop(ids, *([back] if back else []))
    fields = [T.StructField(ids, T.ArrayType(T.IntegerType()))] + ([T.StructField(back, T.StringType())] if back else [])
    return kept.mapInArrow(encode, T.StructType([*kept.schema.fields, *fields]))


def decoded(tokens: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``tokens`` with the text that its column ``ids`` stands for in a new column ``text``.

    Special tokens show as they are written.  Null ids give an empty text.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(tokenizer_file)
        for batch in batches:
            column = batch.column(ids)
            texts = [decoder.decode(one.values.to_numpy()) if one.is_valid else "" for one in column]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, text])

    kept = tokens.drop(text)
    return kept.mapInArrow(decode, T.StructType([*kept.schema.fields, T.StructField(text, T.StringType())]))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: its token count and digests of ids and text."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encoded(docs, tokenizer_file, back="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
