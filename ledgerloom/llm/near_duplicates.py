"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

Documents with equal shingle sets form one class, and only classes are compared.  Classes
that agree in a band of their signatures are candidates.  Their signatures are compared a
batch at a time; a pair is dropped once the posterior probability that it reaches the
threshold is below the chosen miss probability.  Survivors are verified on their full sets.

A group of copies never becomes all its pairs.  First, every band bucket compares its
members with the one that has the fewest shingles of its own, the likely original; then only
members that are still in different components meet, in blocks that hold their sets: bounds
from the shingles that no other candidate has rule out most pairs, and a block returns only
the links that join components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import GAP, SPACES, ascii_lower
from ledgerloom.llm.components import connected
from ledgerloom.plans.workspace import stored

#: Signature values per document: BANDS bands of ROWS values.  Of pairs at similarity 0.8, three in
#: a million share no band.
BANDS, ROWS = 32, 5

#: Signature values compared before each decision, and the chance of dropping a true pair.
BATCH = 16
MISS_PROBABILITY = 1e-5

#: Rounds that compare each bucket with one member; after that, the mean members and shingles per block.
HUB_ROUNDS = 2
BLOCK = 256
BLOCK_SHINGLES = 1_000_000

#: Up to so many candidate ids (some 30 MB) are sent to every task; more are shuffle-joined.
MAX_BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words; sets are near duplicates from ``percent`` % Jaccard similarity."""

    words: int = 5
    percent: int = 80

    def reached(self, common: int, size_a: int, size_b: int) -> bool:
        return 100 * common >= self.percent * (size_a + size_b - common)


def _multipliers() -> np.ndarray:
    return np.random.default_rng(20_011).integers(1, 2**63, size=(BANDS * ROWS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of the shingles of ``length`` words; fewer words are one shingle."""
    if not len(words):
        return words
    length = min(length, len(words))
    hashes = np.full(len(words) - length + 1, length, dtype=np.uint64)
    for start in range(length):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[start : start + len(hashes)]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(hashes ^ (hashes >> np.uint64(32)))


def _word_lists(column: pa.Array) -> Iterator[np.ndarray]:
    values = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    ends = np.cumsum(np.asarray(column.value_lengths().fill_null(0)))
    start = 0
    for end in ends:
        yield values[start:end]
        start = end


def _hashed_words(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash and the hashed words of every row."""
    text = F.btrim(ascii_lower(F.coalesce("text", F.lit(""))), F.lit(SPACES))
    words = F.filter(F.split(text, GAP), lambda word: word != "")
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.transform(words, lambda word: F.xxhash64(word)).alias("words"))


def _profiles(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Per row: doc_id, text_hash, n_shingles, set_digest, signature, bands."""

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = _multipliers()
        band_factors = np.random.default_rng(7).integers(1, 2**63, size=ROWS, dtype=np.uint64) | np.uint64(1)
        for batch in batches:
            sizes, digests, signatures, bands = [], [], [], []
            for words in _word_lists(batch.column("words")):
                shingles = shingle_set(words, similarity.words)
                sizes.append(len(shingles))
                if not len(shingles):
                    digests.append(None), signatures.append(None), bands.append(None)
                    continue
                least = np.full(len(multipliers), 2**32 - 1, dtype=np.uint64)
                for start in range(0, len(shingles), 4096):
                    least = np.minimum(least, ((multipliers * shingles[start : start + 4096]) >> np.uint64(32)).min(axis=1))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                signatures.append(least.astype(np.uint16).tobytes())
                keys = ((least.reshape(BANDS, ROWS) + np.uint64(1)) * band_factors).sum(axis=1, dtype=np.uint64)
                keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + np.arange(BANDS, dtype=np.uint64)
                bands.append(keys.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                    pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                ],
                names=["doc_id", "text_hash", "n_shingles", "set_digest", "signature", "bands"],
            )

    hashed = _hashed_words(docs)
    kind = hashed.schema["doc_id"].dataType.simpleString()
    return hashed.mapInArrow(
        profiled,
        f"doc_id {kind}, text_hash bigint, n_shingles bigint, set_digest binary, signature binary, bands array<bigint>",
    )


def fewest_matches(similarity: float, miss_probability: float = MISS_PROBABILITY) -> np.ndarray:
    """Matches a pair needs after each batch for its posterior to stay above the miss probability.

    With a uniform prior, the similarity after m matches in n values exceeds s with the
    probability that a binomial of n + 1 trials at s is at most m.
    """
    needed = []
    for compared in range(BATCH, BANDS * ROWS + 1, BATCH):
        tail, matches = 0.0, -1
        while tail < miss_probability:
            matches += 1
            chance = math.lgamma(compared + 2) - math.lgamma(matches + 1) - math.lgamma(compared + 2 - matches)
            tail += math.exp(chance + matches * math.log(similarity) + (compared + 1 - matches) * math.log(1 - similarity))
        needed.append(matches)
    return np.array(needed)


def surviving(left: np.ndarray, right: np.ndarray, needed: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Places of the pairs (left[i], right[j]) of signatures that no batch rules out."""
    alive = np.arange(len(i))
    matches = np.zeros(len(i), dtype=np.int64)
    for step, least in enumerate(needed):
        part = slice(step * BATCH, (step + 1) * BATCH)
        matches = matches + (left[i[alive], part] == right[j[alive], part]).sum(axis=1)
        keep = matches >= least
        alive, matches = alive[keep], matches[keep]
    return alive


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(len(column), BANDS * ROWS)


def _linked(pairs: DataFrame, classes: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs (a, b) of classes that reach the similarity, verified on their full sets."""

    def plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        needed = fewest_matches(similarity.percent / 100)
        for batch in batches:
            if len(batch):
                rows = np.arange(len(batch))
                alive = surviving(_signatures(batch.column("signature_a")), _signatures(batch.column("signature_b")), needed, rows, rows)
                yield batch.select(["a", "b"]).take(pa.array(alive))

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(_word_lists(batch.column("set_a")), _word_lists(batch.column("set_b")), strict=True):
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(similarity.reached(common, len(one), len(other)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def with_both(pairs: DataFrame, table: DataFrame, column: str, name: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(table.select(F.col("node").alias(side), F.col(column).alias(f"{name}_{side}")), side)
        return pairs.select("a", "b", f"{name}_a", f"{name}_b")

    likely = with_both(pairs, classes, "signature", "signature").mapInArrow(plausible, "a bigint, b bigint")
    return with_both(likely, sets, "shingles", "set").mapInArrow(verified, "a bigint, b bigint")


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (node, component) after joining the components that ``links`` connect."""
    a = labels.select(F.col("node").alias("a"), F.col("component").alias("component_a"))
    b = labels.select(F.col("node").alias("b"), F.col("component").alias("component_b"))
    joined = connected(links.join(a, "a").join(b, "b").select(F.col("component_a").alias("a"), F.col("component_b").alias("b")))
    moved = joined.select(F.col("node").alias("component"), F.col("component").alias("into"))
    return stored(
        labels.join(moved, "component", "left").select("node", F.coalesce("into", "component").alias("component")), "near-labels"
    )


def _comparable(classes: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """The candidates that can have a near duplicate: node, signature, bands, size, shared.

    A shingle that only one candidate has is common to no pair.  ``shared`` counts the others;
    alone, a set can't be closer to another than to this part of itself.
    """
    own = (
        sets.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .where("holders = 1").groupBy("node").agg(F.count("*").alias("own"))
    )
    shared = F.col("n_shingles") - F.coalesce("own", F.lit(0))
    facts = classes.join(sets.select("node").distinct(), "node").join(own, "node", "left").select(
        "node", "signature", "bands", F.col("n_shingles").alias("size"), shared.alias("shared")
    )
    return stored(facts.where(F.col("shared") * 100 >= F.col("size") * similarity.percent), "near-facts")


def _undecided(buckets: DataFrame, labels: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
    """Bucket members with their components, and the buckets with more than one of these and their hub.

    The first hub is the member with the smallest part of its own, later ones are drawn by a
    hash.  Two members have met once either was the hub, so later turns skip such buckets.
    """
    members = buckets.join(labels, "node")
    rank = F.struct(F.lit(0.0) if turn else F.col("own_part"), F.xxhash64(F.lit(turn), "node"))
    hub = F.min(F.struct(rank.alias("rank"), F.col("node").alias("hub"), F.col("component").alias("hub_component")))
    open_buckets = (
        members.groupBy("bucket")
        .agg(
            F.min("component").alias("low"), F.max("component").alias("high"), hub.alias("hub"),
            F.count("*").alias("members"), F.sum("size").alias("shingles"),
        )
        .where(f"low <> high and members > {2 if turn else 1}")
        .select("bucket", "members", "shingles", "hub.hub", "hub.hub_component")
    )
    return members, open_buckets


def _spanning_links(ours: pa.Table, theirs: pa.Table, similarity: Similarity, needed: np.ndarray) -> list[tuple[int, int]]:
    """Links between two blocks of one bucket, as few as join all components that links connect.

    Sizes and signatures rule pairs out; the full sets decide about the others.
    """
    node_a, component_a, size_a, shared_a = (ours.column(name).to_numpy() for name in ("node", "component", "size", "shared"))
    node_b, component_b, size_b, shared_b = (theirs.column(name).to_numpy() for name in ("node", "component", "size", "shared"))
    i, j = np.nonzero(component_a[:, None] != component_b[None, :])
    if ours is theirs:
        i, j = i[i < j], j[i < j]
    possible = similarity.reached(np.minimum(shared_a[i], shared_b[j]), size_a[i], size_b[j])
    i, j = i[possible], j[possible]
    # A pair that shares an earlier band has met there.
    band = ours.column("band")[0].as_py() - 1
    bands_a, bands_b = (np.array(side.column("bands").to_pylist(), dtype=np.int64)[:, :band] for side in (ours, theirs))
    new = ~(bands_a[i] == bands_b[j]).any(axis=1)
    i, j = i[new], j[new]
    alive = surviving(_signatures(ours.column("signature")), _signatures(theirs.column("signature")), needed, i, j)
    i, j = i[alive], j[alive]
    if not len(i):
        return []

    sets_a, sets_b = (np.concatenate(list(_word_lists(side.column("shingles").combine_chunks()))) for side in (ours, theirs))
    ends_a, starts_b = np.cumsum(size_a), np.cumsum(size_b) - size_b
    shingles, numbers = np.unique(np.concatenate([sets_a, sets_b]), return_inverse=True)
    numbers_a, numbers_b = numbers[: len(sets_a)], numbers[len(sets_a) :]
    _, group = np.unique(np.concatenate([component_a, component_b]), return_inverse=True)
    present = np.zeros(len(shingles), dtype=bool)
    links = []
    firsts = np.flatnonzero(np.diff(i, prepend=-1))
    for first, last in zip(firsts, np.append(firsts[1:], len(i)), strict=True):
        one, others = i[first], j[first:last]
        others = others[group[one] != group[len(node_a) + others]]
        if not len(others):
            continue
        mine = numbers_a[ends_a[one] - size_a[one] : ends_a[one]]
        present[mine] = True
        common = np.add.reduceat(present[numbers_b], starts_b, dtype=np.int64)[others]
        present[mine] = False
        for other in others[similarity.reached(common, size_a[one], size_b[others])]:
            if group[one] != group[len(node_a) + other]:
                links.append((node_a[one], node_b[other]))
                group[group == group[len(node_a) + other]] = group[one]
    return links


def _block_links(members: DataFrame, open_buckets: DataFrame, facts: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Links (a, b) between different components that meet in a bucket.

    A bucket's members are dealt to blocks of bounded size; each pair of blocks is one group.
    """
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK, F.col("shingles") / BLOCK_SHINGLES))
    dealt = members.select("bucket", "node", "component").join(open_buckets.select("bucket", blocks.alias("blocks")), "bucket")
    dealt = (
        dealt.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .join(facts, "node").join(sets, "node")
        .withColumn("band", F.array_position("bands", F.col("bucket")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .drop("blocks", "other")
    )

    def compared(table: pa.Table) -> pa.Table:
        ours = theirs = table
        low, high = table.column("low")[0], table.column("high")[0]
        if low != high:
            ours, theirs = (table.filter(pc.equal(table.column("block"), block)) for block in (low, high))
        links = []
        if len(ours) and len(theirs):
            links = _spanning_links(ours, theirs, similarity, fewest_matches(similarity.percent / 100))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return dealt.groupBy("bucket", "low", "high").applyInArrow(compared, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """The near-duplicate group of every row: doc_id, text_hash, n_shingles, component_id, kept.

    Words part at white space and compare with A-Z in lower case.  Rows whose shingle sets
    reach the similarity are linked; ``component_id`` is the smallest doc_id that links
    lead to, and ``kept`` marks the rows that bear it.  A text without words is linked with
    nothing.  A null id takes part in links; its row is kept only if no row of its group has
    an id.  Equal rows get equal results.  Other columns are not read.
    """
    profiles = stored(_profiles(docs, similarity), "near-profiles")
    classes = (
        profiles.where("n_shingles > 0").groupBy("set_digest")
        .agg(
            F.min("doc_id").alias("smallest"), F.min(F.struct("doc_id", "text_hash")).alias("sample"),
            F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"), F.first("bands").alias("bands"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    classes = stored(classes, "near-classes")
    keys = classes.select("node", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1").select("bucket")
    buckets = stored(keys.join(shared, "bucket"), "near-buckets")
    candidates = stored(classes.select("node", "sample").join(buckets.select("node").distinct(), "node"), "near-candidates")
    sets = _candidate_sets(docs, candidates, similarity)
    facts = _comparable(classes, sets, similarity)
    own_part = (1 - F.col("shared") / F.col("size")).alias("own_part")
    buckets = stored(buckets.join(facts.select("node", "size", own_part), "node"), "near-buckets")
    labels = facts.select("node", F.col("node").alias("component"))
    for turn in range(HUB_ROUNDS):
        members, open_buckets = _undecided(buckets, labels, turn)
        with_hub = members.join(open_buckets, "bucket").where("component <> hub_component")
        pairs = with_hub.select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
        labels = _merged(labels, _linked(pairs, classes, sets, similarity))
    members, open_buckets = _undecided(buckets, labels, HUB_ROUNDS)
    labels = _merged(labels, _block_links(members, open_buckets, facts, sets, similarity))
    named = classes.select("node", "set_digest", "smallest").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    groups = named.select("set_digest", "component").join(names, "component").select("set_digest", "component_id")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        profiles.select("doc_id", "text_hash", "n_shingles", "set_digest").join(groups, "set_digest", "left")
        .select("doc_id", "text_hash", "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _candidate_sets(docs: DataFrame, candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """The shingle sets of the candidate classes, each from a row that has it: node, shingles.

    A row that repeats gives its set again, which does no harm: it only repeats comparisons.
    """
    wanted = candidates.select("node", F.col("sample.doc_id").alias("sample_id"), F.col("sample.text_hash").alias("sample_hash"))
    if candidates.count() <= MAX_BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    same = F.col("doc_id").eqNullSafe(F.col("sample_id")) & F.xxhash64("text").eqNullSafe(F.col("sample_hash"))
    texts = docs.select("doc_id", "text").join(wanted, same).select(F.col("node").alias("doc_id"), "text")

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = [shingle_set(words, similarity.words).view(np.int64) for words in _word_lists(batch.column("words"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shingles, pa.list_(pa.int64()))], names=["node", "shingles"])

    sets = _hashed_words(texts).mapInArrow(built, "node bigint, shingles array<bigint>")
    return stored(sets, "near-sets")


def without_near_duplicates(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """The rows of ``docs``, all columns, that are kept: one document of each group."""
    kept = near_duplicate_groups(docs, similarity).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & F.xxhash64(docs["text"]).eqNullSafe(kept["kept_hash"])
    return docs.join(kept, same, "left_semi")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 % or more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs, Similarity(words=3, percent=85)).select("doc_id", "n_shingles", "component_id", "kept")
