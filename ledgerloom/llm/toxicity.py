"""Toxicity from class-conditional Kneser-Ney models.

One smoothed word model is kept for toxic and one for ordinary documents.  Both back off
to counts they share: a word whose use doesn't differ significantly between the classes has
the shared probability in both, and a word unknown to the models is judged by its first
letters.  A document's score compares its log-likelihoods under the two, normalised for length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import GAP, SPACES, ascii_lower, text_crc_fold, words_of
from ledgerloom.plans.workspace import stored

#: A classifier is fitted on about so many labelled documents at most, drawn by a hash of their id.
#: This also bounds the models, which hold words of these documents only.
MAX_TRAINING_DOCUMENTS = 200_000

#: Letters of the stems that unknown words back off to.
STEM_LETTERS = 4

#: Log-likelihoods are divided by the number of words to this power.  At 1, one insult is lost
#: in a long document; at 0, long documents gather chance evidence.
LENGTH_POWER = 0.75

#: Documents from this score on are toxic.
TOXIC_SCORE = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios of words and stems, and the normalised ratio that scores ``TOXIC_SCORE``."""

    words: dict[str, float]
    stems: dict[str, float]
    threshold: float

    def evidence(self, text: str | None) -> float:
        """How much likelier the toxic model finds ``text``, normalised for length; 0 without words."""
        words = words_of(text)
        if not words:
            return 0.0
        known, stems, total = self.words, self.stems, 0.0
        for word in words:
            if word in known:
                total += known[word]
            elif word[:STEM_LETTERS] in stems and len(word) >= STEM_LETTERS:
                total += stems[word[:STEM_LETTERS]]
        return total / len(words) ** LENGTH_POWER

    def score(self, text: str | None) -> float:
        """Toxicity of ``text`` from 0 to 1."""
        distance = 6 * (self.evidence(text) / self.threshold - 1) + math.log(TOXIC_SCORE / (1 - TOXIC_SCORE))
        return 1 / (1 + math.exp(-min(max(distance, -50.0), 50.0)))


def _likelihood_ratios(units: DataFrame, totals: tuple[int, int]) -> dict[bytes, float]:
    """Kneser-Ney log-likelihood ratios of the expressions whose use differs between the classes.

    ``units`` has one row per document and distinct expression: unit, toxic.  ``totals``
    counts ordinary and toxic documents.  An expression is kept when the likelihood-ratio
    statistic of its counts exceeds twice the logarithm of the number of expressions, which
    chance alone is unlikely to reach for any of them.
    """
    counts = stored(
        units.groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")),
        "toxicity-counts",
    )

    def of(name: str) -> list[Column]:
        return [F.count_if(F.col(name) == 1), F.count_if(F.col(name) == 2), F.count_if(F.col(name) > 0), F.sum(name)]

    stats = counts.agg(F.count("*"), *of("ordinary"), *of("toxic")).first()
    backoff, discounts = [], []
    for once, twice, kinds, total in (stats[1:5], stats[5:9]):
        discount = min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.5
        discounts.append(discount)
        backoff.append(discount * (kinds or 0) / max(total or 0, 1))
    documents = sum(totals)
    both = F.col("toxic") + F.col("ordinary")

    def information(name: str, share: float) -> Column:
        return F.when(F.col(name) > 0, F.col(name) * F.log(F.col(name) / (both * F.lit(share)))).otherwise(0.0)

    statistic = 2 * (information("toxic", totals[1] / documents) + information("ordinary", totals[0] / documents))
    kept = counts.where(statistic > 2 * math.log(max(stats[0], 2)))

    def probability(count: int, row, side: int) -> float:
        shared = (row.toxic + row.ordinary) / documents
        return max(count - discounts[side], 0) / totals[side] + backoff[side] * shared

    return {
        row.unit.encode("utf-8"): math.log(probability(row.toxic, row, 1) / probability(row.ordinary, row, 0))
        for row in kept.collect()
    }


def _best_threshold(evidence: DataFrame) -> float:
    """The evidence that parts the classes best: highest F1, in the middle between its neighbours."""
    steps = F.greatest(F.round(F.col("evidence") * 1000), F.lit(0.0)).cast("int")
    bins = sorted(
        (row.step, row.toxic, row.rows)
        for row in evidence.groupBy(F.least(steps, F.lit(100_000)).alias("step"))
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("rows"))
        .collect()
    )
    toxic = sum(found for _, found, _ in bins)
    best, threshold, hits, taken = 0.0, 1.0, 0, 0
    for place in range(len(bins) - 1, 0, -1):
        hits, taken = hits + bins[place][1], taken + bins[place][2]
        f1 = 2 * hits / (taken + toxic)
        if f1 > best:
            best, threshold = f1, (bins[place][0] + bins[place - 1][0]) / 2000
    return max(threshold, 0.001)


def train(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> ToxicityModel:
    """Both models and the threshold from the documents that ``labels`` marks.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; rows with null are
    left out).  Of more than ``max_documents`` labelled documents, a share drawn by a hash of
    the id is used.  Equal texts count once.  Without labels of both classes every text gets
    the same low score.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    labels = stored(labels, "toxicity-labels")
    share = min(1.0, max_documents / max(labels.count(), 1))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = stored(
        docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")
        .groupBy(F.xxhash64("text").alias("text_hash"), F.xxhash64(F.lit(1), "text").alias("more_hash"))
        .agg(F.max("toxic").alias("toxic"), F.first("text").alias("text")),
        "toxicity-texts",
    )
    count = {row.toxic: row["count"] for row in texts.groupBy("toxic").count().collect()}
    totals = (count.get(0, 0), count.get(1, 0))
    if not all(totals):
        return ToxicityModel({}, {}, 1.0)
    words = F.split(ascii_lower(F.btrim("text", F.lit(SPACES))), GAP)
    stems = F.transform(F.filter("words", lambda w: F.octet_length(w) >= STEM_LETTERS), lambda w: F.left(w, F.lit(STEM_LETTERS)))
    split = texts.select("toxic", F.array_distinct(words).alias("words"))
    models = [
        _likelihood_ratios(split.select("toxic", F.explode(units).alias("unit")), totals)
        for units in (F.col("words"), F.array_distinct(stems))
    ]
    model = ToxicityModel(*models, 1.0)

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "evidence": [model.evidence(text) for text in batch["text"]]})

    found = texts.select("toxic", "text").mapInPandas(evidence, "toxic int, evidence double")
    return ToxicityModel(*models, _best_threshold(found))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and toxicity score of every row of ``docs``; null and empty texts are ordinary."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [model.score(text) for text in batch["text"]]})

    columns = docs.select("doc_id", "text")
    return columns.mapInPandas(scored, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, score double")


def ordinary_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, all columns, whose text isn't toxic."""
    is_ordinary = F.pandas_udf(
        lambda texts: pd.Series([model.score(text) < TOXIC_SCORE for text in texts], dtype=bool), "boolean"
    )
    return docs.where(is_ordinary("text"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity: doc_id, held_out, score, predicted.

    A third of the documents, chosen by a checksum of the id, is held out from training.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = text_crc_fold(F.col("doc_id"), 3) == 1
    model = train(docs, labels.where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )
