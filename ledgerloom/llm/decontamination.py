"""Finding benchmark passages in documents, also with other numbers, names or units.

Texts are turned into templates: numbers, names and units become typed placeholders, all
else is lower-cased and loses its punctuation.  Five-word template windows are joined on
their hashes.  Where a placeholder stands, a value must be the benchmark's own or the one that
mostly replaces it within the occurrence, as when a question was given new parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import GAP, SPACES
from ledgerloom.plans.workspace import stored

#: Words in a template window, and the share of a benchmark text's windows that marks a leak.
WINDOW_WORDS = 5
MIN_SHARE = 0.8

#: So many words of a benchmark text in a row are a leak too, however long the text is.
RUN_WORDS = 13

#: The template of a window with fewer than two plain words says too little; its values are compared too.
MAX_PLACEHOLDERS = WINDOW_WORDS - 2

#: Up to so many benchmark windows (some 50 MB) are sent to every task; more are shuffle-joined.
MAX_BROADCAST_WINDOWS = 1_000_000

#: Units of measure and currency that become placeholders when they follow a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons tonnes pound pounds "
    "ounce ounces ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours "
    "day days week weeks month months year years dollar dollars cent cents euro euros percent degrees "
    "mph kph watts volts joules newtons"
).split()

# Placeholder words start with a control character and their type; the value follows.
_MARK = "\x01"
_NUMBER, _NAME, _UNIT = f"{_MARK}n", f"{_MARK}p", f"{_MARK}u"
_SPACE = r"[\x20\x09-\x0D]"


def _typed_text(text: Column) -> Column:
    """``text`` in lower case without punctuation, its typed words marked with their type."""
    text = F.replace(text, F.lit(_MARK), F.lit(" "))
    steps = [
        # A capitalised word inside a sentence is a name.
        (rf"([\p{{Ll}}\p{{N}},;:]{_SPACE}+)(\p{{Lu}}\p{{Ll}})", f"$1{_NAME}$2"),
        # A word that starts with a digit, perhaps after a sign or currency, is a number.
        (rf"(\A|{_SPACE})([-+$(€£]{{0,2}}\d)", f"$1{_NUMBER}$2"),
        (rf"(\d[.,%]?{_SPACE}+)({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f"$1{_UNIT}$2"),
        # Punctuation goes, and so do words made of nothing else.
        (r"[^\p{L}\p{N}\x01\x20\x09-\x0D]+", ""),
    ]
    for pattern, replacement in steps:
        text = F.regexp_replace(text, pattern, replacement)
    return F.btrim(F.lower(text), F.lit(SPACES))


def _dense(position: str) -> str:
    """SQL that tells whether the window of ``words`` at ``position`` has many placeholders."""
    return f"size(filter(slice(words, {position} + 1, {WINDOW_WORDS}), w -> startswith(w, '{_MARK}'))) > {MAX_PLACEHOLDERS}"


def template_windows(texts: DataFrame, key: str) -> DataFrame:
    """The template windows of the column text: key, words, position, window (a hash).

    ``words`` are the typed words of the whole text.  Every window has a row for its words as they
    are, and one with placeholders has a second for its template, unless it has more than
    ``MAX_PLACEHOLDERS``.  A text of fewer than five words is one window, and so is a text
    without any.
    """
    places = f"sequence(0, greatest(size(words) - {WINDOW_WORDS}, 0))"
    # Without its type: a first word looks like a name when the text stands inside a sentence.
    values = ", ".join(f"get(plain, i + {k})" for k in range(WINDOW_WORDS))
    parts = ", ".join(f"get(template, i + {k})" for k in range(WINDOW_WORDS))
    as_is = f"transform({places}, i -> struct(i as position, xxhash64({values}) as window))"
    typed = f"exists(slice(words, i + 1, {WINDOW_WORDS}), w -> startswith(w, '{_MARK}')) and not {_dense('i')}"
    templates = f"transform(filter({places}, i -> {typed}), i -> struct(i as position, xxhash64({parts}) as window))"

    def without(pattern: str, kept: str) -> Column:
        return F.when(F.col("marked"), F.split(F.regexp_replace("typed", pattern, kept), GAP)).otherwise(F.col("words"))

    return (
        texts.select(F.col(key).alias(key), _typed_text(F.col("text")).alias("typed"))
        .select(key, "typed", F.contains("typed", F.lit(_MARK)).alias("marked"), F.split("typed", GAP).alias("words"))
        .select(key, "marked", "words", without(rf"({_MARK}.)[^\x20\x09-\x0D]*", "$1").alias("template"), without(f"{_MARK}.", "").alias("plain"))
        .select(key, "words", F.explode(F.expr(f"if(marked, concat({as_is}, {templates}), {as_is})")).alias("w"))
        .select(key, "words", "w.position", "w.window")
    )


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark texts found in documents: doc_id, item_id, n_windows, n_found, share, verbatim.

    A pair is returned when at least ``MIN_SHARE`` of the item's windows occur in the document,
    or of those windows whose values may differ, or when ``RUN_WORDS`` words in a row do.  Windows at one distance between the two texts belong together; of these,
    only windows whose values contradict the usual replacements are not counted.  ``verbatim``
    tells that all values are the item's own.  Items that repeat are found each on their own;
    documents of one id count as one.  Tables may have further columns.
    """
    items = stored(
        template_windows(benchmark.select("item_id", "text").distinct(), "item_id")
        .where(F.col("words")[0] != "")
        .select("item_id", F.col("words").alias("item_words"), F.col("position").alias("at"), "window", F.expr(_dense("position")).alias("dense")),
        "benchmark-windows",
    )
    sizes = items.groupBy("item_id").agg(F.count_distinct("at").alias("n_windows"), F.count_distinct(F.when(~F.col("dense"), F.col("at"))).alias("n_open"))
    sought = F.broadcast(items) if items.count() <= MAX_BROADCAST_WINDOWS else items

    def values(words: str, at: str) -> Column:
        return F.slice(words, F.col(at) + 1, F.lit(WINDOW_WORDS))

    found = template_windows(docs.select("doc_id", "text"), "doc_id").join(sought, "window").select(
        "doc_id", "item_id", "at", "dense", (F.col("position") - F.col("at")).alias("shift"),
        F.arrays_zip(values("item_words", "at").alias("ours"), values("words", "position").alias("theirs")).alias("pairs"),
    )
    slots = f"filter(flatten(windows.pairs), p -> startswith(p.ours, '{_MARK}'))"
    # Each pair of values with how often it occurs; of equally frequent ones, the unchanged value comes first.
    kinds = "transform(array_distinct(slots), p -> struct(p as pair, struct(size(filter(slots, q -> q = p)) as n, p.ours = p.theirs as own, p.theirs as theirs) as weight))"
    usual = "transform(filter(kinds, a -> not exists(kinds, b -> b.pair.ours = a.pair.ours and b.weight > a.weight)), a -> a.pair)"
    run = RUN_WORDS - WINDOW_WORDS
    own = "forall(w.pairs, p -> p.ours = p.theirs)"
    fits = f"forall(w.pairs, p -> not startswith(p.ours, '{_MARK}') or array_contains(usual, p))"
    occurrences = (
        found.groupBy("doc_id", "item_id", "shift")
        .agg(F.collect_set(F.struct("at", "dense", "pairs")).alias("windows"))
        .withColumn("slots", F.expr(slots))
        .withColumn("kinds", F.expr(kinds))
        .withColumn("usual", F.expr(usual))
        .withColumn("found", F.expr(f"array_distinct(transform(filter(windows, w -> {own} or {fits}), w -> struct(w.at as at, w.dense as dense)))"))
        .withColumn("ats", F.expr("array_sort(found.at)"))
        .withColumn("has_run", F.expr(f"exists(sequence(0, size(ats)), i -> get(ats, i + {run}) = get(ats, i) + {run})"))
        .select("doc_id", "item_id", "found", "has_run", F.expr("forall(slots, p -> p.ours = p.theirs)").alias("verbatim"))
    )
    share = F.col("n_found") / F.col("n_windows")
    return (
        occurrences.groupBy("doc_id", "item_id")
        .agg(F.expr("array_distinct(flatten(collect_list(found)))").alias("found"), F.bool_and("verbatim").alias("verbatim"), F.bool_or("has_run").alias("has_run"))
        .withColumn("n_found", F.size("found"))
        .join(sizes, "item_id")
        .where(F.col("has_run") | (share >= MIN_SHARE) | (F.expr("size(filter(found, f -> not f.dense)) / nullif(n_open, 0)") >= MIN_SHARE))
        .select("doc_id", "item_id", F.col("n_windows").cast("long"), F.col("n_found").cast("long"), share.alias("share"), "verbatim")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document holds no benchmark text; null ids stay unless found."""
    leaking = benchmark_leaks(docs, benchmark).select(F.col("doc_id").alias("leaking_id")).distinct()
    return docs.join(leaking, docs["doc_id"].eqNullSafe(leaking["leaking_id"]), "left_anti")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark text, with the text's id and how much was found."""
    return benchmark_leaks(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
