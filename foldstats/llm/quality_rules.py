"""Quality rules whose limits follow the data.

A fixed cutoff, say for symbols per word, fits one kind of text and is wrong for
another: source code, verse and tables all differ from news.  Here each measure
is compared with the documents of the same language and source.  Quantile
sketches of every measure are built per group; they have a fixed size and can be
merged into those of a language and of the whole corpus.  A group's quartiles are
drawn towards its language's, and those towards the corpus's, the more the fewer
documents there are, so no single document more changes the limits by a leap.  A
document is dropped when a measure lies far outside the middle half of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstats.llm.common import SPACE, let, read_table, save

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BORROWED = 30  # documents that the wider group counts for in a group's quartiles
SPREAD = 5.0  # times the middle half's width that a measure may lie above or below it
# What a measure may differ from its group's middle half in any case.
MEASURES = {
    "symbols_per_word": 0.3,
    "capitals_per_letter": 0.3,
    "repeated_line_share": 0.5,
    "repeated_word_share": 0.35,
    "letters_per_word": 2.0,
}


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs twice or more.

    Most texts have no such window, which a set of their windows' hashes shows.
    For the others the hashes are sorted with their positions, so that equal
    windows become neighbours.
    """
    def windows(h: Column) -> Column:
        return F.transform(F.slice(h, 3, F.size(h) - 2), lambda third, i: F.xxhash64(F.get(h, i), F.get(h, i + 1), third))

    def again(s: Column) -> Column:
        found = F.filter(s, lambda x, i: F.coalesce(x["hash"] == F.get(s, i - 1)["hash"], F.lit(False))
                         | F.coalesce(x["hash"] == F.get(s, i + 1)["hash"], F.lit(False)))
        return F.sort_array(F.transform(found, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    def count(w: Column) -> Column:
        placed = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(
            let(placed, lambda s: let(again(s), covered)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(let(hashes, lambda h: let(windows(h), count)))


def _left(text: Column, removed: str) -> Column:
    return F.length(F.regexp_replace(text, removed, "")).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` without its text but with counts of words, letters, symbols, lines and repetitions.

    A null text has no words.  Columns of ``docs`` with the name of a count are
    replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    counts = {
        "n_symbols": _left(text, "[^#*$%&|<>]+"),
        "n_capitals": _left(text, "\\P{Lu}+"),
    }
    return (
        docs.withColumns(counts)
        .withColumn("_lines", F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]")))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("_lines")))
        .withColumn("_words", F.array_remove(F.split(text, f"[{SPACE}]+", -1), ""))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("n_repeat_words", repeated_words(F.col("_words")))
        .drop("text", "_lines", "_words")
    )


def with_rates(measured: DataFrame) -> DataFrame:
    """``measured`` with its counts set against the text's length (null for texts without words)."""
    def per(count: str, of: str) -> Column:
        return F.try_divide(F.col(count).cast("double"), F.col(of))

    return measured.withColumns({
        "symbols_per_word": per("n_symbols", "n_words"),
        "capitals_per_letter": per("n_capitals", "word_chars"),
        "repeated_line_share": per("n_dup_lines", "n_lines"),
        "repeated_word_share": per("n_repeat_words", "n_words"),
        "letters_per_word": per("word_chars", "n_words"),
    })


def adaptive_limits(rates: DataFrame) -> DataFrame:
    """``lang, source`` and, for every measure, ``low_`` and ``high_`` limits (one row a group)."""
    groups = rates.where(F.col("n_words") > 0).groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    groups = save(groups, "quality-sketches")

    def merged(*by: str) -> DataFrame:
        return groups.groupBy(*by).agg(
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])

    languages, corpus = merged("lang").alias("l"), merged().alias("c")
    own = groups.alias("g")
    wide = own.join(languages, F.col("g.lang").eqNullSafe(F.col("l.lang"))).join(F.broadcast(corpus))  # one row

    def quartile(m: str, q: float) -> Column:
        own, language, all_ = (F.kll_sketch_get_quantile_double(F.col(f"{x}.{m}"), F.lit(q)) for x in "glc")
        wider = (F.col("l.n") * language + BORROWED * all_) / (F.col("l.n") + BORROWED)
        return (F.col("g.n") * own + BORROWED * wider) / (F.col("g.n") + BORROWED)

    limits = []
    for m, slack in MEASURES.items():
        low, high = (quartile(m, q) for q in (0.25, 0.75))
        room = F.greatest(SPREAD * (high - low), F.lit(slack))
        limits += [(low - room).alias(f"low_{m}"), (high + room).alias(f"high_{m}")]
    return wide.select("g.lang", "g.source", *limits)


def filter_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 50 words and texts of which more than half
    repeats itself; they are dropped whatever their group looks like, and so are
    empty and null texts.  All other texts are kept unless a measure is beyond
    its limits.  Rows without language or source form groups of their own.
    """
    rates = with_rates(save(measure(docs), "quality-counts"))
    limits = adaptive_limits(rates).select(F.struct("*").alias("_limit"))
    within = F.lit(True)
    for m in MEASURES:
        within &= F.col(m).between(F.col(f"_limit.low_{m}"), F.col(f"_limit.high_{m}"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        rates.join(limits, rates.lang.eqNullSafe(F.col("_limit.lang")) & rates.source.eqNullSafe(F.col("_limit.source")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & F.coalesce(within, F.lit(False)))
        .drop("_limit")
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    return filter_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *MEASURES)
