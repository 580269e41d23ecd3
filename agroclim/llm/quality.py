"""Quality rules whose cutoffs are certified, per stratum, to reject few good documents.

Statistics are computed from whole texts with built-in expressions.  A fixed
base rule rejects very short and very repetitive texts.  Further rules reject a
document when its share of symbols, capitals or repeated words exceeds a cutoff.  A cutoff is only used in a stratum, such as a
language, if the labelled good documents prove -- with an exact binomial bound,
corrected for the number of cutoffs tried -- that it rejects at most the
allowed share of good documents there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclim.llm.tables import stored
from agroclim.llm.text import let, words
from agroclim.session import checkpoint_root
from agroclim.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# The shares that rules look at and the cutoffs tried for each, mildest first.
CUTOFFS = {
    "symbol_share": (0.5, 0.35, 0.25, 0.15, 0.1),
    "capital_share": (0.6, 0.45, 0.3, 0.2),
    "repeat_share": (0.4, 0.3, 0.2, 0.1),
}
# At most this share of a stratum's good documents may be lost to all cutoffs together ...
MAX_FALSE_REJECTION = 0.05
# ... except with this probability, over all strata and cutoffs.
ERROR_PROBABILITY = 0.05

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(found: Column) -> Column:
    """Number of words within windows of three words that occur at least twice, first ones included.

    Windows are compared by 64-bit hashes.  Sorting brings equal ones together,
    so the cost is that of a sort even for very long texts.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(found) - WINDOW_WORDS),
        lambda i: F.struct(F.xxhash64(*[F.get(found, i + k) for k in range(WINDOW_WORDS)]).alias("hash"), i.alias("at")),
    )

    def repeated(s: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return F.coalesce(x["hash"] == F.get(s, i)["hash"], F.lit(False))

        return F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"])

    covered = let(
        F.sort_array(let(F.sort_array(windows), repeated)),
        lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(WINDOW_WORDS), F.get(p, i + 1) - x)),
            F.lit(0).cast("long"),
            lambda total, x: total + x,
        ),
    )
    return F.when(F.size(found) > WINDOW_WORDS, covered).otherwise(F.lit(0).cast("long"))


def statistics_of(text: Column) -> Column:
    """Generator of one struct with the text's counts and shares (all 0 for NULL).

    As a generator it is never merged into what reads it, so it is computed once.
    """
    text = F.coalesce(text, F.lit(""))

    def left_of(pattern: str) -> Column:
        """Characters of the text that remain without those matching ``pattern``."""
        return F.length(F.regexp_replace(text, pattern, "")).cast("long")

    lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))

    def statistics(found: Column) -> Column:
        return F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
            left_of(f"[^{SYMBOLS}]+").alias("n_symbols"),
            left_of(r"\P{Lu}+").alias("n_capitals"),
            let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("kinds"))).alias("lines"),
            repeated_words(found).alias("n_repeat_words"),
        )

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    def named(s: Column) -> Column:
        duplicates = (s["lines"]["all"] - s["lines"]["kinds"]).cast("long")
        return F.struct(
            *[s[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_repeat_words")],
            duplicates.alias("n_dup_lines"),
            share(s["n_symbols"], s["n_words"]).alias("symbol_share"),
            share(s["n_capitals"], s["word_chars"]).alias("capital_share"),
            share(s["n_repeat_words"], s["n_words"]).alias("repeat_share"),
        )

    return F.explode(F.transform(F.array(words(text)), lambda found: let(statistics(found), named)))


def measured(docs: DataFrame, stratum: str, id_column: str) -> DataFrame:
    """id, stratum and ``quality``, the statistics of the text."""
    return docs.select(id_column, stratum, statistics_of(F.col("text")).alias("quality"))


def base_failed() -> Column:
    """True for texts of under 50 words, or with over half of their words in repeated windows."""
    q = F.col("quality")
    return (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED_PERCENT * q["n_words"])


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X of n trials with probability p; terms too small to matter are left out."""
    log_term = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    term = total = math.exp(log_term)
    for i in range(k, 0, -1):
        term *= i / (n - i + 1) * (1 - p) / p
        total += term
        if term < total * 1e-12 and i < n * p:
            break
    return min(1.0, total)


def certified(rejected: int, good: int, limit: float, error: float) -> bool:
    """Whether ``rejected`` of ``good`` documents prove a rejection rate of at most ``limit``."""
    return rejected < good * limit and binomial_tail(rejected, good, limit) <= error


def fit_cutoffs(
    statistics: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    id_column: str = "doc_id",
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error_probability: float = ERROR_PROBABILITY,
) -> dict[str | None, dict[str, float]]:
    """Certified cutoffs per stratum: {stratum: {share: cutoff}}.

    ``labels`` holds ``quality`` (1 good, 0 poor) by id.  Only labelled
    documents that pass the base rule count.  The tried cutoffs are fixed
    beforehand, so all labelled documents serve as the holdout.  Of the
    certified cutoffs of a share, the one that rejects the most poor documents
    beyond the good ones it costs is taken; a share without such a cutoff is
    not used in that stratum.  Only counts per stratum come to the driver.
    """
    q, good = F.col("quality"), F.col("_label") == 1
    known = labels.where("quality IN (0, 1)").groupBy(F.col(id_column).alias("_id")).agg(F.min("quality").alias("_label"))
    held = statistics.where(~base_failed()).join(known, F.col(id_column) == F.col("_id"))
    counts = held.groupBy(F.col(stratum).alias("stratum")).agg(
        F.count_if(good).alias("good"),
        *[
            F.count_if((q[share] > cutoff) & (good if of else ~good)).alias(f"{share}:{cutoff}:{of}")
            for share, cutoffs in CUTOFFS.items()
            for cutoff in cutoffs
            for of in (0, 1)
        ],
    )
    strata = counts.collect()
    tests = max(1, len(strata)) * sum(map(len, CUTOFFS.values()))
    chosen: dict[str | None, dict[str, float]] = {}
    for row in strata:
        for share, cutoffs in CUTOFFS.items():
            gains = {
                cutoff: row[f"{share}:{cutoff}:0"] - row[f"{share}:{cutoff}:1"]
                for cutoff in cutoffs
                if certified(row[f"{share}:{cutoff}:1"], row["good"], max_false_rejection / len(CUTOFFS), error_probability / tests)
            }
            best = max(gains, key=gains.get, default=None)
            if best is not None and gains[best] > 0:
                chosen.setdefault(row["stratum"], {})[share] = best
    return chosen


def accepted(cutoffs: dict[str | None, dict[str, float]], stratum: str = "lang") -> Column:
    """True for documents with ``quality`` that pass the base rule and their stratum's cutoffs."""
    rejected = F.lit(False)
    for value, rules in cutoffs.items():
        over = [F.col("quality")[share] > cutoff for share, cutoff in rules.items()]
        rejected = rejected | (F.col(stratum).eqNullSafe(F.lit(value)) & F.greatest(*over, F.lit(False)))
    return ~base_failed() & ~rejected


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", id_column: str = "doc_id") -> DataFrame:
    """Counts and verdict of every document: id, the counts, ``base_failed`` and ``kept``.

    NULL and blank texts have no words and fail the base rule.  A NULL stratum
    is a stratum of its own; labels other than 0 and 1 are ignored, of repeated
    labels the lower counts.  Without labels only the base rule decides.
    """
    checkpoint_root(docs.sparkSession)
    statistics = measured(docs, stratum, id_column).checkpoint()
    cutoffs = fit_cutoffs(statistics, labels, stratum, id_column)
    return statistics.select(
        id_column,
        *[F.col("quality")[c].alias(c) for c in STATISTICS],
        base_failed().alias("base_failed"),
        accepted(cutoffs, stratum).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang", id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that the rules accept, columns unchanged; cases as in :func:`judge_quality`."""
    # Written with their statistics, texts are measured once and never shuffled to meet their labels.
    rows = stored(docs.select(F.struct("*").alias("row"), statistics_of(F.col("text")).alias("quality")), "measured-documents")
    statistics = rows.select(F.col("row")[id_column].alias(id_column), F.col("row")[stratum].alias(stratum), "quality")
    cutoffs = fit_cutoffs(statistics, labels, stratum, id_column)
    return rows.where(accepted(cutoffs, f"row.{stratum}")).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document, with cutoffs certified on the labelled ones."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
