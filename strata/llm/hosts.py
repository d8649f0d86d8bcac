"""Quality rules judged per host: failures are pooled by domain and hosts that mostly fail are rejected.

Every document is measured on its own (word count, repeated passages, symbols,
repeated lines). The share of failing documents per host is then shrunk towards
the rate of all hosts with a beta prior estimated from the hosts themselves, so
a host with two bad pages is not condemned by them, and the host's verdict goes
back to its documents.

Everything is built-in functions. The measurements are checkpointed once, since
both the host rates and the verdicts read them; the rates are one aggregation
with a row per host and task before the shuffle, so a host holding a third of
all documents costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import SPACE_RUN, SPACES, let, text_of
from strata.session import checkpoint_dir

WINDOW = 8            # words of a passage that counts as repeated
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_HOST_RATE = 0.5   # hosts whose shrunk failure rate is above this are rejected


def _repeat_words(words: Column) -> Column:
    """Words inside 8-word windows that occur twice or more in the text."""
    def covered(starts: Column) -> Column:
        first = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, first, lambda s, i: F.struct(
            (s["n"] + WINDOW - F.greatest(s["end"] - i, F.lit(0))).alias("n"), (i + WINDOW).alias("end")))["n"]

    def repeated(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ranked, lambda r: F.filter(F.transform(r, lambda x, k: F.when(
            (x["h"] == F.get(r, k - 1)["h"]) | (x["h"] == F.get(r, k + 1)["h"]), x["i"])), F.isnotnull))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(F.sort_array(starts))).otherwise(0)

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - WINDOW + 1), lambda i: F.xxhash64(F.slice(w, i, WINDOW)))

    return let(words, lambda w: F.when(F.size(w) > WINDOW, let(windows(w), repeated)).otherwise(0))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the rule counts of each text; same-named columns are replaced.

    NULL, empty and blank texts have no words, and all their counts are zero.
    """
    text = text_of()
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    counts = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeat_words(w).cast("long").alias("n_repeat_words")))
    out = docs.withColumns({
        "_counts": counts,
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")})
    out = out.withColumns({c: F.col("_counts")[c] for c in ("n_words", "word_chars", "n_repeat_words")})
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return out.withColumn("base_failed", failed).drop("_counts")


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk to the mean of all hosts.

    The prior is a beta distribution fitted to the hosts by moments: its mean is
    the pooled rate, its weight (in documents) follows from how far host rates
    spread beyond what chance explains. One host, or hosts that differ no more
    than chance explains, all get the pooled rate. NULL is a host like any other.
    """
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("base_failed").alias("failures"))
    n, x = F.col("n"), F.col("failures")
    pooled = hosts.agg(F.sum(n).alias("docs"), F.sum(x).alias("bad"), F.count(n).alias("hosts"),
                       F.sum(x * x / n).alias("squares"), F.sum(n * n).alias("sizes"))
    mean = F.col("bad") / F.col("docs")
    # squared distances of the host rates from the mean: their expected value is
    # (hosts - 1) * chance + variance of the true rates * (docs - sizes / docs - (hosts - 1))
    squares = F.col("squares") - F.col("docs") * mean * mean
    chance = mean * (1 - mean)
    informed = F.col("docs") - F.col("sizes") / F.col("docs") - (F.col("hosts") - 1)
    variance = F.when(informed > 0, (squares - (F.col("hosts") - 1) * chance) / informed)
    weight = F.when(variance > 0, F.greatest(F.lit(0.0), chance / variance - 1))
    prior = pooled.select(mean.alias("mean"), weight.alias("weight"))  # one row
    return hosts.join(F.broadcast(prior)).select(
        "host", "n", "failures",
        F.coalesce((x + F.col("mean") * F.col("weight")) / (n + F.col("weight")), "mean").alias("rate"))


def judge(docs: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``docs`` with rule counts, ``base_failed`` and ``kept``."""
    return decide(measure(docs), host, max_rate)


def decide(measured: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``measured`` documents with ``kept``.

    A document is kept when it passes the rules itself and its host's shrunk
    failure rate is at most ``max_rate``. All columns are written to the
    checkpoint folder: drop texts that are not needed any more.
    """
    checkpoint_dir(measured.sparkSession)
    measured = measured.checkpoint()
    rejected = host_rates(measured, host).where(F.col("rate") > max_rate).select(
        F.col("host").alias("_host"), F.lit(True).alias("_rejected"))
    joined = measured.join(rejected, F.col(host).eqNullSafe(F.col("_host")), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & F.col("_rejected").isNull()).drop("_host", "_rejected")
