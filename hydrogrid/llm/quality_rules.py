"""Quality rules for documents and for the hosts they come from.

Each document is measured and tested on its own. The failures are then
counted per host, each host's failure rate is shrunk towards the rate of all
hosts with an empirical beta prior, so that small hosts are not judged by a
handful of documents, and documents of hosts that fail too often are rejected
too. Everything runs on Spark's own functions; text never leaves its task, and
only counts per host are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrogrid.llm import storage
from hydrogrid.llm.columns import SPACE, let, without, words

MIN_WORDS = 10
#: Most percent of words inside repeated 5-word windows.
MAX_REPEATED = 20
REPEAT_WORDS = 5
#: Most symbols per hundred words. Columns of single words set apart by bars stay below it.
MAX_SYMBOLS = 50
#: Most percent of lines that equal an earlier one.
MAX_DUP_LINES = 50
#: A host is rejected when its failure rate exceeds one half with a certainty of 95 %: this many deviations of the fitted distribution.
HOST_DEVIATIONS = 1.645
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: Column, size: int = REPEAT_WORDS) -> Column:
    """Words inside windows of ``size`` words that occur twice or more, the first one included.

    Most texts have no such window, which the number of distinct windows
    shows; only the others sort their windows to find where the repeats are.
    """
    hashes = F.when(
        F.size(words) > size, F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
    ).otherwise(F.array().cast("array<bigint>"))

    def starts(ordered: Column) -> Column:
        """Where the repeated windows start, from all windows sorted by hash and place."""

        def twin(x: Column, i: Column) -> Column:
            return x["hash"].eqNullSafe(F.get(ordered, i - 1)["hash"]) | x["hash"].eqNullSafe(F.get(ordered, i + 1)["hash"])

        return F.array_sort(F.transform(F.filter(ordered, twin), lambda x: x["at"]))

    def union(at: Column) -> Column:
        """Length of the union of the windows at the given places."""
        begin = F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last"))
        return F.aggregate(at, begin, lambda a, i: F.struct((a["n"] + F.least(i - a["last"], F.lit(size))).alias("n"), i.alias("last")), lambda a: a["n"])

    def count(h: Column) -> Column:
        ordered = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(let(ordered, F.lit(0), lambda s: union(starts(s))))

    return let(hashes, F.lit(0), count)


def measures(text: Column) -> dict[str, Column]:
    """The measures of a text that the rules use, and others for reports."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: without(line, SPACE) != "")
    both = let(words(text), F.struct(F.lit(0).alias("n_words"), F.lit(0).alias("n_repeat_words")), lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    return {
        "_words": both,
        "word_chars": F.length(without(text, SPACE)).cast("long"),
        "n_symbols": (F.length(text) - F.length(without(text, "#*$%&|<>"))).cast("long"),
        "_lines": let(lines, F.struct(F.lit(0).alias("n_lines"), F.lit(0).alias("n_dup_lines")), lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))),
    }


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Append the measures, ``base_failed`` (too short, or too much of it repeats
    itself) and ``_failed`` (that, or too many symbols or repeated lines).

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``,
    characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal
    an earlier line; ``n_repeat_words``. Null texts count as empty and fail.
    """
    found = docs.withColumns(measures(F.col(text_column)))
    found = found.withColumns({c: F.col("_words")[c].cast("long") for c in ("n_words", "n_repeat_words")} | {"n_dup_lines": F.col("_lines")["n_dup_lines"].cast("long")})
    found = found.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
    noisy = (100 * F.col("n_symbols") > MAX_SYMBOLS * F.col("n_words")) | (100 * F.col("n_dup_lines") > MAX_DUP_LINES * F.col("_lines")["n_lines"])
    return found.withColumn("_failed", F.col("base_failed") | noisy).drop("_words", "_lines")


def host_rates(measured: DataFrame, host_column: str) -> DataFrame:
    """Shrunk failure rate of every host, one row each.

    The prior is the beta distribution whose mean and variance match the
    hosts' own rates (method of moments, hosts weighted by their documents).
    When hosts differ no more than chance allows, the prior is so strong that
    all hosts get nearly the common rate. Of ``rejected`` hosts, prior and
    counts together make it nearly certain that most documents fail.
    """
    hosts = measured.where(F.col(host_column).isNotNull()).groupBy(F.col(host_column).alias("host")).agg(F.count("*").alias("n"), F.sum(F.col("_failed").cast("long")).alias("failed"))
    total = hosts.agg(F.sum("n").alias("docs"), F.count("*").alias("hosts"), (F.sum("failed") / F.sum("n")).alias("mean"), F.sum(F.col("failed") * F.col("failed") / F.col("n")).alias("squares"))
    # Variance between hosts beyond what binomial counts alone would show.
    between = total.withColumn("spread", F.col("squares") / F.col("docs") - F.col("mean") * F.col("mean") - F.col("mean") * (1 - F.col("mean")) * F.col("hosts") / F.col("docs"))
    strength = F.greatest(F.lit(1.0), F.col("mean") * (1 - F.col("mean")) / F.greatest(F.col("spread"), F.lit(1e-6)) - 1)
    prior = between.select(F.col("mean"), strength.alias("strength"))
    rates = hosts.join(F.broadcast(prior), how="cross").withColumn("rate", (F.col("failed") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength")))
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + F.col("strength") + 1))
    return rates.select("host", "n", "failed", "rate", (F.col("rate") - HOST_DEVIATIONS * deviation > 0.5).alias("rejected"))


def judge(docs: DataFrame, text_column: str = "text", host_column: str = "source", keep: list[str] | None = None) -> DataFrame:
    """Measures, ``base_failed``, ``failed``, the host's ``host_rate``, and ``kept`` for every document.

    ``keep`` names the columns of ``docs`` to return (default: all, but those
    whose names the results take). ``failed`` says whether the document breaks
    any rule, those on symbols and repeated lines included; failures count
    against its host. ``kept`` is the host's verdict, and false where
    ``base_failed``; documents without a host have only the latter. The
    measured table is written once, so that texts are measured once.
    """
    results = [*MEASURES, "base_failed", "failed"]
    names = [c for c in (docs.columns if keep is None else keep) if c not in (*results, "host_rate", "kept")]
    measured = measure(docs.withColumns({"_host_of": F.col(host_column)}), text_column).withColumn("failed", F.col("_failed"))
    measured = storage.stored(measured.select(*names, *results, "_failed", "_host_of"), "quality")
    # Written first, so that Spark knows its size: few hosts are broadcast, many are joined by shuffle.
    rates = storage.stored(host_rates(measured, "_host_of").select(F.col("host").alias("_host"), F.col("rate").alias("host_rate"), "rejected"), "hosts")
    out = measured.join(rates, F.col("_host_of") == F.col("_host"), "left")
    return out.select(*names, *results, "host_rate", (~F.col("base_failed") & ~F.coalesce("rejected", F.lit(False))).alias("kept"))
