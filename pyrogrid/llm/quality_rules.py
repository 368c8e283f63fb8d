"""Quality rules: fixed limits, and robust multivariate outliers of each language and source.

Limits catch what is bad anywhere. Beyond them, a document is compared with its own kind: its
statistics, transformed to be roughly normal, are held against a minimum-covariance-determinant
estimate of its language and source. That is the mean and covariance of those documents, a fixed
share, that lie closest together, so junk doesn't widen what counts as usual. Where a source has too
few documents for that, its language's estimate serves, or else the corpus's. Every step is an
expression or an aggregate; groups are never gathered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyrogrid.llm.expressions import SPACE, let, words
from pyrogrid.session import ensure_checkpoint_dir

#: Fixed limits: least words, and most words inside repeated three-word windows, in percent.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Share of a group that the estimate rests on, and concentration steps towards it.
CORE, STEPS = 0.75, 4
#: Documents that an estimate needs; smaller groups use that of their language, or of the corpus.
LEAST_GROUP = 40
#: Squared distance from which a document is an outlier: one in a million by chance, of four normal statistics.
MOST_DISTANCE = 33.4
#: Statistics, as transformed, and the least standard deviation of each that is taken as real. It is small
#: enough for each statistic to reach ``MOST_DISTANCE`` alone: repeated words within their fixed limit, too.
VECTOR = {
    "word length": ("ln((word_chars + 1) / (n_words + 1))", 0.1),
    "symbols": ("ln(1 + 10 * n_symbols / (n_words + 1))", 0.2),
    "repeated lines": ("sqrt(n_dup_lines / (n_lines + 1))", 0.1),
    "repeated words": ("sqrt(n_repeat_words / (n_words + 1))", 0.08),
}
_DIMS = range(len(VECTOR))
#: Median of the squared distance of as many normal variables.
_MEDIAN = 3.357


def repeated_words(found: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the array ``found``."""
    none = F.lit(0)

    def windows(w: Column) -> Column:
        starts = F.when(F.size(w) >= 3, F.sequence(none, F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def repeats(ordered: Column) -> Column:
        """Places of windows that have an equal neighbour in the sorted array, in order."""
        def same(a: Column, i: Column) -> Column:
            return F.coalesce(a["w"] == F.get(ordered, i)["w"], F.lit(False))

        return F.array_sort(F.transform(F.filter(ordered, lambda a, i: same(a, i - 1) | same(a, i + 1)), lambda a: a["i"]))

    def covered(places: Column) -> Column:
        step = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(step, none, lambda total, s: total + s)

    def count(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(let(let(ordered, repeats), covered))

    return let(let(found, windows), count)


def text_statistics(docs: DataFrame) -> DataFrame:
    """The counts behind the rules for each row of ``docs`` (doc_id, text, lang, source)."""
    text = F.coalesce("text", F.lit(""))

    def counts(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                        repeated_words(w).cast("long").alias("n_repeat_words"))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    n_lines = let(lines, lambda found: F.struct(F.size(found).cast("long").alias("n_lines"),
                                                (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines")))
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    # Null and empty are one language or source.
    lang = F.coalesce("lang", F.lit(""))
    group = F.concat_ws("\n", lang, F.coalesce("source", F.lit("")))
    found = docs.select("doc_id", lang.alias("lang"), group.alias("group"), let(words(text, SPACE), counts).alias("w"), n_lines.alias("l"), symbols.cast("long").alias("n_symbols"))
    return found.select("doc_id", "lang", "group", "w.*", "l.*", "n_symbols")


def _distance(x: list[Column]) -> Column:
    """Squared Mahalanobis distance of ``x`` from columns m_i, with the covariance's Cholesky factor l_ij."""
    solved: list[Column] = []
    for i in _DIMS:
        solved.append(reduce(lambda rest, j: rest - F.col(f"l_{i}{j}") * solved[j], range(i), x[i] - F.col(f"m_{i}")) / F.col(f"l_{i}{i}"))
    return reduce(lambda a, b: a + b, [y * y for y in solved])


def _with_factor(estimates: DataFrame) -> DataFrame:
    """Replace covariances c_ij by their Cholesky factor l_ij and add its log determinant."""
    least = [sd * sd for _, sd in VECTOR.values()]
    for i in _DIMS:
        for j in range(i + 1):
            rest = reduce(lambda a, k: a - F.col(f"l_{i}{k}") * F.col(f"l_{j}{k}"), range(j), F.col(f"c_{i}{j}"))
            estimates = estimates.withColumn(f"l_{i}{j}", F.sqrt(F.greatest(rest + least[i], F.lit(least[i]))) if i == j else rest / F.col(f"l_{j}{j}"))
    size = reduce(lambda a, i: a + F.log(F.col(f"l_{i}{i}")), _DIMS, F.lit(0.0))
    return estimates.withColumn("size", size).drop(*[f"c_{i}{j}" for i in _DIMS for j in range(i + 1)])


def robust_estimates(vectors: DataFrame, few: bool = False) -> DataFrame:
    """Per group of ``vectors`` (group, x: array): centre m_i, factor l_ij, and the ``scale`` of distances.

    Two starts, by summed and by largest robust z-score, are each refined by concentration steps;
    the smaller determinant wins. ``few`` says that groups are few and large: their estimates are then
    sent to the documents, which stay where they are.
    """
    def per_group(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if few else table

    x = [F.get("x", F.lit(i)) for i in _DIMS]
    medians = vectors.groupBy("group").agg(F.count("*").alias("n"), *[F.percentile_approx(x[i], F.lit([0.25, 0.5, 0.75])).alias(f"q_{i}") for i in _DIMS])
    medians = medians.filter(F.col("n") >= LEAST_GROUP)
    z = [F.abs(x[i] - F.get(f"q_{i}", F.lit(1))) / (F.get(f"q_{i}", F.lit(2)) - F.get(f"q_{i}", F.lit(0)) + sd) for i, (_, sd) in enumerate(VECTOR.values())]
    starts = F.explode(F.array(F.struct(F.lit(0).alias("start"), reduce(lambda a, b: a + b, [a * a for a in z]).alias("d")),
                               F.struct(F.lit(1).alias("start"), F.greatest(*z).alias("d"))))
    placed = vectors.join(per_group(medians), "group").select("group", "x", starts.alias("s")).select("group", "x", "s.*")
    estimates = None
    for _ in range(STEPS):
        if estimates is not None:
            placed = vectors.join(per_group(estimates), "group").select("group", "x", "start", _distance(x).alias("d"))
        core = placed.groupBy("group", "start").agg(F.percentile_approx("d", F.lit(CORE)).alias("most"))
        moments = [F.avg(x[i]).alias(f"m_{i}") for i in _DIMS] + [F.covar_pop(x[i], x[j]).alias(f"c_{i}{j}") for i in _DIMS for j in range(i + 1)]
        estimates = _with_factor(placed.join(per_group(core), ["group", "start"]).filter("d <= most").groupBy("group", "start").agg(*moments)).checkpoint()
    best = estimates.groupBy("group").agg(F.min(F.struct("size", "start")).alias("best"))
    estimates = estimates.join(best, "group").filter("start = best.start").drop("start", "size", "best")
    # The core is tighter than the group; distances are scaled to the median that normal ones have.
    scale = vectors.join(per_group(estimates), "group").groupBy("group").agg((F.percentile_approx(_distance(x), F.lit(0.5)) / _MEDIAN).alias("scale"))
    return estimates.join(scale, "group").withColumn("scale", F.greatest("scale", F.lit(1.0)))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts, ``distance``, ``base_failed`` and ``kept`` for each row of ``docs`` (doc_id, text, lang, source).

    A null text has no words and fails. Documents within the limits are kept unless they are outliers
    of their language and source, or of the language or corpus where that group is small. ``distance``
    is null if the whole corpus is too small to tell.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    found = text_statistics(docs).withColumn("base_failed", failed)
    found = found.withColumn("x", F.array(*[F.expr(value).cast("double") for value, _ in VECTOR.values()])).checkpoint()
    usual = found.filter(~F.col("base_failed"))

    def packed(estimates: DataFrame, key: str, name: str) -> DataFrame:
        return estimates.select(F.col("group").alias(key), F.struct(*[c for c in estimates.columns if c != "group"]).alias(name))

    own = packed(robust_estimates(usual.select("group", "x")), "group", "own")
    language, corpus = F.concat(F.lit("language "), "lang"), F.lit("corpus")
    wide = robust_estimates(usual.select(F.explode(F.array(language, corpus)).alias("group"), "x"), few=True)
    judged = found.withColumns({"language": language, "corpus": corpus}).join(own, "group", "left")
    for key in ("language", "corpus"):
        judged = judged.join(F.broadcast(packed(wide, key, f"of_{key}")), key, "left")
    judged = judged.withColumn("estimate", F.coalesce("own", "of_language", "of_corpus")).select("*", "estimate.*")
    judged = judged.withColumn("distance", _distance([F.get("x", F.lit(i)) for i in _DIMS]) / F.col("scale"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= MOST_DISTANCE, F.lit(True))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "distance")
