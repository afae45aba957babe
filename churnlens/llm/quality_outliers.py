"""Quality rules with robust multivariate outliers.

Plain rules reject very short and very repetitive texts. The rest is judged
against its own kind: per language and source, a minimum-covariance-determinant
estimate describes the bulk of the texts in five transformed statistics, and a
text whose Mahalanobis distance from that bulk is too large is rejected.

The estimate starts at each group's medians and alternates between keeping the
closer half of the texts and re-estimating mean and covariance from it. Only
sums per group are shuffled, so a source of any size is no burden.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.store import read_table, written
from churnlens.llm.words import SPACE, bind, window_hashes, words

WINDOW = 8  # words in a window that counts as repeated
LEAST_WORDS = 20
MOST_REPEATED = 30  # per cent of words
LEAST_ROWS = 200  # a smaller group is judged with its language, a smaller language with all texts
STEPS = 3  # concentration steps
CUTOFF = 100.0  # squared distance; generous, since clean texts have heavier tails than a normal distribution
CHI_SQUARE_MEDIAN = 4.35  # of five degrees of freedom
STATISTICS = ("x_length", "x_word_length", "x_symbols", "x_repetition", "x_capitals")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")
FLOOR = (0.05, 0.003, 0.001, 0.003, 0.001)  # variance added to each statistic, so that constant ones stay usable


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``COUNTS`` of each whole text, in place of columns so named; a null text has none of anything."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(f"[^{SPACE[1:]}"))
    counted = docs.withColumn("words_", words(F.col(text)))
    return counted.select(
        *[c for c in docs.columns if c not in COUNTS],
        F.size("words_").cast("long").alias("n_words"),
        F.length(F.regexp_replace(body, f"{SPACE}+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(body, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        bind(window_hashes(F.col("words_"), WINDOW), _words_in_repeats).cast("long").alias("n_repeat_words"),
        F.length(F.regexp_replace(body, "[^A-Z]+", "")).cast("long").alias("n_capitals"),
    )


def _words_in_repeats(hashes: Column) -> Column:
    """Words covered by windows that occur more than once."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        same = lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])
        return F.sort_array(F.transform(F.filter(s, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["i"]))

    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    step = lambda a, i: F.struct((i + WINDOW).alias("end"), (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n"))
    covered = F.aggregate(bind(placed, repeated), start, step, lambda a: a["n"])
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(0)


def _transformed() -> list[Column]:
    n, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [
        F.log1p("n_words"),
        F.log(chars / n),
        F.sqrt(F.col("n_symbols") / chars),
        F.sqrt(F.greatest(F.col("n_repeat_words") / n, F.lit(0))),
        F.sqrt(F.col("n_capitals") / chars),
    ]


def _groups(stats: DataFrame, lang: str, source: str) -> DataFrame:
    """Per (language, source) pair, the group it is judged in and all groups whose estimates it counts in.

    The estimate of a language or of all texts rests on every row there, also on
    those of sources that have a group of their own. It is left out where no pair
    is judged by it.
    """
    pairs = stats.groupBy(lang, source).agg(F.count("*").alias("n"))
    langs = pairs.groupBy(F.col(lang).alias("lang_")).agg(F.sum("n").alias("in_lang"), F.min("n").alias("least"))
    small = langs.agg(F.min("in_lang").alias("least_lang"))
    own, whole = F.to_json(F.struct(F.lit(2), lang, source)), F.to_json(F.struct(F.lit(1), lang))
    by_own, by_lang = F.col("n") >= LEAST_ROWS, F.col("in_lang") >= LEAST_ROWS
    counted = F.array(
        F.when(by_own, own),
        F.when(by_lang & (F.col("least") < LEAST_ROWS), whole),
        F.when(F.col("least_lang") < LEAST_ROWS, F.lit("all")),
    )
    return pairs.join(langs, F.col(lang).eqNullSafe(F.col("lang_"))).crossJoin(F.broadcast(small)).select(
        F.col(lang).alias("lang_"),
        F.col(source).alias("source_"),
        F.when(by_own, own).when(by_lang, whole).otherwise("all").alias("group_"),
        F.array_compact(counted).alias("counted_"),
    )


def _whitening(moments: DataFrame) -> DataFrame:
    """Per group, the rows of the inverse Cholesky factor of the covariance, as columns ``w_i_j``."""
    p, out = len(STATISTICS), moments
    for i in range(p):
        for j in range(i + 1):
            cov = F.col(f"xx_{j}_{i}") - F.col(f"m_{i}") * F.col(f"m_{j}") + (FLOOR[i] if i == j else 0.0)
            rest = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}"), range(j), cov)
            out = out.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}_{j}"))
    for i in range(p):
        for j in range(i + 1):
            total = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}"), range(j, i), F.lit(float(i == j)))
            out = out.withColumn(f"w_{i}_{j}", total / F.col(f"l_{i}_{i}"))
    keep = [f"m_{i}" for i in range(p)] + [f"w_{i}_{j}" for i in range(p) for j in range(i + 1)]
    return out.select("group_", *keep)


def _distance() -> Column:
    """Squared Mahalanobis distance of the statistics from their group's estimate."""
    p = len(STATISTICS)
    rows = [sum(F.col(f"w_{i}_{j}") * (F.col(STATISTICS[j]) - F.col(f"m_{j}")) for j in range(i + 1)) for i in range(p)]
    return sum(r * r for r in rows)


def _moments(points: DataFrame) -> DataFrame:
    p = range(len(STATISTICS))
    means = [F.avg(STATISTICS[i]).alias(f"m_{i}") for i in p]
    return points.groupBy("group_").agg(
        *means, *[F.avg(F.col(STATISTICS[i]) * F.col(STATISTICS[j])).alias(f"xx_{i}_{j}") for i in p for j in p if i <= j]
    )


def _start(points: DataFrame) -> DataFrame:
    """Medians as the first centre, and squared quartile ranges as a diagonal first covariance."""
    p = range(len(STATISTICS))
    quartiles = points.groupBy("group_").agg(*[F.percentile_approx(s, [0.25, 0.5, 0.75], 1000).alias(s) for s in STATISTICS])
    spread = [((F.col(s)[2] - F.col(s)[0]) / 1.35) for s in STATISTICS]
    middle = [F.col(s)[1] for s in STATISTICS]
    return quartiles.select(
        "group_",
        *[middle[i].alias(f"m_{i}") for i in p],
        *[(middle[i] * middle[j] + (spread[i] * spread[i] if i == j else 0.0)).alias(f"xx_{i}_{j}") for i in p for j in p if i <= j],
    )


def outlier_distances(stats: DataFrame, lang: str = "lang", source: str = "source", steps: int = STEPS) -> DataFrame:
    """Add ``distance``: how far each row lies from the bulk of its language and source.

    Null languages and sources are groups of their own; a group with fewer than
    ``LEAST_ROWS`` rows is judged by all rows of its language, or of the table.
    """
    stats = written(stats, "quality-counts")
    groups = _groups(stats, lang, source)
    here = F.col(lang).eqNullSafe(F.col("lang_")) & F.col(source).eqNullSafe(F.col("source_"))
    points = stats.withColumns(dict(zip(STATISTICS, _transformed()))).join(groups, here).drop("lang_", "source_")
    points = written(points, "quality-statistics")
    members = points.select(F.explode("counted_").alias("group_"), *STATISTICS)
    estimate = written(_whitening(_start(members)), "quality-estimate")
    for _ in range(steps):
        measured = members.join(estimate, "group_").withColumn("distance", _distance())
        half = measured.groupBy("group_").agg(F.percentile_approx("distance", 0.5, 1000).alias("half"))
        closer = measured.join(written(half, "quality-half"), "group_").where(F.col("distance") <= F.col("half"))
        estimate = written(_whitening(_moments(closer)), "quality-estimate")
    half = members.join(estimate, "group_").withColumn("distance", _distance())
    half = half.groupBy("group_").agg(F.percentile_approx("distance", 0.5, 1000).alias("half"))
    measured = points.join(estimate, "group_").withColumn("distance", _distance())
    scale = F.greatest(F.col("half") / CHI_SQUARE_MEDIAN, F.lit(1.0))
    return (
        measured.join(written(half, "quality-half"), "group_")
        .withColumn("distance", F.col("distance") / scale)
        .select(*stats.columns, "distance")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, whether the plain rules reject it, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    stats = text_statistics(docs).drop("text")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return outlier_distances(stats).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("distance") <= CUTOFF)).alias("kept"), "distance",
    )
