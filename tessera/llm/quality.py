"""Reject documents whose text statistics are far from what is usual for their language and source.

Each document is measured over its whole text (word counts and lengths, symbols, repeated lines,
repeated passages). Documents that fail two plain rules go first. For the rest, every language
and source gets a robust centre and covariance by the minimum-covariance-determinant method:
from the three quarters of documents nearest the current centre, the centre and covariance are
computed again, several times over. A document is rejected when its squared Mahalanobis distance
exceeds the cutoff. The covariance is widened by the noise of the document's own counts, so one
symbol or repeated phrase in a short text says little and a steady share in a long text says much.
Groups too small for an estimate use that of all documents.

Only DataFrame expressions are used. Each step aggregates one narrow table of statistics with
partial sums, so a group may hold any share of the rows.

Nulls and odd rows: a null text has no words and fails; null languages and sources form groups of
their own; repeated rows are judged alike. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.expressions import let
from tessera.llm.tables import read, written

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
COVERAGE = 0.75
STEPS = 4
MIN_GROUP = 100
EVERYONE = ""
DIMENSIONS = ("word_length", "length", "symbols", "repeats")
#: Median and rejection limit of squared distances of four normal dimensions (one in a million).
CHI2_MEDIAN, CHI2_CUTOFF = 3.357, 33.4


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """How many words lie in windows of ``window`` words that occur twice or more in the text."""
    windows = F.when(F.size(words) < window, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.size(words) - window + 1), lambda i: F.xxhash64(F.slice(words, i, window))))

    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, i, j: F.coalesce(F.get(s, i)["h"] == F.get(s, j)["h"], F.lit(False))
        starts = let(by_hash, lambda s: F.sort_array(F.transform(
            F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: same(s, i, i - 1) | same(s, i, i + 1)),
            lambda i: F.get(s, i)["i"])))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n")),
            lambda done, at: F.struct((at + window).alias("end"),
                                      (done["n"] + window - F.greatest(F.lit(0), done["end"] - at)).alias("n")),
            lambda done: done["n"])

    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("bigint")).otherwise(covered(h)))


def text_statistics(text: Column) -> Column:
    """A struct of the counts that the rules judge; words end at ASCII white space."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]"))
    counts = let(F.filter(F.split(text, r"[ \t-\r]+", -1), lambda w: w != ""), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.char_length(F.concat_ws("", words)).cast("bigint").alias("word_chars"),
        repeated_words(words).alias("n_repeat_words")))
    return F.struct(
        counts.alias("words"), F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"))


def _vector() -> dict[str, Column]:
    """Transformed statistics: roughly symmetric, and comparable between short and long texts."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {"word_length": F.log((F.col("word_chars") + 1) / words), "length": F.log(words),
            "symbols": F.log1p(100 * F.col("n_symbols") / words), "repeats": F.log1p(100 * F.col("n_repeat_words") / words)}


def _noise() -> dict[str, Column]:
    """Sampling variance of each value of :func:`_vector`, taking counts as Poisson.

    One event is added to counts that may be zero. Repeated words come in passages of a window or more.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    share = lambda count, unit: unit * (count + unit) * F.pow(100 / (words + 100 * count), 2)
    return {"word_length": 1 / (F.col("word_chars") + 1), "length": 1 / words,
            "symbols": share(F.col("n_symbols"), 1), "repeats": share(F.col("n_repeat_words"), WINDOW_WORDS)}


def _distance() -> Column:
    """Squared Mahalanobis distance to the row's ``mean_*``, by its ``cov_*_*`` widened by ``noise_*``.

    One dimension after the other is eliminated from the covariances and the deviations that are left.
    """
    pairs = [(a, b) for i, a in enumerate(DIMENSIONS) for b in DIMENSIONS[i:]]
    state = F.struct(
        F.lit(0.0).alias("sum"), *[(F.col(d) - F.col(f"mean_{d}")).alias(d) for d in DIMENSIONS],
        *[(F.col(f"cov_{a}_{b}") + (F.col(f"noise_{a}") if a == b else 0.0)).alias(f"{a}_{b}") for a, b in pairs])

    def without(d: str, left: tuple[str, ...]):
        return lambda s: F.struct(
            (s["sum"] + s[d] * s[d] / s[f"{d}_{d}"]).alias("sum"),
            *[(s[a] - s[d] * s[f"{d}_{a}"] / s[f"{d}_{d}"]).alias(a) for a in left],
            *[(s[f"{a}_{b}"] - s[f"{d}_{a}"] * s[f"{d}_{b}"] / s[f"{d}_{d}"]).alias(f"{a}_{b}") for a, b in pairs if a in left])
    for i, d in enumerate(DIMENSIONS):
        state = let(state, without(d, DIMENSIONS[i + 1:]))
    return state["sum"]


def _moments(rows: DataFrame, by: list[str]) -> DataFrame:
    dims = list(DIMENSIONS)
    pairs = [(a, b) for i, a in enumerate(dims) for b in dims[i:]]
    return rows.groupBy(*by).agg(
        *[F.avg(d).alias(f"mean_{d}") for d in dims], *[F.covar_pop(a, b).alias(f"cov_{a}_{b}") for a, b in pairs])


def _first_centre(rows: DataFrame, by: list[str]) -> DataFrame:
    """Medians and interquartile ranges, a start that outliers cannot move far."""
    dims = list(DIMENSIONS)
    quartiles = rows.groupBy(*by).agg(*[
        F.percentile_approx(d, [0.25, 0.5, 0.75]).alias(f"q_{d}") for d in dims])
    spread = lambda d: F.pow((F.col(f"q_{d}")[2] - F.col(f"q_{d}")[0]) / 1.349, 2)
    return quartiles.select(*by, *[F.col(f"q_{d}")[1].alias(f"mean_{d}") for d in dims], *[
        (spread(a) if a == b else F.lit(0.0)).alias(f"cov_{a}_{b}") for i, a in enumerate(dims) for b in dims[i:]])


def robust_scatter(rows: DataFrame, by: list[str], steps: int = STEPS) -> DataFrame:
    """Centre, covariance and distance scale of each group, by repeated concentration."""
    def distances(centre: DataFrame) -> DataFrame:
        return rows.join(centre, by).withColumn("d2", _distance())

    centre = written(_first_centre(rows, by), "scatter")
    for _ in range(steps):
        near = distances(centre)
        limit = written(near.groupBy(*by).agg(F.percentile_approx("d2", COVERAGE).alias("limit")), "scatter-limit")
        centre = written(_moments(near.join(limit, by).where("d2 <= limit"), by), "scatter")
    scale = distances(centre).groupBy(*by).agg(
        F.greatest(F.percentile_approx("d2", 0.5) / CHI2_MEDIAN, F.lit(1.0)).alias("scale"), F.count("*").alias("group_rows"))
    return written(centre.join(scale, by), "scatter")


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  by: tuple[str, ...] = ("lang", "source"), min_group: int = MIN_GROUP) -> DataFrame:
    """Text statistics of every document, ``base_failed``, its ``distance`` and whether it is ``kept``."""
    group = F.concat_ws("\x1f", *[F.coalesce(F.col(c).cast("string"), F.lit("\x00")) for c in by]) if by else F.lit("")
    base = docs.select(F.col(id_col).alias("doc_id"), group.alias("grp"), text_statistics(F.col(text_col)).alias("s"))
    counts = base.select("doc_id", "grp", "s.words.*", "s.n_symbols", "s.n_dup_lines")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counts = written(counts.withColumn("base_failed", failed).select(
        "*", *[v.alias(k) for k, v in _vector().items()], *[v.alias(f"noise_{k}") for k, v in _noise().items()]), "text-statistics")
    sound = counts.where("not base_failed")
    size = sound.groupBy("grp").agg(F.count("*").alias("rows"))
    own = written(size.select("grp", F.when(F.col("rows") >= min_group, F.col("grp")).otherwise(EVERYONE).alias("model")), "quality-groups")
    modelled = sound.join(own, "grp").withColumn("model", F.explode(F.array_distinct(F.array("model", F.lit(EVERYONE)))))
    models = robust_scatter(modelled.select("model", *DIMENSIONS, *[f"noise_{d}" for d in DIMENSIONS]), ["model"])
    judged = (counts.join(own, "grp", "left").join(models, "model", "left")
              .withColumn("distance", F.when(~F.col("base_failed"), _distance() / F.col("scale"))))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CHI2_CUTOFF)).alias("kept"), "distance")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality verdict and its reasons for every document."""
    return judge_quality(read(spark, tables_dir, "documents"))
