"""Quality rules: robust multivariate outliers among a corpus's texts.

Two plain rules reject very short and very repetitive texts.  The others are
judged against their like: for each language and source, a vector of
transformed text statistics has its centre and covariance estimated from the
three quarters of the texts that lie closest together (minimum covariance
determinant, by concentration steps), and texts too far from the centre by
Mahalanobis distance are rejected.

The same is estimated for each language as a whole.  A source's estimate is
blended with its language's by its number of texts, so a small source leans
on the language and no verdict turns at a certain size.

Everything runs as DataFrame expressions.  The statistics of a text are
computed within its row; groups are only summed and counted, so a source
that holds most of the corpus is pre-combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitlake.llm.common import small_side, stored

WHITE = r"[\x20\x09-\x0D]+"
NOT_WHITE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
FACTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Least standard deviation of each statistic: differences below it are
#: ordinary, even in a group whose texts all agree.  Lengths differ by nature;
#: the others have about the noise of a short text.
FLOORS = (0.5, 0.35, 0.15, 0.04, 0.03)
SIZE = len(FLOORS)
#: Squared Mahalanobis distances of normal data in five dimensions: the
#: median, and the value that one text in a thousand exceeds.
MEDIAN_DISTANCE, FAR_DISTANCE = 4.351, 20.515
CORE_SHARE = 0.75


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is computed once."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more."""
    windows = F.when(
        F.size(words) >= 3,
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(placed: Column) -> Column:
        again = F.filter(
            placed,
            lambda e, j: F.coalesce(F.get(placed, j - 1)["h"] == e["h"], F.lit(False))
            | F.coalesce(F.get(placed, j + 1)["h"] == e["h"], F.lit(False)),
        )
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda e: F.array(e["i"], e["i"] + 1, e["i"] + 2)))))

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(bound(placed, covered))

    return bound(windows, count)


def text_facts(text: Column) -> Column:
    """A struct of the counts in FACTS and the number of lines with words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_WHITE))
    of_lines = bound(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("again")))
    of_words = bound(
        F.array_remove(F.split(text, WHITE), ""),
        lambda w: F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeat_words(w).alias("again")),
    )
    return bound(
        F.struct(of_words.alias("w"), of_lines.alias("l")),
        lambda x: F.struct(
            x["w"]["n"].cast("long").alias("n_words"), x["w"]["chars"].cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"), x["l"]["again"].cast("long").alias("n_dup_lines"),
            x["w"]["again"].cast("long").alias("n_repeat_words"), x["l"]["all"].cast("long").alias("n_lines"),
        ),
    )


def _statistics() -> list[Column]:
    """The transformed statistics, each near a bell shape in ordinary text.
    The few lines and words added to the totals keep one repeated line of a
    short text from counting as a large share."""
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log1p("n_words"),
        F.col("word_chars") / words,
        F.log1p(F.col("n_symbols") * 10 / words),
        F.col("n_dup_lines") / (F.col("n_lines") + 10),
        F.col("n_repeat_words") / (F.col("n_words") + 100),
    ]


def _distance() -> Column:
    """Squared distance from the group's centre m, scaled by the inverse
    Cholesky factor r of its covariance."""
    rows = (sum(F.col(f"r{i}{j}") * (F.col(f"x{j}") - F.col(f"m{j}")) for j in range(i + 1)) for i in range(SIZE))
    return sum(row * row for row in rows)


def _inverse_factor(groups: DataFrame) -> DataFrame:
    """Columns r: the inverse of the Cholesky factor of the covariance c."""
    for i in range(SIZE):
        for j in range(i + 1):
            rest = F.col(f"c{j}{i}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            groups = groups.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    for j in range(SIZE):
        for i in range(j, SIZE):
            top = F.lit(1.0) if i == j else -sum(F.col(f"l{i}{k}") * F.col(f"r{k}{j}") for k in range(j, i))
            groups = groups.withColumn(f"r{i}{j}", top / F.col(f"l{i}{i}"))
    return groups


PAIRS = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]


def _core_estimates(core: DataFrame) -> DataFrame:
    """Centre and covariance of each group's rows."""
    sums = core.groupBy("group").agg(
        *(F.avg(f"x{i}").alias(f"m{i}") for i in range(SIZE)), *(F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i, j in PAIRS)
    )
    return _estimates(sums.withColumns({f"c{i}{i}": F.col(f"c{i}{i}") + FLOORS[i] ** 2 for i in range(SIZE)}))


def _estimates(groups: DataFrame) -> DataFrame:
    """The groups' centres m, covariances c and inverse factors r."""
    kept = [f"m{i}" for i in range(SIZE)] + [f"c{i}{j}" for i, j in PAIRS] + [f"r{j}{i}" for i, j in PAIRS]
    return small_side(stored(_inverse_factor(groups).select("group", *kept)))


def _blended(sources: DataFrame, model: DataFrame, weight: float) -> DataFrame:
    """The estimate of each source (group, whole, n) blended with that of its
    language, which counts as much as ``weight`` texts.  What lies between
    the two centres widens the covariance."""
    names = [f"m{i}" for i in range(SIZE)] + [f"c{i}{j}" for i, j in PAIRS]
    whole = model.select(F.col("group").alias("whole"), *(F.col(x).alias(f"w{x}") for x in names))
    own = F.col("n") / (F.col("n") + weight)
    apart = [F.col(f"m{i}") - F.col(f"wm{i}") for i in range(SIZE)]
    mixed = {x: own * F.col(x) + (1 - own) * F.col(f"w{x}") for x in names}
    for i, j in PAIRS:
        mixed[f"c{i}{j}"] += own * (1 - own) * apart[i] * apart[j]
    both = sources.join(model.select("group", *names), "group").join(whole, "whole")
    return _estimates(stored(both.select("group", *(c.alias(x) for x, c in mixed.items()))))


def judge_texts(docs: DataFrame, steps: int = 3, language_weight: float = 50) -> DataFrame:
    """Judge each whole text of ``docs`` (doc_id, text, lang, source).

    Returns one row per input row: doc_id, the counts in FACTS, base_failed
    (under 50 words, or more than half of them in repeated three-word
    windows), distance (squared Mahalanobis distance over its expected
    spread; NULL where the plain rules decide) and kept.

    NULL texts have no words.  NULL languages and sources form groups of
    their own.  In the estimate for a source, its language counts as much as
    ``language_weight`` texts.  Other columns are not read."""
    own, whole = (F.to_json(F.struct(*names), {"ignoreNullFields": "false"}) for names in (("lang", "source"), ("lang",)))
    facts = docs.select("doc_id", own.alias("own"), whole.alias("whole"), text_facts(F.col("text")).alias("f")).select("doc_id", "own", "whole", "f.*")
    facts = facts.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    facts = stored(facts.withColumns({f"x{i}": x.cast("double") for i, x in enumerate(_statistics())}))
    judged = facts.where("not base_failed")
    values = [f"x{i}" for i in range(SIZE)]
    placed = judged.select(F.explode(F.array("own", "whole")).alias("group"), *values)
    quartiles = placed.groupBy("group").agg(*(F.percentile_approx(x, [0.25, 0.5, 0.75]).alias(f"q{i}") for i, x in enumerate(values)))
    spread = {f"c{i}{j}": F.lit(0.0) for i, j in PAIRS if i != j}
    spread |= {f"c{i}{i}": F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(FLOORS[i])) ** 2 for i in range(SIZE)}
    model = _estimates(quartiles.withColumns({f"m{i}": F.col(f"q{i}")[1] for i in range(SIZE)} | spread))
    for _ in range(steps):
        near = placed.join(model, "group").select("group", _distance().alias("distance"), *values)
        limits = small_side(stored(near.groupBy("group").agg(F.percentile_approx("distance", CORE_SHARE).alias("limit"))))
        model = _core_estimates(near.join(limits, "group").where(F.col("distance") <= F.col("limit")))
    far = placed.join(model, "group").select("group", _distance().alias("distance"))
    scales = far.groupBy("group").agg(F.greatest(F.percentile_approx("distance", 0.5) / MEDIAN_DISTANCE, F.lit(1.0)).alias("scale"))
    model = stored(model.join(small_side(stored(scales)), "group").withColumns({f"c{i}{j}": F.col(f"c{i}{j}") * F.col("scale") for i, j in PAIRS}))
    sources = judged.groupBy(F.col("own").alias("group"), "whole").agg(F.count("*").alias("n"))
    blended = _blended(sources, small_side(model), language_weight)
    out = ("doc_id", *FACTS)
    scored = judged.withColumnRenamed("own", "group").join(blended, "group").select(*out, _distance().alias("distance"))
    return scored.select(*out, F.lit(False).alias("base_failed"), "distance", (F.col("distance") <= FAR_DISTANCE).alias("kept")).unionByName(
        facts.where("base_failed").select(*out, "base_failed", F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    )
