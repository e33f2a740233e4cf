"""Allowing and blocking URLs, by rules where one fits and by a likelihood ratio elsewhere. Built-in functions only.

The URLs that rules allow and those that they block each train a character Markov model. Witten-Bell smoothing makes
its order variable: a context is trusted as far as it has been seen, and leaves the rest to the next shorter one.
A URL's score is the difference of its two log-likelihoods per character. Ruled URLs that were kept out of training
calibrate that score into a probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    struct,
    substr,
    try_divide,
    unhex,
    var_pop,
    when,
    xxhash64,
)

from salesmart.llm.expressions import lower_ascii
from salesmart.operators.joins import lookup_join
from salesmart.session import materialize

VERDICTS = ALLOW, BLOCK = "allow", "block"
_START, _END = "\x02", "\x03"
# What a model without any counts gives each character.
_UNIFORM_PRIOR = 1 / 256
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Rule:
    """Fits the URLs of `host` and its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in VERDICTS or not self.host:
            raise ValueError(f"Not a usable rule: {self}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlFilter:
    """Of the `rules` that fit, the longest wins, and in a tie one that blocks.

    The models look back up to `order` characters. One in `calibration_folds` ruled URLs is kept for calibration.
    A URL without a rule is allowed from `min_probability` on, where both verdicts are taken to be equally common.
    """

    rules: Sequence[Rule]
    order: int = 4
    calibration_folds: int = 4
    min_probability: float = 0.5

    def __post_init__(self):
        if self.order < 0 or self.calibration_folds < 2:
            raise ValueError(f"Not a usable filter: {self}")


def classify_urls(pages: DataFrame, url_filter: UrlFilter) -> DataFrame:
    """For each row: `page_id`, `host`, `path`, the winning `rule`, the `verdict`, `log_ratio` and `allow_probability`.

    A null URL is an empty one. Without `://`, host and path are empty and the models decide. They read a URL whole,
    and learn from each distinct one once, so repeated rows change nothing and are each returned. If the calibration
    URLs lack a verdict or do not bear the models out, every probability is one half. Ids may be null, an empty table
    gives no rows, and other columns are ignored.
    """
    rows = pages.select(
        "page_id", coalesce(col("url").cast("string"), lit("")).alias("url")
    )
    ruled = _with_rules(rows.select("url").distinct(), url_filter.rules)
    urls = materialize(
        ruled.withColumn(
            "held_out", pmod(xxhash64("url"), url_filter.calibration_folds) == 0
        )
    )
    scored = materialize(_with_log_ratios(urls, url_filter.order))

    slope, midpoint = _fit_calibration(
        scored.filter("held_out AND verdict IS NOT NULL")
    )
    probability = 1 / (1 + exp(slope * (midpoint - col("log_ratio"))))
    by_model = when(probability >= url_filter.min_probability, ALLOW).otherwise(BLOCK)
    return lookup_join(rows, scored, "url", "inner", spread_by="page_id").select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", by_model).alias("verdict"),
        "log_ratio",
        probability.alias("allow_probability"),
    )


def _with_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    host, path = (
        regexp_extract("url", "://([^/?#]*)([^?#]*)", part) for part in (1, 2)
    )
    parsed = urls.withColumns({"host": lower_ascii(host), "path": path})

    def if_fitting(rule: Rule) -> Column:
        in_domain = concat(lit("."), "host").endswith(lower_ascii(lit(f".{rule.host}")))
        outcome = struct(
            lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(in_domain & col("path").startswith(rule.path), outcome)

    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    winner = coalesce(
        *map(if_fitting, ranked),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )
    return parsed.withColumn("winner", winner).select(*parsed.columns, "winner.*")


def _with_log_ratios(urls: DataFrame, order: int) -> DataFrame:
    """Each character is one `gram` with its context. Grams carry a digest, so a long URL is not copied for each."""
    digest = unhex(md5("url")).alias("digest")
    padded = concat(lit(_START * order), lower_ascii(col("url")), lit(_END))
    gram = explode(regexp_extract_all(padded, lit(rf"(?s)(?=(.{{{order + 1}}})).")))
    grams = urls.select(
        digest, when(~col("held_out"), col("verdict")).alias("teaches"), "url"
    )
    grams = grams.select("digest", "teaches", gram.alias("gram"))

    counts = grams.groupBy("gram").agg(
        *(count_if(col("teaches") == name).alias(name) for name in VERDICTS)
    )
    priced = lookup_join(
        grams.drop("teaches"),
        _gram_log_ratios(counts, order),
        "gram",
        "inner",
        spread_by="digest",
    )
    # Decimals add up alike in any order, so a URL near the threshold gets the same verdict in every run.
    total = F.sum(col("log_ratio").cast("decimal(18, 12)")).cast("double")
    scores = priced.groupBy("digest").agg((total / count("*")).alias("log_ratio"))
    return urls.select("*", digest).join(scores, "digest").drop("digest")


def _gram_log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """For each gram, the log of how much likelier its last character is among allowed URLs than among blocked ones.

    A context has at most one row for each character there is, and so has the parent of a gram. No group can be hot.
    """
    suffix = explode(
        array(*(right("gram", lit(length)) for length in range(1, order + 2)))
    )
    suffixes = counts.select(suffix.alias("gram"), *VERDICTS)
    all_orders = suffixes.groupBy("gram").agg(
        *(F.sum(name).alias(name) for name in VERDICTS)
    )
    context = Window.partitionBy(expr("left(gram, length(gram) - 1)"))

    def smoothed(name: str) -> Column:
        seen = F.sum(name).over(context)
        kinds = count_if(col(name) > 0).over(context)
        own = try_divide(name, seen + kinds)
        escape = try_divide(kinds, seen + kinds)
        return struct(
            coalesce(own, lit(0.0)).alias("own"),
            coalesce(escape, lit(1.0)).alias("escape"),
        )

    terms = materialize(
        all_orders.select("gram", *(smoothed(name).alias(name) for name in VERDICTS))
    )
    level = terms.filter("length(gram) = 1").withColumns(
        {f"shorter_{name}": lit(_UNIFORM_PRIOR) for name in VERDICTS}
    )
    chances = [f"{name}.own + {name}.escape * shorter_{name}" for name in VERDICTS]
    for length in range(2, order + 2):
        shorter = level.selectExpr("gram", *chances).toDF(
            "parent", *(f"shorter_{name}" for name in VERDICTS)
        )
        longer = terms.filter(F.length("gram") == length).withColumn(
            "parent", substr("gram", lit(2))
        )
        level = longer.join(shorter, "parent")
    return materialize(
        level.selectExpr("gram", f"ln({chances[0]}) - ln({chances[1]}) AS log_ratio")
    )


def _fit_calibration(held_out: DataFrame) -> tuple[float, float]:
    """The slope and midpoint of the logistic curve that two normal score distributions of equal variance imply."""
    moments = held_out.groupBy("verdict").agg(avg("log_ratio"), var_pop("log_ratio"))
    by_verdict = {
        verdict: (mean, variance) for verdict, mean, variance in moments.collect()
    }
    if len(by_verdict) < len(VERDICTS):
        return 0.0, 0.0
    (allowed, allowed_variance), (blocked, blocked_variance) = (
        by_verdict[ALLOW],
        by_verdict[BLOCK],
    )
    variance = max((allowed_variance + blocked_variance) / 2, _MIN_VARIANCE)
    return max(allowed - blocked, 0.0) / variance, (allowed + blocked) / 2
