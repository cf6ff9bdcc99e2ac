"""Rule-based URL filtering, with a character language model classifier for URLs that match no rule.

One variable-order Markov model is trained on accepted URLs and one on rejected URLs, both with
Witten-Bell smoothing. Their per-character log-likelihood ratio is calibrated into a probability.

In back-off form, a model's log likelihood is a sum of one weight per character n-gram of the URL. The
two models can therefore be merged into a single table of weight differences, and scoring is one join and a sum.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turfcast.llm.expressions import (
    ascii_lower,
    bind_once,
    null_to_empty,
    unique_column_name,
    with_struct_fields,
)
from turfcast.llm.lookups import join_lookup
from turfcast.operators.reshape import struct_array_literal
from turfcast.session import scratch_tables, staged

ALLOW, BLOCK = "allow", "block"

# BEGIN and END mark the boundaries of a URL. Occurrences inside the URL are replaced with SUBSTITUTE.
BEGIN, END, SUBSTITUTE = "\x02", "\x03", "\x1a"

# Unseen characters back off to a uniform distribution over an alphabet of this size.
ALPHABET_SIZE = 256

# Ratios are rounded to this many decimals to bound the size of the calibration table.
CALIBRATION_DECIMALS = 2


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host and all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, got {self.verdict!r}")


@dataclass(frozen=True)
class UrlModelSettings:
    """Training settings for the URL model.

    A context has up to ``max_order`` characters and must occur at least ``min_context_count`` times.
    One in ``calibrate_every`` distinct URLs is held out for calibration.
    """

    max_order: int = 4
    min_context_count: int = 3
    calibrate_every: int = 5


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL model, with one row per ``substring`` in ``weights``.

    The log odds of rejection are ``intercept + slope * ratio``.
    """

    weights: DataFrame
    max_order: int
    intercept: float = 0.0
    slope: float = 0.0


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` (ASCII-lowercased) and ``path`` of ``url``, the longest matching ``rule``, and its ``verdict``.

    A URL that is null or has no ``://`` gets an empty host and path. Block rules win ties on length.
    If no rule matches, ``rule`` and ``verdict`` are null. Existing columns with these four names are
    overwritten; all others are preserved.
    """
    normalised_rules = (
        asdict(rule) | {"host": rule.host.encode().lower().decode()} for rule in rules
    )
    rule_array = struct_array_literal(
        normalised_rules, "host string, path string, verdict string"
    )

    def match_rules(host: Column, path: Column) -> Column:
        def is_match(rule: Column) -> Column:
            in_domain = F.concat(F.lit("."), host).endswith(
                F.concat(F.lit("."), rule["host"])
            )
            return in_domain & path.startswith(rule["path"])

        def build_sort_key(rule: Column) -> Column:
            name = F.concat(rule["host"], rule["path"])
            return F.struct(
                F.length(name).alias("length"),
                rule["verdict"].alias("verdict"),
                name.alias("rule"),
            )

        def build_result(best_match: Column) -> Column:
            fields = {
                "host": host,
                "path": path,
                "rule": best_match["rule"],
                "verdict": best_match["verdict"],
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        return bind_once(
            F.array_max(F.transform(F.filter(rule_array, is_match), build_sort_key)),
            build_result,
        )

    host, path = (
        F.regexp_extract(null_to_empty("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return with_struct_fields(
        pages,
        bind_once(
            ascii_lower(host),
            lambda host: bind_once(path, lambda path: match_rules(host, path)),
        ),
    )


def fit_url_model(
    examples: DataFrame, settings: UrlModelSettings = UrlModelSettings()
) -> UrlModel:
    """Fit a model on the ``url`` of all rows whose ``verdict`` is allow or block.

    URLs are deduplicated per verdict, and null is treated as the empty URL. Unless the calibration set
    contains both verdicts, the model predicts 0.5 for every URL.
    """
    labelled_df = examples.filter(F.col("verdict").isin(ALLOW, BLOCK))
    is_rejected = F.col("verdict") == BLOCK
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(settings.calibrate_every)) == 0
    with scratch_tables(examples.sparkSession) as materialise:
        urls = materialise(
            labelled_df.select(
                null_to_empty("url").alias("url"), is_rejected.alias("rejected")
            ).distinct()
        )
        ngrams = materialise(_count_ngrams(urls.filter(~is_holdout), settings))
        model = UrlModel(
            staged(_compute_weight_differences(ngrams)), settings.max_order
        )
        holdout_df = urls.filter(is_holdout).withColumn("url_key", _url_key())
        ratio = F.round("ratio", CALIBRATION_DECIMALS)
        bins = (
            holdout_df.join(
                _compute_log_likelihood_ratios(holdout_df, model), "url_key"
            )
            .groupBy(ratio, "rejected")
            .count()
            .collect()
        )
    intercept, slope = fit_platt_scaling(sorted(bins))
    return replace(model, intercept=intercept, slope=slope)


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.9
) -> DataFrame:
    """Run :func:`apply_url_rules`, score every URL, and fall back to the model's ``verdict`` if no rule matches.

    ``ratio`` is the rejected model's log likelihood minus the accepted model's, per character (including
    the end marker). ``block_probability`` is the calibrated ratio; the model blocks URLs above ``threshold``.
    A null URL is scored as the empty URL, and duplicate URLs are scored once. Existing columns with the same
    names are overwritten; all others are preserved.
    """
    join_key = unique_column_name(pages, "url_key")
    probability = 1 / (1 + F.exp(-model.intercept - model.slope * F.col("ratio")))
    score_struct = F.struct("ratio", probability.alias("block_probability"), "n_rows")
    scores = staged(
        _compute_log_likelihood_ratios(pages, model).select(
            F.col("url_key").alias(join_key), score_struct.alias("ratio")
        )
    )
    rule_results = (
        apply_url_rules(pages, rules)
        .drop("ratio", "block_probability")
        .withColumn(join_key, _url_key())
    )
    model_verdict = F.when(
        F.col("ratio.block_probability") > threshold, BLOCK
    ).otherwise(ALLOW)
    output_columns = {
        "verdict": F.coalesce("verdict", model_verdict),
        "ratio": F.col("ratio.ratio"),
        "block_probability": F.col("ratio.block_probability"),
    }
    return (
        join_lookup(rule_results, scores, join_key, "ratio.n_rows")
        .withColumns(output_columns)
        .drop(join_key)
    )


def fit_platt_scaling(bins: Sequence[tuple[float, bool, int]]) -> tuple[float, float]:
    """Return the intercept and slope of a logistic fit to (score, outcome, count) bins, using Platt's smoothed targets."""
    n_false, n_true = (
        sum(count for _, outcome, count in bins if outcome == label)
        for label in (False, True)
    )
    if not (n_false and n_true):
        return 0.0, 0.0
    points = [
        (x, (n_true + 1) / (n_true + 2) if outcome else 1 / (n_false + 2), count)
        for x, outcome, count in bins
    ]

    def compute_loss(intercept: float, slope: float) -> float:
        margins = (
            (intercept + slope * x, target, count) for x, target, count in points
        )
        return sum(
            count * (max(z, 0) + math.log1p(math.exp(-abs(z))) - target * z)
            for z, target, count in margins
        )

    intercept, slope = math.log(n_true / n_false), 0.0
    while True:
        fitted = [
            (x, (1 + math.tanh((intercept + slope * x) / 2)) / 2, target, count)
            for x, target, count in points
        ]
        g0, g1 = (
            sum(count * (p - target) * x**power for x, p, target, count in fitted)
            for power in (0, 1)
        )
        h0, h1, h2 = (
            sum(count * p * (1 - p) * x**power for x, p, _, count in fitted)
            for power in (0, 1, 2)
        )
        h0, h2 = h0 * (1 + 1e-9) + 1e-9, h2 * (1 + 1e-9) + 1e-9
        steps = (0.5**halvings / (h0 * h2 - h1 * h1) for halvings in range(30))
        candidates = (
            (intercept - step * (h2 * g0 - h1 * g1), slope - step * (h0 * g1 - h1 * g0))
            for step in steps
        )
        loss_threshold = compute_loss(intercept, slope) * (1 - 1e-10)
        next_params = next(
            (params for params in candidates if compute_loss(*params) < loss_threshold),
            None,
        )
        if next_params is None:
            return intercept, slope
        intercept, slope = next_params


def _url_key() -> Column:
    """Hash the URL into a fixed-size key, so that a long URL is not copied once per character."""
    return F.unhex(F.md5(null_to_empty("url")))


def _explode_substrings(
    urls: DataFrame, max_order: int, *passthrough_columns: str
) -> DataFrame:
    """Return one row per n-gram occurrence of up to ``max_order`` + 1 characters, including boundary markers."""
    padded_url = F.concat(
        F.lit(BEGIN), F.translate("url", BEGIN + END, 2 * SUBSTITUTE), F.lit(END)
    )
    windows = F.regexp_extract_all(
        padded_url, F.lit(f"(?s)(?=(.{{1,{max_order + 1}}}))."), 1
    )
    return (
        urls.select(*passthrough_columns, F.explode(windows).alias("window"))
        .select(
            *passthrough_columns,
            "window",
            F.explode(F.sequence(F.lit(1), F.length("window"))).alias("length"),
        )
        .select(*passthrough_columns, F.left("window", "length").alias("substring"))
    )


def _count_ngrams(urls: DataFrame, settings: UrlModelSettings) -> DataFrame:
    """Count n-grams per model, adding each context's ``total`` count and ``variety`` (distinct next characters)."""
    context_window = Window.partitionBy("rejected", "context")
    return (
        _explode_substrings(urls, settings.max_order, "rejected")
        .filter(F.col("substring") != BEGIN)
        .groupBy("rejected", "substring")
        .count()
        .withColumn("context", F.left("substring", F.length("substring") - 1))
        .withColumns(
            {
                "total": F.sum("count").over(context_window),
                "variety": F.count("*").over(context_window),
            }
        )
        .filter(F.col("total") >= settings.min_context_count)
    )


def _compute_weight_differences(ngrams: DataFrame) -> DataFrame:
    """Compute each substring's log-likelihood weight in the rejected model minus its weight in the accepted model.

    Each occurrence as a known context contributes the log of the context's back-off weight. Each occurrence
    as a known continuation contributes the log ratio of its smoothed probability to its back-off probability
    (the back-off weight times the lower-order probability).
    """

    def compute_smoothed_prob(levels: Column) -> Column:
        def interpolate(lower_order_prob: Column, level: Column) -> Column:
            return (level["count"] + level["variety"] * lower_order_prob) / (
                level["total"] + level["variety"]
            )

        return F.aggregate(levels, F.lit(1 / ALPHABET_SIZE), interpolate)

    length = F.length("substring")
    levels = F.col("levels")
    suffixes = ngrams.select(
        "rejected", "substring", F.explode(F.sequence(F.lit(1), length)).alias("length")
    )
    suffixes = suffixes.withColumn(
        "suffix",
        F.struct("rejected", F.right("substring", "length").alias("substring")),
    )
    suffix_counts = ngrams.select(
        F.struct("rejected", "substring").alias("suffix"), "count", "total", "variety"
    )
    top_level = levels[length - 1]
    backoff_prob = (
        top_level["variety"]
        / (top_level["total"] + top_level["variety"])
        * compute_smoothed_prob(F.slice(levels, 1, length - 1))
    )
    continuation_weights = (
        join_lookup(suffixes, suffix_counts, "suffix", "count")
        .groupBy("rejected", "substring")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("length", "count", "total", "variety"))
            ).alias("levels")
        )
        .select(
            "rejected",
            "substring",
            F.log(compute_smoothed_prob(levels) / backoff_prob).alias("weight"),
            top_level["count"].alias("n"),
        )
    )
    backoff_weight = F.col("variety") / (F.col("total") + F.col("variety"))
    context_weights = ngrams.select(
        "rejected", "context", F.log(backoff_weight), "total"
    ).distinct()
    signed_weight = F.when(F.col("rejected"), F.col("weight")).otherwise(
        -F.col("weight")
    )
    all_weights = continuation_weights.union(context_weights)
    return all_weights.groupBy("substring").agg(
        F.sum(signed_weight).alias("weight"), F.sum("n").alias("n")
    )


def _compute_log_likelihood_ratios(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Return the log-likelihood ``ratio`` and row count (``n_rows``) for each distinct ``url_key``."""
    urls = pages.groupBy(null_to_empty("url").alias("url")).agg(
        F.count("*").alias("n_rows")
    )
    url_columns = {
        "url_key": _url_key(),
        "n_predicted": F.length("url") + 1,
        "n_rows": F.col("n_rows"),
    }
    occurrences = _explode_substrings(
        urls.withColumns(url_columns), model.max_order, *url_columns
    )
    # The empty context precedes every character, so it adds a constant offset to every ratio.
    empty_context_weight = (
        model.weights.filter(F.col("substring") == "").agg(F.sum("weight")).first()[0]
        or 0.0
    )
    ratio = (
        F.coalesce(F.sum("weight"), F.lit(0.0)) / F.col("n_predicted")
        + empty_context_weight
    )
    return (
        join_lookup(occurrences, model.weights, "substring", "n", "left")
        .groupBy(*url_columns)
        .agg(ratio.alias("ratio"))
    )
