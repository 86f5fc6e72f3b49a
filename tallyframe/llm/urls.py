"""URL-based page filtering: explicit rules first, then the likelihood ratio of two character language models.

One Markov model is trained on the URLs that the rules allow and one on those they block. Remaining URLs are
scored by the difference in mean log-likelihood between the two, calibrated to a probability on a holdout set.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exp,
    lit,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from tallyframe.llm.logistic import fit_logistic, add_intercept
from tallyframe.llm.markov import MarkovModel, fit_markov_model, with_log_likelihoods
from tallyframe.llm.words import lower_ascii

ALLOW, BLOCK = "allow", "block"
MAX_GRAMS = 2**19

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_CALIBRATION_SHARE = 5


class UrlModel(NamedTuple):
    """The two language models and the linear calibration that maps their log-likelihood ratio to a logit."""

    accepted: MarkovModel
    rejected: MarkovModel
    slope: float = 1.0
    intercept: float = 0.0


def apply_rules(pages_df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, and the matching ``rule`` and ``verdict`` (null if none).

    ``rules`` maps a host and path prefix, such as ``example.org/es/``, to ``ALLOW`` or ``BLOCK``. A rule matches
    its host and all subdomains if the URL's path starts with the prefix. The longest rule takes precedence, with
    ties broken by the longer host. A URL that is null or lacks ``://`` has an empty host and path.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    matches = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    ):
        domain, slash, prefix = rule.partition("/")
        is_match = concat(lit("."), "host").endswith(f".{domain}") & col(
            "path"
        ).startswith(slash + prefix)
        matches.append(
            when(
                is_match,
                struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict")),
            )
        )
    best_match = coalesce(
        *matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
    parsed_df = pages_df.select(
        "page_id", "url", lower_ascii(host).alias("host"), path.alias("path")
    )
    return parsed_df.select(
        "*", best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict")
    )


def train_url_model(
    labelled_df: DataFrame, order: int = 5, max_grams: int = MAX_GRAMS
) -> UrlModel:
    """Train on every ``url`` that has a ``verdict``, using an 80/20 training/calibration split.

    ``order`` is the maximum n-gram length in bytes. Each model keeps all its n-grams: up to ``max_grams`` are
    broadcast and the rest are joined, so the limit affects performance but not scores.
    """
    examples_df = (
        labelled_df.select("url", col("verdict") == BLOCK)
        .toDF("text", "blocked")
        .dropna()
    )
    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_SHARE)) == 0
    class_dfs = (
        examples_df.filter(~is_holdout & (col("blocked") == label))
        for label in (False, True)
    )
    model = UrlModel(
        *(fit_markov_model(class_df, order, max_grams) for class_df in class_dfs)
    )
    # Per-symbol log ratios lie within a few dozen units of zero, so the histogram is small enough to collect.
    histogram = (
        _with_log_ratio(examples_df.filter(is_holdout), model, "text")
        .select(F.round("ratio", 2).alias("ratio"), "blocked")
        .groupBy("ratio", "blocked")
        .count()
        .toArrow()
        .sort_by([("ratio", "ascending"), ("blocked", "ascending")])
    )
    ratios, labels, counts = (values.to_numpy() for values in histogram.columns)
    slope, intercept = fit_logistic(
        add_intercept(ratios), labels, 0.1, np.array([1, 0]), counts
    )
    return model._replace(slope=float(slope), intercept=float(intercept))


def filter_urls(
    pages_df: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel | None = None,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and predicted ``block_chance``.

    The verdict comes from ``apply_rules``. If no rule matches, the page is blocked when its probability exceeds
    ``block_threshold``. If ``model`` is omitted, one is trained on the pages that match a rule; if there are
    none, every page is allowed. A null URL is scored as an empty string, and long URLs are not truncated. Rows
    are classified independently, so duplicate rows and null ids are preserved. Other columns are ignored.
    """
    labelled_df = apply_rules(pages_df, rules)
    model = model or train_url_model(labelled_df)
    logit = model.slope * col("ratio") + model.intercept
    model_verdict = when(col("block_chance") > block_threshold, BLOCK).otherwise(ALLOW)
    scored_df = _with_log_ratio(labelled_df, model, "url").withColumn(
        "block_chance", 1 / (1 + exp(-logit))
    )
    return scored_df.withColumn("verdict", coalesce("verdict", model_verdict)).drop(
        "url", "ratio"
    )


def _with_log_ratio(df: DataFrame, model: UrlModel, url_col: str) -> DataFrame:
    scored_df = with_log_likelihoods(
        df, url_col, {"accepted": model.accepted, "rejected": model.rejected}
    )
    return scored_df.select(
        *df.columns, (col("rejected") - col("accepted")).alias("ratio")
    )
