"""Filter URLs by the likelihood ratio of two character-level language models, using only DataFrame operations.

One variable-order Markov model is trained on accepted URLs and one on rejected URLs. Witten-Bell smoothing interpolates
each context with shorter ones, weighted by its frequency and number of distinct next characters. A logistic regression
fitted on held-out URLs converts a URL's mean per-character log-likelihood ratio into a probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.columns import column
from siltworks.llm.calibration import fit_logistic
from siltworks.llm.url_rules import (
    ALLOW,
    BLOCK,
    Rule,
    extract_host,
    match_longest_rule,
    extract_path,
)
from siltworks.runtime import materialize

_CLASSES = ("accepted", "rejected")
# Each URL is padded with control characters so that its start and end are modelled too.
_BEFORE, _AFTER = "\x02", "\x03"
_UNSEEN_CHARACTER = 1 / 256
# Calibration uses a histogram of log ratios with bin width 1 / _BINS_PER_UNIT, clipped to [-_SURE_RATIO, _SURE_RATIO].
_BINS_PER_UNIT, _SURE_RATIO = 1000, 20


@dataclass(frozen=True)
class UrlModelSettings:
    """Contexts have up to `order` characters, and one in `calibrate_on` labelled URLs is held out for calibration.

    Scoring broadcasts the `broadcast_grams` most frequent n-grams. These cover most characters and all hot keys, so
    only rare n-grams need a shuffle join. Nothing else is broadcast.
    """

    order: int = 5
    calibrate_on: int = 5
    broadcast_grams: int = 50_000


@dataclass(frozen=True)
class UrlModel:
    """Character n-gram model. `counts` holds class counts per `gram` (a context of any length plus the next character)."""

    counts: DataFrame
    settings: UrlModelSettings
    slope: float = 1.0
    intercept: float = 0.0

    def log_ratios(self, urls_df: DataFrame) -> DataFrame:
        """Return `url_key` and `log_ratio` (positive favours rejection) per distinct `url`, which must be non-null."""
        # Repartition explicitly, or Spark would size the tasks by the URLs rather than the far more numerous n-grams.
        n_partitions = int(
            urls_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        distinct_df = (
            urls_df.select("url")
            .distinct()
            .withColumn("url_key", url_key(F.col("url")))
        )
        ngrams_df = _explode_ngrams(
            distinct_df.repartition(n_partitions, "url_key"),
            self.settings.order,
            "url_key",
        )
        ratios_df, _ = materialize(self._gram_ratios(ngrams_df.groupBy("gram").count()))
        frequent_df = ratios_df.orderBy(F.desc("count"), "gram").limit(
            self.settings.broadcast_grams
        )
        broadcast_df = F.broadcast(frequent_df.select("gram", "ratio"))
        rare_df = ngrams_df.join(broadcast_df, "gram", "anti").join(
            _hint_sort_merge_join(ratios_df.select("gram", "ratio")), "gram"
        )
        # Sum as decimals so the result does not depend on row order.
        mean = F.sum(F.col("ratio").cast("decimal(8, 5)")).cast("double") / F.count("*")
        return (
            ngrams_df.join(broadcast_df, "gram")
            .unionByName(rare_df)
            .groupBy("url_key")
            .agg(mean.alias("log_ratio"))
        )

    def calibrated(self, labelled_df: DataFrame, log_ratios_df: DataFrame) -> Self:
        """Return a copy calibrated on the labelled URLs that `fit_url_model` held out. `log_ratios_df` must cover them."""
        holdout_df = _split_examples(labelled_df, self.settings, for_calibration=True)
        scored_df = holdout_df.withColumn("url_key", url_key(F.col("url"))).join(
            _hint_sort_merge_join(log_ratios_df), "url_key"
        )
        clipped = F.expr(f"greatest(least(log_ratio, {_SURE_RATIO}), -{_SURE_RATIO})")
        histogram = (
            scored_df.groupBy(
                F.rint(clipped * _BINS_PER_UNIT) / _BINS_PER_UNIT, "rejected"
            )
            .count()
            .collect()
        )
        slope, intercept = fit_logistic(
            *np.array(sorted(histogram), float).reshape(-1, 3).T
        )
        return replace(self, slope=slope, intercept=intercept)

    def probability(self, log_ratio: Column) -> Column:
        """Return the calibrated probability that a URL should be rejected."""
        return 1 / (1 + F.exp(-self.slope * log_ratio - self.intercept))

    def _gram_ratios(self, ngrams_df: DataFrame) -> DataFrame:
        """Add `ratio`, the log ratio of the two classes' smoothed probabilities for each n-gram's last character."""
        contexts_df = self.counts.groupBy(_context("gram").alias("context")).agg(
            *(F.sum(name).alias(f"{name}_total") for name in _CLASSES),
            *(F.count_if(F.col(name) > 0).alias(f"{name}_kinds") for name in _CLASSES),
        )
        stat_cols = [
            f"{name}{suffix}"
            for name in _CLASSES
            for suffix in ("", "_total", "_kinds")
        ]
        levels_df = (
            ngrams_df.withColumn(
                "suffix", _explode_suffixes("gram", self.settings.order)
            )
            .join(
                _hint_sort_merge_join(self._suffix_figures(ngrams_df, contexts_df)),
                "suffix",
            )
            .groupBy("gram", "count")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct(F.length("suffix"), *stat_cols))
                ).alias("levels")
            )
        )
        return levels_df.select(
            "gram",
            "count",
            F.log(
                _smoothed_probability("rejected") / _smoothed_probability("accepted")
            ).alias("ratio"),
        )

    def _suffix_figures(
        self, ngrams_df: DataFrame, contexts_df: DataFrame
    ) -> DataFrame:
        """Join statistics to distinct suffixes only, avoiding skew on the empty context that every n-gram shares."""
        suffixes_df = ngrams_df.select(
            _explode_suffixes("gram", self.settings.order).alias("suffix")
        ).distinct()
        counts_df = suffixes_df.join(
            _hint_sort_merge_join(self.counts.withColumnRenamed("gram", "suffix")),
            "suffix",
            "left",
        )
        return (
            counts_df.withColumn("context", _context("suffix"))
            .join(_hint_sort_merge_join(contexts_df), "context", "left")
            .fillna(0)
        )


def fit_url_model(
    labelled_df: DataFrame, settings: UrlModelSettings = UrlModelSettings()
) -> UrlModel:
    """Train on the `url` and boolean `rejected` columns, dropping duplicates and rows with nulls.

    After calibration, a single-class model always favours that class, and a model with no examples favours neither.
    """
    grouped_ngrams = _explode_ngrams(
        _split_examples(labelled_df, settings, for_calibration=False),
        settings.order,
        "rejected",
    ).groupBy("gram")
    ngram_counts_df = grouped_ngrams.agg(
        F.count_if(~F.col("rejected")).alias("accepted"),
        F.count_if("rejected").alias("rejected"),
    )
    grouped_suffixes = ngram_counts_df.withColumn(
        "gram", _explode_suffixes("gram", settings.order)
    ).groupBy("gram")
    counts_df, _ = materialize(
        grouped_suffixes.agg(*(F.sum(name).alias(name) for name in _CLASSES))
    )
    return UrlModel(counts_df, settings)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    key: str = "page_id",
    url: str = "url",
    threshold: float = 0.5,
    settings: UrlModelSettings = UrlModelSettings(),
) -> DataFrame:
    """Classify each row by its longest matching rule, falling back to a model trained on the rules' verdicts.

    Returns the key, host, path, rule, verdict and `block_probability`; the model blocks when that exceeds `threshold`.
    Null URLs are treated as empty, and long URLs are not truncated. Duplicate rows and null keys are preserved,
    empty input stays empty, and other columns are ignored.
    """
    urls_df = pages.select(
        column(key).alias("key"),
        F.coalesce(column(url).cast("string"), F.lit("")).alias("url"),
    )
    parsed_df = urls_df.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    with_rule_df, _ = materialize(
        parsed_df.withColumn(
            "rule", match_longest_rule(F.col("host"), F.col("path"), rules)
        )
    )
    labelled_df = with_rule_df.select(
        "url", (F.col("rule.verdict") == BLOCK).alias("rejected")
    )
    model = fit_url_model(labelled_df, settings)

    # Materialize first: Spark's skew join optimization only applies when both sides are plain tables.
    log_ratios_df, _ = materialize(model.log_ratios(with_rule_df))
    scored_df = with_rule_df.withColumn("url_key", url_key(F.col("url"))).join(
        _hint_sort_merge_join(log_ratios_df), "url_key"
    )
    probability = model.calibrated(labelled_df, log_ratios_df).probability(
        F.col("log_ratio")
    )
    verdict = F.coalesce(
        "rule.verdict", F.when(probability > threshold, BLOCK).otherwise(ALLOW)
    )
    return scored_df.select(
        F.col("key").alias(key),
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        verdict.alias("verdict"),
        probability.alias("block_probability"),
    )


def url_key(url: Column) -> Column:
    """Return a 128-bit hash of the URL, used as a compact join key for its n-gram rows."""
    return F.struct(
        F.xxhash64(url).alias("high"), F.xxhash64(F.lit(1), url).alias("low")
    )


def _hint_sort_merge_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join with `rows`, so neither side has to fit in one process's memory.

    Spark estimates n-gram table sizes from their compressed files or source URLs, and would broadcast millions of rows.
    """
    return rows.hint("merge")


def _split_examples(
    labelled_df: DataFrame, settings: UrlModelSettings, for_calibration: bool
) -> DataFrame:
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(settings.calibrate_on)) == 0
    return (
        labelled_df.select("url", "rejected")
        .dropna()
        .filter(is_held_out == for_calibration)
        .distinct()
    )


def _explode_ngrams(rows: DataFrame, order: int, *kept: str | Column) -> DataFrame:
    """Explode `url` into one `gram` per character and end marker, each including the preceding `order` characters."""
    padded_url = F.concat(F.lit(_BEFORE * order), "url", F.lit(_AFTER))
    ngrams = F.regexp_extract_all(padded_url, F.lit(rf"(?s)(?=(.{{{order + 1}}}))."), 1)
    return rows.select(*kept, ngrams.alias("gram")).withColumn(
        "gram", F.explode_outer("gram")
    )


def _explode_suffixes(ngram_col: str, order: int) -> Column:
    return F.explode(
        F.array(*(F.right(ngram_col, F.lit(length + 1)) for length in range(order + 1)))
    )


def _context(ngram_col: str) -> Column:
    return F.left(ngram_col, F.length(ngram_col) - 1)


def _smoothed_probability(name: str) -> Column:
    """Apply Witten-Bell interpolation for one class over the `levels` column, from the empty context to the longest."""

    def interpolate(lower_order_prob: Column, level: Column) -> Column:
        count = level[name]
        total = level[f"{name}_total"]
        n_distinct = level[f"{name}_kinds"]
        return F.when(
            total > 0, (count + n_distinct * lower_order_prob) / (total + n_distinct)
        ).otherwise(lower_order_prob)

    return F.aggregate("levels", F.lit(_UNSEEN_CHARACTER), interpolate)
