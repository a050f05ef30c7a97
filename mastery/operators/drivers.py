"""What explains how accurate a learner is on a topic a month later: a regression over all learners."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mastery.functions.distributions import t_two_sided_p
from mastery.operators.mart import DEFAULT_AS_OF, as_of_literal
from mastery.operators.views import topic_stats

TERMS = ("intercept", "accuracy", "cv_time", "drills", "cv_time:drills")
TOPIC = ["user_id_hash", "topic_id"]


def period_before(at: str, as_of, days: int) -> Column:
    """How many whole periods of ``days`` lie between a time and ``as_of``: 0 for the last one, negative from ``as_of`` on.

    A period holds its start but not its end.
    """
    length = days * 24 * 3600 * 1_000_000
    return F.ceil((F.unix_micros(as_of_literal(as_of)) - F.unix_micros(at)) / F.lit(length)).cast("long") - 1


def monthly_cases(fact: DataFrame, fact_shakyo: DataFrame, dim_topic: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30, min_attempts: int = 5) -> DataFrame:
    """One row per learner, known topic and period that was followed by another, both with ``min_attempts`` answers.

    ``outcome`` is the accuracy in the later period; accuracy, cv_time and drills (repetitions of
    copy-out drills) are those of the earlier one. Outliers are left out, and so are periods without a cv_time.
    """
    rows = fact.where("not time_outlier_flag").withColumn("period", period_before("answered_at", as_of, days)).where("period >= 0")
    stats = topic_stats(rows, [*TOPIC, "period"]).join(dim_topic.select("topic_id"), "topic_id", "left_semi")
    later = Window.partitionBy(*TOPIC).orderBy("period")
    follows = stats.where(F.col("n_attempt") >= min_attempts).select(
        *TOPIC, "period", "accuracy", "cv_time", F.lag("accuracy").over(later).alias("outcome"), F.lag("period").over(later).alias("next")
    )
    drills = fact_shakyo.withColumn("period", period_before("executed_at", as_of, days)).groupBy(*TOPIC, "period").agg(F.sum("repetition_count").alias("drills"))
    cases = follows.where("next = period - 1 and cv_time is not null").join(drills, [*TOPIC, "period"], "left")
    return cases.select(*TOPIC, "period", "outcome", "accuracy", "cv_time", F.coalesce("drills", F.lit(0)).cast("double").alias("drills"))


def learning_drivers(cases: DataFrame) -> DataFrame:
    """Least squares of the outcome on accuracy, cv_time, drills and the product of the last two, over :func:`monthly_cases`.

    Always one row per term: coefficient, std_error, p_value (two-sided Student t), and n_cases and r2
    of the whole fit. With too few cases, or terms that depend on each other, only n_cases is known;
    r2 is null if the outcome never varies.

    Every task brings its rows down to one small triangular factor; the factors of all tasks together
    give the fit. Unlike sums of products, they keep all digits where terms are nearly dependent.
    """
    width = len(TERMS) + 1

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factor, n, low, high = np.zeros((0, width)), 0, np.inf, -np.inf
        for batch in batches:
            if len(batch):
                y, accuracy, cv, drills = (batch[c].to_numpy(float) for c in ("outcome", "accuracy", "cv_time", "drills"))
                rows = np.column_stack([np.ones(len(batch)), accuracy, cv, drills, cv * drills, y])
                factor = np.linalg.qr(np.concatenate([factor, rows]), mode="r")
                n, low, high = n + len(batch), min(low, y.min()), max(high, y.max())
        if n:
            yield pd.DataFrame({"factor": [factor.ravel()], "n": [n], "low": [low], "high": [high]})

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for factors, n, low, high in batch[["factors", "n", "low", "high"]].itertuples(index=False):
                yield fitted(np.concatenate([np.zeros((0, width)), *(np.reshape(f, (-1, width)) for f in factors)]), int(n), low != high)

    found = cases.mapInPandas(reduce, "factor array<double>, n long, low double, high double")
    one = found.agg(F.collect_list("factor").alias("factors"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    return one.mapInPandas(solve, "term string, coefficient double, std_error double, p_value double, n_cases long, r2 double")


def fitted(rows: np.ndarray, n: int, varies: bool) -> pd.DataFrame:
    """The fit of the last column on the others, from rows with the same factor as all ``n`` cases."""
    found = pd.DataFrame({"term": TERMS, "coefficient": None, "std_error": None, "p_value": None, "n_cases": n, "r2": None})
    terms = len(TERMS)
    if n <= terms:
        return found
    factor = np.linalg.qr(rows, mode="r")
    size = np.linalg.norm(factor[:, :terms], axis=0)
    if not size.all() or np.linalg.matrix_rank(factor[:, :terms] / size, tol=1e-10) < terms:
        return found
    inverse = np.linalg.inv(factor[:terms, :terms] / size) / size[:, None]
    coefficient = inverse @ factor[:terms, terms]
    # What is left below the terms' rows is the residual; what is left below the intercept's, the spread of the outcome.
    residual = (factor[terms:, terms] ** 2).sum()
    error = np.sqrt(residual / (n - terms) * (inverse**2).sum(1))
    with np.errstate(divide="ignore", invalid="ignore"):
        found["p_value"] = t_two_sided_p(coefficient / error, np.full(terms, float(n - terms)))
    found["coefficient"], found["std_error"] = coefficient, error
    if varies:
        found["r2"] = 1 - residual / (factor[1:, terms] ** 2).sum()
    return found
