"""Weekly score trend and exam-day forecast, for every learner at once.

The fit is ordinary least squares on a handful of weekly points per learner, built from Spark's
``regr_*`` aggregates (centred sums), so the whole chain from answers to forecast is one plan.
The Student-t tail and quantile run in pandas UDFs on one row per learner.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mastery.functions.distributions import t_quantile, t_two_sided

EXAM_DATE = dt.date(2026, 7, 31)
MIN_ATTEMPTS = 5
MIN_WEEKS = 3
LEVEL = 0.95
PASS_MARK = 60.0


def weekly_series(weekly: DataFrame, min_attempts: int = MIN_ATTEMPTS) -> DataFrame:
    """Weeks with at least ``min_attempts`` attempts, indexed 1, 2, ... per learner by date."""
    kept = weekly.where(F.col("n_attempt") >= min_attempts)
    w = Window.partitionBy("user_id_hash").orderBy("week_start")
    return kept.select(
        "user_id_hash", "week_start", "weekly_expected_score", "n_attempt",
        F.row_number().over(w).cast("long").alias("week_index"),
    )


def elapsed_weeks(series: DataFrame) -> DataFrame:
    """Whole weeks since the learner's first qualifying week; skipped weeks count in the gap."""
    w = Window.partitionBy("user_id_hash")
    first = F.min("week_start").over(w)
    return series.select(
        "user_id_hash", "week_start", "weekly_expected_score",
        (F.datediff(F.col("week_start"), first) / 7).cast("long").alias("elapsed_weeks"),
    )


def _fit(points: DataFrame, x: Column, min_weeks: int) -> DataFrame:
    """Per learner: n, centred sums, means, week range, slope and intercept of y on x."""
    pts = points.select("user_id_hash", "week_start", x.alias("x"), F.col("weekly_expected_score").alias("y"))
    agg = pts.groupBy("user_id_hash").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
    ).where(F.col("n") >= min_weeks)
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    return agg.withColumn("slope", slope).withColumn(
        "intercept", F.col("mean_y") - F.col("slope") * F.col("mean_x")
    ).withColumn(
        "r2",
        F.when(F.col("syy") != 0, F.try_divide(F.col("sxy") ** 2, F.col("sxx") * F.col("syy"))),
    )


def trend_fit(elapsed: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Score-on-weeks fit with residual SD ``s``, slope SE and slope p-value (all columns)."""
    fit = _fit(elapsed, F.col("elapsed_weeks").cast("double"), min_weeks)
    df = F.col("n") - 2
    residual = F.col("syy") - F.col("slope") * F.col("sxy")
    # On a straight line rounding leaves a residue of no meaning.
    residual = F.when(residual > 1e-12 * F.col("syy"), residual).otherwise(0.0)
    s = F.sqrt(residual / df)
    fit = fit.withColumn("s", s).withColumn("slope_se", F.col("s") / F.sqrt(F.col("sxx")))
    # The tail probability is computed for every row, those without a standard error included.
    t = F.try_divide(F.col("slope"), F.col("slope_se"))
    p = (
        F.when(F.col("slope_se") > 0, t_two_sided(t, df))
        .when(F.col("slope") != 0, F.lit(0.0))
    )
    return fit.withColumn("p_value", p)


def score_trend(elapsed: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Least-squares trend of weekly score against elapsed weeks, per learner with 3+ weeks."""
    return trend_fit(elapsed, min_weeks).select(
        "user_id_hash", F.col("n").cast("long").alias("n_weeks"), "first_week", "last_week",
        "slope", "intercept", "r2", "slope_se", "p_value",
    )


def project_fit(fit: DataFrame, exam_date=EXAM_DATE, level: float = LEVEL, pass_mark: float = PASS_MARK) -> DataFrame:
    """Add the exam-day forecast, prediction interval and at-risk verdict to a trend fit."""
    exam = F.lit(exam_date.isoformat() if hasattr(exam_date, "isoformat") else str(exam_date)).cast("date")
    x_exam = F.datediff(exam, F.col("first_week")) / 7.0
    q = t_quantile(F.lit((1.0 + level) / 2.0), F.col("n") - 2)
    half = q * F.col("s") * F.sqrt(
        F.lit(1.0) + F.lit(1.0) / F.col("n") + (F.col("x_exam") - F.col("mean_x")) ** 2 / F.col("sxx")
    )
    out = fit.withColumn("x_exam", x_exam.cast("double"))
    out = out.withColumn("forecast", F.col("intercept") + F.col("slope") * F.col("x_exam"))
    out = out.withColumn("_half", half)
    out = out.withColumn("pi_low", F.col("forecast") - F.col("_half"))
    out = out.withColumn("pi_high", F.col("forecast") + F.col("_half"))
    return out.withColumn("at_risk", F.col("pi_low") < F.lit(float(pass_mark)))


def project_score(elapsed: DataFrame, exam_date=EXAM_DATE, level: float = LEVEL,
                  pass_mark: float = PASS_MARK, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Exam-day forecast per learner with a prediction interval and an at-risk verdict."""
    out = project_fit(trend_fit(elapsed, min_weeks), exam_date, level, pass_mark)
    return out.select(
        "user_id_hash", F.col("n").cast("long").alias("n_weeks"), "x_exam", "forecast",
        "pi_low", "pi_high", "at_risk",
    )


def score_projection(weekly: DataFrame, exam_date=EXAM_DATE, min_attempts: int = MIN_ATTEMPTS,
                     min_weeks: int = MIN_WEEKS, level: float = LEVEL, pass_mark: float = PASS_MARK) -> DataFrame:
    """Weekly scores -> qualifying weeks -> elapsed weeks -> trend -> forecast, per learner."""
    elapsed = elapsed_weeks(weekly_series(weekly, min_attempts))
    out = project_fit(trend_fit(elapsed, min_weeks), exam_date, level, pass_mark)
    return out.select(
        "user_id_hash", F.col("n").cast("long").alias("n_weeks"), "first_week", "last_week",
        "slope", "intercept", "r2", "slope_se", "p_value", "forecast", "pi_low", "pi_high",
        "at_risk",
    )


def log_learning_curve(elapsed: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Weekly score against ln(1 + elapsed weeks): a saturating learning curve, per learner."""
    fit = _fit(elapsed, F.log1p(F.col("elapsed_weeks").cast("double")), min_weeks)
    return fit.select(
        "user_id_hash", F.col("n").cast("long").alias("n_weeks"), "slope", "intercept", "r2"
    )


def backtest_projection(elapsed: DataFrame, min_weeks: int = MIN_WEEKS, level: float = LEVEL) -> DataFrame:
    """How far forecasts from a learner's first weeks miss the later ones, by forecast distance in weeks.

    From week ``min_weeks`` on, each learner's weeks so far are fitted as in :func:`score_trend` and every later week is forecast as
    in :func:`project_score`. Returns horizon_weeks, n_forecasts, n_learners, mean_error (forecast minus score), rmse and coverage, the
    share of scores inside the interval. Sums run on from week to week, so no fit starts anew. Scores have one decimal, hence the
    sums are whole numbers and exact.
    """
    points = elapsed.where(F.col("weekly_expected_score").isNotNull()).select(
        "user_id_hash", F.col("elapsed_weeks").cast("long").alias("x"), F.round(F.col("weekly_expected_score") * 10).cast("long").alias("y")
    )
    weeks = Window.partitionBy("user_id_hash").orderBy("x")
    so_far, later = weeks.rowsBetween(Window.unboundedPreceding, 0), weeks.rowsBetween(1, Window.unboundedFollowing)
    total = lambda of, name: F.sum(F.expr(of)).over(so_far).alias(name)
    fits = points.select(
        "user_id_hash", F.col("x").alias("last_x"), total("1L", "n"), total("x", "sx"), total("y", "sy"),
        total("x * x", "sxx"), total("x * y", "sxy"), total("y * y", "syy"), F.collect_list(F.struct("x", "y")).over(later).alias("later"),
    ).where((F.col("n") >= min_weeks) & (F.size("later") > 0))
    # n times the centred sums, as exact decimals: a straight line leaves no residue at all.
    centred = lambda of: F.expr(of).cast("decimal(19,0)")
    fits = fits.withColumns({"cxx": centred("n * sxx - sx * sx"), "cxy": centred("n * sxy - sx * sy"), "cyy": centred("n * syy - sy * sy")})
    residual = (F.col("cxx") * F.col("cyy") - F.col("cxy") * F.col("cxy")).cast("double") / (F.col("cxx").cast("double") * F.col("n"))
    fits = fits.withColumn("s", F.sqrt(residual / (F.col("n") - 2))).withColumn("q", t_quantile(F.lit((1.0 + level) / 2.0), F.col("n") - 2))
    fits = fits.withColumn("slope", F.col("cxy").cast("double") / F.col("cxx").cast("double"))
    ahead = fits.select("*", F.inline("later"))
    from_mean = F.col("x") - F.col("sx") / F.col("n")
    forecast = F.col("sy") / F.col("n") + F.col("slope") * from_mean
    half = F.col("q") * F.col("s") * F.sqrt(1 + 1 / F.col("n") + from_mean**2 * F.col("n") / F.col("cxx").cast("double"))
    errors = ahead.select("user_id_hash", (F.col("x") - F.col("last_x")).alias("horizon_weeks"), ((forecast - F.col("y")) / 10).alias("error"), (half / 10).alias("half"))
    return errors.groupBy("horizon_weeks").agg(
        F.count("*").alias("n_forecasts"), F.countDistinct("user_id_hash").alias("n_learners"), F.avg("error").alias("mean_error"),
        F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"), F.avg((F.abs("error") <= F.col("half") + 1e-6).cast("double")).alias("coverage"),
    )


def pooled_learning_curve(elapsed: DataFrame, exam_date=EXAM_DATE) -> DataFrame:
    """Learning curve and exam-day forecast of every learner, leaning on all others where weeks are few.

    Weekly scores are fitted against ln(1 + elapsed weeks). A learner's own slope (null for a single week) is drawn
    towards the mean of all, the more so the less certain it is compared with how much learners
    truly differ. Where that can't be told, the own slope stands. The forecast is not clamped.
    """
    points = elapsed.where(F.col("weekly_expected_score").isNotNull())
    x, y = F.log1p(F.col("elapsed_weeks").cast("double")), F.col("weekly_expected_score")
    start = F.date_sub("week_start", (7 * F.col("elapsed_weeks")).cast("int"))  # that week itself may have no score
    fits = points.select("user_id_hash", x.alias("x"), y.alias("y"), start.alias("start")).groupBy("user_id_hash").agg(
        F.count("*").alias("n_weeks"), F.regr_sxx("y", "x").alias("sxx"), F.regr_sxy("y", "x").alias("sxy"), F.regr_syy("y", "x").alias("syy"),
        F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"), F.min("start").alias("start"),
    )
    fits = fits.withColumn("own_slope", F.when(F.col("n_weeks") >= 2, F.try_divide("sxy", "sxx"))).checkpoint()
    several = fits.where("n_weeks >= 2")
    residual = F.col("syy") - F.col("own_slope") * F.col("sxy")
    # On a straight line rounding leaves a residue of no meaning.
    residual = F.when((F.col("n_weeks") > 2) & (residual > 1e-12 * F.col("syy")), residual).otherwise(0.0)
    all_ = several.agg(
        F.count("*").alias("k"), F.try_divide(F.sum(residual), F.sum(F.col("n_weeks") - 2)).alias("s2"),
        F.sum("sxx").alias("sxx"), F.sum("sxy").alias("sxy"), F.sum(F.col("sxx") ** 2).alias("squares"),
    ).first()
    slope = F.col("own_slope")
    if all_.k >= 2 and all_.s2:
        apart = several.agg(F.sum(F.col("sxx") * (F.col("own_slope") - all_.sxy / all_.sxx) ** 2)).first()[0]
        between = max(0.0, (apart / all_.s2 - all_.k + 1) / ((all_.sxx - all_.squares / all_.sxx) / all_.s2))
        within = all_.s2 / F.col("sxx")
        trust = 1 / (within + between)
        mean = several.agg(F.sum(F.col("own_slope") * trust) / F.sum(trust)).first()[0]
        slope = F.when(F.col("n_weeks") >= 2, (between * F.col("own_slope") + within * mean) * trust).otherwise(mean)
    x_exam = F.datediff(F.lit(str(exam_date)).cast("date"), "start") / 7
    fits = fits.withColumn("slope", slope).withColumn("intercept", F.col("mean_y") - F.col("slope") * F.col("mean_x"))
    forecast = F.when(1 + x_exam > 0, F.col("intercept") + F.col("slope") * F.log1p(x_exam))
    return fits.select("user_id_hash", "n_weeks", "own_slope", "slope", "intercept", forecast.alias("forecast"))
