"""Raw-to-mart operators: lookback, dedup, Tukey fences, outlier flags and fact merges.

The raw logs are append-only and keep every resend. A refresh reads a date-bounded lookback,
keeps the latest copy of each id, flags answer times outside per learner-and-topic fences
computed from *all* raw history, and merges the result into the facts by id.

Scale notes:

- Quartiles are exact (``percentile_disc``). Valid times are integers 0..7200, so the
  aggregation buffer of a group holds at most 7,201 value counts however hot the group is,
  and the aggregate runs partial-then-final (map-side combine).
- Dedup is a top-1 window per id; ids carry a handful of copies, so no window partition grows.
- Merges are key joins on the id; AQE picks the join strategy and splits skewed partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mastery.operators.fences import flag_outlying, outlying_times, time_counts
from mastery.operators.joins import join_groups

DEFAULT_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
DEFAULT_DAYS = 7
TUKEY_K = 1.5

# Tie-break order for copies that share ingested_at, after ingested_at itself.
ANSWER_TIE_ORDER = (
    "answered_at", "time_sec", "is_correct", "confidence", "device", "session_id",
    "question_id", "user_id_hash", "topic_id",
)
SHAKYO_TIE_ORDER = (
    "executed_at", "repetition_count", "duration_sec", "target_type", "target_ref",
    "topic_id", "user_id_hash",
)

ANSWER_FACT_COLUMNS = (
    "answer_id", "user_id_hash", "question_id", "topic_id", "answered_at", "date_id",
    "is_correct", "time_sec", "time_outlier_flag", "confidence", "device", "session_id",
)
SHAKYO_FACT_COLUMNS = (
    "shakyo_id", "user_id_hash", "topic_id", "target_type", "target_ref", "executed_at",
    "date_id", "repetition_count", "duration_sec",
)
# Columns a matched answer takes from the refreshed source; all others keep the fact's value.
ANSWER_UPDATED_COLUMNS = ("is_correct", "time_sec", "time_outlier_flag", "confidence")


def as_of_literal(as_of) -> Column:
    """A timestamp literal for ``as_of`` (datetime, date or ISO text), read in UTC."""
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp")
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return F.lit(as_of.isoformat(sep=" ")).cast("timestamp")
    if isinstance(as_of, dt.date):
        return F.lit(as_of.isoformat()).cast("timestamp")
    raise TypeError(f"unsupported as_of value: {as_of!r}")


def lookback_start(as_of, days: int) -> Column:
    """First UTC date inside the lookback: date(as_of) minus ``days`` (inclusive)."""
    return F.date_sub(F.to_date(as_of_literal(as_of)), days)


def lookback(
    raw: DataFrame,
    ts_col: str = "answered_at",
    as_of=DEFAULT_AS_OF,
    days: int | None = DEFAULT_DAYS,
    partition_col: str | None = None,
) -> DataFrame:
    """Raw rows whose UTC date of ``ts_col`` is on or after date(as_of) - days, with ``date_id``.

    There is no upper bound. ``days=None`` keeps all history. When the raw log is stored
    partitioned by that UTC date, name the partition column so the scan prunes partitions.
    """
    out = raw.withColumn("date_id", F.to_date(F.col(ts_col)))
    if days is None:
        return out
    start = lookback_start(as_of, days)
    if partition_col and partition_col in raw.columns:
        out = out.where(F.col(partition_col) >= start)
    return out.where(F.col("date_id") >= start)


def dedup_latest(raw: DataFrame, key: str, tie_order: tuple[str, ...]) -> DataFrame:
    """Keep one row per ``key``: latest ingested_at (nulls lowest), then ``tie_order`` descending.

    Planned as a top-1 window (``WindowGroupLimit``), which also trims copies before the shuffle.
    """
    order = [F.col("ingested_at").desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_order]
    w = Window.partitionBy(key).orderBy(*order)
    return raw.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_latest_answers(raw: DataFrame) -> DataFrame:
    return dedup_latest(raw, "answer_id", ANSWER_TIE_ORDER)


def dedup_latest_shakyo(raw: DataFrame) -> DataFrame:
    return dedup_latest(raw, "shakyo_id", SHAKYO_TIE_ORDER)


def _fence_columns(k: float) -> list[Column]:
    iqr = F.col("q3") - F.col("q1")
    return [
        (F.col("q1") - F.lit(k) * iqr).cast("double").alias("lower_fence"),
        (F.col("q3") + F.lit(k) * iqr).cast("double").alias("upper_fence"),
    ]


def discrete_quartiles(keys: list[str], value: str = "time_sec") -> list[Column]:
    """Exact discrete quartiles: the smallest value with at least 25% (75%) of rows at or below."""
    return [
        F.expr(f"percentile_disc(0.25) WITHIN GROUP (ORDER BY {value})").cast("long").alias("q1"),
        F.expr(f"percentile_disc(0.75) WITHIN GROUP (ORDER BY {value})").cast("long").alias("q3"),
    ]


def iqr_fences(raw: DataFrame, k: float = TUKEY_K) -> DataFrame:
    """Exact q1, q3 and Tukey fences of time_sec per (user_id_hash, topic_id), over all rows."""
    keys = ["user_id_hash", "topic_id"]
    agg = raw.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), *discrete_quartiles(keys)
    )
    return agg.select(*keys, "n_rows", "q1", "q3", *_fence_columns(k))


def iqr_fences_approx(raw: DataFrame, k: float = TUKEY_K, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles per (user_id_hash, topic_id) from a bounded-size quantile sketch.

    With ``accuracy`` 1000 the rank error is at most n/1000, inside one percent of the group,
    and groups smaller than the sketch buffer get the exact discrete quartiles.
    """
    keys = ["user_id_hash", "topic_id"]
    agg = raw.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("time_sec", [0.25, 0.75], accuracy).alias("_q"),
    )
    return agg.select(
        *keys,
        "n_rows",
        F.col("_q")[0].cast("long").alias("q1"),
        F.col("_q")[1].cast("long").alias("q3"),
    ).select(*keys, "n_rows", "q1", "q3", *_fence_columns(k))


def fences_min_count(raw: DataFrame, min_rows: int = 10, k: float = TUKEY_K) -> DataFrame:
    """Per (learner, topic) fences; groups under ``min_rows`` fall back to the topic's fences.

    The topic fences come from all learners' rows of that topic; both aggregates are partial
    aggregates with bounded buffers, joined on topic_id (one row per topic).
    """
    own = iqr_fences(raw, k).select("user_id_hash", "topic_id", "n_rows", "q1", "q3")
    topic = raw.groupBy("topic_id").agg(*discrete_quartiles(["topic_id"])).select(
        "topic_id", F.col("q1").alias("t_q1"), F.col("q3").alias("t_q3")
    )
    use_own = F.col("n_rows") >= F.lit(min_rows)
    out = own.join(topic, "topic_id", "left").select(
        "user_id_hash",
        "topic_id",
        "n_rows",
        F.when(use_own, F.col("q1")).otherwise(F.col("t_q1")).alias("q1"),
        F.when(use_own, F.col("q3")).otherwise(F.col("t_q3")).alias("q3"),
        F.when(use_own, F.lit("own")).otherwise(F.lit("topic")).alias("fence_source"),
    )
    return out.select(
        "user_id_hash", "topic_id", "n_rows", "q1", "q3", *_fence_columns(k), "fence_source"
    )


def flag_with_fences(rows: DataFrame, fences: DataFrame, k: float = TUKEY_K) -> DataFrame:
    """Add ``time_outlier_flag``: time_sec strictly outside [q1 - k*IQR, q3 + k*IQR].

    Rows without fences, or with NULL fences, are not flagged.
    """
    f = fences.select("user_id_hash", "topic_id", "q1", "q3")
    joined = join_groups(rows, f, ["user_id_hash", "topic_id"], "left")
    iqr = F.col("q3") - F.col("q1")
    outside = (F.col("time_sec") < F.col("q1") - F.lit(k) * iqr) | (
        F.col("time_sec") > F.col("q3") + F.lit(k) * iqr
    )
    return joined.withColumn("time_outlier_flag", F.coalesce(outside, F.lit(False))).drop("q1", "q3")


def flag_outliers(
    raw: DataFrame,
    as_of=DEFAULT_AS_OF,
    days: int | None = DEFAULT_DAYS,
    k: float = TUKEY_K,
    fences: DataFrame | None = None,
    partition_col: str | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """The deduplicated lookback of raw answers with ``date_id`` and ``time_outlier_flag``.

    Fences are exact quartiles over all raw rows of the learner and topic, unless ``fences`` are given. Stored
    ``counts`` of answer times spare reading those rows.
    """
    rows = dedup_latest_answers(lookback(raw, "answered_at", as_of, days, partition_col))
    if fences is not None:
        flagged = flag_with_fences(rows, fences, k)
    else:
        flagged = flag_outlying(rows, outlying_times(time_counts(raw) if counts is None else counts, k))
    return flagged.select(*ANSWER_FACT_COLUMNS)


def flag_outliers_approx(
    raw: DataFrame, as_of=DEFAULT_AS_OF, days: int | None = DEFAULT_DAYS, k: float = TUKEY_K
) -> DataFrame:
    """As :func:`flag_outliers`, with quartiles from a bounded quantile sketch."""
    return flag_outliers(raw, as_of, days, k, fences=iqr_fences_approx(raw, k))


def merge_fact_answer(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` (one row per answer_id) into the answer fact by exact answer_id.

    A match takes is_correct, time_sec, time_outlier_flag and confidence from the source (a
    NULL source confidence overwrites); every other column, date_id included, keeps the fact's
    value. Unmatched source rows are inserted; no row is deleted.
    """
    t = target.select(*ANSWER_FACT_COLUMNS).alias("t")
    s = source.select(*ANSWER_FACT_COLUMNS).alias("s")
    joined = t.join(s, F.col("t.answer_id") == F.col("s.answer_id"), "full_outer")
    matched = F.col("t.answer_id").isNotNull() & F.col("s.answer_id").isNotNull()
    in_target = F.col("t.answer_id").isNotNull()
    cols = []
    for c in ANSWER_FACT_COLUMNS:
        if c in ANSWER_UPDATED_COLUMNS:
            expr = F.when(matched | ~in_target, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        else:
            expr = F.when(in_target, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}"))
        cols.append(expr.alias(c))
    return joined.select(*cols)


def insert_new(target: DataFrame, source: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Target rows unchanged plus source rows whose key the target lacks (insert-only merge)."""
    t = target.select(*columns)
    fresh = source.select(*columns).join(t.select(key), key, "left_anti")
    return t.unionByName(fresh)


def shakyo_source(raw: DataFrame, as_of=DEFAULT_AS_OF, days: int | None = DEFAULT_DAYS,
                  partition_col: str | None = None) -> DataFrame:
    """Latest copy of each drill in the lookback, shaped as fact rows."""
    rows = dedup_latest_shakyo(lookback(raw, "executed_at", as_of, days, partition_col))
    return rows.select(*SHAKYO_FACT_COLUMNS)


def merge_fact_shakyo(target: DataFrame, source: DataFrame) -> DataFrame:
    """Insert drills the fact lacks; existing drills never change (first load wins)."""
    return insert_new(target, source, "shakyo_id", SHAKYO_FACT_COLUMNS)


def backfill_answers(raw: DataFrame, k: float = TUKEY_K) -> DataFrame:
    """The answer fact rebuilt from all raw history: no lookback, fences from all rows."""
    return flag_outliers(raw, days=None, k=k)


def backfill_shakyo(raw: DataFrame) -> DataFrame:
    """The drill fact rebuilt from all raw history."""
    return shakyo_source(raw, days=None)


def preview_raw(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` raw rows by id, then ingested_at, then every other column (nulls first)."""
    rest = [c for c in raw.columns if c not in ("answer_id", "ingested_at")]
    order = [F.col("answer_id").asc_nulls_first(), F.col("ingested_at").asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in rest]
    return raw.orderBy(*order).limit(n)
