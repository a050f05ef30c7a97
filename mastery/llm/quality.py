"""Quality rules as a short-circuit cascade of SQL expressions.

Text measures come first, as everybody wants to see them. The rules then run as one chain that
stops at a document's first failure. A sample tells how much each rule has to read and how many
documents it rejects; the chain tries those first that reject most for their cost. The order
changes the work only, never the verdict.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastery.llm.tables import SPACE, WORD

# Each holds for a document that should stay; the measures are columns of text_measures().
RULES = {
    "mean word length from 2 to 15": "word_chars between 2 * n_words and 15 * n_words",
    "symbols at most a fifth of words": "5 * n_symbols <= n_words",
    "repeated lines at most half of lines": "2 * n_dup_lines <= n_lines",
    "letters in at least 70 of 100 words": r"10 * size(filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w rlike '\\p{L}')) >= 7 * n_words",
    "capitals at most half of letters": r"2 * regexp_count(text, '\\p{Lu}') <= regexp_count(text, '\\p{L}')",
    "exclamation marks at most a fifth of words": r"5 * regexp_count(text, '!') <= n_words",
}


def text_measures(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) with n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    word_chars counts code points in words; n_symbols characters of ``#*$%&|<>``; n_lines lines
    with a word and n_dup_lines those equal to an earlier one; n_repeat_words words that lie in a
    window of three words found more than once in the text. A null text has no words.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", f"[{SPACE}]+"), ""))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)))
    rows = rows.withColumn(
        "windows",
        F.expr("if(size(words) < 3, array(), transform(slice(words, 1, size(words) - 2), (w, i) -> xxhash64(w, words[i + 1], words[i + 2])))"),
    )
    rows = rows.select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        # Only texts in which a window repeats are sorted, by window and then by place.
        F.expr("if(size(array_distinct(windows)) = size(windows), null, sort_array(transform(windows, (w, i) -> struct(w, i))))").alias("sorted"),
    )
    rows = rows.withColumn(
        "at",
        F.expr(
            "sort_array(transform(filter(transform(sorted, (x, k) -> struct(x.i as i, "
            "(k > 0 and sorted[greatest(k - 1, 0)].w = x.w) or (k < size(sorted) - 1 and sorted[least(k + 1, size(sorted) - 1)].w = x.w) as twice)), "
            "x -> x.twice), x -> x.i))"
        ),
    )
    covered = F.expr("aggregate(at, struct(0L as n, -3 as last), (s, i) -> struct(s.n + least(3, i - s.last) as n, i as last), s -> s.n)")
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("sorted", "at")


def cascade_order(measured: DataFrame, rules: dict[str, str], sample_rows: int) -> list[str]:
    """Names of ``rules``, those with the most rejections for their cost on ``sample_rows`` documents first.

    A rule's cost is what it reads: one value for a rule on measures, and all characters once
    for each time that it goes through the text.
    """
    reads = {name: len(re.findall(r"\btext\b", rule)) for name, rule in rules.items()}
    counts = [F.count_if(~F.expr(rule)).alias(f"rejected_{i}") for i, rule in enumerate(rules.values())]
    rows, characters, *rejected = measured.limit(sample_rows).agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0)), *counts).first()
    worth = {name: (n + 1) / (rows + reads[name] * characters + 1) for name, n in zip(rules, rejected, strict=True)}
    return sorted(rules, key=worth.get, reverse=True)


def judge_quality(documents: DataFrame, rules: dict[str, str] = RULES, min_words: int = 50, sample_rows: int = 500) -> DataFrame:
    """Measures and verdict of every document.

    A document fails at the base when it has fewer than ``min_words`` words or when over half of
    its words lie in repeated windows; otherwise the cascade of ``rules`` decides. ``failed_rule``
    names the first of ``rules``, as they are listed, that it breaks (null if none, or if the base failed). Empty and null texts fail
    at the base; repeated rows are judged each; an empty table gives no rows.
    """
    measured = text_measures(documents)
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    order = cascade_order(measured, rules, sample_rows)
    passes = reduce(lambda rest, name: F.when(F.expr(rules[name]), rest).otherwise(False), reversed(order), F.lit(True))
    judged = measured.withColumn("base_failed", base_failed).withColumn("kept", F.when(F.col("base_failed"), False).otherwise(passes))
    # Only rejected documents are looked at again, in an order that no sample changes.
    broken = F.coalesce(*(F.when(~F.expr(rule), F.lit(name)) for name, rule in rules.items()))
    return judged.withColumn("failed_rule", F.when(~F.col("base_failed") & ~F.col("kept"), broken)).drop("text", "n_lines")
