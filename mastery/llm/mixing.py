"""Mixing sources to target weights with equal blocks of words.

Sources share a budget of words by weight, none beyond ``max_repeats`` times its own size. The
budget is cut into equal blocks, small enough for the smallest target, which Sainte-Laguë apportionment hands out by highest quotients:
every output shard gets the same whole number of blocks of each source. A source's documents are
then laid out in a seeded random order, and its blocks are taken from the start of that order,
beginning anew where it ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mastery.llm.tables import WORD, joined_in_place, kept, with_row_keys

BUCKET_BITS = 10
LEAST_BLOCKS = 8  # that the smallest target has in every shard, as long as blocks can be cut so small


def word_count(text: Column) -> Column:
    """Words in ``text``; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Target words of each source.

    ``sizes`` has one row per source (source, source_size). Weights go round the sources in order
    of their names by code point, a null name last. A source whose share exceeds ``max_repeats``
    times its size stops there, and the others share the rest by weight until none is above.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    rows = sizes.withColumn("place", F.row_number().over(by_name)).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double")
    )
    rows = rows.withColumn("cap", F.lit(float(max_repeats)) * F.col("source_size"))
    # Those with the least room for their weight fill up first; the first that doesn't sets the level.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rows = rows.withColumn("turn", F.row_number().over(filling))
    rows = rows.withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)),
    )
    first = F.min(F.when(F.col("cap") / F.col("weight") > F.col("level"), F.struct("turn", "level"))).over(everything)
    share = F.coalesce(first["level"] * F.col("weight"), F.col("cap"))
    return rows.withColumn("target", F.least("cap", share)).select("source", "source_size", "place", "target")


def apportion(targets: DataFrame, seats: Column) -> DataFrame:
    """Sainte-Laguë: ``seats`` go to the highest of the quotients target / (1, 3, 5, ...).

    ``targets`` has one row per source (place, target and others) and gains ``quota``. Rounding
    each share at a slightly larger and a slightly smaller divisor bounds every quota from below
    and above, so only about two quotients per source have to be ranked, however many the seats.
    Ties go to the smaller place.
    """
    everything = Window.partitionBy()
    total, n = F.sum("target").over(everything), F.count(F.when(F.col("target") > 0, 1)).over(everything)
    rounded = lambda seats_near: F.coalesce(
        F.floor(F.greatest(F.try_divide(F.col("target") * seats_near, total), F.lit(0.0)) + 0.5), F.lit(0)
    )
    rows = targets.withColumn("seats", seats.cast("long")).withColumn("n", n).withColumn("all", total)
    rows = rows.withColumn("low", rounded(F.col("seats") - n / 2)).withColumn("high", rounded(F.col("seats") + n / 2 + 1))
    rows = rows.withColumn("left", F.col("seats") - F.sum("low").over(everything))
    open_seats = rows.where("high > low").select("place", "left", "target", F.explode(F.sequence(F.col("low") + 1, "high")).alias("seat"))
    best = Window.orderBy((F.col("target") / (2 * F.col("seat") - 1)).desc(), "place")
    won = open_seats.withColumn("turn", F.row_number().over(best)).where("turn <= left").groupBy("place").agg(F.count("*").alias("won"))
    return rows.join(won, "place", "left").withColumn("quota", F.col("low") + F.coalesce("won", F.lit(0))).drop(
        "seats", "n", "all", "low", "high", "left", "won"
    )


def mix_sources(
    documents: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    max_repeats: int = 3,
    block_words: int = 64,
    shards: int = 4,
    seed: int = 17,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """How many words of each document the mix takes.

    ``documents`` needs doc_id, text and source; other columns are ignored. Returns doc_id, size,
    source_size, target (of the source) and taken, which counts repeats: a document's whole words
    once for every full round of its source, and the part that the last round reaches. A null
    source is a source of its own; empty and null texts have size 0 and give nothing; an empty
    table gives no rows. Columns named in ``carry`` are returned too. The same documents and seed give the same mix in any partitioning.

    A block has ``block_words`` words, or fewer where a source's target is so small that it would
    otherwise come out at nothing or far from its target.

    A running total over a source is summed by ranges of the seeded order first, so no source,
    however large, is sorted in one task.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    sized = kept(
        documents.select("doc_id", "source", *carry, word_count(F.col("text")).alias("size"), order.alias("order")).withColumn(
            "bucket", F.shiftrightunsigned("order", 64 - BUCKET_BITS)
        ),
        "mix-sizes",
    )
    # Signed hashes sort as unsigned ones within a bucket, as its rows share their leading bits.
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    everything = Window.partitionBy()
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything)
    block = F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(smallest / (LEAST_BLOCKS * shards))))
    targets = targets.withColumn("block", block)
    quotas = apportion(targets, F.round(F.sum("source_size").over(everything) / (F.col("block") * shards)))
    allowance = F.least(F.col("quota") * F.col("block") * shards, max_repeats * F.col("source_size"))
    quotas = quotas.select(F.col("source").alias("of"), "source_size", "target", allowance.cast("long").alias("allowance"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    buckets = buckets.join(quotas, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("of"), F.col("bucket").alias("at"), "before", "source_size", "target", "allowance"
    )
    inside = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size", *carry).rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(buckets, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))
    rounds = F.when(F.col("source_size") > 0, F.expr("allowance div source_size")).otherwise(0)
    rest = F.col("allowance") - rounds * F.col("source_size") - F.col("before") - F.col("inside")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(rest, "size"))
    return placed.select("doc_id", *carry, "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix: each as often as the mix takes its words, to the nearest whole number.

    Takes the options of :func:`mix_sources` and keeps the columns of ``documents``. Rows with
    the same doc_id, or none, are documents of their own. Documents without words carry no weight in any mix and are left out.
    """
    rows = with_row_keys(documents, "__row", "numbered-documents")
    shares = mix_sources(rows, carry=("__row",), **options).where("taken > 0")
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    copies = shares.select("__row", copies.alias("__copies")).where("__copies > 0")
    repeated = joined_in_place(rows, copies, "__row").drop("__row")
    return repeated.withColumn("__copies", F.explode(F.sequence(F.lit(1), "__copies"))).drop("__copies")
