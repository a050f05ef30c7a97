"""Linking rows that share a key, and the components that links form, without gathering any group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastery.llm.tables import kept


def first_partners(rows: DataFrame, keep_keys: bool = False) -> DataFrame:
    """Links every row to the first one with its key: (key, id, body) become (id, head).

    With ``keep_keys`` a link is returned for every key that it has, as (key, id, head, body, head_body).

    ``rows`` should be stored, as they are read twice. They are sorted by key and id over all
    tasks, so that a key with very many rows lies in many tasks; each links its rows to its own first, and these
    are then linked to the first of all. ``body`` is a
    whole number that rows bring along. Keys with one row give nothing.
    """

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        head, opened, began = None, None, True  # first row of the current key; its marker, if the key may go on elsewhere
        for batch in batches:
            if batch.empty:
                continue
            key, ids, body = (batch[c].to_numpy() for c in ("key", "id", "body"))
            new = np.concatenate([[head is None or key[0] != head[0]], key[1:] != key[:-1]])
            at = np.flatnonzero(new)
            run = np.cumsum(new) - 1
            first = np.concatenate([[0 if head is None else head[1]], ids[at]])[run + 1]
            first_body = np.concatenate([[0 if head is None else head[2]], body[at]])[run + 1]
            linked = ids != first
            yield pd.DataFrame({"key": key[linked], "id": ids[linked], "head": first[linked], "body": body[linked], "head_body": first_body[linked], "edge": False})
            if began:
                yield pd.DataFrame({"key": key[:1], "id": ids[:1], "head": ids[:1], "body": body[:1], "head_body": body[:1], "edge": True})
                began, opened = False, key[0]
            if len(at):
                head = (key[at[-1]], ids[at[-1]], body[at[-1]])
        if head is not None and head[0] != opened:
            yield pd.DataFrame({"key": [head[0]], "id": [head[1]], "head": [head[1]], "body": [head[2]], "head_body": [head[2]], "edge": True})

    placed = rows.select("key", "id", "body").repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    found = kept(placed.mapInPandas(link, "key long, id long, head long, body long, head_body long, edge boolean"), "first-partners")
    # At most two keys of a task reach into its neighbours.
    edges = found.where("edge")
    hubs = edges.groupBy("key").agg(F.min(F.struct("id", "body")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    across = edges.join(hubs, "key").where("id != hub.id").select("key", "id", F.col("hub.id").alias("head"), "body", F.col("hub.body").alias("head_body"))
    links = found.where("not edge").select("key", "id", "head", "body", "head_body").unionByName(across)
    return links if keep_keys else links.select("id", "head").distinct()


def components(links: DataFrame, name: str) -> DataFrame:
    """Smallest id that links (id, head) lead to: one row (id, component) for every id of a link.

    Alternating star contraction: first every node links its larger neighbours to its smallest one,
    then its smaller ones. Few rounds do even for long chains, and no round looks at more than the
    links themselves.
    """
    larger = lambda edges: edges.select(F.greatest("id", "head").alias("id"), F.least("id", "head").alias("head")).where("id != head").distinct()
    edges = kept(larger(links), name)
    while True:
        # A smallest neighbour per node is stored, so that joins to nodes with very many links can be split.
        both = edges.unionByName(edges.select(F.col("head").alias("id"), F.col("id").alias("head")))
        least = kept(both.groupBy("id").agg(F.min("head").alias("least")), name).withColumn("least", F.least("id", "least"))
        large = edges.select(F.col("head").alias("id"), F.col("id").alias("head")).join(least, "id").select(F.col("head").alias("id"), F.col("least").alias("head"))
        upward = edges.join(least, "id").select("head", "id", "least")
        large = larger(large.unionByName(upward.select("id", F.col("least").alias("head"))))
        large = kept(large, name)
        least = kept(large.groupBy("id").agg(F.min("head").alias("least")), name)
        small = large.join(least, "id")
        edges = kept(larger(small.select("id", F.col("least").alias("head")).unionByName(small.select(F.col("head").alias("id"), F.col("least").alias("head")))), name)
        # Done when every node has one link, to a node that has none itself.
        nodes = edges.groupBy("id").agg(F.count("*").alias("n"))
        if edges.join(nodes.select(F.col("id").alias("head")), "head", "left_semi").isEmpty() and nodes.where("n > 1").isEmpty():
            break
    roots = edges.select(F.col("head").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return edges.select("id", F.col("head").alias("component")).unionByName(roots)
