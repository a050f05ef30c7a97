"""Links between documents whose word n-gram sets have a high Jaccard similarity, by signature trees.

Two sets that similar share one of the few shingles that come first in any common order, here the
rarest first, so each such shingle is the root of a tree over the documents that have it. The lowest
nodes hold up to NODE documents, higher ones as many nodes, each with its token bitmaps combined by OR and the
range of its set sizes. A tree is traversed against itself in pairs of nodes: a pair is pruned when its
sizes or the greatest overlap that its bitmaps allow rule out any link, or when all its documents are
known to be linked already. What is left falls into families, within which whole sets are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastery.llm.grouping import components, first_partners
from mastery.llm.hashing import WordHasher, mixed, shingle_sets
from mastery.llm.language import slices
from mastery.llm.tables import intermediates_removed, kept

NODE = 64
BITS = 1024
BRIEF = 4 * BITS  # longer bitmaps are halved in a tree, which holds a document once for each of its roots
SIZE_STEPS = 4  # classes of set sizes from one power of two to the next
BLOCK_TOKENS = 1 << 18
COMMON_SHARE = 100  # a shingle in more than one of so many documents in a row counts as common
MOST_COMMON = 100_000


def bitmap(tokens: np.ndarray) -> np.ndarray:
    """A bit set for each token, among at least twice as many: a power of two from BITS on."""
    bits = np.zeros(max(BITS, 1 << (2 * len(tokens)).bit_length()), np.uint8)
    bits[mixed(tokens) % np.uint64(len(bits))] = 1
    return np.packbits(bits)


def folded(bits: bytes, size: int = BITS // 8) -> np.ndarray:
    """A bitmap brought down to ``size`` bytes, as if it had been made with so many."""
    return np.bitwise_or.reduce(np.frombuffer(bits, np.uint8).reshape(-1, size))


def brief(bits: bytes) -> bytes:
    """A bitmap as trees hold it: beyond BRIEF bits it is halved, to one bit or more for each token.

    With fewer bits than tokens, most would be set in any large set, and unrelated ones would look alike.
    """
    return folded(bits, max(min(len(bits), BRIEF // 8), len(bits) // 2)).tobytes()


def may_link(size_a: np.ndarray, size_b: np.ndarray, overlap: np.ndarray, similarity: int) -> np.ndarray:
    """Whether sets of these sizes that share at most ``overlap`` tokens can be similar enough."""
    overlap = np.minimum(overlap, np.minimum(size_a, size_b))
    return 100 * overlap >= similarity * (size_a + size_b - overlap)


def greatest_overlap(size_a: np.ndarray, bits_a: np.ndarray, size_b: np.ndarray, bits_b: np.ndarray) -> np.ndarray:
    """The most tokens that sets can share: each bit that only one of them has is a token that the other lacks."""
    only_a = np.bitwise_count((bits_a & ~bits_b).view(np.uint64)).sum(-1, dtype=np.int64)
    only_b = np.bitwise_count((bits_b & ~bits_a).view(np.uint64)).sum(-1, dtype=np.int64)
    return np.minimum(size_a - only_a, size_b - only_b)


def bits_allow(n: int, bits: bytes, o_n: int, o_bits: bytes, similarity: int) -> bool:
    """Whether two sets can be similar enough by their bitmaps, which may differ in length."""
    size = min(len(bits), len(o_bits))
    return bool(may_link(n, o_n, greatest_overlap(n, folded(bits, size), o_n, folded(o_bits, size)), similarity))


def common_shingles(documents: DataFrame, shingle_words: int) -> np.ndarray:
    """The most common shingles of the corpus, at most MOST_COMMON, sorted.

    They only put shingles in order, so that trees stay small; any order gives the same links.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            batch["text"] = batch["text"].fillna("")
            for part in slices(batch["text"], 1 << 20):
                texts = batch["text"].iloc[part].tolist()
                token, n = np.unique(np.concatenate(list(shingle_sets(hasher, texts, shingle_words))), return_counts=True)
                often = n > max(2, len(texts) // COMMON_SHARE)
                yield pd.DataFrame({"token": token[often].view(np.int64), "n": n[often]})

    counted = documents.select("text").mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    found = counted.orderBy(F.desc("n"), "token").limit(MOST_COMMON).select("token").toPandas()["token"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def signatures(documents: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """Per document: set size n, a key of the whole set, its bitmap, and the first tokens in the common order.

    ``brief`` is the bitmap as trees hold it, ``longer`` the whole one where it has more bits, and
    ``beyond`` the number of tokens that the set has beyond the bits of its shortest bitmap.
    """
    common = documents.sparkSession.sparkContext.broadcast(common_shingles(documents, shingle_words))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, often = WordHasher(), common.value
        for batch in batches:
            batch["text"] = batch["text"].fillna("")
            for part in slices(batch["text"], 1 << 20):
                docs, out = batch.iloc[part], []
                for doc_id, tokens in zip(docs["doc_id"], shingle_sets(hasher, docs["text"].tolist(), shingle_words), strict=True):
                    n = len(tokens)
                    key = int((mixed(tokens ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64) if n else np.uint64(0)).view(np.int64))
                    prefix = n + (-similarity * n) // 100 + 1 if n else 0
                    if len(often) and n:
                        at = np.minimum(np.searchsorted(often, tokens), len(often) - 1)
                        is_common = often[at] == tokens
                        first = np.concatenate([tokens[~is_common][:prefix], tokens[is_common][:prefix]])[:prefix]
                    else:
                        first = tokens[:prefix]
                    bits = bitmap(tokens).tobytes()
                    beyond = n - int(np.bitwise_count(folded(bits)).sum(dtype=np.int64))
                    short = brief(bits)
                    out.append((doc_id, n, key, beyond, short, bits if len(bits) > len(short) else None, first.tobytes()))
                yield pd.DataFrame(out, columns=["doc_id", "n", "key", "beyond", "brief", "longer", "first"])

    given = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return kept(given.mapInPandas(sign, "doc_id long, n long, key long, beyond long, brief binary, longer binary, first binary"), "signatures")


def whole_sets(documents: DataFrame, asked: DataFrame, shingle_words: int) -> DataFrame:
    """The shingle sets (id, tokens) of the documents ``asked`` for, from their texts."""

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            for part in slices(batch["text"], 1 << 20):
                docs = batch.iloc[part]
                yield pd.DataFrame({"id": docs["id"], "tokens": [t.tobytes() for t in shingle_sets(hasher, docs["text"].tolist(), shingle_words)]})

    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(asked, "id", "left_semi")
    return kept(texts.mapInPandas(shingle, "id long, tokens binary"), "whole-sets")


def similar(a: np.ndarray, b: np.ndarray, similarity: int) -> bool:
    """Whether two whole sets are similar enough."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= similarity * (len(a) + len(b) - shared)


def exact_links(pairs: DataFrame, documents: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """Those of the pairs (id, head) whose whole sets are similar enough, from the texts."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yes = [similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), similarity) for a, b in zip(batch["tokens"], batch["other"], strict=True)]
            yield batch.loc[np.array(yes, bool), ["id", "head"]]

    with intermediates_removed(documents.sparkSession):
        sets = whole_sets(documents, pairs.select("id").unionByName(pairs.select(F.col("head").alias("id"))).distinct(), shingle_words)
        other = sets.select(F.col("id").alias("head"), F.col("tokens").alias("other"))
        return kept(pairs.join(sets, "id").join(other, "head").mapInPandas(compare, "id long, head long"), "exact-links")


def possible(pairs: DataFrame, signed: DataFrame, similarity: int) -> DataFrame:
    """Those of the pairs (id, head) that sizes and bitmaps allow."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = (batch[c] for c in ("n", "bits", "h_n", "h_bits"))
            yes = [bits_allow(*row, similarity) for row in zip(*columns, strict=True)]
            yield batch.loc[np.array(yes, bool), ["id", "head"]]

    signed = signed.select("id", "n", F.coalesce("longer", "brief").alias("bits"))
    heads = signed.select(F.col("id").alias("head"), F.col("n").alias("h_n"), F.col("bits").alias("h_bits"))
    return kept(pairs.join(signed, "id").join(heads, "head").mapInPandas(check, "id long, head long"), "possible-links")


def near_in_size(members: DataFrame, similarity: int) -> DataFrame:
    """Those of the members (root, component, n, reach, id) whose tree has a document of another component that sizes allow.

    A few more may stay, where a tree goes on in another batch of rows.
    """

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            root, component, n, reach = (batch[c].to_numpy(np.int64) for c in ("root", "component", "n", "reach"))
            tree = np.cumsum(np.concatenate([[0], root[1:] != root[:-1]])) << 40
            changes = np.concatenate([[0], np.cumsum(component[1:] != component[:-1])])
            low = np.minimum(np.searchsorted(tree + n, tree - (-similarity * n) // 100), len(n) - 1)
            high = np.maximum(low, np.searchsorted(tree + n, tree + reach, "right") - 1)
            yield batch[(changes[low] < changes[high]) | (tree == 0) | (tree == tree[-1])]

    placed = members.select("root", "component", "n", "reach", "id").repartitionByRange("root", "n", "id").sortWithinPartitions("root", "n", "id")
    return placed.mapInPandas(check, "root long, component long, n long, reach long, id long")


CHILD = ["id", "low", "high", "least", "reach", "beyond"]


def tree_level(rows: DataFrame) -> DataFrame:
    """Nodes of up to NODE children with one root, those of like size and, among these, of one component together.

    ``rows`` are the children, documents or nodes of the level below: root, id, the range of components
    (low, high), the least set size, the largest that a partner may have (reach), bitmap, and the most tokens that any set has beyond its bits. A node has
    the same of all its children and, packed, theirs. Sorting them over all tasks keeps a root with
    very many documents from landing in one.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node = TaskContext.get().partitionId() << 36
        for batch in batches:
            root, bits, out = batch["root"].to_numpy(), batch["bits"].to_numpy(), []
            values = batch[CHILD].to_numpy(np.int64)
            start = np.flatnonzero(np.concatenate([[True], root[1:] != root[:-1]])) if len(root) else []
            for a, b in zip(start, [*start[1:], len(root)], strict=True):
                for at in range(a, b, NODE):
                    part = slice(at, min(at + NODE, b))
                    either = np.bitwise_or.reduce([folded(x) for x in bits[part]]).tobytes()
                    _, low, high, least, reach, beyond = values[part].T
                    out.append((root[a], node, low.min(), high.max(), least.min(), reach.max(), beyond.max(), either, values[part].tobytes(), list(bits[part])))
                    node += 1
            yield pd.DataFrame(out, columns=["root", *CHILD, "bits", "children", "maps"])

    columns = f"root long, {', '.join(f'{c} long' for c in CHILD)}, bits binary, children binary, maps array<binary>"
    order = ["root", F.floor(F.log2("least") * SIZE_STEPS), "low", "least", "id"]
    placed = rows.select("root", *CHILD, "bits").repartitionByRange(*order).sortWithinPartitions(*order)
    return kept(placed.mapInPandas(build, columns), "tree-nodes")


def spanning(pairs: Iterable[tuple], linked: Callable[..., bool]) -> Iterator[tuple]:
    """Of the linked pairs (a, b, ...) those that first bring two groups together; others are not even tested."""
    group = {}
    for pair in pairs:
        a, b = pair[:2]
        while a in group:
            a = group[a]
        while b in group:
            b = group[b]
        if a != b and linked(*pair[2:]):
            group[max(a, b)] = min(a, b)
            yield pair


def unpacked(children: bytes, maps: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The values of a node's children, one row for each of CHILD, and their bitmaps of BITS bits."""
    return np.frombuffer(children, np.int64).reshape(-1, len(CHILD)).T, np.stack([folded(bits) for bits in maps])


def descend(pairs: DataFrame, similarity: int, documents: bool) -> DataFrame:
    """Pairs (id, o_id) of children that no bound rules out, for pairs of nodes.

    Where the children are documents, only as many pairs are returned as it takes to connect them.
    """

    def prune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.zeros((0, 2), np.int64)]
            for node, children, maps, o_node, o_children, o_maps in batch.itertuples(index=False):
                (ids, low, high, least, reach, beyond), bits = unpacked(children, maps)
                (o_ids, o_low, o_high, o_least, o_reach, o_beyond), o_bits = unpacked(o_children, o_maps)
                apart = np.minimum(low[:, None], o_low) < np.maximum(high[:, None], o_high)
                a, b = np.nonzero(apart & (reach[:, None] >= o_least) & (o_reach >= least[:, None]))
                if node == o_node:
                    a, b = a[a <= b], b[a <= b]
                shared = np.bitwise_count((bits[a] & o_bits[b]).view(np.uint64)).sum(1, dtype=np.int64) + np.minimum(beyond[a], o_beyond[b])
                near = 100 * shared >= similarity * np.maximum(least[a], o_least[b])
                a, b = a[near], b[near]
                if documents:
                    near = may_link(least[a], o_least[b], greatest_overlap(least[a], bits[a], o_least[b], o_bits[b]), similarity)
                    a, b = a[near], b[near]
                    linked = lambda i, j: bits_allow(least[i], maps[i], o_least[j], o_maps[j], similarity)
                    pairs = spanning(zip(ids[a].tolist(), o_ids[b].tolist(), a, b, strict=True), linked)
                    found.append(np.array([pair[:2] for pair in pairs], np.int64).reshape(-1, 2))
                else:
                    found.append(np.stack([ids[a], o_ids[b]], axis=1))
            yield pd.DataFrame(np.concatenate(found), columns=["id", "o_id"]).drop_duplicates()

    return pairs.select("id", "children", "maps", "o_id", "o_children", "o_maps").mapInPandas(prune, "id long, o_id long")


def met(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (id, o_id) with all columns of both nodes, those of the second after ``o_``."""
    return pairs.join(nodes, "id").join(nodes.select(*[F.col(c).alias(f"o_{c}") for c in nodes.columns]), "o_id")


def traverse(documents: DataFrame, similarity: int) -> DataFrame:
    """Links (id, head) that connect all documents of different components that no bound rules out.

    ``documents`` are the children of the lowest nodes. Levels are added for roots with more than NODE nodes, as
    long as that makes them fewer, and every tree is then descended from its highest nodes in pairs.
    """
    levels, rows, before = [], documents, None
    while True:
        nodes = tree_level(rows)
        sizes = kept(nodes.groupBy("root").agg(F.count("*").alias("nodes")).where("nodes > 1"), "tree-sizes")
        tall = sizes.where(F.col("nodes") > NODE)
        left = tall.agg(F.sum("nodes")).first()[0] or 0
        # Nodes of a root that lie in different tasks stay apart, so a level may not shrink any further.
        if before is not None and 2 * left > before:
            tall, left = tall.limit(0), 0
        levels.append((nodes, sizes, tall))
        if not left:
            break
        rows, before = nodes.join(tall, "root", "left_semi"), left
    pairs = None
    for height in reversed(range(len(levels))):
        nodes, sizes, tall = levels[height]
        full = nodes.select("id", "children", "maps")
        alone = nodes.where("low < high").join(sizes, "root", "left_anti").select(full.columns)
        several = nodes.join(sizes.join(tall, "root", "left_anti"), "root", "left_semi").select("root", "id")
        several = several.join(several.withColumnRenamed("id", "o_id"), "root").where("id <= o_id").select("id", "o_id")
        several = several if pairs is None else several.unionByName(pairs)
        meetings = alone.select("*", *[F.col(c).alias(f"o_{c}") for c in alone.columns]).unionByName(met(several, full))
        pairs = kept(descend(meetings, similarity, height == 0), "tree-pairs")
    return pairs.select(F.greatest("id", "o_id").alias("id"), F.least("id", "o_id").alias("head")).distinct()


def links_within(families: DataFrame, documents: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """Links (id, head) that connect what is similar enough within each family, from whole sets.

    ``families`` are (id, family, component, n). Their documents are compared in pairs of blocks, which hold
    BLOCK_TOKENS tokens (or a single larger set) each, and no pair of documents is written unless it links two components.
    Most families are one block, which is compared with itself where it is read; only blocks with others in their family are shuffled.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 36
        for batch in batches:
            if batch.empty:
                continue
            family, n = batch["family"].to_numpy(), batch["n"].to_numpy()
            part = np.cumsum(n) // BLOCK_TOKENS
            start = np.flatnonzero(np.concatenate([[True], (family[1:] != family[:-1]) | (part[1:] != part[:-1])]))
            for a, b in zip(start, [*start[1:], len(n)], strict=True):
                docs = batch.iloc[a:b]
                yield pd.DataFrame({"family": family[a], "id": [block], "least": n[a:b].min(), "most": n[a:b].max(), "ids": [docs["id"].tolist()],
                                    "components": [docs["component"].tolist()], "sets": [docs["tokens"].tolist()]})
                block += 1

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def opened(sets: list[bytes]) -> tuple[list[np.ndarray], np.ndarray, list[bytes], np.ndarray]:
            sets = [np.frombuffer(tokens, np.uint64) for tokens in sets]
            maps = [bitmap(tokens).tobytes() for tokens in sets]
            return sets, np.array([len(tokens) for tokens in sets]), maps, np.stack([folded(bits) for bits in maps])

        for batch in batches:
            for ids, components, sets, o_ids, o_components, o_sets in batch.itertuples(index=False):
                (sets, n, maps, bits), (o_sets, o_n, o_maps, o_bits) = opened(sets), opened(o_sets)
                apart = np.asarray(components)[:, None] != np.asarray(o_components)
                a, b = np.nonzero(apart & may_link(n[:, None], o_n, np.minimum(n[:, None], o_n), similarity))
                near = np.concatenate([np.zeros(0, bool), *(
                    may_link(n[a[at]], o_n[b[at]], greatest_overlap(n[a[at]], bits[a[at]], o_n[b[at]], o_bits[b[at]]), similarity)
                    for at in (slice(i, i + 10_000) for i in range(0, len(a), 10_000)))])
                a, b = a[near].tolist(), b[near].tolist()
                linked = lambda i, j: bits_allow(n[i], maps[i], o_n[j], o_maps[j], similarity) and similar(sets[i], o_sets[j], similarity)
                links = spanning(((components[i], o_components[j], i, j) for i, j in zip(a, b, strict=True)), linked)
                yield pd.DataFrame([(ids[i], o_ids[j]) for _, _, i, j in links], columns=["id", "head"], dtype=np.int64)

    with intermediates_removed(documents.sparkSession):
        placed = families.join(whole_sets(documents, families.select("id"), shingle_words), "id").select("family", "id", "component", "n", "tokens")
        placed = placed.repartitionByRange("family", "n", "id").sortWithinPartitions("family", "n", "id")
        blocks = kept(placed.mapInPandas(build, "family long, id long, least long, most long, ids array<long>, components array<long>, sets array<binary>"), "family-blocks")
    ranges = blocks.select("family", "id", "least", "most")
    pairs = ranges.join(ranges.select("family", *[F.col(c).alias(f"o_{c}") for c in ("id", "least", "most")]), "family")
    pairs = pairs.where((F.col("id") < F.col("o_id")) & (100 * F.col("most") >= similarity * F.col("o_least")) & (100 * F.col("o_most") >= similarity * F.col("least")))
    pairs = kept(pairs.select("id", "o_id"), "block-pairs")
    full = blocks.select("id", "ids", "components", "sets")
    paired = full.join(pairs.select("id").unionByName(pairs.select(F.col("o_id").alias("id"))).distinct(), "id", "left_semi")
    both = full.select("*", *[F.col(c).alias(f"o_{c}") for c in full.columns]).unionByName(met(pairs, paired))
    return kept(both.select("ids", "components", "sets", "o_ids", "o_components", "o_sets").mapInPandas(compare, "id long, head long"), "family-links")


def link_near_duplicates(documents: DataFrame, shingle_words: int = 5, similarity: int = 80) -> DataFrame:
    """Groups of documents that links of at least ``similarity`` percent lead through.

    ``documents`` needs doc_id (whole numbers, each expected once) and text. Words lie between white
    space, A-Z count as a-z, and a document's set has its distinct runs of ``shingle_words`` words, or all
    of its words as one if it has fewer. Returns for every row doc_id, n_shingles (set size) and
    component_id, the smallest doc_id that links lead to, its own included. Texts that are null, empty or
    without words have an empty set and no links. No link between different sets is missed.

    Documents with equal sets are one to the search. Its first descent only follows each tree's first
    document, which finds most links at once; the full traversal then looks only at trees whose
    documents are not all in one component yet. It keeps only as many possible links as connect each family of
    documents, and compares every pair of a family once, so that no list of all pairs is ever written.
    """
    spark = documents.sparkSession
    with intermediates_removed(spark, results=3):
        signed = signatures(documents, shingle_words, similarity)
        keys = kept(signed.select("doc_id", "key", "n"), "set-keys")
        sets = kept(keys.where("n > 0").groupBy("key", "n").agg(F.min("doc_id").alias("id")), "distinct-sets")
        chosen = signed.join(sets.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").withColumnRenamed("doc_id", "id")
        chosen = kept(chosen.dropDuplicates(["id"]), "distinct-signatures")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                tokens = np.frombuffer(b"".join(part["first"]), np.int64)
                many = (part["first"].str.len() // 8).to_numpy(np.int64)
                place = np.arange(len(tokens)) - np.repeat(np.cumsum(many) - many, many)
                yield pd.DataFrame({"key": tokens, "id": np.repeat(part["id"].to_numpy(), many), "body": np.repeat(part["n"].to_numpy(), many) << 32 | place})

    with intermediates_removed(spark):
        roots = kept(chosen.select("id", "n", "first").mapInPandas(spread, "key long, id long, body long"), "tree-roots")
        first = kept(first_partners(roots, keep_keys=True), "first-descent")
    size_of = lambda body: F.shiftright(body, 32)  # a body is the size of the set and the root's place in its order
    sizes_meet = 100 * F.least(size_of("body"), size_of("head_body")) >= similarity * F.greatest(size_of("body"), size_of("head_body"))
    links = exact_links(possible(first.where(sizes_meet).select("id", "head").distinct(), chosen, similarity), documents, shingle_words, similarity)
    known = kept(components(links, "first-components"), "first-components")
    # A tree of two documents is decided: they are the pair that was compared.
    several = kept(first.groupBy("key").agg(F.count("*").alias("links")).where("links > 1").select("key"), "larger-trees")
    first = first.join(several, "key", "left_semi")
    heads = first.select("key", F.col("head").alias("id"), F.col("head_body").alias("body")).distinct()
    members = first.select("key", "id", "body").unionByName(heads).join(known, "id", "left")
    members = members.select(F.col("key").alias("root"), F.coalesce("component", "id").alias("component"), size_of("body").alias("n"), F.col("body").bitwiseAND((1 << 32) - 1).alias("place"), "id")
    # Two sets need to be found only at the first root that they share. Nothing before it counts for their overlap, which limits the other's size.
    members = members.withColumn("reach", F.floor((100 + similarity) * (F.col("n") - F.col("place")) / similarity) - F.col("n"))
    members = kept(near_in_size(members, similarity), "tree-members")
    size, part = F.col("n"), F.col("component")
    leaves = members.join(chosen.select("id", F.col("brief").alias("bits"), "beyond"), "id").select(
        "root", "id", part.alias("low"), part.alias("high"), size.alias("least"), "reach", "beyond", "bits")
    with intermediates_removed(spark):
        families = components(traverse(leaves, similarity), "families").withColumnRenamed("component", "family")
        families = families.join(known, "id", "left").join(chosen.select("id", "n"), "id").select("id", "family", F.coalesce("component", "id").alias("component"), "n")
        families = kept(families, "family-members")
    with intermediates_removed(spark):
        more = links_within(families, documents, shingle_words, similarity)
    groups = components(links.unionByName(more), "document-components")
    found = sets.join(groups, "id", "left").select("key", "n", F.coalesce("component", "id").alias("component_id"))
    joined = keys.join(kept(found, "set-components"), ["key", "n"], "left")
    return joined.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
