"""Toxicity of texts by a bidirectional gated recurrent network with attention pooling.

A text is read in windows of words that overlap by half. Each word enters as itself, if it is in
the lexicon, and as its runs of characters from either end, so that unseen forms still count. A
word too long for these runs to cover, or a text without spaces, enters as overlapping pieces. In
each window attention weighs the states of both directions, and a document is as toxic as its most
toxic window. The network is trained in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastery.llm.gru import Adam, backward, forward, run, softmax
from mastery.llm.language import slices

UNITS = 8
INPUTS = 16
WINDOW, STRIDE = 24, 12
LEXICON = 3000
RUNS = 1 << 14
HEADS, TAILS = range(3, 9), range(3, 6)  # lengths in bytes of the runs from the start and the end of a word
PIECE, STEP = 8, 2  # characters in a piece of a long word, and from one piece to the next
LONGEST = max(HEADS) + max(TAILS)  # bytes of a word that its runs cover
MOST_WORDS = 200_000
EDGES = ".,;:!?\"'()[]{}-*"
WINDOWS_AT_ONCE = 1024


class Words:
    """Numbers distinct words from 1, and holds what the network takes in of each; 0 pads short windows."""

    def __init__(self, lexicon: dict[str, int]):
        self.lexicon, self.number, self.pieces = lexicon, {}, {}
        self.lexical, self.runs = np.zeros(1, np.int32), np.zeros((1, len(HEADS) + len(TAILS)), np.int32)

    def windows(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers in windows (windows, WINDOW) that cover every text whole, and each one's text."""
        split = [text.lower().split() for text in texts]
        new = [w for w in dict.fromkeys(w for words in split for w in words) if w not in self.number]
        self._add(new)
        self._cut([w for w in new if len(w) > LONGEST // 4])
        parts, owner = [], []
        for i, words in enumerate(split):
            numbers = np.fromiter(map(self.number.__getitem__, words), np.int32, len(words))
            long = [k for k, w in enumerate(words) if w in self.pieces]
            if long:
                between = np.split(numbers, [x for k in long for x in (k, k + 1)])
                between[1::2] = [self.pieces[words[k]] for k in long]
                numbers = np.concatenate(between)
            n = max(1, -(-(len(numbers) - WINDOW) // STRIDE) + 1)
            row = np.zeros(STRIDE * (n - 1) + WINDOW, np.int32)
            row[: len(numbers)] = numbers
            parts.append(np.lib.stride_tricks.sliding_window_view(row, WINDOW)[::STRIDE])
            owner.append(np.full(n, i))
        return np.concatenate(parts), np.concatenate(owner)

    def _cut(self, words: list[str]) -> None:
        """Notes the pieces of those words that are neither in the lexicon nor covered by their runs."""
        bare = {w: w.strip(EDGES) for w in words}
        long = {w: b for w, b in bare.items() if b not in self.lexicon and len(b.encode("utf-8", "replace")) > LONGEST}
        # A leading space tells pieces from words.
        cut = {w: [" " + b[at : at + PIECE] for at in range(0, max(1, len(b) - PIECE + STEP), STEP)] for w, b in long.items()}
        self._add([p for p in dict.fromkeys(p for pieces in cut.values() for p in pieces) if p not in self.number])
        self.pieces |= {w: np.fromiter(map(self.number.__getitem__, pieces), np.int32, len(pieces)) for w, pieces in cut.items()}

    def _add(self, words: list[str]) -> None:
        self.number.update(zip(words, range(len(self.lexical), len(self.lexical) + len(words)), strict=True))
        bare = [w.strip(EDGES + " ") for w in words]
        unknown = len(self.lexicon) + 1
        self.lexical = np.concatenate([self.lexical, np.array([self.lexicon.get(w, unknown) for w in bare], np.int32)])
        raw = [w.encode("utf-8", "replace") for w in bare]
        size = np.array([len(r) for r in raw], np.int64)
        letters = np.frombuffer(b"".join(raw) + bytes(max(HEADS)), np.uint8).astype(np.int64)
        end = np.cumsum(size)
        runs = []
        for lengths, place in ((HEADS, lambda k: end - size + k), (TAILS, lambda k: np.maximum(end - 1 - k, 0))):
            code = np.full(len(words), lengths[0] + 7 * (lengths is TAILS))
            for k in range(max(lengths)):
                code = np.where(k < size, (code * 1_000_003 + letters[place(k)]) & 0xFFFFFFFFFF, code)
                if k + 1 in lengths:
                    runs.append((code ^ (code >> 17)) % RUNS)
        self.runs = np.concatenate([self.runs, np.array(runs, np.int32).T.reshape(-1, self.runs.shape[1])])

    def inputs(self, w: dict[str, np.ndarray], start: int = 0) -> np.ndarray:
        """Gate activations (words, 6 * units) from word ``start`` on, both directions together."""
        table = (w["words"][self.lexical[start:]] + w["runs"][self.runs[start:]].mean(1)) @ w["x"]
        table[: max(0, 1 - start)] = 0
        return table


def window_logits(windows: np.ndarray, table: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    """Toxicity logit of every window; ``table`` has the activations of Words.inputs()."""
    out = np.empty(len(windows), np.float32)
    heads = np.concatenate([w["attend"], w["judge"]])
    for at in range(0, len(windows), WINDOWS_AT_ONCE):
        x = np.ascontiguousarray(table[windows[at : at + WINDOWS_AT_ONCE].T].swapaxes(1, 2))
        both = np.zeros((WINDOW, 2, x.shape[2]), np.float32)
        for side, u in enumerate((w["uf"], w["ub"])):
            gates, units = slice(side * 3 * UNITS, (side + 1) * 3 * UNITS), slice(side * UNITS, (side + 1) * UNITS)
            for t, h in run(lambda t, into: np.copyto(into, x[t, gates]), WINDOW, x.shape[2], u, reverse=side == 1):
                both[t] += heads[:, units] @ h
        out[at : at + WINDOWS_AT_ONCE] = (softmax(both[:, 0]) * both[:, 1]).sum(0) + w["bias"][0]
    return out


def document_logits(logits: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The highest logit among the windows of each document; ``owner`` rises from 0."""
    return np.maximum.reduceat(logits, np.searchsorted(owner, np.arange(owner[-1] + 1)))


def summed(rows: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Sums of ``rows`` by their places ``at`` among ``n``."""
    order = np.argsort(at, kind="stable")
    places, first = np.unique(at[order], return_index=True)
    out = np.zeros((n, rows.shape[1]), np.float32)
    out[places] = np.add.reduceat(rows[order], first)
    return out


def gradients(windows: np.ndarray, labels: np.ndarray, words: Words, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy over a batch of windows."""
    distinct, at = np.unique(windows, return_inverse=True)
    at = at.reshape(windows.shape).T
    real = (distinct > 0).astype(np.float32)[:, None]
    lexical, runs = words.lexical[distinct], words.runs[distinct]
    embedded = (w["words"][lexical] + w["runs"][runs].mean(1)) * real
    x = (embedded @ w["x"])[at].swapaxes(1, 2)
    n = 3 * UNITS
    hf, seen_f = forward(np.ascontiguousarray(x[:, :n]), w["uf"])
    hb, seen_b = forward(np.ascontiguousarray(x[::-1, n:]), w["ub"])
    h = np.concatenate([hf, hb[::-1]], axis=1)
    weight = softmax((w["attend"] @ h)[:, 0])
    pooled = np.einsum("tb,tub->ub", weight, h)
    logit = (w["judge"] @ pooled)[0] + w["bias"][0]
    d = (1 / (1 + np.exp(-logit)) - labels) / len(labels)
    by_step = (w["judge"] @ h)[:, 0] * d
    d_attention = weight * (by_step - (weight * by_step).sum(0))
    dh = weight[:, None] * (w["judge"].T * d) + d_attention[:, None] * w["attend"].T
    dxf, duf = backward(dh[:, :UNITS], seen_f, w["uf"])
    dxb, dub = backward(dh[::-1, UNITS:], seen_b, w["ub"])
    dx = np.concatenate([dxf, dxb[::-1]], axis=1).swapaxes(1, 2).reshape(-1, 2 * n)
    d_table = summed(dx, at.ravel(), len(distinct))
    d_word = d_table @ w["x"].T * real
    return {
        "uf": duf, "ub": dub, "judge": (pooled @ d)[None], "attend": np.einsum("tb,tub->u", d_attention, h)[None],
        "bias": np.array([d.sum()], np.float32), "x": embedded.T @ d_table, "words": summed(d_word, lexical, len(w["words"])),
        "runs": summed(np.repeat(d_word / runs.shape[1], runs.shape[1], axis=0), runs.ravel(), RUNS),
    }


def train(texts: list[str], labels: list[int], rounds: int = 6, steps: int = 50, batch: int = 256, seed: int = 5) -> tuple[dict[str, int], dict[str, np.ndarray]]:
    """Lexicon and weights fitted to labelled texts.

    Labels belong to documents, and a toxic one has harmless windows too. The first round learns
    from random windows; each later one from the window of every document that looks most toxic so
    far, along with random windows of harmless documents.
    """
    rng = np.random.default_rng(seed)
    labels = np.array(labels, np.float32)
    seen = Counter(w for t in texts for w in {x.strip(EDGES) for x in t.lower().split()})
    lexicon = {w: i + 1 for i, (w, n) in enumerate(sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:LEXICON]) if n > 2}
    words = Words(lexicon)
    windows, owner = words.windows(texts)
    first = np.searchsorted(owner, np.arange(len(texts)))
    shapes = {"words": (len(lexicon) + 2, INPUTS), "runs": (RUNS, INPUTS), "x": (INPUTS, 6 * UNITS), "uf": (3 * UNITS, UNITS), "ub": (3 * UNITS, UNITS)}
    shapes |= {"attend": (1, 2 * UNITS), "judge": (1, 2 * UNITS)}
    w = {k: rng.normal(0, 0.3, shape).astype(np.float32) for k, shape in shapes.items()} | {"bias": np.zeros(1, np.float32)}
    adam = Adam(w, 0.01)
    toxic, clean = np.flatnonzero(labels[owner] > 0), np.flatnonzero(labels[owner] == 0)
    for r in range(rounds):
        if r:
            logits = window_logits(windows, words.inputs(w), w)
            tops = np.array([a + logits[a:b].argmax() for a, b in zip(first, [*first[1:], len(owner)], strict=True)])
            toxic, hard = tops[labels > 0], tops[labels == 0]
        for _ in range(steps):
            pick = rng.choice(toxic, batch // 2)
            rest = rng.choice(clean, batch // 2) if not r else np.concatenate([rng.choice(hard, batch // 4), rng.choice(clean, batch // 4)])
            pick = np.concatenate([pick, rest])
            adam.update(gradients(windows[pick], labels[owner[pick]], words, w))
    return lexicon, w


def score_toxicity(
    documents: DataFrame, labels: DataFrame, held_out: Column, sample_docs: int = 1000, sample_chars: int = 6000, threshold: float = 0.7
) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score from 0 to 1 and predicted (score >= ``threshold``).

    ``documents`` needs doc_id and text, ``labels`` doc_id and toxic (0 or 1; null is ignored). The
    network learns only from labelled documents that aren't ``held_out``: at most ``sample_docs``
    toxic and twice as many harmless ones, chosen by a hash, and at most ``sample_chars`` characters of
    each from a random place. Whole texts are then scored. Null and empty texts count as one empty
    window. Without labels of both kinds every score is 0. Repeated rows are scored alike.
    """
    known = labels.where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    order = F.xxhash64(F.lit(3), "doc_id")
    chosen = [known.where(F.col("toxic") == t).orderBy(order, "doc_id").limit(n) for t, n in ((1, sample_docs), (0, 2 * sample_docs))]
    chosen = chosen[0].unionByName(chosen[1])
    start = 1 + F.pmod(F.xxhash64(F.lit(4), "doc_id"), F.greatest(F.length("text") - sample_chars + 1, F.lit(1)))
    piece = F.substring("text", start.cast("int"), F.lit(sample_chars)).alias("text")
    # Bounded by the sample size, so the join may ship it to every task.
    sample = documents.where(F.length("text") > 0).join(F.broadcast(chosen), "doc_id").select("doc_id", piece, "toxic").toPandas().sort_values(["doc_id", "text"])
    model = train(sample["text"].tolist(), sample["toxic"].tolist()) if sample["toxic"].nunique() == 2 else None
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = table = None
        for batch in batches:
            batch["text"] = batch["text"].fillna("")
            for part in slices(batch["text"]):
                rows = batch.iloc[part]
                scores = np.zeros(len(rows))
                if shared.value:
                    lexicon, weights = shared.value
                    if words is None or len(table) > MOST_WORDS:
                        words, table = Words(lexicon), np.empty((0, 6 * UNITS), np.float32)
                    windows, owner = words.windows(rows["text"].tolist())
                    table = np.concatenate([table, words.inputs(weights, len(table))])
                    logits = document_logits(window_logits(windows, table, weights), owner)
                    scores = 1 / (1 + np.exp(-logits.astype(np.float64)))
                yield pd.DataFrame({"doc_id": rows["doc_id"], "held_out": rows["held_out"], "score": scores, "predicted": (scores >= threshold).astype(np.int32)})

    given = documents.select("doc_id", held_out.alias("held_out"), "text")
    kind = given.schema["doc_id"].dataType.simpleString()
    return given.mapInPandas(score, f"doc_id {kind}, held_out boolean, score double, predicted int")
