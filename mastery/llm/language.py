"""Language of texts by a bidirectional gated recurrent network over bytes.

The network labels every byte of a text with a probability for each language; a document's
probabilities are the mean over its bytes. It is trained in numpy on a bounded sample of labelled
documents and then applied to whole texts, cut into short rows that advance side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mastery.llm.gru import Adam, backward, forward, run, softmax

UNITS = 8
ROW = 64
ROWS_AT_ONCE = 4096
UNKNOWN = "und"


def rows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts in rows of ROW, short ends padded with 0; each row's text; its true length."""
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = -(-sizes // ROW)
    padded = b"".join(t.ljust(n * ROW, b"\0") for t, n in zip(texts, counts.tolist(), strict=True))
    owner = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.frombuffer(padded, np.uint8).reshape(-1, ROW), owner, np.minimum(sizes[owner] - nth * ROW, ROW)


def train(texts: list[str], labels: list[int], n_labels: int, steps: int = 250, batch: int = 256, seed: int = 7) -> dict[str, np.ndarray]:
    """Weights fitted to label every byte of random rows of ``texts``."""
    rng = np.random.default_rng(seed)
    shapes = {"x": (3 * UNITS, 256), "u": (3 * UNITS, UNITS), "v": (n_labels, UNITS)}
    w = {k + d: rng.normal(0, 0.3, shape).astype(np.float32) for d in "fb" for k, shape in shapes.items()}
    w["c"] = np.zeros((n_labels, 1), np.float32)
    adam = Adam(w, 0.01)
    data, owner, length = rows_of([t.encode("utf-8", "replace") for t in texts])
    language = np.array(labels)[owner]
    # Every language weighs the same, and so does every document of it.
    weight = 1 / np.bincount(owner, minlength=len(texts))[owner] / np.bincount(labels, minlength=n_labels)[language]
    for i in range(steps):
        adam.rate = 0.01 * (1 - 0.8 * i / steps)
        pick = rng.choice(len(data), batch, p=weight / weight.sum())
        rows, inside = data[pick].T, (np.arange(ROW)[:, None] < length[pick])[:, None]
        hf, seen_f = forward(w["xf"][:, rows].swapaxes(0, 1), w["uf"])
        hb, seen_b = forward(w["xb"][:, rows[::-1]].swapaxes(0, 1), w["ub"])
        hb = hb[::-1]
        d = softmax(w["vf"] @ hf + w["vb"] @ hb + w["c"])
        d[:, language[pick], np.arange(batch)] -= 1
        d *= inside / inside.sum()
        grads = {"vf": (d @ hf.swapaxes(1, 2)).sum(0), "vb": (d @ hb.swapaxes(1, 2)).sum(0), "c": d.sum((0, 2))[:, None]}
        dxf, grads["uf"] = backward(w["vf"].T @ d, seen_f, w["uf"])
        dxb, grads["ub"] = backward((w["vb"].T @ d)[::-1], seen_b, w["ub"])
        for name, dx, at in (("xf", dxf, rows), ("xb", dxb, rows[::-1])):
            grads[name] = np.stack([np.bincount(at.ravel(), g.ravel(), 256) for g in dx.swapaxes(0, 1)]).astype(np.float32)
        adam.update(grads)
    return w


def label_bytes(rows: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    """Language probabilities (ROW, languages, rows) of every byte."""
    out = np.empty((ROW, len(w["c"]), len(rows)), np.float32)
    inputs = np.ascontiguousarray(rows.T).astype(np.intp)
    look_up = lambda table: lambda t, x: np.take(table, inputs[t], axis=1, out=x, mode="clip")
    for t, h in run(look_up(w["xf"]), *inputs.shape, w["uf"]):
        np.add(w["vf"] @ h, w["c"], out=out[t])
    for t, h in run(look_up(w["xb"]), *inputs.shape, w["ub"], reverse=True):
        out[t] += w["vb"] @ h
    np.exp(out, out=out)
    out /= out.sum(1, keepdims=True)
    return out


def document_probabilities(texts: list[str], w: dict[str, np.ndarray]) -> np.ndarray:
    """Mean language probabilities over all bytes of each text (texts, languages)."""
    data, owner, length = rows_of([t.encode("utf-8", "replace") for t in texts])
    total = np.zeros((len(texts), len(w["c"])))
    for at in range(0, len(data), ROWS_AT_ONCE):
        part = slice(at, at + ROWS_AT_ONCE)
        p = label_bytes(data[part], w)
        p *= (np.arange(ROW)[:, None] < length[part])[:, None]
        for language, sums in enumerate(p.sum(0)):
            total[:, language] += np.bincount(owner[part], sums, len(texts))
    return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def slices(texts: pd.Series, chars: int = 1 << 21) -> Iterator[slice]:
    """Cut a batch into runs of about ``chars`` characters, so that work arrays stay small."""
    ends = texts.str.len().cumsum().to_numpy() // chars
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
    yield from (slice(a, b) for a, b in zip(cuts, cuts[1:], strict=False) if b > a)


def learnt_sample(known: DataFrame, sample_docs: int, least_docs: int) -> pd.DataFrame:
    """Texts (lang, order, text) of every language in ``known``, which has place (from 0 to 1, by a hash) besides.

    Languages share ``sample_docs`` evenly, but each gets ``least_docs`` if it has them. Only rows with a low place are ranked, so
    no task holds all documents of a language. Equal rows count once.
    """
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"), F.min("place").alias("lowest")).toPandas()
    if sizes.empty:
        return pd.DataFrame({"lang": [], "text": []})
    each = max(least_docs, sample_docs // len(sizes))
    sizes["reach"] = np.maximum(sizes["lowest"], 2 * each / sizes["n"])
    reach = known.sparkSession.createDataFrame(sizes[["lang", "reach"]], "lang string, reach double")
    low = known.join(F.broadcast(reach), "lang").where("place <= reach").dropDuplicates(["lang", "place"])
    ranked = low.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("place")))
    return ranked.where(F.col("rank") <= each).select("lang", "place", "text").toPandas().sort_values(["place", "lang"])


def language_labeller(
    documents: DataFrame, held_out: Column, sample_docs: int = 1500, sample_chars: int = 2000, least_docs: int = 50
) -> Callable[[pd.Series], pd.DataFrame]:
    """A function from texts to lang_pred and score, learnt as identify_languages() tells."""
    spark = documents.sparkSession
    place = F.shiftrightunsigned(F.xxhash64(F.lit(11), "doc_id", "text"), 11) / float(1 << 53)
    start = 1 + F.pmod(F.xxhash64(F.lit(12), "doc_id"), F.greatest(F.length("text") - sample_chars + 1, F.lit(1)))
    known = documents.where(~held_out & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    known = known.select(place.alias("place"), "lang", F.substring("text", start.cast("int"), F.lit(sample_chars)).alias("text"))
    sample = learnt_sample(known, sample_docs, least_docs)
    languages = sorted(sample["lang"].unique())
    weights = train(sample["text"].tolist(), sample["lang"].map(languages.index).tolist(), len(languages)) if languages else {}
    shared = spark.sparkContext.broadcast((languages, weights))

    def label(given: pd.Series) -> pd.DataFrame:
        languages, weights = shared.value
        given = given.fillna("")
        best, score = np.full(len(given), UNKNOWN, object), np.zeros(len(given))
        for part in slices(given):
            texts = given.iloc[part].tolist()
            lettered = part.start + np.flatnonzero([bool(languages) and (t[:1].isalpha() or any(map(str.isalpha, t))) for t in texts])
            if len(lettered):
                p = document_probabilities(given.iloc[lettered].tolist(), weights)
                best[lettered], score[lettered] = np.array(languages, object)[p.argmax(1)], p.max(1)
        return pd.DataFrame({"lang_pred": best, "score": np.minimum(score, 1.0)})

    return label


def identify_languages(documents: DataFrame, held_out: Column, **options) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred and score.

    ``documents`` needs doc_id, text and lang. The network learns only from the text and lang of
    documents that aren't ``held_out`` and have both. It learns every language among them, from about
    ``sample_docs`` documents in all, but ``least_docs`` of each language that has so many, chosen by a
    hash, and at most ``sample_chars`` characters from each, starting at a random place. Whole texts are then
    labelled. Texts that are null or hold no letter get ``und`` and score 0, and so do all when no
    document is labelled. Repeated rows are each labelled alike.
    """
    of_texts = language_labeller(documents, held_out, **options)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([batch[["doc_id", "held_out"]], of_texts(batch["text"])], axis=1)

    given = documents.select("doc_id", held_out.alias("held_out"), "text")
    kind = given.schema["doc_id"].dataType.simpleString()
    return given.mapInPandas(label, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
