"""Token files, tokenizer alignment and phrases against plain versions. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import sys
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from mastery.llm import alignment, phrases, piece_ids, token_files
from mastery.llm.byte_level import byte_alphabet
from mastery.llm.tables import kept

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
ODD = [
    None, "", " ", "   ", "\n", "a  b\n\n  c ", "\n a\t b \n", "word", " word", "<|endoftext|> and<|endoftext|> more", "x\x1cy !\x1c! z", "it's we'll 12,5 %", "é 漢字かな 🙂 ß",
    "under▁score", "a b  c", "to " * 300, "q" * 5000, "tab\tand  double  spaces", "<s> </s> <unk> <0x41>", "é ﬁne Ａ",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdeilnorst", k=rng.randint(1, 9))) for _ in range(300)]
    return ODD + ["".join(w + rng.choice([" ", " ", " ", ", ", ".\n"]) for w in rng.choices(words, k=rng.randint(1, 300))) for _ in range(60)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else "en" if i % 3 else "fr", i, "p") for i, t in enumerate(texts)]
    return kept(spark.createDataFrame(rows, "doc_id long, text string, lang string, run long, part string").repartition(3), "test-texts")


@pytest.mark.parametrize("top", [0, 3, 5000, 1 << 40, (1 << 62) + 12345])
@pytest.mark.parametrize("n", [0, 1, 511, 3000])
def test_elias_fano_returns_every_number(n, top):
    numbers = np.sort(np.array([random.Random(i).randint(0, top) for i in range(n)], np.int64))
    coded = token_files.EliasFano.from_bytes(token_files.EliasFano.of(numbers).to_bytes())
    places = np.random.default_rng(2).permutation(n)
    assert (coded.select(places) == numbers[places]).all()


def test_elias_fano_needs_little_room():
    starts = np.cumsum(np.random.default_rng(3).integers(1, 2000, 100_000))
    assert len(token_files.EliasFano.of(starts).to_bytes()) * 8 < 100_000 * (np.log2(1000) + 2.5)


def test_token_files_are_an_exact_round_trip(spark, texts, scratch, monkeypatch):
    """Ids that are negative, repeated or null, and files that are cut early."""
    monkeypatch.setattr(token_files, "FILE_IDS", 5000)
    monkeypatch.setattr(token_files, "MOST_PIECES", 50)
    ids = [None, None, -7, -7, *range(len(texts) - 4)]
    documents = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string").repartition(5)
    files = token_files.write_token_files(documents, BYTE_LEVEL, scratch)
    listed = files.orderBy("first_id").collect()
    assert len(listed) > 3 and sum(f.documents for f in listed) == len(texts)
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    plain = lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
    want = Counter((i, len(plain(t)), zlib.crc32(plain(t))) for i, t in zip(ids, texts, strict=True))
    rows = sorted(token_files.read_token_files(files, documents_at_once=7).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == want
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert [r.doc_id for r in rows] == ids
    last = token_files.TokenFile(listed[-1].path)
    start, end = last.starts(last.n - 1, last.n)
    assert last.ids(start, end).tolist() == plain(texts[-1]).tolist()


def test_forgotten_words_are_tokenized_again(texts, monkeypatch):
    monkeypatch.setattr(token_files, "MOST_PIECES", 50)
    tokenizer, ids = Tokenizer.from_file(BYTE_LEVEL), token_files.TextIds(open(BYTE_LEVEL, encoding="utf-8").read())
    for text in [t or "" for t in texts + texts[::-1]]:
        assert ids.of([text])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_an_incomplete_file_is_refused(scratch):
    writer = token_files.TokenFileWriter(f"{scratch}/cut.ids", 2)
    writer.add(1, np.arange(100))
    writer.stream.close()
    with pytest.raises(ValueError, match="complete"):
        token_files.TokenFile(f"{scratch}/cut.ids")


def spans(parts):
    ends = np.cumsum([len(p) for p in parts]).tolist()
    return list(zip([0, *ends], ends, strict=False))


def plain_alignment(text, a, b):
    """Links and groups of a whole text by comparing all its tokens' places."""
    if not text:
        return 0, 0, [], []
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    alphabet = byte_alphabet()
    parts_a = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a]
    parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
        return 0, 0, [], []
    at_a, at_b = spans(parts_a), spans(parts_b)
    links = [(i, j) for i, x in zip(ids_a, at_a, strict=True) for j, y in zip(ids_b, at_b, strict=True) if x[0] < y[1] and y[0] < x[1]]
    groups, start = [], 0
    for end in sorted({x[1] for x in at_a} & {y[1] for y in at_b}):
        side = lambda ids, at: ",".join(str(i) for i, x in zip(ids, at, strict=True) if start <= x[0] and x[1] <= end)
        groups.append(f"{side(ids_a, at_a)}|{side(ids_b, at_b)}")
        start = end
    return len(ids_a), len(ids_b), groups, links


def test_alignment_equals_plain_version(spark, documents, texts, monkeypatch):
    """Short runs, merged two at a time, so that counts come from several levels."""
    monkeypatch.setattr(alignment, "SLICE", 2000)
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    a, b = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    plain = [plain_alignment(t, a, b) for t in texts]
    counts = Counter(link for *_, links in plain for link in links)
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    found = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokens(documents, BYTE_LEVEL, PIECES).collect()}
    for i, (n_a, n_b, groups, links) in enumerate(plain):
        checksum = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(counts[link] == highest[link[1]] for link in links)
        assert found[i] == (n_a, n_b, len(groups), len(links), best, sum(counts[link] for link in links), checksum), texts[i]
    assert found[texts.index("under▁score")][0] == 0
    assert alignment.align_tokens(documents.limit(0), BYTE_LEVEL, PIECES).isEmpty()
    assert alignment.align_tokens(documents.where("text = ''"), BYTE_LEVEL, PIECES).collect()[0].count_sum == 0


def test_new_pieces_are_aligned_together():
    """Python's work for a new piece is a few calls, not some for each of its tokens."""
    align = alignment.Aligner(Path(BYTE_LEVEL).read_text(encoding="utf-8"), Path(PIECES).read_bytes())
    rng, calls = random.Random(2), Counter()
    pieces = ["".join(rng.choices("abcdeilnorst", k=30)) for _ in range(2000)]
    sys.setprofile(lambda frame, event, what: calls.update([event]))
    try:
        align.learn(pieces)
    finally:
        sys.setprofile(None)
    assert align.counts[:, 0].sum() > 8 * len(pieces)
    assert calls["call"] + calls["c_call"] < 15 * len(pieces)


def test_runs_are_merged_in_order(monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 50)
    rng, total, runs = np.random.default_rng(4), Counter(), []
    for size in (0, 1, 700, 300, 49):
        keys, n = np.unique(rng.integers(0, 1 << 50, size) if size < 600 else rng.integers(0, 400, size), return_counts=True)
        total.update(dict(zip(keys.tolist(), n.tolist(), strict=True)))
        runs.append(alignment.packed(keys, n))
    runs.append(runs[3])
    total.update(dict(alignment.whole(runs[3], 2).T.tolist()))
    assert alignment.merge(runs).T.tolist() == sorted(map(list, total.items()))


def plain_phrases(rows, least, top):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    counts, total = {}, Counter()
    for text, lang in rows:
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            count.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n, found = total[lang], []
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {(p[i:j], a) for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        for p, a in often.items():
            if (p, a) not in inside:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("at_once", [0, 5_000_000])
def test_phrases_equal_plain_counts(spark, monkeypatch, at_once):
    """With few words expanded at once the frontier moves on several times."""
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", at_once)
    monkeypatch.setattr(phrases, "REACH", 0.02)
    rng = random.Random(5)
    words = [f"{'ABé'[i % 3]}{i}" for i in range(150)]
    idioms = [rng.choices(words, k=rng.randint(2, 7)) for _ in range(40)]
    rows = [(None, "fr"), ("", None), ("a a a a a. a a", "xx")]
    for i in range(300):
        parts = [rng.choice(idioms) if rng.random() < 0.5 else rng.choices(words, weights=range(150, 0, -1), k=3) for _ in range(rng.randint(1, 30))]
        rows.append((" ".join(w + rng.choice(["", "", "", "", ",", "\t", "\n"]) for p in parts for w in p), ["en", "fr", None][min(i % 7, 2)]))
    table = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    assert sorted(tuple(r) for r in phrases.find_phrases(table, least=4, top=25).collect()) == plain_phrases(rows, 4, 25)
    assert phrases.find_phrases(table.limit(0)).isEmpty()


def test_new_pieces_are_tokenized_together():
    ids = token_files.TextIds(open(BYTE_LEVEL, encoding="utf-8").read())
    tokenizer, given = ids.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    ids.tokenizer = Counting()
    text = "First " + " ".join(f"{a}{b}#1" for a in "abcdefghijklmnop" for b in "abcdefghijklmnop")
    assert ids.of([text])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(given) == 2  # the word without a space before it, and all others


def test_each_distinct_piece_is_looked_up_once():
    looked_up = []

    class Watched(dict):
        def get(self, piece, default=None):
            looked_up.append(piece)
            return super().get(piece, default)

        def __getitem__(self, piece):
            looked_up.append(piece)
            return super().__getitem__(piece)

        def __contains__(self, piece):
            looked_up.append(piece)
            return super().__contains__(piece)

    known = piece_ids.PieceIds(lambda pieces: (np.array([ord(c) for p in pieces for c in p], np.uint32), np.array([len(p) for p in pieces])), 100)
    known.number = Watched()
    for pieces in (["ab", "c", "ab"], ["c", "", "de", "ab"]):
        looked_up.clear()
        ids = known.of(pa.array(pieces, pa.large_string()), np.array([1, len(pieces)]))
        assert ["".join(map(chr, run)) for run in ids] == [pieces[0], "".join(pieces[1:])]
        assert sorted(looked_up) == sorted(set(pieces))
