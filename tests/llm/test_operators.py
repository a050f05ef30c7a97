"""Corpus operators against brute force, on small tables with odd rows. All texts are made up for the tests."""

import hashlib
import itertools
import os
import random
import re
import time
import uuid
import zlib

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

from mastery.llm import hashing, language, nearest, personal_data, sharding, tables, toxicity
from mastery.llm.grouping import components, first_partners
from mastery.llm.jaccard_join import bits_allow, bitmap, link_near_duplicates, signatures, traverse
from mastery.llm.language import identify_languages
from mastery.llm.mixing import apportion, mix_sources, mixed_documents
from mastery.llm.nearest import nearest_vectors
from mastery.llm.packing import TokenIds, pack_documents
from mastery.llm.passages import find_repeated_passages, without_passages
from mastery.llm.quality import judge_quality
from mastery.llm.tables import kept

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, size string, copies string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdeilnorst", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    passage, long = prose(rng, 60), prose(rng, 300)
    edited = long.split()
    edited[150] = "changed"
    found = [None, "", " \n\t", "one", "ONE", "one two three", long, long.upper(), " ".join(edited), prose(rng, 200) + " " + passage + " " + prose(rng, 90)]
    found += [prose(rng, 70) + " " + passage + ". " + prose(rng, 250), "to " * 200, "x" * 5000, prose(rng, 5000), "é ß 漢字 " * 40]
    return found + [prose(rng, rng.randint(1, 400)) for _ in range(40)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Extra columns bear names that the operators use inside."""
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", None, "k", "s", "c") for i, t in enumerate(texts)]
    return kept(spark.createDataFrame(rows, SCHEMA).repartition(4), "test-documents")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, n):
    w = WORDS.findall((text or "").lower())
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()}


def test_near_duplicates_equal_brute_force(documents, texts, none):
    sets = [shingles(t, 5) for t in texts]
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_duplicates(documents).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}
    assert group[8] == 6 and link_near_duplicates(none).isEmpty()


def test_a_tree_with_inner_nodes_loses_no_link(spark):
    """6000 sets of 20 tokens below one root, of which every 500th equals one far away."""
    rng = np.random.default_rng(3)
    sets = rng.integers(0, 1 << 63, (6000, 20), dtype=np.uint64)
    copies = {(5999 - i, i) for i in range(0, 3000, 500)}
    for a, b in copies:
        sets[a] = sets[b]
    maps = [bitmap(tokens) for tokens in sets]
    rows = [(1, i, i, i, 20, 25, 20 - int(np.bitwise_count(bits).sum()), bits.tobytes()) for i, bits in enumerate(maps)]
    documents = spark.createDataFrame(rows, "root long, id long, low long, high long, least long, reach long, beyond long, bits binary")
    assert {tuple(r) for r in traverse(documents, 80).collect()} == copies


def test_bitmaps_in_trees_tell_large_unrelated_sets_apart(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(str(rng.randrange(10**6)) for _ in range(n))) for i, n in enumerate([6500, 8100, 8200, 17000, 17100])]
    signed = signatures(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    for a, b in itertools.combinations(signed, 2):
        assert not bits_allow(a.n, a.brief, b.n, b.brief, 80)
        assert bits_allow(a.n, a.brief, a.n, a.brief, 80)


def test_repeated_passages(documents, texts, none):
    spans = kept(find_repeated_passages(documents), "test-spans")
    found = {(r.doc_id, r.copy_of): texts[r.doc_id][r.start : r.end] for r in spans.collect()}
    assert set(found) == {(7, 6), (8, 6), (10, 9)}
    assert len(found[10, 9].split()) >= 26 and found[10, 9].rstrip(".") in texts[9]
    cut = {r.doc_id: r.text for r in without_passages(documents, spans).collect()}
    assert len(cut[7]) < len(texts[7]) / 4 and cut[6] == texts[6] and cut[0] is None
    assert find_repeated_passages(none).isEmpty()


def copies_found(spark, groups):
    """Spans (doc_id, copy_of, words) found where every group of passages stands in documents of their own, numbered on, amid other prose."""
    rng = random.Random(6)
    rows = list(enumerate(f"{prose(rng, 30)} {passage} {prose(rng, 30)}" for group in groups for passage in group))
    spans = find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    return sorted((r.doc_id, r.copy_of, len(rows[r.doc_id][1][r.start : r.end].split())) for r in spans)


def with_changed(passage, *places):
    return " ".join("changed" if i in places else w for i, w in enumerate(passage.split()))


def test_copies_are_found_beside_a_merely_related_passage(spark):
    rng = random.Random(7)
    passages = [prose(rng, 60) for _ in range(300)]
    found = copies_found(spark, [(with_changed(p, 12, 30, 48), p, p) for p in passages])
    assert found == [(3 * i + 2, 3 * i + 1, 60) for i in range(300)]


def test_edited_passages_are_found_whole(spark):
    """One word changed in 60, or two in 100, leaves more than 80 % of the shingles."""
    rng = random.Random(8)
    places = [(60, (30,)), (54, (26,)), (100, (30, 65)), (100, (45, 71))] * 40
    groups = [(p, with_changed(p, *at)) for p, at in ((prose(rng, n), at) for n, at in places)]
    assert all(len(shingles(a, 5) & shingles(b, 5)) >= 0.8 * len(shingles(a, 5) | shingles(b, 5)) for a, b in groups)
    assert copies_found(spark, groups) == [(2 * i + 1, 2 * i, n) for i, (n, _) in enumerate(places)]


def test_no_short_near_copy_is_missed(spark):
    """With one word of 50 changed, wherever it stands, the longer side is found."""
    rng = random.Random(9)
    passages = [prose(rng, 50) for _ in range(200)]
    found = copies_found(spark, [(p, with_changed(p, i % 50)) for i, p in enumerate(passages)])
    assert [f[:2] for f in found] == [(2 * i + 1, 2 * i) for i in range(200)]


def test_copies_with_a_recurring_phrase_are_found(spark):
    """A fixed label of six words before every 17 others, as in logs and tables."""
    rng = random.Random(10)
    passages = [" ".join(f"status of the unit at hand {prose(rng, 17)}" for _ in range(3)) for _ in range(100)]
    assert copies_found(spark, [(p, p) for p in passages]) == [(2 * i + 1, 2 * i, 69) for i in range(100)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(1, 40)] + [(i, 100) for i in range(101, 150)] + [(7, 7)]
    found = dict(components(spark.createDataFrame(links, "id long, head long"), "test-links").collect())
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 150)}


def test_a_key_in_many_tasks_still_has_one_group(spark):
    rows = spark.range(3000).select((F.col("id") % 2 * F.col("id")).alias("key"), "id", F.lit(0).cast("long").alias("body"))
    found = dict(components(first_partners(kept(rows, "test-keys")), "test-heads").collect())
    assert found == {i: 0 for i in range(0, 3000, 2)}


def test_mix_meets_targets(spark, documents, texts, none):
    rows = mix_sources(documents, block_words=2, shards=1).collect()
    by = {}
    for r in rows:
        assert r.size == len(WORDS.findall(texts[r.doc_id] or "")) and 0 <= r.taken <= 3 * r.size
        at = by.setdefault((r.source_size, r.target), [0])
        at[0] += r.taken
    assert sum(t for _, t in by) == pytest.approx(sum(r.size for r in rows))
    assert all(abs(taken - target) <= 2 for (_, target), (taken,) in by.items())
    assert sorted(mix_sources(documents.repartition(7), block_words=2, shards=1).collect()) == sorted(rows)
    assert mix_sources(none).isEmpty() and mixed_documents(documents).columns == documents.columns


@pytest.mark.parametrize("seats", [0, 1, 7, 100])
def test_apportionment_equals_highest_quotients(spark, seats):
    votes = [53.0, 24.0, 23.0, 0.5, 0.0, 24.0]
    best = sorted((-v / (2 * k + 1), i) for i, v in enumerate(votes) if v for k in range(seats))[:seats]
    rows = spark.createDataFrame(list(enumerate(votes)), "place int, target double")
    assert {r.place: r.quota for r in apportion(rows, F.lit(seats)).collect()} == {i: sum(b[1] == i for b in best) for i in range(len(votes))}


def test_hilbert_curve_visits_neighbours():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    index = sharding.hilbert_index(cells, 3)
    path = cells[np.argsort(index)]
    assert sorted(index) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_shards_have_equal_counts(documents, none, texts):
    slots = {}
    for r in sharding.assign_shards(documents, dimensions=("lang", "source", "n_chars")).collect():
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1 and r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
    assert len(slots) == 8 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sharding.assign_shards(none).isEmpty()


def test_personal_data_equals_plain_patterns():
    rng, automaton = random.Random(2), personal_data.anchors()
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    digits = lambda t: re.sub("[^0-9]", "", t)
    valid = [lambda t: True, lambda t: all(int(p) <= 255 for p in t.split(".")), lambda t: 12 <= len(digits(t)) <= 19 and personal_data.luhn(digits(t)), lambda t: 9 <= len(digits(t)) <= 15]
    for _ in range(3000):
        text = "".join(rng.choices(["a", "@", ".", "+", "-", " ", "(", "é", "1.2.3.4", "4111 1111 1111 1111", "7", "42", "b.c", "\n"], k=rng.randint(0, 30)))
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if valid[k](m[0]))
        assert [s for s in personal_data.find_spans(text, automaton) if s[1] < 4] == want, text
    text = "IBAN: DE89 3704 0044 0532 0130 00, see https://ann:pw@host.example/x"
    assert personal_data.redacted(text, personal_data.find_spans(text, automaton)) == "IBAN: <account>, see <address>"


def test_personal_data_of_every_document(spark, none):
    """Addresses and numbers are invented or reserved for examples; the umlaut and the emoji shift bytes, not code points."""
    texts = ["é 😀 ann@host.example, 10.0.0.1", None, "", "card 4111 1111 1111 1111 or +49 30 1234567", "10.0.0.999"]
    rows = spark.createDataFrame([(i, t, "e") for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(rows).collect()}
    digest = lambda spans: hashlib.sha256(spans.encode()).hexdigest()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for _, r in sorted(found.items())] == [(1, 1, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 1, 1), (0, 0, 0, 0), (1, 1, 0, 0)]
    assert found[0].base_sha256 == found[5].base_sha256 == digest("email:4:20,ip:22:30") and found[1].base_sha256 == found[2].base_sha256 == digest("")
    assert found[3].base_sha256 == digest("card:5:24,phone:28:42") and personal_data.find_personal_data(none).isEmpty()


def test_packing_is_an_exact_round_trip(documents, texts, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack_documents(documents, path, size=256).collect()
    token_ids = TokenIds(open(path, encoding="utf-8").read())
    odd = ["It's, well. J̌ÉΣ Σ.", "a<|endoftext|>b <|ENDOFTEXT|>", "a\x1cb c..", "İstanbul. X.y"]
    for text, ids in zip([t or "" for t in texts] + odd, token_ids.of([t or "" for t in texts] + odd), strict=True):
        assert ids.tolist() == token_ids.tokenizer.encode(text, add_special_tokens=False).ids, text
    ids, ends, fill = [np.append(i, 1) for i in token_ids.of([t or "" for t in texts])], dict.fromkeys(range(len(texts)), 0), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        part = ids[r.doc_id][r.start : r.start + r.length].astype("<u4")
        assert r.start == ends[r.doc_id] and len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
        ends[r.doc_id] += r.length
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert ends == {i: len(t) for i, t in enumerate(ids)} and all(n <= 256 and n & (n - 1) == 0 for n in fill.values())
    assert pack_documents(none, path).isEmpty()


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[50:150] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (320, [float("nan")] * 8), (340, [None] * 8), (360, [1.0, 2.0]), (380, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, k=5, sample=8).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    codes = np.floor(vectors.astype(float) * 64)
    for q in range(0, 300, 20):
        scores = codes @ codes[q]
        assert found.pop(q) == [(i, scores[i]) for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
    assert not found


def test_nearest_vectors_meet_in_stripes_outside_the_driver(spark, monkeypatch):
    for name, value in {"QUERY_BLOCK": 4, "VECTOR_BLOCK": 32, "STRIPE": 256, "LEAST_STRIPES": 3}.items():
        monkeypatch.setattr(nearest, name, value)
    vectors = np.random.default_rng(4).normal(size=(600, 8)) * np.repeat([0.1, 30, 1e5], 200)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=5, sample=8)
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    for i, line in enumerate(plan):  # what is repeated for every stripe must not be gathered in one place
        if "BroadcastExchange" in line:
            below = itertools.takewhile(lambda x: len(x) - len(x.lstrip(" :+-")) > line.index("BroadcastExchange"), plan[i + 1 :])
            assert not any("Generate" in x for x in below)
    codes = np.floor(vectors * 64)
    rows = found.orderBy("query_id", "rank").collect()
    expected = [(q, i, codes[i] @ codes[q]) for q in range(0, 600, 20) for i in [i for i in np.lexsort((np.arange(600), -(codes @ codes[q]))) if i != q][:5]]
    assert [(r.query_id, r.vec_id, r.score) for r in rows] == expected


def test_score_lists_are_merged_in_bounded_groups(spark):
    scores = np.random.default_rng(12).normal(size=(150, 2, 5))
    rows = [(0, 8, i, bytearray(x.tobytes()), 2) for i, x in enumerate(scores)]
    found = nearest.best_lists(spark.createDataFrame(rows, "q_block long, dims int, part long, scores binary, n long"), 5)
    once = {r.part: np.sort(nearest.matrix(bytes(r.scores), r.n)) for r in found.collect()}
    assert sorted(once) == [0, 1, 2]
    for part, top in once.items():
        assert (top == np.sort(np.concatenate(scores[64 * part : 64 * part + 64], axis=1))[:, -5:]).all()


def test_quality_measures_and_verdicts(documents, texts, none):
    for r in judge_quality(documents, sample_rows=20).collect():
        w = WORDS.findall(texts[r.doc_id] or "")
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        covered = {j for i, x in enumerate(windows) if windows.count(x) > 1 for j in range(i, i + 3)} if len(w) < 500 else set()
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert r.base_failed == (len(w) < 50 or 2 * len(covered) > len(w)) and r.kept == (not r.base_failed and r.doc_id != 7)  # 7 is all capitals
    assert judge_quality(none).isEmpty()


def test_symbols_and_repeated_lines_are_counted(spark):
    rows = [(0, "a#b *\n\n \na#b *\n$%&|<> x\na#b * \na#b *"), (1, None)]
    found = {r.doc_id: (r.n_symbols, r.n_dup_lines) for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: (14, 2), 1: (0, 0)}


def test_quality_of_very_long_words_and_reruns(spark):
    """A million digits in a row are judged in seconds, and the named rule depends on the text alone."""
    rng = random.Random(15)
    rows = [(0, "7" * 1_000_000 + " " + prose(rng, 60)), (1, " ".join(["12 34!"] * 3 + [str(i) + "!" for i in range(60)])), (2, prose(rng, 80))]
    judge = lambda n: {r.doc_id: (r.kept, r.failed_rule) for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string"), sample_rows=n).collect()}
    began = time.perf_counter()
    found = judge(3)
    assert time.perf_counter() - began < 20
    assert found == judge(0) == judge(1) == {0: (False, "mean word length from 2 to 15"), 1: (False, "letters in at least 70 of 100 words"), 2: (True, None)}


def test_small_sources_get_their_share(spark):
    """Twelve sources of 10 words beside one of 100,000 may be taken three times each."""
    rows = [(i, "a b c d e f g h i j", f"small{i:02}") for i in range(12)] + [(100 + i, "word " * 100, "z") for i in range(1000)]
    taken = {}
    for r in mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        taken.setdefault((r.source_size, r.target), []).append(r.taken)
    assert taken.keys() == {(10, 30.0), (100_000, 99_760.0)}
    assert all(26 <= n <= 30 for n in taken[10, 30.0]) and abs(sum(taken[100_000, 99_760.0]) - 99_760) < 100


def test_languages_are_told_apart(spark, none):
    rng = random.Random(4)
    speak = {"aa": ["kata", "mako", "tika"], "bb": ["strn", "glif", "prust"]}
    rows = [(i, " ".join(rng.choices(speak[l], k=40)), l) for i, l in enumerate(["aa", "bb"] * 20)] + [(90, None, "aa"), (91, "12 %", None), (92, "", "bb")]
    found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") % 4 == 2).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: l for i, _, l in rows[:40]} | dict.fromkeys((90, 91, 92), language.UNKNOWN)
    assert identify_languages(none, F.lit(False)).isEmpty()


def test_a_rare_language_is_learnt(spark):
    rng = random.Random(11)
    speak = {"aa": ["kata", "mako", "tika"], "bb": ["strn", "glif", "prust"], "cc": ["ouye", "eyou", "yueo"]}
    rows = [(i, " ".join(rng.choices(speak[l], k=40)), l) for i, l in enumerate(["aa", "bb"] * 1500 + ["cc"])]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(table, F.lit(False), sample_docs=60).where("doc_id >= 2990").collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: l for i, _, l in rows[2990:]}


def test_toxicity_finds_the_marked_words(spark, none):
    """From 400 labelled documents; a few dozen are too few to tell the mark from chance."""
    rng = random.Random(5)
    common = prose(rng, 300).split()
    rows = [(i, " ".join(rng.choices(common, k=30) + ["vilething"] * (i % 2) + rng.choices(common, k=30))) for i in range(500)]
    table = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(500)] + [(900, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(table, labels, F.col("doc_id") >= 400).collect()}
    assert sum(found[i].predicted == i % 2 for i in range(400, 500)) >= 95 and 0 <= found[900].score == found[901].score <= 1
    assert toxicity.score_toxicity(none, labels.limit(0), F.lit(False)).isEmpty()


def test_every_part_of_a_text_without_spaces_counts():
    words = toxicity.Words({"known": 1})
    rng = random.Random(16)
    long = "".join(rng.choices("abcdefgh漢字", k=200))
    weights = {"words": np.zeros((3, 2)), "runs": np.random.default_rng(1).normal(size=(toxicity.RUNS, 2)), "x": np.eye(2)}
    seen = set()
    for at in range(0, 200):
        windows, owner = words.windows([f"known {long[:at]}X{long[at + 1:]} known"])
        assert len(windows) > 5 and not owner.any()
        seen.add(words.inputs(weights)[windows].tobytes())
    assert len(seen) == 200
    assert len(words.windows(["known words, und ein Wort"])[0]) == 1 and len(words.windows([""])[0]) == 1


def test_word_hashes_ignore_place_and_case():
    hasher = hashing.WordHasher()
    words, first, *_ = hasher(["ab Cd", "", "xx\x0bcd ab"])
    assert first.tolist() == [0, 2, 2, 5] and words[0] == words[4] and words[1] == words[3] and len(set(words.tolist())) == 3


def test_stages_keep_rows_with_null_and_repeated_ids(spark):
    """Three equal rows, two rows that share an id but no text, and two without an id."""
    rng = random.Random(13)
    a, b, c, d, e = (prose(rng, 256) for _ in range(5))  # whole blocks, so that the mix takes each once
    rows = [(1, a), (1, a), (1, a), (2, b), (2, c), (None, d), (None, e)]
    docs = kept(spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long"), "test-rows")
    run = lambda name, docs: kept(dict(corpus_pipeline.STAGES)[name](spark, docs, ""), "test-stage")
    held = lambda docs: sorted((r.doc_id or 0, r.text) for r in docs.collect())
    every = sorted((i or 0, t) for i, t in rows)
    assert held(run("language", docs)) == held(run("personal data", docs)) == held(run("mixing", docs)) == every
    assert held(run("near duplicates", docs)) == sorted(set(every))
    assert run("packing", docs).groupBy("doc_id").agg(F.sum("length")).count() == 3


@pytest.mark.parametrize("stage", ["near duplicates", "mixing"])
def test_texts_stay_where_they_are_when_rows_are_chosen(spark, stage):
    """With any table too large to be sent whole, the choice of rows still comes to the texts."""
    rng = random.Random(15)
    rows = [(i, prose(rng, 64), "en", "s", 0) for i in range(20)]
    docs = kept(spark.createDataFrame([*rows, (20, rows[0][1], "en", "s", 0)], "doc_id long, text string, lang string, source string, n_chars long"), "test-rows")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        chosen = dict(corpus_pipeline.STAGES)[stage](spark, docs, "")
        plan = chosen._jdf.queryExecution().executedPlan().toString()
        assert chosen.columns == docs.columns and chosen.count() == (20 if stage == "near duplicates" else 21)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert re.search(r"\w+Join", plan)[0] == "BroadcastHashJoin"


def test_rows_are_joined_in_place_by_their_keys(spark):
    rows = tables.with_row_keys(spark.range(0, 100_000, 1, 2), "row", "test-rows")
    found = rows.where("id % 7 != 3").select("row", (F.col("id") % 3).alias("part"))
    joined = tables.joined_in_place(rows, found, "row")
    assert joined.columns == ["id", "row", "part"] and joined.exceptAll(rows.join(found, "row").select(joined.columns)).isEmpty()
    assert joined.count() == found.count()


def test_the_pipeline_leaves_only_stage_outputs(spark, tmp_path, monkeypatch):
    rng = random.Random(14)
    rows = [(i, prose(rng, 300), "en", "s", 0) for i in range(30)]
    spark.createDataFrame([*rows, (30, rows[0][1], "en", "s", 0)], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/in/documents.parquet")
    monkeypatch.setattr(tables, "new_run_dir", lambda spark, name: str(tmp_path / "shared" / f"{name}-{uuid.uuid4().hex}"))
    pieces = corpus_pipeline.run(spark, f"{tmp_path}/in")
    assert pieces.select("doc_id").distinct().count() == 30
    left = sorted(re.sub("-[0-9a-f]{32}$", "", f.name) for f in (tmp_path / "shared").iterdir())
    assert left == sorted(f"pipeline-{name.replace(' ', '-')}" for name, _ in corpus_pipeline.STAGES)


def tables_left(folder):
    return {re.sub("-[0-9a-f]{32}$", "", f.name) for f in folder.iterdir()}


def test_the_passage_search_removes_what_it_has_read(spark, documents, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "new_run_dir", lambda spark, name: str(tmp_path / f"{name}-{uuid.uuid4().hex}"))
    spans = find_repeated_passages(documents)
    assert tables_left(tmp_path) == {"passage-copies"}
    assert not spans.isEmpty()


def test_the_near_duplicate_search_removes_its_first_trees(spark, documents, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "new_run_dir", lambda spark, name: str(tmp_path / f"{name}-{uuid.uuid4().hex}"))
    groups = link_near_duplicates(documents)
    assert "first-descent" in tables_left(tmp_path) and not tables_left(tmp_path) & {"tree-roots", "first-partners"}
    assert groups.count() == documents.count()


def test_the_near_duplicate_search_keeps_neither_sets_nor_trees(spark, documents, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "new_run_dir", lambda spark, name: str(tmp_path / f"{name}-{uuid.uuid4().hex}"))
    groups = link_near_duplicates(documents)
    assert not tables_left(tmp_path) & {"signatures", "whole-sets", "tree-nodes", "family-blocks"}
    assert groups.count() == documents.count()


class CountingTokenizer:
    """A tokenizer that counts the texts it is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_new_words_are_tokenized_together():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_ids = TokenIds(open(path, encoding="utf-8").read())
    token_ids.tokenizer = counting = CountingTokenizer(token_ids.tokenizer)
    text = " ".join(f"é{a}{b}ñ" for a in "abcdefghijklmnop" for b in "abcdefghijklmnop")
    (ids,) = token_ids.of([text])
    assert counting.texts == 1
    assert ids.tolist() == counting.tokenizer.encode(text, add_special_tokens=False).ids
