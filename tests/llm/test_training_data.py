"""The training-data operators against brute force, on rows made up here:
odd ones (null, empty, repeated, very long) and copies included."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from hydrolens.llm import chat, imatch, language, mixing, nearest, packing, passages, quality, simhash, urls
from hydrolens.llm.batches import ready

DOCS = "doc_id long, text string, lang string, source string, component_id string"
WORDS = {
    "en": "the of and river meter water reading house street morning company report".split(),
    "fr": "le la et rivière compteur eau lecture maison rue matin société rapport".split(),
}


def made_up_docs() -> list[tuple]:
    """Invented texts: copies, near copies, a shared passage, and odd rows."""
    pick = random.Random(5)
    prose = lambda lang, n: " ".join(pick.choice(WORDS[lang]) + pick.choice(["", "s", "ly"]) for _ in range(n))
    passage = prose("en", 50)
    texts = [(prose("en" if i % 2 else "fr", 20 + 7 * i), "fr" if i % 2 == 0 else "en") for i in range(24)]
    texts += [(prose("en", 30) + "\n" + passage + " " + prose("en", 10 + i), "en") for i in range(4)]
    texts += [texts[9], texts[9], (texts[20][0] + " end", "fr"), (prose("en", 6000), "en")]
    texts += [("river meter " * 40, "en"), (None, None), ("", "en"), ("", None), (" \n", "fr"), ("12 !!", None), ("The", "en")]
    return [(i, t, lang, f"src{i % 3}", "x") for i, (t, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return ready(spark).createDataFrame(made_up_docs(), DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return ready(spark).createDataFrame([], DOCS)


def test_near_duplicates_match_all_pairs(docs, empty):
    prints = {r[0]: 0 for r in made_up_docs()}
    for i, text, *_ in made_up_docs():
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("radius", [1, 3, 5])
def test_bit_sliced_pairs(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 2**63, 6, np.uint64)
    prints = base[rng.integers(0, 6, 200)] ^ (np.uint64(1) << rng.integers(0, 64, 200).astype(np.uint64))
    group = np.sort(rng.integers(0, 3, 200))
    got = {(int(i), int(j)) for a, b in simhash.near_pairs(prints, group, radius) for i, j in zip(a, b)}
    assert got == {
        (i, j) for i in range(200) for j in range(i + 1, 200)
        if group[i] == group[j] and (int(prints[i]) ^ int(prints[j])).bit_count() <= radius
    }


def test_components_of_long_chains(spark):
    links = [(i + 1, i) for i in range(40) if i != 20] + [(100, 7)]
    got = dict(simhash.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 if i <= 20 or i == 100 else 21 for i in [*range(1, 21), *range(22, 41), 100]}


@pytest.mark.parametrize("hot", [passages.HOT, 1])
def test_repeated_passages_match_counted_windows(docs, empty, monkeypatch, hot):
    monkeypatch.setattr(passages, "HOT", hot)
    docs = docs.withColumns({"_text": F.lit(1), "_copies": F.lit(9), "_starts": F.lit("x"), "_key": F.lit(2)})
    words = {i: (t or "").encode().split() for i, t, *_ in made_up_docs()}
    seen = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    want = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        want[i] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    out = passages.without_repeats(docs)
    assert out.columns == docs.columns + ["repeats"]
    assert {r.doc_id: tuple(r.repeats) for r in out.collect()} == want
    assert any(0 < n < total for total, n, _ in want.values())
    assert passages.without_repeats(empty).count() == 0


@pytest.mark.parametrize("hot", [passages.HOT, 1])
def test_repeated_passages_of_texts_with_shared_or_missing_ids(spark, monkeypatch, hot):
    """Made-up texts: passages shared by rows that ids can't tell apart."""
    monkeypatch.setattr(passages, "HOT", hot)
    pick = random.Random(6)
    prose = lambda n: " ".join(f"{pick.choice(WORDS['en'])}{pick.randrange(999)}" for _ in range(n))
    one, two, three, copy = prose(45), prose(50), prose(40), prose(70)
    texts = [
        (None, prose(20) + " " + one), (None, one + " " + prose(90)), (None, prose(60)), (1, prose(300) + " " + two),
        (1, two + " " + prose(5)), (1, prose(80)), (None, copy), (None, copy), (2**60 + 1, copy[:400] + " " + three), (2**60 + 3, three),
    ]
    words = [t.encode().split() for _, t in texts]
    seen = Counter(tuple(w[k:k + 35]) for w in words for k in range(len(w) - 34))
    want = Counter()
    for (i, _), w in zip(texts, words):
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        want[i, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()] += 1
    out = passages.without_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, *r.repeats) for r in out) == want


def test_packing_round_trip(docs, empty):
    text = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    tokenizer = Tokenizer.from_str(text)
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t, *_ in made_up_docs()}
    rows = packing.pack(docs, text, 256).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == {
        (i, at // 256): (at, len(x[at:at + 256]), zlib.crc32(x[at:at + 256].tobytes()))
        for i, x in ids.items() for at in range(0, len(x), 256)
    }
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 256
    assert len(ends) <= -(-sum(map(len, ids.values())) // 256) + 1
    assert packing.pack(empty, text).count() == 0


@pytest.mark.parametrize("word", ["It's", "Ünïted,", "İstanbul", "ΣΑΣ", "a1b", "x²", "(the)...", "Å", "don't!?", "中文"])
def test_word_ids_are_the_tokenizers(word):
    text = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    words = packing.WordEncoder(text)
    assert np.frombuffer(words.encode(word), "<u4").tolist() == words.tokenizer.encode(word, add_special_tokens=False).ids


def test_plan_fills_sequences():
    rng = np.random.default_rng(3)
    lengths = Counter(rng.integers(1, 129, 50_000).tolist())
    plan = packing.plan(lengths, 128)
    placed = (plan["copies"] * plan["each"]).groupby(plan["length"]).sum()
    assert placed.to_dict() == dict(lengths)
    sequences = (plan["first_sequence"] + plan["copies"]).max()
    assert sequences <= 1.005 * sum(k * n for k, n in lengths.items()) / 128 + 1


def test_nearest_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((600, 64))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 64), (1002, [float("nan")] * 64), (1003, [None] * 64), (1004, [1.0, 2.0]), (None, [1.0] * 64), (1005, [])]
    table = ready(spark).createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest.nearest(table.where("vec_id % 20 = 0"), table).collect()
    found = 0
    for q in range(0, 600, 20):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 21))
        assert np.allclose([r.score for r in mine], score[[r.vec_id for r in mine]], rtol=1e-12)
        found += len({r.vec_id for r in mine} & set(np.argsort(-score)[:20].tolist()))
    assert found >= 0.9 * 600
    assert {r.query_id for r in got} == set(range(0, 600, 20))
    assert nearest.nearest(table.limit(0), table).count() == 0


def test_nearest_keeps_measured_copies():
    rng = np.random.default_rng(1)
    queries, vector = rng.standard_normal((1000, 64)), rng.standard_normal(64)
    got = nearest.search(np.arange(1000), queries, np.arange(2000, 2025), np.tile(vector, (25, 1)), 20)
    assert got.groupby("query_id").size().tolist() == [20] * 1000
    assert np.allclose(got["score"], np.repeat(queries @ vector, 20))


def test_rare_language_keeps_its_words(spark):
    """Made-up texts: one language has a hundred thousand times the words of the other."""
    rows = [(" ".join(WORDS["en"]) + " ", "en", 150_000), (" ".join(WORDS["fr"]), "fr", 1)]
    docs = spark.createDataFrame([(t * n, lang) for t, lang, n in rows], "text string, lang string")
    model = language.learn(docs)
    assert {r.part for r in model.where("lang = 'fr' AND size = 0").collect()} == set(WORDS["fr"])
    unseen = spark.createDataFrame([("rivières maisons sociétés",), ("rivers houses companies",)], "text string")
    assert [r.language.lang for r in language.identify(unseen, model).collect()] == ["fr", "en"]


def test_language_held_out(docs, empty):
    model = language.learn(docs.where("doc_id % 3 != 1"))
    rows = language.identify(docs, model).collect()
    assert all(r.language.lang == r.lang for r in rows if r.doc_id < 32 and r.doc_id % 3 == 1)
    assert {r.doc_id for r in rows if r.language.lang == "und"} == {33, 34, 35, 36, 37}
    assert all(0 <= r.language.score <= 1 for r in rows)
    assert {r.language.lang for r in language.identify(docs, language.learn(empty)).collect()} == {"und"}


def test_fingerprints_tell_edits_from_other_texts(spark, docs, empty):
    names = [f"term{i}" for i in range(3000)]
    pick = random.Random(2)
    texts = [pick.sample(names, 200) for _ in range(60)]
    rows = [(i, " ".join(t), " ".join(t[:100] + texts[i - 1][:100]), " ".join(texts[i - 1])) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")
    columns = {"text": "a", "edited": "b", "other": "c"}
    out = imatch.fingerprints(table, imatch.lexicon(table), columns)
    near = out.select(F.avg(imatch.likeness("a", "b")), F.avg(imatch.likeness("a", "c")), F.min(imatch.likeness("a", "a"))).first()
    assert near[0] > 3 * near[1] and near[2] == 1.0
    prints = {r.doc_id: r.p for r in imatch.fingerprints(docs, imatch.lexicon(docs), {"text": "p"}).collect()}
    assert prints[9] == prints[28] and prints[33] == prints[34] and prints[9] != prints[10]
    assert imatch.fingerprints(empty, imatch.lexicon(empty), {"text": "p"}).count() == 0


def test_quality_learns_symbol_noise(spark):
    pick = random.Random(4)
    noise = lambda w: w + pick.choice(["***", "$$$", "&&&"])
    text = lambda bad: " ".join((noise(w) if bad else w) for w in pick.choices(WORDS["en"], k=pick.randint(20, 200)))
    rows = quality.with_statistics(ready(spark).createDataFrame(
        [(i, text(i % 4 == 0), int(i % 4 != 0)) for i in range(400)], "doc_id long, text string, label int"
    )).withColumn("label", (F.col("doc_id") % 4 != 0).cast("int"))
    scored = quality.score(rows.where("doc_id >= 300"), quality.fit(rows.where("doc_id < 300")))
    assert scored.where((F.col("score") >= quality.GOOD) != (F.col("label") == 1)).count() == 0
    odd = quality.with_statistics(spark.createDataFrame([(1, None), (2, ""), (3, "x" * 500_000)], "doc_id long, text string"))
    assert [r.score for r in quality.score(odd, quality.fit(rows.limit(0))).collect()] == [0.5] * 3


def test_budgets_go_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("a", "x", "1", 10), ("a", "x", "2", 1000), ("a", "y", "3", 1000), ("b", "x", "4", 1000), ("b", None, "5", 0)],
        "domain string, lang string, source string, offer long",
    )
    got = {r.path.source: r.budget for r in mixing.budgets(leaves, 400, {}).collect()}
    assert got == {"1": 10, "2": 90, "3": 100, "4": 200, "5": 0}
    got = {r.path.source: r.budget for r in mixing.budgets(leaves, 2400, {"domain": {"a": 3.0}}).collect()}
    assert got == {"1": 10, "2": 890, "3": 900, "4": 600, "5": 0}


def test_mix_takes_exact_prefixes(docs, empty):
    table = docs.withColumn("domain", F.lit("all"))
    rows = mixing.mix(table, {"source": {"src1": 5.0}}, budget=9000, epochs=3).collect()
    assert sum(r.taken for r in rows) in range(8990, 9001)
    assert all(0 <= r.taken <= r.tokens for r in rows)
    assert max(Counter((r.doc_id, r.epoch) for r in rows).values()) == 1
    assert max(r.epoch for r in rows) <= 2
    assert mixing.mix(empty.withColumn("domain", F.lit("all")), {}).count() == 0


def test_every_speaker_becomes_the_assistant(spark):
    # Invented chat turns.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (1, 3, "ann", "Bye"),
             (2, None, None, "Alone"), (None, 0, "ann", "lost"), (3, 0, "system", "Nobody")]
    rows = {(r.conv_id, r.speaker): r for r in chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(rows) == {(1, "ann"), (1, "bob"), (2, "unknown")}
    ann = rows[1, "ann"]
    assert ann.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=bob\n<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert [ann.text[m.start:m.end] for m in ann.mask] == ["Hi<|im_end|>\n", "Bye<|im_end|>\n"]


def test_long_dialogues_stay_whole(spark):
    """Invented dialogue of 130 turns with an extra column, and a table without turns."""
    turns = [(1, 0, "system", "Be kind.", "x")] + [(1, i, "ann" if i % 2 else "bob", f"Turn {i}", "x") for i in range(1, 131)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, message string")
    views = {r.speaker: r for r in chat.perspectives(table).collect()}
    assert set(views) == {"ann", "bob"}
    for speaker, view in views.items():
        name = {"system": "system", speaker: "assistant"}
        said = [f"<|im_start|>{name.get(role, f'user name={role}')}\n{text}<|im_end|>\n" for _, _, role, text, _ in turns]
        assert view.text == "".join(said)
        assert [view.text[m.start:m.end] for m in view.mask] == [f"{t[3]}<|im_end|>\n" for t in turns if t[2] == speaker]
    assert [r.part for r in chat.perspectives(table, span=64).where("speaker = 'ann'").orderBy("part").collect()] == [0, 1, 2]
    assert chat.perspectives(table.limit(0)).count() == 0


def test_longest_rule_wins(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
    urls_and_rules = {
        "http://a.example.com/en/1?x#y": "example.com/en/", "https://WWW.Example.com/en/": "www.example.com/en/",
        "http://x.www.example.com/en/2": "www.example.com/en/", "http://notexample.com/en/": "com/", "http://example.com/fr": "com/",
        "http://net/es/": "net/es/", "http://a.net/fr/": None, "http://com": None, None: None, "no scheme.com/en/": None,
        "http://example-b.com/en/": "com/", "://b.com/": "com/",
    }
    pages = spark.createDataFrame(list(enumerate(urls_and_rules)) * 2, "page_id long, url string")
    got = urls.judge(pages, rules).collect()
    assert len(got) == len(urls_and_rules) * 2
    assert {r.page_id: r.rule for r in got} == dict(enumerate(urls_and_rules.values()))
    assert {r.verdict for r in got if r.rule in ("example.com/en/", "net/es/")} == {"block"}
    assert {r.host for r in got if r.page_id == 1} == {"www.example.com"}
    assert urls.judge(pages.limit(0), rules).count() == 0


def test_pipeline_stages_with_repeated_or_missing_ids(spark):
    """Made-up rows: one row of each group stays, and the mix takes rows of one id equally often."""
    rows = [
        (1, "one two three four", "en", "src1", 18), (1, "one two three four", "en", "src1", 18),
        (2, "One two three four", "en", "src1", 18), (None, "a quite different text here", "en", None, 27),
        (4, None, None, "src9", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    ids = [r.doc_id for r in corpus_pipeline.one_per_group(spark, docs, "").collect()]
    assert sorted(ids, key=str) == [1, 4, None]
    counts = Counter(r.doc_id for r in corpus_pipeline.mixed_sources(spark, docs.where("lang = 'en'"), "").collect())
    # The source's 12 words get 13 by weight: an epoch, and one row a second time.
    assert (counts[1], counts[2]) in {(2, 2), (4, 1)} and counts[None] == 1


def test_one_copy_of_repeated_rows_leaves_the_passage_stage(spark):
    """Made-up texts of over 35 words, repeated with equal, different and missing ids."""
    pick = random.Random(8)
    same, other, lone, nameless = (" ".join(f"{pick.choice(WORDS['en'])}{pick.randrange(999)}" for _ in range(60)) for _ in range(4))
    rows = [(7, same), (7, same), (3, other), (None, other), (9, other), (3, lone), (None, nameless), (None, nameless)]
    docs = spark.createDataFrame([(i, t, "en", "src1", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.one_per_group(spark, docs, "")
    left = corpus_pipeline.without_repeated_passages(spark, kept, "").collect()
    assert Counter((r.doc_id, r.text) for r in left) == Counter([(7, same), (3, other), (3, lone), (None, nameless)])


def test_signs_that_are_no_letters_have_no_language(docs, spark):
    model = language.learn(docs)
    odd = spark.createDataFrame([("½",), ("² Ⅷ ①",), ("½ the river",)], "text string")
    assert [r.language.lang for r in language.identify(odd, model).collect()] == [language.UNKNOWN, language.UNKNOWN, "en"]


def test_equal_vectors_are_found_by_smallest_id():
    """25 copies of the nearest vector among made-up others: the 20 smallest ids count."""
    made = np.random.default_rng(4)
    vectors = made.normal(size=(600, 64))
    for query in made.normal(size=(40, 64)):
        vectors[100:125] = 0.35 * query + made.normal(size=64)
        found = nearest.search(np.array([-1]), query[None], np.arange(600), vectors, 20)
        exact = np.lexsort((np.arange(600), -(vectors * query).sum(axis=1)))[:20]
        assert found["vec_id"].tolist() == exact.tolist()
