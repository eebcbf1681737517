"""Encoding, statistics, scores and copies of texts, against plain definitions."""

import itertools
import math
import os
import random
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from starload.llm import bpe, language_model, nearcopies, passages, perplexity, rules, word_order

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def ranks(spark):
    return bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def tokenizer(ranks):
    ids = {token.encode("latin-1"): i for token, i in bpe.Vocabulary(ranks).ids.items()}
    return tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ids, special_tokens={})


def test_encoding_equals_the_tokenizer_library(ranks, tokenizer):
    vocabulary, draw = bpe.Vocabulary(ranks), random.Random(3)
    alphabets = ["ab ", "aeiou", "\n\t '!=-", "éßñ中🙂", " 0123", "theing "]
    for _ in range(1500):
        text = "".join(draw.choice(draw.choice(alphabets)) for _ in range(draw.randrange(50)))
        assert vocabulary.encode(text) == tokenizer.encode_ordinary(text)


def test_encoding_and_decoding_whole_documents(odd_docs, no_docs, ranks, tokenizer):
    rows = bpe.decode(bpe.encode(odd_docs, ranks), ranks).collect()
    assert len(rows) == 10
    for r in rows:
        assert r.ids == tokenizer.encode_ordinary(r.text or "") and r.decoded == (r.text or "").encode()
    assert bpe.encode(no_docs, ranks).count() == 0


def test_text_measures_follow_their_definitions(odd_docs, no_docs):
    for r in perplexity.judge(odd_docs).join(odd_docs.select("doc_id", "text"), "doc_id").collect():
        text = r.text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(zip(*(words[i:] for i in range(5))))
        again = {i + j for i, w in enumerate(zip(*(words[i:] for i in range(5)))) if windows[w] > 1 for j in range(5)}
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))
    assert perplexity.judge(no_docs).count() == 0


def test_perplexity_band_rejects_what_is_not_the_language(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("aeinrst") for _ in range(draw.randint(2, 6)))
    spoken = [word() for _ in range(50)]
    texts = [" ".join(draw.choices(spoken, k=120)) for _ in range(200)]
    texts.append(" ".join(word() for _ in range(120)))  # made up of the same letters, but in no language
    rows = perplexity.judge(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")).collect()
    assert [r.doc_id for r in rows if not r.kept] == [200]


def test_trigram_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([("en", "the cat sat on the mat and the rat ran")], "lang string, text string")
    model = perplexity.TrigramModel.of(perplexity.count_trigrams(docs).toArrow())
    import numpy as np

    for before in (b"th", b"zz"):
        grams = (before[0] << 16) | (before[1] << 8) | np.arange(256)
        assert abs(np.exp2(model.log2(np.zeros(256, int), grams).astype(float)).sum() - 1) < 1e-4


def test_texts_with_shuffled_words_are_rejected(spark):
    draw = random.Random(8)
    words = [f"{a}{b}" for a in "bdfgklmnprstvwz" for b in ("a", "en", "ir", "ost", "u", "el", "ong")]
    follow = {w: draw.sample(words, 6) for w in words}  # in this made-up language six words can follow each

    def text():
        out = [draw.choice(words)]
        while len(out) < 200:
            out.append(draw.choice(follow[out[-1]]))
        return out

    real = [text() for _ in range(300)]
    mixed = [draw.sample(t, len(t)) for t in real[:20]]
    rows = [(i, " ".join(t), "en") for i, t in enumerate(real + mixed)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in perplexity.judge(docs).collect() if r.kept}
    assert len(kept & set(range(300))) >= 294 and not kept & set(range(300, 320))


def test_word_pair_probabilities_sum_to_one(spark, odd_docs, no_docs):
    texts = ["the cat sat on the mat and the rat sat on the cat", "the cat and the rat sat", None, "a rat"]
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")
    for model, size in ((word_order.learn(docs), 8), (word_order.learn(odd_docs), None), (word_order.learn(no_docs), 0)):
        rows = model.collect()
        alone = {r.word: r.alone for r in rows}
        assert size in (None, len(alone))  # every word is one of its own, also if it occurs once
        after = {}
        for r in rows:
            after.setdefault(r.before, (r.free, {}))[1][r.word] = r.alone * 2**r.bits
        everything = sum(alone.values())
        for free, seen in after.values():
            unseen = everything - sum(alone[w] for w in seen)
            assert abs(sum(seen.values()) + free * unseen - 1) < 1e-4


def test_rare_word_pairs_count_like_frequent_ones(spark, odd_docs, monkeypatch):
    draw = random.Random(4)
    texts = [" ".join(f"w{int(draw.paretovariate(0.7))}" for _ in range(draw.randrange(80))) for _ in range(120)]
    docs = spark.createDataFrame([(i % 100, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    for each, told in ((docs, True), (odd_docs, False)):  # no pair of the odd ones occurs twice
        found = []
        for pairs in (1 << 21, 50, 1):  # all pairs are sent to the tasks, some, and none
            monkeypatch.setattr(word_order, "PAIRS", pairs)
            rows = perplexity.judge(each).select("doc_id", "n_words", "order_bits", "kept").collect()
            found.append(sorted((r.doc_id, r.n_words, round(r.order_bits or 0, 4), r.kept) for r in rows))
        assert found[0] == found[1] == found[2] and any(x[2] for x in found[0]) == told


def brute_components(texts, size, percent):
    sets = {}
    for key, text in texts.items():
        words = WORD.findall(lower(text))
        sets[key] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    found = {k: k for k in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and found[a] != found[b]:
            low, high = sorted((found[a], found[b]))
            found = {k: low if v == high else v for k, v in found.items()}
    return {k: (len(sets[k]), v) for k, v in found.items()}


def test_near_copies_equal_comparing_all_pairs(spark, odd_docs, no_docs):
    draw, texts = random.Random(7), []
    for _ in range(25):
        words = [f"w{draw.randrange(3000)}" for _ in range(draw.randint(5, 120))]
        for _ in range(draw.randint(1, 6)):
            copy = [f"n{draw.randrange(9999)}" if draw.random() < 0.04 else w for w in words]
            texts.append(" ".join(copy))
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for docs in (made, odd_docs):
        expected = brute_components({r.doc_id: r.text for r in docs.collect()}, 2, 80)
        got = nearcopies.near_copies(docs, size=2).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert nearcopies.near_copies(no_docs).count() == 0


def test_large_group_of_near_copies_stays_connected(spark):
    draw = random.Random(9)
    words = [f"w{i}" for i in range(150)]
    texts = [" ".join(f"n{draw.randrange(10**6)}" if draw.random() < 0.01 else w for w in words) for _ in range(400)]
    groups = nearcopies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=2)
    assert groups.select("component_id").distinct().count() == 1


def test_pairs_in_a_large_family_of_similar_texts_are_found(spark):
    # Any two texts are alike by 0.75, texts 2i and 2i + 1 by 0.8 for the first 200.
    template = " ".join(f"t{i}" for i in range(120))
    own = lambda i, n: " ".join(f"x{i}n{j}" for j in range(n))
    texts = [f"{template} {own(i, 14)} {own(f'both{i // 2}', 6)}" if i < 200 else f"{template} {own(i, 20)}" for i in range(1000)]
    groups = nearcopies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=1)
    assert {r.doc_id: r.component_id for r in groups.collect()} == {i: i - i % 2 if i < 200 else i for i in range(1000)}


def test_repeated_passage_is_cut_from_the_later_text_only(spark, odd_docs, no_docs):
    draw = random.Random(11)
    text = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    passage, phrase = text(60), text(6)
    texts = [f"{text(100)} {passage} {text(50)}", f"{text(37)} {passage}\n{text(80)}", f"{text(90)} {phrase}", f"{phrase} {text(70)}"]
    got = {r.doc_id: r for r in passages.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i].text == texts[i] for i in range(4)] == [True, False, True, True]
    left = got[1].text.split()
    assert len(left) + got[1].removed_words == len(texts[1].split()) and len(set(left) & set(passage.split())) < 30
    assert set(texts[1].split()) - set(passage.split()) <= set(left)
    odd = passages.remove_repeats(odd_docs)
    assert odd.columns == [*odd_docs.columns, "removed_words"] and odd.count() == 10
    assert passages.remove_repeats(no_docs).count() == 0


def test_repeated_passages_without_spaces_are_cut(spark):
    draw = random.Random(12)
    for first, last in ((0x4E00, 0x9FA5), (0x3041, 0x3096), (0x0E01, 0x0E2E)):  # Chinese, Japanese, Thai: made-up texts
        text = lambda n: "".join(chr(draw.randint(first, last)) for _ in range(n))
        passage = text(400)
        texts = [f"{text(200)}{passage}{text(100)}", f"{text(150)}{passage}{text(300)}", text(500)]
        got = {r.doc_id: r.text for r in passages.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
        assert (got[0], got[2]) == (texts[0], texts[2])
        assert got[1].startswith(texts[1][:150]) and got[1].endswith(texts[1][550:]) and len(got[1]) < 510


def test_language_scores(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(language_model, "PART", 5000)  # so that there are several learners
    monkeypatch.setattr(language_model, "HELD_WORDS", 100)  # so that some counts are joined
    draw = random.Random(13)
    speech = {"a": [f"a{i}" for i in range(40)], "b": [f"b{i}" for i in range(40)]}
    texts = [" ".join(draw.choices(speech[draw.choice("ab")], k=60)) + f" Rare{i % 90}" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens = {i: [*lower(t).split(), None] for i, t in enumerate(texts)}
    counts = Counter(t for i, ts in tokens.items() if i % 5 for t in ts)
    total = sum(counts.values())
    rows = language_model.score(docs, F.col("doc_id") % 5 != 0).collect()
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(base)
    unseen = [r for r in rows if r.doc_id % 5 == 0]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert language_model.score(odd_docs, F.lit(True)).count() == 10
    assert language_model.score(no_docs, F.lit(True)).count() == 0


def test_language_model_learns_from_every_triple():
    import numpy as np

    shares = np.full(language_model.CLASSES, 1 / language_model.CLASSES)
    start = language_model.LogBilinear.start(shares)
    triples = np.arange(0, 3000, 3)  # each of a different last class or context; one holds most of the counts
    learned = start.learn(triples, np.where(triples == 300, 100_000, 1), shares, 0)
    touched = np.abs(learned.target - start.target).sum(1) > 0
    assert touched[np.unique(triples % language_model.CLASSES)].all()
    both = learned.log10(np.array([0, 5]), np.array([1, 255]))
    assert np.allclose((10.0 ** both).sum(1), 1, atol=1e-4)


def test_rules_tell_shouting_from_prose(spark, odd_docs, no_docs):
    draw = random.Random(17)
    word = lambda: "".join(draw.choice("aeinrst") for _ in range(draw.randint(2, 7)))
    rows = []
    for i in range(600):
        text = " ".join(word() for _ in range(draw.randint(5, 60))) + "."
        rows.append((i, text if i % 3 else text.upper().replace(" ", "!! "), int(i % 3 > 0)))
    docs = rules.with_statistics(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    model = rules.fit(docs.where("doc_id % 4 <> 2"))
    right = docs.where("doc_id % 4 = 2").select(((model.score() >= 0.5) == (F.col("label") == 1)).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.97 and len(model.weights) < 60
    assert rules.with_statistics(odd_docs).select(model.score().alias("s")).where("s between 0 and 1").count() == 10
    constant = rules.fit(rules.with_statistics(no_docs).withColumn("label", F.lit(1)))
    assert constant.weights == {}
