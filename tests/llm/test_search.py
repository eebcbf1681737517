"""Phrases, lexical search and tokenizer files, against plain definitions."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from starload.llm import merges, phrases, search


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_and_texts_equal_those_of_the_tokenizer_library(spark, odd_docs, no_docs, tokenizer_path):
    draw, library = random.Random(3), Tokenizer.from_file(tokenizer_path)
    alphabets = ["ab ", "aeiou", "\n\t '!=-", "éßñ中🙂", " 0123", "theing ", "\x1c\x85 ​", ["<|endoftext|>", "<|endof", " "]]
    texts = ["".join(draw.choice(draw.choice(alphabets)) for _ in range(draw.randrange(50))) for _ in range(3000)] + ["ab" * 40_000]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = merges.read_tokenizer(spark, tokenizer_path)
    for docs in (made, odd_docs):
        rows = merges.decode(merges.encode(docs, tokenizer), tokenizer).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
            assert r.decoded == library.decode(r.ids, skip_special_tokens=False) == (r.text or "")
    assert merges.encode(no_docs, tokenizer).count() == 0


def test_decoding_cut_characters_and_null_ids(spark, tokenizer_path):
    library, tokenizer = Tokenizer.from_file(tokenizer_path), merges.read_tokenizer(spark, tokenizer_path)
    cut = library.encode("中🙂").ids[:-1]
    rows = merges.decode(spark.createDataFrame([(cut,), (None,), ([],)], "ids array<int>"), tokenizer).collect()
    assert [r.decoded for r in rows] == [library.decode(cut), None, ""]


def best(docs, items, k):
    """All documents scored for all items."""
    find = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
    held = {row: (key, Counter(find(lower(text)))) for row, (key, text) in enumerate(docs)}
    held = {row: x for row, x in held.items() if x[1]}
    size = {row: terms.total() for row, (_, terms) in held.items()}
    n, total = len(held), sum(size.values())
    df = Counter(t for _, terms in held.values() for t in terms)
    found = set()
    for item, text in items:
        scores = []
        for row, (key, terms) in held.items():
            length = 75 + 25 * size[row] * n // total
            worth = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 12 * length))
            scores.append((-sum(r * worth(t) for t, r in Counter(find(lower(text))).items() if t in terms), key))
        found |= {(item, i + 1, key, -score) for i, (score, key) in enumerate(sorted(s for s in scores if s[0])[:k])}
    return found


def test_search_equals_scoring_every_document(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(search, "SLICE", 40)
    monkeypatch.setattr(search, "BUNDLE", 5)
    draw = random.Random(5)
    words = [f"w{i}" for i in range(200)] + ["Über", "x-y", "W1"]
    text = lambda n: " ".join(words[min(len(words) - 1, int(draw.paretovariate(0.5)))] for _ in range(n))
    docs = [(i, text(draw.randint(0, 60))) for i in range(300)] + [(1000 + i, "w5 w6 w7") for i in range(30)]
    docs += [(7, "w5 w9"), (7, "w5 w9"), (400, None)]  # rows that repeat a key
    items = [(i, text(draw.randint(0, 12))) for i in range(20)] + [(90, "w5 w5 w6"), (91, None), (92, "unheardof")]
    made = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    asked = spark.createDataFrame(items, "item_id int, text string")
    for shared in (10**6, 0):  # with the items' terms sent to all tasks, and without
        monkeypatch.setattr(search, "SHARED_TERMS", shared)
        assert Counter(map(tuple, search.best_documents(made, asked, k=7).collect())) == Counter(best(docs, items, 7))
    assert search.best_documents(no_docs, asked).count() == search.best_documents(made, asked.limit(0)).count() == 0
    odd = [(r.doc_id, r.text) for r in odd_docs.collect()]
    asked = spark.createDataFrame([("i", "one word7 日本語のテキスト a"), ("j", "B")], "item_id string, text string")
    assert set(map(tuple, search.best_documents(odd_docs, asked).collect())) == best(odd, [tuple(r) for r in asked.collect()], 20)


def test_scores_travel_in_small_rows_and_add_up_within_bounded_memory():
    import tracemalloc

    import numpy as np
    import pyarrow as pa

    items, docs, terms = 60, 3000, 40  # every document holds every term, and so does every item
    lists = {"later": [10**12] * items, "item": np.repeat(np.arange(items), terms), "term": np.tile(np.arange(terms), items), "factor": np.ones(items * terms, int)}
    asked = {"bundle": pa.array([0, 0]), "slice": pa.array([3, 3])} | {c: pa.array([list(x), None], pa.list_(pa.int64())) for c, x in lists.items()}
    carried = {c: pa.array([None, [x]], pa.list_(pa.int64())) for c, x in (("items", 5), ("rows", 7), ("scores", 1))}
    postings = {"row": np.repeat(np.arange(docs), terms), "term": np.tile(np.arange(terms), docs), "times": np.ones(docs * terms, int), "length": np.full(docs * terms, 100)}
    tracemalloc.start()
    found = search._visit(pa.table(asked | carried), pa.table(postings), 20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6  # all 7.2 million contributions at once take 350 MB
    assert max(map(len, found["rows"].to_pylist())) <= 1000 and set(found["slice"].to_pylist()) == {3}
    scores = {(i, r): s for row in found.to_pylist() for i, r, s in zip(row["items"], row["rows"], row["scores"])}
    worth = terms * (10**9 // 2200)
    assert scores == {(i, r): worth + ((i, r) == (5, 7)) for i in range(items) for r in range(docs)}


def phrase_table(docs, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for group, text in docs:
        for run in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall("[^\x20\x09]+", run)
            totals[group or "und"] += len(words)
            counts[group or "und"].update(tuple(words[i : i + k]) for i in range(len(words)) for k in range(1, min(5, len(words) - i) + 1))
    found = set()
    for group, f in counts.items():
        f = {p: a for p, a in f.items() if a >= least}
        inner = {q[i:j] for q, a in f.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and a >= f[q[i:j]]}
        rows = []
        for p in f.keys() - inner:
            if len(p) > 1:
                score, k = min((1000 * f[p] * totals[group] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows = enumerate(sorted(rows)[:top])
        found |= {(group, i + 1, p.decode(), -a, l, r, totals[group], -score) for i, (score, a, p, l, r) in rows}
    return found


@pytest.mark.parametrize("prefix_rows", [10**6, 3])  # subtrees of single words, and of longer prefixes
def test_collocations_equal_counting_all_phrases(spark, odd_docs, no_docs, monkeypatch, prefix_rows):
    monkeypatch.setattr(phrases, "PREFIX_ROWS", prefix_rows)
    monkeypatch.setattr(phrases, "GROUP_ROWS", 2 * prefix_rows)
    draw = random.Random(7)
    words = ["a", "b", "b", "Of", "the", "the", "kind of thing", "über", "one two three four five six", "x.", "y,\t", "\n"]
    docs = [(draw.choice(["en", "de", None, "und"]), " ".join(draw.choices(words, k=draw.randint(0, 40)))) for _ in range(250)] + [("en", None)]
    made = spark.createDataFrame(docs, "lang string, text string").repartition(4)
    got = phrases.collocations(made, least=10, top=50)
    assert Counter(map(tuple, got.collect())) == Counter(phrase_table(docs, 10, 50))
    odd = [(r.lang, r.text) for r in odd_docs.collect()]
    assert set(map(tuple, phrases.collocations(odd_docs, least=1).collect())) == phrase_table(odd, 1, 2000)
    assert phrases.collocations(no_docs).count() == 0
