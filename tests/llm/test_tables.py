"""Mixing, sharding, vector search and page texts."""

import random

from pyspark.sql import functions as F

from starload.llm import mixing, nearest, pages, sharding


def test_mix_meets_its_targets(spark, odd_docs, no_docs):
    draw = random.Random(1)
    rows = [(i, f"s{i % 3}" if i % 10 else None, draw.randint(0, 40)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")
    mixed = mixing.mix(docs, F.col("words"), [5.0, 2.0, 1.0])
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(map(tuple, mixing.mix(docs.repartition(5), F.col("words"), [5.0, 2.0, 1.0]).collect()), key=str)
    by_source = mixed.groupBy("source", "source_size", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most"))
    found = {r["source"]: r for r in by_source.collect()}
    total = sum(r[2] for r in rows)
    assert abs(sum(r.target for r in found.values()) - total) < 1
    for r in found.values():
        assert abs(r.taken - r.target) <= 100 and r.most <= 3 and r.target <= 3 * r.source_size + 1
    # s1 is second in the order of names, s2 third; neither is at its limit.
    assert abs(found["s1"].target / found["s2"].target - 2) < 1e-9
    assert mixing.mix(odd_docs, F.length("text"), [1.0]).count() == 10
    assert mixing.mix(no_docs, F.length("text"), [1.0]).count() == 0


def test_targets_stop_at_the_limit_and_the_rest_is_shared_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000)], "source string, size long")
    found = {r["source"]: r.target for r in mixing.targets(sizes, [5.0, 2.0, 1.0], 3, 1.0).collect()}
    assert found["a"] == 30 and abs(found["b"] - 1980 * 2 / 3) < 1e-6 and abs(found["c"] - 1980 / 3) < 1e-6


def test_shards(spark, no_docs):
    tree = sharding.tree(3, 2, 4)
    place = lambda t: sharding.shard_of(F.col("doc_id"), t)
    rows = spark.range(24_000).withColumnRenamed("id", "doc_id").select("doc_id", place(tree).alias("shard"), place(sharding.grown(tree, 24)).alias("grown"))
    sizes = {r.shard: r["count"] for r in rows.groupBy("shard").count().collect()}
    assert sorted(sizes) == list(range(24)) and all(850 < n < 1150 for n in sizes.values())
    assert rows.where("grown <> shard and grown <> 24").count() == 0
    assert 850 < rows.where("grown = 24").count() < 1070
    slots = sharding.with_slots(rows).groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("d"), F.max("slot").alias("m"), F.min("slot").alias("l"))
    assert slots.where("n <> d or m <> n - 1 or l <> 0").count() == 0
    assert sharding.with_slots(no_docs.withColumn("shard", F.lit(1))).count() == 0


def test_heavier_subtree_draws_rows_only_to_itself(spark):
    shards = [sharding.Node(str(i), shard=i) for i in range(4)]
    heavier = sharding.Node("", (*shards[:3], sharding.Node("3", shard=3, own_weight=2.0)))
    both = spark.range(5000).select(sharding.shard_of(F.col("id"), sharding.Node("", tuple(shards))).alias("a"), sharding.shard_of(F.col("id"), heavier).alias("b"))
    assert both.where("a <> b and b <> 3").count() == 0 and 1850 < both.where("b = 3").count() < 2150


def test_vector_search_equals_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_VECTORS", 300)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 20)
    monkeypatch.setattr(nearest, "LEAF_VECTORS", 16)
    draw = random.Random(2)
    rows = [(i, [draw.randint(-3, 3) for _ in range(4)]) for i in range(1000)]
    odd = [(2000, None), (2001, [1, None, 2, 3])]
    items = spark.createDataFrame(rows + odd, "id long, vector array<long>")
    got = [tuple(r) for r in nearest.largest_products(items, items.where("id % 25 = 0"), 5).orderBy("query_id", "rank").collect()]
    expected = []
    for i, q in rows[::25]:
        scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in rows if j != i)
        expected += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scores[:5])]
    assert got == expected
    assert nearest.largest_products(items.limit(0), items, 5).count() == 0


def test_main_text(spark):
    article = "<article class=post><header><h1>T&amp;t</h1></header><p>One <b>two<br>three<p>Four &lt;5</p><div class='comments'>No</div></article>"
    rows = [
        (1, "http://A.example/1", f"<body><nav><a>Menu</a></nav>{article}<footer>F</footer></body>"),
        (2, "http://a.example/2", None),
        (3, None, "<p>Plain text<script>var a='<p>x</p>'</script>"),
        (4, "x", "<div class=sidebar>S</div>"),
    ]
    # A line that many pages of a site repeat, in an element that does not say what it is.
    rows += [(i, f"http://b.example/{i}", f"<div><div class=x>Join us</div><div class=y>Text number {i}</div></div>") for i in range(10, 60)]
    found = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "T&t\nOne two three\nFour <5"
    assert (found[2], found[3], found[4]) == ("", "Plain text", "")
    assert all(found[i] == f"Text number {i}" for i in range(10, 60))


def test_names_and_repeated_content_are_weighed(spark):
    # Made-up pages: layout names around the article, a title in a header box, and a box that all articles repeat.
    page = (
        '<body class="has-sidebar"><div class="comments-open"><div class="sidebar">Side {0}<article><div class="post-header"><h1>Title {0}</h1></div>'
        '<p>Text {0}</p><div class="box">Join us</div></article></div></div><div class="site-footer">All rights</div><div class="ad">Buy {0}</div></body>'
    )
    rows = [(i, "http://a.example/", page.format(i)) for i in range(30)]
    got = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Title {i}\nText {i}" for i in range(30)}


def test_comments_go_whatever_their_box_is_called(spark):
    # Made-up pages of one site, whose readers' comments differ as much as its articles.
    page = (
        '<div class="page comments-open"><div class="text"><p class="a"">Text {0}</p><p title="x > y">More {0}</p></div>'
        '<div class="user-comments"><p>I liked {0}</p></div><div id="comments-list"><article class="comment-body"><p>Me too {0}</p></article></div></div>'
    )
    rows = [(i, "http://a.example/", page.format(i)) for i in range(40)]
    got = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Text {i}\nMore {i}" for i in range(40)}


def test_broken_pages_take_linear_time():
    for part in ("<a ", "<a b=\"", "<!", "<p x='", "< ", "<a =", "&"):
        text = "".join(t for _, _, t in pages.blocks("<p>Start</p>" + part * (1_000_000 // len(part))))
        assert text.startswith("Start")
