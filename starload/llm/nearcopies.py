"""Near copies by a chosen-path set similarity join.

A text's set is that of its word shingles. In each of several independent
trees, texts go down by the smallest hashes of their sets under the tree's own
hash functions: two sets take the same branch with a probability equal to
their similarity. A node is split further only while it holds many texts; in
small nodes all texts are compared, first by sketches of their sets, and what
looks similar is confirmed on the full sets. Nodes that stay large hold families
of similar texts; what the first links leave apart in a family is compared by
full sets, block by block. Texts with equal sets are one text to the trees, so
copies cost nothing, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.components import components
from starload.llm.words import Texts, Words, mix, pieces
from starload.llm.work import written
from starload.operators.lookups import sized_broadcast

# Branching steps at which nodes are measured. Unlike texts hardly ever share two steps.
DEPTHS = (2, 4, 6)
# Share of the pairs with a similarity of 0.8 that meet in some node, even if all nodes reach the last depth.
MEETING = 0.9975
TREES = math.ceil(math.log(1 - MEETING) / math.log(1 - 0.8 ** DEPTHS[-1]))
# Trees that find the first links; the others compare only what these leave apart.
FIRST_TREES = 5
# Texts that are compared with each other in one node at most.
NODE_SIZE = 100
# Texts in a block of a family.
BLOCK_SIZE = 200
# Shingles that are counted at once when two blocks are compared.
_COLUMNS = 4096
HASHES = TREES * DEPTHS[-1]
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019)) | np.uint64(1)


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``size`` words in lower case: (offsets, hashes sorted in a text).

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    words = Words.of(texts.lower())
    counts = words.counts(texts)
    first = np.concatenate(([0], np.cumsum(counts)))
    hashes, of = np.zeros(max(0, len(words.hash) - size + 1), np.uint64), words.text[: max(0, len(words.hash) - size + 1)]
    for i in range(size):
        hashes = mix(hashes + words.hash[i : i + len(hashes)])
    whole = of == words.text[size - 1 :] if len(of) else np.zeros(0, bool)
    hashes, of = hashes[whole], of[whole]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.zeros(1, np.uint64)
        for h in words.hash[first[i] : first[i + 1]]:
            value = mix(value + h)
        hashes, of = np.append(hashes, mix(value + np.uint64(counts[i]))), np.append(of, i)
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.ones(len(of), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
    hashes, of = hashes[new], of[new]
    return np.searchsorted(of, np.arange(len(texts) + 1)), hashes


# Columns with a text's node in each tree, one for each depth.
NODES = [f"nodes_{depth}" for depth in DEPTHS]


def _sketches(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Of each text: n_shingles, a digest of its set, its node in each tree at each depth, and a short sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            offsets, hashes = shingle_sets(Texts.of(batch.column(text)), size)
            n = np.diff(offsets)
            full = np.flatnonzero(n)
            lowest = np.zeros((len(n), HASHES), np.uint64)
            digest = np.zeros((len(n), 2), np.uint64)
            if len(full):
                starts = offsets[full]
                for i, factor in enumerate(_FACTORS):
                    lowest[full, i] = np.minimum.reduceat(hashes * factor, starts)
                digest[full] = np.stack([np.add.reduceat(hashes, starts), np.add.reduceat(mix(hashes), starts)], 1)
            path = np.zeros((len(n), TREES), np.uint64) + np.arange(TREES, dtype=np.uint64)
            steps, nodes = lowest.reshape(len(n), TREES, -1), []
            for step in range(DEPTHS[-1]):
                path = mix(path + steps[:, :, step])
                if step + 1 in DEPTHS:
                    nodes.append(path)
            binary = lambda rows: pa.array([r.tobytes() for r in rows], pa.binary())
            by_tree = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).ravel()), TREES).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(n), binary(digest), binary((lowest >> np.uint64(40)).astype(np.uint8)), *map(by_tree, nodes)],
                ["id", "n_shingles", "digest", "sketch", *NODES],
            )

    schema = "id long, n_shingles long, digest binary, sketch binary, " + ", ".join(f"{c} array<long>" for c in NODES)
    return docs.select(F.col(key).cast("long").alias(key), text).mapInArrow(run, schema)


def _nodes(sketches: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Nodes in which at least two texts meet: those of at most NODE_SIZE texts, and those still larger at the last depth.

    Both have tree, node and id; the larger ones also have the node's ``count`` and its smallest id, ``head``.
    """
    rows, found = sketches.select("id", F.posexplode(NODES[0]).alias("tree", "node")), None
    for depth, nodes in enumerate(NODES):
        if depth:  # only what lies in large nodes goes further down
            rows = rows.select("id", "tree").join(sketches.select("id", nodes), "id").select("id", "tree", F.col(nodes)[F.col("tree")].alias("node"))
        held = rows.groupBy("node").agg(F.count("*").alias("count"), F.min("id").alias("head")).where("count > 1")
        rows = written(rows.join(written(held, "node-sizes"), "node"), "nodes")
        small = rows.where(F.col("count") <= NODE_SIZE).select("tree", "node", "id")
        found = small if found is None else found.union(small)
        rows = rows.where(F.col("count") > NODE_SIZE)
        if rows.isEmpty():
            return found, None
    return found, rows.select("tree", "node", "id", "count", "head")


def _parts(large: DataFrame) -> DataFrame:
    """Large nodes parted at random, anew in every tree, for the first links: (tree, node, id)."""
    part = F.pmod(F.xxhash64("id", "node"), F.ceil(F.col("count") / NODE_SIZE))
    return large.select("tree", F.xxhash64("node", part).alias("node"), "id")


def _alike(nodes: DataFrame, least: float, every_pair: bool) -> DataFrame:
    """Pairs (a, b) within nodes whose sketches agree in a share of ``least``, in different parts.

    ``nodes`` has node, id, part and sketch. Not ``every_pair`` is listed at
    first, but the best of each text and all that hold the node together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int]] = []
            for members in batch.column("members").to_pylist():
                ids = [m["id"] for m in members]
                marks = np.frombuffer(b"".join(m["sketch"] for m in members), np.uint8).reshape(len(ids), -1)
                parts = np.array([m["part"] for m in members])
                same = (marks[:, None] == marks[None]).mean(2)
                a, b = np.nonzero(np.triu(same >= least, 1) & (parts[:, None] != parts[None]))
                if not every_pair and len(a) > 3:
                    order = np.argsort(-same[a, b], kind="stable")
                    a, b = _best(a[order].tolist(), b[order].tolist(), len(ids))
                out += [(min(ids[i], ids[j]), max(ids[i], ids[j])) for i, j in zip(a, b)]
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in out], pa.int64()) for i in (0, 1)], ["a", "b"])

    members = nodes.groupBy("node").agg(F.collect_list(F.struct("id", "part", "sketch")).alias("members"))
    return members.where(F.size("members") > 1).select("members").mapInArrow(run, "a long, b long").distinct()


def _best(a: list[int], b: list[int], n: int) -> tuple[list[int], list[int]]:
    """Of pairs in falling order: those that join two groups, and the first two of each member."""
    group, links, kept = list(range(n)), [0] * n, []
    for i, j in zip(a, b):
        gi, gj = group[i], group[j]
        if gi != gj or links[i] < 2 or links[j] < 2:
            kept.append((i, j))
            links[i] += 1
            links[j] += 1
        if gi != gj:
            group = [gi if g == gj else g for g in group]
    return [i for i, _ in kept], [j for _, j in kept]


def _sets(wanted: DataFrame, docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """The full sets of the texts whose keys ``wanted`` has in its column id: (id, set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            offsets, hashes = shingle_sets(Texts.of(batch.column(text)), size)
            sets = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(key), sets], ["id", "set"])

    # The few keys travel to the texts rather than the texts to them.
    wanted = sized_broadcast(wanted.select(F.col("id").alias(key)))
    chosen = docs.select(F.col(key).cast("long").alias(key), text).join(wanted, key, "left_semi")
    return written(chosen.mapInArrow(run, "id long, set array<long>"), "shingle-sets")


def _confirmed(pairs: DataFrame, docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    ids = written(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared")
    sets = _sets(ids, docs, key, text, size)
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def _common(offsets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """How many members each two of the sets have in common; the hashes of set i lie from offsets[i] to offsets[i + 1]."""
    of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    _, column, held = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = held > 1
    of, column = of[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    of, column = of[order], column[order]
    common = np.zeros((len(offsets) - 1,) * 2, np.int64)
    for first in range(0, int(shared.sum()), _COLUMNS):
        own = slice(*np.searchsorted(column, (first, first + _COLUMNS)))
        has = np.zeros((len(common), _COLUMNS), np.float32)
        has[of[own], column[own] - first] = 1
        common += (has @ has.T).astype(np.int64)
    return common


def _blocks(large: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of blocks that together hold every two texts of a family in different parts: (family, x, y, id, part).

    A family is what large nodes join. Its largest part needs no comparison
    within itself, so only the blocks of the other texts, which come first,
    meet all blocks.
    """
    families = components(large.select(F.col("head").alias("a"), F.col("id").alias("b"))).withColumnRenamed("component", "family")
    texts = families.join(groups, "id", "left").select("id", "family", F.coalesce("component", "id").alias("part"))
    texts = written(texts, "families")
    sizes = texts.groupBy("family", "part").count().groupBy("family")
    sizes = sizes.agg(F.max(F.struct("count", "part")).alias("main"), F.sum("count").alias("n")).where("n > main.count")
    blocks = lambda n: F.ceil(n / BLOCK_SIZE)
    sizes = sizes.select("family", F.col("main.part").alias("main"), blocks(F.col("main.count")).alias("mains"), blocks(F.col("n") - F.col("main.count")).alias("others"))
    texts = texts.join(written(sizes, "family-sizes"), "family")
    is_main, number = F.col("part") == F.col("main"), F.xxhash64("id")
    texts = texts.withColumn("own", F.when(is_main, F.col("others") + F.pmod(number, "mains")).otherwise(F.pmod(number, "others")))
    met = F.sequence(F.lit(0), F.when(is_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1)
    texts = texts.select("family", "id", "part", "own", F.explode(met).alias("other"))
    return texts.select("family", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "id", "part")


def _family_links(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join what similar texts in different parts join, for each pair of blocks."""

    def run(members: pa.Table) -> pa.Table:
        ids, parts = (members.column(c).to_numpy() for c in ("id", "part"))
        own = members.column("set").combine_chunks()
        sizes = pc.list_value_length(own).to_numpy(zero_copy_only=False).astype(np.int64)
        common = _common(np.concatenate(([0], np.cumsum(sizes))), own.flatten().to_numpy())
        linked = (100 * common >= percent * (sizes[:, None] + sizes - common)) & (parts[:, None] != parts)
        np.fill_diagonal(linked, True)
        lowest, before = np.arange(len(ids)), None
        while before is None or (lowest != before).any():
            before, lowest = lowest, np.where(linked, lowest, len(ids)).min(1)
        joined = lowest != np.arange(len(ids))
        return pa.table({"a": ids[lowest[joined]], "b": ids[joined]})

    return blocks.join(sets, "id").groupBy("family", "x", "y").applyInArrow(run, "a long, b long")


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts linked by similarity: (key, n_shingles, component_id, kept).

    Two texts are linked if their sets of shingles of ``size`` words have at
    least ``percent`` hundredths of their union in common. ``component_id`` is the smallest
    key that a text reaches over links; the text with that key is ``kept``. Texts
    without words, empty or null, are linked with nothing. A pair with a
    similarity of 0.8 is compared with a probability of at least MEETING, more
    similar ones with a higher and less similar ones with a lower one. Keys are integers;
    rows that repeat a key are copies of one document if their texts are
    equal. Other columns are ignored.
    """
    sketches = written(_sketches(docs, key, text, size), "sketches")
    with_words = sketches.where("n_shingles > 0")
    first = written(with_words.groupBy("digest", "n_shingles").agg(F.min("id").alias("first")), "distinct-sets")
    alone = with_words.join(first.select(F.col("first").alias("id")), "id", "left_semi")
    small, large = _nodes(alone)
    small = written(small, "small-nodes")
    marks = alone.select("id", "sketch")
    least = percent / 100 - 0.18  # five standard errors of the sketch

    def in_parts(nodes: DataFrame, groups: DataFrame) -> DataFrame:
        """Members of nodes that groups do not join yet, with their group."""
        members = nodes.join(groups, "id", "left").withColumn("part", F.coalesce("component", "id")).drop("component")
        split = members.groupBy("node").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least <> most")
        return members.join(split.select("node"), "node", "left_semi").join(marks, "id")

    nodes = small if large is None else small.union(_parts(large))
    members = nodes.where(F.col("tree") < FIRST_TREES).join(marks, "id").withColumn("part", F.col("id"))
    tried = written(_alike(members, least, every_pair=False), "pairs")
    links = written(_confirmed(tried, docs, key, text, size, percent), "links")
    groups = components(links)
    # What may still link two groups: all other pairs across them, in every tree.
    members = in_parts(small, groups)
    rest = written(_alike(members, least, every_pair=True).join(tried, ["a", "b"], "left_anti"), "pairs")
    more = None if rest.isEmpty() else written(_confirmed(rest, docs, key, text, size, percent), "links")
    links = links if more is None else links.union(more)
    if large is not None:
        blocks = written(_blocks(large, groups), "family-blocks")
        sets = _sets(blocks.select("id").distinct(), docs, key, text, size)
        more = written(_family_links(blocks, sets, percent), "family-links")
        links = links.union(more)
    if more is not None and not more.isEmpty():
        groups = components(links)

    found = written(
        first.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
            "digest", "n_shingles", F.coalesce("component", "first").alias("component_id")
        ),
        "components",
    )
    by_set = sketches.select("id", "digest", "n_shingles").join(found, ["digest", "n_shingles"], "left")
    return by_set.select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(False)))
