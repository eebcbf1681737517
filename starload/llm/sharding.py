"""Place rows on shards by a tree of weighted hash draws.

The tree has regions, racks and shards. At every node a row draws a number
for each child from a hash of its key and the child's name, and goes down to
the child with the smallest draw. Draws are exponential with the child's
weight as rate, so each child wins in proportion to its weight, and a changed
weight moves rows only into or out of the subtree whose weight changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task numbers, at most about.
ROWS_PER_GROUP = 100_000


@dataclass(frozen=True)
class Node:
    """A region or rack with children, or a shard with its number."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def tree(regions: int, racks: int, shards: int) -> Node:
    """Regions of equal racks of equal shards, numbered from 0."""
    rack = lambda r, k: Node(
        f"{r}/{k}", tuple(Node(f"{r}/{k}/{i}", shard=(r * racks + k) * shards + i) for i in range(shards))
    )
    return Node("", tuple(Node(f"{r}", tuple(rack(r, k) for k in range(racks))) for r in range(regions)))


def grown(root: Node, shard: int, weight: float = 1.0) -> Node:
    """With one more shard, in a region of its own.

    No weight changes but that of the new region, so rows move only into the
    new shard. (A shard added to a region that others share would also draw
    rows to its neighbours, as the region's weight grows.)
    """
    name = f"{len(root.children)}"
    rack = Node(f"{name}/0", (Node(f"{name}/0/0", shard=shard, own_weight=weight),))
    return Node(root.name, (*root.children, Node(name, (rack,))))


def shard_of(key: Column, root: Node) -> Column:
    """The shard of a key; depends on the key and the tree alone. A null key is a key like any other."""
    if not root.children:
        return F.lit(root.shard)
    if len(root.children) == 1:
        return shard_of(key, root.children[0])

    def draw(child: Node) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(child.name)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return -F.ln(uniform) / child.weight

    # Compared as (draw, place), so that the place of the smallest draw is known after one pass.
    nearest = F.array_min(F.array(*[F.struct(draw(c).alias("draw"), F.lit(i).alias("place")) for i, c in enumerate(root.children)]))
    below = [(i, shard_of(key, c)) for i, c in enumerate(root.children)]
    return F.element_at(F.transform(F.array(nearest["place"]), lambda place: _case(place, below)), 1)


def _case(place: Column, choices: list[tuple[int, Column]]) -> Column:
    """The choice of this place; only that one is worked out."""
    (i, first), *rest = choices
    case = F.when(place == i, first)
    for i, choice in rest:
        case = case.when(place == i, choice)
    return case


def with_slots(rows: DataFrame, shard: str = "shard", key: str = "doc_id", total: int | None = None) -> DataFrame:
    """Add ``slot``: the row's number in its shard, from 0 without gaps.

    Shards are numbered in groups of keys whose sizes are added up first, so
    that no task holds a whole shard. Rows with equal keys get different slots.
    """
    groups = max(16, (rows.count() if total is None else total) // ROWS_PER_GROUP)
    grouped = rows.withColumn("__group", F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(groups)))
    before = Window.partitionBy(shard).orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        grouped.groupBy(shard, "__group")
        .count()
        .select(shard, "__group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__first"))
    )
    inside = Window.partitionBy(shard, "__group").orderBy(key)
    return (
        grouped.join(first, [shard, "__group"])
        .withColumn("slot", F.col("__first") + F.row_number().over(inside) - 1)
        .drop("__group", "__first")
    )
