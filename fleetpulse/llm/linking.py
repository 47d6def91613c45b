"""Groups of linked rows: from posts under shared keys to connected components.

Near copies come in groups of any size, and every member shares keys with every
other, so listing all pairs would grow with the square of the largest group.
``linked_groups`` needs only enough pairs to decide who belongs together:

1. Under each key, every member is compared with one hub, the member most like
   the rest. Confirmed links are joined into components.
2. What is left to decide are pairs under a key whose members are still in
   different components. Only those are compared, so the members of a large
   group that already hang together cost nothing more.

Every pair that shares a key is thus either compared or already connected, and
the components are the same as if all pairs had been compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (the smallest id connected with it) for every id in ``links`` (a, b), roots left out.

    Alternates two steps until nothing changes: link the larger neighbours of
    every id to its smallest neighbour, then link the smaller ones. Ids that are
    not in any link are not listed.
    """
    stars = (
        links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root"))
        .distinct().checkpoint()
    )
    state = _state(stars)
    while state[0]:
        both = stars.unionByName(stars.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.min("root").alias("least"))
        larger = both.join(least, "id").where("root > id").select(
            F.col("root").alias("id"), F.least("id", "least").alias("root")
        ).distinct()
        least = larger.groupBy("id").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "id").where("root <> least").select(
            F.col("root").alias("id"), F.col("least").alias("root")
        )
        stars = smaller.unionByName(least.withColumnRenamed("least", "root")).distinct().checkpoint()
        before, state = state, _state(stars)
        if state == before:
            break
    return stars


def _state(stars: DataFrame) -> tuple[int, int | None]:
    row = stars.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id", "root")).alias("mark")).first()
    return row.n, row.mark


def _pairs(rows: DataFrame, one: str, other: str) -> DataFrame:
    return rows.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def open_ids(posts: DataFrame, roots: DataFrame) -> DataFrame:
    """``id`` and ``root`` of the ids that share a key with an id of another component."""
    placed = posts.join(roots, "id", "left").select("key", "id", F.coalesce("root", "id").alias("root"))
    split = placed.groupBy("key").agg(F.min("root").alias("one"), F.max("root").alias("other")).where("one <> other")
    return placed.join(split, "key", "left_semi").select("id", "root").distinct()


def cross_pairs(posts: DataFrame, may_link: Callable[[DataFrame], DataFrame] = lambda pairs: pairs) -> DataFrame:
    """Pairs (a, b) that share a key but not a component.

    ``posts`` has ``key``, ``id`` and ``root``; ``may_link`` can drop pairs by other
    columns, which the second side has with the prefix ``other_``. One side of each
    pair is outside the key's main component, so that component costs nothing.
    """
    split = posts.groupBy("key", "root").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.max(F.struct("n", "root")).getField("root").alias("main"), F.count("*").alias("parts")
    ).where("parts > 1")
    open_posts = posts.join(split, "key")
    outside = open_posts.where("root <> main")
    outside = outside.select("key", *[F.col(c).alias(f"other_{c}") for c in posts.columns if c != "key"])
    return _pairs(may_link(open_posts.join(outside, "key").where("root <> other_root")), "id", "other_id")


def linked_groups(
    posts: DataFrame,
    confirm: Callable[[DataFrame], DataFrame],
    undecided: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """``id`` and ``root`` of all ids connected through confirmed pairs that share a key.

    ``posts`` has ``key``, ``id`` and ``weight`` (how typical the row is; the
    greatest under a key becomes its hub). ``confirm`` takes pairs (a, b) and
    returns those that are links. ``undecided`` may replace step 2's search: it
    takes the open ids with their roots and returns the pairs still to compare,
    which must hold every link between different roots. ``posts`` are read several
    times, so they should come from a checkpoint.
    """
    hubs = posts.groupBy("key").agg(
        F.max(F.struct("weight", "id")).getField("id").alias("hub"), F.count("*").alias("n")
    ).where("n > 1").select("key", "hub")
    tried = _pairs(posts.join(hubs, "key").where("id <> hub"), "id", "hub").checkpoint()
    links = confirm(tried).checkpoint()
    roots = components(links)
    if undecided:
        rest = undecided(open_ids(posts, roots).checkpoint())
    else:
        rest = cross_pairs(posts.join(roots, "id", "left").select("key", "id", F.coalesce("root", "id").alias("root")))
    found = confirm(rest.join(tried, ["a", "b"], "left_anti").checkpoint()).checkpoint()
    if found.isEmpty():
        return roots
    return components(links.unionByName(found))
