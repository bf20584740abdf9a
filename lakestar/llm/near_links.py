"""Groups of near duplicates from buckets of candidates, without listing all pairs.

Items that share a bucket may be alike; a bucket may hold thousands of copies.  First every item
of a bucket is compared with the bucket's smallest item only, then with a few others in turn,
which joins most copies into groups.  What a bucket still holds from different groups is at
last compared item by item, so no link between groups is lost; pairs inside one group can't
change the result and are never made.

That last comparison can run in blocks: a task gets two bounded blocks of one bucket's items and
returns only links that connect groups, so a large crowd of texts that are nearly but not quite
alike never becomes a table of pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestar.llm.common import discard, stored


#: Items of a bucket that the others are compared with before all remaining pairs are.
PIVOTS = 2
#: Items and bytes of text in one block of a bucket.
BLOCK_ITEMS, BLOCK_BYTES = 1000, 4 << 20


def components(links: DataFrame) -> DataFrame:
    """(id, group) for every id in the links (a, b): the smallest id it is connected to.

    Alternates two steps that hang each item on its smallest neighbour, first the larger
    neighbours and then the smaller ones, until nothing changes; the number of rounds grows with
    the logarithm of a group's size.  Smallest neighbours are pre-aggregated, so an item with
    very many links is spread over tasks.
    """

    def hung(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        return edges.join(least, "a")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    before, now = None, state(links)
    while now != before:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = hung(both).filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        kept = hung(larger)
        smaller = kept.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).filter("a != b").distinct()
        links = stored(smaller, "links")
        before, now = now, state(links)
    roots = links.select(F.col("b").alias("id")).distinct().withColumn("group", F.col("id"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("group")).unionAll(roots)


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _against_pivot(mixed: DataFrame, turn: int) -> DataFrame:
    """Every item of a bucket with one item of its, if they are of different groups."""
    chosen = F.min_by(F.struct(F.col("id").alias("b"), F.col("group").alias("group_b")), F.xxhash64("id", F.lit(turn)))
    pivots = mixed.groupBy("bucket").agg(chosen.alias("p")).select("bucket", "p.*")
    return _pairs(mixed.join(pivots, "bucket").filter("group != group_b").select(F.col("id").alias("a"), "b"))


def _across(mixed: DataFrame) -> DataFrame:
    """All pairs of a bucket whose items are of different groups."""
    sides = mixed.select("bucket", "group").distinct()
    across = sides.toDF("bucket", "group_a").join(sides.toDF("bucket", "group_b"), "bucket").filter("group_a > group_b")
    a, b = mixed.toDF("bucket", "a", "group_a"), mixed.toDF("bucket", "b", "group_b")
    return _pairs(across.join(a, ["bucket", "group_a"]).join(b, ["bucket", "group_b"]))


def _in_blocks(mixed: DataFrame, texts: DataFrame, connect: Callable[[pa.Array, np.ndarray], list[tuple[int, int]]]) -> DataFrame:
    """Links (a, b) that connect the groups of each bucket, found block against block.

    Buckets that hold the same items are compared once; those of two items were compared before.
    """
    sized = mixed.join(texts.select("id", "bytes"), "id")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_ITEMS, F.sum("bytes") / BLOCK_BYTES)).cast("int")
    content = F.sum(F.xxhash64("id").cast("decimal(38,0)"))
    different = (
        sized.groupBy("bucket")
        .agg(F.count("*").alias("n"), content.alias("content"), blocks.alias("blocks"))
        .filter("n > 2")
        .groupBy("n", "content")
        .agg(F.min_by(F.struct("bucket", "blocks"), "bucket").alias("one"))
        .select("one.*")
    )
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_except(F.sequence(F.lit(0), F.col("blocks") - 1), F.array("block")))
    placed = (
        mixed.join(different, "bucket")
        .withColumn("block", block)
        .withColumn("other", F.explode(others))
        .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "group")
    )

    def compared(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table.column("id").to_numpy()
        _, group = np.unique(table.column("group").to_numpy(), return_inverse=True)
        ends = np.array(connect(pa.concat_arrays(table.column("text").chunks), group), np.int64).reshape(-1, 2)
        a, b = ids[ends[:, 0]], ids[ends[:, 1]]
        return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    pairs_of_blocks = placed.join(texts.drop("bytes"), "id").groupBy("bucket", "low", "high")
    return stored(pairs_of_blocks.applyInArrow(compared, "a long, b long").distinct(), "links")


def _shared(buckets: DataFrame) -> DataFrame:
    """(bucket, id, least) of buckets with several items, in one shuffle; ``least`` is a bucket's smallest item."""
    bucket = Window.partitionBy("bucket")
    ends = buckets.select("bucket", "id", F.min("id").over(bucket).alias("least"), F.max("id").over(bucket).alias("most"))
    return ends.filter("least < most").drop("most")


def near_groups(
    buckets: DataFrame | list[DataFrame],
    items: DataFrame,
    alike: Callable[[DataFrame], DataFrame],
    connect: Callable[[pa.Array, np.ndarray], list[tuple[int, int]]] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Groups of items and the links that were found between them.

    ``buckets`` has (bucket, id), each once, and ``items`` (id, text).  Where there are very many buckets they can
    come as several tables, none of which shares a bucket with another; each is shuffled by itself
    and only rows whose bucket holds another item are kept.  ``items`` then must hold each id once.  ``alike`` takes candidate
    pairs (a, b, text_a, text_b) with a > b and returns the (a, b) that are near duplicates, which are stored
    before it is called again.
    ``connect`` takes texts and the number of each one's group, and returns places of near duplicates
    that connect all groups that can be; without it, remaining pairs go to ``alike`` one by one.
    Returns (id, group) for items that have a link, the group being its smallest id, and the
    links (a, b) themselves.
    """
    if isinstance(buckets, list):
        spent = [stored(_shared(part), "buckets") for part in buckets]
        held, texts = reduce(DataFrame.unionAll, spent), items.withColumn("bytes", F.octet_length("text"))
    else:
        shared = buckets.groupBy("bucket").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least < most")
        held = stored(buckets.join(shared.select("bucket", "least"), "bucket"), "buckets")
        texts = stored(items.join(held.select("id").distinct().hint("shuffle_hash"), "id", "left_semi").dropDuplicates(["id"]).withColumn("bytes", F.octet_length("text")), "items")
        spent = [held, texts]

    turns = len(buckets) if isinstance(buckets, list) else 1

    def verified(pairs: DataFrame) -> DataFrame:
        found = []
        for turn in range(turns):  # texts are much larger than pairs, so they meet in as many turns as buckets did
            mine = lambda column: F.pmod(F.xxhash64(column), F.lit(turns)) == turn
            a, b = texts.drop("bytes").toDF("a", "text_a"), texts.drop("bytes").toDF("b", "text_b")
            full = pairs.filter(mine("b")).join(b.filter(mine("b")), "b").join(a, "a") if turns > 1 else pairs.join(a, "a").join(b, "b")
            found.append(stored(alike(full.select("a", "b", "text_a", "text_b")), "links"))
        return reduce(DataFrame.unionAll, found)

    tested = held.filter("id > least").select(F.col("id").alias("a"), F.col("least").alias("b")).distinct()
    if turns > 1:
        tested = stored(tested, "pairs")
    links = verified(tested)
    pivots = 0 if connect else PIVOTS  # blocks leave nothing for more pivots to save
    for turn in range(pivots + 1):
        groups = components(links)
        grouped = held.join(groups, "id", "left").select("bucket", "id", F.coalesce("group", "id").alias("group"))
        several = grouped.groupBy("bucket").agg(F.min("group").alias("x"), F.max("group").alias("y")).filter("x < y").select("bucket")
        mixed = stored(grouped.join(several, "bucket"), "mixed")
        if connect:
            links = links.unionAll(_in_blocks(mixed, texts, connect))
            discard(mixed)
            break
        pairs = (_against_pivot(mixed, turn) if turn < pivots else _across(mixed)).join(tested, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        discard(mixed)
        links, tested = links.unionAll(verified(pairs)), tested.unionAll(pairs)
    discard(*spent)
    return components(links), links
