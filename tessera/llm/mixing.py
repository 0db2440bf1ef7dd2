"""Mixing sources to target weights as a minimum-cost flow with convex repetition costs.

A document may belong to several sources.  Documents with the same memberships are one pattern,
so the flow network has a node per pattern and per source, however many documents there are.
Words flow from patterns into the quotas of their sources; every further copy of a pattern costs
more than the one before, so nothing is repeated while unread text can fill a quota.  The words
taken of a pattern become whole copies of all its documents and one more of those whose seeded
hash lies below a threshold, found by summing sizes over hash ranges.

The driver holds one row per pattern and per source; nothing there grows with the documents.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping, Sequence
from itertools import cycle

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tessera.session import materialize

HASH_RANGES_SHIFT = 48
BROADCAST_ROWS = 100_000


@F.pandas_udf(LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """Words of a text, separated by ASCII white space; none in a null text."""
    return pd.Series([len(t.encode().split()) if t else 0 for t in texts], dtype="int64")


def source_quotas(sizes: Mapping[str | None, int], total: int, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                  max_copies: int = 2) -> dict[str | None, float]:
    """Split ``share`` times ``total`` words over the sources by weight, none above ``max_copies`` times its size.

    The weights repeat over the sources in code point order, the null source last.  What a full
    source cannot take is shared by the others in the same way.
    """
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), cycle(weights), strict=False))
    left, quotas, full = share * total, {}, True
    while weight and full:
        unit = left / sum(weight.values())
        full = [s for s, w in weight.items() if w * unit > max_copies * sizes[s]]
        for s in full or list(weight):
            quotas[s] = float(max_copies * sizes[s] if full else weight[s] * unit)
            left -= quotas[s]
            del weight[s]
    return quotas


def route(patterns: Sequence[tuple[frozenset, int]], quotas: Mapping[str | None, float], max_copies: int) -> list[int]:
    """Words to take of each pattern ``(sources, words)``: a maximum flow of least repetition cost."""
    edges, out = [], defaultdict(list)

    def link(a, b, room: int, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out[x].append(len(edges))
            edges.append([y, r, c])

    start, end = ("start",), ("end",)
    by_source, done, taken = defaultdict(list), set(), [0] * len(patterns)
    for i, (sources, _) in enumerate(patterns):
        for s in sources:
            by_source[s].append(i)
    for first in range(len(patterns)):  # sources that share no pattern are separate, smaller networks
        group, todo = [], [first] if first not in done else []
        done.update(todo)
        while todo:
            group.append(i := todo.pop())
            near = {j for s in patterns[i][0] for j in by_source[s]} - done
            done |= near
            todo += near
        edges.clear()
        out.clear()
        for i in group:
            for copy in range(max_copies):
                link(start, i, patterns[i][1], copy + 1)
            for s in patterns[i][0]:
                link(i, ("source", s), max_copies * patterns[i][1], 0)
        for s in {s for i in group for s in patterns[i][0]}:
            link(("source", s), end, round(quotas.get(s, 0)), 0)
        while path := _cheapest_path(edges, out, start, end):
            room = min(edges[e][1] for e in path)
            for e in path:
                edges[e][1] -= room
                edges[e ^ 1][1] += room
        for i in group:
            taken[i] = sum(edges[e ^ 1][1] for e in out[start] if edges[e][0] == i)
    return taken


def _cheapest_path(edges: list, out: dict, start, end) -> list[int]:
    cost, via, queue = {start: 0}, {}, deque([start])
    while queue:
        a = queue.popleft()
        for e in out[a]:
            b, room, price = edges[e]
            if room > 0 and cost[a] + price < cost.get(b, float("inf")):
                cost[b], via[b] = cost[a] + price, e
                queue.append(b)
    path = []
    while end in via and end != start:
        path.append(via[end])
        end = edges[via[end] ^ 1][0]
    return path


def seeded(doc_id: Column | str, seed: int) -> Column:
    """The document's place in the seeded order."""
    return F.xxhash64(F.lit(seed), doc_id)


def _broadcast_if_small(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A table of the rows that joins send to all executors only if it has at most ``BROADCAST_ROWS``."""
    table = spark.createDataFrame(rows, schema)
    return F.broadcast(table) if len(rows) <= BROADCAST_ROWS else table


def plan_mix(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_copies: int = 2,
             seed: int = 11) -> DataFrame:
    """``(pattern, words, target, copies, below)`` per membership pattern of ``(doc_id, sources, size)``.

    Every document of the pattern is taken ``copies`` times, and once more if its place in the
    seeded order is at most ``below`` (null: none).  ``words`` and ``target`` are summed over the
    pattern's sources.
    """
    spark = sizes.sparkSession
    found = (sizes.groupBy(F.to_json("sources").alias("pattern"))
             .agg(F.first("sources").alias("sources"), F.sum("size").alias("words")).orderBy("pattern").collect())
    patterns = [(frozenset(r.sources), r.words) for r in found]
    totals: dict[str | None, int] = defaultdict(int)
    for sources, words in patterns:
        for s in sources:
            totals[s] += words
    quotas = source_quotas(totals, sum(w for _, w in patterns), weights, share, max_copies)
    taken = route(patterns, quotas, max_copies)
    rows = [(r.pattern, sum(totals[s] for s in p), sum(quotas[s] for s in p), t // w if w else 0, t % w if w else 0)
            for r, (p, w), t in zip(found, patterns, taken, strict=True)]
    shares = _broadcast_if_small(spark, rows, "pattern string, words long, target double, copies long, rest long")

    placed = (sizes.select(F.to_json("sources").alias("pattern"), seeded("doc_id", seed).alias("place"), "size")
              .join(shares.where("rest > 0").select("pattern", "rest"), "pattern")
              .withColumn("range", F.shiftright("place", HASH_RANGES_SHIFT)))
    so_far = Window.partitionBy("pattern").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    edge = (placed.groupBy("pattern", "range").agg(F.sum("size").alias("in_range"))
            .withColumn("before", F.coalesce(F.sum("in_range").over(so_far), F.lit(0)))
            .select("pattern", "range", "before", "in_range"))
    in_order = Window.partitionBy("pattern").orderBy("place")
    last = (placed.join(edge, ["pattern", "range"]).where("before < rest and before + in_range >= rest")
            .withColumn("before", F.col("before") + F.sum("size").over(in_order) - F.col("size"))
            .where("2 * before + size <= 2 * rest").groupBy("pattern").agg(F.max("place").alias("within")))
    full = (edge.join(shares.select("pattern", "rest"), "pattern").where("before + in_range < rest")
            .groupBy("pattern").agg(F.max("range").alias("range")))
    below = F.coalesce("within", F.shiftleft("range", HASH_RANGES_SHIFT) + F.lit((1 << HASH_RANGES_SHIFT) - 1))
    plan = (shares.join(last, "pattern", "left").join(full, "pattern", "left")
            .select("pattern", "words", "target", "copies", below.alias("below")).collect())
    return _broadcast_if_small(spark, plan, "pattern string, words long, target double, copies long, below long")


def mix_sources(docs: DataFrame, sources: Column | str = "source", weights: Sequence[float] = (5, 2, 1),
                share: float = 1.5, max_copies: int = 2, seed: int = 11, size: Column | None = None) -> DataFrame:
    """All columns of ``docs`` and a struct ``mix`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``sources`` is one source per document or an array of all it belongs to; null is a source of
    its own.  ``size`` is the number of words in ``text`` unless given.  ``copies`` says how often the
    mix takes the document, zero to ``max_copies`` times.  The choice depends only on the rows and
    the seed, so reruns agree; rows that repeat a ``doc_id`` and its sources are chosen together.
    Texts without words have size zero.  An existing column ``mix`` is replaced.
    """
    member = F.col(sources) if isinstance(sources, str) else sources
    if not docs.select(member).schema[0].dataType.typeName() == "array":
        member = F.array(member)
    member = F.array_sort(F.array_distinct(F.coalesce(member, F.array(F.lit(None).cast("string")))))
    words = word_count("text") if size is None else size
    sized = materialize(docs.select("doc_id", member.alias("sources"), words.alias("size")), "sizes")
    plan = plan_mix(sized, weights, share, max_copies, seed)
    plan = plan.select(F.struct("*").alias("_plan"))
    extra = F.when(seeded("doc_id", seed) <= F.col("_plan.below"), 1).otherwise(0)
    return (docs.drop("mix").join(plan, F.to_json(member) == F.col("_plan.pattern"))
            .withColumn("mix", F.struct(words.alias("size"), F.col("_plan.words").alias("source_size"),
                                        F.col("_plan.target").alias("target"), (F.col("_plan.copies") + extra).alias("copies")))
            .drop("_plan"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``."""
    names = docs.columns
    return (mix_sources(docs, size=None, **options)
            .withColumn("mix", F.explode(F.array_repeat(F.lit(1), F.col("mix.copies").cast("int")))).select(*names))
