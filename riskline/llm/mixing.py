"""Mix sources to target weights, repeating or skipping whole documents.

Every source gets a target number of words; a document of it should then
appear ``target / source_size`` times. The whole part is taken as copies. The
fractional parts are rounded together by pivotal sampling: two documents with
fractional copies exchange words, in a random direction whose odds keep every
document's expectation, until one of them is taken or left. The words of the
source stay exactly the same in each exchange, so all that a source can miss
its target by is the rounding of one last document.

The exchanges form a reduction tree. Documents of a source are dealt into
blocks of about ``BLOCK``, each block is folded from its largest document to
its smallest, and the one document left undecided in each goes up to the next
level. A source with a third of all documents thus becomes many blocks, and
each level leaves a thousandth of the rows of the one below.

Random numbers are keyed hashes of ids and seed, so reruns agree. All steps
are DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.sources.tables import stored

BLOCK = 1000
MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_sizes(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 source_column: str = "source") -> DataFrame:
    """``id``, ``source`` and ``size`` (words; a null text has none), stored for the run."""
    return stored(documents.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long")
        .alias("size")), "document-sizes")


def cyclic_weights(sizes: DataFrame, pattern: list[float]) -> DataFrame:
    """``source``, ``words``, ``rows`` and ``weight``: ``pattern`` repeated over sorted sources.

    Sources sort by code point, a null source last. Ranks are counted for
    each sorted partition and shifted by the partitions before it, so no
    task sees all sources.
    """
    totals = stored(
        sizes.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
        .repartitionByRange(F.col("source").asc_nulls_last())
        .sortWithinPartitions(F.col("source").asc_nulls_last())
        .withColumn("place", F.monotonically_increasing_id()), "source-totals")
    part = F.shiftright("place", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.groupBy(part.alias("part")).count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    rank = F.col("shift") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    weights = F.array(*[F.lit(float(w)) for w in pattern])
    return stored(
        totals.join(shifts, part == F.col("part"))
        .select("source", "words", "rows",
                F.get(weights, (rank % len(pattern)).cast("int")).alias("weight")),
        "source-weights")


def source_targets(weights: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """``weights`` with ``target``: the words each source gives to the mix.

    All words together are shared by weight. A source gives at most ``most``
    times its words; what it can't give is shared by weight among the rest,
    until no source is above. Each round is one aggregate over the sources.
    """
    share, capped = 0.0, -1
    limit = F.col("words") * most
    while True:
        full = F.col("weight") * share >= limit
        row = weights.agg(
            F.sum("words").alias("words"), F.count_if(full).alias("capped"),
            F.sum(F.when(full, limit).otherwise(0.0)).alias("given"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        if row["capped"] == capped or not row["open"]:
            break
        capped, share = row["capped"], (row["words"] - row["given"]) / row["open"]
    return weights.withColumn(
        "target", F.when(F.col("weight") * share >= limit, limit.cast("double"))
        .otherwise(F.col("weight") * share))


#: One exchange of words between the undecided document of a fold and the next one.
#: ``up`` words can move to the first, ``down`` words to the second.
_EXCHANGE = """
transform(transform(array(named_struct(
    'up', least((1 - s.p) * s.size, x.p * x.size),
    'down', least(s.p * s.size, (1 - x.p) * x.size),
    'odds', pmod(xxhash64({seed}, s.id, x.id, s.size), 1000003) / 1000003)),
  m -> if(m.odds * (m.up + m.down) < m.down, m.up, -m.down)),
  words -> named_struct('a', round(s.p + words / s.size, 12),
                        'b', round(x.p - words / x.size, 12)))[0]
"""


def _fold(seed: int) -> str:
    return f"""
    aggregate(items,
      named_struct('done', cast(array() as array<struct<id:bigint,size:bigint,whole:int,taken:int>>),
                   'id', cast(null as bigint), 'size', 0L, 'whole', 0, 'p', cast(null as double)),
      (s, x) -> if(s.p is null,
        named_struct('done', s.done, 'id', x.id, 'size', x.size, 'whole', x.whole, 'p', x.p),
        transform(array({_EXCHANGE.format(seed=seed)}), q -> named_struct(
          'done', concat(s.done,
             if(q.a in (0, 1), array(named_struct('id', s.id, 'size', s.size, 'whole', s.whole,
                                                  'taken', int(q.a))), array()),
             if(q.b in (0, 1), array(named_struct('id', x.id, 'size', x.size, 'whole', x.whole,
                                                  'taken', int(q.b))), array())),
          'id', if(q.a in (0, 1), x.id, s.id),
          'size', if(q.a in (0, 1), x.size, s.size),
          'whole', if(q.a in (0, 1), x.whole, s.whole),
          'p', if(q.a in (0, 1), if(q.b in (0, 1), null, q.b), q.a)))[0]))
    """


def copies(sizes: DataFrame, targets: DataFrame, seed: int = 17) -> DataFrame:
    """``id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` of each document.

    One row for each row of ``sizes``; null ids and repeated rows are rounded
    like any other. Documents without words get no copies.
    """
    targets = targets.select(F.col("source").alias("of"), F.col("words").alias("source_size"),
                             "rows", "target")
    share = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "source", "size", "rows", F.floor(share).cast("int").alias("whole"),
        F.round(share - F.floor(share), 12).alias("p"))
    split = F.col("p").between(1e-12, 1 - 1e-12)
    decided = [planned.where(~split).select(
        "id", "source", "size", (F.col("whole") + F.round("p").cast("int")).alias("copies"))]
    left = planned.where(split)
    most = targets.agg(F.max("rows")).first()[0] or 0
    level = 0
    while most:
        last = most <= BLOCK
        blocks = F.ceil(F.col("rows") / BLOCK)
        deal = F.pmod(F.xxhash64(F.lit(seed + level), "id", "size"), blocks)
        folded = stored(
            left.groupBy("source", "rows", deal.alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("size", "id", "whole", "p")), False)
                 .alias("items"))
            .select("source", "rows", F.expr(_fold(seed + level)).alias("fold")), "mix-level")
        decided.append(folded.select("source", F.inline("fold.done"))
                       .select("id", "source", "size", F.expr("whole + taken").alias("copies")))
        left = folded.where("fold.p is not null").select(
            "fold.id", "source", "fold.size", F.ceil(F.col("rows") / BLOCK).alias("rows"),
            "fold.whole", "fold.p")
        most = 0 if last else math.ceil(most / BLOCK)
        level += 1
    decided.append(left.select("id", "source", "size",
                               (F.col("whole") + F.round("p").cast("int")).alias("copies")))
    every = decided[0]
    for part in decided[1:]:
        every = every.unionByName(part)
    return every.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "source", "size", "source_size", "target", "copies")


def repeated(documents: DataFrame, plan: DataFrame, id_column: str = "doc_id",
             copy_column: str = "copy") -> DataFrame:
    """``documents`` with each row as often as ``plan`` has copies of its id, numbered from 1."""
    times = plan.groupBy(F.col("id").alias("__id")).agg(F.max("copies").alias("__copies"))
    return (documents.join(times.where("__copies > 0"), F.col(id_column).eqNullSafe(F.col("__id")))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .select(*[F.col(f"`{c}`") for c in documents.columns], F.col("__copy").alias(copy_column)))
