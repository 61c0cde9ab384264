"""Mixing sources to target weights by Pareto order sampling.

A source's target says how often, on average, each of its documents enters the mix. The whole part
of that number is certain: every document is copied so often. For the rest, each document draws
random odds ``u / (1 - u)``, divided by the odds of its inclusion probability, and the documents
with the smallest ratios are taken until the source's target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailybars.llm.common import WORD_PATTERN, stored

#: Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)

#: The mix takes at most this many times a source's own size.
MAX_REPEATS = 3

#: Steps into which ranks are counted before the step that meets a target is ordered exactly.
RANK_STEPS = 4096


def share_targets(sizes: list[float], weights: list[float], total: float, most: float = MAX_REPEATS) -> list[float]:
    """``total`` shared by weight, no share above ``most`` times its size; what is cut goes to the others by weight."""
    targets = [0.0] * len(sizes)
    open_, left = [i for i, s in enumerate(sizes) if s > 0], float(total)
    while open_:
        scale = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * scale > most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = weights[i] * scale
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            left -= targets[i]
        open_ = [i for i in open_ if i not in full]
    return targets


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but space and the characters 0x09-0x0D. Null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = 1.0,
             key: str = "doc_id", seed: int = 17, inclusion: str | None = None) -> DataFrame:
    """How often each document enters the mix: ``doc_id, source, size, source_size, target, copies, taken``.

    ``share`` of all words is spread over the sources by :func:`share_targets`. The list of sources,
    one row each, is the only thing the driver sees. ``inclusion`` may name a column of positive
    numbers that make documents likelier to fill the fractional part of a target; without it all
    documents of a source are equally likely.

    Null sources form one source, which comes last. Documents without words are never taken. Rows that
    repeat a key and size share one draw. Reruns give the same mix. A source's words end within half
    a document of its target, nearer where one more or one less document helps.
    """
    likely = F.lit(1.0) if inclusion is None else F.greatest(F.coalesce(F.col(inclusion).cast("double"), F.lit(0.0)), F.lit(1e-9))
    sized = stored(docs.select(F.col(key).alias("doc_id"), "source", word_count(F.col("text")).alias("size"),
                               likely.alias("likely")), "document-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.sum(F.col("size") * F.col("likely")).alias("drawn"))
    sources = sorted(totals.collect(), key=lambda r: (r.source is None, (r.source or "").encode()))
    sizes = [r["size"] for r in sources]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(sources))], share * sum(sizes))
    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(r.source, r["size"], t, int(t // r["size"]) if r["size"] else 0, float(r["size"] / r.drawn) if r.drawn else 1.0)
         for r, t in zip(sources, targets, strict=True)],
        "__source string, source_size long, target double, whole int, scale double")

    # the chance of one more copy, and Pareto's rank for it, mapped from [0, inf) to [0, 1)
    part = (F.col("target") / F.col("source_size") - F.col("whole")) * F.col("likely") * F.col("scale")
    chance = F.least(F.greatest(part, F.lit(1e-12)), F.lit(1 - 1e-12))
    draw = (F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    ratio = (draw / (1 - draw)) / (chance / (1 - chance))
    ranked = (sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("__source")))
              .withColumn("rank", ratio / (1 + ratio)).drop("__source", "likely", "scale")
              .withColumn("step", F.least((F.col("rank") * RANK_STEPS).cast("int"), F.lit(RANK_STEPS - 1))))

    # words in the steps before each step: one row per source and step
    before = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = (ranked.groupBy("source", "step").agg(F.sum("size").alias("words"), F.first("source_size").alias("all"),
                                                  F.first("target").alias("target"), F.first("whole").alias("whole"))
             .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
             .withColumn("open", F.col("target") - F.col("whole") * F.col("all"))
             .select(F.col("source").alias("__source"), F.col("step").alias("__step"), "before",
                     (F.col("before") + F.col("words") <= F.col("open")).alias("inside"),
                     (F.col("before") >= F.col("open")).alias("outside")))
    placed = ranked.join(F.broadcast(steps), F.col("source").eqNullSafe(F.col("__source")) & (F.col("step") == F.col("__step")))
    edge = ~F.col("inside") & ~F.col("outside")
    # one step per source holds its target; only its documents are put in order
    order = Window.partitionBy("source").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    met = (F.col("before") + F.sum("size").over(order) - F.col("size") / 2
           <= F.col("target") - F.col("whole") * F.col("source_size"))
    cut = placed.where(edge).withColumn("more", met.cast("int"))
    rest = placed.where(~edge).withColumn("more", F.col("inside").cast("int"))
    drawn = stored(rest.unionByName(cut).select("doc_id", "source", "size", "source_size", "target", "whole", "more"), "drawn-documents")

    # one more or one less document per source closes most of what is left to the target
    more = drawn.groupBy("source").agg((F.first("target") - F.sum(F.col("size") * (F.col("whole") + F.col("more")))).alias("gap"))
    off = F.abs(F.col("size") - F.abs("gap"))
    fits = (F.col("size") > 0) & (off < F.abs("gap")) & (F.col("whole") < MAX_REPEATS) & (F.col("more") == (F.col("gap") < 0).cast("int"))
    last = (drawn.join(F.broadcast(more.withColumnRenamed("source", "__source")), F.col("source").eqNullSafe(F.col("__source")))
            .where(fits).groupBy("source").agg(F.min_by(F.struct("doc_id", "size"), F.struct(off, "doc_id")).alias("last"))
            .select(F.col("source").alias("__source"), F.col("last.doc_id").alias("__doc"), F.col("last.size").alias("__size")))
    changed = drawn.join(F.broadcast(last), F.col("source").eqNullSafe(F.col("__source")) & F.col("doc_id").eqNullSafe(F.col("__doc"))
                         & (F.col("size") == F.col("__size")), "left")
    extra = F.when(F.col("__size").isNull(), F.col("more")).otherwise(1 - F.col("more"))
    copies = F.when(F.col("size") == 0, 0).otherwise(F.col("whole") + extra)
    return changed.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                          (F.col("size") * copies).alias("taken"))


def mix(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``docs`` with every row repeated as often as :func:`plan_mix` says; rows that the mix leaves out go.

    Whole rows are shuffled once, by key, to meet their number of copies. Rows with a null key follow
    the plan's first row with a null key and their size.
    """
    plan = plan_mix(docs, key=key, **options).groupBy("doc_id", "size").agg(F.max("copies").alias("__copies")).where("__copies > 0")
    sized = docs.withColumn("__size", word_count(F.col("text")))
    return (sized.join(plan.withColumnsRenamed({"doc_id": "__key", "size": "__n"}),
                       F.col(key).eqNullSafe(F.col("__key")) & (F.col("__size") == F.col("__n")))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int")))).select(docs.columns))
