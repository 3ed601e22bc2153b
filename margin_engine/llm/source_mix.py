"""Mixing document sources to target weights, by pivotal dependent rounding.

Each source gets a target number of words. A document then deserves
target / source size copies: the whole part is certain and the fraction is a
probability. Two documents at a time, words are moved at random from one
probability to the other until one of them is 0 or 1, so the source's expected
words never change while documents are settled. Every group of documents leaves
at most one unsettled, and these residuals meet in further, ever fewer groups
until one is left per source. A source therefore misses its target by less than
one document.

Rows that are equal in source, id and text are one unit with a count: the whole
part of their common expectation is certain, and only its fraction is drawn.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from margin_engine.llm.texts import chosen_rows, read_table, row_key, words
from margin_engine.session import stored

GROUP_ROWS = 64  # documents that meet in one group on average
BLOCK_ROWS = 10_000  # equal rows that one task writes out at a time
WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3.0
EPSILON = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: float = MAX_COPIES) -> DataFrame:
    """(source, source_size, n, target) for a table of (source, size, rows), one row per source.

    Sources in code-point order, NULL last, take ``weights`` in turn and share the
    sum of all sizes. No target exceeds ``max_copies`` times its source's size;
    what others cannot take is shared by weight among the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.sum("rows").alias("n"))
    # The share per unit of weight at which a source is full; sources fill up in this order.
    full_at = F.col("cap") / F.col("weight")
    up_to = Window.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.orderBy("full_at", "source").rowsBetween(1, Window.unboundedFollowing)
    everything = Window.partitionBy()
    filled = (
        totals.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(max_copies))
        .withColumn("full_at", full_at)
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("cap_so_far", F.sum("cap").over(up_to))
        .withColumn("weight_after", F.coalesce(F.sum("weight").over(after), F.lit(0.0)))
        .withColumn("is_full", F.col("cap_so_far") + F.col("full_at") * F.col("weight_after") <= F.col("total"))
        .withColumn("full_words", F.coalesce(F.sum(F.when(F.col("is_full"), F.col("cap"))).over(everything), F.lit(0.0)))
        .withColumn("open_weight", F.sum(F.when(~F.col("is_full"), F.col("weight"))).over(everything))
    )
    level = (F.col("total") - F.col("full_words")) / F.col("open_weight")
    target = F.when(F.col("is_full"), F.col("cap")).otherwise(F.col("weight") * level)
    return filled.select("source", "source_size", "n", target.alias("target"))


def _chance(unit: Column, seed: Column) -> Column:
    return F.pmod(F.xxhash64(unit["key"], unit["size"], seed), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _snap(share: Column) -> Column:
    return F.when(share < EPSILON, 0.0).when(share > 1 - EPSILON, 1.0).otherwise(share)


def _with_share(unit: Column, share: Column) -> Column:
    return F.struct(*[unit[name].alias(name) for name in ("key", "size", "rows")], share.alias("share"))


def _meet(one: Column, other: Column, seed: Column) -> Column:
    """(settled, open): moves words between two documents' shares until one share is 0 or 1.

    Of the two ways, raising ``one`` or raising ``other``, one is drawn so that
    both shares keep their expected values.
    """
    moved = one["share"] * one["size"] + other["share"] * other["size"]
    one_up, other_up = F.least(F.lit(1.0), moved / one["size"]), F.least(F.lit(1.0), moved / other["size"])
    one_down = (moved - other_up * other["size"]) / one["size"]
    other_down = (moved - one_up * one["size"]) / other["size"]
    raise_one = _chance(other, seed) * (one_up - one_down) < one["share"] - one_down
    shares = F.struct(
        _snap(F.when(raise_one, one_up).otherwise(one_down)).alias("one"),
        _snap(F.when(raise_one, other_down).otherwise(other_up)).alias("other"),
    )

    def after(share: Column) -> Column:
        new_one, new_other = _with_share(one, share["one"]), _with_share(other, share["other"])
        one_settled = share["one"].isin(0.0, 1.0)
        return F.struct(
            F.when(one_settled, new_one).otherwise(new_other).alias("settled"),
            F.when(one_settled, new_other).otherwise(new_one).alias("open"),
        )

    return F.transform(F.array(shares), after)[0]


def _reduce_group(units: Column, kind: str, seed: Column) -> Column:
    """Settles all documents of a group but one at most; returns them with their new shares."""
    state_kind = f"struct<open:{kind},settled:array<{kind}>>"

    def step(state: Column, unit: Column) -> Column:
        pair = F.when(
            state["open"]["share"].isin(0.0, 1.0), F.struct(state["open"].alias("settled"), unit.alias("open"))
        ).otherwise(_meet(state["open"], unit, seed))
        join = lambda met: F.struct(met["open"], F.concat(state["settled"], F.array(met["settled"]))).cast(state_kind)
        return F.transform(F.array(pair), join)[0]

    start = F.struct(units[0], F.array().cast(f"array<{kind}>")).cast(state_kind)
    rest = F.slice(units, 2, F.size(units))
    return F.aggregate(rest, start, step, lambda state: F.concat(state["settled"], F.array(state["open"])))


def settle_shares(units: DataFrame, seed: int) -> DataFrame:
    """Turns every ``share`` of (source, n, key, size, rows, share) into 0 or 1, keeping each source's expected words.

    ``n`` is about the number of the source's rows; sizes are above 0.
    """
    kind = units.select(F.struct("key", "size", "rows", "share").alias("unit")).schema["unit"].dataType.simpleString()
    units = stored(units, "mix-open")
    settled, span = [], 1
    most = units.agg(F.max("n")).first()[0] or 0
    while span < most:
        span *= GROUP_ROWS
        part = F.pmod(F.xxhash64("key", "size", F.lit(seed), F.lit(span)), F.ceil(F.col("n") / span))
        groups = units.groupBy("source", "n", part.alias("part")).agg(
            F.sort_array(F.collect_list(F.struct("key", "size", "rows", "share"))).alias("units")
        )
        met = groups.select("source", "n", F.explode(_reduce_group(F.col("units"), kind, F.lit(seed + span))).alias("unit"))
        met = stored(met.select("source", "n", "unit.*"), "mix-level")
        settled.append(met.filter(F.col("share").isin(0.0, 1.0)))
        units = met.filter(~F.col("share").isin(0.0, 1.0))
    drawn = _chance(F.struct("key", "size"), F.lit(seed)) < F.col("share")
    last = units.withColumn("share", drawn.cast("double"))
    return reduce(DataFrame.unionByName, settled, last)


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    max_copies: float = MAX_COPIES,
    seed: int = 17,
) -> DataFrame:
    """One row per document: key, source, size (words), source_size, target, copies.

    ``copies`` is how often the mix takes the document. Documents without words
    and NULL texts have size 0 and are taken as often as the whole part of their
    source's rate says; NULL is a source of its own. Repeated rows are separate
    documents; equal input gives equal output on every run.
    """
    rows = docs.select(
        F.col(source_col).alias("source"),
        row_key(id_col, text_col).alias("key"),
        F.size(words(F.col(text_col))).cast("long").alias("size"),
    )
    units = stored(rows.groupBy("source", "key", "size").agg(F.count("*").alias("rows")), "mix-sizes")
    targets = stored(source_targets(units, weights, max_copies), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(rate + EPSILON)).withColumn(
        "rate_share", F.greatest(rate - F.col("whole"), F.lit(0.0))
    )
    of_source = targets.withColumnRenamed("source", "of")
    same = F.col("source").eqNullSafe(F.col("of"))
    expected = F.col("rows") * F.col("rate_share")  # copies of equal rows beyond the whole part of the rate
    certain = F.floor(expected + EPSILON)
    shares = units.join(of_source, same).select(
        "source", "n", "key", "size", "rows", F.greatest(expected - certain, F.lit(0.0)).alias("share")
    )
    is_open = (F.col("size") > 0) & (F.col("share") >= EPSILON)
    closed = shares.filter(~is_open).withColumn("share", F.lit(0.0))
    settled = settle_shares(shares.filter(is_open), seed).unionByName(closed).join(of_source, same)
    more = F.when(F.col("size") > 0, certain + F.col("share").cast("long")).otherwise(0)
    settled = settled.select("key", "source", "size", "source_size", "target", "rows", "whole", more.alias("more"))
    copies = F.col("whole") + (F.col("place") < F.col("more")).cast("long")
    return _each_row(settled).select("key", "source", "size", "source_size", "target", copies.alias("copies"))


def _each_row(units: DataFrame) -> DataFrame:
    """``rows`` rows for every unit, numbered by ``place`` from 0; blocks of a large unit go to different tasks."""
    blocks = units.withColumn("block", F.explode(F.expr(f"sequence(0L, rows - 1, {BLOCK_ROWS}L)")))
    last = F.least(F.col("block") + BLOCK_ROWS, F.col("rows")) - 1
    return blocks.repartition("key", "block").withColumn("place", F.explode(F.sequence("block", last)))


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options
) -> DataFrame:
    """The mix itself: every document repeated as often as it is taken, all columns as they are."""
    plan = mix_sources(docs, id_col, text_col, source_col, **options)
    taken = plan.groupBy("key").agg(F.sum("copies").alias("copies")).filter("copies > 0")
    # Rows that repeat in id and text share one key, so one of them stands for all their copies.
    chosen = chosen_rows(docs, taken, id_col, text_col)
    return chosen.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix at weights 5, 2, 1 takes each document, at most three times."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        F.col("key.id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )
