"""Packing pieces of documents into as few fixed-length sequences as possible, by best-two-fit.

A sequence is first filled greedily with the longest pieces that fit. Then its
shortest piece gives way to two unpacked pieces if those fill the gap more
tightly. Only lengths matter for this, and there are at most as many lengths as
a sequence has places, so the plan is made on the table of lengths and counts:
each way to fill a sequence is repeated as often as its lengths last. Pieces of
equal length are then numbered across the cluster and take the planned places.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from margin_engine.llm.texts import read_table
from margin_engine.llm.tokens import tokenized_pieces
from margin_engine.session import stored

SEQUENCE_IDS = 1024


def _longest_first(lengths: list[int], left: Counter[int], room: int) -> list[int]:
    """Greedy fill: again and again the longest unpacked piece that fits."""
    chosen: list[int] = []
    used: Counter[int] = Counter()
    at = bisect_right(lengths, room)
    while at:
        length = lengths[at - 1]
        take = min(left[length] - used[length], room // length)
        chosen += [length] * take
        used[length] += take
        room -= length * take
        at = min(at - 1, bisect_right(lengths, room))
    return chosen


def _tightest_two(lengths: list[int], left: Counter[int], least: int, most: int) -> tuple[int, int] | None:
    """Two unpacked pieces with the largest sum above ``least`` and up to ``most``."""
    best, found = least, None
    low, high = 0, bisect_right(lengths, most) - 1
    while low <= high and best < most:
        total = lengths[low] + lengths[high]
        if total > most:
            high -= 1
        elif low == high and left[lengths[low]] < 2:
            break
        else:
            if total > best:
                best, found = total, (lengths[high], lengths[low])
            low += 1
    return found


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """(repeats, lengths) of each way that sequences are filled, until ``counts`` (length: pieces) is used up."""
    left = Counter({length: n for length, n in counts.items() if n > 0})
    lengths, plan = sorted(left), []
    while lengths:
        chosen = _longest_first(lengths, left, capacity)
        needed = Counter(chosen)
        gap = capacity - sum(chosen)
        if gap and len(chosen) > 1:
            left.subtract(chosen)
            free = [length for length in lengths if left[length]]
            two = _tightest_two(free, left, chosen[-1], chosen[-1] + gap)
            left.update(chosen)
            if two:
                needed.update(two)
                chosen = [*chosen[:-1], *two]
        # While everything looked at is still there, the next sequence would be filled in the same way.
        repeats = min(left[length] // n for length, n in needed.items())
        plan.append((repeats, chosen))
        for length in chosen:
            left[length] -= repeats
        lengths = [length for length in lengths if left[length]]
    return plan


def planned_places(plan: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first, last, sequence, offset): pieces numbered first to last of a length go to
    ``offset`` in the sequences from ``sequence`` on."""
    places, numbered, sequence = [], Counter(), 0
    for repeats, chosen in plan:
        offset = 0
        for length in chosen:
            first = numbered[length]
            places.append((length, first, first + repeats - 1, sequence, offset))
            numbered[length] += repeats
            offset += length
        sequence += repeats
    return places


def pack(pieces: DataFrame, capacity: int = SEQUENCE_IDS) -> DataFrame:
    """``pieces`` with the columns sequence_id and offset added.

    Needs a column ``length`` between 1 and ``capacity``; all others are kept.
    Equal pieces are interchangeable. Sequences have no gaps between pieces.
    """
    spark = pieces.sparkSession
    # The written order numbers the rows: high bits name the writing task, low bits the row in it.
    rows = stored(pieces.select(F.struct("*").alias("row"), "length", F.monotonically_increasing_id().alias("n")), "pieces")
    task = F.shiftright("n", 33).alias("task")
    by_task = rows.groupBy(task, "length").agg(F.count("*").alias("pieces"))
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    by_task = stored(by_task.withColumn("before", F.coalesce(before, F.lit(0))), "piece-counts")
    # At most ``capacity`` rows, whatever the number of pieces.
    counts = {row["length"]: row["pieces"] for row in by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    places = spark.createDataFrame(
        planned_places(best_two_fit(counts, capacity)), "length long, first long, last long, sequence long, offset long"
    )
    in_task = F.row_number().over(Window.partitionBy("task", "length").orderBy("n")) - 1
    numbered = rows.select("row", "length", "n", task).withColumn("in_task", in_task)
    numbered = numbered.join(by_task.select("task", "length", "before"), ["task", "length"])
    numbered = numbered.select("row", "length", (F.col("before") + F.col("in_task")).alias("number"))
    return numbered.join(
        F.broadcast(places.withColumnRenamed("length", "of")),
        (F.col("length") == F.col("of")) & F.col("number").between(F.col("first"), F.col("last")),
    ).select("row.*", (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset")


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of at most 1024 token ids, with their places in packed sequences."""
    pieces = tokenized_pieces(read_table(spark, data_dir, "documents"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).withColumnRenamed("id", "doc_id")
