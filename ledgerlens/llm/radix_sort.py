"""Ranks over a whole table by a distributed radix sort.

The composite key is cut into digits, the least significant first. Each pass
is a stable counting sort: rows lie in blocks of fixed size, each block counts
its digits, prefix sums over digits and blocks say where the rows of a block
with a given digit begin, and every row moves to its own place. No block, and
so no task, grows with the table or with a frequent value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.columns import stored

BLOCK_ROWS = 1 << 15
DIGIT_BITS = 12


def _digits(rows: DataFrame, keys: list[str]) -> list[Column]:
    """The digits of the composite key, least significant first; leading bits that all rows share give none."""
    bounds = rows.agg(*(F.min(k) for k in keys), *(F.max(k) for k in keys)).first()
    out = []
    for number in reversed(range(len(keys))):
        least, most = bounds[number], bounds[len(keys) + number]
        if least is None:
            continue
        key = F.col(keys[number])
        parts = [(key - F.lit(least), most - least)]
        if most - least >= 1 << 63:  # a difference would not fit: sort by each half
            high = F.shiftright(key, 32)
            parts = [(key.bitwiseAND(F.lit((1 << 32) - 1)), (1 << 32) - 1), (high - F.lit(least >> 32), (most >> 32) - (least >> 32))]
        for value, largest in parts:
            out += [F.shiftright(value, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)).cast("int")
                    for shift in range(0, largest.bit_length(), DIGIT_BITS)]
    return out


def _move(rows: pa.Table, offsets: pa.Table) -> pa.Table:
    """The rows of a block with their new places; ``offsets`` has where each digit of the block begins."""
    rows = rows.take(pa.array(np.argsort(rows["place"].to_numpy(), kind="stable")))
    digit = rows["digit"].to_numpy()
    order = np.argsort(digit, kind="stable")
    held, first = np.unique(digit[order], return_index=True)
    begins = np.zeros(1 << DIGIT_BITS, np.int64)
    begins[offsets["digit"].to_numpy()] = offsets["begins"].to_numpy()
    place = np.empty(len(digit), np.int64)
    place[order] = np.arange(len(digit)) - np.repeat(first, np.diff([*first, len(digit)])) + begins[digit[order]]
    return rows.drop_columns(["digit", "block"]).set_column(rows.column_names.index("place"), "place", pa.array(place))


def with_places(rows: DataFrame, keys: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with ``place``, their position from 0 in ascending order of the bigint columns ``keys``.

    The first key weighs most. Keys must not be null; rows alike in all keys
    keep no particular order. An empty table gives an empty result.
    """
    current = stored(rows.withColumn("place", F.monotonically_increasing_id()), "unsorted_rows")
    digits = _digits(current, keys) or [F.lit(0)]
    for digit in digits:
        placed = current.withColumns({"digit": digit, "block": F.expr(f"place div {block_rows}")})
        counts = stored(placed.groupBy("digit", "block").agg(F.count(F.lit(1)).alias("n")), "digit_counts")
        totals = np.zeros(1 << DIGIT_BITS, np.int64)
        for value, n in counts.groupBy("digit").agg(F.sum("n")).collect():  # at most one row per digit value
            totals[value] = n
        smaller = F.lit((np.cumsum(totals) - totals).tolist())
        earlier = F.sum("n").over(Window.partitionBy("digit").orderBy("block")) - F.col("n")
        offsets = counts.select("block", "digit", (smaller[F.col("digit")] + earlier).alias("begins"))
        current = stored(placed.groupBy("block").cogroup(offsets.groupBy("block")).applyInArrow(_move, current.schema), "sorted_rows")
    return current
