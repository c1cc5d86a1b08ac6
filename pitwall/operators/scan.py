"""Ordered scans (previous row, running totals) that never need a whole group in one task.

A telemetry session or lap is an ordered series, and many jobs need the
previous sample or a running total along it.  A plain window partitioned by
session puts every sample of a session into one task, and one long
durability session can hold a large share of the archive.  These scans
split each group into blocks of neighbouring rows (``order >> block_bits``, or
by row counts where rows lie far apart), solve each block with a local window, then carry a small
per-block summary (its last row and its totals) from block to block.  No task
ever holds more than one block of one group, and the carried summary has one
row per block.

The ordering column must be integral and unique within a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import deal, materialize

BLOCK_BITS = 16

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


@dataclass(frozen=True)
class Running:
    """A running aggregate ``agg`` of ``expr`` in scan order, named ``name``.

    ``expr`` may use the scanned columns and ``prev_<c>`` for any column in
    the scan's ``previous`` list.  ``inclusive`` counts the current row;
    otherwise only rows before it.  A running aggregate over no non-null value
    is null.
    """

    name: str
    agg: str
    expr: Column
    inclusive: bool = True


def _merge(agg: str, *parts: Column) -> Column:
    """Combine partial aggregates, ignoring nulls; null when all are null."""
    if agg == "max":
        return F.greatest(*parts)
    if agg == "min":
        return F.least(*parts)
    total = F.lit(0)
    for p in parts:
        total = total + F.coalesce(p, F.lit(0))
    any_value = parts[0].isNotNull()
    for p in parts[1:]:
        any_value = any_value | p.isNotNull()
    return F.when(any_value, total)


def _rows_and_gaps(df: DataFrame, keys: list[str], order: str, bits: int) -> tuple[int, bool]:
    """The number of rows, and whether some group's lie so far apart in ``order`` that its blocks are mostly empty."""
    blocks = df.groupBy(*keys, F.shiftright(order, bits).alias("_blk")).agg(F.count("*").alias("n"))
    thin = F.count("*") > 4 + 4 * F.sum("n") / 2.0**bits
    groups = blocks.groupBy(*keys).agg(F.sum("n").alias("rows"), thin.alias("thin"))
    rows, gaps = groups.agg(F.sum("rows"), F.max("thin")).first()
    return rows or 0, bool(gaps)


def row_blocks(df: DataFrame, keys: Sequence[str], order: str, bits: int = BLOCK_BITS, name: str = "_scan_blk") -> DataFrame:
    """Add ``name``: blocks of at most ``2 ** bits`` rows wherever rows lie in ``order``.

    Ranges of ``order`` are halved until each holds few enough rows.  So a
    range that was halved holds more than a block may, and the number of blocks
    follows the number of rows, not the distances between them.
    """
    small = F.shiftright(order, bits).alias("_small")
    counts = materialize(df.groupBy(*keys, small).agg(F.count("*").alias("n")), "scan_blocks")
    level = F.explode(F.sequence(F.lit(1), F.lit(63 - bits))).alias("level")
    ranges = counts.select("*", level).withColumn("range", F.expr("shiftright(_small, level)"))
    fits = ranges.groupBy(*keys, "level", "range").agg(F.sum("n").alias("rows")).where(F.col("rows") <= 2**bits)
    widest = ranges.join(fits, [*keys, "level", "range"], "left_semi").groupBy(*keys, "_small").agg(
        F.max("level").alias("level"))
    start = F.expr("shiftleft(shiftright(_small, coalesce(level, 0)), coalesce(level, 0))")
    return df.withColumn("_small", F.shiftright(order, bits)).join(widest, [*keys, "_small"], "left").withColumn(
        name, start).drop("_small", "level")


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    *,
    previous: Sequence[str] = (),
    running: Sequence[Running] = (),
    descending: bool = False,
    block_bits: int = BLOCK_BITS,
    drop_copies: bool = False,
    gaps: bool = False,
    blocks: str | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` for each column in ``previous`` and one column per ``running``.

    ``prev_<c>`` is ``c`` of the row just before in ``order`` (after, when
    ``descending``) within ``keys``; null for the first row.  A scan with
    ``descending=True`` walks each group from its last row to its first.
    With ``drop_copies`` the input may hold identical copies of a row (equal
    ``keys`` and ``order``); they are dropped inside the scan's own block
    partitioning, so deduplication costs no extra shuffle.  ``gaps`` says that
    rows of a group may lie far apart in ``order``: then they are counted first,
    and blocks are cut by rows if some group needs it.  Otherwise they are only
    counted, so ``df`` should be a stored table or a plain selection from one.

    ``blocks`` names a column with each row's block (neighbouring rows, in the order of
    ``order``), by which and ``keys`` the rows of ``df`` are dealt out already.  They are
    then not shuffled again, but written once with their running values.  This
    gives the ``running`` columns only, and drops ``blocks``.

    Within a block the local window knows every row's predecessor except for
    the block's first row, so running values are kept without that row; the
    block summary carries the first row itself, which is evaluated once the
    previous block's last row is known.
    """
    keys = list(keys)
    cols = list(df.columns)
    blk = "_scan_blk"
    if blocks:
        d = df.withColumnRenamed(blocks, blk)
        cols.remove(blocks)
    else:
        n_rows, far_apart = _rows_and_gaps(df, keys, order, block_bits) if gaps else (df.count(), False)
        if far_apart:
            d = row_blocks(df, keys, order, block_bits, blk)
        else:
            d = df.withColumn(blk, F.shiftright(F.col(order), block_bits))
        d = deal(d, *keys, blk, n_rows=n_rows)
    if drop_copies:
        d = d.dropDuplicates([*keys, blk, order])
    ord_col = F.col(order).desc() if descending else F.col(order).asc()
    local = Window.partitionBy(*keys, blk).orderBy(ord_col)

    first = F.lag(F.lit(True)).over(local).isNull()
    d = d.select(
        "*",
        first.alias("_scan_first"),
        *[F.lag(c).over(local).alias(f"prev_{c}") for c in previous],
    )
    # Running values over the block's rows after its first row.
    d = d.select(
        "*",
        *[F.when(~F.col("_scan_first"), r.expr).alias(f"_scan_v_{r.name}") for r in running],
    )
    d = d.select(
        "*",
        *[
            _AGGS[r.agg](f"_scan_v_{r.name}")
            .over(local.rowsBetween(Window.unboundedPreceding, 0 if r.inclusive else -1))
            .alias(f"_scan_lr_{r.name}")
            for r in running
        ],
    )

    if blocks:
        passed = [f"_scan_v_{r.name}" for r in running if r.inclusive]
        d = materialize(d.drop(*passed, *(f"prev_{c}" for c in previous)), "scanned_blocks")

    # One row per non-empty block: its first row (flagged by the local window),
    # its last values and its last running values.  A block's total is that last
    # running value, never a second sum in another order, so a running sum of
    # steps >= 0 cannot lose a rounding error at a block's border.  Only scalar
    # aggregates run over the rows, so Spark keeps hash aggregation.
    last_of = F.min_by if descending else F.max_by

    def through(r: Running) -> Column:
        so_far = F.col(f"_scan_lr_{r.name}")
        return so_far if r.inclusive else _merge(r.agg, so_far, F.col(f"_scan_v_{r.name}"))

    totals = d.groupBy(*keys, blk).agg(
        *[last_of(F.col(c), F.col(order)).alias(f"_scan_last_{c}") for c in previous],
        *[last_of(through(r), F.col(order)).alias(f"_scan_rest_{r.name}") for r in running],
    )
    firsts = d.where(F.col("_scan_first")).select(
        *keys, blk, *[F.col(c).alias(f"_scan_row_{c}") for c in cols if c not in keys]
    )
    summary = totals.join(firsts, [*keys, blk])
    along = Window.partitionBy(*keys).orderBy(F.col(blk).desc() if descending else F.col(blk))
    carry = summary.select(
        *keys,
        blk,
        *[F.col(f"_scan_row_{c}").alias(c) for c in cols if c not in keys],
        *[F.lag(f"_scan_last_{c}").over(along).alias(f"prev_{c}") for c in previous],
        *[F.col(f"_scan_rest_{r.name}") for r in running],
    )
    # The block's first row, now with its true predecessor.
    carry = carry.select(
        *keys,
        blk,
        *[F.col(f"prev_{c}").alias(f"_scan_cp_{c}") for c in previous],
        *[r.expr.alias(f"_scan_fv_{r.name}") for r in running],
        *[F.col(f"_scan_rest_{r.name}") for r in running],
    )
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    carry = carry.select(
        *keys,
        blk,
        *[f"_scan_cp_{c}" for c in previous],
        *[f"_scan_fv_{r.name}" for r in running],
        *[
            _AGGS[r.agg](_merge(r.agg, F.col(f"_scan_fv_{r.name}"), F.col(f"_scan_rest_{r.name}")))
            .over(before)
            .alias(f"_scan_cr_{r.name}")
            for r in running
        ],
    )
    if blocks:
        # Written, so that Spark knows how small it is before it would shuffle the rows for the join.
        carry = materialize(carry.drop(*(f"_scan_cp_{c}" for c in previous)), "scan_carries")
    joined = d.join(carry, on=[*keys, blk], how="left")

    out = [F.col(c) for c in cols]
    is_first = F.col("_scan_first")
    for c in previous if not blocks else ():
        out.append(F.when(is_first, F.col(f"_scan_cp_{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}"))
    for r in running:
        carried, fv, lr = F.col(f"_scan_cr_{r.name}"), F.col(f"_scan_fv_{r.name}"), F.col(f"_scan_lr_{r.name}")
        if r.inclusive:
            value = F.when(is_first, _merge(r.agg, carried, fv)).otherwise(
                _merge(r.agg, carried, _merge(r.agg, fv, lr)))
        else:
            value = F.when(is_first, carried).otherwise(_merge(r.agg, carried, _merge(r.agg, fv, lr)))
        out.append(value.alias(r.name))
    return joined.select(*out)
