"""Forward fill over an ordered table, as a parallel prefix scan.

Filling a NULL with the nearest earlier non-NULL value is a scan along an
order. Over a whole table (or over one very large group) a single window would
put every row in one task, so the scan is split into levels of segments that
are consistent with the order, from coarse to fine:

1. each finest segment (for example one file, or one ticker-day) is reduced
   to its last non-NULL value per column, with a partial aggregate;
2. walking up the levels, each segment's *carry* is the last non-NULL value of
   the segments before it inside its parent, found with a window over the
   small per-segment summaries; only the coarsest summary (a few rows per
   block) is scanned by one window;
3. one carry row per finest segment is placed ahead of that segment's rows,
   and one window per finest segment fills the rows.

No task ever sees more than one finest segment of rows or one parent's worth of
summaries, so the fill stays parallel however large the table or a single
group grows. The levels must be consistent with the order: sorting by the
level keys (ascending, NULL first) and then by the row order must equal
sorting by the full order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.session import materialize

# Rows that one task sorts and fills at a time.
SEGMENT_ROWS = 1_000_000


def _last_non_null(column: str, order: Column) -> Column:
    """Aggregate: the value of ``column`` on the greatest ``order`` where it is set."""
    return F.max_by(F.col(column), F.when(F.col(column).isNotNull(), order)).alias(column)


def _nulls_first_key(column: str) -> Column:
    """An ordering key that sorts NULL before every value and is never NULL."""
    return F.struct(F.col(column).isNotNull().alias("set"), F.col(column).alias("value"))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    if not keys:
        raise ValueError("summaries are joined on at least one segment key")
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[
        c for c in right.columns if c not in keys
    ])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


def forward_fill(
    df: DataFrame,
    columns: list[str],
    order: list[str],
    levels: list[tuple[str, Column]],
    partition: list[str] | None = None,
) -> DataFrame:
    """Fill NULLs in ``columns`` with the nearest earlier non-NULL value.

    ``partition`` names independent groups (nothing crosses them); within a
    group rows are ordered by the ``levels`` keys, then by ``order``. A NULL
    before the first value of its group stays NULL. Non-NULL values are never
    changed, so filling again changes nothing.
    """
    partition = list(partition or [])
    names = [name for name, _ in levels]
    rows = df.withColumns({name: expr for name, expr in levels})

    def keys_at(depth: int) -> list[str]:
        return partition + names[:depth]

    depth = len(levels)
    finest = keys_at(depth)
    row_order = F.struct(*[F.col(c) for c in order])

    # 1. Last non-NULL value of each finest segment.
    summary = rows.groupBy(*finest).agg(*[_last_non_null(c, row_order) for c in columns])

    # 2. Exclusive carries, level by level, from the finest up.
    carries: list[tuple[int, DataFrame]] = []
    current = summary
    for level in range(depth, 0, -1):
        parent = keys_at(level - 1)
        key = names[level - 1]
        spec = Window.partitionBy(*parent) if parent else Window.partitionBy()
        before = spec.orderBy(F.col(key).asc_nulls_first()).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carries.append(
            (
                level,
                current.select(
                    *keys_at(level),
                    *[F.last(c, ignorenulls=True).over(before).alias(f"_c{level}_{c}") for c in columns],
                ),
            )
        )
        if level > 1:
            current = current.groupBy(*parent).agg(
                *[_last_non_null(c, _nulls_first_key(key)) for c in columns]
            )

    # Total carry of each finest segment: the nearest level that has a value.
    total = carries[0][1]
    for level, carry in carries[1:]:
        total = _join_null_safe(total, carry, keys_at(level))
    total = total.select(
        *finest,
        *[
            F.coalesce(*[F.col(f"_c{lv}_{c}") for lv in range(depth, 0, -1)]).alias(c)
            for c in columns
        ],
    ).where(reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in columns]))

    # 3. Carry rows ahead of each segment, then one window per finest segment.
    marked = rows.withColumn("_row", F.lit(True))
    carry_rows = total.withColumn("_row", F.lit(False))
    unioned = marked.unionByName(carry_rows, allowMissingColumns=True)
    upto = (
        Window.partitionBy(*finest)
        .orderBy(F.col("_row"), *[F.col(c) for c in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = unioned.withColumns(
        {c: F.last(c, ignorenulls=True).over(upto) for c in columns}
    ).where(F.col("_row"))
    return filled.select(*df.columns)


def ffill_by_ticker(
    df: DataFrame,
    columns: list[str],
    order: list[str],
    ticker: str = "Ticker",
    date: str = "Date",
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Fill within each ticker text, ordered by date (NULL first), then ``order``.

    A ticker of up to ``segment_rows`` rows is filled by one window. The rows of larger ones are dealt out by range into
    segments of about that size, which are written once so that they stay as they are, and filled as a scan over
    one summary per segment. So a ticker that holds a third of all rows is filled by many tasks.
    """
    keys = [date, *order]
    upto = Window.partitionBy(ticker).orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def whole(rows: DataFrame) -> DataFrame:
        return rows.withColumns({c: F.last(c, ignorenulls=True).over(upto) for c in columns})

    large = df.groupBy(ticker).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > segment_rows)
    large = materialize(large)
    total = large.agg(F.sum("_rows")).first()[0]
    if not total:
        return whole(df)
    marked = _join_null_safe(df, large, [ticker])
    segmented = materialize(
        marked.where(F.col("_rows").isNotNull())
        .select(*df.columns)
        .repartitionByRange(-(-total // segment_rows), ticker, *keys)
        .withColumn("_segment", F.spark_partition_id())
    )
    split = forward_fill(segmented, columns, keys, [("_segment", F.col("_segment"))], [ticker]).select(*df.columns)
    return whole(marked.where(F.col("_rows").isNull()).select(*df.columns)).unionByName(split)


def ffill_in_file_order(
    df: DataFrame,
    columns: list[str],
    file: str = "file_name",
    line: str = "line_no",
    block_prefix: int = 19,
    chunk_lines: int = 100_000,
) -> DataFrame:
    """Fill across the whole table in (file, line) order, across tickers and files.

    Segments: a fixed-length prefix of the file name (for landed files,
    ``landing/<fetch date>/``), the file, then runs of ``chunk_lines`` lines,
    so even one very large file is filled by many tasks. A fixed-length prefix
    sorts consistently with the full name, so the levels respect the order for
    any names; the prefix length only sets how many files share a block.
    """
    return forward_fill(
        df,
        columns,
        order=[line],
        levels=[
            ("_block", F.substring(F.col(file), 1, block_prefix)),
            ("_file", F.col(file)),
            ("_chunk", F.floor(F.col(line) / F.lit(chunk_lines))),
        ],
    )
