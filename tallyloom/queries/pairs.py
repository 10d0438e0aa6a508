"""Queries on the key-value tables: ``left_pairs``, ordered by ``pos``, and ``right_pairs``.

Key comparisons are exact and null-safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.folders import new_work_path
from tallyloom.functions.arrays import array_sum
from tallyloom.functions.text import normalize_text
from tallyloom.jobs.lists import save_key_totals
from tallyloom.operators.custom import Aggregator, combine_by_key
from tallyloom.operators.folds import ADD, MAX, Fold
from tallyloom.operators.grouping import (
    cogroup,
    cogroup_in_pages,
    group_rows,
    group_values,
    key_rows_by,
)
from tallyloom.operators.joins import join_on_key
from tallyloom.operators.ordering import (
    get_top_n_per_key,
    compute_median_by_key,
    with_running_totals,
)
from tallyloom.plans.pairs import find_skewed_keys, compute_join_totals, reconcile
from tallyloom.sources.tables import read_table, get_table_path

_SLICED_PAIRS_CTE = """
sliced AS (
    SELECT pair_key, amount,
           (3 * row_number() OVER (ORDER BY pos) - 1) // count(*) OVER () AS slice_no
    FROM left_pairs
)"""

_BOTH_SIDES_CTE = """
both_sides AS (
    SELECT pair_key, amount, true AS is_left FROM left_pairs
    UNION ALL SELECT pair_key, amount, false FROM right_pairs
)"""

_JOIN_SQL_TEMPLATE = """
SELECT coalesce(l.pair_key, r.pair_key) AS pair_key,
       l.amount AS left_amount, r.amount AS right_amount
FROM left_pairs l {} JOIN right_pairs r ON l.pair_key IS NOT DISTINCT FROM r.pair_key
"""


def map_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multiply each amount in ``right_pairs`` by ten, preserving keys and partitioning."""
    pairs = read_table(spark, tables_dir, "right_pairs")
    return pairs.withColumn("amount", F.col("amount").cast("bigint") * 10)


MAP_VALUES_SQL = "SELECT pair_key, amount::BIGINT * 10 AS amount FROM right_pairs"


def reduce_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum the amounts per key. There is no seed, so a key with only null amounts yields null."""
    pairs = read_table(spark, tables_dir, "left_pairs")
    return pairs.groupBy("pair_key").agg(F.sum("amount").alias("total"))


REDUCE_BY_KEY_SQL = (
    "SELECT pair_key, sum(amount)::BIGINT AS total FROM left_pairs GROUP BY 1"
)


def fold_by_key_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save and return each key's sum, seeded with 10 in each of the 3 slices containing the key."""
    source_path = get_table_path(tables_dir, "left_pairs")
    return save_key_totals(
        spark, source_path, new_work_path(spark, "key-totals"), seed=10, slices=3
    )


FOLD_BY_KEY_SQL = f"""
WITH {_SLICED_PAIRS_CTE}
SELECT pair_key, (10 * count(DISTINCT slice_no) + coalesce(sum(amount), 0))::BIGINT AS total
FROM sliced GROUP BY pair_key
"""


def aggregate_by_key_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save each key's seeded sum, and return it with the sum of its seeded per-slice maximums."""
    return save_key_totals(
        spark,
        get_table_path(tables_dir, "left_pairs"),
        new_work_path(spark, "key-totals"),
        seed=10,
        slices=3,
        within=ADD,
        across=ADD,
        also={"peak_total": Fold("amount", seed=10, within=MAX, across=ADD)},
    )


AGGREGATE_BY_KEY_SQL = f"""
WITH {_SLICED_PAIRS_CTE}, partials AS (
    SELECT pair_key, 10 + coalesce(sum(amount), 0) AS total, greatest(10, max(amount)) AS peak
    FROM sliced GROUP BY pair_key, slice_no
)
SELECT pair_key, sum(total)::BIGINT AS total, sum(peak)::BIGINT AS peak_total
FROM partials GROUP BY pair_key
"""


def custom_aggregate_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the count, sum, min, max and mean of each key's amounts with a Python aggregator."""

    def merge(left: tuple, right: tuple) -> tuple:
        if not left[0] or not right[0]:
            return left if left[0] else right
        return (
            left[0] + right[0],
            left[1] + right[1],
            min(left[2], right[2]),
            max(left[3], right[3]),
        )

    def update(acc: tuple, amount: int | None) -> tuple:
        return acc if amount is None else merge(acc, (1, amount, amount, amount))

    def finish(acc: tuple) -> tuple:
        n, total, min_amount, max_amount = acc
        return n, total, min_amount, max_amount, total / n if n else None

    aggregator = Aggregator(
        start=(0, 0, None, None),
        update=update,
        merge=merge,
        finish=finish,
        schema="n bigint, total bigint, lowest int, highest int, mean double",
    )
    pairs = read_table(spark, tables_dir, "left_pairs")
    return combine_by_key(pairs, ["pair_key"], "amount", aggregator)


KEY_SUMMARY_SQL = """
SELECT pair_key, count(amount) AS n, coalesce(sum(amount), 0)::BIGINT AS total,
       min(amount) AS lowest, max(amount) AS highest, sum(amount) / count(amount) AS mean
FROM left_pairs GROUP BY pair_key
"""


def group_values_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collect each key's amounts into a sorted array, and compute its sum."""
    pairs = read_table(spark, tables_dir, "left_pairs")
    groups = group_values(pairs, ["pair_key"], "amount", "amounts")
    return groups.withColumn("total", array_sum("amounts"))


GROUP_VALUES_BY_KEY_SQL = """
SELECT pair_key, list(amount ORDER BY amount NULLS FIRST) AS amounts,
       coalesce(sum(amount), 0)::BIGINT AS total
FROM left_pairs GROUP BY pair_key
"""


def group_rows_by_computed_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group ``right_pairs`` by normalized key (spaces trimmed, ASCII letters lowercased)."""
    pairs = read_table(spark, tables_dir, "right_pairs")
    return group_rows(pairs, normalize_text("pair_key"), "group_key", "members")


GROUP_ROWS_BY_COMPUTED_KEY_SQL = """
SELECT translate(trim(pair_key, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS group_key,
       list({'pair_key': pair_key, 'amount': amount}
            ORDER BY pair_key NULLS FIRST, amount NULLS FIRST) AS members
FROM right_pairs GROUP BY group_key
"""


def group_values_paged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collect each key's sorted amounts in pages of 1,000, for groups too large for one row."""
    pairs = read_table(spark, tables_dir, "left_pairs")
    return cogroup_in_pages({"amounts": pairs}, ["pair_key"], "amount", page_size=1000)


_PAGINATION_SQL_TEMPLATE = """
SELECT {key}, page_no, {values}[1000 * page_no + 1 : 1000 * page_no + 1000] AS {values}
FROM (SELECT *, unnest(range((len({values}) + 999) // 1000)) AS page_no FROM ({groups}))
"""

GROUP_VALUES_PAGED_SQL = _PAGINATION_SQL_TEMPLATE.format(
    key="pair_key", values="amounts", groups=GROUP_VALUES_BY_KEY_SQL
)


def group_rows_paged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group ``right_pairs`` by normalized key, in pages of 1,000 rows."""
    pairs = read_table(spark, tables_dir, "right_pairs")
    keyed_rows = key_rows_by(pairs, normalize_text("pair_key"), "group_key", "member")
    return cogroup_in_pages(
        {"members": keyed_rows}, ["group_key"], "member", page_size=1000
    )


GROUP_ROWS_PAGED_SQL = _PAGINATION_SQL_TEMPLATE.format(
    key="group_key", values="members", groups=GROUP_ROWS_BY_COMPUTED_KEY_SQL
)


def cogroup_two(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cogroup both tables by key, collecting the left and right amounts into sorted arrays."""
    left, right = _read_pair_tables(spark, tables_dir)
    return cogroup(
        {"left_amounts": left, "right_amounts": right}, ["pair_key"], "amount"
    )


COGROUP_TWO_SQL = f"""
WITH {_BOTH_SIDES_CTE}
SELECT pair_key,
       coalesce(list(amount ORDER BY amount NULLS FIRST) FILTER (is_left), []) AS left_amounts,
       coalesce(list(amount ORDER BY amount NULLS FIRST) FILTER (NOT is_left), []) AS right_amounts
FROM both_sides GROUP BY pair_key
"""


def cogroup_four(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cogroup the amounts of four inputs by key, using the left and right tables twice each."""
    left, right = _read_pair_tables(spark, tables_dir)
    inputs = {
        "amounts_0": left,
        "amounts_1": right,
        "amounts_2": left,
        "amounts_3": right,
    }
    return cogroup(inputs, ["pair_key"], "amount")


COGROUP_FOUR_SQL = f"""
SELECT pair_key, left_amounts AS amounts_0, right_amounts AS amounts_1,
       left_amounts AS amounts_2, right_amounts AS amounts_3
FROM ({COGROUP_TWO_SQL})
"""


def cogroup_paged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cogroup left and right amounts by key in pages of 1,000, for groups too large for one row."""
    left, right = _read_pair_tables(spark, tables_dir)
    inputs = {"left_amounts": left, "right_amounts": right}
    return cogroup_in_pages(inputs, ["pair_key"], "amount", page_size=1000)


COGROUP_PAGED_SQL = f"""
WITH {_BOTH_SIDES_CTE}, paged AS (
    SELECT *, (row_number() OVER (PARTITION BY pair_key, is_left ORDER BY amount NULLS FIRST) - 1)
                  // 1000 AS page_no
    FROM both_sides
)
SELECT pair_key, page_no,
       coalesce(list(amount ORDER BY amount NULLS FIRST) FILTER (is_left), []) AS left_amounts,
       coalesce(list(amount ORDER BY amount NULLS FIRST) FILTER (NOT is_left), []) AS right_amounts
FROM paged GROUP BY pair_key, page_no
"""


def join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the inner join of the two tables on ``pair_key``."""
    return _join_pair_tables(spark, tables_dir, "inner")


JOIN_INNER_SQL = _JOIN_SQL_TEMPLATE.format("INNER")


def join_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the left outer join of the two tables on ``pair_key``."""
    return _join_pair_tables(spark, tables_dir, "left")


JOIN_LEFT_SQL = _JOIN_SQL_TEMPLATE.format("LEFT")


def join_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the right outer join of the two tables on ``pair_key``."""
    return _join_pair_tables(spark, tables_dir, "right")


JOIN_RIGHT_SQL = _JOIN_SQL_TEMPLATE.format("RIGHT")


def join_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the full outer join of the two tables on ``pair_key``."""
    return _join_pair_tables(spark, tables_dir, "full")


JOIN_FULL_SQL = _JOIN_SQL_TEMPLATE.format("FULL")


def join_totals_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the joined row count and the sum of amount products for each key in both tables."""
    return compute_join_totals(*_read_pair_tables(spark, tables_dir))


JOIN_TOTALS_BY_KEY_SQL = f"""
SELECT pair_key, count(*) AS joined_rows,
       coalesce(sum(left_amount::HUGEINT * right_amount), 0)::DECIMAL(38, 0) AS product_sum
FROM ({JOIN_INNER_SQL}) GROUP BY pair_key
"""


def reconcile_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report for each key whether the amounts in both tables match, and how many rows differ."""
    return reconcile(*_read_pair_tables(spark, tables_dir))


RECONCILE_PAIRS_SQL = f"""
WITH {_BOTH_SIDES_CTE}, couples AS (
    SELECT pair_key, count(*) AS n
    FROM (SELECT pair_key, amount FROM left_pairs INTERSECT ALL FROM right_pairs) GROUP BY pair_key
), sizes AS (
    SELECT pair_key, count(*) FILTER (is_left) AS lefts, count(*) FILTER (NOT is_left) AS rights
    FROM both_sides GROUP BY pair_key
)
SELECT s.pair_key,
       CASE WHEN rights = 0 THEN 'left_only' WHEN lefts = 0 THEN 'right_only'
            WHEN lefts = n AND rights = n THEN 'same' ELSE 'different' END AS status,
       coalesce(n, 0) AS matched, lefts - coalesce(n, 0) AS left_extra,
       rights - coalesce(n, 0) AS right_extra
FROM sizes s LEFT JOIN couples c ON s.pair_key IS NOT DISTINCT FROM c.pair_key
"""


def top_amounts_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the two largest amounts per key, breaking ties by ascending ``pos``."""
    pairs = read_table(spark, tables_dir, "left_pairs").filter(
        F.col("amount").isNotNull()
    )
    top_amounts = get_top_n_per_key(pairs, ["pair_key"], [F.desc("amount"), "pos"], 2)
    return top_amounts.select("pair_key", "place", "amount", "pos")


TOP_AMOUNTS_PER_KEY_SQL = """
SELECT pair_key, row_number() OVER (PARTITION BY pair_key ORDER BY amount DESC, pos)::INT AS place,
       amount, pos
FROM left_pairs WHERE amount IS NOT NULL QUALIFY place <= 2
"""


def running_total_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the running total of amounts per key, ordered by ``pos``."""
    pairs = read_table(spark, tables_dir, "left_pairs")
    totals = with_running_totals(
        pairs, ["pos"], {"running_total": "amount"}, keys=["pair_key"]
    )
    return totals.drop("amount")


RUNNING_TOTAL_BY_KEY_SQL = """
SELECT pos, pair_key,
       coalesce(sum(amount) OVER (PARTITION BY pair_key ORDER BY pos), 0)::BIGINT AS running_total
FROM left_pairs
"""


def median_amount_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each key's exact median amount without shuffling all its rows to one partition."""
    return compute_median_by_key(
        read_table(spark, tables_dir, "left_pairs"), ["pair_key"], "amount"
    )


MEDIAN_AMOUNT_BY_KEY_SQL = """
SELECT pair_key, median(amount::DOUBLE) AS median
FROM left_pairs WHERE amount IS NOT NULL GROUP BY pair_key
"""


def heavy_pair_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find skewed keys that account for at least 1% of the rows in either table or their join."""
    return find_skewed_keys(*_read_pair_tables(spark, tables_dir), min_share=0.01)


HEAVY_PAIR_KEYS_SQL = f"""
WITH {_BOTH_SIDES_CTE}, sizes AS (
    SELECT pair_key, count(*) FILTER (is_left) AS left_rows,
           count(*) FILTER (NOT is_left) AS right_rows,
           (left_rows * right_rows)::DECIMAL(38, 0) AS joined_rows
    FROM both_sides GROUP BY pair_key
)
SELECT *, greatest(left_rows / nullif(sum(left_rows) OVER (), 0),
                   right_rows / nullif(sum(right_rows) OVER (), 0),
                   joined_rows / nullif(sum(joined_rows) OVER (), 0)) AS share
FROM sizes QUALIFY share >= 0.01
"""


def _read_pair_tables(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "left_pairs"), read_table(
        spark, tables_dir, "right_pairs"
    )


def _join_pair_tables(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    left, right = _read_pair_tables(spark, tables_dir)
    return join_on_key(
        left.select("pair_key", F.col("amount").alias("left_amount")),
        right.select("pair_key", F.col("amount").alias("right_amount")),
        ["pair_key"],
        how,
    )
