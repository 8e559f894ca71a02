"""Hit counts and top-K rankings per day.

"Top K" keeps every key whose hits rank among the K highest *distinct* hit
counts of its day (dense ranking), so ties are never cut and a day may
return more than K rows.

Plan shape: clean rows are counted per (date, key) with partial
aggregation, so a hot key collapses to one row per task before the shuffle.
Rankings never sort a day's keys in one task: they rank the distinct hit
values of each day, which are few, and bring the result back to the keys
by a join (a rank per (date, hits) for the full ranking, a hit cut-off per
day for top K).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_COLUMNS = ["host", "method", "endpoint", "protocol", "status"]


def check_k(k: int) -> int:
    """K must be an integer >= 1."""
    if isinstance(k, bool) or not isinstance(k, int) or k < 1:
        raise ValueError(f"top K must be an integer >= 1, got {k!r}")
    return k


def _key_expr(key: str) -> Column:
    if key not in KEY_COLUMNS:
        raise ValueError(f"key must be one of {KEY_COLUMNS}, got {key!r}")
    return F.col(key).cast("string")


def daily_hits(clean: DataFrame, key: str, key_name: str | None = None) -> DataFrame:
    """Clean rows per (date, key). Repeated rows each count.

    ``key_name`` renames the key column (``key`` for a generic report); the
    key is cast to text, so a status reads as its decimal digits.
    """
    name = key_name or key
    col = _key_expr(key) if key_name else F.col(key)
    return clean.groupBy("date", col.alias(name)).agg(F.count(F.lit(1)).alias("hits"))


def _day_window(group_cols: list[str]) -> Window:
    return Window.partitionBy(*group_cols).orderBy(F.col("hits").desc())


def dense_rank_hits(hits: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Add ``rank``: 1 + the number of distinct hit values of the group above this row's.

    Ranks the distinct hit values of each group (a small table: a day with
    n rows has fewer than sqrt(2n) of them) and joins the rank back on
    (group, hits). Adaptive execution broadcasts the small side when its
    measured size allows and otherwise splits skewed join partitions.
    """
    group_cols = ["date"] if group_cols is None else group_cols
    keys = [*group_cols, "hits"]
    levels = hits.select(*keys).distinct()
    ranked = levels.withColumn("rank", F.dense_rank().over(_day_window(group_cols)).cast("int"))
    ranked = ranked.select(*[F.col(c).alias(f"_level_{c}") for c in keys], "rank")
    joined = hits.join(ranked, [F.col(c).eqNullSafe(F.col(f"_level_{c}")) for c in keys], "inner")
    return joined.select(*hits.columns, "rank")


def top_ranked(hits: DataFrame, k: int, group_cols: list[str] | None = None) -> DataFrame:
    """Rows of ``hits`` whose dense rank by hits within their group is <= K.

    A row's dense rank is <= K exactly when its hits reach the K-th largest
    distinct hit value of its group (or the smallest, with fewer values).
    That cut is found from the group's distinct hit values alone (fewer
    than sqrt(2n) for a group of n rows, cut per task to K by a group
    limit) and broadcast back, one row per group: a group is a day, so the
    cut table is bounded by the calendar. No task ever holds all the keys
    of a heavy or tie-ridden day.
    """
    check_k(k)
    group_cols = ["date"] if group_cols is None else group_cols
    levels = hits.select(*group_cols, "hits").distinct()
    order = Window.partitionBy(*group_cols).orderBy(F.col("hits").desc())
    cuts = (
        levels.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= F.lit(k))
        .groupBy(*group_cols)
        .agg(F.min("hits").alias("_cut"))
        .select(*[F.col(c).alias(f"_cut_{c}") for c in group_cols], "_cut")
    )
    on = [F.col(c).eqNullSafe(F.col(f"_cut_{c}")) for c in group_cols]
    joined = hits.join(F.broadcast(cuts), on, "inner")
    return joined.where(F.col("hits") >= F.col("_cut")).select(*hits.columns)


def daily_dense_rank(clean: DataFrame, key: str = "host") -> DataFrame:
    """Every (date, key) with its hits and dense rank within the day."""
    return dense_rank_hits(daily_hits(clean, key))


def top_k_per_day(clean: DataFrame, key: str, k: int, key_name: str | None = None) -> DataFrame:
    """Keys of each day whose hits are among the K highest distinct counts, ties included.

    Sorted by date (NULL first), then hits descending, then key.
    """
    check_k(k)
    name = key_name or key
    top = top_ranked(daily_hits(clean, key, key_name), k)
    return top.orderBy(F.col("date").asc_nulls_first(), F.col("hits").desc(), F.col(name).asc())


def top_hosts_per_day(clean: DataFrame, k: int) -> DataFrame:
    """The most active hosts of each day: date, host, hits."""
    return top_k_per_day(clean, "host", k)


def top_urls_per_day(clean: DataFrame, k: int) -> DataFrame:
    """The most requested URLs of each day: date, endpoint, hits."""
    return top_k_per_day(clean, "endpoint", k)


def top_overall(clean: DataFrame, key: str, k: int) -> DataFrame:
    """Top K keys by hits over the whole log, all dates together, ties included.

    The cut-off is the K-th largest distinct hit value, a scalar subquery
    over the distinct hit values (cut per task to K before they meet in one
    task), so the keys themselves are only filtered, never ranked in one place.
    """
    check_k(k)
    hits = clean.groupBy(key).agg(F.count(F.lit(1)).alias("hits"))
    levels = hits.select("hits").distinct()
    top_levels = levels.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("hits").desc())))
    cut = top_levels.where(F.col("_rank") <= F.lit(k)).agg(F.min("hits")).scalar()
    return hits.where(F.col("hits") >= cut).orderBy(F.col("hits").desc(), F.col(key).asc())


def top_error_urls_per_day(clean: DataFrame, k: int) -> DataFrame:
    """URLs drawing the most 4xx and 5xx responses each day, top K, ties included."""
    errors = clean.where(F.col("status").between(400, 599))
    return top_k_per_day(errors, "endpoint", k)


def top_hosts_and_urls(clean: DataFrame, k: int) -> DataFrame:
    """Both daily top-K reports from one pass over the clean rows.

    Each clean row is expanded into a host row and a URL row, so one
    aggregation and one ranking serve both reports and the input is read
    once. Output: report ('hosts' or 'urls'), date, key, hits.
    """
    check_k(k)
    both = clean.select(
        "date",
        F.inline(
            F.array(
                F.struct(F.lit("hosts").alias("report"), F.col("host").alias("key")),
                F.struct(F.lit("urls").alias("report"), F.col("endpoint").alias("key")),
            )
        ),
    )
    hits = both.groupBy("report", "date", "key").agg(F.count(F.lit(1)).alias("hits"))
    top = top_ranked(hits, k, ["report", "date"])
    return top.select("report", "date", "key", "hits").orderBy(
        "report", F.col("date").asc_nulls_first(), F.col("hits").desc(), "key"
    )
