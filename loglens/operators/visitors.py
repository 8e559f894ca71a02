"""What visitors do over the whole log: visits, returns, searches for weak spots, and URLs that broke."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.plans.workspace import stored

#: A visit ends after this many seconds without a request.
VISIT_GAP = 30 * 60

SUCCEEDED = "status between 200 and 399"
FAILED = "status between 400 and 599"


def visits_per_day(requests: DataFrame) -> DataFrame:
    """Visits begun per date and host (needs ``date``, ``host`` and ``utc_ts``).

    Two requests in one slot of 30 minutes always share a visit, so only the first request of a
    slot can begin one, and only the last of the slot before matters to it. Requests are combined
    by slot before they are shuffled, so the busiest host brings at most 48 rows a day to one task.
    """
    seconds = (F.col("utc_ts") - F.lit("1970-01-01").cast("timestamp_ntz")).cast("interval second").cast("bigint")
    slots = (
        requests.select("host", "date", seconds.alias("at"))
        .groupBy("host", F.floor(F.col("at") / VISIT_GAP).alias("slot"))
        .agg(F.min(F.struct("at", "date")).alias("first"), F.max("at").alias("last"))
    )
    before = F.lag("last").over(Window.partitionBy("host").orderBy("slot"))
    return (
        slots.select("host", "first", before.alias("before"))
        .where(F.col("before").isNull() | (F.col("first.at") - F.col("before") >= VISIT_GAP))
        .groupBy("first.date", "host")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def half_hours(requests: DataFrame) -> DataFrame:
    """One row for each host and half hour with a request (needs ``utc_ts``)."""
    slot = F.window("utc_ts", f"{VISIT_GAP} seconds").start.cast("timestamp_ntz")
    return requests.groupBy("host", slot.alias("slot")).agg(
        F.min("utc_ts").alias("first"), F.max("utc_ts").alias("last"), F.count(F.lit(1)).alias("requests"), F.sum("content_size").cast("bigint").alias("bytes"))


def visits(slots: DataFrame) -> DataFrame:
    """All visits, from the rows of `half_hours`, several of one half hour allowed."""
    slots = slots.groupBy("host", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))
    by_slot = Window.partitionBy("host").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(by_slot) >= F.make_dt_interval(secs=F.lit(VISIT_GAP)), F.lit(True))
    return (slots.withColumn("begins", begins)
            .withColumn("started_at", F.last(F.when(F.col("begins"), F.col("first")), ignorenulls=True).over(by_slot))
            .groupBy("host", "started_at")
            .agg(F.max("last").alias("ended_at"), F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes")))


def peak_visits_per_day(visits: DataFrame) -> DataFrame:
    """The most visits under way at once on each date, and the first instant with so many (needs started_at and ended_at).

    Both ends of a visit belong to it, and a visit that runs past midnight counts on each of its dates. Visits are counted
    by the second they begin or end in, so a day is at most 86,401 rows to the task that adds them up.
    """
    day = F.explode(F.sequence(F.col("started_at").cast("date"), F.col("ended_at").cast("date"))).alias("date")
    midnight = F.col("date").cast("timestamp_ntz")
    begin = F.struct(F.greatest("started_at", midnight).alias("at"), F.lit(1).alias("change"))
    end = F.struct((F.col("ended_at") + F.expr("interval 1 second")).alias("at"), F.lit(-1).alias("change"))
    changes = (visits.select("started_at", "ended_at", day).select("date", F.inline(F.array(begin, end)))
               .where(F.col("at").cast("date") == F.col("date"))
               .groupBy("date", "at").agg(F.sum("change").alias("change")))
    under_way = changes.select("date", "at", F.sum("change").over(Window.partitionBy("date").orderBy("at")).alias("visits"))
    most = F.max("visits").over(Window.partitionBy("date"))
    return (under_way.withColumn("most", most).where("visits = most")
            .groupBy("date").agg(F.max("visits").alias("peak_visits"), F.min("at").alias("peak_at")))


def visitor_retention(clean: DataFrame) -> DataFrame:
    """How many of the hosts first seen on a date have requests on each later date, and their share."""
    days = clean.where(F.col("date").isNotNull()).select("host", "date").distinct()
    first = F.min("date").over(Window.partitionBy("host")).alias("first_date")
    counts = days.select("date", first).groupBy("first_date", "date").agg(F.count(F.lit(1)).alias("hosts"))
    # Every host has a request on its first date, which therefore counts them all.
    all_hosts = F.max("hosts").over(Window.partitionBy("first_date"))
    return counts.withColumn("share", F.col("hosts") / all_hosts)


def probing_hosts(clean: DataFrame) -> DataFrame:
    """Hosts that ask for URLs which never succeeded for anyone: distinct such URLs, requests for them, all requests."""
    pairs = stored(
        clean.groupBy("host", "endpoint").agg(F.count(F.lit(1)).alias("n"), F.max(F.expr(SUCCEEDED)).alias("served")), "host-urls"
    )
    unserved = pairs.groupBy("endpoint").agg(F.max("served").alias("served")).where(~F.col("served"))
    probed = F.col("unserved").isNotNull()
    return (
        pairs.drop("served").join(unserved.select("endpoint", F.lit(True).alias("unserved")), "endpoint", "left")
        .groupBy("host")
        .agg(F.count_if(probed).alias("probed_urls"), F.sum(F.when(probed, F.col("n")).otherwise(0)).alias("probes"),
             F.sum("n").alias("hits"))
        .where(F.col("probed_urls") > 0)
    )


def broken_urls(requests: DataFrame) -> DataFrame:
    """URLs with failures after their last success: that instant, and the failures since (needs ``utc_ts``)."""
    outcomes = stored(
        requests.groupBy("endpoint", "utc_ts").agg(F.max(F.expr(SUCCEEDED)).alias("succeeded"), F.count_if(F.expr(FAILED)).alias("failures"))
        .where(F.col("succeeded") | (F.col("failures") > 0)), "url-outcomes"
    )
    last_failure = F.max(F.when(F.col("failures") > 0, F.col("utc_ts")))
    broken = (
        outcomes.groupBy("endpoint")
        .agg(F.max(F.when(F.col("succeeded"), F.col("utc_ts"))).alias("last_success"), last_failure.alias("last_failure"))
        .where(F.col("last_failure") > F.col("last_success"))
    )
    return (
        outcomes.join(broken, "endpoint").where(F.col("utc_ts") > F.col("last_success"))
        .groupBy("endpoint", "last_success")
        .agg(F.sum("failures").alias("failures"))
    )


def late_lines_per_file(dated: DataFrame, files: DataFrame) -> DataFrame:
    """Lines written before the day in their file's name, per file.

    ``dated`` has a path and a written date for each line, ``files`` a path and its file_date.
    Lines are counted by path and date first, so a file holding most lines costs no more than others.
    """
    per_day = dated.where(F.col("date").isNotNull()).groupBy("path", "date").agg(F.count(F.lit(1)).alias("n"))
    late_by = F.datediff("file_date", "date")
    named = F.col("file_date").isNotNull()
    return (
        files.select("path", "file_date").join(per_day, "path", "left")
        .groupBy("path", "file_date")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("dated_lines"),
             F.coalesce(F.sum(F.when(late_by > 0, F.col("n"))), F.lit(0)).alias("late_lines"),
             F.greatest(F.max(late_by), F.lit(0)).alias("max_days_late"))
        .select("path", "file_date", "dated_lines", F.when(named, F.col("late_lines")).alias("late_lines"),
                F.when(named, F.col("max_days_late")).alias("max_days_late"))
    )
