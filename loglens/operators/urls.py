"""What the URLs of a site have in common, and how large their responses are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.plans.workspace import scratch, stored


def url_templates(clean: DataFrame, most_values: int = 50) -> DataFrame:
    """URLs grouped by their fixed parts: template, paths (distinct ones) and requests.

    A path is the URL before its first ``?``, in segments between slashes. From the left, a segment becomes ``*`` where
    paths that agree so far have more than ``most_values`` different ones there. One round settles one segment of all
    paths. Where no more than ``most_values`` paths agree, nothing further to the right can vary enough, so they are done
    and keep the rest as it is. That ends the rounds early however many segments a URL has.
    """
    path = F.substring_index("endpoint", "?", 1)
    with scratch(clean.sparkSession) as keep:
        paths = clean.groupBy(path.alias("path")).agg(F.count(F.lit(1)).alias("requests"))
        open_paths = keep(paths.select("requests", F.lit("").alias("template"), F.split("path", "/").alias("rest")), "paths")
        done = []
        while True:
            several = keep(open_paths.groupBy("template").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most_values).drop("n"), "several")
            done.append(open_paths.join(several, "template", "left_anti"))
            if several.isEmpty():
                break
            varied = open_paths.where("size(rest) > 0").join(several, "template")
            done.append(open_paths.where("size(rest) = 0").join(several, "template"))
            first = F.element_at("rest", 1)
            wide = (varied.select("template", first.alias("value")).distinct().groupBy("template").agg(F.count(F.lit(1)).alias("n"))
                    .select("template", (F.col("n") > most_values).alias("wide")))
            segment = F.when(F.col("wide"), "*").otherwise(first)
            open_paths = keep(varied.join(wide, "template").select(
                "requests", F.concat("template", F.lit("/"), segment).alias("template"), F.slice("rest", 2, F.size("rest")).alias("rest")), "paths")
        found = done[0]
        for part in done[1:]:
            found = found.unionByName(part)
        # The first segment also got a slash in front.
        template = F.substring(F.concat_ws("/", "template", F.array_join("rest", "/")), 2, 1 << 30)
        settled = F.substring("template", F.lit(2), F.length("template"))
        return stored(found.groupBy(F.when(F.size("rest") > 0, template).otherwise(settled).alias("template"))
                      .agg(F.count(F.lit(1)).alias("paths"), F.sum("requests").alias("requests")), "url-templates")


def size_quantiles_per_url(clean: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median, 90 % and 99 % quantile of the response sizes per day and URL.

    Estimated with a mergeable summary, within a rank of one in ``accuracy``; each is a size that occurs. Every task sums up its own
    rows first, so the most requested URL costs no more than others.
    """
    sizes = F.percentile_approx(F.col("content_size").cast("bigint"), [0.5, 0.9, 0.99], accuracy)
    return (clean.groupBy("date", "endpoint").agg(F.count(F.lit(1)).alias("responses"), sizes.alias("sizes"))
            .select("date", "endpoint", "responses", *(F.col("sizes")[k].alias(name) for k, name in enumerate(("p50", "p90", "p99")))))
