"""Ways through the site, URL groups, response sizes, crawlers and streamed visits, on logs made up for the tests and on the tables."""

import bisect
import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.operators import journeys, urls
from loglens.plans import catalog, pipeline
from loglens.sources import logfiles
from loglens.streaming import visits
from tests.helpers import bag, lines_df


def line(host, seconds, url="/a", status=200, size=10):
    at = dt.datetime(2024, 3, 1) + dt.timedelta(seconds=seconds)
    return f'{host} - - [{at:%d/%b/%Y:%H:%M:%S} -0000] "GET {url} HTTP/1.0" {status} {size}'


def requests(spark, values):
    return pipeline.timed_requests(lines_df(spark, values))


def test_a_host_without_pauses_has_one_visit_over_all_half_hours(spark):
    log = [line("bot.example", 600 * k, f"/{k}") for k in range(50)] + [line("bot.example", 600 * 49, "/end")] * 2
    steps = journeys.visit_steps(requests(spark, log)).orderBy("nr").collect()
    assert [s.nr for s in steps] == list(range(52))
    assert [s.next_endpoint for s in steps] == [s.endpoint for s in steps[1:]] + [None]
    assert len({s.visit for s in steps}) == 1


def test_requests_are_shuffled_once_for_their_visits(spark):
    steps = journeys.visit_steps(requests(spark, [line("a.example", k, f"/{k}") for k in range(20)]))
    steps.collect()
    final = steps._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("REPARTITION_BY_COL") == 2 and "ReusedExchange" in final  # the second one names the first


def test_transitions_add_up(spark, sf_dir):
    found = catalog.url_transitions(spark, sf_dir).collect()
    into, out = Counter(), Counter()
    for t in found:
        into[t.to_endpoint] += t.times
        out[t.from_endpoint] += t.times
    assert into == out
    assert into[None] == catalog.visits_per_day(spark, sf_dir).agg(F.sum("visits")).first()[0]


def test_ranks_solve_their_equations(spark, sf_dir):
    steps = [tuple(r) for r in catalog.url_transitions(spark, sf_dir).collect()]
    names = sorted({u for a, b, _ in steps for u in (a, b)} - {None})
    at, total = {u: k for k, u in enumerate(names)}, Counter()
    for a, _, n in steps:
        total[a] += n
    links = [(at[a], at[b], 0.85 * n / total[a]) for a, b, n in steps if a is not None and b is not None]
    source, target, share = map(np.array, zip(*links, strict=True))
    weight = np.ones(len(names))
    for _ in range(400):
        weight = 1 + np.bincount(target, share * weight[source], len(names))
    found = {r.endpoint: r["rank"] for r in catalog.url_rank(spark, sf_dir).collect()}
    assert set(found) == set(names)
    assert np.allclose([found[u] for u in names], weight / weight.sum(), rtol=1e-5)


def templates_by_hand(hits, most):
    groups, found = {(): [(tuple(p.split("/")), n) for p, n in hits.items()]}, {}
    while groups:
        longer = defaultdict(list)
        for template, paths in groups.items():
            ended = [n for rest, n in paths if not rest]
            if ended:
                found["/".join(template)] = len(ended), sum(ended)
            wide = len({rest[0] for rest, _ in paths if rest}) > most
            for rest, n in paths:
                if rest:
                    longer[(*template, "*" if wide else rest[0])].append((rest[1:], n))
        groups = longer
    return found


@pytest.mark.parametrize("most", [3, 50])
def test_templates_are_those_found_segment_by_segment(spark, sf_dir, most):
    clean = pipeline.clean_lines(logfiles.lines_in_folder(*catalog.log_tables(spark, sf_dir), "logs"))
    odd = [line("a.example", 1, u) for u in ("/", "//", "/item", "/item/", *(f"/item/{k}/photo?x={k}" for k in range(60)), "?q", "*", "/" + "s/" * 500)]
    clean = clean.unionByName(pipeline.clean_lines(lines_df(spark, odd)), allowMissingColumns=True)
    hits = Counter(r.endpoint.split("?")[0] for r in clean.select("endpoint").collect())
    assert {r.template: (r.paths, r.requests) for r in urls.url_templates(clean, most).collect()} == templates_by_hand(hits, most)


def test_size_quantiles_keep_their_error(spark, sf_dir):
    clean = pipeline.clean_lines(logfiles.lines_in_folder(*catalog.log_tables(spark, sf_dir), "logs"))
    sizes = defaultdict(list)
    for r in clean.select("date", "endpoint", "content_size").collect():
        sizes[r.date, r.endpoint].append(r.content_size)
    found = catalog.size_quantiles_per_url(spark, sf_dir).collect()
    assert {(r.date, r.endpoint): r.responses for r in found} == {k: len(v) for k, v in sizes.items()}
    for r in found:
        group = sorted(sizes[r.date, r.endpoint])
        assert r.p50 <= r.p90 <= r.p99
        for p, size in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert size in group
            assert bisect.bisect_left(group, size) <= (p + 0.01) * len(group) and bisect.bisect_right(group, size) >= (p - 0.01) * len(group)


def test_a_tireless_host_is_a_crawler_and_busy_people_are_not(spark, sf_dir):
    found = catalog.detect_crawlers(spark, sf_dir)
    assert found.where("host like '%indexbot%'").select("crawler").collect() == [(True,)]
    assert found.where("crawler").count() <= 3
    people = requests(spark, [line(f"h{k}.example", 60 * k, f"/{k % 7}") for k in range(50)])
    from loglens.operators import crawlers
    assert crawlers.detect_crawlers(people).where("crawler").count() == 0
    assert crawlers.detect_crawlers(people.limit(0)).collect() == []


def test_late_lines_extend_and_join_streamed_visits_whatever_the_order(spark, tmp_path):
    batches = [[line("a.example", 0), line("a.example", 3000), line("b.example", 5)], [line("a.example", 1500, size="-")], [line("a.example", 9000)], []]
    start = dt.datetime(2024, 3, 1)
    expected = bag([("a.example", start, start + dt.timedelta(seconds=3000), 3, 20), ("b.example", start + dt.timedelta(seconds=5), start + dt.timedelta(seconds=5), 1, 10),
                    ("a.example", start + dt.timedelta(seconds=9000), start + dt.timedelta(seconds=9000), 1, 10)])
    for name, order in (("as-sent", batches), ("reversed", batches[::-1])):
        for batch_id, batch in enumerate(order):
            for _ in range(2):  # a batch that is repeated after a stop
                visits.add_lines(lines_df(spark, batch), batch_id, f"{tmp_path}/{name}")
        assert bag(visits.read_visits(spark, f"{tmp_path}/{name}").select("host", "started_at", "ended_at", "requests", "bytes").collect()) == expected
