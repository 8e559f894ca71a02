"""Shared routes, peaks, networks and the publishable log, on logs made up for the tests and on the tables."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from loglens.operators import journeys, networks, publishing, visitors
from loglens.plans import catalog, pipeline
from tests.helpers import lines_df


def line(host, seconds, url="/a"):
    at = dt.datetime(2024, 3, 1) + dt.timedelta(seconds=seconds)
    return f'{host} - - [{at:%d/%b/%Y:%H:%M:%S} -0000] "GET {url} HTTP/1.0" 200 10'


def plain_paths(ways, needed):
    """All paths of two or more steps that `needed` of the ways hold."""
    found, length = {}, 2
    while True:
        taken = Counter(path for way in ways for path in {tuple(way[i:i + length]) for i in range(len(way) - length + 1)})
        taken = {path: n for path, n in taken.items() if n >= needed}
        if not taken:
            return found
        found |= taken
        length += 1


def test_frequent_paths_count_visits_and_skip_reloads(spark):
    routes = {"a.example.org": "/1 /2 /2 /3 /4 /1 /2", "b.example.org": "/0 /1 /2 /3 /4", "c.example.org": "/2 /3 /3 /3", "d.example.org": "/9 /9"}
    log = [line(host, 10 * k, url) for host, way in routes.items() for k, url in enumerate(way.split())]
    found = {tuple(r.urls): r.visits for r in journeys.frequent_paths(pipeline.timed_requests(lines_df(spark, log))).collect()}
    assert found == {("/1", "/2"): 2, ("/2", "/3"): 3, ("/3", "/4"): 2, ("/1", "/2", "/3"): 2, ("/2", "/3", "/4"): 2, ("/1", "/2", "/3", "/4"): 2}


def test_frequent_paths_of_the_tables(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(journeys, "NUMBERED_TOGETHER", 7)  # long visits span many blocks
    requests = pipeline.timed_requests(catalog.scan_gzip_logs(spark, sf_dir))
    visits = defaultdict(list)
    for r in journeys.visit_steps(requests).orderBy("host", "visit", "nr").collect():
        way = visits[r.host, r.visit]
        if not way or way[-1] != r.endpoint:
            way.append(r.endpoint)
    ways = [way for way in visits.values() if len(way) > 1]
    found = {tuple(r.urls): r.visits for r in catalog.frequent_paths(spark, sf_dir).collect()}
    assert found == plain_paths(ways, max(2, -(-len(ways) // 2000)))


def test_no_requests_give_empty_reports(spark):
    nothing = pipeline.timed_requests(lines_df(spark, ["broken"]))
    assert journeys.frequent_paths(nothing).count() == 0
    assert networks.heavy_networks(nothing).count() == 0
    assert publishing.publishable_log(nothing).count() == 0
    assert visitors.peak_visits_per_day(visitors.visits(visitors.half_hours(nothing))).count() == 0


def test_a_visit_past_midnight_counts_on_both_days(spark):
    log = [line("a.example.org", 86_000), line("a.example.org", 87_000), line("b.example.org", 86_400), line("c.example.org", 87_000)]
    requests = pipeline.timed_requests(lines_df(spark, log))
    found = visitors.peak_visits_per_day(visitors.visits(visitors.half_hours(requests))).orderBy("date").collect()
    assert [tuple(r) for r in found] == [(dt.date(2024, 3, 1), 1, dt.datetime(2024, 3, 1, 23, 53, 20)), (dt.date(2024, 3, 2), 2, dt.datetime(2024, 3, 2))]


def plain_networks(hits):
    """Heavy networks by the rule as stated: those with more dots first."""
    inside = defaultdict(set)
    for host in hits:
        parts = host.split(".")
        if len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 for p in parts):
            names = [".".join(parts[:k]) + "." for k in (1, 2, 3)]
        else:
            names = [host[i:] for i, c in enumerate(host) if c == "." and host[i:] != "."]
        for name in names:
            inside[name].add(host)
    heavy = {}
    for name in sorted(inside, key=lambda n: -n.count(".")):
        covered = {h for other in heavy if other.count(".") > name.count(".") for h in inside[other]}
        rest = sum(hits[h] for h in inside[name] - covered)
        if rest * 100 >= sum(hits.values()):
            heavy[name] = len(inside[name]), sum(hits[h] for h in inside[name]), rest
    return heavy


@pytest.mark.parametrize("which", ["made up", "tables"])
def test_heavy_networks(spark, sf_dir, which):
    if which == "tables":
        clean = pipeline.clean_lines(catalog.scan_gzip_logs(spark, sf_dir))
    else:
        hosts = {"10.2.3.4": 30, "10.2.3.5": 2, "10.2.9.1": 1, "10.7.0.1": 1, "a.b.net": 40, "x.b.net": 1, "c.net": 1, "c.net.": 9, "1.2.3.4.": 5,
                 "1.2.3.4.5": 3, "1234.2.3.4": 2, "a..b": 4, "A.b.net": 1, **{f"h{k}.spread.org": 1 for k in range(60)}}
        clean = pipeline.clean_lines(lines_df(spark, [line(h, k) for h, n in hosts.items() for k in range(n)]))
    hits = Counter(r.host for r in clean.select("host").collect())
    found = {r.network: (r.hosts, r.requests, r.rest) for r in networks.heavy_networks(clean).collect()}
    assert found == plain_networks(hits)


def test_publishable_log_hides_hosts_and_rare_urls(spark, sf_dir):
    clean = pipeline.clean_lines(catalog.scan_gzip_logs(spark, sf_dir))
    asked, rows = defaultdict(set), {}
    for r in clean.collect():
        asked[r.endpoint.split("?")[0]].add(r.host)
        rows[r.path, r.line_no] = r
    published, again = (publishing.publishable_log(clean) for _ in range(2))
    pairs = set()
    for r in published.collect():
        was = rows[r.path, r.line_no]
        short = was.endpoint.split("?")[0]
        assert r.endpoint == (short if len(asked[short]) >= 5 else None)
        assert (r.date, r.method, r.protocol, r.status, r.content_size) == (was.date, was.method, was.protocol, was.status, was.content_size)
        pairs.add((was.host, r.visitor))
    assert published.count() == clean.count()
    assert len(pairs) == len({h for h, _ in pairs}) == len({v for _, v in pairs})
    assert published.join(again, "visitor").isEmpty()
