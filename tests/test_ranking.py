"""Rankings, tallies and heavy hitters against brute-force Python over small built rows."""

from __future__ import annotations

import datetime as _dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hitrank import RANKING_COLUMNS, REQUEST_COLUMNS
from hitrank.operators import heavy, ranking

D1, D2, D3 = _dt.date(2024, 7, 1), _dt.date(2024, 7, 2), _dt.date(1970, 1, 1)
SCHEMA = "visitor string, d_time string, http_method string, url string, http_status string, data_size string, dt date"


def _rows():
    rng = random.Random(7)
    rows = []
    # Made-up hosts: one hot host, ties at several ranks, a single-request day.
    for dt, n in ((D1, 400), (D2, 250)):
        for _ in range(n):
            host = rng.choice(["hot.example.com"] * 5 + [f"h{i}.example.net" for i in range(12)])
            url = rng.choice(["/", "/", "/images/logo.gif", "/a", "/b", "/Index.html", "/index.html"])
            rows.append((host, "t", rng.choice(["GET", "POST", "get"]), url, rng.choice(["200", "304", "404"]),
                         rng.choice(["1", "-", "20"]), dt))
    for host in ("x.example.org", "y.example.org", "x.example.org", "y.example.org", "z.example.org"):
        rows.append((host, "t", "GET", "/", "200", "1", D3))
    rows.append(("", "t", "GET", "/", "200", "1", D3))
    return rows


def brute_rank(rows, key, n=None):
    col = REQUEST_COLUMNS.index(key)
    by_day = defaultdict(Counter)
    for r in rows:
        by_day[r[6]][r[col]] += 1
    out = Counter()
    for dt, counts in by_day.items():
        levels = sorted(set(counts.values()), reverse=True)
        rank = {c: i + 1 for i, c in enumerate(levels)}
        for value, c in counts.items():
            if n is None or rank[c] <= n:
                out[(c, value, rank[c], dt, key)] += 1
    return out


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def valid(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.mark.parametrize("key", REQUEST_COLUMNS)
@pytest.mark.parametrize("n", [1, 3])
def test_daily_top_n_matches_brute_force(valid, rows, key, n):
    got = ranking.daily_top_n(valid, key, n)
    assert got.columns == list(RANKING_COLUMNS)
    assert bag(got) == brute_rank(rows, key, n)


def test_dense_rank_keeps_every_value(valid, rows):
    assert bag(ranking.daily_dense_rank(valid, "visitor")) == brute_rank(rows, "visitor")


def test_several_columns_from_one_aggregate(valid, rows):
    got = ranking.daily_top_n(valid, ["visitor", "url"], 3)
    assert bag(got) == brute_rank(rows, "visitor", 3) + brute_rank(rows, "url", 3)
    stacked = ranking.union_rankings(ranking.top_visitors(valid), ranking.top_urls(valid))
    assert bag(stacked) == bag(got)


def test_non_positive_n_gives_no_rows(valid):
    assert ranking.daily_top_n(valid, "url", 0).count() == 0
    assert ranking.daily_top_n(valid, "url", -2).count() == 0


def test_ranking_keys_are_checked(valid):
    for bad in ([], ["dt"], ["referrer"], ["url", "url"]):
        with pytest.raises(ValueError):
            ranking.daily_top_n(valid, bad, 3)


def test_hits_and_tags(valid, rows):
    hits = Counter((r[3], r[6]) for r in rows)
    assert bag(ranking.daily_hits(valid, "url")) == Counter({(v, d, c): 1 for (v, d), c in hits.items()})
    tagged = bag(ranking.tag_dimension(valid, ["url"]))
    assert tagged == Counter({("url", d, v, c): 1 for (v, d), c in hits.items()})


def test_heavy_hitters_match_exact_shares(valid, rows):
    got = {(r["dt"], r["value"]): r["est_count"] for r in heavy.daily_heavy_hitters(valid, "visitor", 0.1).collect()}
    per_day = defaultdict(Counter)
    for r in rows:
        per_day[r[6]][r[0]] += 1
    want = {
        (dt, v): c for dt, counts in per_day.items() for v, c in counts.items() if c >= 0.1 * sum(counts.values())
    }
    assert got == want


def test_top_n_plan_limits_groups_before_the_shuffle(valid):
    plan = ranking.daily_top_n(valid, "url", 3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_top_n_is_contained_in_top_n_plus_one(valid):
    for n in (1, 2, 3):
        smaller = bag(ranking.daily_top_n(valid, ["visitor", "url"], n))
        larger = bag(ranking.daily_top_n(valid, ["visitor", "url"], n + 1))
        assert not smaller - larger


def test_rankings_do_not_depend_on_partitioning_or_time_zone(spark, valid):
    want = bag(ranking.daily_top_n(valid, ["visitor", "url", "http_status"], 3))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for parts, tz in ((1, "UTC"), (7, "Asia/Kolkata"), (13, "America/Los_Angeles")):
            spark.conf.set("spark.sql.session.timeZone", tz)
            got = ranking.daily_top_n(valid.repartition(parts), ["visitor", "url", "http_status"], 3)
            assert bag(got) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
