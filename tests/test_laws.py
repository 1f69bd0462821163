"""Queries without a fixed answer, checked against their laws and against brute force."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from citylens.functions.people import epoch_day
from citylens.operators.ranking import repeated
from citylens.plans import jobs
from tests.conftest import data_dir

AS_OF = epoch_day("2022-10-26")


def _rows(base: str, table: str) -> list[dict]:
    return pq.read_table(f"{base}/{table}.parquet").to_pylist()


def _finite(v) -> bool:
    return v is not None and not math.isnan(v) and not math.isinf(v)


def _age(b):
    if b is None:
        return None
    d = AS_OF - b
    return int(math.copysign((abs(d) * 2 + 365) // 730, d)) if d else 0


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request) -> str:
    return data_dir(request.param)


def test_approx_price_quartiles_within_rank_error(spark, base):
    prices = defaultdict(list)
    for r in _rows(base, "price"):
        if r["product_id"] is not None and _finite(r["price"]):
            prices[r["product_id"]].append(r["price"])
    got = {r.product_id: r for r in jobs.approx_price_quartiles(spark, base).collect()}
    assert set(got) == set(prices)
    for pid, values in prices.items():
        values.sort()
        n = len(values)
        row = got[pid]
        assert row.obs_cnt == n
        assert row.q1 <= row.q2 <= row.q3
        for p, q in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks, (pid, q)
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_counts_within_five_percent(spark, base):
    users = defaultdict(set)
    for r in _rows(base, "demography"):
        if r["city_id"] is not None and r["user_id"] is not None:
            users[r["city_id"]].add(r["user_id"])
    for r in jobs.approx_distinct_users_per_city(spark, base).collect():
        exact = len(users[r.city_id])
        assert abs(r.approx_user_cnt - exact) <= max(1, 0.05 * exact)
    products = defaultdict(set)
    for r in _rows(base, "price"):
        if r["city_id"] is not None and r["product_id"] is not None:
            products[r["city_id"]].add(r["product_id"])
    got = jobs.approx_distinct_products_per_city(spark, base).collect()
    assert len(got) == len({r["city_id"] for r in _rows(base, "price") if r["city_id"] is not None})
    for r in got:
        exact = len(products[r.city_id])
        assert abs(r.approx_product_cnt - exact) <= max(1, 0.05 * exact)


def test_approx_median_age_within_rank_error(spark, base):
    ages = defaultdict(list)
    for r in _rows(base, "demography"):
        a = _age(r["birth_date"])
        if r["city_id"] is not None and a is not None:
            ages[r["city_id"]].append(a)
    got = jobs.approx_median_age_by_city(spark, base).collect()
    assert {r.city_id for r in got} == set(ages)
    for r in got:
        values = sorted(ages[r.city_id])
        n = len(values)
        assert r.age_cnt == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r.median_age]
        assert ranks and min(abs(k - 0.5 * n) for k in ranks) <= 0.01 * n + 1


def test_frequent_products_bounds(spark, base):
    counts = Counter(r["product_id"] for r in _rows(base, "price") if r["product_id"] is not None)
    n = sum(counts.values())
    got = {r.product_id: r.approx_cnt for r in jobs.frequent_products_approx(spark, base).collect()}
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.009 * n:
            assert pid not in got
    for pid, c in got.items():
        assert counts[pid] - 0.001 * n <= c <= counts[pid]


def test_price_sample_is_a_sub_bag_within_bounds(spark, base):
    rows = _rows(base, "price")
    def key(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
    population = Counter(key((r["city_id"], r["product_id"], r["price"])) for r in rows)
    sample = [tuple(r) for r in jobs.price_sample_by_city(spark, base).collect()]
    drawn = Counter(key(r) for r in sample)
    assert all(population[k] >= c for k, c in drawn.items())
    per_city = Counter(r["city_id"] for r in rows)
    kept = Counter(r[0] for r in sample)
    for city, n in per_city.items():
        assert abs(kept[city] - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1


def test_city_id_components_match_union_find(spark, base):
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in _rows(base, "rs_city"):
        if r["ok_city_id"] is not None and r["rs_city_id"] is not None:
            a, b = find(("ok", r["ok_city_id"])), find(("rs", r["rs_city_id"]))
            if a != b:
                parent[a] = b
    least = {}
    for node in list(parent):
        if node[0] == "rs":
            root = find(node)
            least[root] = min(least.get(root, node[1]), node[1])
    want = {node: least[find(node)] for node in parent}
    got = {(r.side, r.id): r.component_id for r in jobs.city_id_components(spark, base).collect()}
    assert got == want


def _canonical(name):
    if name is None:
        return None
    s = " ".join(unicodedata.normalize("NFC", name).split())
    return s or None


def test_normalized_city_names_and_collisions(spark, base):
    rows = _rows(base, "city")
    got = [(r.city_id, r.city_name, r.changed)
           for r in jobs.normalized_city_names(spark, base).collect()]
    want = [(r["city_id"], _canonical(r["city_name"]),
             _canonical(r["city_name"]) != r["city_name"]) for r in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    ids = defaultdict(set)
    for r in rows:
        if r["city_id"] is not None and _canonical(r["city_name"]) is not None:
            ids[_canonical(r["city_name"])].add(r["city_id"])
    want_c = {k: sorted(v) for k, v in ids.items() if len(v) >= 2}
    got_c = {r.city_name: list(r.city_ids) for r in jobs.city_name_collisions(spark, base).collect()}
    assert got_c == want_c


def test_users_by_country_names(spark, base):
    names = defaultdict(set)
    for r in _rows(base, "countries"):
        if r["country_id"] is not None and r["country_name"] is not None:
            names[r["country_id"]].add(r["country_name"].strip())
    counts = Counter(r["country_id"] for r in _rows(base, "demography"))
    got = {r.country_id: (r.country_name, r.user_cnt) for r in jobs.users_by_country(spark, base).collect()}
    want = {k: (min(names[k]) if names.get(k) else None, c) for k, c in counts.items()}
    assert got == want


def test_distinct_profiles_and_upsert(spark, base):
    rows = _rows(base, "demography")
    distinct = jobs.distinct_user_profiles(spark, base)
    assert distinct.count() == len({tuple(r.values()) for r in rows})
    current = jobs.user_profile_upsert(spark, base)
    users = {r["user_id"] for r in rows if r["user_id"] is not None}
    assert current.count() == len(users) == current.select("user_id").distinct().count()
    from citylens.operators.profiles import merge_profiles
    again = merge_profiles(current, current.limit(0))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, current.collect()), key=repr)


def test_rows_are_repeated_as_often_as_counted(spark):
    counted = spark.createDataFrame([("a", 1), ("b", 10), ("c", 25), ("d", 30)], "x string, cnt long")
    got = Counter(r.x for r in repeated(counted, "cnt", at_once=10).collect())
    assert got == {"a": 1, "b": 10, "c": 25, "d": 30}
