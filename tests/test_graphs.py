"""Graph operators against plain-Python union-find and power iteration."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from jobtrail.operators import graphs
from jobtrail.sources.tables import read_profiles


def _date(s):
    if s is None or len(s) != 10:
        return None
    try:
        return dt.date.fromisoformat(s) if s[4] == "-" and s[7] == "-" else None
    except ValueError:
        return None


def _key(v):
    return (v is not None, v if v is not None else "")


def _dated(hist):
    jobs = []
    for j in hist or []:
        j = j.asDict() if j is not None else {"fromDate": None, "title": None, "location": None, "salary": None, "toDate": None}
        d = _date(j["fromDate"])
        if d is not None:
            jobs.append((d, _key(j["title"]), _key(j["location"]), _key(j["salary"]), _key(j["toDate"]), j))
    jobs.sort(key=lambda t: t[:5])
    return [t[5] for t in jobs]


class UF:
    def __init__(self):
        self.p = {}

    def find(self, x):
        self.p.setdefault(x, x)
        while self.p[x] != x:
            self.p[x] = self.p[self.p[x]]
            x = self.p[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.p[max(ra, rb)] = min(ra, rb)


@pytest.fixture(scope="module")
def people(spark, sf0001):
    return [(r.id, r.profile) for r in read_profiles(spark, sf0001).collect()]


def test_title_components(spark, sf0001, people):
    uf, nodes = UF(), set()
    for _, p in people:
        seq = _dated(p.jobHistory if p else None)
        for j in seq:
            if j["title"] is not None:
                nodes.add(j["title"])
                uf.find(j["title"])
        for a, b in zip(seq, seq[1:]):
            if a["title"] is not None and b["title"] is not None and a["title"] != b["title"]:
                uf.union(a["title"], b["title"])
    comp = defaultdict(list)
    for n in nodes:
        comp[uf.find(n)].append(n)
    want = {n: (min(c), len(c)) for c in comp.values() for n in c}
    got = {r.title: (r.component, r.size) for r in graphs.title_transition_components(read_profiles(spark, sf0001)).collect()}
    assert got == want


def test_pagerank(spark, sf0001, people):
    w = defaultdict(float)
    nodes = set()
    for _, p in people:
        seq = _dated(p.jobHistory if p else None)
        nodes.update(j["title"] for j in seq if j["title"] is not None)
        for a, b in zip(seq, seq[1:]):
            if a["title"] is not None and b["title"] is not None and a["title"] != b["title"]:
                w[(a["title"], b["title"])] += 1
    names = sorted(nodes)
    ix = {t: i for i, t in enumerate(names)}
    n = len(names)
    out = np.zeros(n)
    for (a, _), v in w.items():
        out[ix[a]] += v
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n) + 0.85 * r[out == 0].sum() / n
        for (a, b), v in w.items():
            new[ix[b]] += 0.85 * r[ix[a]] * v / out[ix[a]]
        if np.abs(new - r).max() < 1e-14:
            break
        r = new
    got = {row.title: row.score for row in graphs.title_transition_pagerank(read_profiles(spark, sf0001)).collect()}
    assert set(got) == set(names)
    assert max(abs(got[t] - r[ix[t]]) for t in names) < 1e-6
    assert abs(sum(got.values()) - 1) < 1e-9


def test_coworker_components(spark, sf0001, people):
    groups = defaultdict(list)
    for pid, p in people:
        for j in (p.jobHistory or []) if p else []:
            if j is None or j.title is None or j.location is None:
                continue
            lo = _date(j.fromDate)
            hi = dt.date(9999, 12, 31) if j.toDate is None else _date(j.toDate)
            if lo is None or hi is None or hi < lo:
                continue
            groups[(j.title, j.location)].append((lo, hi, pid))
    uf, linked = UF(), set()
    for spans in groups.values():
        for i, (lo1, hi1, a) in enumerate(spans):
            for lo2, hi2, b in spans[i + 1:]:
                if a != b and lo1 <= hi2 and lo2 <= hi1:
                    uf.union(a, b)
                    linked.update((a, b))
    comp = defaultdict(list)
    for x in linked:
        comp[uf.find(x)].append(x)
    want = {x: (min(c), len(c)) for c in comp.values() for x in c}
    got = {r.id: (r.component, r.size) for r in graphs.coworker_components(read_profiles(spark, sf0001)).collect()}
    assert got == want
