"""Title communities: planted groups, no better single move, and no worse than joining pairs greedily."""

import random
from collections import Counter

from jobtrail.operators import communities as module
from jobtrail.operators.communities import communities, title_communities
from jobtrail.operators.graphs import _title_moves
from jobtrail.sources.tables import read_profiles


def greedy_modularity(pairs, degree, m):
    """Start from single titles and join the two groups that raise the modularity most, until none do."""
    between, degree = Counter(pairs), Counter(degree)
    score = -sum((d / 2 / m) ** 2 for d in degree.values())
    while between:
        gain, a, b = max((w / m - degree[a] * degree[b] / 2 / m**2, a, b) for (a, b), w in between.items())
        if gain <= 0:
            break
        score += gain
        degree[a] += degree.pop(b)
        joined = Counter()
        for (x, y), w in between.items():
            x, y = sorted((a if x == b else x, a if y == b else y))
            joined[x, y] += w * (x != y)
        between = +joined
    return score


def check_quality(moves, group):
    """The grouping has no single move that gains over 1e-6, and at least 0.95 of the greedy modularity."""
    pairs = Counter(tuple(sorted(p)) for p in moves)
    m, degree, total, near = len(moves), Counter(), Counter(), {}
    for (a, b), w in pairs.items():
        for x, y in ((a, b), (b, a)):
            degree[x] += w
            near.setdefault(x, Counter())[group[y]] += w
    assert set(degree) == set(group)
    for node, d in degree.items():
        total[group[node]] += d
    score = sum(w for (a, b), w in pairs.items() if group[a] == group[b]) / m - sum((d / 2 / m) ** 2 for d in total.values())
    for node, d in degree.items():
        worth = lambda g: near[node][g] / m - d * (total[g] - d * (g == group[node])) / 2 / m**2
        assert max([0.0, *map(worth, near[node])]) - worth(group[node]) <= 1e-6
    assert score >= 0.95 * greedy_modularity(pairs, degree, m)


def test_communities_of_the_given_titles(spark, sf0001):
    profiles = read_profiles(spark, sf0001)
    rows = title_communities(profiles).collect()
    members = Counter(r.community for r in rows)
    least = {}
    for r in rows:
        least[r.community] = min(least.get(r.community, r.title), r.title)
        assert r.size == members[r.community]
    assert all(k == v for k, v in least.items())
    moves = [(r.src, r.dst) for r in _title_moves(profiles).where("src <> dst").collect()]
    check_quality(moves, {r.title: r.community for r in rows})


def test_planted_groups_are_found(spark):
    """Made-up graph: four groups of six, all linked inside, with one link to the next group."""
    links = [(6 * g + i, 6 * g + j) for g in range(4) for i in range(6) for j in range(i)]
    links += [(6 * g, (6 * g + 7) % 24) for g in range(4)]
    rows = [(f"{a:02}", f"{b:02}", 1) for x, y in links for a, b in ((x, y), (y, x))]
    edges = spark.createDataFrame(rows, "src string, dst string, w long")
    found = {}
    for r in communities(edges).collect():
        found.setdefault(r.group, set()).add(int(r.node) // 6)
    assert sorted(map(list, found.values())) == [[0], [1], [2], [3]]
    assert communities(edges.limit(0)).count() == 0


def test_random_links_need_few_rounds(spark, monkeypatch):
    """Made-up graph in which nearly every node has many groups to choose from, and all go for the same few."""
    rng = random.Random(8)
    links = [(int(300 * rng.random() ** 2), int(300 * rng.random() ** 2)) for _ in range(1500)]
    links = [(f"{a:03}", f"{b:03}") for a, b in links if a != b]
    edges = spark.createDataFrame([(*x, 1) for a, b in links for x in ((a, b), (b, a))], "src string, dst string, w long")
    tables = []
    monkeypatch.setattr(module, "stored", lambda df, name, keep=module.stored: tables.append(name) or keep(df, name))
    found = {r.node: r.group for r in communities(edges.groupBy("src", "dst").sum("w").toDF("src", "dst", "w")).collect()}
    check_quality(links, found)
    assert tables.count("best-moves") <= 30
