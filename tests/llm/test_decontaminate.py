import random
import re

from jobtrail.llm import decontaminate


def plain(docs, items, length=13):
    split = lambda t: re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(r"[A-Z]", lambda m: m[0].lower(), t or "")
    )
    windows = {}
    for i, t in items:
        w = split(t)
        if w and i is not None:
            for a in range(max(1, len(w) - length + 1)):
                windows.setdefault(tuple(w[a : a + length]), set()).add(str(i))
    out = []
    for d, t in docs:
        w, hit, found = split(t), set(), set()
        for a in range(len(w)):
            for n in {len(x) for x in windows}:
                if tuple(w[a : a + n]) in windows and a + n <= len(w):
                    hit |= set(range(a, a + n))
                    found |= windows[tuple(w[a : a + n])]
        out.append((d, len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


def rows(spark, docs, items, **more):
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted(map(tuple, decontaminate.contamination(docs, items, **more).collect()), key=str)


def test_matches_a_plain_version(spark):
    rng = random.Random(1)
    say = lambda n: " ".join(rng.choice(["the", "of", "Été", "a1", "no", "yes", "x", "y"]) for _ in range(n))
    items = [(i, say(rng.choice([1, 2, 5, 13, 14, 30]))) for i in range(12)]
    items += [(20, items[5][1]), (21, None), (22, "..."), (None, say(20)), (23, "ÉTÉ the of")]
    docs = [(i, f"{say(rng.randint(0, 40))}, {rng.choice(items)[1]}! {say(rng.randint(0, 40))}") for i in range(40)]
    docs += [(50, None), (51, ""), (52, items[5][1].upper()), (52, items[5][1].upper()), (None, items[4][1])]
    docs += [(53, say(6000) + "\n" + say(30))]
    want = plain(docs, items)
    assert any(r[4] for r in want) and not all(r[4] for r in want)
    assert rows(spark, docs, items) == want


def test_long_items_only_and_parts_of_a_large_benchmark(spark):
    rng = random.Random(2)
    say = lambda n: " ".join(rng.choice("abcdefgh") for _ in range(n))
    items = [(i, say(40)) for i in range(10)]
    docs = [(i, f"{say(100)} {items[i % 10][1][i:]} {say(300)}") for i in range(30)]
    want = plain(docs, items)
    assert rows(spark, docs, items) == want
    assert rows(spark, docs, items, most=40) == want


def test_empty_tables_and_the_filter(spark):
    docs = [(1, "one two three"), (None, "four"), (2, "a clean text of its own")]
    assert rows(spark, docs, []) == sorted([(1, 3, 0, [], False), (None, 1, 0, [], False), (2, 6, 0, [], False)], key=str)
    assert rows(spark, [], [(1, "one two")]) == []
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, items long")
    items = spark.createDataFrame([(1, "two three")], "item_id long, text string")
    kept = decontaminate.without_contaminated(table, items)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {None, 2}
    both = spark.createDataFrame([(1, "one two three"), (1, "a clean text"), (1, None)], "doc_id long, text string")
    assert {r.text for r in decontaminate.without_contaminated(both, items).collect()} == {"a clean text", None}
