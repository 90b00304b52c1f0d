import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from jobtrail.llm import line_dedup, packing, simhash

DOCS = "doc_id long, text string, lang string, n_dropped string"


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "en", "x") for i, t in texts], DOCS)


def key(line):
    return re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))


def test_lines_match_a_plain_version(spark):
    texts = [
        (1, "A shared line here\nonly mine, long enough\n\nshort"),
        (2, "  a SHARED line here\t\nshort\nA shared line here\n"),
        (3, "École partagée ici\nanother shared line"),
        (4, "école partagée ici\nAnother Shared Line\r"),
        (5, None),
        (6, ""),
        (7, "twice in one text\ntwice in one text"),
        (9, "short\n" * 3 + "x" * 70_000),
        (10, "x" * 70_000),
    ]
    holders = defaultdict(set)
    for i, t in texts:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == i]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    out = line_dedup.drop_repeated_lines(docs_of(spark, texts))
    assert out.columns == ["doc_id", "text", "lang", "n_dropped", "n_lines"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in out.collect()} == want


def test_lines_of_repeated_and_nameless_rows(spark):
    line = "the very same line"
    rows = line_dedup.drop_repeated_lines(docs_of(spark, [(3, line), (3, line), (None, line), (4, line)])).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, line), (3, line), (3, line), (4, "")]
    assert line_dedup.drop_repeated_lines(docs_of(spark, [])).count() == 0


def plain_fingerprint(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub(r"[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_version():
    rng = random.Random(1)
    texts = [None, "", " \n", "one", "Two Words", "ÀB c d e", " ".join(rng.choice("abcdef") for _ in range(500))]
    for t in texts:
        assert simhash.fingerprint_text(t, 3) % 2**64 == plain_fingerprint(t)
    long = " ".join(str(rng.random()) for _ in range(120_000))
    assert simhash.fingerprint_text(long, 3) % 2**64 == plain_fingerprint(long)


def test_near_fingerprints_lose_no_group(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for p in list(prints)[:60]:
        for _ in range(6):
            p ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(p)
    prints = sorted(prints)
    root = list(range(len(prints)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2:
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    table = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p, i) for i, p in enumerate(prints)], "fp long, node long")
    from jobtrail.operators.graphs import connected_components

    got = {r.node: r.component for r in connected_components(simhash.near_fingerprints(table), table).collect()}
    assert got == {i: find(i) for i in range(len(prints))}


def test_near_duplicate_groups(spark):
    rng = random.Random(2)
    base = [str(rng.randrange(10**6)) for _ in range(3000)]
    near = base[:1500] + ["changed"] + base[1501:]
    texts = [(8, " ".join(base)), (5, " ".join(near)), (9, " ".join(base)), (2, "something else here"), (3, None), (4, " ")]
    docs = docs_of(spark, [*texts, (None, "x y z"), (2, "something else here")])
    got = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect())
    assert got == [(2, 2), (2, 2), (3, 3), (4, 3), (5, 5), (8, 5), (9, 5)]
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 3, 5]
    assert simhash.near_duplicate_groups(docs_of(spark, [])).count() == 0


def test_another_text_of_a_removed_id_stays(spark):
    words = [str(n * 7919) for n in range(3000)]
    near = " ".join([*words[:1500], "changed", *words[1501:]])
    docs = docs_of(spark, [(3, " ".join(words)), (5, near), (5, "a text of its own"), (7, " ".join(words)), (7, "one more text")])
    kept = sorted((r.doc_id, r.text[:4]) for r in simhash.one_per_group(docs).collect())
    assert kept == [(3, "0 79"), (5, "a te"), (7, "one ")]


@pytest.fixture(scope="module")
def tokenizer_path():
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_are_the_tokenizers_ids(spark, tokenizer_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_path)
    texts = [
        None, "", " ", "a", " lead", "tail ", "a  b", "a   b", "x \n y", "x\n \ny", "it's we'll 'tis", "tab\t next",
        "né à l'été 12345 %%% <|endoftext|> end", "a  b", "word " * 3000, "\n\n", "a \nb", "a\n b", "日本語 テキスト",
    ]
    pieces = packing.token_pieces(docs_of(spark, enumerate(texts)), tokenizer_path, 2, 100).collect()
    by = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert p.start == sum(map(len, by[p.doc_id])) and len(p.ids) == 4 * p.length
        by[p.doc_id].append(np.frombuffer(p.ids, "<u4").tolist())
    for i, t in enumerate(texts):
        assert sum(by[i], []) == plain.encode(t or "", add_special_tokens=False).ids + [2], t
        assert all(len(x) == 100 for x in by[i][1:]) and 1 <= len(by[i][0]) <= 100


def least_bins(sizes, capacity):
    """The fewest bins, by trying everything."""
    best = len(sizes)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(sizes):
            best = len(bins)
            return
        for b in range(len(bins)):
            if bins[b] + sizes[i] <= capacity and bins[b] not in bins[:b]:
                bins[b] += sizes[i]
                place(i + 1, bins)
                bins[b] -= sizes[i]
        place(i + 1, [*bins, sizes[i]])

    place(0, [])
    return best


def test_dominance_keeps_an_optimal_packing():
    rng = random.Random(3)
    for _ in range(300):
        capacity = rng.choice([10, 20, 31])
        sizes = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 9))), reverse=True)
        free = Counter(sizes)
        fixed = packing.reduce_by_dominance(free, capacity)
        assert all(sum(f) <= capacity for f, _ in fixed)
        rest = sorted(free.elements(), reverse=True)
        assert Counter(s for f, n in fixed for s in f * n) + free == Counter(sizes)
        assert sum(n for _, n in fixed) + least_bins(rest, capacity) == least_bins(sizes, capacity), sizes


def test_packing_fills_sequences_without_gaps(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([1024, rng.randint(1, 1024), rng.randint(1, 60)]), i) for i in range(3000)]
    pieces = spark.createDataFrame(rows, "doc_id long, length long, offset long")
    out = packing.pack(pieces, bucket_rows=500)
    assert out.columns == ["doc_id", "length", "offset", "sequence_id"]
    filled = defaultdict(list)
    got = out.collect()
    assert sorted(r.doc_id for r in got) == list(range(3000))
    for r in got:
        filled[r.sequence_id].append((r.offset, r.length))
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(filled) <= 1.01 * sum(r[1] for r in rows) / 1024 + 1
    assert packing.pack(pieces.limit(0)).count() == 0
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(1, 2000)], "doc_id long, length long"))
