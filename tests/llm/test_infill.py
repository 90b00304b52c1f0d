"""Fill-in-middle rearrangement against a plain version, and back again."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtrail.llm import infill


def plain(doc_id, text, seed=7, percent=100, suffix_first=50):
    text, digest = text or "", hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    if not text or re.search("<[PSM]>", text) or three % 100 >= percent:
        return len(lines), "plain", None, None, text
    a, b = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if four % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    rng = random.Random(7)
    shared = ["".join(rng.choices("abé日\U0001f600 ,\n", k=700)) for _ in range(4)]
    made = ["".join(rng.choice(shared) for _ in range(rng.randint(1, 6)))[rng.randint(0, 99) :] for _ in range(120)]
    odd = [None, "", "\n", "\n\n\n", "no end", "x<P>y\nz", "a<\nS>b<S\n<\n>", "<", "é" * 300_000, "a\n" * 200_000, "\r\n\x0b x"]
    return made + odd * 3


@pytest.mark.parametrize("settings", [{}, {"seed": 3, "percent": 60, "suffix_first": 10}])
def test_table_of_texts(spark, settings):
    rows = [(i, t, "old") for i, t in enumerate(texts())] + [(None, "a\nb\n", "old"), (5, "twice\nx", None), (5, "twice\nx", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Form string")
    out = infill.fill_in_middle(docs, **settings)
    assert [c.lower() for c in out.columns] == ["doc_id", "text", "form", "lines", "prefix_chars", "middle_chars", "output"]
    out = out.select(*[F.col(c).alias(c.lower()) for c in out.columns])
    got = out.withColumn("restored", infill.restore(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.lines, r.form, r.prefix_chars, r.middle_chars, r.output) == plain(r.doc_id, r.text, **settings)
        assert r.restored == (r.text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    out = infill.fill_in_middle(spark.createDataFrame([], "doc_id long, text string"))
    assert out.collect() == []


def test_shared_passages_are_cut_alike_and_summed_up_once():
    rng = np.random.default_rng(1)
    passage = rng.integers(97, 123, 20_000, np.uint8)
    first, second = (infill.chunk_ends(np.concatenate([rng.integers(97, 123, n, np.uint8), passage])) - n for n in (10, 777))
    assert len(first) > 40 and set(first[first > infill.WINDOW]) == set(second[second > infill.WINDOW])
    find = infill.LineFinder()
    find.read(bytes(passage).decode())
    before = len(find.known)
    find.read("x" + bytes(passage).decode())
    assert len(find.known) == before + 1
