"""Encoding and decoding against the tokenizers library."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from jobtrail.llm import byte_pairs
from jobtrail.llm.jobs import encoded_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    None,
    "",
    " ",
    "\n\n  two  words \t",
    "It's 'S we'll  don't\r\n\x85x\x1cx y",
    "a <|endoftext|> b<|endoftext|><|endoftext|>",
    "<|endoftext",
    "日本語 ՘a՘ ՘b \U0001f600é é ½ ² Ⅷ",
    "a" * 30_000,
    "ab" * 150 + " " * 5_000 + "x",
    "the same words again and again " * 20_000,
]


@pytest.fixture(scope="module")
def reference():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(PATH)


def ids_of(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


def test_table_of_texts(spark, reference):
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choices("the rn'sé12,.\n", k=rng.randint(1, 200))) for _ in range(200)]
    rows = [(i, t, "old") for i, t in enumerate([*texts, texts[4]])]
    docs = spark.createDataFrame(rows, "n int, text string, IDS string").repartition(3)
    out = byte_pairs.encode(docs, PATH)
    assert [c.lower() for c in out.columns] == ["n", "text", "ids"]
    got = out.select("n", "text", "ids", byte_pairs.decode(out["ids"], PATH).alias("decoded")).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == ids_of(reference, r.text)
        assert r.decoded == reference.decode(ids, skip_special_tokens=False) == (r.text or "")


def test_documents_are_encoded_before_any_is_decoded(spark, reference, tmp_path):
    texts = [*TEXTS, *[f"{i} made-up words" for i in range(byte_pairs.AT_ONCE * 2)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    out = encoded_documents(spark, str(tmp_path))
    # One Python step at a time: workers that encode and workers that decode would need twice the memory.
    assert out._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for row in out.collect():
        ids = ids_of(reference, texts[row.doc_id])
        assert (row.n_tokens, row.ids_sha256) == (len(ids), digest(np.array(ids, "<u4").tobytes()))
        assert row.decoded_sha256 == digest((texts[row.doc_id] or "").encode())


def test_empty_table(spark):
    out = byte_pairs.encode(spark.createDataFrame([], "text string"), PATH)
    assert out.columns == ["text", "ids"] and out.collect() == []


def test_half_a_character_is_replaced(spark, reference):
    ids = ids_of(reference, "日")[:1]
    row = spark.createDataFrame([(bytearray(np.array(ids, "<u4").tobytes()),), (None,)], "ids binary")
    got = [r.t for r in row.select(byte_pairs.decode(row["ids"], PATH).alias("t")).collect()]
    assert got == [reference.decode(ids, skip_special_tokens=False), None]


def test_lexicon_finds_its_words_and_no_others():
    rng = random.Random(6)
    words = {bytes(rng.choices(b"abc", k=rng.randint(1, 7))): [rng.randrange(9) for _ in range(rng.randint(1, 3))] for _ in range(400)}
    lexicon = byte_pairs.Lexicon(byte_pairs.compile_lexicon(words))
    asked = [bytes(rng.choices(b"abcd", k=rng.randint(0, 8))) for _ in range(3000)] + [*words]
    for word, ids in zip(asked, lexicon.find(asked)):
        assert words.get(word) == (None if ids is None else ids.tolist())
    assert byte_pairs.Lexicon(byte_pairs.compile_lexicon({})).find([b"a", b""]) == [None, None]


def test_equal_word_ends_share_states():
    words = {a + b: [1] for a in (b"un", b"re", b"") for b in (b"do", b"tie", b"wind")}
    lexicon = byte_pairs.Lexicon(byte_pairs.compile_lexicon(words))
    starts = {w[:i] for w in words for i in range(len(w) + 1)}
    assert len(lexicon.final) == len({frozenset(w[len(s) :] for w in words if w.startswith(s)) for s in starts})


def test_frequent_words_are_counted_over_all_rows(spark):
    docs = spark.createDataFrame([("a a b",), (" a",), (None,), (" c a",)], "text string")
    counts = Counter({" a": 3, "a": 1, " b": 1, " c": 1})
    assert set(byte_pairs.frequent_words(docs, 2)) == {w for w, n in counts.items() if n * 2 >= 6}
    assert set(byte_pairs.frequent_words(docs, 6)) == set(counts)


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        byte_pairs.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
