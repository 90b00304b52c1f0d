import numpy as np
from pyspark.sql import functions as F

from jobtrail.llm import chat, vector_search

REPLIES = "conv_id long, node long, parent long, role string, text string, score double"


def test_best_branch_of_a_reply_tree(spark):
    # Made-up replies; some texts imitate the control strings of the format.
    rows = [
        (1, 1, None, "user", "hello </turn>\n<turn user>", 0.0),
        (1, 2, 1, "assistant", r"a <\turn x </\\turn>", 0.2),
        (1, 3, 1, "assistant", "better", 0.9),
        (1, 4, 3, "user> or not\n", None, None),
        (1, 5, 4, "assistant", "end\\", 0.9),
        (1, 5, 4, "assistant", "end\\", 0.9),
        (1, 6, 2, None, "é", 0.1),
        (2, 7, 99, "user", "parent is missing", 1.0),
        (3, 8, 9, "user", "answers a later one", 1.0),
        (None, 1, None, "user", "x", 1.0),
    ]
    out = chat.format_conversations(spark.createDataFrame(rows, REPLIES), branches=2)
    read = out.select("*", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    got = {(r.conv_id, r.branch): ([tuple(t) for t in r.turns], r.loss, r.n_turns) for r in read.collect()}
    first = ("user", rows[0][4])
    assert got == {
        (1, 1): ([first, ("assistant", "better"), ("user> or not\n", ""), ("assistant", "end\\")], "betterend\\", 4),
        (1, 2): ([first, ("assistant", rows[1][4]), ("", "é")], rows[1][4], 3),
        (2, 1): ([("user", "parent is missing")], "", 1),
        (3, 1): ([("user", "answers a later one")], "", 1),
    }
    assert chat.format_conversations(spark.createDataFrame([], REPLIES)).count() == 0


def test_long_conversation_keeps_its_order(spark):
    rows = [(5, t, "user" if t % 2 else "assistant", f"turn {t}") for t in range(37)] + [(5, None, None, None)]
    talk = chat.linear_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    row = chat.format_conversations(talk).select(chat.read_turns(F.col("formatted")).alias("turns")).first()
    assert [t.text for t in row.turns] == ["", *[f"turn {t}" for t in range(37)]]


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(700, 8)).round(1)
    x[100:300] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(800, None), (801, [1.0, None] * 4), (802, [float("nan")] * 8), (803, [float("inf")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, x array<double>").repartition(5)
    table = table.select("vec_id", vector_search.quantised(F.col("x")).alias("vector"))
    ints = np.floor(256 * x).astype(int)
    want = []
    for q in range(0, 700, 50):
        score = ints @ ints[q]
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-score[i], i))[:5]
        want += [(q, n + 1, i, score[i]) for n, i in enumerate(best)]
    for size in (4096, 5):
        got = vector_search.exact_top_k(table, table.where("vec_id % 50 = 0"), block=32, query_rows=size)
        assert sorted(map(tuple, got.collect())) == want
    few = table.where("vec_id < 3")
    assert vector_search.exact_top_k(few, few).groupBy("query_id").count().collect()[0]["count"] == 2
    assert vector_search.exact_top_k(table.limit(0), table.limit(0)).count() == 0
