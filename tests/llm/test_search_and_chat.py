"""Vector search against its SQL, and chat windows against their turns."""

import duckdb
import pytest

from larder.llm.chat import conversation_digests, escape, format_windows, unescape
from larder.llm.search import NEAREST_EMBEDDINGS_SQL, nearest_embeddings, top_inner_products


def test_search_matches_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM '{sf001}/embeddings.parquet'")
    assert sorted(map(tuple, nearest_embeddings(spark, sf001).collect())) == sorted(con.execute(NEAREST_EMBEDDINGS_SQL).fetchall())


def test_search_ties_and_odd_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(9)] + [(20, None), (21, [1.0, None]), (22, [float("nan"), 1.0]), (23, []), (None, [9.0, 9.0]), (24, [1.0])]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    found = top_inner_products(vectors, vectors.where("id IN (0, 8, 20, 24)"), 3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.id, r.score) for r in found] == [(0, 1, 5.0), (0, 2, 5.0), (0, 3, 5.0), (8, 0, 5.0), (8, 1, 5.0), (8, 2, 5.0)]
    assert top_inner_products(vectors.limit(0), vectors, 3).count() == 0


def test_chat_windows_repeat_history_but_no_target(spark):
    # Made-up turns, one of which holds the template's own marks.
    turns = [(1, 0, "system", "be brief")] + [(1, t, ("assistant", "user")[t % 2], f"<|end|> <\\|text|> said {t} " + "word " * 20) for t in range(1, 30)]
    turns += [(2, None, None, None), (3, 1, "assistant", ""), (3, 1, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = format_windows(table, budget=200, history=60)
    found = windows.where("conv_id = 1").orderBy("window").collect()
    assert len(found) > 2 and all(w.n_tokens <= 200 and "system<|text|>be brief" in w.text for w in found)
    assert all(w.n_repeated > 1 for w in found[1:])
    learnt = [w.text[s.start : s.start + s.length] for w in found for s in w.loss]
    assert len(learnt) == sum(r == "assistant" for c, _, r, _ in turns if c == 1)
    digests = {r.conv_id: r for r in conversation_digests(windows).collect()}
    assert {c: r.n_turns for c, r in digests.items()} == {1: 30, 2: 1, 3: 2}
    assert digests[1].loss_chars == sum(len(x) for c, _, r, x in turns if c == 1 and r == "assistant")
    assert format_windows(table.limit(0)).count() == 0
    again = table.select(unescape(escape("text")).alias("a"), "text").where("NOT a <=> text")
    assert again.count() == 0
    unnamed = format_windows(table.where("conv_id = 1").selectExpr("CAST(NULL AS long) AS conv_id", "turn", "role", "text"), budget=200, history=60)
    assert [tuple(w)[1:] for w in unnamed.orderBy("window").collect()] == [tuple(w)[1:] for w in found]
    with pytest.raises(ValueError):
        format_windows(table, budget=10, history=8)
