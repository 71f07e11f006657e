import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adscope.llm.chat_format import fold_events, formatted_conversations, read_back, render

LOG = "conv_id long, seq long, message_id long, event string, role string, text string, formatted int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_of_the_conversations_table(spark, small_dir):
    turns = {}
    for r in spark.read.parquet(f"{small_dir}/conversations.parquet").orderBy("conv_id", "turn", "role", "text").collect():
        turns.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    expected = sorted((c, len(t), sha("".join(f"{r}\n{x}\n" for r, x in t)), len(loss := "".join(x for r, x in t if r == "assistant")), sha(loss)) for c, t in turns.items())
    assert sorted(tuple(r)[:5] for r in formatted_conversations(spark, small_dir).collect()) == expected


def test_folds_deltas_edits_and_regenerations(spark):
    # A made-up log of one chat, with rows out of order.
    log = [(1, 0, 1, "message", "user", "Hi"), (1, 1, 2, "message", "assistant", "He"), (1, 3, 2, "delta", None, "o"), (1, 2, 2, "delta", None, "ll"),
           (1, 4, 2, "regenerate", None, None), (1, 5, 2, "delta", None, "Good "), (1, 6, 2, "delta", None, "day"), (1, 7, 1, "edit", None, "Hello"),
           (2, 0, 1, None, None, None), (2, 0, 1, None, None, None), (None, None, None, None, None, "x"), (3, 5, 9, "delta", None, "late")]
    found = fold_events(spark.createDataFrame([(*r, 0) for r in log], LOG).repartition(3)).collect()
    assert sorted(((r.conv_id or 0), r.seq or 0, r.role, r.text) for r in found) == [
        (0, 0, "", "x"), (1, 0, "user", "Hello"), (1, 1, "assistant", "Good day"), (2, 0, "", ""), (2, 0, "", ""), (3, 5, "", "late")]
    assert render(fold_events(spark.createDataFrame([], LOG))).collect() == []


TEXT = st.text("</s>[INST]\\\n$1aé", max_size=30)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(TEXT, st.just("assistant")), TEXT), min_size=40, max_size=60))
def test_any_text_comes_back(spark, turns):
    # Made-up turns from the characters of the control strings.
    rows = spark.createDataFrame([(i // 4, i, r, t) for i, (r, t) in enumerate(turns)], "conv_id long, seq long, role string, text string")
    found = render(rows).select("conv_id", read_back(F.col("formatted")).alias("turns")).orderBy("conv_id").collect()
    assert [(t.role, t.text, t.learned) for r in found for t in r.turns] == [(r, t, r == "assistant") for r, t in turns]


def test_very_long_texts(spark):
    text = "[/INST] \\ </s>\n" * 100_000
    row = render(spark.createDataFrame([(1, 1, "user", text)], "conv_id long, seq long, role string, text string")).select(read_back(F.col("formatted"))[0]["text"]).first()
    assert row[0] == text
