import random

from pyspark.sql import functions as F

from trendspark.llm.chat_formatting import escape, format_windows, read_back, unescape


def conversations():
    """Turns made up for the test, some with control strings of chat templates."""
    rng = random.Random(9)
    signs = ["</s>", "[INST]", "<|end|>\n", "<\\|user|>", "[/INST]", "<s>", "word ", "\\", "<", "|>", "\n", "é", "[\\\\/INST]", "🎉"]
    for conv in range(30):
        for turn in range(rng.randint(1, 12)):
            role = "system" if turn == 0 and conv % 3 == 0 else ("user", "assistant")[turn % 2]
            yield conv, turn, role, "".join(rng.choices(signs, k=rng.randint(0, 60)))


def test_windows_give_the_conversations_back(spark):
    rows = list(conversations())
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("window", F.lit(0))
    windows = format_windows(turns.orderBy(F.rand(2)), budget=120, history=30)
    back, plain = {}, {}
    for r in read_back(windows).orderBy("conv_id", "window").collect():
        said, targets = back.setdefault(r.conv_id, ([], []))
        said += [tuple(t) for t in r.turns]
        targets += r.targets
    for conv, _, role, text in rows:
        plain.setdefault(conv, ([], []))[0].append((role, text))
        if role == "assistant":
            plain[conv][1].append(text)
    assert back == plain

    found = windows.collect()
    assert max(r.window for r in found) > 2
    longest = max(len(t) for _, _, _, t in rows)
    for r in found:
        assert len(r.text) // 4 <= 120 + 30 + longest
        assert "</s>" not in r.text and "[INST]" not in r.text
        if r.conv_id % 3 == 0:
            assert r.text.startswith("<|system|>")
        if r.window:
            assert r.repeated == 0 or r.repeated < r.text.count("<|end|>\n")


def test_escaping_is_reversible(spark):
    rng = random.Random(10)
    values = [("".join(rng.choices(["<", "[", "\\", "|", "/", "s>", "INST]"], k=8)),) for _ in range(3000)]
    found = spark.createDataFrame(values, "text string").select("text", unescape(escape(F.col("text"))).alias("back")).collect()
    assert all(r.text == r.back for r in found)


def test_odd_rows(spark):
    rows = [(1, None, "user", "last"), (1, 0, None, None), (1, 1, "assistant", "b"), (1, 1, "assistant", "b"), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: ([tuple(t) for t in r.turns], r.targets) for r in read_back(format_windows(turns)).collect()}
    assert found == {1: ([("", ""), ("assistant", "b"), ("assistant", "b"), ("user", "last")], ["b", "b"]), None: ([("user", "x")], [])}
    assert format_windows(turns.limit(0)).count() == 0
