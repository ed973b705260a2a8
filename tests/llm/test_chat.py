"""All conversations here are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from brushwork.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, tokens string, position int"


def _table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)


def _by_hand(rows):
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        talks[conv].append((turn is None, turn or 0, role or "", text or ""))
    out = {}
    for conv, turns in talks.items():
        turns.sort()
        whole = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss = "".join(text for *_, role, text in turns if role == "assistant")
        out[conv] = (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    return out


def _rows():
    draw = random.Random(10)
    marks = ["</s>", "[INST]", "[/INST]", "<s>", "<|turn|>", "<|end|>", "<|text|>", "<\\|end|>", "<\\\\/s>", "[\\INST]", "<<SYS>>", "<</SYS>>", "\\", "<", "🙂", "$1", "word", "\n"]
    rows = []
    for conv in range(150):
        start = draw.random() < 0.5
        for turn in range(draw.randrange(1, 25)):
            role = "system" if start and not turn else ("user", "assistant")[turn % 2]
            rows.append((conv, turn, role, "".join(draw.choice(marks) + draw.choice(["", " "]) for _ in range(draw.choice([0, 3, 40, 400])))))
    rows += [(900, 0, "user", None), (900, 1, None, "x"), (900, 1, "assistant", ""), (900, None, "assistant", "late"), (None, 0, "user", "nobody")]
    rows += [(901, 0, "system", "s " * 5000), (901, 1, "user", "u " * 9000), (901, 2, "assistant", "a " * 9000), (901, 2, "assistant", "a " * 9000)]
    return rows


def test_texts_and_targets_read_back(spark):
    rows = _rows()
    out = chat.read_back(chat.format_conversations(_table(spark, rows), budget=512, history=64)).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in out} == _by_hand(rows)


def test_windows_hold_whole_turns_within_the_budget(spark):
    rows = [(1, 0, "system", "be kind")] + [(1, k, ("assistant", "user")[k % 2], f"turn {k} " + "w " * (k % 50)) for k in range(1, 200)]
    out = sorted(chat.format_conversations(_table(spark, rows), budget=512, history=64).collect(), key=lambda r: r.window)
    assert len(out) > 5 and sum(r.new_turns for r in out) == 200
    opening = f"{chat.BEGIN}system{chat.MIDDLE}be kind{chat.END}"
    for r in out:
        turns = r.text.split(chat.BEGIN)[1:]
        assert sum(len(t.split(chat.MIDDLE)[1].split()) for t in turns) <= 512
        assert r.text.startswith(opening) and len(turns) == r.repeated + r.new_turns
        assert r.window == 1 or r.repeated > 1


def test_long_system_turns_open_every_window(spark):
    for words in (150, 400, 600):
        rows = [(1, 0, "system", "rule " * words)] + [(1, k, ("assistant", "user")[k % 2], f"turn {k} so") for k in range(1, 100)]
        out = chat.format_conversations(_table(spark, rows), budget=512, history=64).collect()
        opening = f"{chat.BEGIN}system{chat.MIDDLE}{'rule ' * words}{chat.END}"
        assert len(out) > 2 and sum(r.new_turns for r in out) == 100
        assert all(r.text.startswith(opening) and r.text.count(opening) == 1 for r in out)
        tokens = [sum(len(t.split(chat.MIDDLE)[1].removesuffix(chat.END).split()) + chat.MARK_TOKENS for t in r.text.split(chat.BEGIN)[1:]) for r in out]
        assert words > 512 or max(tokens) <= 512


def test_tokens_are_given_or_estimated_by_length(spark):
    """Words without spaces are not free, and counts from a tokenizer go before any estimate."""
    rows = [(1, k, ("user", "assistant")[k % 2], "字" * 200) for k in range(40)]
    table = _table(spark, rows)
    longest = max(r.text.count("字") for r in chat.format_conversations(table, budget=1000, history=100).collect())
    assert longest <= 1000 * 4 / 3
    counted = table.withColumn("n", F.when(F.col("turn") < 20, 10))
    windows = sorted(chat.format_conversations(counted, budget=1000, history=100, tokens="n").collect(), key=lambda r: r.window)
    assert windows[0].new_turns >= 20 > windows[-1].new_turns and sum(w.new_turns for w in windows) == 40


def test_no_turns(spark):
    assert chat.read_back(chat.format_conversations(_table(spark, []))).collect() == []
