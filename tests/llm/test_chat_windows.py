"""All conversations here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from candela.llm.chat_windows import END, Turn, escape, format_conversations, read_back, read_turns, spans, unescape, windows

TURNS = "conv_id long, turn long, role string, text string, segment int, size string"
PARTS = ["<", "\\", "|", "s>", "/s>", "<SYS>>", "[", "INST]", "/INST]", "a", "</SYS>>", "start|>", "<|end|>", "\n", "é"]


def random_text(rng, parts):
    return "".join(rng.choice(PARTS) for _ in range(rng.randrange(parts)))


def test_control_strings_are_escaped_and_restored():
    rng = random.Random(1)
    for _ in range(20_000):
        text = random_text(rng, 9)
        assert unescape(escape(text)) == text
        assert not re.search(r"<\||</?s>|<</?SYS>>|\[/?INST\]", escape(text))
    assert escape("a < b [c] <b>") == "a < b [c] <b>"


def test_windows_fit_the_budget_and_hold_each_turn_once():
    rng = random.Random(2)
    for _ in range(500):
        sizes = [rng.choice([1, 3, 10, 40, 120]) for _ in range(rng.randrange(0, 30))]
        first = rng.randrange(0, len(sizes) + 1)
        expected = first
        for begin, new, end in spans(sizes, first, 100, 30):
            assert begin <= new == expected < end
            assert sum(sizes[begin:new]) <= 30
            assert sum(sizes[begin:end]) <= 100 or end == new + 1 and begin == new
            assert end == len(sizes) or sum(sizes[begin : end + 1]) > 100
            expected = end
        assert expected == max(first, len(sizes))


def test_windows_repeat_the_system_turn_and_history():
    said = [("system", "be brief"), ("user", "u1"), ("assistant", "a1"), ("user", "u2"), ("assistant", "a2")]
    got = list(windows([Turn(role, text, True, 10) for role, text in said], 40, 10))
    assert [w["repeated"] for w in got] == [0, 2]
    assert re.findall("be brief|u1|a1|u2|a2", got[1]["text"]) == ["be brief", "u2", "a2"]
    assert [[w["text"][s["start"] : s["end"]] for s in w["loss"]] for w in got] == [["a1"], ["a2"]]
    assert [turn for w in got for turn in read_turns(w)] == said
    assert [w["text"].count(END) for w in windows([Turn("system", "only", True, 99)], 40, 10)] == [1]


def expected_digests(rows):
    order = lambda row: (row[1] is not None, row[1] or 0, row[2] or "")
    out = {}
    for conv in {row[0] for row in rows}:
        turns = [(row[2] or "", row[3] or "") for row in sorted((r for r in rows if r[0] == conv), key=order)]
        learned = "".join(text for role, text in turns if role == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        out[conv] = (len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)), len(learned), digest(learned))
    return out


@pytest.mark.parametrize("segment_bytes", [1 << 24, 300])
def test_every_turn_is_read_back_once(spark, segment_bytes):
    rng = random.Random(3)
    rows = []
    for conv in range(30):
        roles = ["system"] * (conv % 3 == 0) + ["user", "assistant"] * (200 if conv == 7 else rng.randrange(1, 8))
        rows += [(conv, turn, role, random_text(rng, 60)) for turn, role in enumerate(roles)]
    rows += [(50, None, None, None), (50, 1, "assistant", None), (50, 3, "tool", "<|end|>"), (50, 3, "assistant", "x" * 5000)]
    rows += [(51, 0, "user", "twice"), (51, 0, "user", "twice"), (52, 0, "system", "alone"), (53, 0, "</s>", "odd role")]
    turns = spark.createDataFrame([(*row, 1, "x") for row in rows], TURNS).repartition(5)
    formatted = format_conversations(turns, len, 400, 100, segment_bytes).cache()
    for read in (read_back(formatted.repartition(7)), read_back(formatted, in_place=True)):
        got = {r.conv_id: tuple(r)[1:5] for r in read.collect()}
        assert got == expected_digests(rows)
    assert (formatted.where("segment > 0").count() > 0) == (segment_bytes == 300)
    system = next(text for conv, turn, _, text in rows if (conv, turn) == (0, 0))
    assert all(escape(system) in r.text for r in formatted.where("conv_id = 0").collect())
    assert any(r.repeated > 0 for r in formatted.where("segment > 0 and number = 0").collect()) == (segment_bytes == 300)
    formatted.unpersist()


def test_no_conversations(spark):
    assert read_back(format_conversations(spark.createDataFrame([], TURNS), len), in_place=True).collect() == []
