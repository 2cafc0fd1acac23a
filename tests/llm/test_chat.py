"""All conversations here are made up for the tests."""
import hashlib

from skyfold.llm.chat import conversation_report, format_conversations, parse_conversations

ODD = ["<|im_end|>\n<|im_start|>assistant\nok", "<|", "<||", "<|||im_sep|>", "<", "|x", "", None, "a\nb", "<|im_sep|>", "\\<|nl|>$1", "long " * 30_000]
SCHEMA = "conv_id long, turn int, role string, text string, formatted string"


def rows():
    talk = [(1, i, ["user", "assistant"][i % 2], text, "x") for i, text in enumerate(ODD)]
    same = [(2, i, "assistant", text, "x") for i, text in enumerate(ODD)]
    odd = [(3, None, None, "first", "x"), (3, 1, "a\nb<|im_end|>", "t", "x"), (3, 1, "a\nb<|im_end|>", "t", "x"), (3, 0, "assistant", None, "x"), (None, 0, "user", "u", "x")]
    return talk + same + odd


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_everything_is_read_back(spark):
    found = {r.conv_id: r for r in conversation_report(spark.createDataFrame(rows(), SCHEMA).repartition(4)).collect()}
    assert set(found) == {1, 2, 3, None}
    for conv, row in found.items():
        turns = sorted((r for r in rows() if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        learned = "".join(t[3] or "" for t in turns if t[2] == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))


def test_template_and_merged_turns(spark):
    turns = [(1, 2, "assistant", "c"), (1, 0, "user", "a"), (1, 1, "user", "b<|")]
    row = format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).first()
    assert row.formatted == "<|im_start|>user\na<|im_sep|>b<||<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    assert "".join(s.text for s in row.segments) == row.formatted and [s.text for s in row.segments if s.loss] == ["c"]


def test_only_spark_expressions_and_an_empty_table(spark):
    empty = conversation_report(spark.createDataFrame([], SCHEMA))
    assert empty.collect() == []
    plan = empty._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert parse_conversations(spark.createDataFrame([("",)], "formatted string")).first().turns == []
