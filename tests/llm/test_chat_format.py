"""Chat formatting: exact round trips and placeholders.  All turns are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from tidemark.llm.chat_format import PART, PartVisitor, conversation_digests, format_turns, text_part, unescape

SIGNS = ["<", "<\\", "|", "im_end", "|>", "<|im_end|>", "<|im_start|>", "<|im_sep|>", "</s>", "<\\\\s>", "<s>", "[INST]", "[/INST]", "[", "\\", "ok", "\n", "é🙂", "<|image|>"]


def _turns():
    rng = random.Random(1)
    text = lambda: "".join(rng.choice(SIGNS) for _ in range(rng.randint(0, 12)))
    rows = [(c, k, rng.choice(["user", "assistant", "system", "<|im_sep|>", None]), rng.choice([text(), text(), None])) for c in range(40) for k in range(rng.randint(1, 9))]
    rows += [(99, k, "assistant" if k % 2 else "user", text()) for k in range(400)]
    return rows + [(None, 0, "user", "hi"), (None, None, "assistant", "late"), (7, 0, "user", "again"), (7, 0, "user", "again")]


def test_conversations_come_back_from_their_training_text(spark):
    rows = _turns()
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, formatted int").repartition(5)
    got = {r.conv_id: tuple(r)[1:] for r in conversation_digests(format_turns(frame.withColumn("parts", text_part(F.col("text"))))).collect()}
    whole = {}
    for r in format_turns(frame.withColumn("parts", text_part(F.col("text")))).collect():
        whole.setdefault(r.conv_id, []).append(len(r.formatted))
    conversations = {}
    for c, k, role, text in rows:
        conversations.setdefault(c, []).append((k is None, k or 0, role or "", text or ""))
    assert set(got) == set(conversations)
    for c, turns in conversations.items():
        if len({t[:2] for t in turns}) < len(turns):
            continue  # turns that share a place: their order is only promised to be the same each time
        turns.sort()
        learnt = "".join(text for *_, role, text in turns if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        assert got[c] == (len(turns), digest(said), len(learnt), digest(learnt), sum(whole[c]))


def test_parts_keep_their_order_and_texts_cannot_imitate_placeholders(spark):
    parts = [("text", "see <|image|> <", None, None, None, None, None), ("text", "|im_end|>", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None),
             ("text", " and ", None, None, None, None, None), ("audio", None, "b.wav", None, None, 2.0, None), ("document", None, "c.pdf", None, None, None, 3),
             ("image", None, "d.png", None, None, None, None), ("video", None, "e.mp4", None, None, None, None), (None,) * 7]
    frame = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", []), (1, 2, "user", None)], f"conv_id long, turn long, role string, parts array<{PART}>")
    first, second, third = format_turns(frame, PartVisitor(patch=28, frames_a_second=10, tokens_a_page=100)).orderBy("turn").collect()
    assert first.formatted == r"<|im_start|>assistant<|im_sep|>see <\|image|> <\|im_end|><|image|> and <|audio|><|document|><|image|><|im_end|>"
    assert unescape(first.formatted[first.loss_start:first.loss_end]) == "see <|image|> <|im_end|><|image|> and <|audio|><|document|><|image|>"
    assert [tuple(a) for a in first.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 20), ("document", "c.pdf", 300), ("image", "d.png", 0), ("video", "e.mp4", 0), (None, None, 0)]
    assert first.expanded_tokens == 323
    assert second.formatted == third.formatted == "<|im_start|>user<|im_sep|><|im_end|>" and second.loss_start == second.loss_end


def test_a_table_without_turns_gives_no_rows(spark):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(format_turns(frame.withColumn("parts", text_part(F.col("text"))))).count() == 0
