"""Token alignment against a plain version that tokenizes whole texts."""

import base64
import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from tidemark.llm.token_alignment import align_tokens, bitmap, places_of

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé漢ßи’-.,1_") for _ in range(rng.randint(1, 9))) for _ in range(60)]
    gaps = [" "] * 9 + ["  ", "\n", " \n\t ", " ", "　 ", "\x1f ", ".   "]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(1, 80))) for _ in range(60)]
    # Made-up odd cases: control strings as plain text, SentencePiece's own sign for a space, emoji, only spaces.
    texts += ["</s><|endoftext|> <unk> x", "a ▁b c", "🙂🙂 👩‍👩‍👧 ok", " ", "   ", " lead", "tail ", "\n", "ﬁ Å ①", "the cat " * 300, "\x00 \x01", texts[0], texts[0]]
    return [*enumerate(texts), (None, "the cat"), (500, None), (501, "")]


def _plain(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=FILES[1])
    with open(FILES[0].replace(".json", ".tiktoken"), "rb") as f:
        a_bytes = {int(i): base64.b64decode(t) for t, i in (line.split() for line in f)}
    b_bytes = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    docs, holders = [], Counter()
    for i, text in texts:
        whole = b" " + (text or "").encode()
        x, y = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        parts = [[a_bytes[t] for t in x], [b_bytes(t) for t in y]]
        if not text or any(b"".join(p) != whole for p in parts):
            docs.append((i, [], [], [], Counter()))
            continue
        ends = [[sum(map(len, p[:k + 1])) for k in range(len(p))] for p in parts]
        groups, links = defaultdict(lambda: ([], [])), Counter()
        for side, (ids, own) in enumerate(zip((x, y), ends)):
            for t, e in zip(ids, own):
                groups[min(c for c in set(ends[0]) & set(ends[1]) if c >= e)][side].append(t)
        for g in groups.values():
            links.update((s, t) for s in g[0] for t in g[1])
        holders.update(links.keys())
        docs.append((i, x, y, [groups[c] for c in sorted(groups)], links))
    most = defaultdict(int)
    for (s, _), n in holders.items():
        most[s] = max(most[s], n)
    out = []
    for i, x, y, groups, links in docs:
        said = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append((i, len(x), len(y), len(groups), sum(links.values()), sum(n for p, n in links.items() if holders[p] == most[p[0]]),
                    sum(n * holders[p] for p, n in links.items()), hashlib.sha256(said.encode()).hexdigest() if x else ""))
    return out


@pytest.mark.parametrize("block_docs", [7, 1000])
def test_documents_align_as_when_whole_texts_are_tokenized(spark, block_docs):
    texts = _texts()
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in texts], "doc_id long, text string, block int, a string").repartition(3)
    got = [tuple(r) for r in align_tokens(documents, *FILES, block_docs=block_docs).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(got, key=order) == sorted(_plain(texts), key=order)
    assert any(r[1] == 0 and texts[r[0]][1] for r in got if r[0] is not None and r[0] < 500)


def test_a_table_without_documents_gives_no_rows(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0


def test_bitmaps_give_their_places_back():
    import numpy as np

    for places in ([], [0], [7, 8], list(range(100)), list(range(0, 1000, 3)), list(range(31)) + [999]):
        assert places_of(bitmap(np.array(places, np.int64), 1000), len(places)).tolist() == places
