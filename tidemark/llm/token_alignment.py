"""Alignment of two tokenizers over a corpus, from inverted bitmaps of the token pairs they link.

Tokenizer A is a byte-level BPE (a ``tokenizers`` file), B a SentencePiece BPE with byte fallback.  Both
read a space and the text.  Places where tokens of both end cut the bytes into groups, and every A token of
a group is linked with every B token of it.

1. Each task takes documents as blocks of bounded size and inverts them: for every linked pair a compressed
   bitmap of the documents that hold it, and one further bitmap for each binary digit of how often they do
   (its multiplicity planes).  The blocks of a pair are disjoint, so their OR is their union, and the
   number of documents that hold a pair is the sum of their bit counts.
2. The counts go back along the same bitmaps, block by block, and add up to the scores of each document.

Texts are tokenized once, and each distinct stretch between single spaces once a block: neither tokenizer
joins a letter with a space behind it, so both end there.  (A piece that did so is refused when the file is read.)

Defined cases: a missing or empty text, and one that a tokenizer does not give back byte for byte, has no
tokens; documents without ``doc_id`` and repeated rows count as documents of their own; extra columns are
ignored; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize

#: Size of a block: characters of text, and documents (positions must fit into 16 bits).
BLOCK_CHARS = 8_000_000
BLOCK_DOCS = 1 << 15

#: Single spaces between characters that are neither white space nor SentencePiece's sign for a space.
_BETWEEN = re.compile("(?<=[^\\s▁]) (?=[^\\s▁])")

#: How byte-level BPE splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_DOC = {"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string()}
_POSTING = {"a": pa.int32(), "b": pa.int32(), "plane": pa.int32(), "held": pa.int64(), "bitmap": pa.binary()}
_INVERTED = {"block": pa.int64(), "place": pa.int32()} | _DOC | _POSTING


class Stretches(NamedTuple):
    """Tokens, groups and links of distinct pieces of text.

    ``sizes`` has a row for each of n_a, n_b, n_groups and n_links.  The pairs of piece ``i``, as
    ``a << 32 | b``, are those from ``first[i]`` to ``first[i + 1]``, and ``times`` says how often each is linked.
    """

    valid: np.ndarray
    sizes: np.ndarray
    groups: list[str]
    first: np.ndarray
    pair: np.ndarray
    times: np.ndarray


def _byte_of_char() -> dict[str, int]:
    """Byte-level BPE writes printable bytes as themselves and the others, in order, as characters from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Spelling:
    """The bytes of a vocabulary's entries."""

    def __init__(self, entries: list[bytes]):
        self.data = np.frombuffer(b"".join(entries), np.uint8)
        self.size = np.fromiter(map(len, entries), np.int64, len(entries))
        self.start = np.cumsum(self.size) - self.size

    def spell(self, ids: np.ndarray) -> np.ndarray:
        size = self.size[ids]
        return self.data[np.arange(size.sum()) + np.repeat(self.start[ids] - np.cumsum(size) + size, size)]


class Aligner:
    """Both tokenizers and the bytes of their entries."""

    def __init__(self, byte_level: str, pieces: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.b = SentencePieceProcessor(model_file=pieces)
        byte = _byte_of_char()
        self.long = Tokenizer.from_file(byte_level)
        self.long.encode_special_tokens = True
        vocabulary = self.long.get_vocab(with_added_tokens=False)
        entries = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            entries[i] = bytes(byte[c] for c in token)
        # Entries are numbered in the order of their merges, so tiktoken gives the same ids, several times faster on
        # single words; but very long white space overflows its stack.
        self.a = tiktoken.Encoding(byte_level, pat_str=_SPLIT, mergeable_ranks={x: i for i, x in enumerate(entries) if x}, special_tokens={})
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in x.lstrip("▁") for x in names):
            raise ValueError(f"{pieces} has pieces that reach over a space, so texts cannot be cut there")
        self.a_bytes = Spelling(entries)
        self.b_bytes = Spelling([bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)])
        # Ids as text, each before the sign that may follow it.
        self.signs = np.array([f"{i}{sign}" for i in range(max(len(entries), len(names))) for sign in ",|;"], object)

    def align(self, texts: list[str]) -> Stretches:
        """Texts, each read behind a space.  Those that a tokenizer does not give back are not ``valid`` and have no tokens."""
        a, n_a = _flat(lambda part: [self._a_ids(f" {t}") for t in part], texts)
        b, n_b = _flat(lambda part: self.b.encode(part, num_threads=1), texts)
        valid = np.ones(len(texts), bool)
        whole = np.frombuffer((" " * bool(texts) + " ".join(texts)).encode(), np.uint8)
        for ids, n, spelling in ((a, n_a, self.a_bytes), (b, n_b, self.b_bytes)):
            if not np.array_equal(spelling.spell(ids), whole):
                until = np.cumsum(n)
                valid &= [spelling.spell(ids[i:j]).tobytes() == f" {t}".encode() for t, i, j in zip(texts, until - n, until)]
        if not valid.all():
            a, b, n_a, n_b = a[np.repeat(valid, n_a)], b[np.repeat(valid, n_b)], n_a * valid, n_b * valid
        return self._link(valid, a, n_a, b, n_b)

    def _a_ids(self, text: str) -> list[int]:
        return self.a.encode_ordinary(text) if len(text) < 1000 else self.long.encode(text, add_special_tokens=False).ids

    def _link(self, valid: np.ndarray, a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray) -> Stretches:
        end_a, end_b = np.cumsum(self.a_bytes.size[a]), np.cumsum(self.b_bytes.size[b])
        ends = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(ends, end_a), np.searchsorted(ends, end_b)
        # All tokens in the order of the description: the groups one by one, A before B.
        at_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
        at_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")
        text = np.empty(len(a) + len(b), np.int64)
        text[at_a] = 3 * a + np.append(group_a[1:] != group_a[:-1], True)[:len(a)]
        text[at_b] = 3 * b + 2 * np.append(group_b[1:] != group_b[:-1], True)[:len(b)]
        parts = self.signs[text].tolist()
        done = np.concatenate([[0], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))])[np.concatenate([[0], np.cumsum(n_a + n_b)])].tolist()
        whole = "".join(parts)
        groups = [whole[i:max(i, j - 1)] for i, j in zip(done, done[1:])]
        # Of equal ids in a group one is linked, as often as all of them.
        (own_a, times_a), (own_b, times_b) = (np.unique(g << 20 | ids, return_counts=True) for g, ids in ((group_a, a), (group_b, b)))
        bounds_b = np.searchsorted(own_b >> 20, np.arange(len(ends) + 1))
        partners = np.diff(bounds_b)[own_a >> 20]
        left = np.repeat(np.arange(len(own_a)), partners)
        right = np.arange(len(left)) + np.repeat(bounds_b[own_a >> 20] - np.cumsum(partners) + partners, partners)
        pair, times = (own_a[left] & 0xFFFFF) << 32 | own_b[right] & 0xFFFFF, times_a[left] * times_b[right]
        # Groups do not reach over the end of a piece.
        last = np.concatenate([[0], np.cumsum(n_a)])
        until = np.where(last > 0, np.append(group_a, 0)[last - 1] + 1, 0)
        first = np.searchsorted(own_a[left] >> 20, until)
        total = np.concatenate([[0], np.cumsum(times)])
        return Stretches(valid, np.stack([n_a, n_b, np.diff(until), np.diff(total[first])]), groups, first, pair, times)


def _flat(encode, texts: list[str], step: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and the number of each text's."""
    ids, n = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(0, len(texts), step):
        part = encode(texts[i:i + step])
        n.append(np.fromiter(map(len, part), np.int64, len(part)))
        ids.append(np.fromiter(chain.from_iterable(part), np.int64, n[-1].sum()))
    return np.concatenate(ids), np.concatenate(n)


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def _cut(texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct stretches between single spaces, those of all texts in a row, and the number of each text's."""
    split = pc.split_pattern(pa.array([t or None for t in texts], pa.large_string()), " ")
    words = split.flatten().dictionary_encode()
    names, own = words.dictionary.to_pylist(), words.indices.to_numpy().astype(np.int64)
    length = pc.fill_null(pc.list_value_length(split), 0).to_numpy().astype(np.int64)
    # Texts with a space beside other white space are cut again: there it belongs to the stretch before it.
    loose = np.array([not w or w.strip() != w or "▁" in (w[0], w[-1]) for w in names], bool)
    if loose.any():
        number = {w: i for i, w in enumerate(names)}
        parts = np.split(own, np.cumsum(length)[:-1])
        for d in np.unique(np.repeat(np.arange(len(texts)), length)[loose[own]]).tolist():
            parts[d] = np.array([number.setdefault(w, len(number)) for w in _BETWEEN.split(texts[d])])
        names, own, length = list(number), np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))
    used = np.zeros(len(names), bool)
    used[own] = True
    return [w for w, u in zip(names, used.tolist()) if u], (np.cumsum(used) - 1)[own], length


# Bitmaps ------------------------------------------------------------------------


def bitmap(places: np.ndarray, size: int) -> bytes:
    """Sorted ``places`` under ``size``, as 16-bit numbers or, where that is shorter, a bit for each place."""
    if 2 * len(places) <= -(-size // 8):
        return places.astype("<u2").tobytes()
    bits = np.zeros(size, np.uint8)
    bits[places] = 1
    return np.packbits(bits).tobytes()


def places_of(data: bytes, held: int) -> np.ndarray:
    if len(data) == 2 * held:
        return np.frombuffer(data, "<u2").astype(np.int64)
    return np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8)))


def _bitmaps(pair: np.ndarray, place: np.ndarray, times: np.ndarray, size: int) -> Iterator[dict[str, pa.Array]]:
    """Bitmaps of all pairs of a block, from rows in order of pair and place.

    Plane 0 has the documents that hold the pair; plane p above it those whose number of links, less one, has binary digit p - 1.
    """
    more = times - 1
    for plane in range(int(more.max(initial=0)).bit_length() + 1):
        chosen = slice(None) if plane == 0 else np.flatnonzero(more >> (plane - 1) & 1)
        own, at = pair[chosen], place[chosen]
        if not len(own):
            continue
        begin = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        held = np.diff(np.append(begin, len(own)))
        dense = 2 * held > -(-size // 8)
        # Short lists lie one behind the other already; only the few long ones are packed one by one.
        loose = np.repeat(~dense, held)
        ends = np.concatenate([[0], np.cumsum(2 * held[~dense])]).astype(np.int32)
        lists = pa.Array.from_buffers(pa.binary(), int((~dense).sum()), [None, pa.py_buffer(ends), pa.py_buffer(at[loose].astype("<u2").tobytes())])
        packed = pa.array([bitmap(at[s:s + n], size) for s, n in zip(begin[dense], held[dense])], pa.binary())
        order = np.concatenate([begin[~dense], begin[dense]])
        yield {"a": pa.array((own[order] >> 32).astype(np.int32)), "b": pa.array((own[order] & 0xFFFFFFFF).astype(np.int32)),
               "plane": pa.array(np.full(len(order), plane, np.int32)), "held": pa.array(np.concatenate([held[~dense], held[dense]]).astype(np.int64)),
               "bitmap": pa.concat_arrays([lists, packed])}


def _rows(block: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    columns = columns | {"block": pa.array(np.full(n, block, np.int64))}
    return pa.record_batch([columns.get(k, pa.nulls(n, kind)) for k, kind in _INVERTED.items()], list(_INVERTED))


def _invert_block(tools: Aligner, block: int, ids: list[int | None], texts: list[str | None]) -> Iterator[pa.RecordBatch]:
    names, stretch, length = _cut(texts)
    found = tools.align(names)
    doc = np.repeat(np.arange(len(texts)), length)
    if not found.valid.all():
        whole = np.bincount(doc, ~found.valid[stretch], len(texts)) == 0
        doc, stretch, length = doc[whole[doc]], stretch[whole[doc]], length * whole
    until = np.concatenate([[0], np.cumsum(length)])
    groups, cuts = list(map(found.groups.__getitem__, stretch.tolist())), until.tolist()
    docs = {"place": pa.array(np.arange(len(texts), dtype=np.int32)), "doc_id": pa.array(ids, pa.int64())}
    docs["groups_sha256"] = pa.array([hashlib.sha256(";".join(groups[i:j]).encode()).hexdigest() if i < j else "" for i, j in zip(cuts, cuts[1:])], pa.string())
    for name, sizes in zip(("n_a", "n_b", "n_groups", "n_links"), found.sizes):
        docs[name] = pa.array(np.diff(np.concatenate([[0], np.cumsum(sizes[stretch])])[until]))
    del groups
    yield _rows(block, docs)

    # Each distinct stretch of a document brings its pairs as often as it occurs.
    both, times = np.unique(stretch * BLOCK_DOCS + doc, return_counts=True)
    stretch, doc = both // BLOCK_DOCS, both % BLOCK_DOCS
    size, first, pairs, counts = np.diff(found.first), found.first, found.pair, found.times
    n = size[stretch]
    at = np.repeat(first[stretch] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum()) if len(n) else np.zeros(0, np.int64)
    names, rank = np.unique(pairs, return_inverse=True)
    key = rank[at] * BLOCK_DOCS + np.repeat(doc, n)
    order = np.argsort(key)
    key, times = key[order], (np.repeat(times, n) * counts[at])[order]
    if len(key):
        begin = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        key, times = key[begin], np.add.reduceat(times, begin)
        for columns in _bitmaps(names[key // BLOCK_DOCS], key % BLOCK_DOCS, times, len(texts)):
            yield _rows(block, columns)


def _inverter(byte_level: str, pieces: str, block_chars: int, block_docs: int):
    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tools = aligner(byte_level, pieces)
        block, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for i, t in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(i)
                texts.append(t.as_py())
                size += len(texts[-1] or "")
                if size >= block_chars or len(texts) >= block_docs:
                    yield from _invert_block(tools, block, ids, texts)
                    block, ids, texts, size = block + 1, [], [], 0
        if texts:
            yield from _invert_block(tools, block, ids, texts)
    return invert


# Scores -------------------------------------------------------------------------


def _scores(docs: pa.Table, postings: pa.Table) -> pa.Table:
    """Documents of a block with what the bitmaps of their pairs bring back."""
    size = docs.num_rows
    best, total = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for batch in postings.to_batches():
        columns = (batch["plane"].to_pylist(), batch["held"].to_pylist(), batch["count"].to_pylist(), batch["is_best"].to_pylist(), batch["bitmap"])
        for plane, held, count, is_best, data in zip(*columns):
            weight = 1 << max(0, plane - 1)
            at = places_of(data.as_buffer(), held)
            total[at] += weight * count
            if is_best:
                best[at] += weight
    place = docs["place"].to_numpy()
    return docs.drop_columns(["of", "place"]).append_column("n_best", pa.array(best[place])).append_column("count_sum", pa.array(total[place]))


def pair_counts(postings: DataFrame) -> DataFrame:
    """``a``, ``b``, ``count`` (documents that hold the pair linked) and ``is_best`` (no pair of ``a`` has more)."""
    counts = materialize(postings.where("plane = 0").groupBy("a", "b").agg(F.sum("held").alias("count")), postings.sparkSession, "pair-counts")
    # One row for each entry of A's vocabulary at most.
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    return counts.join(F.broadcast(most), "a").select("a", "b", "count", (F.col("count") == F.col("most")).alias("is_best"))


def align_tokens(documents: DataFrame, byte_level: str, pieces: str, block_chars: int = BLOCK_CHARS, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Per document: tokens of both tokenizers, groups, links, and how common its links are in the corpus.

    ``n_best`` counts links whose pair no other pair of the same A token surpasses, ``count_sum`` adds the
    document counts of all links.  ``byte_level`` and ``pieces`` are the tokenizers' files, readable on every executor.
    """
    spark = documents.sparkSession
    kinds = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string", pa.binary(): "binary"}
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    inverted = rows.mapInArrow(_inverter(byte_level, pieces, block_chars, min(block_docs, BLOCK_DOCS)), ", ".join(f"{k} {kinds[v]}" for k, v in _INVERTED.items()))
    inverted = materialize(inverted, spark, "inverted-pairs")
    postings = inverted.where("plane is not null").select("block", *_POSTING)
    scored = postings.join(pair_counts(postings), ["a", "b"]).select("block", "plane", "held", "bitmap", "count", "is_best")
    docs = inverted.where("place is not null").select(F.col("block").alias("of"), "place", *_DOC)
    out = ", ".join(f"{k} {kinds[v]}" for k, v in _DOC.items()) + ", n_best long, count_sum long"
    return (docs.groupBy("of").cogroup(scored.groupBy("block")).applyInArrow(_scores, out)
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary align in every document; their files lie in ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{tables}/documents.parquet"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
