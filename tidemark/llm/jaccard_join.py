"""Exact similarity join of documents on word shingles, by partitioning the universe of shingles.

Two sets with a Jaccard similarity of at least 0.8 and ``a`` and ``b`` members differ in at most
``(a + b) / 9`` of them.  The universe of shingles is cut into more segments than that, as many as a
document's size band needs, so at least one segment must hold equal, non-empty parts of both sets.
Each document sends one signature for each of its non-empty segments.  A set is its own node:
exact copies share it, and only one of them is compared.

Candidates come from equal signatures in two turns, each checked on the whole sets:

1. every set is compared with the most central set of its signature's group, which settles families of
   near copies without forming their pairs;
2. in groups that still hold several components, sets of different components are compared.

Texts just short of a family share most signatures with each of its members, so the second turn does not
join those by signature.  If two sets were both compared with a central set, and one of them is not similar
to it, they can only be similar if they differ from it in the same shingles: in about half of the other's
differences.  Such pairs are found by those, the rarest first: near copies lack the same shingles of a central
set far more often than they gain the same ones.  A set far from the central one (similarity under 0.6) is far
from all that are similar to it, by the triangle inequality of the Jaccard distance.

Bands have more segments than they need, so similar sets have several signatures in common; how many
at least follows from a set's non-empty segments, and pairs with fewer are not looked at.  For the
same reason, signatures that very many different sets share (those made of common lines) may be passed
over, unless both sets of a pair have so many of them that they may share no others.  Such sets are
compared if they have one of their rarest shingles in common, which similar sets always do.

Defined cases: a missing or empty text is an empty set without links; texts with fewer than five words
are one shingle; a missing ``doc_id`` counts as the largest and stays missing; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.storage import materialize
from tidemark.llm.words import BLOCK_DOCS, grams, ids_of, in_blocks, member, mix, signed, unsigned, words_of

SHINGLE = 5
#: Sets of one size band differ by less than this factor, the least size ratio of similar sets.
BAND = 1.25
#: Signatures shared by more components than this are common.
COMMON = 32
#: Segments beyond those needed.
SLACK = 8
#: How close a set is to a central one.
UNKNOWN, FAR, NEAR, SIMILAR = range(4)


@lru_cache(maxsize=None)
def _edge(level: int) -> int:
    return int(np.ceil(BAND ** level - 1e-9))


@lru_cache(maxsize=None)
def segments(level: int) -> tuple[int, int]:
    """Most differences of two similar sets whose larger one lies in this band, and the number of segments."""
    differ = 2 * (_edge(level + 1) - 1) // 9
    least = _edge(level - 1)
    if least < 40:
        return differ, 1 << 20
    many = differ + 1
    while many * (1 - np.exp(-least / many)) < differ + 1 + SLACK:
        many += 1
    return differ, many


def shingles(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order, and the bounds of each text's."""
    words = words_of(texts, lower=True)
    key, inside = grams(words, SHINGLE)
    size = np.diff(words.first)
    keys, docs = [key[inside]], [words.doc[:len(key)][inside]]
    for n in range(1, SHINGLE):
        one = np.flatnonzero(size == n)
        if len(one):
            keys.append(grams(words, n)[0][words.first[one]] + np.uint64(n))
            docs.append(one)
    key, doc = np.concatenate(keys), np.concatenate(docs)
    if len(docs) > 1:
        order = np.argsort(doc, kind="stable")
        key, doc = key[order], doc[order]
    # Sorting each text's keys by themselves is several times faster than one sort by text and key.
    at = np.searchsorted(doc, np.arange(len(size) + 1)).tolist()
    for begin, end in zip(at, at[1:]):
        key[begin:end].sort()
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
    key, doc = key[new], doc[new]
    return key, np.searchsorted(doc, np.arange(len(size) + 1))


def nodes_of(key: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set; 0 for the empty one."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(key ^ np.uint64(0xA5A5A5A5A5A5A5A5)))])
    return np.where(np.diff(bounds) > 0, mix(np.diff(total[bounds])), np.uint64(0))


def _set_rows(table: pa.Table) -> pa.Table:
    key, bounds = shingles(table["text"])
    return pa.table({"doc_id": pa.array(ids_of(table["doc_id"])), "n_shingles": pa.array(np.diff(bounds)), "node": signed(nodes_of(key, bounds)),
                     "block": table["block"]})


def _parts(key: np.ndarray, bounds: np.ndarray, node: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each band: its number, the differences it allows, and the set, part number and hash of each non-empty part.

    Every distinct set appears in its own band and, as the smaller partner, in the next.
    """
    size = np.diff(bounds)
    first = np.unique(node, return_index=True)[1]
    first = first[size[first] > 0]
    band = np.searchsorted([_edge(k) for k in range(1, 127)], size, "right")
    for level in np.unique(np.concatenate([band[first], band[first] + 1])).tolist():
        differ, many = segments(level)
        own = first[(band[first] == level) | (band[first] + 1 == level)]
        at = np.repeat(bounds[own] - np.concatenate([[0], np.cumsum(size[own])[:-1]]), size[own]) + np.arange(size[own].sum())
        which = np.repeat(own, size[own])
        # Shingles are sorted, so those of a segment of the universe stand together.
        part = ((key[at] >> np.uint64(32)) * np.uint64(many)) >> np.uint64(32)
        new = np.ones(len(at), bool)
        new[1:] = (part[1:] != part[:-1]) | (which[1:] != which[:-1])
        begin = np.flatnonzero(new)
        yield level, differ, which[begin], part[begin], np.add.reduceat(mix(key[at]), begin)


def _signature_rows(table: pa.Table) -> pa.Table:
    """Signatures of each distinct set of a block; the last seven bits of a signature are its band.

    ``parts`` is the number of the set's signatures in the band, ``need`` how many of them a similar set has at least.
    """
    key, bounds = shingles(table["text"])
    node, size = nodes_of(key, bounds), np.diff(bounds)
    out = {"signature": [np.zeros(0, np.int64)], "node": [np.zeros(0, np.int64)], "parts": [np.zeros(0, np.int32)], "need": [np.zeros(0, np.int32)]}
    for level, differ, which, part, total in _parts(key, bounds, node):
        parts = np.bincount(which, minlength=len(node))[which].astype(np.int32)
        out["signature"].append((mix(total + mix(part)) & ~np.uint64(127) | np.uint64(level)).view(np.int64))
        out["node"].append(node[which].view(np.int64))
        out["parts"].append(parts)
        # A similar set has at most five members for four of this one, so the two differ in no more than a quarter of this one's size.
        out["need"].append(parts - np.minimum(differ, size[which] // 4).astype(np.int32))
    return pa.table({k: pa.array(np.concatenate(v)) for k, v in out.items()})


def _wanted_sets(table: pa.Table, wanted: pa.Table) -> pa.Table:
    if not table.num_rows or not wanted.num_rows:
        return pa.table({"node": pa.array([], pa.int64()), "shingles": pa.array([], pa.binary())})
    # Only the texts asked for are cut into shingles; ids may repeat, so the sets are still compared.
    table = table.filter(pa.array(np.isin(ids_of(table["doc_id"]), ids_of(wanted["doc_id"]))))
    key, bounds = shingles(table["text"])
    node, first = np.unique(nodes_of(key, bounds), return_index=True)
    mine = member(node, np.unique(unsigned(wanted["node"])))[0]
    return pa.table({"node": signed(node[mine]), "shingles": pa.array([key[bounds[i]:bounds[i + 1]].tobytes() for i in first[mine]], pa.binary())})


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How close two sets are, their sizes, and in what they differ unless they are far apart."""
    for batch in batches:
        close, total, central, differ = [], [], [], []
        for a, b in zip(batch["one"], batch["two"]):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            shared = member(a, b)[0]
            both = int(shared.sum())
            union = len(a) + len(b) - both
            close.append(SIMILAR if 100 * both >= 80 * union else NEAR if 100 * both >= 60 * union else FAR)
            total.append(len(a))
            central.append(len(b))
            differ.append(np.concatenate([a[~shared], b[~member(b, a)[0]]]).view(np.int64) if close[-1] != FAR else np.zeros(0, np.int64))
        yield pa.record_batch([batch["a"], batch["b"], pa.array(close, pa.int32()), pa.array(total, pa.int64()), pa.array(central, pa.int64()),
                               pa.array(differ, pa.list_(pa.int64()))], ["a", "b", "close", "size", "central", "differ"])


def _compared(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """How close each set ``a`` is to the central set ``b``."""
    close = _with_sets(pairs, docs, sets).mapInArrow(_compare, "a long, b long, close int, size long, central long, differ array<long>")
    return materialize(close, pairs.sparkSession, "compared-sets")


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        link = []
        for a, b in zip(batch["one"], batch["two"]):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = int(member(a, b)[0].sum())
            link.append(100 * both >= 80 * (len(a) + len(b) - both))
        yield pa.record_batch([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(link, pa.bool_()))


def _shingles_of(nodes: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``shingles`` of each ``node``."""
    # Copies of a set stand in several blocks; one of them is read.
    wanted = sets.join(nodes, "node", "left_semi").groupBy("node").agg(F.min(F.struct("block", "doc_id")).alias("copy")).select("node", "copy.*")
    found = docs.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(_wanted_sets, "node long, shingles binary")
    return materialize(found, nodes.sparkSession, "sets")


def _with_sets(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with the shingles of both sets, ``one`` and ``two``."""
    pairs = materialize(pairs, pairs.sparkSession, "pairs")
    whole = _shingles_of(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), docs, sets)
    return (pairs.join(whole.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a")
            .join(whole.select(F.col("node").alias("b"), F.col("shingles").alias("two")), "b").select("a", "b", "one", "two"))


def _single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for node, packed in zip(batch["node"], batch["shingles"]):
            key = np.frombuffer(packed.as_buffer(), np.int64)
            yield pa.record_batch([pa.repeat(node, len(key)), pa.array(np.full(len(key), len(key))), pa.array(key)], ["node", "size", "shingle"])


def _level() -> Column:
    return F.col("signature").bitwiseAND(127).alias("level")


def _central_sets(groups: DataFrame) -> DataFrame:
    """The most central set, ``pivot``, of each signature's group.

    The text from which a family of near copies was made has the signatures most of them kept, so its
    groups are the largest.  Comparing with it links them all, where another member may be too far from many.
    """
    rows = groups.select("signature", "node", _level(), F.length(F.bin("sets")).alias("doublings"))
    weights = rows.groupBy("node", "level").agg(F.sum("doublings").alias("weight"))
    return rows.join(weights, ["node", "level"]).groupBy("signature").agg(F.max(F.struct("weight", "node"))["node"].alias("pivot"))


def _first_pairs(groups: DataFrame, central: DataFrame) -> DataFrame:
    """Each set with the sets that are central to a tenth of its groups; there are few of them."""
    return (groups.join(central, "signature").where("node <> pivot").groupBy("node", "pivot", _level(), "parts").agg(F.count_distinct("signature").alias("n"))
            .where("10 * n >= parts").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct())


def _links_by_difference(compared: DataFrame, roots: DataFrame) -> DataFrame:
    """Similar sets of different components that are both near the same central set, at least one of them not similar to it."""
    own = roots.select(F.col("node").alias("a"), "root")
    rows = compared.where(F.col("close") >= NEAR).join(own, "a", "left").withColumn("root", F.coalesce("root", "a"))
    centre = roots.select(F.col("node").alias("b"), F.col("root").alias("centre"))
    # Of two sets in different components, one is outside that of the central set.
    outside = rows.where(F.col("close") == NEAR).join(centre, "b", "left").where(F.col("root") != F.coalesce("centre", "b"))
    outside = materialize(outside.select("a", "b", "root", "size", "differ"), compared.sparkSession, "outside-sets")
    rows = rows.join(outside.select("b").distinct(), "b", "left_semi")
    other = rows.select("b", F.col("a").alias("other"), F.col("root").alias("other_root"), F.col("size").alias("other_size"), "central",
                        F.col("differ").alias("other_differ"))
    theirs = outside.select("a", "b", "root", F.explode("differ").alias("part"))
    # The outside set differs from the central one in more than a ninth of both sizes, and from a similar one in no more
    # than that.  So it has at least ``shared`` of the other's differences, and one of any ``some`` of them.
    total = F.size("other_differ")
    shared = F.ceil((9 * total + F.col("central") - F.col("other_size") + 1) / 18)
    rarest = F.row_number().over(Window.partitionBy("b", "other").orderBy(F.coalesce("holders", F.lit(0)), "part"))
    parts = (other.select("other", "b", "other_root", (total - shared + 1).alias("some"), F.explode("other_differ").alias("part"))
             .join(theirs.groupBy("b", "part").agg(F.count("*").alias("holders")), ["b", "part"], "left")
             .withColumn("rank", rarest).where("rank <= some and holders > 0"))
    pairs = theirs.join(parts, ["b", "part"]).where("root <> other_root").select("a", "b", "other").distinct()
    apart = F.size("differ") + F.size("other_differ") - 2 * F.size(F.array_intersect("differ", "other_differ"))
    return (pairs.join(outside, ["a", "b"]).join(other, ["other", "b"])
            .where(9 * apart <= F.col("size") + F.col("other_size")).select("a", F.col("other").alias("b")).distinct())


def _open_sets(groups: DataFrame, central: DataFrame, compared: DataFrame, roots: DataFrame) -> DataFrame:
    """Signatures that sets of different components share so far, for each set that has enough of them to be similar to another.

    ``pivot`` is the central set that most of a group's sets have been compared with, in this group or in others.
    """
    rows = groups.join(roots, "node", "left").select("signature", "node", F.coalesce("root", "node").alias("root"), _level(), "need").distinct()
    several = rows.groupBy("signature").agg(F.count_distinct("root").alias("roots")).where("roots > 1")
    rows = materialize(rows.join(several, "signature", "left_semi"), groups.sparkSession, "shared-signatures")
    known = _known(compared, central)
    met = rows.join(known, "node").groupBy("signature", "pivot").agg(F.count("*").alias("n"))
    pivots = met.groupBy("signature").agg(F.max(F.struct("n", "pivot"))["pivot"].alias("pivot"))
    return _unsettled(rows.join(pivots, "signature"), known)


def _known(compared: DataFrame, central: DataFrame) -> DataFrame:
    """How ``close`` each ``node`` is to each ``pivot`` that it was compared with; a central set is similar to itself."""
    return compared.select(F.col("a").alias("node"), F.col("b").alias("pivot"), "close").union(
        central.select("pivot", "pivot", F.lit(SIMILAR)).distinct())


def _unsettled(rows: DataFrame, known: DataFrame) -> DataFrame:
    """``rows`` whose group holds a set of another component that the central set has not settled, if a set has enough of them.

    Two sets are settled if both are near the central one, or one is similar to it and the other far: in this order of
    closeness, if theirs add up to more than ``SIMILAR``.  ``roots`` counts the components left in a group, ``open`` the
    groups left to a set, and ``common`` those of them that very many components share.
    """
    rows = rows.select("signature", "node", "root", "level", "need", "pivot").join(known, ["node", "pivot"], "left").withColumn(
        "close", F.coalesce("close", F.lit(UNKNOWN)))
    own = rows.groupBy("signature", "root").agg(F.min("close").alias("least"))
    within = own.groupBy("signature").agg(F.array(*(F.count_if(F.col("least") <= k) for k in range(SIMILAR + 1))).alias("within"))
    farthest = SIMILAR - F.col("close")
    others = F.get("within", farthest) - (F.col("least") <= farthest).cast("int")
    rows = rows.join(own, ["signature", "root"]).join(within, "signature").where(others > 0).drop("least", "within")
    rows = materialize(rows, known.sparkSession, "unsettled")
    of_set = Window.partitionBy("node", "level")
    rows = rows.join(rows.groupBy("signature").agg(F.count_distinct("root").alias("roots")), "signature").select(
        "*", F.count("*").over(of_set).alias("open"), F.count_if(F.col("roots") > COMMON).over(of_set).alias("common"))
    return materialize(rows.where("open >= need"), known.sparkSession, "open-sets")


def _open_pairs(rows: DataFrame) -> DataFrame:
    """Pairs of sets in different components, not settled by a central set, that have enough signatures in common.

    Only signatures that are not common count, so pairs are missing if both sets need no others (see ``_pairs_by_rare_shingles``).
    """
    rows = rows.where(F.col("roots") <= COMMON).select("signature", "node", "root", "level", "close", (F.col("need") - F.col("common")).alias("rest"))
    other = rows.select("signature", *(F.col(c).alias(f"other_{c}") for c in ("node", "root", "rest", "close")))
    # Sets near the central one have met by their differences, so one side of each pair is far from it or was not compared.
    loose = rows.where(F.col("close") <= FAR)
    pairs = loose.join(other.where(F.col("other_close") <= NEAR), "signature").where(f"root <> other_root and (other_close > {FAR} or node < other_node)")
    pairs = pairs.union(loose.where(F.col("close") == UNKNOWN).join(other.where(F.col("other_close") == SIMILAR), "signature").where("root <> other_root"))
    # A pair may meet in groups with different central sets, so its order must not depend on them.
    pairs = pairs.groupBy(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"), "level",
                          F.greatest("rest", "other_rest").alias("rest"))
    return pairs.agg(F.count("*").alias("n")).where("n >= rest").select("a", "b").distinct()


def _pairs_by_rare_shingles(rows: DataFrame, compared: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of sets in different components that may be similar by common signatures alone.

    Similar sets share four fifths of the larger one, so both have a shingle in common among the fifth, and one more,
    that comes first in any order of all shingles.  Those held by the fewest components come first here.
    Pairs that a central set has settled are left out.
    """
    nodes = materialize(rows.where("common >= need").select("node", "root").distinct(), rows.sparkSession, "common-sets")
    single = _shingles_of(nodes.select("node"), docs, sets).mapInArrow(_single_shingles, "node long, size long, shingle long").join(nodes, "node")
    single = materialize(single, rows.sparkSession, "single-shingles")
    held = single.groupBy("shingle").agg(F.count_distinct("root").alias("roots"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("roots", "shingle"))
    first = single.join(held, "shingle").withColumn("place", place).where("5 * (place - 1) <= size and roots > 1")
    central = lambda close: F.collect_set(F.when(close, F.col("b")))
    known = compared.groupBy(F.col("a").alias("node")).agg(
        central(F.col("close") >= NEAR).alias("near"), central(F.col("close") == SIMILAR).alias("same"), central(F.col("close") == FAR).alias("far"))
    with_self = lambda c: F.array_append(F.coalesce(c, F.array().cast("array<long>")), F.col("node")).alias(c)
    first = first.join(known, "node", "left").select("shingle", "node", "root", "size", with_self("near"), with_self("same"),
                                                     F.coalesce("far", F.array().cast("array<long>")).alias("far"))
    first = materialize(first, rows.sparkSession, "rare-shingles")
    other = first.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("node", "root", "size", "near", "same", "far")))
    pairs = first.join(other, "shingle").where(
        "root <> other_root and node < other_node and 5 * size >= 4 * other_size and 5 * other_size >= 4 * size "
        "and not arrays_overlap(near, other_near) and not arrays_overlap(same, other_far) and not arrays_overlap(far, other_same)")
    return pairs.select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct()


def similar_documents(documents: DataFrame, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest document reachable over links, of each document."""
    spark = documents.sparkSession
    docs = in_blocks(documents, block_docs)
    sets = materialize(docs.groupBy("block").applyInArrow(_set_rows, "doc_id long, n_shingles long, node long, block long"), spark, "set-nodes")
    by_signature = Window.partitionBy("signature")
    groups = (
        docs.groupBy("block").applyInArrow(_signature_rows, "signature long, node long, parts int, need int")
        .select("*", F.count("*").over(by_signature).alias("sets"),
                F.min("node").over(by_signature).alias("first"), F.max("node").over(by_signature).alias("last"))
        .where("first <> last").drop("first", "last"))
    groups = materialize(groups, spark, "signature-groups")
    central = materialize(_central_sets(groups), spark, "central-sets")
    compared = _compared(_first_pairs(groups, central), docs, sets)
    links = compared.where(F.col("close") == SIMILAR).select("a", "b")
    roots = materialize(components(links), spark, "roots")
    rows = _open_sets(groups, central, compared, roots)
    # In a large group, one more comparison with the central set spares a set those with most of the others.
    unmet = _compared(rows.where((F.col("close") == UNKNOWN) & (F.col("roots") > COMMON)).select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct(),
                      docs, sets)
    compared = compared.union(unmet)
    rows = _unsettled(rows, _known(compared, central))
    near = materialize(_links_by_difference(compared, roots).union(unmet.where(F.col("close") == SIMILAR).select("a", "b")), spark, "similar")
    pairs = _open_pairs(rows).union(_pairs_by_rare_shingles(rows, compared, docs, sets)).distinct()
    more = materialize(_with_sets(pairs, docs, sets).mapInArrow(_similar, "a long, b long"), spark, "similar")
    roots = materialize(components(roots.select("node", "root").union(near).union(more).toDF("a", "b")), spark, "roots")
    # An empty set has no links, not even with its copies.
    full = sets.where("n_shingles > 0").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).select("doc_id", "n_shingles", "root")
    least = materialize(full.groupBy("root").agg(F.min("doc_id").alias("component_id")), spark, "component-ids")
    known = lambda c: F.when(F.col(c) < F.lit(2**63 - 1), F.col(c)).alias(c)
    out = full.join(least, "root").select("doc_id", "n_shingles", "component_id")
    out = out.union(sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    return out.select(known("doc_id"), "n_shingles", known("component_id"))


def ngram_jaccard_join(spark: SparkSession, tables: str) -> DataFrame:
    """Component of near copies that every document belongs to."""
    return similar_documents(spark.read.parquet(f"{tables}/documents.parquet"))
