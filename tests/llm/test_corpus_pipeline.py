"""Every stage of the corpus pipeline on small texts.  All texts, secrets among them, are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SECRET = "password = Zx81kQ94mmT7vv02"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(8)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(2, 7)))
    text = lambda letters, n: " ".join(word(letters) for _ in range(n))
    item = text("abcdefgh", 30)
    rows = [(n, text("abcdefgh" if n % 2 else "opqrstuv", 60), "xx" if n % 2 else "yy", "web" if n % 3 else "books") for n in range(60)]
    rows += [(100, rows[0][1], "yy", "web"), (101, rows[0][1] + " end", "yy", "web"), (102, f"{text('abcdefgh', 20)} {item} {text('abcdefgh', 20)}", "xx", "web"),
             (103, f"{text('opqrstuv', 40)} {SECRET} {text('opqrstuv', 9)}", "yy", "books"), (104, "123 456 -- 7", None, "web"), (105, None, None, "web")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumns({"score": F.lit(77), "lang_pred": F.lit("mine"), "text_id": F.col("doc_id")})
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect_and_leaves_clean_documents_and_other_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, clean, gone = docs.columns, set(range(60)), {102, 103, 104, 105, 100, 101}
    for (name, stage), leaving in zip(corpus_pipeline.STAGES, ({104, 105}, {100, 101}, {102}, set(), set())):
        docs = stage(spark, docs, corpus).cache()
        gone -= leaving
        assert {r.doc_id for r in docs.select("doc_id").collect()} == clean | gone, name
        assert {(r.score, r.lang_pred) for r in docs.select("score", "lang_pred").distinct().collect()} == {(77, "mine")}, name
        assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == columns
    masked = docs.where("doc_id = 103").first().text
    assert SECRET.split()[-1] not in masked and "[secret]" in masked
