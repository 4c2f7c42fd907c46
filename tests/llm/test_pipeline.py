"""The whole corpus pipeline and its filters on made-up documents with repeated ids and clashing column names."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ferry.llm.decontaminate import without_leaks
from ferry.llm.exact_copies import without_exact_copies
from ferry.llm.language import in_known_languages, learn_languages
from ferry.llm.mixing import mixed_documents
from ferry.llm.near_copies import near_copies, without_near_copies

# Names that an operator might use inside.
SCHEMA = ("doc_id long, source string, lang string, text string, _own string, _id long, _size string, row string, digest long, "
          "id string, own string, size string, component string, letters string, keep_id string, gone_id string, leak string, times string")


@pytest.fixture(scope="module")
def made():
    """Made-up documents, all to be kept, and those to be dropped: an exact copy, a near copy and a leaked question."""
    rng = random.Random(9)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(60)]
    item = " ".join(rng.choices(words, k=25))
    keep = list(enumerate(texts[:50]))
    # Different texts under ids that a copy or a leak has too.
    keep += [(100, texts[50]), (101, texts[51]), (102, texts[52])]
    drop = [(100, texts[3].replace(" ", "  ")), (101, texts[4] + " end"), (102, f"{texts[53]} {item} {texts[54]}")]
    return keep, drop, item


@pytest.fixture(scope="module")
def docs(spark, made):
    keep, drop, _ = made
    names = [f.split()[0] for f in SCHEMA.split(", ")][4:]
    rows = [(i, "web", "en", t, *[7 if n in ("_id", "digest") else n for n in names]) for i, t in keep + drop]
    return spark.createDataFrame(rows, SCHEMA)


def left(docs, found):
    """What a filter left, after a check that rows came through unchanged."""
    assert found.columns == docs.columns
    assert found.exceptAll(docs).count() == 0
    return {(r.doc_id, r.text) for r in found.select("doc_id", "text").collect()}


def test_filters_drop_rows_and_not_ids(spark, made, docs):
    keep, drop, item = made
    rows = set(keep + drop)
    assert left(docs, without_exact_copies(docs)) == rows - {drop[0]}
    assert left(docs, without_near_copies(docs)) == rows - set(drop[:2])
    assert left(docs, without_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))) == rows - {drop[2]}
    assert left(docs, in_known_languages(docs, learn_languages(docs))) == rows
    assert left(docs, mixed_documents(docs, F.size(F.split("text", " +")))) == rows


def test_near_copies_keep_texts_of_one_id_apart(made, docs):
    keep, drop, _ = made
    found = {(r.component_id, r.kept) for r in near_copies(docs).where("doc_id = 101").collect()}
    assert found == {(4, False), (101, True)}


@pytest.mark.parametrize("labelled", [True, False])
def test_pipeline(spark, made, docs, tmp_path, labelled):
    keep, _, item = made
    if not labelled:
        docs = docs.withColumn("lang", F.lit(None).cast("string"))
    odd = docs.limit(2).withColumn("text", F.when(F.col("doc_id") == 0, F.lit(""))).withColumn("doc_id", F.lit(None).cast("long"))
    docs.unionByName(odd).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert left(docs, corpus_pipeline.run(spark, str(tmp_path))) == set(keep)
