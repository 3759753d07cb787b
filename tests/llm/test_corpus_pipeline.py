"""The stages of the pipeline over rows that repeat ids, have none, or share texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lodestar.llm.mixing import mixed_documents

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: copies, near copies, one id on two texts, repeated rows and rows without an id."""
    rnd = random.Random(4)
    text = lambda: " ".join("".join(rnd.choice("abcdefghij") for _ in range(6)) for _ in range(120))
    own = [text() for _ in range(30)]
    near = " ".join([*own[0].split()[:-2], "other", "words"])
    rows = [(i, t) for i, t in enumerate(own)] + [(100, own[1]), (101, own[1]), (0, near), (5, own[2]), (7, own[7]), (7, own[7])]
    rows += [(None, own[3]), (None, text()), (None, None), (None, ""), (200, near)]
    rows = [(i, t, "en", ("web", "book", None)[k % 3], len(t or "")) for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(rows, DOCS), own, near


def stage(name, spark, docs):
    found = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    return found, [(r.doc_id, r.text) for r in found.collect()] if "text" in found.columns else found.collect()


def test_stages_keep_one_row_of_each_group(spark, corpus):
    docs, own, near = corpus
    texts = {t or "" for _, t, *_ in docs.collect()}
    exact, rows = stage("exact dedup", spark, docs)
    assert exact.columns == docs.columns and Counter(t or "" for _, t in rows) == Counter(texts)
    kept = {t: i for i, t in rows}
    assert (kept[own[1]], kept[own[2]], kept[own[3]], kept[own[7]], kept[near]) == (101, 5, 3, 7, 200)
    distinct, rows = stage("near dedup", spark, exact)
    left = Counter(t or "" for _, t in rows)
    assert distinct.columns == docs.columns and left[own[0]] + left[near] == 1 and sum(left.values()) == len(texts) - 1


def test_the_mix_keeps_texts_apart_that_share_an_id(spark, corpus):
    docs, own, _ = corpus
    whole = Counter(w for r in docs.collect() for w in (r.text or "").split())
    mixed = mixed_documents(docs, shards=True)
    assert mixed.columns == [*docs.columns, "mix_shard"]
    rows = mixed.collect()
    texts = {(r.doc_id, r.text) for r in docs.collect()}
    assert all(any(i == r.doc_id and r.text in (t or "") for i, t in texts) and r.text and r.n_chars == len(r.text) for r in rows)
    assert all(n <= 2 * whole[w] for w, n in Counter(w for r in rows for w in r.text.split()).items())
    assert {r.mix_shard for r in rows} == {0} and any(r.doc_id is None for r in rows)


def test_packing_holds_every_token_of_the_mix(spark, corpus):
    docs = corpus[0]
    mixed, passages = stage("source mixing", spark, docs)
    assert mixed.columns == docs.columns
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed, rows = stage("best-fit packing", spark, mixed)
    assert sum(r.length for r in rows) == sum(len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for _, t in passages)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 1024


def test_a_whole_run(spark):
    """Held-out labels: documents that the first stage keeps are good ones, and their tokens reach the sequences."""
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    packed = corpus_pipeline.run(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    quality = packed.select("doc_id").distinct().join(labels, "doc_id").agg(F.avg("quality")).first()[0]
    assert packed.count() > 0 and quality > 0.95
