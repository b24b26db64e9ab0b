"""The whole corpus pipeline on the small tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

import corpus_pipeline
from brewlens.llm import byte_bpe, near_duplicates
from brewlens.sources.tables import table_path


def test_each_stage_works_on_what_the_last_one_kept(spark, small_root):
    docs = spark.read.parquet(table_path(small_root, "documents"))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_root).cache()
        assert kept.dtypes == docs.dtypes and 0 < kept.count() <= before, name
        docs, before = kept, kept.count()
    classes = near_duplicates.duplicate_class_of(docs)
    assert classes.where("doc_id != class_id").isEmpty()

    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, small_root).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", F.col("text")).collect()}
    assert found.keys() == texts.keys()
    ranks = byte_bpe.rank_file()
    for doc_id, text in list(texts.items()):
        ids = byte_bpe.token_ids(text, ranks).tolist()
        assert found[doc_id]["n_tokens"] == len(ids)
        assert found[doc_id]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
