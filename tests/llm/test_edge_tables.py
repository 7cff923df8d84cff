"""Every corpus operator on empty tables and on tables with extra columns; the pipeline from documents to tokens."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import (
    decontaminate, exact_dedup, language_id, lexical_search, main_text, minhash, mixing, simhash, source_audit, substring_dedup, token_files, url_filter, warc,
)

JOBS = [mixing.mix_sources, decontaminate.find_benchmark_leaks, language_id.predict_languages, simhash.group_documents, warc.archive_pages,
        token_files.write_token_files, url_filter.judge_urls, main_text.extract_pages, exact_dedup.find_exact_duplicates,
        substring_dedup.remove_repeated_passages, lexical_search.search_benchmark, minhash.group_documents, source_audit.audit_documents]
#: Names that operators use for columns of their own.
EXTRA = ["Mix", "row_key", "fp", "h", "n", "key", "node", "root", "digest", "rank", "score", "place", "bucket", "word"]


@pytest.fixture(scope="module")
def tables(spark, scratch_dir):
    """Folders ``few`` and ``empty`` of tables made up for the test."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs the folder of tokenizers")
    extra = [F.lit("x").alias(c) for c in EXTRA]
    texts = ["the cat sat on the mat and looked at the dog. " * 3, "der Hund lief schnell über die Straße und bellte laut. " * 3, None, "", "?"]
    docs = spark.createDataFrame([(i, texts[i % 5], ["en", "de"][i % 2], f"s{i % 3}") for i in range(20)], "doc_id long, text string, lang string, source string")
    pages = spark.createDataFrame([(1, "https://a.net/x", "<p>Some text</p>"), (2, None, None)], "page_id long, url string, html string")
    items = spark.createDataFrame([(1, "a question that no document holds")], "item_id long, text string")
    for name, df in (("documents", docs), ("pages", pages), ("benchmark", items)):
        df.select("*", *extra).write.parquet(f"{scratch_dir}/few/{name}.parquet")
        df.limit(0).write.parquet(f"{scratch_dir}/empty/{name}.parquet")
    return scratch_dir


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_and_extra_columns(spark, tables, job):
    empty, few = job(spark, f"{tables}/empty"), job(spark, f"{tables}/few")
    assert empty.collect() == []
    assert few.columns == empty.columns and len(few.collect()) >= 0


def test_pipeline_from_documents_to_tokens(spark, tables):
    docs = spark.read.parquet(f"{tables}/few/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:4]:
        left = stage(spark, left, f"{tables}/few")
        assert left.columns == docs.columns, name
    assert {r.doc_id for r in left.collect()} == {0, 1}  # one copy of each text in a language
    tokens = corpus_pipeline.run(spark, f"{tables}/few").orderBy("start").collect()
    assert {r.doc_id for r in tokens} == {0, 1} and all(r.n_tokens > 10 for r in tokens)
