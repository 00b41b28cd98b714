"""The corpus jobs on odd documents and on none: no row is lost and nothing fails."""

import pytest

from sieveline.llm import queries


@pytest.fixture(scope="module", params=["odd", "empty"])
def folder(request, spark, odd_docs, no_docs):
    from sieveline.sources.store import scratch_dir

    docs = {"odd": odd_docs, "empty": no_docs}[request.param]
    path = scratch_dir(spark, "odd-folder")
    docs.selectExpr("doc_id", "text", "source", "if(doc_id % 2 = 0, 'en', null) as lang", "length(text) as n_chars") \
        .write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (8, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("job", [queries.shard_documents, queries.mix_sources, queries.documents_kept_by_rules,
                                 queries.near_duplicate_documents, queries.encoded_documents])
def test_every_document_has_a_row(spark, folder, job):
    ids = sorted(r["doc_id"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    assert sorted(r["doc_id"] for r in job(spark, folder).collect()) == ids
