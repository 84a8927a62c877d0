"""Test that task failures and retries do not change results."""

from pyspark import TaskContext
from pyspark.sql.functions import col

from beatwatch.llm import sharding, warc
from beatwatch.llm.language_model import GibbsSettings, score_documents
from tests.compare import assert_same_rows
from tests.llm.corpora import create_documents_df, generate_text
from tests.test_plans import fail_first_task_attempts

ROWS = [(id, generate_text(id % 25, 40)) for id in range(30)]


def test_retry_after_partial_write_does_not_duplicate_records(
    spark, tmp_path, monkeypatch
):
    original_page_record = warc._page_record

    def flaky_page_record(date, page_id, *args):
        if page_id == 20 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("Executor lost")
        return original_page_record(date, page_id, *args)

    monkeypatch.setattr(warc, "_page_record", flaky_page_record)
    pages_df = create_documents_df(spark, ROWS).selectExpr(
        "doc_id AS page_id", "source AS url", "text AS html"
    )
    warc.write_pages(pages_df.coalesce(1), str(tmp_path))
    actual = warc.read_pages(spark, str(tmp_path)).collect()
    assert sorted(row.page_id for row in actual) == list(range(30))
    assert len([path for path in tmp_path.iterdir() if "SUCCESS" not in path.name]) == 1


def test_shards_and_scores_are_unchanged_after_retries(spark):
    def score_and_shard(docs):
        scores_df = score_documents(
            docs, col("doc_id") < 3, GibbsSettings(burn_in=0, samples=1)
        )
        return scores_df.join(
            sharding.shard_documents(docs, 4).rows, "doc_id"
        ).collect()

    docs = create_documents_df(spark, ROWS).select("doc_id", "text").coalesce(2)
    assert_same_rows(
        score_and_shard(fail_first_task_attempts(docs)), score_and_shard(docs)
    )
