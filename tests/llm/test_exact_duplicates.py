"""Tests for exact deduplication with the digest index, within and across batches."""

import pyarrow.parquet as pq

from tests.llm.support import make_docs, make_edge_case_documents
from tests.support import query, rows_of, write_tables
from tillstar.llm.exact_duplicates import DigestIndex, drop_exact_duplicates
from tillstar.llm.jobs import EXACT_DUPLICATES_SQL, exact_duplicates


def test_edge_case_rows_match_reference_sql(spark, as_if_large, odd_corpus, tmp_path):
    sql = f"WITH documents AS (FROM '{odd_corpus}/documents.parquet') {EXACT_DUPLICATES_SQL}"
    assert rows_of(exact_duplicates(spark, odd_corpus)) == rows_of(
        query(sql, write_tables(tmp_path))
    )


def test_later_batch_is_deduplicated_against_index_idempotently(spark, tmp_path):
    def add_batch(rows):
        decisions_df = DigestIndex(spark, str(tmp_path / "it's here"), buckets=2).add(
            make_docs(spark, rows)
        )
        return rows_of(decisions_df, "doc_id", "keep_id", "group_size", "kept")

    assert add_batch([(1, "a"), (2, "a"), (3, "A")]) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
    ]
    for _ in range(2):
        assert add_batch([(9, "a"), (8, "a ")]) == [(8, 8, 1, True), (9, 2, 1, False)]
    assert sorted(
        pq.read_table(tmp_path / "it's here/digests")["keep_id"].to_pylist()
    ) == [2, 3, 8]


def test_index_is_bucketed_sorted_and_not_shuffled_in_merge_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.add(make_docs(spark, [(doc_id, str(doc_id)) for doc_id in range(200)]))
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.glob("digests/part-*")
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )

    with index.as_table() as table:
        incoming_df = spark.range(9).selectExpr(
            "unhex(sha2(string(id), 256)) AS digest"
        )
        unmatched_df = incoming_df.join(
            spark.table(table).hint("merge"), "digest", "left_anti"
        )
        plan = unmatched_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1


def test_deduplication_preserves_all_columns(spark, tmp_path):
    docs = make_docs(spark, make_edge_case_documents())
    deduplicated_df = drop_exact_duplicates(docs, DigestIndex(spark, str(tmp_path)))
    rows = rows_of(deduplicated_df)
    assert deduplicated_df.columns == docs.columns and set(rows) <= set(rows_of(docs))
    assert sorted(row[1] or "" for row in rows) == sorted(
        {row[1] or "" for row in make_edge_case_documents()}
    )
