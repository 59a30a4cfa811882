"""What all ready-made corpus jobs have in common."""

from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from tests.llm.support import make_edge_case_documents, write_corpus
from tillstar.llm import jobs
from tillstar.llm.__main__ import main

EXPECTED_SCHEMAS = {
    jobs.exact_duplicates: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    jobs.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    jobs.nearest_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    jobs.near_duplicates: "doc_id:bigint,class_id:bigint,class_size:bigint,kept:boolean",
    jobs.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    jobs.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    jobs.repeated_passages: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    jobs.packed_sequences: "doc_id:bigint,copy:bigint,source:string,cluster:bigint,start:bigint,length:bigint",
    jobs.token_files: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    jobs.surrogate_texts: "doc_id:bigint,text:string",
    corpus_pipeline.run: "doc_id:bigint,copy:bigint,source:string,cluster:bigint,start:bigint,length:bigint",
}


def test_empty_tables_give_no_rows_with_the_usual_columns(spark, tmp_path):
    folder = write_corpus(tmp_path)

    def check(job):
        result = job(spark, folder)
        assert result.schema.simpleString().startswith(
            f"struct<{EXPECTED_SCHEMAS[job]}"
        ), job.__name__
        assert result.collect() == [], job.__name__

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check, EXPECTED_SCHEMAS))


def test_the_command_line_writes_a_jobs_result(spark, odd_corpus, tmp_path):
    main(["exact_duplicates", odd_corpus, str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        make_edge_case_documents()
    )
