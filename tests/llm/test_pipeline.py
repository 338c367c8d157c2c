import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from rainspark.llm.queries import BYTE_BPE_FILE
from rainspark.llm.steps import store
from rainspark.llm.tokens import get_tokenizer_path
from tests.llm.corpora import documents, generate_text
from tests.support import records, values


def test_pipeline_applies_every_stage(spark, tmp_path):
    first_line = generate_text(1, 40)
    second_line = generate_text(2, 40)
    texts = [
        f"{first_line}\n{second_line}",
        "12 + 30 = 42",
        f"{second_line}\nown words",
        f"{first_line} {second_line}",
        # Fake credential for testing.
        "log in with password=Tr0ub4dor&3 today",
        first_line,
    ]
    docs = documents(spark, texts).withColumns(
        {"lang": lit("en"), "n_chars": length("text")}
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = records(corpus_pipeline.run(spark, str(tmp_path)))
    decode = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE)).decode
    assert {
        row["doc_id"]: decode(np.frombuffer(row["ids"], "<u4")[:-1]) for row in pieces
    } == {
        0: texts[0],
        2: "own words",
        4: "log in with password=[REDACTED] today",
    }
    assert {row["sequence_id"] for row in pieces} == {0}


def test_filter_stages_preserve_schema_for_edge_case_rows(spark, odd_docs):
    docs = odd_docs.withColumn("n_chars", lit(None).cast("long"))
    expected_dtypes = docs.dtypes
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, apply in filter_stages:
        docs = store(apply(spark, docs, ""), name)
        assert docs.dtypes == expected_dtypes
    assert values(docs, "doc_id", "doc_id") == [None, -(2**63), 1, 5]
    assert all(row["n_chars"] == len(row["text"]) for row in records(docs))
    assert set(values(pack(spark, docs, ""), "doc_id")) == {None, -(2**63), 1, 5}


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, no_docs, name, apply):
    assert store(apply(spark, no_docs, ""), name).count() == 0
