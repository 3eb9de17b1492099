"""The whole pipeline on a small corpus made up for the test."""

from collections import Counter

import corpus_pipeline
from tests.llm.test_quality import LABELS, corpus


def test_clean_documents_are_packed_once(spark, tmp_path, make_docs, odd_docs):
    rows = corpus(900)
    texts = {k: text for k, _, text in rows}
    copies = make_docs((2001, texts[1].capitalize()), (2002, texts[2] + " indeed"), (5, texts[5]))
    docs = make_docs(*texts.items()).unionByName(copies).unionByName(odd_docs.withColumn("doc_id", odd_docs.doc_id + 5000))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, good, 0) for k, good, _ in rows], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    lengths, tokens = Counter(), {}
    for piece in pieces:
        lengths[piece.doc_id] += piece.length
        tokens[piece.doc_id] = piece.doc_tokens
    assert {k: n for k, n in lengths.items() if k} == {k: n for k, n in tokens.items() if k}
    packed = set(lengths)
    # The classifier decides what is clean; of equal texts the largest identifier stays, of similar ones the smallest.
    wrong = [k for k, good, _ in rows if k not in (1, 2) and (k in packed) != bool(good)]
    assert len(wrong) < 0.03 * len(rows)
    assert 2001 in packed and 1 not in packed and 2 in packed and 2002 not in packed


def test_empty_tables(spark, tmp_path, make_docs):
    make_docs().write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
