import numpy as np
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from destirank.runtime.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    labels,
    generate_prose,
    tokenizer_file,
)


def _write_inputs(
    spark, folder, rows: list[tuple], toxicity_labels: list[tuple]
) -> str:
    docs = documents(spark, rows, clashing=True)
    metadata = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit("web"),
        "n_chars": F.length("text").cast("bigint"),
    }
    docs.withColumns(metadata).write.parquet(f"{folder}/documents.parquet")
    labels(spark, toxicity_labels).toDF("doc_id", "toxic").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    # The insults and the email address are synthetic test data.
    labelled_rows = [
        (n, generate_prose(n, 50) + " you stupid idiot" * (n % 4 == 0))
        for n in range(100, 300)
    ]
    injected_texts = {
        400: f"{generate_prose(400, 50)} you worthless moron",
        401: f"{generate_prose(401, 40)}\nAll rights reserved 2018",
        402: f"{generate_prose(402, 40)}\nAll rights reserved 2019",
        403: generate_prose(403, 200),
        404: generate_prose(403, 200),
        405: generate_prose(403, 200).replace(" ", "  ", 5),
        406: f"{generate_prose(406, 40)} jo@example.com",
    }
    folder = _write_inputs(
        spark,
        tmp_path,
        [*EDGE_CASE_ROWS, *labelled_rows, *injected_texts.items()],
        [(n, int(n % 4 == 0)) for n, _ in labelled_rows],
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, folder))
        rows = docs.collect()
        assert docs.dtypes == input_dtypes
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )
        assert_extra_columns_preserved(rows)
        texts_by_stage[name] = {
            row.doc_id: row.text for row in rows if (row.doc_id or 0) >= 100
        }

    expected = {
        n: text
        for n, text in [*labelled_rows, *injected_texts.items()]
        if n % 4 or n == 404
    }
    assert texts_by_stage["toxicity"] == expected
    del expected[404]
    expected[402] = generate_prose(402, 40)
    assert texts_by_stage["line_dedup"] == expected
    del expected[405]
    assert texts_by_stage["simhash_near_dedup"] == expected
    assert texts_by_stage["pii"] == expected | {
        406: f"{generate_prose(406, 40)} [EMAIL]"
    }

    chunks = (
        corpus_pipeline.STAGES[-1][1](spark, docs, folder).orderBy("start").collect()
    )
    ids = np.frombuffer(
        b"".join(chunk.ids for chunk in chunks if chunk.doc_id == 406), "<u4"
    ).tolist()
    assert ids == [
        *tokenizers.Tokenizer.from_file(tokenizer_file())
        .encode(texts_by_stage["pii"][406])
        .ids,
        1,
    ]
    assert sum(chunk.start == 0 for chunk in chunks) == len(rows)


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, _write_inputs(spark, tmp_path, [], [])).collect()
        == []
    )
