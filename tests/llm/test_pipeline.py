"""The low-quality texts and the credential in these tests are synthetic."""

import random

from pyspark.sql.functions import length, lit

import corpus_pipeline
from driftload.sources.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_clashing_columns,
    documents,
    preserves_clashing_columns,
    random_prose,
    words,
)


def write_tables(spark, data_dir, rows, labels):
    docs = documents(spark, rows).withColumns(
        {
            "lang": lit("en"),
            "source": lit(None).cast("string"),
            "n_chars": length("text").cast("long"),
        }
    )
    with_clashing_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        n: random_prose(rng, 8) if n % 4 else "$$$ ".join(words(rng, 90))
        for n in range(120)
    }
    texts[1] += "\nThe same closing line"
    texts[2] += "\nThe same closing line"
    texts[3] = texts[3].replace("\n", " ")
    texts[5] = texts[3] + " More."
    texts[6] += " password=hunter2hunter2"
    texts[7] = random_prose(rng, 2000)
    rows = [
        *texts.items(),
        (9, texts[9]),
        (None, random_prose(rng, 8)),
        *enumerate(EDGE_CASE_TEXTS[:4], 200),
    ]
    docs = write_tables(spark, tmp_path, rows, [(n, int(n % 4 > 0)) for n in range(80)])
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply_stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_dtypes and preserves_clashing_columns(
            rows := docs.collect()
        )
        assert all(row.n_chars == len(row.text) for row in rows)
        stage_outputs.append({row.doc_id: row.text for row in rows})

    filtered, line_deduped, doc_deduped, redacted = stage_outputs
    assert filtered.keys() == {None, *(n for n in texts if n % 4)}
    assert (
        line_deduped[1].endswith("closing line")
        and "closing line" not in line_deduped[2]
    )
    assert (
        line_deduped.keys() == filtered.keys() == doc_deduped.keys() | {5}
        and 5 not in doc_deduped
    )
    assert redacted == doc_deduped | {
        6: doc_deduped[6].replace("hunter2hunter2", "[REDACTED]")
    }
    assert len(rows) == len(redacted)
    tokenized_rows = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {row.doc_id for row in tokenized_rows} == redacted.keys()


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
