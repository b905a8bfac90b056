"""The low-quality texts in these tests are intentionally corrupted."""

import random
import re
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from driftload.llm.jobs import score_quality
from driftload.llm.quality import LogisticModel, QualityModel, co_train
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_clashing_columns,
    documents,
    preserves_clashing_columns,
    random_prose,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((20_000, 2)) * [1, 10] + 5
    targets = rng.logistic(size=20_000) < features @ [2, -0.1] - 9
    model = LogisticModel.fit(features, targets, penalty=1e-3)
    assert [*model.weights, model.bias] == pytest.approx([2, -0.1, -9], rel=0.05)


def test_held_out_accuracy_and_calibration(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    model = co_train(docs, labels.where("doc_id % 3 > 0"), most_labelled=200)
    rows = model.score(docs).join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    assert np.mean([row.keep == row.quality for row in rows]) >= 0.97
    assert np.mean([(row.quality_score - row.quality) ** 2 for row in rows]) < 0.03


def test_co_training_improves_content_view_on_unlabelled_corruption(spark):
    rng = random.Random(1)
    transforms = [
        str,
        partial(re.sub, " ", "### "),
        str,
        partial(re.sub, r"(\S+ )", r"\1" * 5),
    ]
    rows = [
        (doc_id, transforms[doc_id % 4](random_prose(rng, 5))) for doc_id in range(800)
    ]
    docs = documents(spark, rows).withColumn("source", col("doc_id") % 2)
    labels = spark.createDataFrame(
        [(n, 1 - n % 2) for n in range(200) if n % 4 < 3], LABELS_SCHEMA
    )

    def get_repetitive_doc_rejection_rate(rounds):
        scores = co_train(
            docs, labels, ["source"], rounds=rounds, confidence=0.7
        ).score(docs)
        return scores.where("doc_id % 4 = 3 AND content_score < 0.5").count() / 200

    assert get_repetitive_doc_rejection_rate(rounds=0) < 0.5
    assert get_repetitive_doc_rejection_rate(rounds=2) > 0.9


def test_edge_case_rows_and_labels(spark, large_plans):
    rng = random.Random(2)
    rows = [
        (n, random_prose(rng, 4) if n % 2 else "buy $$$ " * rng.randint(20, 90))
        for n in range(100)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        rows[1],
        (None, rows[3][1]),
        (200, "buy $$$ " * 600_000),
    ]
    docs = with_clashing_columns(documents(spark, rows)).withColumn(
        "source", lit(None).cast("string")
    )
    labels = [(n, n % 2) for n in range(60)] + [
        (1, 1),
        (2, 1),
        (None, 1),
        (70, None),
        (100, 1),
    ]
    model = co_train(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), ["source", "a.b"], rounds=1
    )
    scored = model.score(docs).collect()
    assert len(scored) == len(rows) and preserves_clashing_columns(scored)
    assert all(0 <= row.quality_score <= 1 for row in scored)
    accepted_ids = {row.doc_id for row in scored if row.keep}
    assert accepted_ids - set(range(104, 109)) == {None, *range(1, 100, 2)}
    assert {row.doc_id for row in model.accepted(docs).collect()} == accepted_ids


def test_accepts_all_non_null_texts_when_a_class_is_missing(spark):
    labels = spark.createDataFrame([(1, 1), (2, 1)], LABELS_SCHEMA)
    docs = documents(spark, [(1, "a"), (2, "b"), (3, "$$$"), (4, None)])
    accepted_rows = co_train(docs, labels).accepted(docs).collect()
    assert sorted(row.doc_id for row in accepted_rows) == [1, 2, 3]
    empty_docs = documents(spark, [])
    assert co_train(empty_docs, labels.limit(0)).score(empty_docs).count() == 0


@pytest.mark.parametrize("labelled", ["true", "false"])
def test_save_and_load_preserves_scores(spark, sample_dir, tmp_path, labelled):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").where(labelled)
    model = co_train(docs, labels, rounds=0)
    model.save(spark, f"{tmp_path}/model")
    loaded = QualityModel.load(spark, f"{tmp_path}/model")
    assert loaded.score(docs).collect() == model.score(docs).collect()


def test_job_scores_every_document(spark, sample_dir):
    rows = score_quality(spark, sample_dir).collect()
    assert len(rows) == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    assert 0.75 < np.mean([row.keep for row in rows]) < 0.95
