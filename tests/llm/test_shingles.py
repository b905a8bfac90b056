import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from driftload.llm.shingles import build_ranked_shingle_sets
from driftload.sources.scratch import stage
from tests.llm.corpus import documents, sentences


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    sentence_pool = sentences(rng, 300)
    return [" ".join(rng.choices(sentence_pool, k=8)) for _ in range(100)]


@pytest.mark.parametrize("buckets", [1, 23])
def test_total_and_shared_shingle_counts_are_independent_of_bucket_count(
    spark, texts, buckets
):
    tokenized = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        set(zip(*(words[offset:] for offset in range(5)))) for words in tokenized
    ]
    doc_frequency = Counter(
        shingle for shingles in shingle_sets for shingle in shingles
    )
    result = build_ranked_shingle_sets(
        documents(spark, enumerate(texts)), 5, Fraction(1, 1000), buckets
    )
    assert [
        (row.size, len(row.shared or ())) for row in result.sort("doc_id").collect()
    ] == [
        (len(shingles), sum(doc_frequency[shingle] > 1 for shingle in shingles))
        for shingles in shingle_sets
    ]


def test_one_partition_per_bucket_without_extra_shuffle(spark, texts, capsys):
    build_ranked_shingle_sets(
        stage(documents(spark, enumerate(texts))), 5, Fraction(3, 4), 23
    ).explain()
    block_exchange, bucket_exchange = re.findall("Exchange .*", capsys.readouterr().out)
    assert "(block#" in block_exchange
    assert re.search(
        r"direct_shuffle_partition_id\(bucket#\d+\), 23\)", bucket_exchange
    )
