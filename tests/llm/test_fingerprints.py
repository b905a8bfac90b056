import random
from os.path import commonprefix

from pyspark.sql.functions import col

from driftload.llm.fingerprints import (
    longest_common_extension,
    compare,
    fingerprint,
    spans_equal,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_clashing_columns,
    documents,
    preserves_clashing_columns,
    random_prose,
)


def test_fingerprints_match_only_for_equal_texts(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "\0",
        "\0\0",
        "ab",
        "ba",
        *(random_prose(rng, 20) for _ in range(200)),
    ]
    rows = [(rng.choice([None, 1, 2]), text) for text in texts * 3]
    docs = with_clashing_columns(documents(spark, rows))
    result = docs.withColumn("print", fingerprint("text")).collect()
    pairs = {(row.text or "", row.print) for row in result}
    assert len(pairs) == len({digest for _, digest in pairs}) == len(texts) - 1
    assert len(result) == len(rows) and preserves_clashing_columns(result)
    assert documents(spark, []).select(fingerprint("text")).collect() == []


def test_common_prefix_and_suffix_match_direct_comparison(spark):
    rng = random.Random(2)
    long_text = "\U0010ffff" * 1_500_000
    pairs = [(left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS]
    pairs += [
        ("aaaa", "aa"),
        (long_text + "a" + long_text, long_text + "b" + long_text),
    ]
    for text in (random_prose(rng, 30) for _ in range(100)):
        start, end = sorted(rng.sample(range(len(text)), 2))
        pairs.append((text, text[:start] + random_prose(rng, 1) + text[end:]))
    df = spark.createDataFrame(pairs, "one string, other string")
    for left, right, result in df.withColumn(
        "found", compare("one", "other")
    ).collect():
        left, right = left or "", right or ""
        prefix_len = len(commonprefix([left, right]))
        suffix_len = len(
            commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]])
        )
        similarity = (
            (prefix_len + suffix_len) / max(len(left), len(right))
            if left or right
            else 1
        )
        assert result[2:] == (prefix_len, suffix_len, similarity)
        assert (
            (result.fingerprint == result.other_fingerprint)
            == (left == right)
            == (similarity == 1)
        )


def test_span_equality_and_common_extension_at_arbitrary_offsets(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("aé", [30, 1], k=rng.randint(0, 60))) for _ in range(40)
    ]
    numbers = [None, *range(-1, 45)]
    rows = [(*rng.choices(texts, k=2), *rng.choices(numbers, k=3)) for _ in range(2000)]
    span_args = "one", col("i"), "other", col("j")
    result = spark.createDataFrame(
        rows, "one string, other string, i int, j int, n int"
    ).select(
        "*", spans_equal(*span_args, col("n")), longest_common_extension(*span_args)
    )
    for left, right, i, j, n, is_equal, extension in result.collect():
        in_bounds = i in range(len(left) + 1) and j in range(len(right) + 1)
        assert extension == (
            len(commonprefix([left[i:], right[j:]])) if in_bounds else 0
        )
        assert is_equal == (in_bounds and n in range(extension + 1))
