import random
import re
from collections import Counter
from itertools import accumulate, pairwise, takewhile

from driftload.llm.jobs import deduplicate_passages
from driftload.llm.substring_dedup import SpanRule, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_clashing_columns,
    documents,
    preserves_clashing_columns,
    sentences,
    words,
)

SENTENCE_PATTERN = re.compile(
    r"""\S.*?(?:(?<=[.!?])["')\]]*(?=\s)|(?<=[。！？])|\n|\Z)\s*""", re.A | re.S
)


def reference_substring_dedup(rows, rule=SpanRule()):
    """Deduplicate passages in a single pass in ``doc_id`` order, tracking every span seen."""
    seen, cleaned = set(), {}

    def get_span_size(indices):
        size = 0
        for count, index in enumerate(indices, start=1):
            size += len(normalized[index])
            if size >= rule.ample_bytes:
                return size if count == 1 else rule.ample_bytes
            if count >= rule.sentences and size >= rule.min_bytes:
                return size

    for doc_id, text in sorted(rows):
        doc_sentences = SENTENCE_PATTERN.findall(text or "")
        normalized = [sentence.encode().rstrip() + b"\n" for sentence in doc_sentences]
        joined, bounds = b"".join(normalized), list(
            pairwise(accumulate(map(len, normalized), initial=0))
        )
        spans, removed_indices = {}, set()
        for anchor, (start, end) in enumerate(bounds):
            forward = range(anchor, len(doc_sentences))
            backward = range(anchor, -1, -1)
            if size := get_span_size(forward):
                spans[start, start + size] = forward
            if size := get_span_size(backward):
                spans[end - size, end] = backward
        for (start, end), indices in sorted(spans.items()):
            if joined[start:end] in seen:
                removed_indices.update(
                    takewhile(
                        lambda i: start <= bounds[i][0] < bounds[i][1] <= end, indices
                    )
                )
            seen.add(joined[start:end])
        kept_sentences = (
            sentence
            for index, sentence in enumerate(doc_sentences)
            if index not in removed_indices
        )
        cleaned[doc_id] = text and re.match(r"(?a)\s*", text)[0] + "".join(
            kept_sentences
        )
    return cleaned


def collect_texts_by_id(df):
    return dict(df.select("doc_id", "text").collect())


def test_removes_duplicate_spans_after_first_occurrence(spark):
    rows = [
        (2, "Mine. Één. Two!\nThree? Also mine."),
        (1, "Één.  Two! Three? Four. Één. Two! Three?"),
        (3, "Één. Two! Other. Three? 一。二！三？一。二！三？"),
    ]
    rule = SpanRule(min_bytes=1)
    result = (
        remove_repeated_passages(documents(spark, rows), rule).sort("doc_id").collect()
    )
    assert [row.text for row in result] == [
        "Één.  Two! Three? Four. ",
        "Mine. Also mine.",
        "Één. Two! Other. Three? 一。二！三？",
    ]
    assert (result[1].n_removed_chars, result[1].removed_spans) == (17, [(6, 25)])


def test_keeps_short_duplicates_and_removes_long_duplicate_sentence(spark):
    long_sentence = " ".join(words(random.Random(1), 60)) + ". "
    rows = [
        (doc_id, f"Yes. No. Maybe. Own {doc_id}. {long_sentence}End {doc_id}.")
        for doc_id in (1, 2)
    ]
    cleaned = collect_texts_by_id(remove_repeated_passages(documents(spark, rows)))
    assert cleaned == {1: rows[0][1], 2: "Yes. No. Maybe. Own 2. End 2."}


def test_removes_only_whole_sentences_from_unaligned_passages(spark):
    rng = random.Random(4)

    def make_phrase(n_words):
        return " ".join(words(rng, n_words))

    rows, expected = [], {}
    for first_id in range(0, 60, 2):
        prefix = make_phrase(5 + first_id)
        full_sentence = make_phrase(6)
        suffix = make_phrase(70 - first_id)
        for doc_id in (first_id, first_id + 1):
            head = f"{make_phrase(9)} {prefix}. "
            tail = f"{suffix} {make_phrase(9)}."
            rows.append((doc_id, f"{head}{full_sentence}. {tail}"))
            expected[doc_id] = rows[-1][1] if doc_id == first_id else head + tail
    assert (
        collect_texts_by_id(remove_repeated_passages(documents(spark, rows)))
        == expected
    )


def test_random_and_edge_case_texts_match_reference(spark, large_plans):
    rng = random.Random(2)
    passages = [sentences(rng, rng.randint(1, 8)) for _ in range(30)]

    def make_text():
        doc_sentences = [
            *sentences(rng, 2),
            *rng.choice(passages),
            *passages[0],
            *rng.choice(passages),
        ]
        return "".join(
            sentence + rng.choice([" ", "\n", '" ', " \n\t", ""])
            for sentence in doc_sentences
        )

    long_text = " ".join(sentences(rng, 15_000))
    rows = list(
        enumerate(
            [
                *(make_text() for _ in range(3000)),
                *EDGE_CASE_TEXTS * 2,
                long_text + " " + long_text,
            ]
        )
    )
    result = remove_repeated_passages(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert {row.doc_id: row.text for row in result} == reference_substring_dedup(rows)
    assert preserves_clashing_columns(result)


def test_null_ids_duplicate_ids_and_empty_input(spark):
    text = " ".join(sentences(random.Random(3), 10))
    rows = [(None, text), (1, text), (1, text), (2, text), (2, text), (2, "Other.")]
    result = (
        remove_repeated_passages(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert Counter(result) == {
        (None, text): 1,
        (1, text): 2,
        (2, ""): 2,
        (2, "Other."): 1,
    }
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_job_matches_reference(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet")[
        "doc_id", "text"
    ].collect()
    assert (
        collect_texts_by_id(deduplicate_passages(spark, sample_dir))
        == reference_substring_dedup(rows)
        != dict(rows)
    )
