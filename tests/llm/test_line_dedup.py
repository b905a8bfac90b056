import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from driftload.llm.cuckoo import CuckooFilter
from driftload.llm.line_dedup import LineIndex, drop_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_clashing_columns,
    documents,
    preserves_clashing_columns,
    sentences,
)


def reference_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 10:
                doc_ids_by_line[normalize(line)].add(doc_id)
    owners = {line: min(ids) for line, ids in doc_ids_by_line.items()}
    cleaned = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id is None or owners.get(normalize(line), doc_id) == doc_id
        ]
        cleaned[
            doc_id,
            text and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        ] += 1
    return cleaned


def outcome(rows):
    return Counter((row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows)


def make_corpus(seed, doc_ids, n_lines):
    rng = random.Random(seed)
    lines = sentences(random.Random(0), n_lines)
    return [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 12))))
        for doc_id in doc_ids
    ]


def test_cuckoo_filter_has_no_false_negatives_after_insert_and_delete():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 130_000)
    cuckoo_filter = CuckooFilter.holding(keys[:20_000])
    assert cuckoo_filter.insert(keys[20_000:29_000])
    cuckoo_filter = CuckooFilter(bytes(cuckoo_filter))
    cuckoo_filter.delete(keys[:10_000])
    assert cuckoo_filter.may_hold(keys[10_000:29_000]).all()
    assert cuckoo_filter.may_hold(np.r_[keys[:10_000], keys[29_000:]]).mean() < 0.0005
    assert not cuckoo_filter.insert(keys[29_000:50_000])


def test_keys_with_colliding_fingerprints_are_deleted_individually():
    colliding_keys = np.array([1 << 20, 1 << 21])
    cuckoo_filter = CuckooFilter.holding(colliding_keys)
    cuckoo_filter.delete(colliding_keys[:1])
    assert cuckoo_filter.may_hold(colliding_keys[1:]).all()
    cuckoo_filter.delete(colliding_keys[1:])
    with pytest.raises(KeyError):
        cuckoo_filter.delete(colliding_keys[1:])


def test_keeps_duplicate_line_only_in_lowest_doc_id(spark):
    rows = [
        (7, "Buy our letter\nshort\n\tBUY OUR LETTER \r\nÉcole du soir"),
        (3, "buy our letter\nshort\nbuy our letter\nécole du soir"),
        (9, "Buy our letter"),
    ]
    assert outcome(drop_repeated_lines(documents(spark, rows)).collect()) == {
        (7, "short\nÉcole du soir", 4, 2): 1,
        (3, rows[1][1], 4, 0): 1,
        (9, "", 1, 1): 1,
    }


def test_edge_case_rows_and_skewed_line_match_reference(spark, large_plans):
    rows = [
        *(
            (n, text + "\nAll rights reserved")
            for n, text in make_corpus(1, range(3000), 9000)
        ),
        *enumerate(EDGE_CASE_TEXTS * 2, start=-18),
        (None, "All rights reserved\nonly here and in 5000"),
        *[(5000, "only here and in 5000\nAll rights reserved")] * 2,
        (5000, "All rights reserved\nonly here and in 5000"),
        (6000, "All rights reserved\nown\n" * 100_000),
    ]
    result = drop_repeated_lines(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert outcome(result) == reference_line_dedup(rows)
    assert preserves_clashing_columns(result)


def test_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_incremental_updates_match_rebuilt_index(spark, tmp_path):
    first_batch = make_corpus(2, range(100, 110), 600)
    second_batch = make_corpus(3, range(0, 400, 3), 600)
    LineIndex.of(documents(spark, first_batch), shards=3).save(str(tmp_path / "index"))
    initial_index = LineIndex.load(spark, str(tmp_path / "index"))
    after_insert = initial_index.insert(
        documents(spark, second_batch + first_batch[:2])
    )
    rows = first_batch + second_batch
    assert outcome(
        after_insert.clean(documents(spark, rows)).collect()
    ) == reference_line_dedup(rows)

    after_delete = after_insert.delete(spark.range(105).toDF("doc_id"))
    rows = [row for row in rows if row[0] >= 105]
    assert outcome(
        after_delete.clean(documents(spark, rows)).collect()
    ) == reference_line_dedup(rows)
    rebuilt_index = LineIndex.of(documents(spark, rows), shards=3)
    assert sorted(after_delete.counts.collect()) == sorted(
        rebuilt_index.counts.collect()
    )
    slots = np.frombuffer(
        b"".join(row.filter for row in after_delete.filters.collect()), "<u2"
    )
    assert (
        np.count_nonzero(slots) == rebuilt_index.counts.where("documents > 1").count()
    )


def test_outdated_since_returns_only_documents_whose_output_changed(spark):
    rows = make_corpus(6, range(120), 500)
    old_rows = rows[1::2] + rows[60::2]
    new_rows = rows[:20:2] + rows[40:]
    old_index = LineIndex.of(documents(spark, old_rows))
    new_index = old_index.delete(documents(spark, rows[:40])).insert(
        documents(spark, new_rows)
    )
    old_texts, new_texts = (
        {row[0]: row[1] for row in reference_line_dedup(corpus)}
        for corpus in (old_rows, new_rows)
    )
    changed_ids = [
        doc_id
        for doc_id in old_texts.keys() & new_texts.keys()
        if old_texts[doc_id] != new_texts[doc_id]
    ]
    assert {
        len(old_texts[doc_id]) < len(new_texts[doc_id]) for doc_id in changed_ids
    } == {False, True}
    assert sorted(
        row.doc_id for row in new_index.outdated_since(old_index).collect()
    ) == sorted(changed_ids)
    assert new_index.outdated_since(new_index).isEmpty()


def test_shard_count_doubles_as_duplicate_lines_increase(spark, tmp_path):
    first_batch = make_corpus(4, range(20), 600)
    second_batch = make_corpus(5, range(20, 400), 600)
    LineIndex.of(documents(spark, first_batch), shards=1, keys_per_shard=50).save(
        str(tmp_path / "index")
    )
    initial_index = LineIndex.load(spark, str(tmp_path / "index"))
    after_insert = initial_index.insert(documents(spark, second_batch))
    rows = first_batch + second_batch
    n_duplicate_lines = after_insert.counts.where("documents > 1").count()
    assert (
        initial_index.shards == 1 and 25 < n_duplicate_lines / after_insert.shards <= 50
    )
    assert max(len(row.filter) for row in after_insert.filters.collect()) <= 256
    assert (
        LineIndex.of(documents(spark, rows), shards=1, keys_per_shard=50).shards
        == after_insert.shards
    )
    assert outcome(
        after_insert.clean(documents(spark, rows)).collect()
    ) == reference_line_dedup(rows)

    after_delete = after_insert.delete(documents(spark, first_batch))
    assert outcome(
        after_delete.clean(documents(spark, second_batch)).collect()
    ) == reference_line_dedup(second_batch)
