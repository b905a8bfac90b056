import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from driftload.llm.arrays import flatten_code_points
from driftload.llm.jobs import encode_to_pieces, resolve_tokenizer_path
from driftload.llm.sentence_pieces import load_codec
from driftload.llm.viterbi import Segmenter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_clashing_columns,
    documents,
    preserves_clashing_columns,
    random_prose,
)


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path("piece_bpe_32k.model")


def make_edge_case_texts():
    rng = random.Random(1)
    noise = [
        "".join(rng.choices("aab  \n=-*.eét0我😀", k=rng.randint(1, 80)))
        for _ in range(500)
    ]
    source_code = Path(random.__file__).read_text()
    return [
        *EDGE_CASE_TEXTS[1:],
        *noise,
        " " * 70,
        "=" * 333,
        random_prose(rng, 50),
        *source_code.split("\n\n"),
    ]


def all_segmentations(word, pieces):
    if not word:
        yield []
    for size in range(1, len(word) + 1):
        if word[:size] in pieces:
            yield from (
                [word[:size], *rest] for rest in all_segmentations(word[size:], pieces)
            )


def merged(word, pieces):
    tokens = list(word)
    while candidates := [
        (-pieces[left + right], index)
        for index, (left, right) in enumerate(zip(tokens, tokens[1:]))
        if left + right in pieces
    ]:
        index = min(candidates)[1]
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(5))
def test_segmentation_matches_brute_force(seed):
    rng = random.Random(seed)
    vocab = [
        "a",
        "b",
        *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)),
    ]
    pieces = {piece: -float(rng.randint(1, 12)) for piece in vocab}
    words = ["".join(rng.choices("ab", k=rng.randint(1, 11))) for _ in range(200)]

    def segment(use_bpe):
        piece_ids, _ = Segmenter(pieces, use_bpe).split(
            *flatten_code_points(pa.array(words))
        )
        return [list(pieces)[piece_id] for piece_id in piece_ids]

    assert segment(True) == [token for word in words for token in merged(word, pieces)]
    best_scores = (
        max(sum(map(pieces.get, tokens)) for tokens in all_segmentations(word, pieces))
        for word in words
    )
    assert "".join(segment(False)) == "".join(words)
    assert sum(map(pieces.get, segment(False))) == sum(best_scores)


def assert_matches_sentencepiece(spark, path):
    codec = load_codec(path)
    reference = SentencePieceProcessor(model_file=path)
    docs = documents(spark, enumerate(make_edge_case_texts())).withColumn(
        "ids", codec.encode("text")
    )
    for _, text, ids, decoded in docs.withColumn(
        "decoded", codec.decode("ids")
    ).collect():
        assert ids == reference.encode(text)
        assert decoded == reference.decode(ids)


def test_bpe_model_matches_sentencepiece(spark, model_path):
    assert_matches_sentencepiece(spark, model_path)


def test_unigram_model_with_normalization_and_no_byte_fallback(
    spark, model_path, tmp_path
):
    model = ModelProto.FromString(Path(model_path).read_bytes())
    rng = random.Random(2)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        False,
    )
    del model.pieces[3:259]
    for piece in model.pieces[3:]:
        piece.score = -rng.randint(256, 1024) / 64
    normalizer_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    model.normalizer_spec.CopyFrom(
        ModelProto.FromString(normalizer_proto).normalizer_spec
    )
    for option in (
        "add_dummy_prefix",
        "remove_extra_whitespaces",
        "escape_whitespaces",
    ):
        setattr(model.normalizer_spec, option, True)
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    assert_matches_sentencepiece(spark, str(tmp_path / "unigram.model"))

    model.pieces.add(piece="two▁words")
    (tmp_path / "phrases.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="spans words"):
        load_codec(str(tmp_path / "phrases.model"))


def test_edge_case_rows_round_trip(spark, model_path):
    codec = load_codec(model_path)
    texts = [
        *EDGE_CASE_TEXTS,
        "▁ a▁b",
        "ab" * 10_000,
        random_prose(random.Random(3), 40_000),
    ]
    rows = [(None, "same"), (1, "same"), (1, "same"), *enumerate(texts)]
    docs = with_clashing_columns(documents(spark, rows))
    result = docs.withColumn("back", codec.decode(codec.encode("text"))).collect()
    assert len(result) == len(rows) and preserves_clashing_columns(result)
    assert all(row.back == row.text for row in result)
    assert documents(spark, []).select(codec.encode("text")).collect() == []


def test_decodes_edge_case_ids(spark, model_path):
    rows = [(None,), ([],), ([1, 2],), ([None, 99_999, -1],), ([3 + 0xC3],)]
    ids_df = spark.createDataFrame(rows, "ids array<int>")
    decoded_df = ids_df.select(load_codec(model_path).decode("ids"))
    assert [row[0] for row in decoded_df.collect()] == [None, "", "", " ⁇ " * 3, "�"]


def test_job_matches_sentencepiece(spark, sample_dir, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    texts = spark.read.parquet(f"{sample_dir}/documents.parquet")[
        "doc_id", "text"
    ].collect()
    rows = encode_to_pieces(spark, sample_dir).collect()
    assert {row.doc_id: row.ids for row in rows} == {
        doc_id: reference.encode(text) for doc_id, text in texts
    }
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
