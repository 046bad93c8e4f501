import os
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, text
from tests.support import collect_sorted_rows
from yardbook.llm.sentence_pieces import DEFAULT_MODEL, decode, encode
from yardbook.llm.transducers import PieceType, parse_model


@pytest.fixture
def model():
    return ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    )


def save_and_load_model(model, model_dir):
    (model_dir / "a.model").write_bytes(model.SerializeToString())
    return str(model_dir / "a.model"), SentencePieceProcessor(
        model_file=str(model_dir / "a.model")
    )


def generate_random_texts(model, count):
    """Generate random mixes of pieces, whitespace and rare characters to stress-test BPE merges."""
    rng = random.Random(0)
    parts = [entry.piece.replace("▁", " ") for entry in model.pieces[259:]]
    parts += [" ", "   ", "\n", "\t", "🦜", "ꙮ", "e", "<s>", "<0x41>"] * 1500
    return ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(count)]


@pytest.mark.parametrize(
    ("prefix", "squeeze"), [(True, False), (True, True), (False, False)]
)
def test_encoding_matches_sentencepiece(spark, tmp_path, model, prefix, squeeze):
    model.normalizer_spec.add_dummy_prefix = prefix
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    path, processor = save_and_load_model(model, tmp_path)
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 100,
        "a▁ b ▁c",
        text(1, 50_000),
        *generate_random_texts(model, 1500),
    ]
    encoded_df = encode(create_documents_df(spark, enumerate(texts)), path)
    for content, (_, ids, n_tokens, round_trips) in zip(
        texts, collect_sorted_rows(encoded_df.drop("text"))
    ):
        assert ids == processor.encode(content or "")
        assert (n_tokens, round_trips) == (
            len(ids),
            processor.decode(ids) == (content or ""),
        )


def load_normalization_rules(rule_name):
    """Return a built-in rule set's precompiled character map and the source strings it rewrites."""
    normalizer = SentencePieceNormalizer(rule_name=rule_name)
    spec = ModelProto.FromString(normalizer.serialized_model_proto()).normalizer_spec
    return spec.precompiled_charsmap, [source for source, _ in normalizer.decompile()]


def assert_codec_matches_sentencepiece(spark, model_dir, model, texts):
    path, processor = save_and_load_model(model, model_dir)
    decoded_df = decode(
        encode(create_documents_df(spark, enumerate(texts)), path), path
    )
    ids = processor.encode([content or "" for content in texts])
    expected = list(zip(range(len(texts)), ids, map(processor.decode, ids)))
    assert collect_sorted_rows(decoded_df, "doc_id", "token_ids", "text") == expected


@pytest.mark.parametrize(
    ("rules", "squeeze"), [("nmt_nfkc", True), ("nmt_nfkc_cf", False)]
)
def test_character_map_normalization_matches_sentencepiece(
    spark, tmp_path, model, rules, squeeze
):
    model.normalizer_spec.precompiled_charsmap, sources = load_normalization_rules(
        rules
    )
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    rng = random.Random(3)
    parts = rng.sample(sources, 3000) + [
        source for source in sources if len(source) == 1
    ]
    parts += [" ", "\t", "A", "e", "\u0301", "\u0323", "\x01", "\x00", "▁"] * 800
    random_texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)
    ]
    assert_codec_matches_sentencepiece(
        spark, tmp_path, model, [*EDGE_CASE_TEXTS, "\x01", "e", *random_texts]
    )


def test_decoding_applies_denormalizer_character_map(spark, tmp_path, model):
    spec = model.denormalizer_spec
    spec.precompiled_charsmap, _ = load_normalization_rules("nmt_nfkc_cf")
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = (
        False
    )
    assert_codec_matches_sentencepiece(spark, tmp_path, model, EDGE_CASE_TEXTS)


def test_unknown_characters_map_to_unk_without_byte_fallback(spark, tmp_path, model):
    model.trainer_spec.byte_fallback = False
    del model.pieces[3:259]
    texts = [*EDGE_CASE_TEXTS, "🦜", "🦜ꙮ🦜 ꙮ", *generate_random_texts(model, 500)]
    assert_codec_matches_sentencepiece(spark, tmp_path, model, texts)


def test_unigram_model_segments_by_piece_scores(spark, tmp_path, model):
    # Use synthetic scores that are exactly representable in float32.
    model.trainer_spec.model_type, rng = model.trainer_spec.UNIGRAM, random.Random(1)
    for entry in model.pieces[259:]:
        entry.score = -rng.randrange(2**13, 2**16) / 2**12
    path, processor = save_and_load_model(model, tmp_path)
    texts = [f"{text(seed, 12)} 🦜" for seed in range(200)]
    rows = collect_sorted_rows(
        encode(create_documents_df(spark, enumerate(texts)), path),
        "doc_id",
        "token_ids",
    )
    assert [ids for _, ids in rows] == processor.encode(texts)


def test_decoding_matches_sentencepiece(spark, tmp_path, model):
    path, processor = save_and_load_model(model, tmp_path)
    rng = random.Random(2)
    id_pool = [*range(300), *[0, 1, 2, 28705] * 20, *rng.sample(range(32_000), 300)]
    id_sequences = [rng.choices(id_pool, k=rng.randint(0, 8)) for _ in range(1500)]
    rows = [*enumerate(id_sequences), (2000, None), (2001, [None, -1, 32_000])]
    decoded_df = decode(
        spark.createDataFrame(rows, "id int, token_ids array<int>").coalesce(1), path
    )
    expected = [*map(processor.decode, id_sequences), "", processor.decode([0, 0, 0])]
    assert [
        content for _, content in collect_sorted_rows(decoded_df, "id", "text")
    ] == expected


def test_round_trip_handles_duplicate_rows_and_conflicting_columns(spark):
    rows = [(None, "Fore! 🏌️"), (None, "Fore! 🏌️")]
    encoded_df = encode(
        create_documents_df(spark, rows).coalesce(1).withColumn("token_ids", lit("old"))
    )
    assert (
        collect_sorted_rows(decode(encoded_df.drop("text")), "doc_id", "text") == rows
    )
    assert decode(encode(create_documents_df(spark, []))).count() == 0


def test_rejects_model_with_user_defined_pieces(model):
    model.pieces[300].type = PieceType.USER_DEFINED
    with pytest.raises(ValueError, match="user-defined"):
        parse_model(model.SerializeToString())
