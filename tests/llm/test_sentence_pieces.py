"""Encoding via the distinct-word lookup table must match SentencePiece's token ids exactly. All texts are synthetic."""

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pairloom.llm import sentence_pieces
from pairloom.llm.piece_model import PieceModel
from pairloom.llm.sentence_pieces import decode_pieces, encode_pieces
from pairloom.workspace import create_small_table
from tests.llm.corpus import make_documents, edge_case_texts, generate_text

EDGE_CASE_FRAGMENTS = [
    *"ab Z09.\t\n\r\x00\xa0éﬁ😀▁�",
    "  ",
    " " * 17,
    "the",
    "of the",
    "<s>",
    "<0x41>",
]

# Protobuf fields to append to a model: a normalizer that collapses whitespace, and a piece that spans two words.
MODEL_VARIANTS = {
    "as given": b"",
    "squeezing": b"\x1a\x02\x20\x01",
    "spanning": b"\x0a\x0d\x0a\x0b" + "▁of▁the".encode(),
}


@pytest.fixture(scope="module")
def model_file(tokenizer_folder):
    return tokenizer_folder / "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module", params=MODEL_VARIANTS)
def models(request, model_file):
    model_proto = model_file.read_bytes() + MODEL_VARIANTS[request.param]
    model = PieceModel(model_proto)
    assert model.splits_at_markers == (request.param != "spanning")
    return model, SentencePieceProcessor(model_proto=model_proto)


@hypothesis.settings(max_examples=300, deadline=None, derandomize=True)
@hypothesis.given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text()
)
def test_chunked_segmentation_matches_sentencepiece(models, text):
    model, reference = models
    chunks = model.chunks([text.encode()])
    ids_by_chunk = model.segment(chunks.distinct.to_pylist())
    assert [
        token_id for position in chunks.positions for token_id in ids_by_chunk[position]
    ] == reference.encode(text)


def test_round_trip_matches_sentencepiece_across_blocks_and_buckets(
    spark, model_file, library, monkeypatch
):
    monkeypatch.setattr(sentence_pieces, "BLOCK_BYTES", 30_000)
    monkeypatch.setattr(sentence_pieces, "BUCKET_BYTES", 5_000)
    monkeypatch.setattr(sentence_pieces, "MAX_BUCKET_CHUNKS", 100)
    texts = [
        *edge_case_texts(),
        *EDGE_CASE_FRAGMENTS,
        "  two▁words ",
        *(generate_text(seed, 300) for seed in range(40)),
    ]
    encoded_df = encode_pieces(
        make_documents(spark, list(enumerate(texts))).repartition(3), model_file
    )
    expected = library.encode([text or "" for text in texts])
    assert sorted(decode_pieces(encoded_df, model_file).collect()) == [
        (doc_id, ids, library.decode(ids)) for doc_id, ids in enumerate(expected)
    ]


def test_each_distinct_word_is_segmented_once(spark, model_file, monkeypatch):
    segmented_count = spark.sparkContext.accumulator(0)

    class CountingPieceModel(PieceModel):
        def segment(self, chunks):
            segmented_count.add(len(chunks))
            return super().segment(chunks)

    monkeypatch.setattr(sentence_pieces, "PieceModel", CountingPieceModel)
    texts = [generate_text(seed, 200, per_line=200) for seed in range(60)]
    encode_pieces(
        make_documents(spark, list(enumerate(texts))).repartition(5), model_file
    ).collect()
    assert segmented_count.value == len(
        {word for text in texts for word in text.split()}
    )


def test_encoding_is_correct_when_task_is_recomputed_with_reordered_rows(
    spark, model_file, library, settings
):
    def permute_rows(batches):
        return (
            batch.take(np.random.default_rng().permutation(len(batch)))
            for batch in batches
        )

    # Disable exchange reuse so layouts and requests come from separate runs of the first step, as after executor loss.
    settings({"spark.sql.exchange.reuse": "false"})
    texts = [generate_text(seed, 50) for seed in range(60)]
    documents = make_documents(spark, list(enumerate(texts)))
    encoded_df = encode_pieces(
        documents.mapInArrow(permute_rows, documents.schema), model_file
    )
    assert sorted(encoded_df.collect()) == list(enumerate(library.encode(texts)))


def test_handles_invalid_utf8_and_null_ids(spark, model_file, library):
    # The middle byte is deliberately invalid UTF-8.
    malformed_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(unhex('61FF62')) AS text"
    )
    assert encode_pieces(malformed_df, model_file).first().ids == library.encode("a�b")
    ids_df = create_small_table(
        spark, [(None,), ([],), ([None, *library.encode("word")],)], "ids array<int>"
    )
    assert [row.text for row in decode_pieces(ids_df, model_file).collect()] == [
        None,
        "",
        "word",
    ]
