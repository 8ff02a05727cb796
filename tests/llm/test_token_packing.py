"""Test bit packing, random access to token files, and cached piecewise encoding."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from pairloom.llm import chunks, token_packing, tokenizing
from pairloom.llm.token_files import TokenFile, TokenFileWriter, pack_ids, unpack_ids
from pairloom.llm.token_packing import read_packed_tokens, write_packed_tokens
from tests.llm.corpus import make_documents

EDGE_CASE_FRAGMENTS = [
    *"ab Z09'.,-_ \t\n\r\x0b\x1c\x85\xa0 é²😀",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_are_packed_lsb_first_and_round_trip(bits):
    for count in (0, 1, 7, 8, 9, 100):
        ids = np.random.default_rng(count).integers(0, 2**bits, count).astype(np.uint32)
        ids[-1:] = 2**bits - 1
        packed_int = sum(int(value) << bits * index for index, value in enumerate(ids))
        assert pack_ids(ids, bits) == packed_int.to_bytes(
            (count * bits + 7) // 8, "little"
        )
        assert unpack_ids(pack_ids(ids, bits), bits, count).tolist() == ids.tolist()


def test_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="do not fit"):
        pack_ids(np.array([8]), 3)


def test_token_file_reads_any_range_and_rejects_truncated_file():
    ids = np.arange(50, dtype=np.uint32) * 41
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, bits=11, block_size=16)
    writer.append(pa.array([7, 9]), ids[:20], np.array([3, 20]))
    writer.append(pa.array([None], pa.int64()), ids[20:], np.array([30]))
    writer.finish()
    buffer = stream.getvalue()

    file = TokenFile(pa.BufferReader(buffer))
    assert (
        file.doc_ids.to_pylist() == [7, 9, None]
        and file[1].tolist() == ids[3:20].tolist()
    )
    assert all(
        np.array_equal(file.read(start, end), ids[start:end])
        for end in range(51)
        for start in range(end + 1)
    )
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(buffer[:-1]))


@pytest.fixture(
    scope="module",
    params=[("byte_bpe_50k", False), ("byte_bpe_50k", True), ("word_bpe_49k", False)],
)
def encoders(request, tokenizer_folder):
    name, parse_special = request.param
    tokenizer_json = (tokenizer_folder / f"{name}.json").read_text(encoding="utf-8")
    reference = Tokenizer.from_str(tokenizer_json)
    reference.encode_special_tokens = not parse_special
    return tokenizing.PieceEncoder(tokenizer_json, parse_special), reference


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(encoders, texts):
    piece_encoder, reference = encoders
    ids, ends = piece_encoder.encode([text.encode() for text in texts])
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == expected


@pytest.fixture(scope="module")
def indenting_tokenizer():
    """Build a byte-level tokenizer with multi-character whitespace tokens, as in source code tokenizers."""
    merges = [
        ("Ġ", "Ġ"),
        ("ĠĠ", "ĠĠ"),
        ("ĠĠ", "Ġ"),
        ("Ċ", "Ġ"),
        ("Ċ", "ĠĠ"),
        ("ĉ", "Ġ"),
        ("Â", "ł"),
        ("Âł", "Ġ"),
    ]
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


@settings(max_examples=1000, deadline=None, derandomize=True)
@given(st.lists(st.text("xy.é \n\t\xa0", max_size=12), min_size=1, max_size=5))
@example(["x   y", "z ", "w"])
@example(["  ", " ", "w"])
def test_whitespace_does_not_merge_across_batched_pieces(indenting_tokenizer, texts):
    ids, ends = tokenizing.PieceEncoder(indenting_tokenizer.to_str()).encode(
        [text.encode() for text in texts]
    )
    expected = [indenting_tokenizer.encode(text).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == expected


def test_full_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(chunks, "MAX_REMEMBERED_BYTES", 0)
    piece_encoder, reference = encoders
    for text in ("never seen before", "before seen never"):
        assert (
            piece_encoder.encode([text.encode()])[0].tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_small_vocabulary_uses_minimal_bit_width_and_files_are_sorted_by_doc_id(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_packing, "_TEXT_BYTES_PER_STEP", 200)
    tokenizer = Tokenizer(
        models.WordLevel(
            {word: token_id for token_id, word in enumerate("abcde")}, unk_token="a"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(f"{tmp_path}/five.json")
    output_dir = tmp_path / "packed 100%"
    documents = make_documents(
        spark, [(None, "b"), *((n, "e d " * n) for n in reversed(range(40)))]
    )
    write_packed_tokens(
        documents,
        str(output_dir),
        tmp_path / "five.json",
        end_id=5,
        block_size=8,
        tokens_per_file=300,
    )

    files = [
        TokenFile(pa.OSFile(str(path))) for path in sorted(output_dir.glob("*.bin"))
    ]
    assert len(files) > 3 and {file.bits for file in files} == {3}
    assert [doc_id for file in files for doc_id in file.doc_ids.to_pylist()] == [
        *range(40),
        None,
    ]
    expected = [
        *((n, n * n, 2 * n + 1, [4, 3] * n + [5]) for n in range(40)),
        (None, 1600, 2, [1, 5]),
    ]
    assert (
        read_packed_tokens(spark, str(output_dir)).orderBy("start").collect()
        == expected
    )
    with pytest.raises(FileExistsError):
        write_packed_tokens(
            documents, str(output_dir), tmp_path / "five.json", end_id=5
        )
