import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shortlist.llm import token_files
from shortlist.llm.bit_packing import pack_bits, unpack_bits
from shortlist.llm.token_files import (
    IDS_PER_BLOCK,
    TokenFileReader,
    read_token_files,
    write_token_files,
)
from shortlist.llm.tokens import TokenEncoder
from shortlist.session import get_parallelism
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_doc_ids,
    generate_text,
    get_tokenizer_path,
)

FRAGMENTS = [
    *" \n\t\r.,!?;'sdaA1éΣİ×½😀中\u00a0\u0085\u0301\u2003\x00\x1f",
    "'ll",
    "  ",
    "<|endoftext|>",
    "word",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=8
)


def assert_same_ids_as_whole_texts(tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = TokenEncoder(tokenizer_json, 2)

    @settings(deadline=None, max_examples=400, database=None)
    @given(TEXTS)
    def check_encoding(texts):
        batches = encoder.encode(pa.array(texts, pa.string()))
        actual = [
            doc_tokens.tolist()
            for _, ids, offsets in batches
            for doc_tokens in np.split(ids, offsets[1:-1])
        ]
        assert actual == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]

    check_encoding()


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_per_word_encoding_matches_full_text_encoding(name):
    assert_same_ids_as_whole_texts(Path(get_tokenizer_path(name)).read_text())


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(Path(get_tokenizer_path("byte_bpe_50k")).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    assert_same_ids_as_whole_texts(json.dumps(tokenizer_config))


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_round_trip(bits):
    values = np.random.default_rng(bits).integers(2**bits, size=201, dtype=np.uint32)
    packed = pack_bits(values, bits)
    expected_int = sum(int(value) << i * bits for i, value in enumerate(values))
    assert packed == expected_int.to_bytes((201 * bits + 7) // 8, "little")
    assert (
        unpack_bits(packed, bits, 198, skipped_bits=3 * bits).tolist()
        == values[3:].tolist()
    )
    with pytest.raises(ValueError):
        pack_bits(np.array([2**bits]), bits)


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, as_on_a_cluster):
    tokenizer_path = get_tokenizer_path("word_bpe_49k")
    output_dir = tmp_path / "token files"
    rows = with_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 80_000),
            *(generate_text(seed, 50) for seed in range(200)),
        ]
    )[::-1]
    rows += [
        (2**62 + 1, "last"),
        (2**62, "but one"),
        (-5, "first"),
        (-5, "first"),
        (None, "left out"),
    ]
    manifest = write_token_files(
        documents(spark, rows), str(output_dir), tokenizer_path, end_id=2, shards=4
    ).collect()

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    offset = 0
    for doc_id, text in sorted(rows[:-1], key=lambda row: row[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    # Simulate an orphaned file from a failed attempt, which is not listed in the manifest.
    (output_dir / "shard-000000-lost.tokens").write_bytes(b"half a file")
    actual = read_token_files(spark, str(output_dir)).collect()
    assert (
        sorted((*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in actual)
        == expected
    )
    assert len(manifest) == 4 and sum(shard.n_tokens for shard in manifest) == offset

    with TokenFileReader(
        str(output_dir / min(manifest, key=lambda shard: shard.first_doc_id).file)
    ) as reader:
        all_ids = [token_id for *_, ids in expected for token_id in ids]
        assert reader.bits == 16 and reader.document(-5).tolist() == expected[0][3]
        assert (
            reader.ids(IDS_PER_BLOCK - 3, IDS_PER_BLOCK + 4).tolist()
            == all_ids[IDS_PER_BLOCK - 3 : IDS_PER_BLOCK + 4]
        )
        with pytest.raises(KeyError):
            reader.document(-4)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFileReader(str(output_dir / "shard-000000-lost.tokens"))


def test_shard_count_scales_with_input_and_shard_size_is_bounded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "DOCS_PER_SHARD", 10)
    n_shards = get_parallelism(spark) + 4
    docs_df = documents(spark, with_doc_ids(["word"] * 10 * n_shards))
    manifest = write_token_files(
        docs_df, str(tmp_path), get_tokenizer_path("word_bpe_49k"), end_id=2
    ).collect()
    shard_sizes = [shard.n_docs for shard in manifest]
    assert (len(shard_sizes), sum(shard_sizes)) == (n_shards, 10 * n_shards) and max(
        shard_sizes
    ) <= 11


def test_small_vocabulary_uses_fewer_bits(spark, tmp_path):
    vocabulary = {word: token_id for token_id, word in enumerate("? a b c d".split())}
    model = {"type": "WordLevel", "vocab": vocabulary, "unk_token": "?"}
    tokenizer_config = {
        "added_tokens": [],
        "normalizer": None,
        "pre_tokenizer": {"type": "Whitespace"},
        "model": model,
    }
    (tmp_path / "few.json").write_text(json.dumps(tokenizer_config))
    docs_df = documents(spark, [(1, "a b, d"), (2, "c zz")])
    [shard] = write_token_files(
        docs_df, str(tmp_path / "out"), str(tmp_path / "few.json"), end_id=5, shards=1
    ).collect()
    with TokenFileReader(str(tmp_path / "out" / shard.file)) as reader:
        assert (
            reader.bits,
            reader.document(1).tolist(),
            reader.document(2).tolist(),
        ) == (3, [1, 2, 0, 4, 5], [3, 0, 5])


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        get_tokenizer_path("word_bpe_49k"),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
