import numpy as np
import pytest
from pyspark.sql import functions as F

from shortlist.domain import CANDIDATE_ID
from shortlist.models.sentence_encoder import load_onnx_encoder
from shortlist.queries import applications
from shortlist.sources.inputs import create_small_df
from tests.support import stored, to_sorted_tuples

MERGED_TEXTS_SQL = """
SELECT codigo_vaga, prospect_codigo_candidato AS codigo_candidato,
       concat(titulo_vaga, chr(10), principais_atividades, chr(10), competencias) AS texto_vaga,
       coalesce(cv, '') AS texto_cv, coalesce(relevance, 0) AS target_rank
FROM ({}) LEFT JOIN status_scores ON situacao = situacao_candidato
"""


def fail_on_encode(df, text_col, vector_col):
    raise AssertionError("Nothing should be left to encode.")


def run_encoder(spark, encoder, texts):
    encoded_df = encoder.encode(
        create_small_df(spark, [(text,) for text in texts], "text string").coalesce(1),
        "text",
        "vector",
    )
    return np.array(encoded_df.toArrow()["vector"].to_pylist())


def test_onnx_encoder_mean_pools_over_full_text(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    pytest.importorskip("onnxruntime")

    def encode_proto(*fields):
        """Encode fields as a protobuf message. Supports only small integers and short payloads."""
        return b"".join(
            (
                bytes([tag << 3, value])
                if isinstance(value, int)
                else bytes([tag << 3 | 2, len(value)]) + value
            )
            for tag, value in fields
        )

    # Synthetic test model: a single Gather node that maps each of three tokens to a one-hot vector.
    node = encode_proto((1, b"w"), (1, b"input_ids"), (2, b"y"), (4, b"Gather"))
    weights = encode_proto(
        (1, 3), (1, 3), (2, 1), (8, b"w"), (9, np.eye(3, dtype=np.float32).tobytes())
    )
    input_info, output_info = (
        encode_proto((1, name), (2, encode_proto((1, encode_proto((1, elem_type))))))
        for name, elem_type in ((b"input_ids", 7), (b"y", 1))
    )
    graph = encode_proto(
        (1, node), (2, b"g"), (5, weights), (11, input_info), (12, output_info)
    )
    (tmp_path / "model.onnx").write_bytes(
        encode_proto((1, 8), (7, graph), (8, encode_proto((2, 13))))
    )
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "a": 1, "b": 2}, unk_token="?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))

    encoder = load_onnx_encoder(spark, str(tmp_path), batch_size=3, window=4)
    vectors = run_encoder(spark, encoder, ["a", "", "a " * 30 + "b " * 40, "other"])
    assert vectors == pytest.approx(
        np.array([[0, 1, 0], [0, 0, 0], [0, 0.6, 0.8], [1, 0, 0]])
    )


def test_pretrained_encoder_matches_unbatched_inference(spark, tiny):
    onnxruntime = pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    encoder_files = {
        row["file_name"]: row["content"]
        for row in stored(tiny, "encoder_files").to_pylist()
    }
    model = onnxruntime.InferenceSession(encoder_files["model.onnx"])
    tokenizer = tokenizers.Tokenizer.from_buffer(encoder_files["tokenizer.json"])

    def encode_unbatched(text):
        cls_id, *ids, sep_id = tokenizer.encode(text or "").ids
        embedding_sum = 0
        for start in range(0, max(len(ids), 1), 254):
            chunk = np.array([[cls_id, *ids[start : start + 254], sep_id]])
            inputs = {
                "input_ids": chunk,
                "attention_mask": np.ones_like(chunk),
                "token_type_ids": 0 * chunk,
            }
            embedding_sum += model.run(None, inputs)[0][0].sum(axis=0)
        return embedding_sum / np.linalg.norm(embedding_sum)

    rows = applications.embed_with_pretrained_encoder(spark, tiny).collect()
    cvs = {
        row[CANDIDATE_ID]: row["cv"] for row in stored(tiny, "applicants").to_pylist()
    }
    assert len(rows) == len(cvs) + stored(tiny, "vagas").num_rows
    for row in rows:
        if row.entity == "candidate":
            np.testing.assert_allclose(
                row.embedding, encode_unbatched(cvs[row.entity_id]), atol=1e-4
            )


def test_model_is_distributed_to_executors_without_adding_local_directory(
    spark, tiny, monkeypatch
):
    def reject_directories(path, recursive=False):
        assert not recursive, "Only a local master can add a local folder."

    monkeypatch.setattr(spark.sparkContext, "addFile", reject_directories)
    embeddings_df = applications.embed_with_pretrained_encoder(spark, tiny)
    assert set(to_sorted_tuples(embeddings_df.select(F.size("embedding")))) == {(384,)}
