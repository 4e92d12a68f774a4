"""Pretrained sentence embedding models, run with ONNX Runtime on the executors. Requires the ``encoder`` extra."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
from pyspark.sql import SparkSession

from shortlist.operators.embedding import BATCH_SIZE, Encoder, model_encoder
from shortlist.session import get_checkpoint_dir
from shortlist.sources.files import HadoopFileSystem
from shortlist.sources.inputs import Inputs

MODEL_FILES = ("tokenizer.json", "model.onnx")


def extract_model_files(inputs: Inputs, table: str = "encoder_files") -> str:
    """Write model files stored as ``file_name`` and ``content`` rows to a shared directory and return its path."""
    model_dir = f"{get_checkpoint_dir(inputs.spark)}/shortlist/sentence-model-{inputs.stamp(table)}"
    fs = HadoopFileSystem(inputs.spark, model_dir)
    files_df = inputs.read_as_stored(table)
    for file_name in MODEL_FILES:
        if not fs.exists(f"{model_dir}/{file_name}"):
            if (
                row := files_df.filter(files_df.file_name == file_name).first()
            ) is None:
                raise FileNotFoundError(f"The table {table} has no {file_name}.")
            fs.create(f"{model_dir}/{file_name}", row.content)
    return fs.qualified(model_dir)


def load_onnx_encoder(
    spark: SparkSession, model_dir: str, batch_size: int = BATCH_SIZE, window: int = 256
) -> Encoder:
    """An encoder from a shared folder with a ``tokenizer.json`` and a ``model.onnx`` that gives one vector per token.

    A text longer than the model's ``window`` of tokens is read in several pieces, so the end of a long CV counts like
    its start. A text's vector is the mean over all of its tokens, scaled to length 1. The folder's name identifies the
    model in stored results.
    """
    model_name = model_dir.rstrip("/").rpartition("/")[2]
    # Broadcast the files: addFile rejects local directories on a cluster, and individual file names would collide across models.
    fs = HadoopFileSystem(spark, model_dir)
    broadcast_files = spark.sparkContext.broadcast(
        {file: fs.read(f"{model_dir}/{file}") for file in MODEL_FILES}
    )

    def load_model() -> Callable[[np.ndarray], np.ndarray]:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(broadcast_files.value["tokenizer.json"])
        tokenizer.no_padding()
        tokenizer.enable_truncation(window)
        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        model = onnxruntime.InferenceSession(
            broadcast_files.value["model.onnx"], options
        )

        def sum_token_embeddings(chunks: list[list[int]]) -> np.ndarray:
            lengths = np.array([len(chunk) for chunk in chunks])
            mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
            input_ids = np.zeros(mask.shape, np.int64)
            input_ids[mask] = list(chain.from_iterable(chunks))
            tensors = {
                "input_ids": input_ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": np.zeros_like(input_ids),
            }
            token_embeddings = model.run(
                None, {spec.name: tensors[spec.name] for spec in model.get_inputs()}
            )[0]
            return np.einsum(
                "ptw,pt->pw", token_embeddings, mask.astype(token_embeddings.dtype)
            )

        def encode(texts: np.ndarray) -> np.ndarray:
            chunks_by_text = [
                [encoding.ids, *(overflow.ids for overflow in encoding.overflowing)]
                for encoding in map(tokenizer.encode, texts)
            ]
            chunks = list(chain.from_iterable(chunks_by_text))
            chunk_sums = np.vstack(
                [
                    sum_token_embeddings(chunks[i : i + batch_size])
                    for i in range(0, len(chunks), batch_size)
                ]
            )
            vectors = np.add.reduceat(
                chunk_sums, np.cumsum([0, *map(len, chunks_by_text[:-1])])
            )
            return vectors / np.maximum(
                np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12
            )

        return encode

    return model_encoder(f"onnx-{model_name}", load_model, batch_size)
