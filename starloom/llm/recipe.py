"""Inputs, models and settings shared by the predefined jobs and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from starloom.llm.mixing import (
    compute_source_sizes,
    compute_source_targets,
    with_cyclic_weights,
)
from starloom.llm.toxicity import ToxicityModel, fit_toxicity_model
from starloom.llm.training import is_held_out
from starloom.llm.vocabulary import PieceVocabulary, read_sentencepiece, tokenizer_path
from starloom.session import repartition_small_input

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

ARROW_BATCH_BYTES = "7m"
_ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, and cap the session's Arrow batch size unless already configured.

    Spark's default of 10,000 rows per batch suits narrow tables. With documents it produces large
    batches, and an executor and its Python workers each hold several copies of them off-heap.
    """
    spark.conf.set(
        _ARROW_BATCH_CONF_KEY, spark.conf.get(_ARROW_BATCH_CONF_KEY, ARROW_BATCH_BYTES)
    )
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it has too few files to use all cores."""
    return repartition_small_input(read_table(spark, data_dir, "documents"), "doc_id")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def compute_mix_targets(documents: DataFrame, size: Column) -> DataFrame:
    """Compute each source's share of the budget, assigning weights round-robin in source order."""
    weighted_df = with_cyclic_weights(
        compute_source_sizes(documents, size), SOURCE_WEIGHTS
    )
    return compute_source_targets(weighted_df, BUDGET_SHARE, MAX_REPEATS)


def load_piece_vocabulary(tokenizer_dir: str | None = None) -> PieceVocabulary:
    """Load the SentencePiece model from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return read_sentencepiece(tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir))
