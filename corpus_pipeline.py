"""Pipeline that turns raw documents into token ids for a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. All stages except the last preserve the input schema. Edge
cases are handled by each stage's underlying operator, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import mixing, quality_rules, recipe, simhash, toxicity
from starloom.llm.columns import select_rows_with
from starloom.llm.piece_sampling import encode_pieces
from starloom.session import materialize, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on ``sf_dir`` labels. Keep null and empty texts."""
    model = recipe.train_toxicity_model(spark, sf_dir)
    return select_rows_with(
        docs,
        ["text"],
        lambda df: toxicity.score_toxicity(df, model).filter("predicted = 0"),
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or match no language profile fitted on ``docs``.

    The language check is skipped for languages with too few words to fit a reference profile.
    """
    references = quality_rules.fit_references(docs)
    return select_rows_with(
        docs,
        ["text", "lang"],
        lambda df: quality_rules.assess_quality(df, references).filter("kept"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return simhash.drop_near_duplicates(
        docs, shingle_words=recipe.SHINGLE_WORDS, max_distance=recipe.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size.

    Null is treated as its own source. Upsampled copies share the same id.
    """
    targets = recipe.compute_mix_targets(docs, mixing.word_count())
    return select_rows_with(
        docs, ["doc_id", "source"], lambda df: mixing.mix_sources(df, targets)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text, replacing it with sampled ``piece_ids`` and a ``lossless`` flag."""
    return encode_pieces(docs, recipe.load_piece_vocabulary(), verify=True).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read back, so
    losing an executor only reruns tasks of the current stage. Intermediate output is deleted once
    the next stage completes.
    """
    docs = recipe.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
