"""Predefined jobs that run each operator with its standard settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    length,
    monotonically_increasing_id,
    sha2,
)

from starloom.llm import (
    licenses,
    mixing,
    quality_grades,
    quality_rules,
    simhash,
    toxicity,
    warc,
)
from starloom.llm.piece_sampling import encode_pieces
from starloom.llm.recipe import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    compute_mix_targets,
    load_piece_vocabulary,
    read_documents,
    read_table,
    train_toxicity_model,
)
from starloom.llm.token_counts import LongestMatchAutomaton, count_tokens
from starloom.llm.top_k import exact_top_k, quantize_vector
from starloom.llm.training import is_held_out
from starloom.session import materialize, create_scratch_dir


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and locate its offending sentences.

    Labels of ``held_out`` documents are excluded from training and can be used for evaluation.
    """
    model = train_toxicity_model(spark, data_dir)
    scored_df = toxicity.score_toxicity(read_documents(spark, data_dir), model)
    held_out = is_held_out().alias("held_out")
    return scored_df.select("doc_id", held_out, "score", "predicted", "offending")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to a WARC archive, read it back by URL, and return its record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = create_scratch_dir(spark, "archive")
    warc.write_archive(pages, archive_dir)
    return warc.read_pages(pages, archive_dir).select(
        col("page_key").cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        col("refers_to").cast("long"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id among its near duplicates."""
    clusters_df = simhash.cluster_near_duplicates(
        read_documents(spark, data_dir),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_BIT_DISTANCE,
    )
    return clusters_df.withColumn("fingerprint", simhash.fingerprint_hex())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess every document against the base rules and the corpus's language references."""
    documents = read_documents(spark, data_dir)
    references = quality_rules.fit_references(documents)
    input_df = documents.select("doc_id", "text", "lang")
    return quality_rules.assess_quality(input_df, references).drop("text", "lang")


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every document with a segmentation seeded by its id, and verify the round trip."""
    encoded_df = encode_pieces(
        read_documents(spark, data_dir), load_piece_vocabulary(), verify=True
    )
    n_pieces = array_size("piece_ids").alias("n_pieces")
    return encoded_df.select("doc_id", "piece_ids", n_pieces, "lossless")


def graded_documents(
    spark: SparkSession, data_dir: str, ratings: DataFrame
) -> DataFrame:
    """Fit a model on ``ratings`` (doc_id, grade) and grade every document with ``min_grade=1``.

    Ratings of ``held_out`` documents are excluded from training and can be used for evaluation.
    """
    documents = read_documents(spark, data_dir)
    model = quality_grades.fit_grade_model(documents, ratings.filter(~is_held_out()))
    input_df = documents.select("doc_id", is_held_out().alias("held_out"), "text")
    return quality_grades.grade_documents(input_df, model, min_grade=1).drop("text")


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and its pieces under longest-match-first tokenization."""
    automaton = LongestMatchAutomaton.of_sentencepiece(load_piece_vocabulary())
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return count_tokens(documents, automaton).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample sources to their target weights and report the words each document contributes."""
    documents = read_table(spark, data_dir, "documents")
    row_id = monotonically_increasing_id().alias("row")
    size = mixing.word_count().alias("size")
    sizes_df = materialize(documents.select(row_id, "doc_id", "source", size))
    mixed_df = mixing.mix_sources(
        sizes_df, compute_mix_targets(sizes_df, col("size")), keep_unused=True
    )
    return (
        mixed_df.groupBy("row", "doc_id", "size", "source_size", "target", "source")
        .agg(count("copy").alias("copies"))
        .selectExpr(
            "* EXCEPT (row, source, copies)",
            "size * copies AS taken",
            "source",
            "copies",
        )
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th vector, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize_vector("embedding").alias("vector"))
    neighbours_df = exact_top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)
    return neighbours_df.withColumnRenamed("item_id", "vec_id")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences each document grants, and the terms of the most restrictive one."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(documents).drop("text")
