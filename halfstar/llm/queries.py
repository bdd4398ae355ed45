"""Predefined ``(spark, data_dir)`` queries that apply each corpus operator to a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    get,
    length,
    lit,
    posexplode,
    sha2,
    size,
)

from halfstar.llm.bit_sliced import build_sliced_index, search_top_inner_products
from halfstar.llm.bpe import encode_documents
from halfstar.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from halfstar.llm.line_dedup import dedup_lines
from halfstar.llm.mixing import MixPlan, MixConfig, mix_sources, round_robin_weights
from halfstar.llm.nearest_neighbours import build_graph_index, search_nearest_neighbours
from halfstar.llm.order_minhash import cluster_near_duplicates
from halfstar.llm.page_diff import extract_main_text
from halfstar.llm.pieces import read_tokenizer
from halfstar.llm.quality_rules import screen_documents
from halfstar.llm.stupid_backoff import score_leave_one_out
from halfstar.llm.token_files import read_token_files, write_token_files
from halfstar.llm.token_links import compute_link_statistics
from halfstar.llm.tokenizer_pair import read_vocabulary
from halfstar.llm.whitening import WhiteningSettings, whiten_embeddings
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def graph_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten approximate nearest neighbours of every hundredth embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_nearest_neighbours(
        build_graph_index(vectors), vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner products for every fiftieth embedding, with components quantized to 1/256."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_top_inner_products(
        build_sliced_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(read_corpus_table(spark, data_dir))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "n_shared",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded = encode_documents(
        read_corpus_table(spark, data_dir),
        read_tokenizer(WORD_TOKENIZER),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's position, length and checksum."""
    path = new_scratch_path(spark)
    write_token_files(
        read_corpus_table(spark, data_dir),
        path,
        read_tokenizer(BYTE_TOKENIZER),
        END_OF_DOCUMENT,
    )
    return read_token_files(spark, path, with_ids=False)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% marked ``held_out``."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_languages(docs, fit_corpus_language_model(docs))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out trigram score of each document."""
    return score_leave_one_out(read_corpus_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that :func:`plan_corpus_mix` takes from each document."""
    return plan_corpus_mix(read_corpus_table(spark, data_dir)).usage()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and its language's learned thresholds."""
    screening = screen_documents(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return screening.verdicts.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alignment and link frequency statistics for each document's byte-level and SentencePiece tokens."""
    byte_vocab = read_vocabulary(BYTE_TOKENIZER)
    piece_vocab = read_vocabulary(PIECE_TOKENIZER)
    documents = compute_link_statistics(
        read_corpus_table(spark, data_dir), byte_vocab, piece_vocab
    ).documents
    return documents.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight whitened components of each embedding, one per row, quantized to 1/1024."""
    settings = WhiteningSettings(components=8, scale=1024, offset=100_000)
    whitened_df, model, identity_error = whiten_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), settings
    )
    return whitened_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("axis", "whitened")
    ).select(
        "vec_id",
        (col("axis") + 1).alias("component"),
        lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained).cast("array<double>"), "axis").alias("explained"),
        lit(identity_error).alias("identity_error"),
    )


def fit_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a language classifier on the corpus labels, holding out 25% of the documents for testing."""
    return fit_language_model(docs.filter(~_is_held_out()))


def plan_corpus_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with round-robin source weights 5, 2 and 1 and at most two epochs."""
    return mix_sources(
        docs, round_robin_weights([5, 2, 1]), MixConfig(budget=1.5, max_epochs=2)
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
