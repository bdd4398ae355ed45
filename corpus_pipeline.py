"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns and update ``n_chars`` when the text changes. Extra columns may have any name, very long
texts are not truncated, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from halfstar.llm.bpe import encode_documents
from halfstar.llm.language_id import filter_by_language
from halfstar.llm.line_dedup import drop_duplicate_lines
from halfstar.llm.order_minhash import drop_near_duplicates
from halfstar.llm.pieces import read_raw_tokenizer_json
from halfstar.llm.queries import (
    WORD_TOKENIZER,
    fit_corpus_language_model,
    plan_corpus_mix,
    read_corpus_table,
)
from halfstar.sources.scratch import new_scratch_path, scratch_scope


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or cannot be confidently assigned to a corpus language.

    The model is trained on the ``lang`` labels. With fewer than two languages, every text containing a letter is kept.
    A text in an unseen language is kept only if it resembles a known one.
    """
    model = fit_corpus_language_model(docs)
    return (
        filter_by_language(docs, model)
        if model.languages
        else docs.filter(col("text").rlike(r"\p{L}"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence, and drop documents that shrink by over 80%.

    Such documents are duplicates, and no later stage could detect that from the remaining fragment. Identical rows are
    deduplicated.
    """
    return _recompute_n_chars(drop_duplicate_lines(docs, min_left=0.2))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact or near duplicates. Blank texts form one cluster."""
    return drop_near_duplicates(docs)


def resample_by_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document zero, one or two times according to the source mix. Blank texts are never sampled."""
    return _recompute_n_chars(plan_corpus_mix(docs).documents())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, the BPE token ``ids`` and ``n_tokens`` for each input row. A null text has no tokens."""
    return encode_documents(docs, read_raw_tokenizer_json(WORD_TOKENIZER)).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("language_id", filter_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", resample_by_source_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, apply_stage in STAGES:
        path = new_scratch_path(spark)
        with scratch_scope(spark):
            apply_stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", length("text").cast(dict(docs.dtypes).get("n_chars", "bigint"))
    )
