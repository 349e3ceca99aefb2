"""Job entry points that run each corpus operator on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm import (
    chat,
    decontamination,
    lm_scoring,
    packing,
    quality,
    token_files,
    toxicity,
)
from starcast.llm.embedding_dedup import cluster_by_embedding
from starcast.llm.simhash import cluster_by_simhash
from starcast.llm.subwords import SubwordTokenizer
from starcast.llm.surrogates import replace_personal_data
from starcast.llm.tables import read_corpus_table
from starcast.llm.word_counts import count_words, score_with_unigrams
from starcast.sources.storage import resolve_output_dir

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_CONFIG = "spark.starcast.surrogate.secret"
DEFAULT_SURROGATE_KEY = "starcast"


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation key. The public default allows dictionary attacks."""
    return spark.conf.get(SURROGATE_KEY_CONFIG, DEFAULT_SURROGATE_KEY)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the same corpus."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return quality.score_quality(docs_df, quality.fit_quality_model(docs_df))


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Score each document with an attention model and a word unigram baseline.

    Both models are trained on the 90% of documents that are not ``held_out``. Each row is scored
    on its own text, even if the row or its id is duplicated.
    """
    docs_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = lm_scoring.is_held_out()
    tokenizer = SubwordTokenizer.load(spark, tokenizer_file)
    tokenized_df = lm_scoring.tokenize_documents(docs_df, tokenizer)
    model = lm_scoring.train_language_model(tokenized_df.where(~is_held_out), tokenizer)
    baseline_df = score_with_unigrams(docs_df, count_words(docs_df.where(~is_held_out)))
    model_scores_df = lm_scoring.score_with_model(tokenized_df, tokenizer, model)
    scores_df = baseline_df.join(model_scores_df, ["doc_id", "text_key"]).drop(
        "text_key", "n_rows"
    )
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or approximate match of a benchmark passage."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    matches_df = decontamination.find_contamination(
        docs_df, read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contaminated(docs_df, matches_df)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings linked by a cosine similarity of at least 0.9."""
    return cluster_by_embedding(read_corpus_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity (0 to 3) with a model trained on labelled data."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.fit_severity_from_flags(
        docs_df, read_corpus_table(spark, data_dir, "labels")
    )
    return toxicity.score_severity(docs_df, model)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by a SimHash Hamming distance of at most 3."""
    clusters_df = cluster_by_simhash(read_corpus_table(spark, data_dir, "documents"))
    return clusters_df.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogate values and count the replacements."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(
        docs_df, get_surrogate_key(spark), count_column="n_replaced"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack document pieces into 1,024-token training sequences and return their positions."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    pieces_df = packing.split_into_pieces(
        docs_df, SubwordTokenizer.load(spark, tokenizer_file), with_ids=False
    )
    return packing.pack_pieces(pieces_df)


def exported_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Export all documents as binary token files and return the records read back from them."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    export_dir = resolve_output_dir(spark, output_dir)
    token_files.write_token_files(
        docs_df, export_dir, SubwordTokenizer.load(spark, tokenizer_file)
    )
    return token_files.read_token_files(spark, export_dir, with_ids=False)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text with its loss-mask spans."""
    turns_df = read_corpus_table(spark, data_dir, "conversations")
    return chat.format_conversations(chat.turns_to_events(turns_df))
