"""Predefined queries that each run one corpus operator over the full tables in a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.llm import (
    chat,
    decontamination,
    language,
    mixing,
    pii,
    quality,
    toxicity,
)
from assayhouse.llm.repetition import check_repetition
from assayhouse.llm.simhash import near_duplicate_groups
from assayhouse.llm.substrings import remove_repeats
from assayhouse.llm.tables import BENCHMARK, DOCUMENTS, LABELS, read_table
from assayhouse.llm.training import in_fold

SECRET_CONFIG_KEY = "spark.assayhouse.pii.secret"
_DEMO_SECRET = "for trials only"

STANDARD_MIX = mixing.MixConfig(mixing.cyclic_weights([1, 2, 3]))
DECISION_THRESHOLD = 0.3

_log = logging.getLogger(__name__)


def session_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret, or warn and fall back to a public demo one."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        _log.warning(
            "%s is not set, so anybody can reverse the pseudonyms", SECRET_CONFIG_KEY
        )
    return secret or _DEMO_SECRET


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (16 hex digits) and its near-duplicate group's minimum id."""
    groups = near_duplicate_groups(read_table(spark, data_dir, DOCUMENTS))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling through 1, 2, 3."""
    plan = mixing.plan_mix(read_table(spark, data_dir, DOCUMENTS), STANDARD_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pseudonymized text with the count and PII types of its replaced values."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    pseudonymized = pii.pseudonymize(docs, session_secret(spark), report="kinds")
    return pseudonymized.select(
        "doc_id", "text", _array_size("kinds").alias("n_replaced"), "kinds"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, BENCHMARK)
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained on 75% of the labels."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = in_fold(4, 2)
    lexicon = toxicity.learn_lexicon(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _to_predictions(
        toxicity.score_toxicity(docs.select("doc_id", "text"), lexicon), held_out
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format a table of turns, parse it back, and return counts and digests per conversation.

    One digest covers all roles and texts, each followed by a newline; the other covers the text in
    the loss spans. SHA-256 does not support partial aggregation, so all segments of a conversation
    are collected into one row.
    """
    formatted = F.col("formatted")
    parsed = chat.format_chats(chat.turn_records(conversations)).withColumn(
        "turns", chat.parse_turns(formatted)
    )

    def concat_segments(texts: Column) -> Column:
        segment = F.struct("segment", F.array_join(texts, "").alias("text"))
        return F.array_join(F.sort_array(F.collect_list(segment)).text, "")

    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    aggregated = parsed.groupBy("conv_id").agg(
        F.sum(_array_size("turns")).alias("n_turns"),
        F.sha2(concat_segments(lines), 256).alias("turns_sha256"),
        concat_segments(chat.loss_texts(formatted, F.col("loss_spans"))).alias("loss"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
    )
    return aggregated.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on 75% of the documents."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = in_fold(4, 2)
    profiles = language.fit_profiles(docs.filter(~held_out))
    predictions = language.identify_language(docs.select("doc_id", "text"), profiles)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-grams and hash the remaining text."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    )
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}+|[\t-\r]", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a classifier trained on 80% of the labels."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = in_fold(5, 0)
    model = quality.fit_quality_model(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _to_predictions(
        quality.score_quality(docs.select("doc_id", "text"), model), held_out
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the default rules."""
    metrics = check_repetition(
        read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return metrics.select(
        "doc_id", *count_cols, "base_failed", "kept", "repeat_chars", "longest_repeat"
    )


def _array_size(column: str) -> Column:
    return F.size(column).cast("long")


def _read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_table(spark, data_dir, LABELS).select(
        "doc_id", F.col(column).alias("label")
    )


def _to_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
