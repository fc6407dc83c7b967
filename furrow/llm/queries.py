"""Jobs over a tables folder: one function for each operator, taking (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import (chat_windows, conversation_repair, decontamination, divergence, embeddings, language_model, licenses, mixing,
                        near_duplicates, pages, quality, repeats, toxicity)
from furrow.sources.tables import read_table


def fold(id_column: str = "doc_id") -> Column:
    """Each document's fold, 0 to 4, from the CRC-32 of its id as text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision of every document, from a model fitted without the held-out fold 0."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(documents, read_table(spark, tables_dir, "labels").where(fold() != 0))
    scored = quality.score_quality(documents, model, drop=("text",))
    return scored.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def fit_toxicity(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model of a tables folder, fitted without the held-out fold 0."""
    labels = read_table(spark, tables_dir, "labels").where(fold() != 0)
    return toxicity.fit_toxicity(read_table(spark, tables_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score, decision and nearest examples of every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, fit_toxicity(spark, tables_dir), drop=("text",))
    return scored.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of the benchmark, and the items they come from."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(documents, read_table(spark, tables_dir, "benchmark"))
    names = F.array_sort(F.transform("hit_items", lambda x: x.cast("string")))
    return found.select("doc_id", "n_words", decontamination.hit_words().alias("n_hit"),
                        F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hit_spans") > 0).alias("contaminated"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence that each document is or names."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"), licenses.known_licenses(spark))


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance in a balanced mixture of sources, languages and topics, and whether it is in the sample."""
    mixed = mixing.mix_documents(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "source", "lang", "topic", "tokens", "probability", "selected")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, and whether it is the one kept."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that repeat earlier text, and a digest of what stays."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and groups of every embedding."""
    return embeddings.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = pages.main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a language model trained without fold 1."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", (fold() != 1).alias("train"))
    return language_model.score_texts(documents, train_column="train").select(
        "doc_id", F.coalesce(fold() == 1, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance between the vocabularies of the sources of each language, and the terms each source uses most beyond it."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents"))


def _conversation_digest(lines: Column, order: Column) -> Column:
    """Digest of the lines of a conversation in order, as one text."""
    ordered = F.array_sort(F.collect_list(F.struct(order.alias("order"), lines.alias("line"))))
    return F.sha2(F.array_join(F.transform(ordered, lambda x: x["line"]), "\n").cast("binary"), 256)


def conversation_repairs(conversations: DataFrame) -> DataFrame:
    """Faults of each conversation, its cheapest repair and a digest of the repaired turns."""
    report, repaired = conversation_repair.repair_conversations(conversations)
    digests = repaired.groupBy(F.col("conv").alias("_conv")).agg(
        _conversation_digest(F.concat("role", F.lit(":"), "text"), F.col("place")).alias("digest"))
    return report.join(digests, F.col("conv").eqNullSafe(F.col("_conv")), "left").select(
        F.col("conv").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))


def chat_texts(conversations: DataFrame) -> DataFrame:
    """What the formatted windows of each conversation hold: its turns and the texts to learn, read back from them."""
    windows = chat_windows.chat_windows(conversations)
    read = chat_windows.read_windows(windows).groupBy("conv").agg(
        F.array_sort(F.collect_list(F.struct("first", "turns", "targets"))).alias("windows"), F.sum(F.char_length("chat")).alias("formatted_chars"))
    turns = F.flatten(F.transform("windows", lambda w: w["turns"]))
    said = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.array_join(F.flatten(F.transform("windows", lambda w: w["targets"])), "")
    return read.select(F.col("conv").alias("conv_id"), F.size(turns).cast("long").alias("n_turns"),
                       F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
                       F.char_length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt.cast("binary"), 256).alias("loss_sha256"),
                       "formatted_chars")
