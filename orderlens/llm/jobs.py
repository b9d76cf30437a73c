"""Jobs that apply the corpus operators to the tables of a data folder.

Each job takes (spark, folder), reads whole tables and returns one result. It only derives the
columns of its report; the operators have the full interface.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.decontamination import find_benchmark_passages
from orderlens.llm.exact_dedup import exact_duplicates
from orderlens.llm.fill_middle import move_middles, restore_texts
from orderlens.llm.language_net import fit_languages, predict_languages
from orderlens.llm.mixing import mix_sources
from orderlens.llm.ngram_model import score_texts
from orderlens.llm.periodic_runs import collapse_runs
from orderlens.llm.pseudonyms import pseudonymise
from orderlens.llm.sharding import place_in_shards
from orderlens.llm.simhash import near_duplicates
from orderlens.llm.toxicity import fit_severity, grade_severity
from orderlens.operators.joins import broadcast_if_small
from orderlens.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words lie in passages of ten or more benchmark words."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a bigram model of four fifths of the documents.

    A document is held out of training if the CRC-32 of its id, as text, leaves 1 when divided by 5.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    documents = documents.withColumn("held_out", held_out)
    scored = score_texts(documents, documents.where(~F.col("held_out")))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def graded_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled texts with the severity that ``toxic`` states: 0 clean, 1 and upwards toxic."""
    labels = labels.where("toxic is not null").select("doc_id", F.col("toxic").alias("grade"))
    return documents.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id").select("text", "grade")


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document, learned from the labelled ones."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    graded = grade_severity(documents, fit_severity(graded_texts(documents, read_table(spark, folder, "labels"))))
    return graded.select("doc_id", "severity", "grade", "toxic_probability", (F.col("toxic_probability") > 0.5).alias("toxic"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id among its near-duplicates."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle=3, most_bits=3)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), F.col("component").alias("component_id"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts: the one with the largest id."""
    found = exact_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.col("keep").alias("keep_id"), "group_size", "kept", "text_sha256")


#: Half of all tokens come from the open crawl, half from curated sources; English has the weight of three other languages.
CRAWLED_SOURCES = ("src0",)
MIX_LEVELS = ("domain", "lang", "source")
MIX_WEIGHTS = {"domain": {"crawl": 0.5, "curated": 0.5}, "lang": {"en": 3.0}}


def with_domain(documents: DataFrame) -> DataFrame:
    """Adds the domain of each document's source."""
    return documents.withColumn("domain", F.when(F.col("source").isin(*CRAWLED_SOURCES), "crawl").otherwise("curated"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, and the epochs of each, that bring the corpus to its target weights at its present size."""
    mixed = mix_sources(with_domain(read_table(spark, folder, "documents")), MIX_LEVELS, MIX_WEIGHTS, epochs=2, seed=17)
    return mixed.select("doc_id", "domain", "lang", "source", "epoch")


SHARDS = tuple(f"shard-{i:03d}" for i in range(256))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return place_in_shards(read_table(spark, folder, "documents"), SHARDS).select("doc_id", "slot", "shard")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by its text, learned from two thirds of the documents.

    A document is held out of the learning if the CRC-32 of its id, as text, leaves 1 when divided by 3.
    """
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = predict_languages(documents, fit_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def moved_middles(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was cut and reordered to train a model to fill gaps, with hashes of the new and the restored text."""
    restored = restore_texts(move_middles(read_table(spark, folder, "documents")))
    return restored.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("moved").cast("binary"), 256).alias("output_sha256"),
        F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"),
    )


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document its repeating runs: how many, the one with the most periods, and hashes of all and of the collapsed text."""
    more_periods = "b.length * a.period - a.length * b.period"
    top = F.expr(
        f"array_sort(runs, (a, b) -> cast(sign(if({more_periods} <> 0, {more_periods}, "
        "if(a.start <> b.start, a.start - b.start, a.period - b.period))) as int))"
    )
    found = collapse_runs(documents).withColumn("top", F.try_element_at(top, F.lit(1)))
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.expr(lines).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


#: Session setting with the secret key of the pseudonyms.
PSEUDONYM_KEY = "spark.orderlens.pseudonymKey"


def pseudonymised_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced under ``key``, by default the one in the session's settings."""
    key = key or spark.conf.get(PSEUDONYM_KEY, None)
    if not key:
        raise ValueError(f"pseudonyms need a secret key: set {PSEUDONYM_KEY}")
    return pseudonymise(read_table(spark, folder, "documents").select("doc_id", "text"), key)
