"""Turns raw documents into training shards: clean, without near-duplicates and benchmark text, mixed and placed.

Each stage takes the documents that the stage before kept and returns those that it keeps, with the columns
of documents; the last adds their shards. ``run`` writes every stage's documents to a new folder under
the shared checkpoint folder and reads them back, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.columns import whole_row
from orderlens.llm.decontamination import find_benchmark_passages
from orderlens.llm.jobs import MIX_LEVELS, MIX_WEIGHTS, SHARDS, graded_texts, with_domain
from orderlens.llm.mixing import mix_sources
from orderlens.llm.sharding import place_in_shards
from orderlens.llm.simhash import near_duplicates
from orderlens.llm.toxicity import fit_severity, grade_severity
from orderlens.operators.joins import broadcast_if_small
from orderlens.plans.workspace import new_run_folder, stored
from orderlens.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents as structs ``row`` with a number ``id`` each, since their own ids may be null or repeated.

    The numbers are stored with the rows: worked out again, they would differ if executors came or went in between.
    """
    return stored(docs.select(whole_row(docs), F.monotonically_increasing_id().alias("id")), "numbered")


def _without(numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    return numbered.join(broadcast_if_small(dropped.checkpoint()), "id", "left_anti").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that are more likely clean than toxic; null and empty texts are clean."""
    model = fit_severity(graded_texts(docs, read_table(spark, folder, "labels")))
    graded = grade_severity(docs.select(whole_row(docs, "text"), "text"), model).where("toxic_probability <= 0.5")
    return graded.select(*[F.col("text") if name.lower() == "text" else F.col("row")[name].alias(name) for name in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates, the first; all null and blank texts are one group."""
    rows = _numbered(docs)
    groups = near_duplicates(rows.select("id", "row.text"), shingle=3, most_bits=3, key="id")
    return _without(rows, groups.where("id <> component").select("id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that contain no passage of ten words, or whole shorter item, of the benchmark."""
    rows = _numbered(docs)
    found = find_benchmark_passages(rows.select(F.col("id").alias("doc_id"), "row.text"), read_table(spark, folder, "benchmark"))
    return _without(rows, found.where("n_hit > 0").select(F.col("doc_id").alias("id")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Brings the sources to their target weights; a document used in two epochs is returned twice."""
    rows = with_domain(docs.select(whole_row(docs), "doc_id", "text", "lang", "source"))
    return mix_sources(rows, MIX_LEVELS, MIX_WEIGHTS, epochs=2, seed=17).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the slot and shard of each document."""
    return place_in_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table of ``folder``."""
    docs, out = read_table(spark, folder, "documents"), new_run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, folder)
        kept.write.parquet(f"{out}/{i}")
        docs = spark.read.schema(kept.schema).parquet(f"{out}/{i}")
    return docs
