"""Every operator and pipeline stage returns its input columns untouched, whatever they are called."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from orderlens.llm.columns import other_columns
from orderlens.llm.mixing import mix_sources
from orderlens.llm.ngram_model import score_texts
from orderlens.llm.pseudonyms import pseudonymise
from orderlens.llm.sharding import place_in_shards
from orderlens.llm.toxicity import fit_severity, grade_severity
from orderlens.llm.transcripts import fit_roles, parse_transcripts

#: Names that operators use for results or on their way, with dots and capitals.
NAMES = ["domain", "epoch", "severity", "rest", "whole", "stop", "_row", "row", "id", "Score", "a.b", "level0", "_place", "key", "Component", "owner", "Turns"]


@pytest.fixture(scope="module")
def documents(spark):
    draw = random.Random(3)
    words = lambda: " ".join("".join(draw.choice("aeiounrst") for _ in range(5)) for _ in range(30))
    docs = [(i, words(), "en", f"src{i % 3}", *(f"{name} {i}" for name in NAMES)) for i in range(40)]
    return spark.createDataFrame(docs, ["doc_id", "text", "lang", "source", *NAMES]).checkpoint()


def same(documents, result, *replaced):
    """Result rows hold the values of their documents, but for columns that a result replaces."""
    kept = other_columns(documents, *replaced)
    rows = {tuple(r) for r in result.select(*kept).collect()}
    return rows and rows <= {tuple(r) for r in documents.select(*kept).collect()}


def test_operators(spark, documents):
    assert same(documents, mix_sources(documents, ["lang", "source"], {}), "epoch")
    assert same(documents, place_in_shards(documents, ["a", "b"], 7))
    assert same(documents, pseudonymise(documents, "key"))
    assert same(documents, grade_severity(documents, fit_severity(documents.select("text", F.lit(0).alias("grade")))), "severity")
    assert same(documents, score_texts(documents, documents), "text", "score")
    roles = fit_roles(spark.createDataFrame([], "text string, lines array<struct<role:string,opens:boolean>>"))
    assert same(documents, parse_transcripts(documents, roles), "turns")


def test_stages(spark, documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "no such words")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for _, stage in STAGES:
        result = stage(spark, documents, folder)
        assert result.columns[: len(documents.columns)] == documents.columns
        assert same(documents, result)
