"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed size. The distinct blocks are sorted and numbered, which gives equal
blocks, and only those, one integer name. Then adjacent names are paired, the distinct pairs are sorted
and numbered in turn, and so on until each text has a single name. Equal names mean equal texts, with no
chance of a clash.

The text itself is shuffled once. That shuffle groups the blocks by a 64-bit hash and counts the distinct
blocks behind each hash, so it proves which hashes stand for one block only. Those hashes are sorted and
numbered in place of their blocks; blocks that share a hash are numbered apart by their content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ranking import global_positions

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z only. A text of ASCII characters alone takes the faster general function."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def _numbered(distinct: DataFrame, *order: str) -> DataFrame:
    """Names the rows 1, 2, ... in their order."""
    return global_positions(distinct, [F.col(c) for c in order], position="name")


def _block_names(blocks: DataFrame) -> DataFrame:
    """Names the distinct blocks: columns hash, clash (the block where its hash isn't its own, else null), name."""
    kinds = blocks.groupBy("hash").agg(F.collect_set("block").alias("kinds"))
    clash = F.when(F.size("kinds") > 1, F.col("kinds")).otherwise(F.array(F.lit(None).cast("string")))
    return _numbered(kinds.select("hash", F.explode(clash).alias("clash")), "hash", "clash")


def exact_duplicates(documents: DataFrame, key: str = "doc_id", block_chars: int = 4096) -> DataFrame:
    """The group of equal texts of each row of ``documents``, which needs ``text`` and the integer column ``key``.

    Texts are equal if they are identical after lower-casing A-Z. Returns key, text_sha256 (of the
    lower-cased text in UTF-8), identity (the text's name), keep (largest key of the group), group_size
    and kept (true for one row of each group, the one with the largest key).

    A null text counts as empty, and all empty texts are equal. Null keys are smaller than all others.
    Rows that share the largest key are copies of one row: one of them is kept. Other columns are not used.
    """
    text = lower_ascii(F.coalesce(F.col("text").cast("string"), F.lit("")))
    rows = documents.select(F.col(key).cast("long").alias("key"), text.alias("text"))
    many = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    cut = rows.select(
        "key",
        F.sha2(F.col("text").cast("binary"), 256).alias("sha"),
        F.when(F.length("text") <= block_chars, F.array("text")).otherwise(many).alias("blocks"),
    )
    names = _block_names(cut.select(F.explode("blocks").alias("block")).select(F.xxhash64("block").alias("hash"), "block"))
    unique = names.where("clash is not null").isEmpty()
    parts = cut.select("key", "sha", F.size("blocks").alias("n"), F.posexplode("blocks").alias("place", "block"))
    parts = parts.withColumn("hash", F.xxhash64("block"))
    if unique:
        named = parts.drop("block").join(names, "hash")
    else:
        named = parts.join(names, "hash").where("clash is null or clash = block")
    # Repeated rows bring each place of their text several times, with the same name.
    named = named.groupBy("key", "sha", "n", "place").agg(F.min("name").alias("name"), F.count(F.lit(1)).alias("copies"))
    texts = _fold(named.checkpoint())
    groups = texts.groupBy("identity").agg(F.max("key").alias("keep"), F.sum("copies").alias("group_size"))
    return (
        texts.join(groups, "identity")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select(
            F.col("key").alias(key),
            F.col("sha").alias("text_sha256"),
            "identity",
            "keep",
            "group_size",
            (F.col("key").eqNullSafe(F.col("keep")) & (F.col("copy") == 1)).alias("kept"),
        )
    )


def _fold(parts: DataFrame) -> DataFrame:
    """Pairs adjacent names until each text has one: columns key, sha, copies, identity.

    Equal texts need equally many rounds, so the round in which a text is finished is part of its identity.
    """
    done, rounds = None, 0
    while True:
        whole = parts.where("n = 1").select("key", "sha", "copies", (F.col("name") * 64 + rounds).alias("identity"))
        done = done.unionByName(whole) if done else whole
        parts = parts.where("n > 1")
        if parts.isEmpty():
            return done
        left, right = (F.max(F.when(F.col("place") % 2 == i, F.col("name"))) for i in (0, 1))
        pairs = parts.groupBy("key", "sha", F.ceil(F.col("n") / 2).alias("n"), F.floor(F.col("place") / 2).alias("place")).agg(
            left.alias("left"), F.coalesce(right, F.lit(0)).alias("right"), F.max("copies").alias("copies")
        )
        names = _numbered(pairs.select("left", "right").distinct(), "left", "right")
        parts = pairs.join(names, ["left", "right"]).drop("left", "right").checkpoint()
        rounds += 1
