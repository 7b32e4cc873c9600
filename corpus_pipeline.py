"""From raw documents to token ids: five stages, each written before the next reads it."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorwise.llm.benchmark_overlap import mark_overlap
from anchorwise.llm.exact_copies import drop_exact_copies
from anchorwise.llm.shingle_join import drop_near_copies
from anchorwise.llm.storage import stored
from anchorwise.llm.token_trie import decode_ids, encode_text, read_vocabulary
from anchorwise.llm.toxic_grammar import learn_grammar, toxicity


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    return docs.where(toxicity("text", learn_grammar(docs, _table(spark, sf_dir, "labels"))) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group linked by four fifths of the five-word shingles."""
    return drop_near_copies(docs, width=5, least=Fraction(4, 5))


def drop_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten words in a row of any test item."""
    marked = mark_overlap(docs, _table(spark, sf_dir, "benchmark"), out_col="_overlap")
    return marked.where(F.size("_overlap.hits") == 0).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to as many tokens."""
    spec = read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    coded = docs.select("doc_id", "lang", "source", encode_text("text", spec).alias("ids"))
    return coded.select("*", F.size("ids").alias("n_tokens"), decode_ids("ids", spec).alias("tokens"))


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_copies), ("near copies", drop_similar),
          ("test passages", drop_test_passages), ("tokens", encode_tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
