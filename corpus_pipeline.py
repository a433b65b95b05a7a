"""From raw documents to token ids for training.

Toxic documents go; runs of lines that stand earlier go; of near duplicates one
stays; sources are mixed to target weights; the mix is encoded. Each stage is
written as Parquet and read again, so a run can go on from any stage and a lost
executor costs no more than the current one.

Stages take and return the columns of ``documents``; the last one returns token
ids. Null and empty texts pass through every stage like other documents, except
that all documents without words are near duplicates of each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_pairs, line_runs, mixing, simhash, toxicity
from tillroll.llm.labelled import labelled_sample
from tillroll.session import fresh_dir
from tillroll.sources.staging import stage_table
from tillroll.sources.tables import read_parquet_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose nearest labelled examples are not toxic."""
    documents, labels = (read_parquet_table(spark, sf_dir, name) for name in ("documents", "labels"))
    examples = labelled_sample(documents, labels, "toxic", toxicity.EXAMPLES)
    return toxicity.score_toxicity(docs, examples).where("score < 0.5").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat a run or a long line of an earlier document."""
    kept = line_runs.delete_repeated_lines(docs, min_words=line_runs.LONG_LINE_WORDS)
    return kept.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixing.mix(docs).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the digest of the text they decode to.

    The ids are written before they are decoded. A task that did both would need
    two Python processes at once, and an executor keeps its idle ones in memory.
    """
    tokenizer = byte_pairs.default_tokenizer()
    coded = stage_table(byte_pairs.encode(docs, tokenizer), "token_ids")
    return byte_pairs.decode(coded, tokenizer).select(
        "doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2("text", 256).alias("text_sha256"))


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", one_of_each_group),
    ("mixing", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_parquet_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
