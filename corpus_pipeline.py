"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept, as written to Parquet: low-quality documents go,
one document of each group of near-duplicates stays, repeated passages are cut, benchmark
passages are cut, and the rest is packed into training sequences. Columns of the documents
other than the text are carried along; `n_chars` follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duelboard.llm.columns import table, tokenizer_folder
from duelboard.llm.decontamination import find_passages
from duelboard.llm.packing import pack
from duelboard.llm.passages import repeated_passages
from duelboard.llm.quality import fit_quality, score_quality
from duelboard.llm.similarity import similar_groups
from duelboard.llm.spans import MARKS, SPACES, cut_words
from duelboard.llm.tokens import read_tokenizer
from duelboard.session import fresh_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from all labels."""
    labels = table(spark, data_dir, "labels")
    model = fit_quality(table(spark, data_dir, "documents"), labels)
    rejected = score_quality(docs, model).filter("predicted = 0").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    dropped = similar_groups(docs).filter("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; drop documents that have
    no other text."""
    return cut_words(docs, repeated_passages(docs).select("doc_id", "start", "end"), SPACES)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the words that stand in a benchmark item's phrase; drop documents without other text."""
    found = find_passages(docs, table(spark, data_dir, "benchmark"))
    return cut_words(docs, found.select("doc_id", "start", (F.col("start") + F.col("length")).alias("end")), MARKS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack(docs, read_tokenizer(f"{tokenizer_folder()}/word_bpe_49k.json"))


STAGES = [
    ("keep good quality", keep_good_quality),
    ("keep one of similar", keep_one_of_similar),
    ("cut repeated passages", cut_repeated_passages),
    ("cut benchmark passages", cut_benchmark_passages),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents; each stage's result is written and read again."""
    docs, folder = table(spark, data_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
