"""From raw documents to token digests of a clean corpus, one written table after another.

Each stage takes what the one before kept, applies its decisions and passes on documents with the
same columns; the last one returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrogrid.llm.byte_bpe import token_digests
from pyrogrid.llm.decontamination import find_benchmark_passages
from pyrogrid.llm.line_dedup import drop_repeated_lines
from pyrogrid.llm.near_duplicates import keep_first_of_each
from pyrogrid.llm.quality_classifier import score_quality, train_quality_model
from pyrogrid.llm.queries import LEAST_QUALITY, ranks_path
from pyrogrid.session import read_table, run_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, trained on this corpus's labels, doesn't reject."""
    model = train_quality_model(docs, read_table(spark, root, "labels"))
    return score_quality(docs, model).filter(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that an earlier one has; those of which nothing is left go."""
    found = drop_repeated_lines(docs).filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return keep_first_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return find_benchmark_passages(docs, read_table(spark, root, "benchmark")).filter(F.size("hits") == 0).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's tokens, as digests."""
    return token_digests(docs, ranks_path())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeats),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table in ``root``; each is written, and read by the next."""
    place = run_dir(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
