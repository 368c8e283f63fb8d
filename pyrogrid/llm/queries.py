"""Each operator applied to its whole table, with its results as short digests.

Every function takes a session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrogrid.llm.byte_bpe import token_digests
from pyrogrid.llm.decontamination import find_benchmark_passages
from pyrogrid.llm.expressions import SPACE
from pyrogrid.llm.licenses import find_licenses
from pyrogrid.llm.line_dedup import drop_repeated_lines
from pyrogrid.llm.near_duplicates import near_duplicate_components
from pyrogrid.llm.personal_data import find_personal_data
from pyrogrid.llm.phrases import mine_phrases
from pyrogrid.llm.quality_classifier import held_out, score_quality, train_quality_model
from pyrogrid.llm.quality_rules import judge_quality
from pyrogrid.llm.repeated_passages import drop_repeated_passages
from pyrogrid.llm.secrets import find_secrets
from pyrogrid.llm.url_filter import filter_urls, junk_page, spam_address
from pyrogrid.session import read_table

#: Rank file of the vocabulary in use, in the folder that ``TOKENIZER_DIR`` names.
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Documents that score less are of low quality.
LEAST_QUALITY = 0.3


def ranks_path() -> str:
    """Where the rank file is."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def _spans(spans: Column, kinds: Sequence[str] | None = None) -> Column:
    """``kind:start:end`` of each span, of some kinds or all, comma-joined."""
    if kinds:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and which items these come from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, root, "benchmark"))
    covered = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"])
    return found.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per page: its host and path, the rule that fits, and whether it is allowed or blocked."""
    return filter_urls(read_table(spark, root, "pages"), junk_page(F.col("html")) | spam_address(F.col("url")))


def lines_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its text without lines that an earlier one has, and how many these were."""
    return drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its quality as learned from labels, and whether it was kept from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_quality(docs, train_quality_model(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def tokenized_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: number and digest of its tokens, and the digest of what they decode to."""
    return token_digests(read_table(spark, root, "documents"), ranks_path())


def secrets_found(spark: SparkSession, root: str) -> DataFrame:
    """Per document: where secrets stand, and how many of each fixed pattern."""
    kinds = ("assign", "access", "hex")
    found = find_secrets(read_table(spark, root, "documents"))
    return found.select("doc_id", *map(_count, kinds), F.sha2(_spans(F.col("spans"), kinds), 256).alias("base_sha256"),
                        _spans(F.col("spans")).alias("spans"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: shingles in its set, and the least document that links of similar sets lead to."""
    return near_duplicate_components(read_table(spark, root, "documents"))


def personal_data_found(spark: SparkSession, root: str) -> DataFrame:
    """Per document: where personal data stands, and how many of each fixed pattern."""
    kinds = ("email", "ip", "card", "phone")
    found = find_personal_data(read_table(spark, root, "documents"))
    return found.select("doc_id", *map(_count, kinds), F.sha2(_spans(F.col("spans"), kinds), 256).alias("base_sha256"),
                        _spans(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the counts that quality rules rest on, and whether it is kept."""
    return judge_quality(read_table(spark, root, "documents"))


def licenses_found(spark: SparkSession, root: str) -> DataFrame:
    """Per document: which licenses it names or quotes, and where it names them."""
    found = find_licenses(read_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["phrase"])
    starts = F.transform(base, lambda s: s["first"].cast("long"))

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those in passages of an earlier document, and a digest of what is left."""
    found = drop_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    spaced = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), f"[{SPACE}]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(spaced, 256).alias("kept_sha256"))


def mined_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Per language: the two thousand phrases whose words belong together most."""
    return mine_phrases(read_table(spark, root, "documents"))
