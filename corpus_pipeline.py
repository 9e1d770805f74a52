"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, root), where ``docs`` is what the stage before
kept and ``root`` the folder of the side tables, and returns a DataFrame.
`run` stores every stage's result in the shared folder and hands the stored
table on, so a lost executor never costs more than the current stage.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.decontamination import drop_contaminated
from salesmart.llm.mixing import mix_sources
from salesmart.llm.near_duplicates import drop_near_duplicates
from salesmart.llm.ranking import keep_quality
from salesmart.llm.staging import staged
from salesmart.llm.tokens import token_index, tokenizer_path, write_tokens
from salesmart.session import new_output_dir


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality ranking puts below its threshold."""
    return keep_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out documents until all sources weigh the same."""
    return mix_sources(docs)


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Store the documents as token ids in the mixture's order; returns each one's place in the token stream."""
    path = new_output_dir(spark, "tokens")
    write_tokens(docs, path, tokenizer_path(), sort=False)
    return token_index(spark, path)


STAGES = [
    ("quality classifier", quality),
    ("near-duplicate removal", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", mixture),
    ("token output", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take the ``documents`` table through all stages."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
