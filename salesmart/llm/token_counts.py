"""Token counts of texts, kept in a cache that later runs share.

A count depends on nothing but the text as the tokenizer sees it and on the
tokenizer.  The cache holds one row per digest of the first, in one folder per
digest of the second.  Texts are looked up by their digests; only those that
the cache lacks are encoded, each distinct one once, and then added to it.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.hotkeys import join_counted
from salesmart.llm.staging import staged
from salesmart.llm.textbatch import sliced
from salesmart.llm.tokens import text_encoder, tokenizer_path
from salesmart.session import new_output_dir
from salesmart.sources.store import exists, list_dirs

CACHED = "content binary, n_tokens long"


def tokenizer_digest(tokenizer_file: str) -> str:
    """Names a tokenizer's version: its file's content, and the library that reads it."""
    library = "sentencepiece" if tokenizer_file.endswith(".model") else "tokenizers"
    found = hashlib.sha256(f"{library} {version(library)}\n".encode())
    found.update(Path(tokenizer_file).read_bytes())
    return found.hexdigest()


def normalised(text: Column, tokenizer_file: str) -> Column:
    """A form that texts share only if the tokenizer counts them alike; null counts as empty.

    What a file says about letter case and runs of white space is applied,
    as far as ASCII goes.  Texts that spell out a special token, in any case, stay as they are.
    """
    text = F.coalesce(text, F.lit(""))
    if tokenizer_file.endswith(".model"):
        return text
    form = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    steps = form.get("normalizer") or {}
    steps = steps.get("normalizers", [steps])
    out = text
    if any(s.get("type") == "Replace" and s.get("pattern") == {"Regex": "\\s+"} and s.get("content") == " " for s in steps):
        out = F.regexp_replace(out, r"[\x20\t\n\r]+", " ")
    if any(s.get("type") == "Lowercase" for s in steps):
        out = F.translate(out, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    if out is text:
        return text
    for token in form.get("added_tokens", []):
        out = F.when(F.contains(F.lower(text), F.lit(token["content"].lower())), text).otherwise(out)
    return out


def _counting(tokenizer_file: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        for batch in batches:
            for rows, texts in sliced(batch, "text"):
                _, offsets = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.diff(offsets), pa.int64())], names=["content", "n_tokens"])

    return run


def cached_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All counts that finished runs have added, one row per content."""
    runs = [f"{folder}/{name}" for name in list_dirs(spark, folder) if exists(spark, f"{folder}/{name}/_SUCCESS")]
    rows = spark.read.schema(CACHED).parquet(*runs) if runs else spark.createDataFrame([], CACHED)
    return rows.groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of tokens of each whole text, one row per input row: (doc_id, n_bytes, n_tokens).

    No begin, end or other added tokens are counted; null and empty texts have
    none.  ``cache`` is a folder that all machines share.  Runs add to it in
    folders of their own, so several may use it at once, and what a killed run
    left is never read.  Rows that repeat both id and text are encoded one by one.
    """
    spark = docs.sparkSession
    folder = f"{cache}/{tokenizer_digest(tokenizer_file)}"
    seen = normalised(F.col(text), tokenizer_file)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                       F.unhex(F.sha2(seen, 256)).alias("content"))
    rows = staged(rows, "text-digests")
    contents = staged(rows.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "distinct-texts")
    # of each text that the cache lacks, the copy with the smallest id
    missing = contents.join(cached_counts(spark, folder), "content", "left_anti").select(F.col("doc_id").alias("first"), F.col("content").alias("new"))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.unhex(F.sha2(seen, 256)).alias("content"))
    texts = texts.join(missing.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("first")) & (F.col("content") == F.col("new")))
    texts.select("content", "text").mapInArrow(_counting(tokenizer_file), CACHED).write.parquet(f"{folder}/{uuid.uuid4().hex}")
    counts = staged(contents.select("content", "copies").join(cached_counts(spark, folder), "content"), "text-counts")
    return join_counted(rows, counts, "content", "copies").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, root: str, tokenizer_file: str | None = None, cache: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Token counts of the ``documents`` table, and which texts have more than ``limit`` tokens.

    Give ``cache`` a lasting folder to keep the counts for later runs.
    """
    counted = count_tokens(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file or tokenizer_path(),
                           cache or new_output_dir(spark, "token-counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
