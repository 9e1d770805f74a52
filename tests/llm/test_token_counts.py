import shutil

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from salesmart.llm.token_counts import cached_counts, count_tokens, tokenizer_digest
from salesmart.llm.tokens import tokenizer_path
from tests.llm.corpus import documents, words

TEXTS = [None, "", " ", "One  two\nthree", "one two THREE", "one two three", "<|endoftext|> x", "<|ENDOFTEXT|> x", "<s> 日本 é", "  a\t b ", "same", "same", "same",
         " ".join(words(30000, 1))]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_librarys(spark, scratch, name):
    path = tokenizer_path(name)
    if name.endswith(".model"):
        encode = SentencePieceProcessor(model_file=path).encode
    else:
        encode = lambda text: Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    docs = documents(spark, TEXTS).withColumnRenamed("row", "content").withColumnRenamed("component", "copies")
    want = {i: (len((t or "").encode()), len(encode(t or ""))) for i, t in enumerate(TEXTS)}
    for _ in range(2):  # without and with cached counts
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, path, f"{scratch}/cache").collect()} == want


def test_only_new_texts_are_encoded(spark, scratch):
    cache, path = f"{scratch}/cache", tokenizer_path()
    folder = f"{cache}/{tokenizer_digest(path)}"
    added = lambda: spark.read.option("recursiveFileLookup", "true").schema("content binary, n_tokens long").parquet(folder).count()
    count_tokens(documents(spark, ["a b", "a b", None, ""]), path, cache).collect()
    assert added() == 2
    count_tokens(documents(spark, ["c", "a b", "c", None]), path, cache).collect()
    assert added() == 3 and cached_counts(spark, folder).count() == 3
    count_tokens(documents(spark, ["c"]), tokenizer_path("word_bpe_49k.json"), cache).collect()
    assert added() == 3  # another tokenizer has a folder of its own


def test_unfinished_runs_empty_tables_and_null_ids(spark, scratch):
    cache, path = f"{scratch}/cache", tokenizer_path()
    docs = documents(spark, ["a b c", "d"])
    assert count_tokens(docs.limit(0), path, cache).count() == 0
    folder = f"{cache}/{tokenizer_digest(path)}"
    spark.createDataFrame([(b"x", 1)], "content binary, n_tokens long").write.parquet(f"{folder}/killed")
    shutil.move(f"{folder}/killed/_SUCCESS", f"{scratch}/moved")
    assert cached_counts(spark, folder).count() == 0
    nulls = docs.selectExpr("CAST(NULL AS LONG) AS doc_id", "text")
    assert sorted(r.n_tokens for r in count_tokens(nulls.unionAll(nulls), path, cache).collect()) == [1, 1, 3, 3]
