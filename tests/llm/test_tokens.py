import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from salesmart.llm.textbatch import sliced
from salesmart.llm.tokens import PieceEncoder, token_index, tokenizer_path, write_tokens
from tests.llm.corpus import documents, words

ODD = [None, "", " ", "\n", "a  b\n\nc \n d's 'sun 12ab", "<|endoftext|> x", "é, — ?", "日本 語\r\ny", "é×b ÷ ñ\nñ", "don't!!'s\t\tx \n y"]


def test_pieces_encode_like_whole_texts():
    """Random mixtures of letters, accents, signs and white space."""
    r = random.Random(1)
    texts = ODD + ["".join(r.choice(" \n\tabZ'sé×12,.! ́ —日") for _ in range(40)) for _ in range(1500)]
    encoder, whole = PieceEncoder(tokenizer_path(), 0, slots=64), Tokenizer.from_file(tokenizer_path())
    for rows, part in sliced(pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"]), "text"):
        ids, offsets = encoder.encode(part)
        for k, text in enumerate(rows.column(0).to_pylist()):
            assert ids[offsets[k]:offsets[k + 1]].tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 0], repr(text)


def test_files_hold_the_token_stream_in_id_order(spark, scratch):
    texts = ODD + [" ".join(words(5000, 1)), "again", "again"]
    docs = documents(spark, texts)
    write_tokens(docs.repartition(5), f"{scratch}/t", tokenizer_path())
    whole, start = Tokenizer.from_file(tokenizer_path()), 0
    for r in token_index(spark, f"{scratch}/t").orderBy("doc_id").collect():
        ids = [*whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    write_tokens(docs.limit(0), f"{scratch}/none", tokenizer_path())
    assert spark.read.parquet(f"{scratch}/t").select("tokens", "row", "component").count() == len(texts)


def test_a_shuffled_mixture_stays_shuffled(spark, scratch):
    docs = documents(spark, ["one", "two", "three"])
    order = [2, 0, 1, 0, 2, 1, 0]
    mixed = spark.createDataFrame([docs.collect()[i] for i in order], docs.schema).coalesce(1)
    assert [r.doc_id for r in corpus_pipeline.tokens(spark, mixed, scratch).orderBy("start").collect()] == order
