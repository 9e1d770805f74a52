import hashlib
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from salesmart.llm.alignment import align_tokenizers, group_ends
from salesmart.llm.textbatch import Texts
from salesmart.llm.tokens import SentencePieceEncoder, spelled_entries, tokenizer_path
from tests.llm.corpus import documents, words

FILES = tokenizer_path(), tokenizer_path("piece_bpe_32k.model")
TEXTS = [None, "", " ", "One  two\nthree", "internationalisation überraschend", "<|endoftext|> <s> x</s>", "日本語 テスト é", "a▁b changes", "x" * 501,
         "ab" * 3000, "same words here", "same words here", "  lead and trail  ", "😀 ½ ﬁ", " ".join(words(20000, 1))]


def test_groups_end_where_both_sequences_do():
    r = random.Random(1)
    for size in (1, 2, 30, 400):
        for density in (0.1, 0.5, 0.95, 1.0):
            a, b = (sorted({size, *(i for i in range(1, size) if r.random() < density)}) for _ in "ab")
            for ends, marks in zip((a, b), group_ends(a, b)):
                assert [e for e, m in zip(ends, marks) if m] == sorted(set(a) & set(b))
    assert group_ends([], []) == (b"", b"")


def plain_groups(text):
    """Groups of one text, token by token."""
    whole = Tokenizer.from_file(FILES[0])
    whole.encode_special_tokens = True
    a, b = whole.encode(" " + text, add_special_tokens=False).ids, SentencePieceProcessor(model_file=FILES[1]).encode(text)
    sides = []
    for ids, file in zip((a, b), FILES):
        spelled, at, ends = spelled_entries(file), 0, []
        if b"".join(spelled[i] for i in ids) != (" " + text).encode():
            return []
        for i in ids:
            at += len(spelled[i])
            ends.append(at)
        sides.append(list(zip(ids, ends)))
    cuts = sorted({e for _, e in sides[0]} & {e for _, e in sides[1]})
    out, start = [], 0
    for cut in cuts:
        out.append([[i for i, e in side if start < e <= cut] for side in sides] if len(cuts) < 5000 else None)
        start = cut
    return out


def test_alignment_equals_a_plain_one(spark):
    texts = [*TEXTS[:-1], " ".join(words(300, 1)), "a b ▁ c"]
    groups = [plain_groups(t) if t else [] for t in texts]
    links = [Counter((a, b) for g in doc for a in g[0] for b in g[1]) for doc in groups]
    documents_with = Counter(p for doc in links for p in doc)
    best = {}
    for (a, _), n in documents_with.items():
        best[a] = max(best.get(a, 0), n)
    written = [";".join("|".join(",".join(map(str, side)) for side in g) for g in doc) for doc in groups]
    want = {i: (sum(len(g[0]) for g in doc), sum(len(g[1]) for g in doc), len(doc), sum(link.values()),
                sum(n for (a, b), n in link.items() if documents_with[a, b] == best[a]), sum(n * documents_with[p] for p, n in link.items()),
                hashlib.sha256(text.encode()).hexdigest() if text else "")
            for i, (doc, link, text) in enumerate(zip(groups, links, written))}
    docs = documents(spark, texts)
    for held in (1_000_000, 60, 1):  # all pair counts in every task, some, and none
        assert {r[0]: tuple(r)[1:] for r in align_tokenizers(docs, *FILES, held=held).collect()} == want


def test_a_leading_space_does_not_change_later_texts():
    """The same word after a space, at the start of one text and within another, in either order."""
    texts = [" zebra", "a zebra", "a quagga", " quagga", "  \u00ad x", "x  \u00ad"]
    model = SentencePieceProcessor(model_file=FILES[1])
    encoder = SentencePieceEncoder(FILES[1], None)
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        assert encoder.encode(Texts(data, np.array([0, len(data)])))[0].tolist() == model.encode(text)


def test_odd_tables(spark):
    assert align_tokenizers(documents(spark, TEXTS).limit(0), *FILES).count() == 0
    nulls = documents(spark, TEXTS).selectExpr("CAST(NULL AS LONG) AS doc_id", "text", "row AS pairs")
    rows = align_tokenizers(nulls.unionAll(nulls), *FILES).collect()
    assert len(rows) == 2 * len(TEXTS) and sorted(r.n_groups for r in rows)[-1] > 20000
