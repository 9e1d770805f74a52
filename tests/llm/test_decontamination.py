import re

from salesmart.llm.decontamination import benchmark_overlap, drop_contaminated
from tests.llm.corpus import documents, words


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items):
    found = {}
    for item, text in items:
        w = split(text)
        for i in range(len(w) - min(10, len(w)) + 1 if w and item is not None else 0):
            found.setdefault(tuple(w[i:i + 10]), set()).add(str(item))
    out = {}
    for doc, text in enumerate(texts):
        w, hit, hit_items = split(text), set(), set()
        for window, ids in found.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    hit_items |= ids
        out[doc] = (len(w), len(hit), sorted(hit_items))
    return out


def test_overlap_equals_a_search_for_every_window(spark):
    passage, other = words(25, 1), words(14, 2)
    items = [(1, " ".join(passage)), (2, "Short Item"), (3, "the"), (4, None), (None, "w1 w2"), (1, " ".join(passage)), (5, " ".join(other)), (6, "b a b")]
    texts = [", ".join(words(30, 3) + passage[3:15] + words(9, 4)), " ".join(passage[:9]), "the short-item: THE", None, "", "b a b a b",
             " ".join(passage * 3 + other), " ".join(words(300, 5)), "the"]
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap(
        documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == brute_force(texts, items)


def test_clean_documents_stay_whole(spark):
    docs = documents(spark, [" ".join(words(40, 1)), " ".join(words(40, 2)), None])
    items = spark.createDataFrame([(1, " ".join(words(40, 1)[5:20]))], "item_id long, text string")
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]
    assert drop_contaminated(docs, items.limit(0)).count() == 3 and drop_contaminated(docs.limit(0), items).count() == 0
