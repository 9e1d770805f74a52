import re
from itertools import combinations

import pytest

from salesmart.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import documents, edited, words


def brute_force(texts, width, percent=80):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + width]) for i in range(max(len(w) - width + 1, 1))} if w else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_all_pairs(spark, width):
    """Copies with few and many edits, chains of copies, very short, empty and missing texts."""
    base = words(150, 1)
    texts = [" ".join(edited(base, n, f"e{n}x")) for n in (15, 18, 20, 22, 25, 30, 40, 60, 90)] + [" ".join(base)] * 3
    chain = words(120, 2)
    for i in range(8):
        chain = chain[4:] + words(4, 100 + i)
        texts.append(" ".join(chain).upper())
    texts += [None, "", " \n\t", "one", "ONE", "one two", "one\xa0two", " ".join(words(9000, 3)), " ".join(words(60, 4))]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents(spark, texts), width).collect()}
    assert got == brute_force(texts, width)


def test_one_document_of_each_group_stays(spark):
    base = " ".join(words(80, 5))
    docs = documents(spark, [base, base, None, "", " ".join(edited(base.split(), 70)), " ".join(words(80, 6))])
    kept = drop_near_duplicates(docs.unionByName(docs.where("doc_id = 5")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 5]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_copies_too_far_from_their_source_find_each_other(spark):
    """Many copies of one text, some linked only with a copy that shares their edits."""
    base = words(150, 7)
    texts = [" ".join(base)]
    for i in range(12):
        near, far = edited(base, 20, f"n{i}x"), edited(base, 12, f"f{i}x")
        texts += [" ".join(near), " ".join(far), " ".join(edited(far, 30, f"g{i}x")), " ".join(base[:100 + 4 * i])]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents(spark, texts), 2).collect()}
    assert got == brute_force(texts, 2)
    assert 1 < len({group for _, group in got.values()}) < len(texts)


def test_documents_that_all_differ_from_their_hub_in_the_same_place(spark):
    """Differences that most copies share tell little and are searched last, which must not lose a link."""
    base = words(150, 11)
    texts = [" ".join(base)]
    for i in range(30):
        passage = words(8, 900 + i // 10)  # shared by ten copies each
        texts.append(" ".join(edited(base[:60] + passage + base[60:], 11 + i % 9, f"c{i}x")))
        texts.append(" ".join(edited(base[20:] + passage, 14 + i % 5, f"d{i // 2}x")))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents(spark, texts), 2).collect()}
    assert got == brute_force(texts, 2)
    assert 1 < len({group for _, group in got.values()}) < len(texts)
