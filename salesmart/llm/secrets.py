"""Secrets in texts: known forms, and random-looking strings by their entropy.

Everything runs as SQL expressions.  Known forms are regular expressions.  The
entropy scan takes long runs of key characters, moves a window over each and
keeps the counts of the window's characters up to date: a step changes only
the terms of the character that enters and the one that leaves.  A window
above its character class's threshold marks the run, unless the allow-list
explains it.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# kind, pattern, group whose length counts, least length
FORMS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),  # a shorter run holds no longer one, so the length can stand here
    ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
]
WINDOW = 20
FIRST, PACKED, LONGS = ord("+"), 12, 7  # where the characters' counts stand: twelve to a long, five bits each, from + to z
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
# Character classes in order, each with the entropy in bits from which a window looks random (at most log2(20) = 4.3).
CLASSES = [
    ("^[0-9a-fA-F]+$", 2.9),
    ("^[0-9a-z]+$|^[0-9A-Z]+$", 3.6),
    ("", 3.8),
]
# Runs that are long but no secrets.
ALLOWED = [
    r"^[^0-9]+$",  # words, also joined by signs
    r"^[0-9+/_=-]+$",  # numbers, dates and rules
    r"(?i)example|placeholder|changeme|x{6,}",  # placeholders
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
]
# Paths and slugs: words joined by signs, each with up to four digits after it; also numbers at the end.
PATH_HAS = [r"(?i)^/?[a-z]", r"[A-Za-z0-9][/_=-]"]
PATH_LACKS = r"(?i)\+|[0-9][a-z]|[0-9]{5}|[/_=-][0-9]{1,4}[/_=-]"


SPAN = "struct<start:int,rank:int,stop:int,kind:string,value:string>"


def _placed(kind: str, rank: int, least: int) -> Column:
    """Where the matches stand, as spans whose value is long enough.

    The text between the matches gives their positions: a match starts after
    all pieces and matches before it.
    """
    parts = F.arrays_zip(f"{kind}_pieces", f"{kind}_hits", f"{kind}_values")
    none = F.array().cast(f"array<{SPAN}>")

    def step(acc: Column, part: Column) -> Column:
        hit, value = part[f"{kind}_hits"], part[f"{kind}_values"]
        start = acc["at"] + F.length(part[f"{kind}_pieces"])
        stop = start + F.coalesce(F.length(hit), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"), F.lit(kind).alias("kind"), value.alias("value"))
        found = F.when(F.length(value) >= least, F.concat(acc["found"], F.array(span).cast(f"array<{SPAN}>"))).otherwise(acc["found"])
        return F.struct(stop.alias("at"), found.alias("found"))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(F.size(f"{kind}_hits") > 0, F.aggregate(parts, start, step, lambda acc: acc["found"])).otherwise(none)


def _random_looking(value: Column) -> Column:
    """Whether a window of the string reaches its class's entropy threshold.

    With n copies of each character in a window of w, the entropy is
    log2(w) - sum(n log2 n) / w.  Both the sum and the characters' counts are
    kept from step to step: a character that enters beside n copies adds
    (n + 1) log2(n + 1) - n log2 n, and one that leaves takes as much away.
    """
    gains = F.array(*(F.lit((n + 1) * math.log2(n + 1) - (n * math.log2(n) if n else 0.0)) for n in range(WINDOW)))

    def change(code: Column, sign: int, whole: Column | bool) -> Column:
        return F.struct((code / PACKED).cast("int").alias("at"), F.get(F.array(*(F.lit(1 << 5 * k) for k in range(PACKED))), code % PACKED).cast("long").alias("unit"),
                        F.lit(sign).alias("sign"), F.lit(whole).alias("whole") if isinstance(whole, bool) else whole.alias("whole"))

    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - FIRST)
    enters = F.transform(codes, lambda c, i: change(c, 1, i >= WINDOW - 1))
    leaves = F.concat(F.array_repeat(F.lit(None), WINDOW), F.transform(codes, lambda c: change(c, -1, False)))
    # before a character enters a full window, the first one leaves it
    steps = F.filter(F.flatten(F.transform(F.arrays_zip(leaves.alias("out"), enters.alias("into")), lambda x: F.array(x["out"], x["into"]))), lambda x: x.isNotNull())

    def step(acc: Column, x: Column) -> Column:
        copies = F.call_function("div", F.get(acc["counts"], x["at"]), x["unit"]) % 32
        beside = (copies - F.when(x["sign"] < 0, 1).otherwise(0)).cast("int")
        total = acc["total"] + x["sign"] * F.get(gains, beside)
        counts = F.transform(acc["counts"], lambda n, k: F.when(k == x["at"], n + x["sign"] * x["unit"]).otherwise(n))
        return F.struct(counts.alias("counts"), total.alias("total"), F.when(x["whole"], F.least(acc["least"], total)).otherwise(acc["least"]).alias("least"))

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), LONGS).alias("counts"), F.lit(0.0).alias("total"), F.lit(1e9).alias("least"))
    entropy = F.aggregate(steps, start, step, lambda acc: math.log2(WINDOW) - acc["least"] / WINDOW)
    threshold = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        threshold = F.when(value.rlike(pattern), bits).otherwise(threshold)
    return entropy >= threshold


def _allowed(value: Column) -> Column:
    path = reduce(lambda a, b: a & b, (value.rlike(p) for p in PATH_HAS)) & ~value.rlike(PATH_LACKS)
    return reduce(lambda a, b: a | b, (value.rlike(p) for p in ALLOWED)) | path


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All secrets of each text, one row per input row: (doc_id, secrets).

    ``secrets`` is an array of (start, rank, stop, kind, value) in order of
    start and kind: assignments to names such as password or token with a
    value of 8 or more characters, access keys, hexadecimal strings of 32 or
    more digits and, as kind ``entropy``, random-looking strings.  Positions
    count characters from 0; ``stop`` is exclusive.  Matches of one kind don't
    overlap, those of different kinds may.  Null and empty texts have none.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    forms = [*FORMS, ("entropy", CANDIDATE, 0, WINDOW)]
    matched = rows.select("*", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"{kind}_hits") for kind, p, *_ in forms))
    parts = matched.select("doc_id", *(f"{kind}_hits" for kind, *_ in forms), *(
        F.when(F.size(f"{kind}_hits") > 0, part).alias(f"{kind}_{name}")
        for kind, p, group, _ in forms
        for name, part in (("pieces", F.split("text", p, -1)),
                           ("values", F.regexp_extract_all("text", F.lit(p), F.lit(group)) if group else F.col(f"{kind}_hits")))))
    spans = [_placed(kind, rank, least) for rank, (kind, _, _, least) in enumerate(forms)]
    spans[-1] = F.filter(spans[-1], lambda s: ~_allowed(s["value"]) & _random_looking(s["value"]))
    return parts.select("doc_id", F.array_sort(F.concat(*spans)).alias("secrets"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of secrets in the ``documents`` table, one row per document."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))

    def listed(which: str) -> str:
        return f"array_join(transform(filter(secrets, s -> {which}), s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"

    return found.select(
        "doc_id", *(F.expr(f"CAST(size(filter(secrets, s -> s.kind = '{kind}')) AS BIGINT)").alias(f"n_{kind}") for kind, *_ in FORMS),
        F.expr(f"sha2({listed("s.kind != 'entropy'")}, 256)").alias("base_sha256"), F.expr(listed("true")).alias("spans"))
