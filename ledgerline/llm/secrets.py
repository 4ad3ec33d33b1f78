"""Scan texts for credentials: known forms, then anything that looks random.

Three patterns find assigned passwords, access key ids and long hexadecimal
strings. Every other long token is put through a battery of randomness tests.
Its encoding is inferred from its characters; a key drawn at random from that
alphabet uses its characters evenly (chi-squared), without trend (serial
correlation) and without long runs on one side of the median (runs test), while
identifiers, paths and words fail one of these or rarely change between letter
cases and digits. Tokens that pass are reported where false-discovery control,
run for each class of token lengths over the whole corpus, allows it.
"""

from __future__ import annotations

import base64
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import map_rows, materialize, read

KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
#: ``=`` belongs to a token only as padding at its end, not between a name and its value.
LONG = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:=+(?![A-Za-z0-9+/_=-]))?")
HEX = re.compile(r"[0-9a-f]{16,}")
HINTS = ("passw", "secret", "token", "api")

#: Alphabets in the order in which they are tried.
ENCODINGS = {
    "hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base62": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}

#: How ordinary identifiers go on after a character of each class, in the order
#: lower case, upper case, digit, mark; and how many characters a class has.
ORDINARY = np.array([[0.90, 0.03, 0.03, 0.04], [0.45, 0.45, 0.05, 0.05],
                     [0.10, 0.05, 0.70, 0.15], [0.60, 0.20, 0.15, 0.05]])
CLASS_SIZES = np.array([26, 26, 10, 4])

#: A token fails a test beyond this many standard deviations.
REJECT = 3.3


#: Characters of a token that are tested at a time.
PIECE = 1 << 16

#: How files and packed data begin that texts hold in base64: images, documents, archives.
CONTAINERS = (b"\x89PNG", b"\xff\xd8\xff", b"GIF8", b"RIFF", b"%PDF", b"PK\x03\x04", b"7z\xbc\xaf\x27\x1c", b"BZh",
              b"\xfd7zXZ\x00", b"\x28\xb5\x2f\xfd", b"wOFF", b"wOF2", b"OggS", b"ID3")


def _byte_table(values: dict[str, int], other: int) -> np.ndarray:
    table = np.full(256, other, np.int64)
    for char, value in values.items():
        table[ord(char)] = value
    return table


_CODES = {name: _byte_table({c: i for i, c in enumerate(a)}, 0) for name, a in ENCODINGS.items()}
_CLASSES = _byte_table({c: 0 if c.islower() else 1 if c.isupper() else 2 for c in ENCODINGS["base62"]}, 3)
_USUAL = np.log(ORDINARY / CLASS_SIZES).ravel()


def is_packed_data(token: str) -> bool:
    """Whether a base64 token is a file or compressed data, which looks as
    random as a key. Deflated data must unpack, as its header is short."""
    head = token[:4096].rstrip("=").replace("-", "+").replace("_", "/")
    raw = base64.b64decode(head[:len(head) // 4 * 4])
    if raw.startswith(CONTAINERS):
        return True
    if not (raw.startswith(b"\x1f\x8b\x08") or raw[:1] == b"\x78" and int.from_bytes(raw[:2], "big") % 31 == 0):
        return False
    try:
        return bool(zlib.decompressobj(wbits=47).decompress(raw, 1 << 16))
    except zlib.error:
        return False


def evidence(token: str) -> float:
    """How strongly ``token`` speaks for a random key, as -ln of a p-value.

    0 where no encoding fits, it has no digit or only digits, it holds packed
    data, or it fails a test. Otherwise the log-likelihood ratio of a random key against an
    ordinary identifier: among ordinary ones it exceeds x with a chance of at
    most exp(-x), so it grows with the token's length. Tokens are read piece by
    piece, so a very long one needs no more memory than others.
    """
    token = token.rstrip("=")
    chars = set(token)
    encoding = next((name for name, a in ENCODINGS.items() if chars <= set(a)), None)
    if encoding is None or len(token) < 16 or token.isdigit() or not any(c.isdigit() for c in chars):
        return 0.0
    n, k = len(token), len(ENCODINGS[encoding])
    counts, moves, turns, products = np.zeros(k, np.int64), np.zeros(16, np.int64), 0, 0
    for at in range(0, n, PIECE):  # with the next piece's first character, for the pair across
        piece = np.frombuffer(token[at:at + PIECE + 1].encode(), np.uint8)
        code, kind = _CODES[encoding][piece], _CLASSES[piece]
        high = code * 2 >= k
        counts += np.bincount(code[:PIECE], minlength=k)
        moves += np.bincount(kind[:-1] * 4 + kind[1:], minlength=16)
        turns += int((high[1:] != high[:-1]).sum())
        products += int(code[1:] @ code[:-1])
    values = np.arange(k)
    spread = ((counts - n / k) ** 2).sum() * k / n
    uneven = (spread - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n)
    a = int(counts[values * 2 >= k].sum())
    b = n - a
    mean = 2 * a * b / n + 1
    var = (mean - 1) * (mean - 2) / (n - 1)
    deviation = abs(1 + turns - mean) / math.sqrt(var) if var > 0 else math.inf
    total = int(counts @ values)
    middle = total / n
    ends = int(_CODES[encoding][ord(token[0])] + _CODES[encoding][ord(token[-1])])
    together = products - middle * (2 * total - ends) + (n - 1) * middle ** 2
    trend = abs(together / max((counts * (values - middle) ** 2).sum(), 1e-9)) * math.sqrt(n)
    if max(uneven, deviation, trend) > REJECT or is_packed_data(token):
        return 0.0
    return max(0.0, float(-math.log(k) * (n - 1) - moves @ _USUAL))


def spans_of(text: str) -> tuple[list[tuple], list[tuple]]:
    """The pattern matches (start, kind, end), and the other long tokens as
    (start, end, evidence); offsets count code points, ends are exclusive."""
    found, others = [], []
    low = text.lower()
    if any(h in low for h in HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    tokens = list(LONG.finditer(text))
    for m in tokens:
        found += [(h.start(), 2, h.end()) for h in HEX.finditer(text, m.start(), m.end())]
    found.sort()
    reached, following = 0, 0  # the furthest end among the spans that start before a token's end
    for m in tokens:
        while following < len(found) and found[following][0] < m.end():
            reached = max(reached, found[following][2])
            following += 1
        if reached <= m.start():
            others.append((m.start(), m.end(), evidence(m[0])))
    return found, others


def _rows(rows: Iterator[dict]) -> Iterator[tuple]:
    for row in rows:
        found, others = spans_of(row["text"] or "")
        yield (row["doc_id"], [{"start": s, "kind": k, "end": e} for s, k, e in found],
               [{"start": s, "end": e, "evidence": x} for s, e, x in others])


def length_class(start, end):
    """Tokens are judged among those of similar length: a class per doubling."""
    return F.floor(F.log2((end - start).cast("double"))).cast("int")


def thresholds(tokens: DataFrame, rate: float) -> dict[int, float]:
    """The least evidence to report, for each length class, so that at most the
    share ``rate`` of what is reported is expected to be ordinary.

    ``tokens`` has a row per long token: size_class, evidence. The step-up rule
    needs only how many tokens reach each level; levels are whole numbers.
    """
    levels = (tokens.groupBy("size_class", F.floor(F.least("evidence", F.lit(500.0))).cast("int").alias("level"))
              .count().collect())  # at most 500 levels in each of a few dozen classes
    least = {}
    for size in {r.size_class for r in levels}:
        counts = sorted(((r.level, r["count"]) for r in levels if r.size_class == size), reverse=True)
        total, reached = sum(n for _, n in counts), 0
        for level, n in counts:
            reached += n
            if level > 0 and total * math.exp(-level) <= rate * reached:
                least[size] = float(level)
    return least


def find_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """Every span of ``docs`` (doc_id, text) that holds a credential.

    Returns one row per row of ``docs``: doc_id and spans, an array of (start,
    kind, end) sorted by start, then kind; ``kind`` counts in KINDS. NULL texts
    are empty. Spans of different patterns may overlap; random tokens overlap
    no pattern's span.
    """
    found = materialize(map_rows(docs.select("doc_id", "text"), _rows, "doc_id long, base array<struct<start:long,kind:int,end:long>>, "
                                 "others array<struct<start:long,end:long,evidence:double>>"), "secret-spans")
    tokens = found.select(F.explode("others").alias("t")).select(
        length_class(F.col("t.start"), F.col("t.end")).alias("size_class"), "t.evidence")
    least = thresholds(tokens, rate)
    limits = F.create_map(*[F.lit(x) for pair in least.items() for x in pair]) if least else F.lit(None).cast("map<int,double>")
    random = F.filter("others", lambda t: t["evidence"] >= F.coalesce(
        F.element_at(limits, length_class(t["start"], t["end"])), F.lit(math.inf)))
    extra = F.transform(random, lambda t: F.struct(t["start"].alias("start"), F.lit(3).alias("kind"), t["end"].alias("end")))
    return found.select("doc_id", F.array_sort(F.concat("base", extra)).alias("spans"))


def as_text(spans):
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its credentials' positions and their number by pattern."""
    found = find_secrets(read(spark, base_dir, "documents"))

    def count(kind: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(as_text(base), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"),
                        count(3).alias("n_random"))
