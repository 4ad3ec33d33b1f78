"""Pack tokenized documents into sequences of fixed length, as a cutting-stock
problem.

Documents longer than a sequence are cut into full sequences and a rest. Rests
are counted by length, in classes of a few tokens; how to fill sequences with
those classes is a linear program over patterns, solved by column generation:
the program's prices make a knapsack problem whose best filling is the next
pattern, until none pays. Only the histogram, of fixed size, is solved on the
driver. Patterns are rounded to whole numbers, and documents, ranked within
their class on the executors, take the patterns' places in turn.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import tables
from ledgerline.llm.tables import map_rows, materialize, read

LENGTH = 4096
#: Tokens per length class: the program has LENGTH / GRAIN rows.
GRAIN = 16
END = 2
WORDS = re.compile("[^ \t-\r]+")
#: Words whose ids a worker remembers before it starts anew.
MEMO = 1_500_000


class Tokens:
    """Token ids of texts as little-endian 32-bit numbers, word by word.

    The tokenizer never joins across white space, so a word's ids don't depend
    on its neighbours and are remembered. A text that spells out a special
    token is encoded as a whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.memo: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self._encode([text])[0]
        words = WORDS.findall(text)
        if new := {w for w in words if w not in self.memo}:
            if len(self.memo) + 2 * len(new) > MEMO:
                self.memo.clear()
                new = set(words)
            self._learn(new)
        return b"".join(map(self.memo.__getitem__, words))

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of ``words``. The tokenizer ignores case and splits
        stops and commas from a letter or digit before them, so most words only
        vary a plainer one, which is encoded once."""
        plain = {}
        for word in words:
            stem = word.rstrip(".,")
            if stem and stem[-1].isalnum():
                plain[word] = stem.lower() if stem.isascii() else stem, word[len(stem):]
            else:
                plain[word] = word, ""
        new = [w for w in {part for parts in plain.values() for part in parts} if w and w not in self.memo]
        self.memo.update(zip(new, self._encode(new)))
        self.memo[""] = b""
        self.memo.update((word, self.memo[stem] + self.memo[end]) for word, (stem, end) in plain.items())


def tokens_at(path: str) -> Tokens:
    """The tokenizer in the file ``path``. A worker loads it once and keeps it,
    with the words it remembers, until it turns to another job."""
    if path not in tables.KEPT:
        tables.KEPT[path] = Tokens(path)
    return tables.KEPT[path]


def _knapsack(prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The best filling of ``room`` units with items of 1, 2, ... units."""
    best, last = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for size in range(1, room + 1):
        options = prices[:size] + best[size - 1::-1][:size]  # item i leaves size - i
        item = int(np.argmax(options))
        best[size], last[size] = max((options[item], item + 1), (best[size - 1], 0))
    counts, left = np.zeros(room, np.int64), room
    while left:
        if last[left]:
            counts[last[left] - 1] += 1
            left -= last[left]
        else:
            left -= 1
    return float(best[room]), counts


def _largest_first(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Fillings that place each piece, largest first, where it first fits."""
    left, room, plan = demand.copy(), demand.size, []
    while left.any():
        pattern, free = np.zeros(room, np.int64), room
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], free // (i + 1))
            free -= pattern[i] * (i + 1)
        some = pattern > 0
        n = int((left[some] // pattern[some]).min())
        plan.append((pattern, n))
        left -= n * pattern
    return plan


def solve_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Fillings of a sequence and how often to use each, to place ``demand[i]``
    pieces of ``i + 1`` units in sequences of ``demand.size`` units.

    The relaxed program is solved by the revised simplex method with columns
    priced by a knapsack; its solution is rounded down, and the few pieces left
    are placed largest first. Where placing all pieces so needs fewer sequences,
    that is taken. All pieces get exactly one place.
    """
    room = demand.size
    sizes = np.flatnonzero(demand) + 1
    if not sizes.size:
        return []
    need = demand[sizes - 1].astype(float)
    basis = np.diag(room // sizes).astype(float)
    for _ in range(20 * sizes.size):
        prices = np.zeros(room)
        prices[sizes - 1] = np.linalg.solve(basis.T, np.ones(sizes.size))
        value, counts = _knapsack(prices, room)
        if value <= 1 + 1e-7:
            break
        column = counts[sizes - 1].astype(float)
        step, level = np.linalg.solve(basis, column), np.linalg.solve(basis, need)
        ratio = np.where(step > 1e-9, np.maximum(level, 0) / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, int(np.argmin(ratio))] = column
    uses = np.maximum(np.linalg.solve(basis, need), 0)
    left, plan = demand.astype(np.int64).copy(), []
    for j in np.argsort(-uses, kind="stable"):
        pattern = np.zeros(room, np.int64)
        pattern[sizes - 1] = np.rint(basis[:, j]).astype(np.int64)
        some = pattern > 0
        n = int(min(np.floor(uses[j] + 1e-6), (left[some] // pattern[some]).min()))
        if n > 0:
            plan.append((pattern, n))
            left -= n * pattern
    plans = plan + _largest_first(left), _largest_first(demand.astype(np.int64))
    return min(plans, key=lambda found: sum(n for _, n in found))


def _pieces(path: str, length: int):
    def run(rows: Iterator[dict]) -> Iterator[tuple]:
        encode = tokens_at(path)
        end = np.array([END], "<u4").tobytes()
        for row in rows:
            ids = encode(row["text"] or "") + end
            n = len(ids) // 4
            for start in range(0, n, length):
                part = ids[4 * start:4 * (start + length)]
                yield row["doc_id"], start, len(part) // 4, zlib.crc32(part), n

    return run


def _ranked(pieces: DataFrame) -> DataFrame:
    """Add ``rank``, counting from 0 within each class, without sorting a class
    in one task: pieces are numbered within small shares of a class, after the
    pieces of the shares before."""
    shares = F.pmod(F.xxhash64("doc_id", "start"), F.lit(256))
    pieces = pieces.withColumn("share", shares)
    counts = pieces.groupBy("size_class", "share").count()  # 256 rows for each of LENGTH / GRAIN classes at most
    before = counts.select("size_class", "share", (F.sum("count").over(
        Window.partitionBy("size_class").orderBy("share")) - F.col("count")).alias("before"))
    own = F.row_number().over(Window.partitionBy("size_class", "share").orderBy("doc_id", "start", "ids_crc32"))
    return (pieces.withColumn("own", own).join(F.broadcast(before), ["size_class", "share"])
            .withColumn("rank", F.col("before") + F.col("own") - 1).drop("share", "own", "before"))


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, grain: int = GRAIN) -> DataFrame:
    """Lay out the documents (doc_id, text) in sequences of ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer file on every executor. A document
    is its ids and END; NULL and empty texts are END alone. Returns a row per
    piece: doc_id, start and length in the document, ids_crc32, doc_tokens, and
    its place: sequence_id and offset. Offsets have no gaps; every id lies in
    one piece, and repeated rows are packed as often as they occur.
    """
    if length % grain:
        raise ValueError("length must be a multiple of grain")
    pieces = materialize(map_rows(docs.select("doc_id", "text"), _pieces(tokenizer, length),
                                  "doc_id long, start long, length long, ids_crc32 long, doc_tokens long", keep=tokenizer), "pieces")
    pieces = pieces.withColumn("size_class", F.ceil(F.col("length") / grain).cast("int"))
    histogram = pieces.groupBy("size_class").count().collect()  # length / grain rows at most
    demand = np.zeros(length // grain, np.int64)
    for row in histogram:
        demand[row.size_class - 1] = row["count"]
    places, first = [], 0
    taken = np.zeros(demand.size, np.int64)
    for pattern, uses in solve_patterns(demand):
        for i in np.flatnonzero(pattern):
            # Ranks from low on take this pattern's places, each sequence's in turn.
            places.append((int(i) + 1, int(taken[i]), int(taken[i] + pattern[i] * uses), int(pattern[i]), first))
        taken += pattern * uses
        first += uses
    spark = docs.sparkSession
    plan = spark.createDataFrame(places, "size_class int, low long, high long, each long, first long")
    placed = (_ranked(pieces).join(F.broadcast(plan), "size_class").where("rank >= low AND rank < high")
              .withColumn("sequence_id", F.expr("first + (rank - low) DIV each")))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "size_class", "rank")
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         (F.sum("length").over(before.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")).alias("offset"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens; the tokenizer's folder is
    named by the environment variable TOKENIZER_DIR."""
    return pack(read(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
