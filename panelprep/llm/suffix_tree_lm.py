"""A probabilistic suffix tree over words that scores texts.

The tree's states are contexts: the last word, the last two, and so on. A context is
kept if its next words differ from what the shorter context predicts. The test is the
gain in log probability when each occurrence is predicted from the others, so it shows
what the context is worth on unseen text. A kept context mixes its own next-word shares
with the shorter context's; the weight is the one with the greatest gain. A text is
scored by the longest kept context before each word. Words below ``FREQUENT``
occurrences share one symbol, and within it their probability follows their counts.

The tree grows with the corpus and is never brought together. Texts are packed into
blocks of word numbers. For each length of context, every block lists the distinct pairs
of context and next word that it has, dealt into buckets by context. A bucket adds up
the counts of all blocks, tests its contexts and returns the results in the order in
which they were asked for. Very frequent contexts are spread over several buckets; the
sums of their parts decide, and there are at most ``SPREAD`` of them in any corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.session import run_dir

LONGEST = 2           # words in a context, at most
FREQUENT = 5          # occurrences of a word that is a symbol by itself
LEAST_CONTEXT = 50    # occurrences of a context
LEAST_GAIN = 3.0      # what a context must gain over the shorter one, in natural logarithms
WEIGHTS = np.array([0.15, 0.3, 0.5, 0.7, 0.85])  # weights of the shorter context to choose from
ADDED = 0.1           # added to each word's count
BLOCK = 1_000_000     # tokens in a block; a longer text is a block by itself
BUCKET = 2_000_000    # tokens for which there is one bucket
SPREAD = 1_000_000    # contexts that may be spread over buckets: each has a greater share than one in so many
LEAST_SPREAD = 200_000  # occurrences below which none is
PRECISION = 1024      # steps in which the test takes a change of the logarithm of a probability
UNDECIDED = 255       # marks contexts that are spread
END = b"\n"           # follows each text; no word can be equal to it

_BLOCKS = "block long, doc_id array<long>, held_out array<boolean>, sizes array<int>, n_words int, words binary, places binary, tokens binary"
_ASKED = "bucket long, block long, n int, keys binary, seen binary, context_seen binary, before binary"
_FOUND = "block long, bucket long, n int, seen binary, weight binary, number binary, words long, tokens long, common long, common_tokens long, spread array<long>, gains array<double>"


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers; bytes of equal weight are put side by side."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, kind: type, n: int) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def pack_blocks(docs: DataFrame, size: int = BLOCK) -> DataFrame:
    """Blocks of texts: ids, whether each is held out, sizes in tokens, the hashes of
    the block's words and the tokens as places in them."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, places), np.uint64, len(places)) >> np.uint64(1)
            read = np.concatenate(tokens)
            # Frequent words get small numbers, which pack well.
            ranked = np.argsort(-np.bincount(read), kind="stable")
            number, sorted_place = np.empty(len(ranked), np.int32), np.empty(len(ranked), np.int32)
            number[ranked] = np.arange(len(ranked))
            by_hash = np.argsort(hashes)
            sorted_place[number[by_hash]] = np.arange(len(ranked))
            return pa.RecordBatch.from_pylist([{
                "block": first, "doc_id": ids, "held_out": held, "sizes": sizes, "n_words": len(places),
                "words": _pack(np.diff(hashes[by_hash].view(np.int64), prepend=0)), "places": _pack(sorted_place), "tokens": _pack(number[read])}], schema)

        total, first = 0, None
        places, ids, held, sizes, tokens = {}, [], [], [], []
        for batch in batches:
            for doc_id, held_out, text, row in zip(*(batch[c].to_pylist() for c in ("doc_id", "held_out", "text", "row"))):
                words = (text or "").encode().lower().split()  # on bytes, both only see ASCII
                words.append(END)
                if sizes and total + len(words) > size:
                    yield block()
                    total, places, ids, held, sizes, tokens = 0, {}, [], [], [], []
                if not sizes:
                    first = row
                tokens.append(np.fromiter((places.setdefault(word, len(places)) for word in words), np.int32, len(words)))
                ids.append(doc_id)
                held.append(held_out)
                sizes.append(len(words))
                total += len(words)
        if sizes:
            yield block()

    schema = _schema(_BLOCKS)
    # A block is named by the place of its first text.
    return docs.withColumn("row", F.monotonically_increasing_id()).select("doc_id", "held_out", "text", "row").mapInArrow(
        pack, _BLOCKS)


def _by_block(rows: DataFrame, shuffled: bool = True) -> DataFrame:
    """``rows`` written in partitions of blocks. What is known of a block is joined time
    and again, but shuffled only here. Blocks themselves aren't shuffled at all: each is
    one row of a few megabytes and may as well be a file of its own."""
    spark = rows.sparkSession
    parts, name = int(spark.conf.get("spark.sql.shuffle.partitions")), f"suffix_tree_{uuid.uuid4().hex}"
    if shuffled:
        rows = rows.repartition(parts, "block")
    (rows.write.bucketBy(parts, "block").option("path", run_dir(spark, "suffix_tree")).option("compression", "zstd").saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name; the files stay
    return table


@dataclass
class Corpus:
    """What all tasks know: numbers that don't grow, and the spread contexts' weights."""
    buckets: int
    least_spread: int = LEAST_SPREAD
    tokens: int = 0         # occurrences learned from
    words: int = 0          # distinct ones
    common: float = 0.0     # joint probability of words that are symbols by themselves
    spread: tuple[dict[int, int], ...] = ()

    def probability(self, seen: np.ndarray) -> np.ndarray:
        return (seen + ADDED) / (self.tokens + ADDED * (self.words + 1))


@dataclass
class Question:
    """Distinct keys in the order of their buckets, and where each token's key is."""
    keys: np.ndarray
    buckets: np.ndarray
    at: np.ndarray            # tokens that have a key
    place: np.ndarray         # for these, the place of the key
    seen: np.ndarray          # occurrences in texts to learn from
    context_seen: np.ndarray
    before: np.ndarray        # what the shorter context predicts

    def rows(self, block: int) -> Iterator[dict]:
        names, starts = np.unique(self.buckets, return_index=True)
        for bucket, start, end in zip(names.tolist(), starts, [*starts[1:], len(self.keys)]):
            part = slice(start, end)
            yield {"bucket": bucket, "block": block, "n": int(end - start),
                   "keys": _pack(np.diff(self.keys[part], prepend=0)), "seen": _pack(self.seen[part].astype(np.int32)),
                   "context_seen": _pack(self.context_seen[part]), "before": _pack(np.round(np.log(self.before[part]) * -PRECISION).astype(np.uint16))}


def _question(keys: np.ndarray, at: np.ndarray, learn: np.ndarray, context_seen: np.ndarray, before: np.ndarray, corpus: Corpus) -> Question:
    distinct, first, place = np.unique(keys, return_index=True, return_inverse=True)
    context_seen = context_seen[first]
    ways = np.where(context_seen >= corpus.least_spread, 1 + context_seen // corpus.least_spread, 1)
    # The number of a next word is in the lower half of its key.
    buckets = ((distinct >> 32) * 0x9E3779B1 + (distinct & 0xFFFFFFFF) % ways) % corpus.buckets
    order = np.argsort(buckets, kind="stable")
    new_place = np.empty(len(order), np.int64)
    new_place[order] = np.arange(len(order))
    seen = np.bincount(place[learn], minlength=len(distinct))
    return Question(distinct[order], buckets[order], at, new_place[place], seen[order], context_seen[order], before[first][order])


def _ask_words(batches: Iterator[pa.RecordBatch], corpus: Corpus) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            words = np.cumsum(_unpack(row["words"], np.int64, row["n_words"]))
            yield pa.RecordBatch.from_pylist(list(_word_question(row, corpus, words).rows(row["block"])), _schema(_ASKED))


def _word_question(row: dict, corpus: Corpus, words: np.ndarray | None = None) -> Question:
    """The question about single words. Without ``words`` it has no keys, only places."""
    sizes = np.array(row["sizes"])
    tokens = _unpack(row["places"], np.int32, row["n_words"])[_unpack(row["tokens"], np.int32, int(sizes.sum()))]
    learned = tokens[np.repeat(~np.array(row["held_out"], bool), sizes)]
    nothing = np.ones(row["n_words"], np.int64)
    words = nothing if words is None else words
    # Buckets are ranges of hashes, so the order is the same for any number of them.
    return Question(words, (words >> 31) * corpus.buckets >> 32, np.arange(len(tokens)), tokens, np.bincount(learned, minlength=len(words)), nothing, nothing)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary(),
             "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()), "array<boolean>": pa.list_(pa.bool_()),
             "array<double>": pa.list_(pa.float64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def _test(keys: np.ndarray, seen: np.ndarray, context_seen: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contexts, the start of each in ``keys``, and its gain for each weight."""
    contexts, starts = np.unique(keys >> 32, return_index=True)
    others = (seen - 1).clip(0) / (context_seen - 1)
    gains = [np.add.reduceat(seen * np.log((1 - weight) * others / before + weight), starts) for weight in WEIGHTS]
    return contexts, starts, np.stack(gains, axis=1)


def _chosen(gains: np.ndarray) -> np.ndarray:
    """The number of the best weight from 1 on; 0 for contexts that aren't kept."""
    return np.where(gains.max(axis=1) >= LEAST_GAIN, 1 + gains.argmax(axis=1), 0)


def _add_up(table: pa.Table, corpus: Corpus, level: int) -> pa.Table:
    """All of one bucket's questions answered."""
    rows = table.to_pylist()
    asked = [np.cumsum(_unpack(row["keys"], np.int64, row["n"])) for row in rows]
    read = lambda name, kind: np.concatenate([_unpack(row[name], kind, row["n"]) for row in rows])
    keys, first, place = np.unique(np.concatenate(asked), return_index=True, return_inverse=True)
    seen = np.bincount(place, read("seen", np.int32)).astype(np.int64)
    weight = np.zeros(len(keys), np.uint8)
    totals = {"words": 0, "tokens": 0, "common": 0, "common_tokens": 0, "spread": [], "gains": []}
    if level == 0:
        common = seen >= FREQUENT
        totals |= {"words": int((seen > 0).sum()), "tokens": int(seen.sum()), "common": int(common.sum()), "common_tokens": int(seen[common].sum())}
    else:
        common = (seen >= LEAST_CONTEXT) & (keys & 0xFFFFFFFF > 0)
        context_seen = read("context_seen", np.int64)[first]
        contexts, starts, gains = _test(keys, seen, context_seen, np.exp(read("before", np.uint16)[first] / -PRECISION))
        spread = context_seen[starts] >= corpus.least_spread
        weight = np.repeat(np.where(spread, UNDECIDED, _chosen(gains)).astype(np.uint8), np.diff(starts, append=len(keys)))
        totals |= {"spread": contexts[spread].tolist(), "gains": gains[spread].ravel().tolist()}
    # Frequent ones get small numbers, which pack well.
    number = np.zeros(len(keys), np.int64)
    ranked = np.flatnonzero(common)[np.argsort(-seen[common], kind="stable")]
    number[ranked] = np.arange(len(ranked)) * corpus.buckets + rows[0]["bucket"] + 1
    out, end = [], 0
    for row in rows:
        mine = place[end:end + row["n"]]
        end += row["n"]
        out.append({"block": row["block"], "bucket": row["bucket"], "n": row["n"], "seen": _pack(seen[mine]),
                    "weight": _pack(weight[mine]), "number": _pack(number[mine]), **totals})
        totals = dict.fromkeys(totals)  # they count once
    return pa.Table.from_pylist(out, _schema(_FOUND))


class Reading:
    """The tokens of a block while ever longer contexts are looked up."""

    def __init__(self, row: dict, answers: list[list[dict]], corpus: Corpus):
        self.corpus, self.sizes = corpus, np.array(row["sizes"])
        self.learn = np.repeat(~np.array(row["held_out"], bool), self.sizes)
        self.answers = answers
        question = _word_question(row, corpus)
        self.seen, _, self.symbol = (a[question.place] for a in self._answer(0))
        self.word = corpus.probability(self.seen)
        self.start = np.where(self.symbol > 0, self.word, 1 - corpus.common)
        self.predicted = self.start.copy()
        self.context, self.context_seen = self.symbol, self.seen
        for level in range(1, 1 + len(corpus.spread)):
            self._extend(level)

    def _answer(self, level: int) -> list[np.ndarray]:
        rows = sorted(self.answers[level], key=lambda row: row["bucket"])
        return [np.concatenate([_unpack(row[name], kind, row["n"]) for row in rows] or [np.empty(0, kind)])
                for name, kind in (("seen", np.int64), ("weight", np.uint8), ("number", np.int64))]

    def question(self) -> Question:
        """The pairs of the present contexts with the tokens after them."""
        fits = (self.context[:-1] > 0) & (self.context_seen[:-1] >= LEAST_CONTEXT)
        fits[np.cumsum(self.sizes)[:-1] - 1] = False  # a text's end is no context
        at = np.flatnonzero(fits) + 1
        return _question(self.context[at - 1] << 32 | self.symbol[at], at, self.learn[at], self.context_seen[at - 1], self.predicted[at], self.corpus)

    def _extend(self, level: int) -> None:
        question = self.question()
        seen, weight, number = self._answer(level)
        open_ones = np.flatnonzero(weight == UNDECIDED)
        decided = self.corpus.spread[level - 1]
        weight[open_ones] = [decided[context] for context in (question.keys[open_ones] >> 32).tolist()]
        at, place = question.at, question.place
        shorter = np.concatenate([[1.0], WEIGHTS])[weight]
        own = (1 - shorter) * seen / np.maximum(question.context_seen, 1)
        self.predicted[at] = own[place] + shorter[place] * self.predicted[at]
        self.context, self.context_seen = np.zeros_like(self.context), np.zeros_like(self.context_seen)
        self.context[at], self.context_seen[at] = number[place], seen[place]

    def scores(self, row: dict) -> dict:
        starts = np.cumsum(self.sizes) - self.sizes
        add = lambda values: np.add.reduceat(values, starts)
        return {"doc_id": row["doc_id"], "held_out": row["held_out"], "n_tokens": self.sizes, "n_known": add((self.seen > 0).astype(np.int64)),
                "base_score": add(np.log10(self.word)), "score": add(np.log10(self.predicted / self.start * self.word))}


def _with_answers(blocks: DataFrame, found: list[DataFrame], corpus: Corpus, use: Callable[[dict, Reading], pa.Table], schema: str) -> DataFrame:
    """``use`` applied to each block, with what was found for it so far."""
    levels = range(len(found))

    def read(block: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        return use(row, Reading(row, [row[f"found_{level}"] or [] for level in levels], corpus))

    for level, answers in enumerate(found):
        answer = F.struct("bucket", "n", "seen", "weight", "number")
        blocks = blocks.join(answers.groupBy("block").agg(F.collect_list(answer).alias(f"found_{level}")), "block", "left")
    return blocks.groupBy("block").applyInArrow(read, schema)


def score_texts(docs: DataFrame, held_out: Column, longest: int = LONGEST, block: int = BLOCK, bucket: int = BUCKET,
                least_spread: int = LEAST_SPREAD) -> DataFrame:
    """Scores of all rows of ``docs`` (``doc_id``, ``text``), with the tree learned from
    those for which ``held_out`` isn't true.

    ``n_tokens`` counts the words between white space and one end, ``n_known`` those that
    were learned, ``train_tokens`` all that were. ``base_score`` is the log10 probability
    by single words, ``score`` by the tree. Null and empty texts consist of their end.
    Repeated rows are learned and scored as often as they occur. ``block``, ``bucket`` and
    ``least_spread`` only say how the work is cut up."""
    blocks = _by_block(pack_blocks(docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"), block), shuffled=False)
    size = blocks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    corpus = Corpus(buckets=1 + size // bucket)

    asked = blocks.drop("doc_id").mapInArrow(lambda b: _ask_words(b, corpus), _ASKED)
    found = [_by_block(asked.groupBy("bucket").applyInArrow(lambda t: _add_up(t, corpus, 0), _FOUND))]
    words, tokens, common, common_tokens = (n or 0 for n in found[0].agg(*map(F.sum, ("words", "tokens", "common", "common_tokens"))).first())
    share = (common_tokens + ADDED * common) / (tokens + ADDED * (words + 1))
    corpus = replace(corpus, least_spread=max(least_spread, tokens // SPREAD), tokens=tokens, words=words, common=share)

    ask = lambda row, reading: pa.Table.from_pylist(list(reading.question().rows(row["block"])), _schema(_ASKED))
    texts = blocks.drop("words")
    for level in range(1, longest + 1):
        known = corpus
        asked = _with_answers(texts, found, known, ask, _ASKED)
        answers = _by_block(asked.groupBy("bucket").applyInArrow(lambda t: _add_up(t, known, level), _FOUND))
        # At most SPREAD contexts have so great a share of the tokens.
        gains = answers.select(F.posexplode("spread").alias("i", "context"), "gains").select(
            "context", *(F.get("gains", F.col("i") * len(WEIGHTS) + k).alias(f"g{k}") for k in range(len(WEIGHTS))))
        rows = gains.groupBy("context").agg(*(F.sum(f"g{k}") for k in range(len(WEIGHTS)))).collect()
        chosen = _chosen(np.array([row[1:] for row in rows]).reshape(-1, len(WEIGHTS)))
        corpus = replace(known, spread=(*known.spread, {row[0]: int(c) for row, c in zip(rows, chosen)}))
        found.append(answers)

    scores = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    final = corpus
    out = _with_answers(texts, found, final, lambda row, reading: pa.table(reading.scores(row), _schema(scores)), scores)
    return out.withColumn("train_tokens", F.lit(tokens).cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a tenth of them, by a checksum of the id, isn't learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(docs, held_out).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
