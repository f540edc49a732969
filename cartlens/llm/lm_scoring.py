"""Score texts by their probability under language models learnt from the corpus.

Texts are folded to lower case (A-Z) and read as words parted by one blank, followed by one
end mark.  The model is a context-tree weighting over the bytes of this running text, so the
words before a word bear on its probability; a smoothed word-frequency model stands beside it
for comparison.  Every distinct context is given its probability once, and a text's score is
the sum over its bytes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .context_tree import DEPTH, byte_probabilities, context_keys
from .text import id_remainder, staged, text_parts

COMMON_WORDS = 1 << 16
COMMON_CONTEXTS = 1 << 20
# Stands for the end of a text among the words; no word has blanks.
END = b"\n"
_FLUSH = 1 << 19


def tokens(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text in lower case (A-Z only), then the end mark."""
    return [*(text or b"").lower().split(), END]


def word_hash(word: bytes) -> int:
    """Signed 64-bit XXH64 of a word, its key in joins."""
    value = xxhash.xxh64_intdigest(word)
    return value - (1 << 64) if value >> 63 else value


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` for every word of ``text, training``; ``n`` counts training texts only.

    Words are counted inside each task first, so a very common word costs a row per task.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text, training in zip(batch["text"], batch["training"]):
                if training:
                    found.update(tokens(text))
                else:
                    for word in set(tokens(text)):
                        found[word] += 0
                if len(found) > _FLUSH:
                    yield pd.DataFrame({"word": list(found), "n": list(found.values())})
                    found.clear()
        if found:
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    rows = docs.select(F.col("text").cast("binary").alias("text"), "training")
    return rows.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _keys_of(texts: Sequence[bytes | None], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Context keys of all bytes of some texts' ``tokens``, and how many each text has.

    Every text is preceded by blanks, so no context reaches into another text.
    """
    start = b" " * depth
    spelled = [start + b" ".join(tokens(t)) for t in texts]
    lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
    found = context_keys(np.frombuffer(b"".join([start, *spelled]), dtype=np.uint8), depth)
    wanted = np.ones(len(found), dtype=bool)
    wanted[((np.cumsum(lengths) - lengths)[:, None] + np.arange(depth)).ravel()] = False
    return found[wanted], lengths - depth


def _summed(keys: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of several arrays with their times added up."""
    known, place = np.unique(np.concatenate(keys), return_inverse=True)
    return known, np.bincount(place, np.concatenate(times), len(known)).astype(np.int64)


def count_contexts(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``key, n`` for the context key of every byte of ``text, training``; ``n`` counts training texts only."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, times = [], []
        for part in text_parts(batches):
            for training, rows in part.groupby("training"):
                keys, n = np.unique(_keys_of(rows["text"], depth)[0], return_counts=True)
                found.append(keys)
                times.append(n * int(training))
            if sum(map(len, found)) > _FLUSH:
                known, sums = _summed(found, times)
                found, times = [known], [sums]
                if len(known) > _FLUSH // 2:
                    yield pd.DataFrame({"key": known, "n": sums})
                    found, times = [], []
        if found:
            yield pd.DataFrame(dict(zip(("key", "n"), _summed(found, times))))

    rows = docs.select(F.col("text").cast("binary").alias("text"), "training")
    return rows.mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _most_frequent(model: DataFrame, most: int) -> DataFrame:
    """The rows of the highest ``n``, at most ``most``, cut off at a power of two."""
    digits = F.length(F.bin("n"))
    sizes = sorted(model.groupBy(digits.alias("digits")).count().collect(), reverse=True)
    fitting = [r[0] for r, total in zip(sizes, accumulate(r[1] for r in sizes)) if total <= most]
    return model.where(digits >= min(fitting)) if fitting else model.limit(0)


def score_texts(docs: DataFrame, depth: int = DEPTH, common_words: int = COMMON_WORDS,
                common_contexts: int = COMMON_CONTEXTS) -> DataFrame:
    """Scores of every row of ``doc_id, text, training``.

    Returns ``doc_id, training, n_tokens, n_known, train_tokens, base_score, score``.
    ``base_score`` and ``score`` are log10 probabilities of the text under word
    frequencies and under the byte model; both learn from rows marked ``training``.  Null texts count as empty
    and still have an end mark.  The most frequent words and contexts, up to ``common_words`` and
    ``common_contexts``, are scored where the text is read, all others by a join.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("training", F.coalesce("training", F.lit(False)))
    words = staged(count_words(docs), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    model = staged(byte_probabilities(staged(count_contexts(docs, depth), "contexts"), depth), "byte-model")
    hash_word = F.pandas_udf(lambda w: pd.Series([word_hash(x) for x in w], dtype="int64"), "long")
    base = F.log10((F.col("n") + 0.5) / (total + 0.5 * (distinct + 1)))
    scored = staged(words.select("word", hash_word("word").alias("hash"), "n", (F.col("n") > 0).cast("long").alias("known"),
                                 base.alias("base")), "word-scores")
    top = scored.orderBy(F.desc("n"), "hash").limit(common_words).select("word", "known", "base").toArrow().to_pandas()
    common = _most_frequent(model, common_contexts).select("key", "log10_p").toArrow().to_pandas()
    shared = spark.sparkContext.broadcast((dict(zip(map(bytes, top["word"]), zip(top["known"], top["base"]))),
                                           common["key"].to_numpy(np.int64), common["log10_p"].to_numpy(float)))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, contexts, log10_p = shared.value
        contexts = pd.Index(contexts)
        log10_p = np.append(log10_p, 0.0)  # taken for contexts that are not found, at place -1
        for part in text_parts(batches):
            sums, words_left, word_times = [], [], []
            for text in part["text"]:
                found = tokens(text)
                known, base_sum, others = 0, 0.0, {}
                for word, n in Counter(found).items():
                    values = table.get(word)
                    if values is None:
                        others[word_hash(word)] = n
                    else:
                        known += n * values[0]
                        base_sum += n * values[1]
                sums.append((len(found), known, base_sum))
                words_left.append(np.fromiter(others, np.int64, len(others)))
                word_times.append(np.fromiter(others.values(), np.int64, len(others)))
            keys, lengths = _keys_of(part["text"], depth)
            place = contexts.get_indexer(keys)
            ends = np.cumsum(lengths)
            missing = np.flatnonzero(place < 0)
            contexts_left = [np.unique(k, return_counts=True) for k in np.split(keys[missing], np.searchsorted(missing, ends[:-1]))]
            yield pd.DataFrame(sums, columns=["n_tokens", "known", "base"], index=part.index).assign(
                row=part["row"], doc_id=part["doc_id"], training=part["training"],
                score=np.add.reduceat(log10_p[place], ends - lengths), words=words_left, word_times=word_times,
                keys=[k for k, _ in contexts_left], key_times=[n for _, n in contexts_left])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary").alias("text"),
                       "training")
    partial = staged(rows.mapInPandas(
        add_up, "row long, doc_id long, training boolean, n_tokens long, known long, base double, score double, "
                "words array<long>, word_times array<long>, keys array<long>, key_times array<long>"), "text-sums")
    # Merge joins: words and contexts grow with the corpus, so they are not gathered for a broadcast.
    rare = partial.select("row", F.inline(F.arrays_zip("words", "word_times")).alias("hash", "times")).join(
        scored.select("hash", "known", "base").hint("merge"), "hash")
    rare = rare.select("row", *[(F.col(c) * F.col("times")).alias(c) for c in ("known", "base")], F.lit(0.0).alias("score"))
    spelt = partial.select("row", F.inline(F.arrays_zip("keys", "key_times")).alias("key", "times"))
    spelt = spelt.join(model.select("key", "log10_p").hint("merge"), "key")
    spelt = spelt.select("row", F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("base"),
                         (F.col("log10_p") * F.col("times")).alias("score"))
    sums = (partial.select("row", "known", "base", "score").unionByName(rare).unionByName(spelt).groupBy("row")
            .agg(F.sum("known").alias("n_known"), F.sum("base").alias("base_score"), F.sum("score").alias("score")))
    return partial.select("row", "doc_id", "training", "n_tokens").join(sums, "row").select(
        "doc_id", "training", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_lm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with models learnt from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    held_out = id_remainder(F.col("doc_id"), 5) == 1
    return score_texts(docs.withColumn("training", ~held_out)).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
