"""Align the tokens that two tokenizers make of the same texts.

Tokenizer A is a byte-level BPE (a ``tokenizers`` JSON file), tokenizer B a ``sentencepiece`` BPE
with byte fallback.  B puts a blank before every text, so A is given one too.  The byte ranges
of both token sequences are coalesced: sorted by start, a group ends where the next start reaches
the furthest end so far.  Within a group every A token is linked to every B token.  How many
documents hold a pair of ids linked tells which B token stands for an A token.

Neither tokenizer joins a single blank between two words to the word before it.  So each distinct
word of a part of the corpus is aligned once, and a document's figures are sums over its words.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .text import BROADCAST_ROWS, staged, text_parts

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
# How the byte-level BPE cuts a text before merging.
_PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# All characters with the Unicode property White_Space.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BETWEEN_WORDS = re.compile(f" (?<=[^{_WHITE}] )(?=[^{_WHITE}])")
_PART = 1 << 22


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, and the other bytes in order for the characters from U+0100 on.
    """
    visible = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def _flat(ids: list[list[int]]) -> np.ndarray:
    return np.array(list(chain.from_iterable(ids)), dtype=np.int64)


def _sums(values: np.ndarray, lists: list[list[int]]) -> np.ndarray:
    """Sums of the values that belong to each of some lists laid end to end."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.cumsum([0, *map(len, lists)])])


class TokenizerPair:
    """Both tokenizers, with the bytes of every id."""

    def __init__(self, byte_bpe: str, piece_bpe: str):
        alphabet = byte_alphabet()
        with open(byte_bpe, encoding="utf-8") as file:
            entries = json.load(file)["model"]["vocab"]
        ranks = {bytes(alphabet[c] for c in entry): i for entry, i in entries.items()}
        self.a = tiktoken.Encoding(os.path.basename(byte_bpe), pat_str=_PRETOKENS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_bpe)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for entry, i in ranks.items():
            self.a_bytes[i] = entry
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in t], dtype=np.int64) for t in (self.a_bytes, self.b_bytes))
        # With a piece such as "a b" in the vocabulary, texts can't be cut between words.
        self.by_word = not any(re.search("[^▁]▁", p) for p in pieces)

    def words(self, text: str) -> list[str]:
        """The text in parts that both tokenizers encode independently; one blank is left out between parts."""
        return _BETWEEN_WORDS.split(text) if self.by_word else [text]

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """Ids of A and of B for every word with a blank before it, and whether both give back all its bytes."""
        spaced = [" " + w for w in words]
        a, b = [self.a.encode_ordinary(w) for w in spaced], self.b.encode(words, num_threads=1)
        bytes_of = ((a, self.a_bytes), (b, self.b_bytes))
        if all([b"".join([table[i] for i in chain.from_iterable(ids)]) == "".join(spaced).encode() for ids, table in bytes_of]):
            sizes = np.array([len(w.encode()) for w in spaced])
            whole = [_sums(t[_flat(ids)], ids) == sizes for ids, t in ((a, self.a_sizes), (b, self.b_sizes))]
            return a, b, whole[0] & whole[1]
        return a, b, np.array([all(b"".join([table[i] for i in ids[k]]) == w.encode() for ids, table in bytes_of)
                               for k, w in enumerate(spaced)], dtype=bool)


@cache
def load_tokenizers(byte_bpe: str, piece_bpe: str) -> TokenizerPair:
    return TokenizerPair(byte_bpe, piece_bpe)


def coalesce(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group of every A and every B token, given their lengths; both sequences cover the same bytes."""
    ends = np.concatenate([np.cumsum(a_sizes), np.cumsum(b_sizes)])
    starts = ends - np.concatenate([a_sizes, b_sizes])
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    group = np.zeros(len(ends), dtype=np.int64)
    group[order[1:]] = np.cumsum(starts[order][1:] >= reach[:-1])
    return group[:len(a_sizes)], group[len(a_sizes):]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of some ranges, one after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _distinct(group: np.ndarray, ids: np.ndarray, groups: int) -> tuple[np.ndarray, ...]:
    """Distinct ids of every group and how often each comes; then every group's first place and number of them."""
    known, times = np.unique(group << 32 | ids, return_counts=True)
    sizes = np.bincount(known >> 32, minlength=groups)
    return known & 0xFFFFFFFF, times, np.cumsum(sizes) - sizes, sizes


class AlignedWords:
    """Alignment of distinct words, as arrays over all of them.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` have one value per word; words that do not come back whole have
    ``whole`` false and no tokens.  ``pair`` and ``times`` list the linked ids (A's in the upper half) and how
    often, the ones of word ``w`` from ``first[w]`` on, ``pairs[w]`` of them.
    """

    def __init__(self, words: list[str], tokenizers: TokenizerPair):
        *sides, self.whole = tokenizers.encode(words)
        if not self.whole.all():
            sides = [[i if kept else [] for i, kept in zip(ids, self.whole)] for ids in sides]
        self.n_a, self.n_b = (np.array([len(i) for i in ids], dtype=np.int64) for ids in sides)
        self.a, self.b = map(_flat, sides)
        # The words one after another are one text whose tokens both end with every word.
        self.group_a, self.group_b = coalesce(tokenizers.a_sizes[self.a], tokenizers.b_sizes[self.b])
        groups = int(self.group_a[-1]) + 1 if len(self.group_a) else 0
        word_of_group = np.empty(groups, dtype=np.int64)
        word_of_group[self.group_a] = np.repeat(np.arange(len(words)), self.n_a)
        self.n_groups = np.bincount(word_of_group, minlength=len(words))
        links = np.bincount(self.group_a, minlength=groups) * np.bincount(self.group_b, minlength=groups)
        self.n_links = np.bincount(word_of_group, links, len(words)).astype(np.int64)
        a, a_times, _, a_sizes = _distinct(self.group_a, self.a, groups)
        b, b_times, b_first, b_sizes = _distinct(self.group_b, self.b, groups)
        group = np.repeat(np.arange(groups), a_sizes)
        across = b_sizes[group]
        with_b = _ranges(b_first[group], across)
        self.pair = np.repeat(a, across) << 32 | b[with_b]
        self.times = np.repeat(a_times, across) * b_times[with_b]
        self.pairs = np.bincount(word_of_group, a_sizes * b_sizes, len(words)).astype(np.int64)
        self.first = np.cumsum(self.pairs) - self.pairs

    def spelled(self) -> list[str]:
        """Groups of every word as ``a1,a2|b1;a3|b2,b3;``."""
        ids, group = np.concatenate([self.a, self.b]), np.concatenate([self.group_a, self.group_b])
        side = np.repeat([0, 1], [len(self.a), len(self.b)])
        order = np.lexsort((side, group))  # stable, so tokens of one side stay in order
        part = (2 * group + side)[order]
        last = np.concatenate([part[1:] != part[:-1], [True]])[:len(part)]
        marks = np.where(last, np.where(side[order], ";", "|"), ",").tolist()
        texts = [f"{i}{mark}" for i, mark in zip(ids[order].tolist(), marks)]
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        return ["".join(texts[i:j]) for i, j in zip([0, *ends], ends)]


class AlignedPart:
    """The texts of one part of the corpus over its distinct ``words``.

    ``code`` has the words of all texts in order, ``row`` the text of each.  Texts without tokens have none: null
    and empty ones, and those that a tokenizer does not give back byte by byte.
    """

    def __init__(self, texts: pd.Series, tokenizers: TokenizerPair):
        split = [tokenizers.words(t) if t else [] for t in texts]
        codes: dict[str, int] = {}
        code = np.array([codes.setdefault(w, len(codes)) for s in split for w in s], dtype=np.int64)
        self.words = AlignedWords(list(codes), tokenizers)
        row = np.repeat(np.arange(len(split)), [len(s) for s in split])
        broken = np.unique(row[~self.words.whole[code]])
        kept = ~np.isin(row, broken)
        self.texts, self.code, self.row = len(split), code[kept], row[kept]

    def total(self, per_word: np.ndarray) -> np.ndarray:
        """Sum over the words of every text."""
        return np.bincount(self.row, per_word[self.code], self.texts).astype(np.int64)

    def linked(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct linked pairs of every text: the text, the pair, and how often."""
        words = self.words
        held, n = np.unique(self.row * len(words.n_a) + self.code, return_counts=True)
        row, code = np.divmod(held, max(len(words.n_a), 1))
        sizes = words.pairs[code]
        entry = _ranges(words.first[code], sizes)
        distinct, place = np.unique(words.pair, return_inverse=True)
        found, at = np.unique(np.repeat(row, sizes) * max(len(distinct), 1) + place[entry], return_inverse=True)
        times = np.bincount(at, words.times[entry] * np.repeat(n, sizes), len(found)).astype(np.int64)
        row, place = np.divmod(found, max(len(distinct), 1))
        return row, distinct[place], times


def align_texts(docs: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """Every row of ``doc_id, text`` encoded and aligned by itself.

    Returns ``row, doc_id, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times``.  ``pairs`` has the different
    linked ids, A's in the upper 32 bits and B's in the lower ones, and ``times`` how often each is linked.
    """
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizers = load_tokenizers(byte_bpe, piece_bpe)
        for part in text_parts(batches, _PART):
            aligned = AlignedPart(part["text"], tokenizers)
            later = np.arange(1, aligned.texts)
            spelled = aligned.words.spelled()
            digests = [hashlib.sha256("".join([spelled[c] for c in codes])[:-1].encode()).hexdigest() if len(codes) else ""
                       for codes in np.split(aligned.code, np.searchsorted(aligned.row, later))]
            row, pairs, times = aligned.linked()
            cuts = np.searchsorted(row, later)
            yield pd.DataFrame({
                "row": part["row"].to_numpy(), "doc_id": part["doc_id"].array,
                **{name: aligned.total(getattr(aligned.words, name)) for name in ("n_a", "n_b", "n_groups", "n_links")},
                "groups_sha256": digests, "pairs": np.split(pairs, cuts), "times": np.split(times, cuts)})

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return rows.mapInPandas(align, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                   "groups_sha256 string, pairs array<long>, times array<long>")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair, documents, best``: how many rows of ``align_texts`` hold each pair linked.

    ``best`` marks the pairs with the highest count of their A id, ties included.
    """
    counted = staged(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair")
                     .agg(F.count(F.lit(1)).alias("documents")), "linked-pairs")
    a = F.shiftright("pair", 32)
    highest = counted.groupBy(a.alias("a")).agg(F.max("documents").alias("most"))  # at most one row per id of A
    return (counted.join(F.broadcast(highest), a == F.col("a"))
            .select("pair", "documents", (F.col("documents") == F.col("most")).cast("long").alias("best")))


def align_tokens(docs: DataFrame, byte_bpe: str, piece_bpe: str, common_pairs: int = BROADCAST_ROWS) -> DataFrame:
    """Alignment figures for every row of ``doc_id, text``, against those of all rows.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.  ``count_sum`` adds up, over
    all links, in how many documents the pair is linked, and ``n_best`` counts the links whose pair is the most
    frequent of its A id.  The digest is over the groups written as ``a1,a2|b1;a3|b2,b3``.
    Null and empty texts, and texts that a tokenizer does not give back byte by byte, have zeros and an empty
    digest.  Rows that repeat a ``doc_id`` are documents of their own.  The most frequent pairs, up to
    ``common_pairs``, are sent to every task; links of other pairs are shuffled to their counts.
    """
    aligned = staged(align_texts(docs, byte_bpe, piece_bpe), "aligned-texts")
    pairs = staged(count_pairs(aligned), "pair-counts")
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    if pairs.count() <= common_pairs:
        counted = links.join(F.broadcast(pairs), "pair")
    else:
        common = F.broadcast(staged(pairs.orderBy(F.desc("documents"), "pair").limit(common_pairs), "common-pairs"))
        rare = pairs.join(common, "pair", "left_anti").hint("merge")
        counted = links.join(common, "pair").unionByName(links.join(common.select("pair"), "pair", "left_anti").join(rare, "pair"))
    sums = counted.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"),
                                      F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")],
        "groups_sha256")


def document_token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of all documents between the byte-level and the piece vocabulary in ``tokenizer_dir``.

    Every worker reads the two files; the folder defaults to the environment variable ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return align_tokens(docs, os.path.join(folder, BYTE_BPE), os.path.join(folder, PIECE_BPE))
