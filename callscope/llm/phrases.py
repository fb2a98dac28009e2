"""Phrases whose words occur together far more often than apart, by Toivonen's mining.

Counting every run of words is mostly wasted on runs that hardly occur. So a sample of the
documents proposes phrases. A pass over all documents then counts the proposed ones and
their negative border: runs that were not proposed, but whose two parts (all but the last
and all but the first word) were. If border phrases turn out frequent, the sample missed
them. An expansion pass then counts them and every longer phrase that they open the way to,
up to the full length, so nothing is left to find. The result is exact, whatever the sample held.

What has been proposed is kept in bit filters of limited size. They may take a few phrases for
proposed that are not; these are counted too, and do no harm. Border phrases are counted by
a hash, which can only make a count too high; what passes is counted by its text next.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.bpe import slices
from callscope.session import durable

LONGEST = 4  # words
SAMPLE = 8  # one document in so many proposes phrases
SAMPLE_COUNT = 2  # from so many occurrences in the sample on
FILTER_BITS = 27  # as a power of two
BLOCK_CHARS = 6_000_000  # a task holds about fifteen times as many bytes
BREAK = b"\xff"  # no byte of UTF-8 text
# Capitals in lower case, tabs as blanks, and all that ends a piece as breaks.
BYTES = bytes.maketrans(string.ascii_uppercase.encode() + b"\t.,;:!?\n\x0b\x0c\r", string.ascii_lowercase.encode() + b" " + BREAK * 10)
COUNTED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("hash", pa.int64()), ("count", pa.int64())])


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def held(filters: list[np.ndarray], h: np.ndarray) -> np.ndarray:
    """Which phrase hashes some filter holds. A filter has two bits for each hash that was added."""
    found = np.zeros(len(h), bool)
    for bits in filters:
        size = np.uint64(len(bits).bit_length() + 2)
        bit = lambda at: bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1
        first, second = h >> np.uint64(64) - size, (h << size) >> np.uint64(64) - size
        found |= (bit(first) & bit(second)).astype(bool)
    return found


def filter_of(hashes: DataFrame) -> np.ndarray:
    """A filter that holds the column ``hash``, of 32 bits for each row but no more than 2 ** FILTER_BITS."""
    size = min(max((32 * hashes.count()).bit_length(), 15), FILTER_BITS)
    places = F.array(F.shiftrightunsigned("hash", 64 - size), F.shiftrightunsigned(F.shiftleft("hash", size), 64 - size))
    maps = (hashes.select(F.explode(places).alias("at")).groupBy(F.shiftright("at", 15).alias("part"))
            .agg(F.bitmap_construct_agg(F.col("at").bitwiseAND((1 << 15) - 1)).alias("bits")).toArrow())
    bits = np.zeros((1 << size - 15, 1 << 12), np.uint8)
    for part, found in zip(maps.column("part").to_pylist(), maps.column("bits")):
        bits[part] = np.frombuffer(found.as_buffer(), np.uint8)
    return bits.ravel()


@dataclass
class Pass:
    """What a pass over the documents counts: the phrases in ``known`` and their border.

    An expansion pass has also filters of phrases ``missed`` by the pass before. It counts these and all
    that became reachable through them, and nothing that was counted before.
    """

    known: list[np.ndarray]
    missed: list[np.ndarray]
    least: int
    border_only: bool = False


def split_words(texts: list[str]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """All words of texts as numbers, the words with these numbers, and whether each is followed by one of the same piece."""
    data = np.frombuffer(BREAK.join([b"", *(t.encode().translate(BYTES) for t in texts), b""]), np.uint8)
    breaks = data == BREAK[0]
    inside = ~(breaks | (data == 0x20))
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    offsets = np.r_[0, np.cumsum(ends - starts)]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(breaks), starts)
    return words.indices.to_numpy(), words.dictionary, np.r_[piece[1:] == piece[:-1], False][:len(starts)]


def count_block(lang: str, texts: list[str], step: Pass) -> Iterator[pa.RecordBatch]:
    """Counts of phrases in some texts of a lang, by their text; in the first pass the border counts by hash."""
    codes, words, follows = split_words(texts)
    if not len(codes):
        return
    seed = xxhash.xxh64_intdigest(lang.encode())
    of_word = np.array([xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()], np.uint64)

    def rows(counts: np.ndarray, phrases: pa.Array | None = None, hashes: np.ndarray | None = None) -> pa.RecordBatch:
        none = pa.nulls(len(counts), pa.string())
        return pa.RecordBatch.from_arrays([none if phrases is None else pa.array([lang] * len(counts)), none if phrases is None else phrases,
                                           pa.nulls(len(counts), pa.int64()) if hashes is None else pa.array(hashes.view(np.int64)), pa.array(counts, pa.int64())], schema=COUNTED)

    def spelled(at: np.ndarray, size: int) -> pa.RecordBatch:
        """Counts of the phrases of ``size`` words that start at the given places."""
        same = codes[at].astype(np.int64)
        for k in range(1, size):
            same = np.unique(same * len(words) + codes[at + k], return_inverse=True)[1]
        _, some, counts = np.unique(same, return_index=True, return_counts=True)
        parts = [words.take(pa.array(codes[at[some] + k])) for k in range(size)]
        phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())) if size > 1 else parts[0]
        return rows(counts, phrases.cast(pa.large_string()).cast(pa.string()))

    if not step.missed and not step.border_only:
        yield rows(np.array([len(codes)]), pa.array([""]))
    # ``old``: known before this pass, and so are all its parts. ``settled``: its two parts are, so it has been counted.
    at, hashes, settled = np.arange(len(codes)), of_word[codes], np.full(len(codes), bool(step.missed))
    for size in range(1, LONGEST + 1):
        known = held(step.known, hashes) if size > 1 else held(step.known, of_word)[codes]
        old, border = known & settled, ~known & ~settled
        if step.missed:
            rest = np.flatnonzero(~known & settled)
            known[rest] = held(step.missed, hashes[rest])
            known |= border  # follow it at once, as there is little
        new = known & ~old
        if new.any() and not step.border_only:
            yield spelled(at[new], size)
        if border.any() and not step.missed:
            found = np.sort(hashes[border])
            first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
            yield rows(np.diff(np.r_[first, len(found)]), hashes=found[first])
        if size < LONGEST:  # go on where both parts of a longer phrase are known
            all_known, all_old, all_hashes = np.zeros(len(codes) + 1, bool), np.zeros(len(codes) + 1, bool), np.zeros(len(codes), np.uint64)
            all_known[at], all_old[at], all_hashes[at] = known, old, hashes
            at = np.flatnonzero(all_known[:-1] & all_known[1:] & follows)
            settled = all_old[at] & all_old[at + 1]
            hashes = mixed(all_hashes[at] * np.uint64(3) + of_word[codes[at + size]])


def count_phrases(docs: DataFrame, step: Pass) -> DataFrame:
    """One pass over docs(lang, text): lang, phrase and hash (see count_block) and count, computed once."""
    sent = docs.sparkSession.sparkContext.broadcast(step)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[str]] = {}
        ready = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, texts in waiting.items():
                for found in count_block(lang, texts, sent.value):
                    yield from slices(found, 100_000)
            waiting.clear()

        for batch in batches:
            for rows in slices(batch, 200):
                for lang, text in zip(rows.column("lang").to_pylist(), rows.column("text").to_pylist()):
                    if text:
                        waiting.setdefault(lang, []).append(text)
                        ready += len(text)
                    if ready >= BLOCK_CHARS:
                        yield from counted()
                        ready = 0
        yield from counted()

    least = F.col("count") >= step.least
    found = docs.select("lang", "text").mapInArrow(run, "lang string, phrase string, hash long, count long")
    found = durable(found.groupBy("hash", "lang", "phrase").agg(F.sum("count").alias("count")).where(least | (F.col("phrase") == "")))
    sent.destroy()
    return found


def proposals(sample: DataFrame) -> list[np.ndarray]:
    """Filters with the phrases that occur SAMPLE_COUNT times in a sample, one for each number of words."""
    filters: list[np.ndarray] = []
    for _ in range(LONGEST):
        filters.append(filter_of(count_phrases(sample, Pass(filters, [], SAMPLE_COUNT, border_only=True))))
    return filters


def frequent_phrases(docs: DataFrame, least: int, proposed: list[np.ndarray]) -> DataFrame:
    """(lang, phrase, count) of all phrases of up to LONGEST words that occur at least ``least`` times in docs(lang, text).

    The phrase "" counts all words.
    """
    counts = count_phrases(docs, Pass(proposed, [], least))
    missed = counts.where("phrase IS NULL")
    if not missed.isEmpty():
        counts = counts.where("phrase IS NOT NULL").union(count_phrases(docs, Pass(proposed, [filter_of(missed)], least)))
    return counts.where("phrase IS NOT NULL").select("lang", "phrase", "count")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """The phrases of 2 to LONGEST words in docs(doc_id, lang, text) that stick together most, for each lang.

    Words are what blanks and tabs separate, with A-Z in lower case; no phrase reaches over
    one of ``.,;:!?`` or a line break. A phrase that occurs a times (``least`` at least)
    can be cut in two parts that occur l and r times; its score is 2,000,000 a / (l + r),
    rounded down, at the cut where that is lowest (the first of equal ones). A phrase is
    left out if a longer one around it occurs ``covered`` percent as often or more.

    Returns up to ``top`` rows per lang: lang, rank (from 1), phrase, a, l, r, n (all words
    of the lang) and score, by score, a and phrase. A null lang is "und"; null and empty
    texts have no words; repeated rows count each time; an empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0)
    counts = frequent_phrases(texts, least, proposals(sample))
    counts = durable(counts.withColumn("words", F.split("phrase", " ")))
    phrases = counts.where("phrase != ''")
    longer = phrases.where("size(words) > 1")

    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    inner = F.expr("""flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1),
        i -> array_join(slice(words, i, n), ' '))))""")
    around = longer.where("size(words) > 2").select("lang", F.explode(inner).alias("phrase"), "count").groupBy("lang", "phrase").agg(F.max("count").alias("around"))
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    kept = longer.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * exact("around") < covered * exact("count")))

    cut = kept.select("lang", "phrase", "words", F.col("count").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words")).alias("rest"))
    cut = (cut.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
           .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
           .withColumn("score", F.expr("(2000000 * cast(a AS decimal(20,0))) div (cast(l AS decimal(20,0)) + r)")))
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    # The best of each share of a lang first, so that no task sorts all its phrases.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    scored = scored.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    words = counts.where("phrase = ''").groupBy("lang").agg(F.sum("count").alias("n"))
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
