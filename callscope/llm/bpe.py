"""Byte-level BPE: encode texts to token ids and decode them back.

Encoding speculates and verifies. A text is split at its white space; the words of
each unit not seen before are covered greedily with the longest vocabulary entries, and every adjacent
pair of proposed tokens is tested at once in numpy. A cover whose pairs are all
compatible is the word's BPE encoding; only the other words are merged step by step.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# The split pattern of byte-level BPE vocabularies of this family.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space as that pattern takes it, and a coarser split whose cuts are all cuts of it too.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNITS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# A character that no byte stands for; it separates words in one long search.
GAP = "Ā"
NEVER = np.int64(1) << 40
SHORT = 40  # characters
CACHED_UNITS = 800_000
CHUNK_CHARS = 1_000_000


def byte_characters() -> dict[str, int]:
    """The vocabulary file's character for each byte: printable ones stand for
    themselves, the rest follow from code point 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder for one vocabulary, given as the text of its JSON file.

    Strings of added tokens found in a text become those tokens' ids.
    """

    def __init__(self, spec: str):
        spec = json.loads(spec)
        to_byte = byte_characters()
        as_bytes = lambda token: bytes(to_byte[c] for c in token)
        vocab = spec["model"]["vocab"]
        size = 1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])])
        self.token_bytes = [b""] * size
        self.longest = ahocorasick.Automaton()
        for token, i in vocab.items():
            self.token_bytes[i] = as_bytes(token)
            self.longest.add_word(self.token_bytes[i].decode("latin-1"), i)
        self.longest.make_automaton()
        self.byte_ids = [vocab[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])]

        self.added = {}
        for t in spec["added_tokens"]:
            if t["lstrip"] or t["rstrip"] or t["single_word"]:
                raise ValueError(f"added token {t['content']!r} has matching options that are not supported")
            self.added[t["content"]] = t["id"]
            self.token_bytes[t["id"]] = t["content"].encode()
        self.added_pattern = (regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
                              if self.added else None)

        # How each token came about: its merge's rank (-1: a byte) and its two parts.
        self.rank = np.full(size, -1, np.int64)
        self.left = np.zeros(size, np.int64)
        self.right = np.zeros(size, np.int64)
        self.merges = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            made = vocab[a + b]
            self.merges[vocab[a], vocab[b]] = (rank, made)
            self.rank[made], self.left[made], self.right[made] = rank, vocab[a], vocab[b]
        keys = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.size, self.pair_keys = size, keys[order]
        self.pair_ranks = np.array([r for r, _ in self.merges.values()], np.int64)[order]
        self.made = np.array([m for _, m in self.merges.values()], np.int64)
        self.known: dict[str, bytes] = {}

    def _rank_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of a and b, NEVER where there is none."""
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether BPE leaves a boundary between tokens a and b, pair by pair.

        Goes back in time along the boundary: the younger of the two tokens is taken
        apart again and again, and at no time may the pieces that then met there
        have had a merge due before the one that ended their meeting.
        """
        ok = self._rank_of(a, b) == NEVER
        live = np.flatnonzero(ok)
        a, b = a[live], b[live]
        while len(live):
            ra, rb = self.rank[a], self.rank[b]
            from_left = ra > rb
            ended = np.maximum(ra, rb)
            a, b = np.where(from_left, self.right[a], a), np.where(from_left, b, self.left[b])
            due = self._rank_of(np.where(ended < 0, 0, a), np.where(ended < 0, 0, b))
            # Of equal ranks the leftmost merge comes first.
            clash = (ended >= 0) & np.where(from_left, due < ended, due <= ended)
            ok[live[clash]] = False
            go_on = (ended >= 0) & ~clash
            live, a, b = live[go_on], a[go_on], b[go_on]
        return ok

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """BPE of many short words by its definition: in each step, every word that still
        can merges its first pair of least rank. Returns ids as little-endian integers."""
        ids = np.array(self.byte_ids)[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank = np.full(len(ids), NEVER)
        join = np.flatnonzero(word[1:] == word[:-1])
        rank[join] = self._rank_of(ids[join], ids[join + 1])
        done = []
        while len(ids):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            least = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(ids)]))
            if (over := least == NEVER).any():
                done.append((word[over], ids[over]))
                ids, word, rank, least = (x[~over] for x in (ids, word, rank, least))
            at = np.flatnonzero(rank == least)
            at = at[np.r_[True, word[at[1:]] != word[at[:-1]]][: len(at)]]
            ids[at] = self.made[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, word, rank = ids[keep], word[keep], rank[keep]
            at -= np.arange(len(at))
            for x in (at, at[at > 0] - 1):
                rank[x] = NEVER
                x = x[x + 1 < len(ids)]
                x = x[word[x] == word[x + 1]]
                rank[x] = self._rank_of(ids[x], ids[x + 1])
        word, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        cuts = (np.searchsorted(word[order], np.arange(len(words) + 1)) * 4).tolist()
        flat = ids[order].astype("<u4").tobytes()
        return [flat[a:b] for a, b in zip(cuts, cuts[1:])]

    def merge_long(self, word: bytes) -> bytes:
        """BPE of one long word by its definition, in n log n."""
        ids: list[int | None] = [self.byte_ids[x] for x in word]
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        due = [(m[0], i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (m := self.merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(due)
        while due:
            _, i, a, b = heapq.heappop(due)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = self.merges[a, b][1], None, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (m := self.merges.get((ids[x], ids[y]))):
                    heapq.heappush(due, (m[0], x, ids[x], ids[y]))
        return np.array([x for x in ids if x is not None], "<u4").tobytes()

    def learn(self, units: list[str]) -> None:
        """Encode units of text, none of them empty, and keep the ids."""
        if not units:
            return
        mixed = [u for u in units if not u.removeprefix(" ").isalpha()]  # all others are one word
        split = [WORDS.findall(u) for u in mixed]
        words = list(set(units).difference(mixed).union(*split))
        plain = [w.encode().decode("latin-1") for w in words]
        found = np.fromiter(chain.from_iterable(self.longest.iter_long(GAP.join(plain))), np.int64).reshape(-1, 2)
        ends = np.cumsum([len(w) + 1 for w in plain]) - 1
        word_of = np.searchsorted(ends, found[:, 0], side="right")
        ids = found[:, 1]
        inner = np.flatnonzero(word_of[1:] == word_of[:-1])
        bad = inner[~self.compatible(ids[inner], ids[inner + 1])]
        cuts = np.searchsorted(word_of, np.arange(len(words) + 1)) * 4
        flat = ids.astype("<u4").tobytes()
        ids_of = {word: flat[start:end] for word, start, end in zip(words, cuts[:-1].tolist(), cuts[1:].tolist())}
        failed = [words[i] for i in np.unique(word_of[bad]).tolist()]
        short = [w for w in failed if len(w) <= SHORT]
        if short:
            ids_of |= zip(short, self.merge_short([w.encode() for w in short]))
        ids_of |= {w: self.merge_long(w.encode()) for w in failed if len(w) > SHORT}
        self.known |= ids_of
        self.known |= ((unit, b"".join(map(ids_of.__getitem__, parts))) for unit, parts in zip(mixed, split))

    def encode_batch(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        chunk, chars = [], 0
        for text in texts:
            chunk.append(text)
            chars += len(text)
            if chars > CHUNK_CHARS:
                yield from self._encode_chunk(chunk)
                chunk, chars = [], 0
        yield from self._encode_chunk(chunk)

    def _encode_chunk(self, texts: list[str]) -> Iterator[bytes]:
        split = []
        for text in texts:
            parts = self.added_pattern.split(text) if self.added_pattern else [text]
            split.append([UNITS.findall(p) if i % 2 == 0 else p for i, p in enumerate(parts)])
        units = set().union(*(p for parts in split for p in parts[::2]))
        new = list(units.difference(self.known))
        if len(self.known) + len(new) > CACHED_UNITS:
            self.known.clear()
            new = list(units)
        self.learn(new)
        for parts in split:
            yield b"".join(b"".join(map(self.known.__getitem__, p)) if i % 2 == 0
                           else np.array([self.added[p]], "<u4").tobytes() for i, p in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(spec: str) -> BytePairCodec:
    """One codec for each vocabulary in a Python worker, kept across tasks."""
    return BytePairCodec(spec)


def read_vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file; by default byte_bpe_50k.json in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, vocabulary: str, with_ids: bool = True) -> DataFrame:
    """Encode and decode every whole text of docs(doc_id, text).

    Returns doc_id, n_tokens, ids_sha256 (over the ids as little-endian unsigned 32-bit
    integers), decoded_sha256 (over the decoded text) and, with with_ids, the ids as
    token_ids. A null or empty text has no tokens. Rows are independent: repeated rows
    give repeated results, and other columns of docs are ignored.
    """
    fields = [pa.field("doc_id", pa.int64()), pa.field("n_tokens", pa.int64()),
              pa.field("ids_sha256", pa.string()), pa.field("decoded_sha256", pa.string())]
    if with_ids:
        fields.append(pa.field("token_ids", pa.list_(pa.int32())))
    schema = pa.schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(vocabulary)
        for batch in batches:
            for rows in slices(batch):
                out = [[], [], [], []]
                texts = (t or "" for t in rows.column("text").to_pylist())
                for ids in coder.encode_batch(texts):
                    out[0].append(len(ids) // 4)
                    out[1].append(hashlib.sha256(ids).hexdigest())
                    out[2].append(hashlib.sha256(coder.decode(ids).encode()).hexdigest())
                    if with_ids:
                        out[3].append(np.frombuffer(ids, "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, f.type) for x, f in zip([rows.column("doc_id").to_pylist(), *out], fields)], schema=schema)

    kinds = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(run, kinds)


def slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Parts of a batch, so that only a few texts are unpacked at a time."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
