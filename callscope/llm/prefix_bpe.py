"""Byte-level BPE by the last token of every prefix, for texts that grow and change.

The encoding of a piece's first i bytes ends in one certain token. It is the only vocabulary
entry ending there that can follow the last token of what stands before it, so one pass over
the bytes finds the last token of every prefix, and following them backwards from the end
gives the encoding. As each depends only on a few bytes and entries before it, text can be
added at the end, or changed anywhere, without encoding the rest again.
"""

from __future__ import annotations

import base64
import hashlib
import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from callscope.llm.bpe import UNITS, WORDS, slices

CACHED_UNITS = 1_000_000
CACHED_PAIRS = 2_000_000


def shared_start(a: bytes, b: bytes) -> int:
    """How many bytes at the start of a and b are equal."""
    n, at = min(len(a), len(b)), 0
    if n > 64:
        apart = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
        return int(apart.argmax()) if apart.any() else n
    while at < n and a[at] == b[at]:
        at += 1
    return at


class PrefixCodec:
    """Encoder and decoder for a vocabulary of byte strings, each with its rank as id.

    A piece of text that is an entry is one token. In any other piece the two neighbours
    whose joined bytes have the least rank are merged first, the leftmost of equal ones.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.bytes_of_text = {str(i): token for i, token in self.bytes_of.items()}
        self.longest = max(map(len, ranks))
        self.parts: dict[int, tuple[int, int]] = {}  # the two tokens that each one is merged from
        for token, i in sorted(ranks.items(), key=lambda x: x[1]):
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut], i), ranks.get(token[cut:], i)
                if a < i and b < i and self._can_follow(a, b, i):
                    self.parts[i] = a, b
                    break
        # Entries that no merges lead to are tokens only as whole pieces.
        merged = {token: i for token, i in ranks.items() if len(token) == 1 or i in self.parts}
        for token in ranks.keys() - merged.keys():
            if self._merge(token) == 2:
                raise ValueError(f"entry {token!r} ranks before its parts")
        self.endings = ahocorasick.Automaton()
        for token, i in merged.items():
            self.endings.add_word(token.decode("latin-1"), (i, len(token)))
        self.endings.make_automaton()
        self.follows: dict[tuple[int, int], bool] = {}
        self.known: dict[str, str] = {}

    def _merge(self, token: bytes) -> int:
        """How many parts are left of an entry merged by the definition, without its own rank."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(pairwise(parts)))
            if rank == len(self.ranks):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return len(parts)

    def _can_follow(self, a: int, b: int, ended: int | None = None) -> bool:
        """Whether BPE leaves a boundary between tokens a and b, until the merge of rank ``ended`` if given.

        Undoes the merges beside the boundary, the latest first. No two tokens that met
        there may have had a merge due before the one that ended their meeting.
        """
        ended, from_left = len(self.ranks) if ended is None else ended, True
        while True:
            due = self.ranks.get(self.bytes_of[a] + self.bytes_of[b])
            if due is not None and (due < ended or due == ended and not from_left):
                return False
            left, right = self.parts.get(a), self.parts.get(b)
            if not left and not right:
                return True
            from_left = bool(left) and (not right or a > b)
            if from_left:
                ended, a = a, left[1]
            else:
                ended, b = b, right[0]

    def last_tokens(self, piece: bytes, old: bytes = b"", known: Sequence[int] = ()) -> list[int]:
        """The last token of every prefix of a piece.

        ``known`` holds those of ``old``, another piece or an earlier version of this one.
        They are valid up to the first difference, and again once a run of them as long as
        the longest entry comes out as before.
        """
        same = shared_start(piece, old)
        tail, again, shift = len(piece), 0, len(old) - len(piece)
        if len(piece) > 2 * self.longest < len(old):
            tail -= min(shared_start(piece[::-1], old[::-1]), len(piece) - same, len(old) - same)
        last, follows, done = list(known[:same]), self.follows, same
        for end, (token, size) in self.endings.iter(piece.decode("latin-1"), max(0, same - self.longest)):
            if end < done:
                continue  # the last token of this prefix is known
            if size <= end:
                pair = last[end - size], token
                fit = follows.get(pair)
                if fit is None:
                    if len(follows) >= CACHED_PAIRS:
                        follows.clear()
                    fit = follows[pair] = self._can_follow(*pair)
                if not fit:
                    continue
            last.append(token)
            done += 1
            if end >= tail:
                again = again + 1 if known[end + shift] == token else 0
                if again == self.longest:
                    return last + list(known[done + shift:])
        return last

    def piece_ids(self, piece: bytes, last: Sequence[int] | None = None) -> list[int]:
        """Ids of a piece, read backwards from the last tokens of its prefixes."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        last, ids, at = self.last_tokens(piece) if last is None else last, [], len(piece)
        while at:
            ids.append(last[at - 1])
            at -= len(self.bytes_of[ids[-1]])
        return ids[::-1]

    def encode(self, text: str) -> str:
        """Ids of a text in decimal digits, joined by commas. Units of text seen before are looked up."""
        units = UNITS.findall(text)
        if new := set(units).difference(self.known):
            if len(self.known) + len(new) > CACHED_UNITS:
                self.known.clear()
                new = set(units)
            self._learn(new)
        return ",".join(map(self.known.__getitem__, units))

    def _learn(self, units: set[str]) -> None:
        """Encode units in order, so that each piece takes over what it shares with the one before."""
        old, known = b"", []
        for unit in sorted(units):
            ids = []
            for word in [unit] if unit.removeprefix(" ").isalpha() else WORDS.findall(unit):
                piece = word.encode()
                if piece not in self.ranks:
                    old, known = piece, self.last_tokens(piece, old, known)
                ids += self.piece_ids(piece, known)
            self.known[unit] = ",".join(map(str, ids))

    def decode(self, ids: str) -> bytes:
        """The bytes that such a text of ids stands for."""
        return b"".join(map(self.bytes_of_text.__getitem__, ids.split(","))) if ids else b""


class EncodedText:
    """A text and its ids, kept together while the text grows and changes."""

    def __init__(self, codec: PrefixCodec, text: str = ""):
        self.codec, self.pieces, self.last = codec, [], []
        self.append(text)

    def __str__(self) -> str:
        return "".join(self.pieces)

    def ids(self) -> list[int]:
        return [i for piece, last in zip(self.pieces, self.last) for i in self.codec.piece_ids(piece.encode(), last)]

    def append(self, text: str) -> None:
        end = sum(map(len, self.pieces))
        self.replace(end, end, text)

    def replace(self, start: int, end: int, text: str) -> None:
        """Put text in place of the characters from start to end.

        Pieces are cut again from the last cut that did not depend on what is replaced, up
        to the first old cut behind it that comes out again.
        """
        cuts = [0, *accumulate(map(len, self.pieces))]
        first = max(bisect_right(cuts, start - 2) - 1, 0)  # a cut depends on up to two characters behind it
        begin = cuts[first]
        rest = "".join(self.pieces[first:])
        rest = rest[:start - begin] + text + rest[end - begin:]
        grown, behind = len(text) - (end - start), start - begin + len(text)
        pieces, last, resume = [], [], len(self.pieces)
        for number, match in enumerate(WORDS.finditer(rest), first):
            old = (self.pieces[number].encode(), self.last[number]) if number < len(self.pieces) else (b"", ())
            pieces.append(match[0])
            last.append(self.codec.last_tokens(match[0].encode(), *old))
            before = begin + match.end() - grown
            at = bisect_left(cuts, before)
            if match.end() >= behind and at < len(cuts) and cuts[at] == before:
                resume = at
                break
        self.pieces[first:resume], self.last[first:resume] = pieces, last


def read_ranks(path: str | None = None) -> bytes:
    """The content of a file of base64 tokens and ranks; by default byte_bpe_multi_50k.tiktoken in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def codec(ranks: bytes) -> PrefixCodec:
    """One codec for each vocabulary in a Python worker, kept across tasks."""
    return PrefixCodec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token})


def digests(coder: PrefixCodec, texts: Iterable[str | None]) -> Iterator[tuple[int, str, str, str]]:
    """Token count, ids as text, digest of that text and digest of the decoded bytes."""
    for text in texts:
        ids = coder.encode(text or "")
        yield ids.count(",") + bool(ids), ids, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()


def encode(docs: DataFrame, ranks: bytes, with_ids: bool = True) -> DataFrame:
    """Encode and decode every whole text of docs(doc_id, text).

    Returns doc_id, n_tokens, ids_sha256 (over the decimal ids joined by commas),
    decoded_sha256 (over the decoded bytes) and, with with_ids, the ids as token_ids. Text
    that looks like a special token is ordinary text. A null or empty text has no tokens.
    Rows are independent: repeated rows give repeated results, a row without doc_id keeps
    its null, and other columns of docs are ignored.
    """
    fields = [pa.field("doc_id", pa.int64()), pa.field("n_tokens", pa.int64()), pa.field("ids_sha256", pa.string()),
              pa.field("decoded_sha256", pa.string())] + [pa.field("token_ids", pa.list_(pa.int32()))] * with_ids
    schema = pa.schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(ranks)
        for batch in batches:
            for rows in slices(batch, 200):
                out = [[] for _ in fields[1:]]
                for count, ids, *both in digests(coder, rows.column("text").to_pylist()):
                    for to, value in zip(out, (count, *both)):
                        to.append(value)
                    if with_ids:
                        out[-1].append(np.array(ids.split(","), np.int32) if ids else [])
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), *(pa.array(x, f.type) for x, f in zip(out, fields[1:]))], schema=schema)

    kinds = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(run, kinds)
