"""Prefix encoding against tiktoken, in one go, after appends and after edits."""

from __future__ import annotations

import hashlib
import random

import pytest
import tiktoken

from callscope.llm import prefix_bpe
from callscope.llm.bpe import WORDS

ALPHABET = "aeth ingor  \n'sdt12é日🙂-_=.\t\x1c\x85lvrLL"
ODD = [None, "", " \n\t ", "a", "x" * 50_000, "word " * 20_000, "Ünï 日本 🙂", "<|endoftext|> <|endoftext|>", "same text twice", "same text twice"]


@pytest.fixture(scope="module")
def coder():
    return prefix_bpe.codec(prefix_bpe.read_ranks())


@pytest.fixture(scope="module")
def library(coder):
    return tiktoken.Encoding("own", pat_str=WORDS.pattern, mergeable_ranks=coder.ranks, special_tokens={})


def test_documents_are_encoded_as_by_tiktoken_and_decode_to_their_text(spark, library):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choices(ALPHABET, k=rng.randint(1, 80))) for _ in range(3000)]
    docs = spark.createDataFrame([(i or None, t, 7, None) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int, text_ int")
    found = prefix_bpe.encode(docs, prefix_bpe.read_ranks())
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"]
    rows = {r.doc_id: r for r in found.collect()}
    for i, text in enumerate(texts):
        ids, row = library.encode_ordinary(text or ""), rows[i or None]
        assert list(row.token_ids) == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert prefix_bpe.encode(docs.where("false"), prefix_bpe.read_ranks(), with_ids=False).count() == 0


def test_a_text_that_grows_and_changes_keeps_its_ids(coder, library):
    rng = random.Random(3)
    kept, text = prefix_bpe.EncodedText(coder), ""
    for _ in range(1500):
        start = rng.randint(0, len(text))
        end = min(len(text), start + rng.choice([0, 0, 1, 5, 30]))
        new = "".join(rng.choices(ALPHABET[rng.choice([0, 14]):], k=rng.choice([0, 1, 3, 50])))
        text = text[:start] + new + text[end:]
        kept.replace(start, end, new)
        assert str(kept) == text
        assert kept.ids() == library.encode_ordinary(text)


def test_an_edit_of_a_long_word_is_encoded_near_the_edit_only(coder, library, monkeypatch):
    rng = random.Random(9)
    word = "".join(rng.choices("aeinrstlo", k=20_000))
    kept = prefix_bpe.EncodedText(coder, word)
    looked = []
    endings = coder.endings
    monkeypatch.setattr(coder, "endings", type("Counted", (), {"iter": lambda _, *a: (looked.append(1) or x for x in endings.iter(*a))})())
    kept.replace(10_000, 10_001, "xyz")
    kept.append("ing")
    assert len(looked) < 2000
    assert kept.ids() == library.encode_ordinary(word[:10_000] + "xyz" + word[10_001:] + "ing")


def test_entries_that_no_merge_leads_to_are_whole_pieces_only():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"cd": 257, b"bc": 258, b"abcde": 259}
    library = tiktoken.Encoding("own", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
    coder = prefix_bpe.PrefixCodec(ranks)
    for text in ("abcde", "abcdef", "bcd", "abc"):
        assert coder.encode(text) == ",".join(map(str, library.encode_ordinary(text)))
    with pytest.raises(ValueError):
        prefix_bpe.PrefixCodec({bytes([b]): b for b in range(256)} | {b"abc": 256, b"ab": 257})
