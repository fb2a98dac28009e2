"""Phrase mining against plain counts of every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from callscope.llm import phrases


def brute_force(docs, least, top):
    counts, words = defaultdict(Counter), Counter()
    for _, lang, text in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            run = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(run)
            for size in range(1, 5):
                for i in range(len(run) - size + 1):
                    counts[lang or "und"][tuple(run[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        rows = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least or any(
                    100 * b >= 80 * a and any(longer[i:i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
                    for longer, b in f.items() if len(longer) > len(phrase) and b >= least):
                continue
            score, k = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, words[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(4)
    common = ["a", "the", "New", "york", "city", "é", "日本", "x-y", "of", "to"]
    fixed = ["New York City hall", "state of the art", "ad hoc"]
    text = lambda: "".join(rng.choice([*common, *fixed, f"w{rng.randrange(300)}"]) + rng.choice([" "] * 8 + ["\t", ", ", ".", "\n", " \xa0 ", "\r\n"]) for _ in range(rng.randint(0, 120)))
    rows = [(i, rng.choice(["en", "en", "en", "de", None]), text()) for i in range(600)]
    return rows + [(None, "en", None), (1, "en", ""), (1, "fr", " \t.,"), (2, "en", rows[2][2]), (3, "und", "ad hoc " * 5000), (4, "de", "x" * 100_000)]


@pytest.mark.parametrize(("least", "top"), [(30, 2000), (5, 40)])
def test_collocations_equal_plain_counts(spark, docs, least, top):
    table = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, lang string, text string, phrase int").repartition(3)
    found = phrases.collocations(table, least=least, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == brute_force(docs, least, top)
