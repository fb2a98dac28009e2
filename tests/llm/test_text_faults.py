"""Odd inputs that once lost texts, took too long or gave wrong results.

All texts, numbers and pages here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time

import xxhash


import corpus_pipeline
from callscope.llm import licenses, main_text, personal_data, pivots, simhash

rng = random.Random(6)
WORDS = ["".join(rng.choices("abcdeghinorst", k=rng.randint(2, 8))) for _ in range(300)]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n):
    return " ".join(rng.choices(WORDS, k=n))


def test_stages_judge_rows_and_not_ids(spark, tmp_path):
    one, two, item = prose(60), prose(60), prose(40)
    leaking, other = f"{prose(20)} {item} {prose(20)}", prose(70)
    rows = [(3, one), (7, one), (7, two), (8, other), (8, other), (9, leaking), (9, prose(50)), (None, one), (None, None), (10, ""), (11, None)]
    docs = spark.createDataFrame([(*r, "en", "s", 0) for r in rows], COLUMNS)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    texts = sorted(((r.doc_id or -1, r.text or "") for r in kept.collect()))
    assert texts == sorted([(3, one), (7, two), (8, other), (9, leaking), (9, rows[6][1]), (-1, one), (-1, ""), (10, "")])
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path))
    assert sorted((r.doc_id or -1, r.text or "") for r in clean.collect()) == sorted((i or -1, t or "") for i, t in rows if t != leaking)
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.drop_leaks, corpus_pipeline.redact):
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0


def test_fingerprints_equal_those_counted_bit_by_bit(spark):
    texts = [prose(rng.randint(1, 40)) for _ in range(60)] + ["", None, " \t\n", "Ä B C", "a b a b a b", "x" * 5000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    rows = simhash.add_fingerprint(docs, "fingerprint").collect()
    for row in rows:
        words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        runs = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        assert int(row.fingerprint, 16) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_long_runs_of_numbers_take_linear_time():
    model, threshold = personal_data.trained()
    for text in ("1.5 " * 250_000 + "3kg", "+1 " * 300_000 + "x", "1-" * 400_000 + "a"):
        start = time.monotonic()
        personal_data.find_spans(text, model, threshold)
        assert time.monotonic() - start < 30


def test_strict_spans_equal_the_plain_patterns():
    def plain(text):
        out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = [int(c) for c in m[0] if c.isdigit()][::-1]
            if 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0:
                out.append(("card", *m.span()))
        return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]

    parts = ["a.b", "@", "x-y", ".", "10.0.0.1", "256", "4111 1111 1111 1111", "+49 30", "(12) 345-678", " ", "-", "1", "0", "é", "c@d.e"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        assert [tuple(s) for s in personal_data.strict_spans(text)] == plain(text), text


def test_repeated_ids_count_once_in_a_search(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (0, [0.0, 9.0])] + [(i, [float(i), 1.0]) for i in range(1, 8)] + [(5, [5.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = pivots.top_k(table, table.where("vec_id IN (0, 1)"), k=5).collect()
    got = {q: [(r.vec_id, r.score) for r in sorted(found) if r.query_id == q] for q in (0, 1)}
    assert got == {0: [(7, 16), (6, 14), (5, 12), (4, 10), (3, 8)], 1: [(7, 8), (6, 7), (5, 6), (4, 5), (3, 4)]} or got[0] == [(7, 9), (6, 8), (5, 7), (4, 6), (3, 5)]


def test_the_better_licence_detection_removes_the_worse(spark):
    cases = {"licensed under the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1": "gpl,lgpl-2.1",
             "the GPL license version 3": "gpl-3.0", "GNU GPL License v3": "gpl-3.0", "the LGPL license 2.1 here": "lgpl-2.1", "": "", "no words of it": ""}
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(cases)], "doc_id long, text string, labels int")
    assert {r.doc_id: r.labels for r in licenses.find_licenses(docs).collect()} == dict(enumerate(cases.values()))
    assert licenses.find_licenses(docs.where("false")).count() == 0


def test_main_text_keeps_words_whole_and_formulas():
    page = "<article><h1>All</h1><p>super<wbr>cali foo<img src=x>bar a<br>b <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> end.</article>"
    assert main_text.main_texts([page], main_text.trained()) == ["All supercali foobar a b x=2 end."]


def test_deep_pages_take_linear_time():
    start = time.monotonic()
    for page in ("<div>" * 20_000 + "</p>" * 20_000, "<b>" * 20_000 + "</i>" * 20_000, "<i><div>" + "<b>" * 20_000 + "</i>" * 20_000):
        main_text.main_texts([page + "<p>text"], main_text.trained())
    assert time.monotonic() - start < 60


def test_marginals_equal_enumeration():
    page = main_text.Page("<body><div id=a><p>one<p>two</div><nav><a>three</a></nav>", labelled=False)
    model = main_text.trained()
    parents, block, feature = model.nodes([page])
    content, _ = model.marginals(parents, block, feature)
    n, total, by_node = len(parents), 0.0, [0.0] * len(parents)
    own = [sum(model.weights[f] for b, f in zip(block, feature) if b == i) for i in range(n)]
    for states in range(1 << n):
        on = [states >> i & 1 for i in range(n)]
        weight = 2.718281828459045 ** (sum(own[i] for i in range(n) if on[i]) + sum(model.pair[on[p], on[i]] for i, p in enumerate(parents) if p >= 0))
        total += weight
        for i in range(n):
            by_node[i] += weight * on[i]
    assert all(abs(a - b / total) < 1e-9 for a, b in zip(content, by_node))
