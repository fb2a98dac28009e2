"""The text operators against brute force, round trips and other implementations.

All texts, addresses, numbers and pages here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callscope.llm import bpe, decontaminate, licenses, main_text, personal_data, pivots, quality, simhash, toxicity, warc
from callscope.operators import components
from callscope.session import new_run_dir

DOCS = "doc_id long, text string, fingerprint int, text_ int"
rng = random.Random(5)
WORDS = ["".join(rng.choices("abcdeghinorst", k=rng.randint(2, 8))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def documents(spark, texts):
    """Documents with more columns than the operators read, one of them named like a result."""
    return spark.createDataFrame([(i, t, 7, None) for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t ", "a", "x" * 50_000, "word " * 20_000, "Ünï 日本 🙂", "<|endoftext|> <|endoftext|>", "same text twice", "same text twice"]


def test_bpe_matches_the_tokenizers_library_and_decodes_to_the_text(spark):
    alphabet = "aeth ingor  \n'sdt12é日🙂-_=.\t"
    texts = ODD + ["".join(rng.choices(alphabet, k=rng.randint(1, 80))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = {r.doc_id: r for r in bpe.encode(documents(spark, texts), bpe.read_vocabulary()).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert list(rows[i].token_ids) == ids and rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_linked_fingerprints_give_the_components_of_all_pairs(spark):
    random64 = [rng.getrandbits(64) for _ in range(60)]
    chain = [random64[0]]
    for _ in range(150):  # many fingerprints, each a bit or two from another: one large bucket
        chain.append(rng.choice(chain) ^ (1 << rng.randrange(30)) ^ (1 << rng.randrange(30)))
    prints = sorted({*random64, *chain, *(p ^ 1 << 63 for p in random64[1:9]), *(p ^ 7 for p in random64[9:20])})
    root = list(range(len(prints)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, p in enumerate(prints):
        for j in range(i):
            if (p ^ prints[j]).bit_count() <= 2:
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    df = spark.createDataFrame([(signed(p), i) for i, p in enumerate(prints)], "fingerprint long, node long")
    found = {r.node: r.component for r in components.connected_components(simhash.near_links(df, 2)).collect()}
    assert {i: found.get(i, i) for i in range(len(prints))} == {i: top(i) for i in range(len(prints))}


def test_near_copies_share_a_group_and_odd_texts_have_one(spark):
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, ODD + [prose(50), "SAME  text TWICE"])).collect()}
    assert [rows[i].component_id for i in (0, 1, 2)] == [0, 0, 0] and rows[0].fingerprint == "0" * 16
    assert rows[8].component_id == rows[9].component_id == rows[11].component_id == 8
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_personal_data_is_found_in_time_linear_in_the_text(spark):
    text = "mail a.b@c.example.org or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.255 not 10.0.0.256"
    texts = [text, *ODD, "1" * 300_000, "@" * 300_000, "tel (555) 010-9999 please"]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert [text[int(a):int(b)] for _, a, b in (s.split(":") for s in rows[0].base_spans.split(","))] == [
        "a.b@c.example.org", "10.0.0.255", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    assert all(rows[i].base_spans == "" for i in range(1, len(texts)))
    assert rows[len(texts) - 1].spans.startswith("phone:")
    clean = personal_data.redact_personal_data(documents(spark, texts))
    assert clean.columns == ["doc_id", "text", "fingerprint", "text_"]
    assert clean.where("doc_id = 0").first().text == "mail [EMAIL] or [PHONE], card [CARD], host [IP] not 10.0.0.256"


@pytest.mark.parametrize("spread", [1, 200])
def test_top_k_equals_brute_force_with_ties(spark, spread):
    made = np.random.default_rng(spread)
    vectors = [[float(x) for x in made.integers(-spread, spread + 1, 6)] for _ in range(3000)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(3000, None), (3001, [1.0, None]), (3002, [float("nan")]), (None, [9.0]), (3003, [])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = sorted(tuple(r) for r in pivots.top_k(df, df.where("vec_id % 50 = 0"), k=5).collect())
    matrix, want = np.array([*vectors, [0.0] * 6]), []
    ids = np.r_[np.arange(3000), 3003]
    for q in range(0, 3000, 50):
        scores = matrix @ matrix[q]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
        want += [(q, rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert got == want
    assert pivots.top_k(df.where("false"), df).count() == 0


def test_toxicity_knows_new_endings_and_one_insult_in_a_long_text(spark):
    insult = lambda: "zuqxl" + rng.choice(WORDS)
    labelled = [(i, f"{prose(40)} {insult()} {prose(40)}" if i % 3 == 0 else prose(80), int(i % 3 == 0)) for i in range(600)]
    data = spark.createDataFrame(labelled, "doc_id long, text string, toxic int")
    model = toxicity.train(data.drop("toxic"), data.select("doc_id", "toxic"))
    texts = [f"{prose(3000)} zuqxlxyz {prose(3000)}", prose(6000), *ODD]
    rows = {r.doc_id: r.score for r in toxicity.score(documents(spark, texts), model, "score").collect()}
    assert rows[0] >= 0.7 and all(rows[i] < 0.7 for i in range(1, len(texts)))
    assert toxicity.fit([], []).score("any") < 0.7


def test_quality_ranks_held_out_documents(spark):
    bad = lambda: " ".join(w for w in rng.choices(WORDS, k=8) for _ in range(9))
    labelled = [(i, bad() if i % 4 == 0 else prose(rng.randint(20, 90)), int(i % 4 != 0)) for i in range(400)]
    data = spark.createDataFrame(labelled, "doc_id long, text string, quality int")
    model = quality.train(data.drop("quality"), data.select("doc_id", "quality"), "doc_id < 300")
    rows = quality.score(data, model).collect()
    assert all((r.quality_score >= quality.ACCEPTED) == bool(r.quality) for r in rows if r.doc_id >= 300)
    assert quality.score(documents(spark, ODD), model).where("quality_score BETWEEN 0 AND 1").count() == len(ODD)


def test_quality_learns_from_long_texts(spark):
    # Every bad document is longer than 20,000 characters.
    bad = lambda: " ".join(w for w in rng.choices(WORDS, k=60) for _ in range(100))
    labelled = [(i, bad() if i % 4 == 0 else prose(rng.randint(20, 9000)), int(i % 4 != 0)) for i in range(80)]
    assert all(len(text) > 20_000 for _, text, good in labelled if not good)
    data = spark.createDataFrame(labelled, "doc_id long, text string, quality int")
    model = quality.train(data.drop("quality"), data.select("doc_id", "quality"), "doc_id < 60")
    assert all((r.quality_score >= quality.ACCEPTED) == bool(r.quality) for r in quality.score(data, model).collect())


def test_quality_is_fitted_to_every_pair_of_a_good_and_a_bad_document(spark):
    bad = lambda: " ".join(w for w in rng.choices(WORDS, k=rng.randint(5, 30)) for _ in range(rng.randint(1, 3)))
    labelled = [(i, bad() if i % 3 == 0 else prose(rng.randint(5, 60)), int(i % 3 != 0 or i % 15 == 0)) for i in range(600)]
    labelled += [(600, "", 0), (601, "", 1)]
    data = spark.createDataFrame(labelled, "doc_id long, text string, quality int")
    marks = data.select("doc_id", "quality")
    more = spark.createDataFrame([(None, 0), (7, None), (602, 0), (9999, 0)], marks.schema)
    docs = data.drop("quality").union(spark.createDataFrame([(602, None), (None, "a")], "doc_id long, text string"))
    model = quality.train(docs, marks.union(marks).union(more))
    found, good = np.array([quality.features(t) for _, t, _ in labelled]), np.array([q == 1 for *_, q in labelled])
    rows, latent = model.scaled(found), model.latent(found)
    lost = 1 / (1 + np.exp(latent[good][:, None] - latent[~good]))
    slope = (lost.sum(1) @ rows[good] - lost.sum(0) @ rows[~good]) / lost.size - 1e-4 * model.weights
    assert np.abs(slope).max() < 1e-5 and np.abs(model.weights).max() > 0.1
    assert (latent < model.threshold).sum() == (~good).sum()


@pytest.mark.parametrize("values", [[3.0, 1.0, 2.0, 1e9, -1e9, 2.0 + 1e-12, 2.0], [5.0] * 4, [1.0, 2.0, 2.0, 2.0, 2.0, 3.0]])
def test_cut_leaves_the_wanted_number_of_values_below(spark, values):
    data = spark.createDataFrame([(v,) for v in values], "value double")
    possible = {sum(v < w for v in values) for w in values} | {len(values)}
    for rank in range(1, len(values)):
        at = quality.cut(data, rank)
        below = sum(v < at for v in values)
        assert below in possible and abs(below - rank) == min(abs(p - rank) for p in possible)


def test_licence_places_and_labels(spark):
    texts = ["Under the MIT License, and the mit-license! Apache\nLicense, Version 2.0", "GNU Lesser General Public License v3",
             "Licensed under CC BY-NC 4.0. SPDX-License-Identifier: BSD-3-Clause", "omit license", "GPLv3", "GNU GPL version 2", *ODD]
    rows = {r.doc_id: r for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert tuple(rows[0])[1:7] == (13, 3, 2, 8, "apache,mit", "apache,apache-2.0,mit")
    assert (rows[1].base_labels, rows[1].labels) == ("gpl", "gpl,lgpl-3.0")
    assert rows[2].labels == "bsd-3-clause,cc-by-nc-4.0" and rows[2].n_base == 0
    assert (rows[3].labels, rows[3].score, rows[3].first_word) == ("", 0.0, None)
    assert rows[5].labels == "gpl-2.0"
    assert [rows[i].n_words for i in (6, 7, 8, 9)] == [0, 0, 0, 1]


def test_licence_bodies_tags_and_joined_versions(spark):
    grant = "Permission is hereby granted, free of charge, to any person"
    files = 'obtaining a copy of this software and associated documentation files (the "Software"), to deal'
    use = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    cases = {
        f"{grant} {files} in the Software without restriction": "mit", f"{grant} {files} with the Software without restriction": "ncsa",
        f"{grant} or organization obtaining a copy of the software and": "bsl-1.0", f"{grant} obtaining a copy of the Font Software, to use": "ofl",
        "(c) A. All rights reserved. Redistribution and use in source and binary forms, with or without": "all-rights-reserved,bsd",
        f"{use}, provided that the above": "isc", f"{use}. THE SOFTWARE": "0bsd",
        "It is licensed under MIT, as ever": "mit", "licensed under the BSD 3-Clause license here": "bsd-3-clause", "licensed under MPL-2.0 or later": "mpl-2.0",
        "licensed under the Mozilla Public License, v. 2.0. See": "mpl-2.0", "the Zope Public License 2.1 applies": "zpl-2.1", "licensed under Intel patents": "",
        "GPLv3": "gpl-3.0", "is GPLv2+ code": "gpl-2.0", "is LGPLv2.1 code": "lgpl-2.1", "the GNU GPL is free": "gpl", "see the zlib license for more": "zlib", "the EPL season": "",
        **{f"/* SPDX-License-Identifier: {tag} */ int x": tag.lower() for tag in (
            "AFL-3.0", "BSL-1.0", "ZPL-2.1", "MIT-0", "MIT", "0BSD", "MPL-2.0", "EPL-2.0", "MS-PL", "LPPL-1.3c", "Apache-2.0", "GPL-2.0", "CC0-1.0", "CC-BY-SA-4.0", "Unlicense", "Python-2.0")},
    }
    rows = {r.doc_id: r.labels for r in licenses.find_licenses(documents(spark, list(cases))).collect()}
    assert {text: rows[i] for i, text in enumerate(cases)} == cases


def test_leaks_are_found_changed_or_not_and_nothing_else(spark):
    items = [prose(40), prose(30), prose(60), "two words", None, ""]
    edited = items[2].split()
    edited[30] = "changed"
    texts = [f"{prose(200)} {items[0].upper()}! {prose(100)}", items[1], f"{prose(50)} {' '.join(edited)}", prose(300), "Two words.",
             f"{prose(30)} {' '.join(items[0].split()[:15])} {prose(30)}", *ODD]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(documents(spark, texts), benchmark).collect()}
    assert set(rows) == {(0, 0), (1, 1), (2, 2), (4, 3)}
    assert rows[0, 0].similarity == 1 and rows[0, 0].first_run == 200 and 0.8 <= rows[2, 2].similarity < 1
    assert decontaminate.find_leaks(documents(spark, []), benchmark).count() == 0


def test_main_text_of_unseen_layouts_and_broken_pages(spark):
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/'>Home</a></ul></nav><div class=ad>Buy now</div>"
            "<article><h1>Head&amp;line</h1><p><b>One</b>two<br>three<p>four &lt;5</article><section id=comments><h3>Said</h3><p>first!</p></section><footer>end</footer>")
    pages = [page, None, "", "<p", "<article><h1>All</h1><p>Alone.</article>"]
    df = spark.createDataFrame([(i, None, h, "x") for i, h in enumerate(pages)], "page_id long, url string, html string, text string")
    rows = {r.page_id: r.text for r in main_text.extract(df).collect()}
    assert rows[0] == "Head&line Onetwo three four <5" and rows[1] == rows[2] == "" and rows[4] == "All Alone."
    held_out = [main_text.Page(main_text.labelled_page(random.Random(i))) for i in range(100, 200)]
    content, _ = main_text.trained().marginals(*main_text.trained().nodes(held_out))
    assert ((content >= 0.5) == np.concatenate([p.labels for p in held_out])).mean() > 0.95


def test_main_text_of_pages_with_script_loaders_odd_sections_and_long_references():
    article = "<article><h1>All</h1><p>Alone.</article>"
    pages = [f'<html><head><script data-main="scripts/main" src="require.js"></script></head><body data-main="app">{article}', f"<![foo]>{article}", f"<![ x>{article}<![",
             f"<![if !IE]>{article}<![endif]>", f"<article><h1>All</h1><p>Alone.&#{'0' * 5000}65; &#{'9' * 5000};</article>"]
    assert main_text.main_texts(pages, main_text.trained()) == ["All Alone."] * 4 + ["All Alone.A \ufffd"]


def test_main_text_beside_comments_and_what_only_looks_like_them():
    article = "<article><h1>All</h1><p>Alone.</article>"
    before = ['<script>if(s.indexOf("<!--")>0)x()</script>', "<!-->", "<!--->", "<!-- a --!>", "<!-- <p>no</p> -- > -->", "<title>The <!-- mark</title>", "<style>/* <!-- */</style>",
              "<noscript><!-- </noscript>", '<div title="<!--"></div>', "<script><!--\nwrite('<script src=x></script>no'); //--></script>", '<script>s = "<!--<script>"</script>']
    pages = [f"{b}{article}{end}" for b in before for end in ("", "<!-- end -->", "<!-- end <p>no", "<script>no")]
    assert main_text.main_texts(pages, main_text.trained()) == ["All Alone."] * len(pages)
    assert main_text.main_texts(["<article><p>One <textarea>a &lt; <!-- b</textarea> two</article>"], main_text.trained()) == ["One a < <!-- b two"]


def test_main_text_of_pages_that_leave_their_head_open():
    head = "<head>\n<meta charset=utf-8><title>t</title><link href=x><style>p {}</style><noscript><p>no</noscript>\n"
    article = "<article><h1>All</h1><p>Alone.</article>"
    pages = [f"{html}{head}{body}{article}" for html in ("", "<html>") for body in ("", "<body>", "</head>", "</head><body>", "<img src=x>")]
    assert main_text.main_texts(pages, main_text.trained()) == ["All Alone."] * len(pages)
    shown = ["".join(text for block, text in main_text.Page(head + body).pieces if block >= 0).strip() for body in ("Only text", "<b>Only</b> text")]
    assert shown == ["Only text"] * 2


@pytest.mark.parametrize("range_bytes", [warc.RANGE_BYTES, 1000])
def test_archives_round_trip_in_any_ranges(spark, range_bytes):
    noise = "".join(map(chr, rng.choices(range(32, 0x2000), k=3000)))
    htmls = [None, "", "<p>a", noise, noise, "\x1f\x8b\x08 WARC/1.1\r\n\r\n", *(prose(rng.randint(1, 900)) for _ in range(40)), "<p>a"]
    pages = spark.createDataFrame([(i, None if i % 5 else f"http://a.example/{i} x", h) for i, h in enumerate(htmls)], "page_id long, url string, html string")
    archives = warc.write_archives(warc.revisits(pages), new_run_dir(spark, "warc-test"))
    rows = sorted(warc.read_archives(archives, range_bytes=range_bytes).collect())
    payloads = [(h or "").encode() for h in htmls]
    last = {p: i for i, p in enumerate(payloads)}
    assert [r.page_id for r in rows] == list(range(len(htmls)))
    for r, p in zip(rows, payloads):
        first = last[p] == r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first else ("revisit", last[p]))
        assert (bytes(r.payload) if first else r.payload) == (p if first else None)
    assert warc.round_trip(pages.where("false"), new_run_dir(spark, "warc-test")).count() == 0
    assert warc.revisits(pages, least_bytes=1).where(F.col("refers_to").isNotNull() & (F.coalesce("html", F.lit("")) == "")).count() == 0


def test_pipeline_stages_take_effect(spark, tmp_path):
    import corpus_pipeline

    item = prose(40)
    toxic = lambda: f"{prose(30)} zuqxl{rng.choice(WORDS)} {prose(30)}"
    texts = [toxic() if i % 3 == 0 else prose(60) for i in range(300)] + [prose(50), f"{prose(9)} {item}", "write to someone@example.org", None]
    texts.append(texts[300])
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept == {i for i in range(300) if i % 3} | {300, 302, 303}
    assert re.search(r"\[EMAIL\]", corpus_pipeline.redact(spark, docs, "").where("doc_id = 302").first().text)
