"""Find the licences that texts name, by ordered signature rules, in native expressions.

A rule is anchored on a keyword and has one pattern for the words before it and one for
those after it. Only texts that hold a keyword are looked at closely, and there only the
rules of the keywords found. Where detections overlap, the longer one suppresses what it
contains, and the one of better priority wins otherwise.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A signature; patterns see lower-case words separated by single blanks."""

    keyword: str
    before: str
    after: str
    label: str
    priority: int  # 1: identifier, 2: name with version or the licence's own words, 3: name, 4: informal mention


# Phrases that always count: the words before "license", and the label.
BASE_PHRASES = {"mit": "mit", "apache": "apache", "general public": "gpl"}
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NEAR_WORDS = 18

# SPDX id in lower case without its version, words before "license" or "licence", and the versions that exist.
# Families without an id of their own, such as bsd, have their usual name.
NAMES = [
    ("afl", "academic free", "1.1 1.2 2.0 2.1 3.0"), ("apache", "apache(?: software)?", "1.0 1.1 2.0"),
    ("apsl", "apple public source", "1.0 1.1 1.2 2.0"), ("artistic", "(?:perl )?artistic", "1.0 2.0"),
    ("beerware", "beer ?ware", ""), ("blueoak", "blue oak model", "1.0.0"), ("bsl", "boost(?: software)?", "1.0"),
    ("bsd", "bsd(?: style)?", ""), ("bsd-2-clause", "bsd 2 clause|simplified bsd|freebsd|2 clause bsd", ""),
    ("bsd-3-clause", "bsd 3 clause|new bsd|modified bsd|revised bsd|3 clause bsd|eclipse distribution", ""),
    ("bsd-4-clause", "bsd 4 clause|original bsd|4 clause bsd", ""), ("0bsd", "zero clause bsd|bsd zero clause|0bsd", ""), ("busl", "business source", "1.1"),
    ("cddl", "common development and distribution", "1.0 1.1"), ("cecill", "cecill(?: free software)?", "1.0 1.1 2.0 2.1"),
    ("cpl", "common public", "1.0"), ("curl", "curl", ""), ("ecl", "educational community", "1.0 2.0"),
    ("epl", "eclipse public|epl", "1.0 2.0"), ("eupl", "european union public", "1.0 1.1 1.2"), ("ftl", "freetype(?: project)?", ""),
    ("gfdl", "(?:gnu )?free documentation", "1.1 1.2 1.3"), ("gpl", "(?:gnu )?general public", "1.0 2.0 3.0"),
    ("agpl", "(?:gnu )?affero general public", "1.0 3.0"), ("lgpl", "(?:gnu )?(?:lesser|library) general public", "2.0 2.1 3.0"),
    ("hpnd", "historical permission notice and disclaimer", ""), ("ipl", "ibm public", "1.0"),
    ("imagemagick", "imagemagick", ""), ("intel", "intel open source", ""), ("isc", "isc", ""), ("json", "json", ""),
    ("lppl", "latex project public", "1.0 1.1 1.2 1.3a 1.3c"), ("libpng", "(?:lib)?png", "2.0"), ("mit", "(?:the )?mit", ""),
    ("mit-0", "mit no attribution|mit 0", ""), ("mpl", "mozilla public|mpl", "1.0 1.1 2.0"), ("ms-pl", "microsoft public", ""),
    ("ms-rl", "microsoft reciprocal", ""), ("mulanpsl", "mulan permissive software", "1.0 2.0"), ("ncsa", "(?:university of illinois )?ncsa(?: open source)?", ""),
    ("npl", "netscape public", "1.0 1.1"), ("odbl", "(?:open data commons )?open database", "1.0"), ("odc-by", "open data commons attribution", "1.0"),
    ("ofl", "(?:sil )?open font", "1.0 1.1"), ("oldap", "openldap public", "2.7 2.8"), ("osl", "open software", "1.0 1.1 2.0 2.1 3.0"),
    ("openssl", "openssl", ""), ("php", "php", "3.0 3.01"), ("postgresql", "postgresql", ""), ("psf", "python software foundation", "2.0"), ("python", "python", "2.0"),
    ("qpl", "q public", "1.0"), ("ruby", "ruby", ""), ("sleepycat", "sleepycat", ""), ("sspl", "server side public", "1.0"),
    ("upl", "universal permissive", "1.0"), ("vim", "vim", ""), ("w3c", "w3c(?: software)?(?: notice and)?", ""),
    ("wtfpl", "do what the fuck you want to public", ""), ("x11", "x11", ""), ("zlib", "zlib(?: libpng)?", ""), ("zpl", "zope public", "1.1 2.0 2.1"),
]
# Names of products and companies, which mean a licence only beside that word.
PRODUCTS = {"curl", "imagemagick", "intel", "json", "openssl", "php", "postgresql", "python", "ruby", "vim", "w3c"}
# Short names that stand for a licence without the word; those of sports leagues do so only with a version.
SHORT_NAMES = {"gpl": "1.0 2.0 3.0", "lgpl": "2.0 2.1 3.0", "agpl": "1.0 3.0", "mpl": "1.0 1.1 2.0", "epl": "1.0 2.0", "cddl": "1.0 1.1",
               "eupl": "1.0 1.1 1.2", "wtfpl": "", "unlicense": ""}
LEAGUES = {"mpl", "epl"}
# Sentences of the licences themselves, which often stand without a name. The longer ones tell apart what begins alike.
GRANT = "permission is hereby granted free of charge to any person"
USE = "permission to use copy modify and(?: or)? distribute this software"
BODIES = [
    ("granted", "permission is hereby", "free of charge(?: to any person)?", "mit"),
    ("obtaining", GRANT, "a copy(?: of this software)?(?: and associated documentation files)?", "mit"),
    ("obtaining", GRANT, "a copy of this software and associated documentation files the software to deal with", "ncsa"),
    ("obtaining", GRANT, "a copy of the font software", "ofl"), ("obtaining", f"{GRANT} or organization", "a copy of the software", "bsl-1.0"),
    ("redistribution", "", "and use(?: of this software)? in source (?:and |or )+binary forms?", "bsd"),
    ("fee", f"{USE} for any purpose with or without", "is hereby granted provided", "isc"), ("fee", f"{USE} for any purpose with or without", "is hereby granted", "0bsd"),
    ("fee", f"{USE} and its documentation for any purpose and without", "is hereby granted", "hpnd"),
    ("misrepresented", "the origin of this software must not be", "", "zlib"), ("unencumbered", "free and", "software released into the public domain", "unlicense"),
]
# Creative Commons variants: label, words, initials.
COMMONS = [("by", "attribution", "by"), ("by-sa", "attribution share ?alike", "by sa"), ("by-nd", "attribution no ?deriv(?:ative)?s?(?: works)?", "by nd"),
           ("by-nc", "attribution non ?commercial", "by nc"), ("by-nc-sa", "attribution non ?commercial share ?alike", "by nc sa"),
           ("by-nc-nd", "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?", "by nc nd")]


def rules() -> list[Rule]:
    """All signatures, the more specific ones first."""
    words = lambda version: version.replace(".", " ")
    number = lambda v: "(?:version |v ?)?" + (words(v).removesuffix(" 0") + "(?: 0)?" if v.endswith(".0") else words(v))
    under = "under (?:the )?(?:terms of )?(?:the )?"
    out = [Rule(*body[:3], body[3], 2) for body in BODIES]
    for label, name, versions in NAMES:
        tag = label.replace("-", " ")
        either = f"(?:{name}|{tag})"
        for v in versions.split():
            out += [Rule("license", either, f"(?:as published by the free software foundation )?(?:either )?{number(v)}", f"{label}-{v}", 2),
                    Rule("license", f"{either} {number(v)}", "", f"{label}-{v}", 2),
                    Rule("licensed", "", f"{under}{either}(?: licen[sc]e)? {number(v)}", f"{label}-{v}", 2),
                    Rule("identifier", "spdx license", f"{tag} {words(v)}", f"{label}-{v}", 1)]
        out += [Rule("license", either, "", label, 3), Rule("identifier", "spdx license", tag, label, 1)]
        if label not in PRODUCTS:
            out.append(Rule("licensed", "", f"{under}{either}", label, 3))
    for short, versions in SHORT_NAMES.items():
        for v in versions.split():
            major, minor = v.split(".")
            out.append(Rule(short, "(?:gnu)?", number(v), f"{short}-{v}", 2))
            out += [Rule(f"{short}{mark}{major}", "(?:gnu)?", "(?:0)?" if minor == "0" else minor, f"{short}-{v}", 2) for mark in ("", "v")]
        if short not in LEAGUES:
            out.append(Rule(short, "(?:gnu)?", "", short, 4))
    for label, name, initials in COMMONS:
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            out.append(Rule("cc", "", f"{initials} {words(v)}", f"cc-{label}-{v}", 2))
            out.append(Rule("commons", "creative", f"{name} {words(v)}", f"cc-{label}-{v}", 2))
        out.append(Rule("cc", "", initials, f"cc-{label}", 3))
        out.append(Rule("commons", "creative", name, f"cc-{label}", 3))
    out += [Rule("cc0", "", "1 0", "cc0-1.0", 2), Rule("cc0", "", "", "cc0", 3), Rule("domain", "(?:in|into|to) the public", "", "public-domain", 4),
            Rule("reserved", "all rights", "", "all-rights-reserved", 4), Rule("commons", "creative", "zero", "cc0", 3)]
    return out


def _count(words: Column) -> Column:
    """Number of words in text that has one blank between them."""
    return F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1).cast("long")


def find_licenses(docs: DataFrame, signatures: list[Rule] | None = None) -> DataFrame:
    """Licences named or quoted in every whole text of docs(doc_id, text).

    Returns doc_id; n_words; n_base, first_word and last_word: how often the base phrases
    stand there and their smallest and greatest start (words from 0, null without one);
    base_labels; labels (those and the rules', distinct, sorted, comma-joined); and score,
    0 without a licence and else the greater the more exact the best detection. Null and
    empty texts have no words. Each row is judged alone: repeated rows repeat, and other
    columns are ignored.
    """
    signatures = rules() if signatures is None else signatures
    keywords = sorted({r.keyword for r in signatures} | {"license"})
    table = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in (
        ("keyword", r.keyword), ("before", rf"(?:^| )({r.before})$"), ("after", rf"^({r.after})(?:(?<![^ ])|(?= )|$)"),
        ("label", r.label), ("priority", r.priority), ("bare", re.fullmatch(r.before, "") is not None)))) for r in signatures))

    plain = docs.select("doc_id", F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), BETWEEN_WORDS, " ")).alias("plain"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    mentions = F.col("plain").rlike(rf"(?i)(?:^| )(?:{'|'.join(keywords)}|licence)(?: |$)")
    plain = plain.select("doc_id", _count(F.col("plain")).alias("n_words"),
                         F.when(mentions, F.split(F.translate("plain", upper, upper.lower()), " ")).alias("words"))

    words = F.col("words")
    word = lambda i: F.get(words, i)
    positions = F.sequence(F.lit(0), F.size(words) - 1)

    def places(phrase: str, label: str) -> Column:
        """(at, label) wherever the phrase stands before "license"."""
        back = phrase.split()[::-1]
        ends = F.filter(positions, lambda i: reduce(and_, (word(i - k) == w for k, w in enumerate(["license", *back]))))
        return F.transform(ends, lambda i: F.struct((i - len(back)).cast("long").alias("at"), F.lit(label).alias("label")))

    base = F.flatten(F.array(*(places(phrase, label) for phrase, label in BASE_PHRASES.items())))

    def detections(i: Column) -> Column:
        """(start, minus end, priority, label) of the rules that match around word i."""
        joined = lambda start, n: F.concat_ws(" ", F.slice(words, start, n))
        before = joined(F.greatest(i - NEAR_WORDS + 1, F.lit(1)), F.least(i, F.lit(NEAR_WORDS)))
        after = joined(i + 2, F.lit(NEAR_WORDS))
        key = F.when(word(i) == "licence", "license").otherwise(word(i))
        hits = F.filter(table, lambda r: (r.keyword == key) & (r.bare | F.regexp(before, r.before)) & F.regexp(after, r.after))
        return F.transform(hits, lambda r: F.struct(
            (i - _count(F.call_function("regexp_extract", before, r.before, F.lit(1)))).alias("start"),
            (-i - _count(F.call_function("regexp_extract", after, r.after, F.lit(1)))).alias("end"), r.priority.alias("priority"), r.label.alias("label")))

    anchors = F.filter(positions, lambda i: word(i).isin(*keywords, "licence"))
    found = F.array_sort(F.flatten(F.transform(anchors, detections)))
    none = F.array().cast("array<string>")
    nothing = F.struct(F.lit(-1).cast("long").alias("reach"), F.lit(9).alias("priority"), F.lit("").alias("label"))
    start = F.struct(nothing.alias("last"), F.lit(9).alias("best"), none.alias("labels"))

    def settled(kept: Column) -> Column:
        """The state with its last detection among the labels."""
        return F.struct(nothing.alias("last"), F.least(kept.best, kept["last"].priority).alias("best"),
                        F.when(kept["last"].priority == 9, kept.labels).otherwise(F.array_union(kept.labels, F.array(kept["last"].label))).alias("labels"))

    def resolve(kept: Column, hit: Column) -> Column:
        """Drop what lies inside the last detection; of two that overlap, keep the one of better priority."""
        last, own = kept["last"], F.struct((-hit.end).alias("reach"), hit.priority.alias("priority"), hit.label.alias("label"))
        apart, loses = hit.start > last.reach, (-hit.end <= last.reach) | (hit.priority >= last.priority)
        before = settled(kept)
        return (F.when(apart, F.struct(own.alias("last"), before.best.alias("best"), before.labels.alias("labels")))
                .when(loses, kept).otherwise(F.struct(own.alias("last"), kept.best.alias("best"), kept.labels.alias("labels"))))

    out = plain.select("doc_id", "n_words", F.when(words.isNotNull(), base).alias("base"),
                       F.when(words.isNotNull(), F.aggregate(found, start, resolve, settled)).alias("found"))
    places = F.col("base.at")
    base_labels = F.coalesce(F.array_distinct("base.label"), none)
    best = F.least(F.coalesce("found.best", F.lit(9)), F.when(F.size("base") > 0, 3).otherwise(9))
    return out.select(
        "doc_id", "n_words", F.coalesce(F.greatest(F.size("base"), F.lit(0)), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, F.coalesce("found.labels", none))), ",").alias("labels"),
        F.when(best == 9, 0.0).otherwise(1.1 - best / 10).alias("score"))

