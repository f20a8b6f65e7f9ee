"""License mentions in documents, found by ordered signature rules.

A rule is a regular expression with a label, a keyword and a priority. Every match of a rule
holds its keyword from the start of a word on, so only documents with a keyword are searched,
each for the rules whose keyword it holds. Where detections overlap, one that lies inside a
detection of higher priority gives way, so that "GNU General Public License version 3" counts
as `gpl-3.0` and not also as a bare `gpl`. Four well-known phrases are counted apart, wherever
they stand. Everything is a column expression.

Patterns are matched on the folded text: its lower-case words with one space around each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# ASCII characters other than letters and digits, one by one, which Java matches fastest.
_SEPARATORS = "".join(f"\\x{c:02x}" for c in range(128) if not chr(c).isalnum())
_VERSION = "(?: version)? ?v?"
# Families of licenses in order of priority: label, keyword, pattern, versions.
FAMILIES = [
    ("lgpl", "general public license", "gnu (?:lesser|library) general public license", ["2.0", "2.1", "3.0"]),
    ("agpl", "affero general", "gnu affero general public license", ["1.0", "3.0"]),
    ("gfdl", "free documentation", "gnu free documentation license", ["1.1", "1.2", "1.3"]),
    ("gpl", "gnu general", "gnu general public license", ["1.0", "2.0", "3.0"]),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", ["2.0", "2.1", "3.0"]),
    ("agpl", "agpl", "(?:gnu )?agpl", ["1.0", "3.0"]),
    ("gpl", "gpl", "(?:gnu )?gpl", ["1.0", "2.0", "3.0"]),
    ("apache", "apache", "apache (?:software )?license", ["1.0", "1.1", "2.0"]),
    ("mpl", "mozilla", "mozilla public license", ["1.0", "1.1", "2.0"]),
    ("mpl", "mpl", "mpl", ["1.0", "1.1", "2.0"]),
    ("epl", "eclipse", "eclipse public license", ["1.0", "2.0"]),
    ("cddl", "common development", "common development and distribution license", ["1.0", "1.1"]),
    ("cddl", "cddl", "cddl", ["1.0", "1.1"]),
    ("cpl", "common public", "common public license", ["1.0"]),
    ("eupl", "european union", "european union public licen[cs]e", ["1.0", "1.1", "1.2"]),
    ("artistic license", "artistic", "artistic license", ["1.0", "2.0"]),
    ("afl", "academic free", "academic free license", ["1.1", "1.2", "2.0", "2.1", "3.0"]),
    ("osl", "open software", "open software license", ["1.0", "1.1", "2.0", "2.1", "3.0"]),
    ("bsl", "boost software", "boost software license", ["1.0"]),
    ("busl", "business source", "business source license", ["1.0", "1.1"]),
    ("odbl", "open database", "open database license", ["1.0"]),
    ("ofl", "font license", "(?:sil )?open font license", ["1.0", "1.1"]),
    ("python", "python software", "python software foundation license", ["2.0"]),
    ("php", "php", "php license", ["3.0", "3.01"]),
    ("zpl", "zope", "zope public license", ["1.1", "2.0", "2.1"]),
    ("lppl", "latex", "latex project public license", ["1.0", "1.1", "1.2", "1.3"]),
    ("ms-pl", "microsoft", "microsoft public license", []),
    ("ms-rl", "microsoft", "microsoft reciprocal license", []),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd)(?: license)?", []),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd)(?: license)?", []),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|four clause bsd|original bsd)(?: license)?", []),
    ("bsd", "bsd", "bsd (?:style )?license", []),
    ("isc", "isc", "isc license", []),
    ("zlib", "zlib", "zlib (?:libpng )?license", []),
    ("mit", "license", "(?:mit|expat|x11) (?:style )?license", []),
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy", []),
    ("bsd", "redistribution and", "redistribution and use in source and binary forms with or without modification", []),
    ("isc", "permission to use", "permission to use copy modify and or distribute this software for any purpose", []),
    ("unlicense", "unencumbered", "free and unencumbered software released into the public domain", []),
    ("wtfpl", "wtfpl", "wtfpl", []),
    ("public-domain", "public domain", "(?:released into|dedicated to|in) the public domain", []),
    ("proprietary", "rights reserved", "all rights reserved", []),
]
# Creative Commons licenses: what is attached to "by", in short and in full.
CREATIVE_COMMONS = {
    "cc-by-nc-nd": ("nc nd", "non ?commercial no ?deriv(?:s|atives|ative works)"),
    "cc-by-nc-sa": ("nc sa", "non ?commercial share ?alike"),
    "cc-by-nc": ("nc", "non ?commercial"),
    "cc-by-nd": ("nd", "no ?deriv(?:s|atives|ative works)"),
    "cc-by-sa": ("sa", "share ?alike"),
    "cc-by": ("", ""),
}
CREATIVE_COMMONS_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]


def signature_rules() -> list[tuple[str, str, str, float]]:
    """All rules, highest priority first: label, keyword, pattern, and how sure it is. A rule
    with a version stands before the one for any version of its license."""
    exact, open_ended = [], []

    def add(label, keyword, pattern, versions):
        for version in versions:
            number = version.replace(".", " ")
            if version.endswith(".0"):
                number = f"(?:{number}|{version[:-2]}(?! \\d))"
            exact.append((f"{label}-{version}-or-later", keyword,
                          f"{pattern}{_VERSION}{number} or (?:any )?later", 1.0))
            exact.append((f"{label}-{version}", keyword, f"{pattern}{_VERSION}{number}", 1.0))
        open_ended.append((label, keyword, pattern, 0.9))

    for label, (short, full) in CREATIVE_COMMONS.items():
        add(label, "cc by", f"cc by {short}".strip(), CREATIVE_COMMONS_VERSIONS)
        add(label, "creative commons", f"creative commons attribution {full}".strip(), CREATIVE_COMMONS_VERSIONS)
    add("cc0", "cc0", "cc0", ["1.0"])
    for family in FAMILIES:
        add(*family)
    exact.sort(key=lambda rule: not rule[0].endswith("-or-later"))
    return exact + open_ended


def fold(text: Column) -> Column:
    """The text's lower-case words, each with a space of its own on both sides and one space
    more around it all, so that neighbouring phrases share none."""
    padded = F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" "))
    return F.regexp_replace(padded, f"[{_SEPARATORS}]+", "  ")


def may_mention(folded: Column) -> Column:
    """Whether a folded text holds the keyword of any rule."""
    words = {f" {keyword.replace(' ', '  ')}" for _, keyword, _, _ in signature_rules()}
    needed = sorted(w for w in words if not any(other in w for other in words - {w}))
    return reduce(lambda a, b: a | b, (F.contains(folded, F.lit(word)) for word in needed))


def count_words(folded: Column) -> Column:
    """Words of a folded text, or of what stands before or after a phrase in it."""
    spaces = F.octet_length(folded) - F.octet_length(F.replace(folded, F.lit(" "), F.lit("")))
    return F.floor((spaces - 1) / 2)


def _detections(text: Column) -> Column:
    """Every match of the rules whose keyword occurs: `start`, `end`, `rank`, `label`, `sure`."""
    by_keyword: dict[str, list[Column]] = {}
    for rank, (label, keyword, pattern, sure) in enumerate(signature_rules()):
        by_keyword.setdefault(keyword, []).append(F.struct(
            F.lit(rank).alias("rank"), F.lit(label).alias("label"),
            F.lit(f"(?<= )(?:{pattern})(?= )").alias("pattern"), F.lit(sure).alias("sure")))
    keywords = F.array(*(F.struct(F.lit(f" {keyword}").alias("keyword"), F.array(*rules).alias("rules"))
                         for keyword, rules in by_keyword.items()))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add_span(done, pair):
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    def matches(rule):
        hits = F.regexp_extract_all(text, rule["pattern"], F.lit(0))
        gaps = F.slice(F.split(text, rule["pattern"], -1), F.lit(1), F.size(hits))
        pairs = F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
        spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")),
                            add_span, lambda done: done["spans"])
        return F.transform(spans, lambda span: F.struct(
            span["start"].alias("start"), span["end"].alias("end"), rule["rank"].alias("rank"),
            rule["label"].alias("label"), rule["sure"].alias("sure")))

    near = F.filter(keywords, lambda k: F.contains(text, k["keyword"]))
    return F.flatten(F.transform(F.flatten(F.transform(near, lambda k: k["rules"])), matches))


def _unsuppressed(found: Column, stretches: Column, width: Column) -> Column:
    """Detections that do not lie inside one of higher priority.

    A detection is compared only with those that reach into the stretch of `width` characters
    where it starts, so that a very long text full of licenses does not compare all with all."""
    near = F.transform(F.sequence(F.lit(1).cast("long"), stretches), lambda n: F.filter(
        found, lambda x: (x["start"] < n * width) & (x["end"] > (n - 1) * width)))
    return F.flatten(F.transform(near, lambda group, n: F.filter(group, lambda x: (
        x["start"] >= n * width) & ~F.exists(group, lambda y: (
            (y["rank"] < x["rank"]) & (y["start"] <= x["start"]) & (y["end"] >= x["end"]))))))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its license mentions.

    `detections` holds the rules' matches after suppression, with character spans in the
    text folded to single spaces. `n_base` counts the places of the four PHRASES,
    `first_word` and `last_word` are their smallest and largest start (words from 0, NULL
    without any) and `base_labels` their labels; `labels` adds those of the detections.
    `score` says how sure the surest mention is, 0 without one.

    A null text is an empty one and has no words. Repeated rows are scanned alike; an empty
    table gives an empty result; other columns are not read, whatever their names.
    """
    folded = docs.select(F.col(id_col).alias("id"), fold(F.col(text_col)).alias("folded"))
    text, counts, firsts, lasts, labels = F.col("folded"), [], [], [], []
    n_words = count_words(text)
    for phrase, label in PHRASES.items():
        spaced = f" {phrase.replace(' ', '  ')} "
        there = F.contains(text, F.lit(spaced))
        rest = F.octet_length(F.replace(text, F.lit(spaced), F.lit("")))
        counts.append(F.when(there, (F.octet_length(text) - rest) / len(spaced)).otherwise(0))
        firsts.append(F.when(there, count_words(F.substring_index(text, spaced, 1))))
        lasts.append(F.when(there, n_words - len(phrase.split())
                            - count_words(F.substring_index(text, spaced, -1))))
        labels.append(F.when(there, F.lit(label)))
    none = "array<struct<start:int,end:int,rank:int,label:string,sure:double>>"
    found = folded.select(
        "id", n_words.alias("n_words"), reduce(lambda a, b: a + b, counts).cast("long").alias("n_base"),
        F.least(*firsts).alias("first_word"), F.greatest(*lasts).alias("last_word"),
        F.array_compact(F.array(*labels)).alias("base"),
        F.when(may_mention(text), F.replace(text, F.lit("  "), F.lit(" "))).alias("plain"))
    found = found.withColumn("found", F.when(F.col("plain").isNotNull(), _detections(F.col("plain")))
                             .otherwise(F.array().cast(none)))
    # About as many stretches as each then has detections. Columns of their own are computed once.
    cut = found.withColumn("stretches", F.greatest(F.ceil(F.sqrt(F.size("found"))), F.lit(1)))
    cut = cut.withColumn("width", F.ceil(F.coalesce(F.length("plain"), F.lit(0)) / F.col("stretches")) + 1)
    kept = cut.withColumn("detections", _unsuppressed(F.col("found"), F.col("stretches"), F.col("width")))
    surest = F.array_max(F.transform("detections", lambda x: x["sure"]))

    def join(names):
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    return kept.select(
        F.col("id").alias(id_col), "n_words", "n_base", "first_word", "last_word",
        join(F.col("base")).alias("base_labels"),
        join(F.concat("base", F.transform("detections", lambda x: x["label"]))).alias("labels"),
        F.greatest(F.coalesce(surest, F.lit(0.0)), F.when(F.size("base") > 0, 0.8).otherwise(0.0)).alias("score"),
        "detections")
