"""Spelling variants, source divergence and the quality classifier against brute-force versions or
held-out accuracy, on small made-up rows with nulls, repeated rows, ties and clashing columns."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pagesync.llm import divergence, quality_model, spelling

SCHEMA = "doc_id long, text string, lang string, source string, n string, place long, word string"


def documents(table, rows, name="docs"):
    return table([(i, text, lang, source, "x", 5, "y") for i, (text, lang, source) in enumerate(rows)], SCHEMA, name)


def low(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


# ------------------------------------------------------------------ spelling variants


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def variants(texts):
    """word, form, root, n, n_near, form_n by comparing every two words."""
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", low(t)) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def misspelled_texts():
    """Made-up words of few letters, so that many are one letter apart, with chains of variants."""
    pick = random.Random(5)
    words = ["".join(pick.choice("abé") for _ in range(pick.randint(4, 9))) for _ in range(400)]
    texts = [" ".join(pick.choices(words, k=60)) for _ in range(80)]
    chain = ["aaaaab", "aaaabb", "aaabbb", "aabbbb"]
    texts += [" ".join([w] * 40 * 3 ** i) for i, w in enumerate(chain)]
    return [*texts, *texts[:3], None, "", "Straße STRASSE straßen 123", "x" * 3000 + " " + "x" * 3001, *["Ünder ünder"] * 3]


@pytest.mark.parametrize("letters", [200_000, 300])
def test_spelling_variants_equal_comparing_all_words(table, monkeypatch, letters):
    # Small shares also cut frequent halves into parts.
    monkeypatch.setattr(spelling, "INDEX_LETTERS", letters)
    texts = misspelled_texts()
    got = spelling.spelling_variants(documents(table, [(t, "l", "s") for t in texts]))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == variants(texts)


def test_no_words_give_no_variants(table):
    assert spelling.spelling_variants(documents(table, [])).count() == 0
    assert spelling.spelling_variants(documents(table, [(None, "l", "s"), ("one two", "l", "s")], "few")).count() == 0


# ------------------------------------------------------------------ source divergence


def compared(rows, least, most):
    """The audit, term by term, in whole numbers of any size."""
    uses, found = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low(text))
        uses[lang or "", source or ""].update(terms)
        found[lang or ""].update(set(terms))
    out = set()
    for lang in {k for k, _ in uses}:
        kept = [t for t, n in found[lang].items() if n >= least]
        sources = {s: c for (k, s), c in uses.items() if k == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 5) // total for t in kept}

        usual, by_source = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for s, mine in by_source.items():
            pairs = [(sum(abs(mine[t] - other[t]) for t in kept), o) for o, other in by_source.items() if o != s]
            terms = [(mine[t] - usual[t], t) for t in kept if sources[s][t] and mine[t] > usual[t]]
            for part, items, last in (("pair", pairs, None), ("term", terms, most)):
                ordered = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:last]
                out |= {(lang, s, part, item, value, i) for i, (value, item) in enumerate(ordered, 1)}
    return out


def sourced_texts():
    pick = random.Random(3)
    words = ["".join(pick.choice("abcéü") for _ in range(pick.randint(1, 5))) for _ in range(150)]
    rows = [(" ".join(pick.choices(words, k=30)), pick.choice(["en", "de", None]), pick.choice(["s1", "s2", "S3", "é", None]))
            for _ in range(200)]
    return [*rows, *rows[:5], (None, "en", "silent"), ("a b", "rare", "s1"), ("c", "rare", "s2"), ("中文 😀 A1b2", "en", "s1")]


def test_source_divergence_equals_comparing_term_by_term(table, monkeypatch):
    rows = sourced_texts()
    want = compared(rows, 8, 20)
    docs = documents(table, rows)
    got = divergence.source_divergence(docs, least_documents=8, most_terms=20)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    # Several transducers, pieces of a text, runs of terms and tiles of sources change nothing.
    monkeypatch.setattr(divergence, "VOCABULARY_BYTES", 200)
    monkeypatch.setattr(divergence, "PIECE_BYTES", 50)
    monkeypatch.setattr(divergence, "TERMS_COMPARED", 16)
    monkeypatch.setattr(divergence, "SOURCES_COMPARED", 2)
    again = divergence.source_divergence(docs, least_documents=8, most_terms=20)
    assert {tuple(r) for r in again.collect()} == want


def test_no_documents_have_no_divergence(table):
    assert divergence.source_divergence(documents(table, [])).count() == 0


def test_transducer_gives_places_and_merges_equal_endings():
    terms = sorted((lang, word.encode()) for lang in ("a", "b") for word in ("hoping", "hopping", "roping", "rope", "é"))
    built = divergence.Transducer(terms, first=7)
    text = b" hoping ropin rope \xc3\xa9 ropes x "
    spans = [m.span() for m in re.finditer(rb"[^ ]+", text)]
    starts, ends = np.array(spans).T
    word, place = built.places(np.frombuffer(text, np.uint8), starts, ends, np.ones(len(starts), np.int64), ["zz", "b"])
    assert {text[starts[w]:ends[w]]: p for w, p in zip(word, place)} == {
        t: i for i, (lang, t) in enumerate(terms, 7) if lang == "b" and t in text.split()}
    assert len(built.final) < sum(len(t) for _, t in terms) / 2


# ------------------------------------------------------------------ quality classifier


def test_quality_model_tells_held_out_texts_apart(table):
    pick = random.Random(9)
    words = ["".join(pick.choice("abcdefg") for _ in range(4)) for _ in range(300)]

    def text(good):
        chosen = pick.choices(words, k=pick.randint(30, 80))
        return " ".join(chosen) if good else " | ".join(chosen) if pick.random() < .5 else " ".join([chosen[0]] * 50)

    labels = [i % 3 and 1 for i in range(600)]
    texts = [text(label) for label in labels] + [None, "", "?!"]
    docs = documents(table, [(t, "l", "s") for t in texts])
    marked = table([*((i, int(y)) for i, y in enumerate(labels) if i < 400), (None, 1), (3, None), (9_999, 1)],
                   "doc_id long, quality int", "labels")
    weights = quality_model.train(docs, marked, "quality")
    score = {r.doc_id: r.score for r in quality_model.score_texts(docs, weights).collect()}
    assert len(score) == 603 and all(0 <= s <= 1 for s in score.values())
    assert np.mean([(score[i] >= .5) == bool(labels[i]) for i in range(400, 600)]) > .97
    assert score[600] == score[601]
    assert np.array_equal(weights, quality_model.train(docs, marked, "quality"))


def test_quality_model_without_examples_is_undecided(table):
    docs = documents(table, [("a b", "l", "s")])
    weights = quality_model.train(docs, table([], "doc_id long, quality int", "none"), "quality")
    assert [r.score for r in quality_model.score_texts(docs, weights).collect()] == [.5]


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = " ".join(random.Random(2).choices(["one", "two", "two,", "Three!"], k=500)).encode()
    whole = quality_model.text_vector(text)
    monkeypatch.setattr(quality_model, "PIECE_BYTES", 40)
    for a, b in zip(whole, quality_model.text_vector(text)):
        assert np.allclose(a, b)
