"""Spelling groups, repeated passages and collocations against plain Python on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from stratus.llm import passages, phrases, spelling
from tests.llm.documents import frame, odd_rows, prose


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(seed: int) -> list[str]:
    """Words close to each other, with doubled letters, accents and several lengths."""
    draw = random.Random(seed)
    words = {"".join(draw.choice("aabée") for _ in range(draw.randrange(4, 9))) for _ in range(250)}
    return [w for w in sorted(words) for _ in range(draw.choice((1, 2, 3, 4, 7, 9, 20)))]


def test_spelling_groups_match_all_pairs(spark):
    words = made_up_words(5)
    rows = odd_rows()[:2] + [(i, " ".join(words[i::7]).upper(), "en", "a") for i in range(7)]
    got = {r[0]: tuple(r)[1:] for r in spelling.spelling_groups(frame(spark, rows)).collect()}
    counts = Counter(spelling.lower_ascii(w.upper()) for w in words)
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, near = {}, {}
    for w, n in counts.items():
        near[w] = sorted((x for x in counts if one_edit(w, x)), key=lambda x: (-counts[x], x))
        if near[w] and counts[near[w][0]] >= 2 * n:
            forms[w] = near[w][0]

    def root(w):
        return root(forms[w]) if w in forms else w

    assert got == {w: (forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}
    assert forms and any(root(w) != forms[w] for w in forms)


def test_no_words_no_spelling_groups(spark):
    assert spelling.spelling_groups(frame(spark, [(1, None, "en", "a"), (2, "", "en", "a")])).isEmpty()
    assert spelling.spelling_groups(frame(spark, [])).isEmpty()


def kept_by_windows(rows, window=13):
    """What stays of each text if all windows of words are looked up in all texts with a smaller id."""
    first, words = {}, [(i if i is not None else 1 << 62, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows]
    for i, w in words:
        for k in range(len(w) - window + 1):
            run = tuple(w[k:k + window])
            first[run] = min(i, first.get(run, i))
    out = []
    for i, w in words:
        gone = [False] * len(w)
        for k in range(len(w) - window + 1):
            if first[tuple(w[k:k + window])] < i:
                gone[k:k + window] = [True] * window
        out.append(" ".join(x for x, g in zip(w, gone) if not g))
    return out


def spliced_rows():
    """Texts made of pieces of each other, so that repeats end at all kinds of places."""
    draw = random.Random(3)
    texts = [prose(i, 60) for i in range(6)]
    for i in range(60):
        pieces = []
        for _ in range(draw.randrange(1, 5)):
            words = draw.choice(texts).split()
            a = draw.randrange(len(words))
            pieces += words[a:a + draw.randrange(5, 40)] + [f"own{i}"] * draw.randrange(2)
        texts.append(" \n".join(pieces))
    order = draw.sample(range(100, 1000), len(texts))
    return [(i, t, "en", "a") for i, t in zip(order, texts)]


@pytest.mark.parametrize("rows", [odd_rows(), spliced_rows()], ids=["odd", "spliced"])
def test_repeated_passages_match_all_windows(spark, monkeypatch, rows):
    monkeypatch.setattr(passages, "VISITS_PER_BLOCK", 3)
    got = sorted((r["doc_id"] is None, r["doc_id"], r["text"] or "") for r in passages.drop_repeats(frame(spark, rows)).collect())
    assert got == sorted((r[0] is None, r[0], kept) for r, kept in zip(rows, kept_by_windows(rows)))


def test_passages_without_documents(spark):
    assert passages.drop_repeats(frame(spark, [])).isEmpty()
    kept = passages.drop_repeats(frame(spark, [(1, None, None, None), (2, "", "en", "a")])).collect()
    assert {r["doc_id"]: r["text"] for r in kept} == {1: None, 2: ""}


def best_phrases(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in frequent.items():
            if any(100 * b >= 80 * a for q, b in frequent.items() if len(q) > len(p)
                   and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))):
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p), l, r))
        out += [(lang, i, p, -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("per_trie", [1_000_000, 15])
def test_collocations_match_plain_counts(spark, per_trie):
    draw = random.Random(1)
    fixed = ["New York City", "of the", "as well as the", "Ça va bien", "a a a a"]
    text = lambda: "".join(draw.choice(fixed + ["one", "two", "the", "of"]) + draw.choice((" ", " ", " ", "\t", ", ", ".\n")) for _ in range(60))
    rows = odd_rows() + [(i, text(), draw.choice(("en", "fr", None)), "a") for i in range(100, 140)]
    got = phrases.collocations(frame(spark, rows), min_count=8, top=40, per_trie=per_trie).collect()
    assert sorted(map(tuple, got)) == best_phrases(rows, 8, 40)


def test_collocations_without_documents(spark):
    assert phrases.collocations(frame(spark, [])).isEmpty()
    assert phrases.collocations(frame(spark, [(1, None, "en", "a"), (2, "one word", "en", "a")])).isEmpty()
