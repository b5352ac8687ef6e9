"""Filters, near copies, mixing, packing and shards against plain Python on small documents."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from stratus.llm import mixing, near_copies, packing, quality_rules, secret_scan, sharding, spot_signatures
from stratus.llm.staging import stage
from tests.llm.documents import frame, odd_rows, prose

RANKS = packing.default_ranks_file()
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_stats(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_equal_plain_python_and_junk_is_rejected(spark):
    rows = odd_rows() + [(40, "a b c a b c\nx\nx\n\n \nx # $", "en", "a"), (41, "one two three four one two three", "en", "a")]
    rows += [(100 + i, " ".join(w + "###" for w in prose(i, 90).split()), "en", "a") for i in range(3)]
    judged = quality_rules.judge(frame(spark, rows), keep_text=True, even_at=5).collect()
    assert len(judged) == len(rows)
    for r in judged:
        q = r["q"]
        assert (q["n_words"], q["word_chars"], q["n_symbols"], q["n_dup_lines"], q["n_repeat_words"]) == plain_stats(r["doc"]["text"])
        if (r["doc"]["doc_id"] or 0) >= 100 or q["n_words"] < 50:
            assert not r["kept"]
        elif 10 <= (r["doc"]["doc_id"] or 0) < 30:
            assert r["kept"]


def test_quality_limits_equal_plain_python(spark):
    rows, doc_id = [], 0
    for lang, source, n, tail in (("en", "a", 60, ""), ("en", "b", 7, "lengthened"), ("de", "a", 12, "lang"), (None, None, 2, "")):
        for i in range(n):
            words = prose(doc_id, 80).split()
            rows.append((doc_id, " ".join(w + tail + "#" * (i % 9 == 4) + "y" * (3 * (i % 10 == 7)) for w in words), lang, source))
            doc_id += 1
    judged = [(r["doc"]["lang"], r["doc"]["source"], r["q"], r["kept"]) for r in quality_rules.judge(frame(spark, rows), even_at=20).collect()]

    def limits(name, spread, lang, source):
        blended = None
        for chosen in (lambda l, s: True, lambda l, s: l == lang, lambda l, s: (l, s) == (lang, source)):
            values = sorted(q[name] for l, s, q, _ in judged if chosen(l, s) and not q["base_failed"])
            low, high = (values[math.ceil(share * len(values)) - 1] for share in (0.25, 0.75))
            own = (low - 5 * max(high - low, spread), high + 5 * max(high - low, spread))
            weight = len(values) / (len(values) + 20)
            blended = own if blended is None else [weight * a + (1 - weight) * b for a, b in zip(own, blended)]
        return blended

    verdicts = set()
    for lang, source, q, kept in judged:
        inside = all(low <= q[name] <= high for name, spread in quality_rules.MEASURES.items() for low, high in [limits(name, spread, lang, source)])
        assert kept == (not q["base_failed"] and inside)
        verdicts.add(kept)
    assert verdicts == {True, False}


def test_secret_formats_entropy_and_allow_list():
    # Made-up credentials.
    random_key = "q7Zp2LxV9dKf3RtY8mNb"
    kinds = lambda text: [secret_scan.KINDS[k] for _, k, _ in secret_scan.find_secrets(text)]
    assert kinds('my PassWord: "hunter22" and token=abc') == ["assign"]
    assert kinds("AKIA" + "Q7" * 8 + " " + "0af3" * 6) == ["access", "hex"]
    assert kinds(f"see {random_key} here") == ["entropy"]
    assert kinds("see 123e4567-e89b-12d3-a456-426614174000 and averyveryverylongwordofplainletters") == []
    assert kinds(random_key[:10] + "EXAMPLE" + random_key[10:]) == []
    assert kinds("") == kinds(None) == []


def test_keys_of_one_letter_case_and_beside_allowed_words_are_found():
    # Made-up credentials.
    lower, upper, mixed = "k3v9x0qz7m2p8w4tj6rb5n1c", "K3VXQZ7M2PWTJ6RB5NCHYA4D", "q7Zp2LxV9dKf3RtY8mNbW4sH"
    for key in (lower, upper, mixed):
        for text in (f"see {key} here", f"get /example/{key}", f"your_key={key}"):
            found = [text[a:b] for a, _, b in secret_scan.find_secrets(text)]
            assert len(found) == 1 and key in found[0]
    assert secret_scan.find_secrets("wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY") == []


def test_incremental_entropy_equals_entropy_of_each_window():
    text, window, bits = "aaaaabcdefghijklmnopaaaaaaaabbbbbzyxwvutsrqponmlk", 12, 3.0

    def entropy(part):
        return -sum(n / window * np.log2(n / window) for n in Counter(part).values())

    hot = {i + k for i in range(len(text) - window + 1) if entropy(text[i:i + window]) >= bits for k in range(window)}
    assert {i for a, b in secret_scan.entropic_spans(text, window, bits) for i in range(a, b)} == hot


def test_redacted_documents_keep_everything_else(spark):
    # Made-up credential.
    rows = odd_rows() + [(50, "start token = abcdef123 end", "en", "a")]
    docs = frame(spark, rows)
    clean = {(r["doc_id"], r["text"]) for r in secret_scan.redact(docs).collect()}
    assert (50, "start [secret] end") in clean and (1, None) in clean
    assert secret_scan.redact(docs).columns == docs.columns and secret_scan.redact(docs).count() == len(rows)


def test_near_copies_equal_brute_force(spark):
    rows = odd_rows()
    base = prose(77, 300).split()
    for i in range(40):  # a group of near copies larger than a small bucket, each with its own edit
        edited = list(base)
        edited[5 + 7 * i] = f"edit{i}"
        rows.append((1000 + i, " ".join(edited), "en", "a"))
    rows.append((2000, " ".join(base[:150]) + " " + prose(78, 150), "en", "a"))
    got = near_copies.near_copy_classes(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    sets = [set(near_copies.shingles(r[1]).tolist()) for r in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            union = len(sets[i] | sets[j])
            if (rows[i][1] or "") == (rows[j][1] or "") or union and len(sets[i] & sets[j]) >= 0.8 * union:
                label = [label[j] if x == label[i] else x for x in label]
    smallest = {}
    for r, x in zip(rows, label):
        if r[0] is not None:
            smallest[x] = min(smallest.get(x, r[0]), r[0])
    want = Counter((r[0], smallest.get(x)) for r, x in zip(rows, label))
    assert Counter((r["doc_id"], r["class_id"]) for r in got) == want
    kept = near_copies.keep_one_per_class(frame(spark, rows))
    assert kept.count() == len(set(label)) and kept.columns == frame(spark, rows).columns


def test_documents_cross_the_shuffle_once_when_near_copies_are_dropped(spark):
    kept = near_copies.keep_one_per_class(frame(spark, odd_rows()).hint("merge"))
    above_join = kept._jdf.queryExecution().executedPlan().toString().split("LeftSemi")[0]
    assert "SortMergeJoin" in above_join and "Exchange" not in above_join


def test_every_link_counts_in_large_groups_and_below_templates(spark):
    base, rows = prose(77, 300).split(), []
    for i in range(600):  # all alike, in more than one block
        edited = list(base)
        edited[(7 * i) % 290] = f"edit{i}"
        rows.append((i, " ".join(edited), "en", "a"))
    template = prose(78, 262)
    for i in range(150):  # pairs at the threshold, all other texts of the template just below it
        own = [f"own{i}x{k}" for k in range(42)]
        rows += [(1000 + 2 * i + j, " ".join([template, *own[:9], *(f"part{i}x{j}x{k}" for k in range(33))]), "en", "a") for j in (0, 1)]
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_copies.near_copy_classes(frame(spark, rows)).collect()}
    sets = [near_copies.shingles(r[1]) for r in rows]
    holds = np.zeros((len(rows), len(tokens := np.unique(np.concatenate(sets)))), "float32")
    for i, own in enumerate(sets):
        holds[i, np.searchsorted(tokens, own)] = 1
    common, size = (holds @ holds.T).astype(int), np.array([len(s) for s in sets])
    similar = common >= 0.8 * (size[:, None] + size - common)
    assert similar[600:, 600:].sum() == 600 and similar[:600, :600].all()
    assert {i: n for i, (_, n) in got.items()} == {r[0]: n - 1 for r, n in zip(rows, similar.sum(axis=1).tolist())}
    assert {i: c for i, (c, _) in got.items()} == {r[0]: rows[j][0] for r, j in zip(rows, similar.argmax(axis=1).tolist())}


@pytest.mark.parametrize("size", [9, 45, 70, 300])
def test_runs_find_pairs_at_the_threshold(size):
    """Random pairs as far apart as similar texts can be; below one in a hundred may be missed."""
    draw, runs, found = np.random.default_rng(5), near_copies.runs_for(near_copies.RECALL), []
    for _ in range(1000):
        own = np.unique(draw.integers(-2**31, 2**31, 2 * size, dtype="int32"))
        drop = int(size * 0.2 / 1.8)  # the most that both may lack of each other
        order = draw.permutation(own)
        a, b = order[:size], order[drop:size + drop]
        assert len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b))
        found.append(len(np.intersect1d(*(near_copies.chosen_paths(x, runs) for x in (a, b)))) > 0)
    assert np.mean(found) > 0.99


def test_mix_reaches_its_targets_and_repeats(spark):
    rows = odd_rows() + [(i, prose(i, 50), "en", "big") for i in range(5000, 5200)]
    docs = frame(spark, rows)
    sizes = stage(docs.select("source", mixing.word_count(docs["text"]).alias("size")), "sizes")
    targets = {r["source"]: r for r in mixing.source_targets(sizes, (5.0, 2.0, 1.0), 1.5, 2.0).collect()}
    total = sum(r["source_size"] for r in targets.values())
    assert sum(r["target"] for r in targets.values()) == pytest.approx(1.5 * total)
    first, again = mixing.mix(docs), mixing.mix(docs)
    assert first.columns == docs.columns
    assert Counter(r["doc_id"] for r in first.collect()) == Counter(r["doc_id"] for r in again.collect())
    taken = Counter()
    for r in first.collect():
        taken[r["source"]] += len(WORD.findall(r["text"] or ""))
    largest = Counter()
    for _, text, _, source in rows:
        largest[source] = max(largest[source], len(WORD.findall(text or "")))
    for source, r in targets.items():
        assert abs(taken[source] - r["target"]) <= largest[source]


def test_packing_loses_no_token(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(RANKS), "byte_bpe_50k.json"))
    rows = [r for r in odd_rows() if r[0] not in (4, None)] + [(60, "a <|endoftext|>  \n b", "en", "a")]
    pieces = stage(packing.token_pieces(frame(spark, rows), RANKS, keep_ids=True), "pieces")
    packed = packing.pack(pieces).collect()
    for doc_id, text, _, _ in rows:
        ids = [x for p in sorted((p for p in packed if p["doc_id"] == doc_id), key=lambda p: p["start"]) for x in p["ids"]]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_TEXT]
    ends = {}
    for p in sorted(packed, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(ends.values()) <= packing.CAPACITY
    assert sum(len(r["ids"]) for r in packing.assemble(packing.pack(pieces)).collect()) == sum(ends.values())


def test_an_exchange_fills_the_gap():
    # Greedy alone puts 6 + 3 into a bin of 10; two pieces of 2 fill what the 3 leaves.
    bins = packing._fill_bins({6: 1, 3: 1, 2: 2}, 10, least_gap=1)
    assert bins[0] == ([6, 2, 2], 1) and bins[1] == ([3], 1)


def test_shards_are_contiguous_and_balanced(spark):
    rows = [(i, (i * 7919) % 100 + 8) for i in range(3000)] + [(5, 43), (None, 9)]
    got = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, size long").selectExpr("*", "1 AS slot"),
                                  ["doc_id"], 7).collect()
    got.sort(key=lambda r: (r["shard"], r["slot"]))
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in got]
    assert ids == sorted(ids) and len(ids) == len(rows)
    sizes = Counter()
    for r in got:
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 108
    for shard in range(7):
        assert [r["slot"] for r in got if r["shard"] == shard] == list(range(sum(r["shard"] == shard for r in got)))


def test_fingerprints_compare_like_sets(spark):
    text = prose(5, 400)
    half = text[:len(text) // 2] + prose(6, 200)
    rows = [(1, text, text, half), (2, None, "", text), (3, "the of", "the of", "of the")]
    df = spark.createDataFrame(rows, "doc_id long, text string, same string, other string").selectExpr("*", "'x' AS fingerprint")
    got = {r["doc_id"]: r for r in spot_signatures.compare(df, "text", ["same", "other"]).collect()}
    a, b = (set(spot_signatures.signatures(t).tolist()) for t in (text, half))
    assert got[1]["near_same"] == 1.0 and got[1]["near_other"] == pytest.approx(len(a & b) / len(a | b))
    assert got[2]["near_same"] == 1.0 and got[2]["near_other"] == 0.0
    assert got[3]["fingerprint"] == got[3]["same_fingerprint"] != got[3]["other_fingerprint"]


def test_texts_without_common_words_are_fingerprinted_whole():
    words = [f"item{i}" for i in range(90)]
    table = spot_signatures.signatures(" ".join(words))
    other = spot_signatures.signatures(" ".join(words[:2] + [f"cell{i}" for i in range(88)]))
    edited = spot_signatures.signatures(" ".join(words[:60] + [f"cell{i}" for i in range(30)]))
    assert spot_signatures.likeness(table, other, 0.05) < 0.1
    assert 0.3 < spot_signatures.likeness(table, edited, 0.05) < 0.8
    assert (len(spot_signatures.signatures("red green blue")) and
            set(spot_signatures.signatures("red green blue")) != set(spot_signatures.signatures("red green black")))


def test_all_stages_bear_odd_and_empty_tables(spark):
    for rows in (odd_rows(), []):
        docs = frame(spark, rows)
        for name, apply in corpus_pipeline.STAGES:
            out = apply(spark, docs, "")
            assert out.count() >= 0
            if name != corpus_pipeline.STAGES[-1][0]:
                assert out.columns == docs.columns
    assert quality_rules.judge(frame(spark, [])).count() == 0
    empty = spark.createDataFrame([], "doc_id long, size long")
    assert sharding.shard_by_bytes(empty, ["doc_id"], 3).count() == 0
