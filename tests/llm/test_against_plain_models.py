"""Training-data jobs against plain models of what they promise, on whole tables and on odd texts."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from conftest import bag, data_root

from tickwire.llm import cleaning, decontamination, queries, substrings, toxicity
from tickwire.llm.spans import cover_for

OPENING = "which of the following statements is true about"


def tiling_coverage(pattern, text, shortest):
    """Greedy string tiling by trying every pair of places, over and over."""
    free, open_, covered = [True] * len(pattern), [True] * len(text), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(pattern)):
            for j in range(len(text)):
                n = 0
                while i + n < len(pattern) and j + n < len(text) and free[i + n] and open_[j + n] and pattern[i + n] == text[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        size, i, j = best[0], -best[1], -best[2]
        if size < shortest:
            return covered / len(pattern)
        free[i:i + size] = open_[j:j + size] = [False] * size
        covered += size


def test_tiling_finds_what_trying_all_places_finds():
    rng = random.Random(8)
    words = "abcdef"
    items = [(k, f"{OPENING} " + " ".join(rng.choices(words, k=rng.randint(1, 14)))) for k in range(20)] + [(20, "d e f"), (21, "a")]
    index = decontamination.BenchmarkIndex(items, 5)
    for _ in range(12):
        parts = [rng.choice(items)[1].split() for _ in range(3)]
        text = [word for part in parts for word in part[rng.randint(0, 6):]]
        want = {}
        for item_id, item in items:
            coverage = tiling_coverage(item.split(), text, min(5, len(item.split())))
            if coverage >= 0.6:
                want[item_id] = coverage
        assert {match[0]: match[1] for match in index.matches(" ".join(text), 0.6)} == pytest.approx(want)


def test_a_shared_opening_costs_little():
    rng = random.Random(1)
    def some(n):
        return " ".join(str(rng.randint(0, 20_000)) for _ in range(n))

    items = [(k, f"{OPENING} {some(40)}") for k in range(5000)]
    index = decontamination.BenchmarkIndex(items, 5)
    text = " ".join(f"{OPENING} {some(20)}" for _ in range(40))
    assert list(index.matches(text, 0.8)) == []
    assert all(len(windows.reached(np.unique(windows.seeds), 0.8)) == 5000 for windows in index.windows)
    assert [match[0] for match in index.matches(f"{text} {items[9][1]} {text}", 0.8)] == [9]


def test_items_in_unspaced_scripts_and_short_ones_are_found():
    items = [(1, "以下哪个陈述是正确的？水在一百度沸腾。"), (2, "ข้อใดต่อไปนี้ถูกต้องเกี่ยวกับน้ำ"), (3, "Three word item"), (4, ""), (5, None)]
    index = decontamination.BenchmarkIndex(items, 5)
    for item_id, text in items[:3]:
        assert [match[:2] for match in index.matches(f"före, {text}, 后文", 0.8)] == [(item_id, 1.0)]
    assert not any(list(index.matches(text, 0.8)) for text in ("three word thing", "以下哪个陈述不同", "", None))


@pytest.mark.parametrize("line", ["ይህ ጥሩ ዓረፍተ ነገር ነው።", "Սա լավ նախադասություն է։", "នេះជាប្រយោគល្អ។", "ဤသည်ဝါကျကောင်းတစ်ခုဖြစ်သည်။",
                                  "これは良い！", "นี่เป็นประโยคที่ดี", "यह एक अच्छा वाक्य है।", "هل هذه جملة؟"])
def test_sentences_of_all_scripts_keep_their_lines(line):
    assert cleaning.failed_rule(line.encode()) is None and cleaning.failed_rule("no end of a sentence".encode()) == "punctuation"


def test_terms_inside_exceptions_don_t_count():
    rng = random.Random(5)
    lexicon = toxicity.Lexicon({" ab": 1.0, "b c": 2.0, " c ": 4.0, "a": 8.0}, [" ab c ", " c c", "ba"])
    machine = lexicon.automaton()
    for _ in range(200):
        text = "".join(rng.choices("abc ", k=40))
        folded, total = toxicity.fold(text), 0
        places = {term: [m.start() for m in re.finditer(f"(?={term})", folded)] for term in [*lexicon.weights, *lexicon.exceptions]}
        hidden = [(at, at + len(phrase)) for phrase in lexicon.exceptions for at in places[phrase]]
        for term, weight in lexicon.weights.items():
            total += sum(weight for at in places[term] if not any(a <= at and at + len(term) <= b for a, b in hidden))
        assert toxicity.measure(text, machine)[0] == pytest.approx(np.log1p(total))


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(data_root(), folder, f"{name}.parquet")).collect()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_secrets_equal_plain_patterns(spark, folder):
    kinds = {"assign": (r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A, lambda m: len(m[2]) >= 6),
             "access": (r"AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 20), "hex": (r"[0-9a-f]+", 0, lambda m: len(m[0]) >= 24)}
    want = []
    for row in table(spark, folder, "documents"):
        found = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, (pattern, flags, holds)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, row.text or "", flags) if holds(m)]
        counts = collections.Counter(n for _, n, _ in found)
        want.append((row.doc_id, *(counts[n] for n in range(3)), hashlib.sha256(",".join(s for *_, s in sorted(found)).encode()).hexdigest()))
    got = queries.secret_spans(spark, os.path.join(data_root(), folder)).drop("spans")
    assert bag(got.collect()) == bag(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_formatted_chats_read_back_as_they_were(spark, folder):
    """Rows of one turn that differ have no order, so conversations with such rows are only counted."""
    turns, numbered = collections.defaultdict(list), collections.defaultdict(set)
    for row in sorted(map(tuple, table(spark, folder, "conversations")), key=lambda r: (r[0], r[1] is None, r[1] or 0)):
        turns[row[0]].append(row[2:])
        numbered[row[0]].add(row[1:])
    conversations = spark.read.parquet(os.path.join(data_root(), folder, "conversations.parquet"))
    got = {r.conv_id: r for r in queries.conversation_digests(conversations).collect()}
    plain = [c for c, said in numbered.items() if len({n for n, *_ in said}) == len(said) and all(n is not None and role for n, role, _ in said)]
    assert got.keys() == turns.keys() and len(plain) > len(turns) / 2
    for c in plain:
        said = "".join(f"{role}\n{text or ''}\n" for role, text in turns[c])
        learnt = "".join(text or "" for role, text in turns[c] if role == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(turns[c]), hashlib.sha256(said.encode()).hexdigest())
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_mix_comes_near_its_targets(spark, sf01):
    documents = table(spark, "sf0.01", "documents")
    got = {r.doc_id: r for r in queries.source_mix(spark, sf01).collect()}
    sizes = {d.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", d.text or "")) for d in documents}
    sources, taken = collections.defaultdict(int), collections.defaultdict(int)
    for d in documents:
        sources[d.source] += sizes[d.doc_id]
        taken[d.source] += got[d.doc_id].taken
    names = sorted(sources, key=lambda s: (s is None, s or ""))
    weights, share = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}, {}
    left, budget = set(names), 1.5 * sum(sizes.values())
    while left:
        part = {s: budget * weights[s] / sum(weights[t] for t in left) for s in left}
        full = {s for s in left if part[s] > 2 * sources[s]}
        share |= {s: 2.0 * sources[s] for s in full} or part
        budget, left = budget - sum(2 * sources[s] for s in full), left - full if full else set()
    for d in documents:
        row = got[d.doc_id]
        assert (row.size, row.source_size) == (sizes[d.doc_id], sources[d.source])
        assert row.target == pytest.approx(share[d.source]) and row.taken <= 2 * row.size
    assert all(abs(taken[s] - share[s]) <= 0.05 * share[s] + 2000 for s in names)


def test_buckets_are_never_cut():
    keys = np.sort(np.random.default_rng(3).integers(0, 60, 900) ** 2 // 40)
    rows = pd.DataFrame({"gram": keys, "n": range(900)})
    batches = [rows.iloc[a:b] for a, b in ((0, 1), (1, 400), (400, 407), (407, 900))]
    for size in (1, 10, 2000):
        parts = list(substrings.whole_buckets(iter(batches), "gram", size))
        assert pd.concat(parts)["n"].tolist() == list(range(900))
        assert all(a["gram"].iloc[-1] < b["gram"].iloc[0] for a, b in zip(parts, parts[1:]))
        assert max(map(len, parts)) <= size + 2 * np.bincount(keys).max()
    assert list(substrings.whole_buckets(iter([]), "gram")) == []


@pytest.mark.parametrize("length", [5, 20, 64, 400])
def test_any_two_places_share_a_distance_to_the_cover(length):
    period, remainders = cover_for(length)
    assert period <= length
    assert {(a - b) % period for a in remainders for b in remainders} == set(range(period))


def test_equal_neighbours_are_found_across_batches():
    grams = [1, 2, 2, 3, 4, 4, 4, 5, 6]
    for size in (1, 2, 4, 9):
        batches = [pd.DataFrame({"gram": grams[k:k + size]}) for k in range(0, len(grams), size)]
        found = pd.concat(substrings.with_equal_neighbours(iter(batches)))
        assert found["gram"].tolist() == [1, 2, 2, 4, 4, 4, 6]  # the first and last may go on in another partition
