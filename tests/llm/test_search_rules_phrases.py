"""Ranked search, quality rules and collocations on small tables, against brute force."""

import math
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest

from cdmspark.llm import collocations, quality_rules, ranked_search
from cdmspark.sources.store import Store

# Made-up texts: nulls, blanks, repeated rows and ids, ties, symbols, repeated lines and a long text.
TEXTS = [
    (1, "The red fox, the red fox; a red-fox!", "en"), (2, "the RED fox", "en"), (3, None, "en"), (4, "", None), (5, " \t\n\x0b", "en"),
    (6, "El zorro rojo. Él ve", "es"), (7, "red fox red fox red fox\nred\tfox", None), (7, "red fox red fox red fox\nred\tfox", None),
    (8, "a line\na line\n\na line\nb #*$ c|d <e>", "en"), (9, "ñandú ñandú 42", "es"), (None, "red", "en"),
    (10, " ".join(f"w{n * n % 97} x{n % 7}" for n in range(6000)), "en"), (11, "one two three " * 40, "und"),
]
#: With columns named as the operators name their own.
SCHEMA = "doc_id bigint, text string, lang string, id int, n bigint, score double, `group` string, failures int"


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(*row, 1, 1, 1.0, "x", 1) for row in TEXTS], SCHEMA)


@pytest.fixture()
def store(spark):
    return lambda: Store(spark, tempfile.mkdtemp(prefix="run-"))


def lowered(text):
    return re.sub("[A-Z]+", lambda found: found.group().lower(), text or "")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))


def best_matches(rows, items, k):
    counted = [(i, Counter(terms(t))) for i, t, _ in rows if terms(t)]
    n_terms = sum(sum(c.values()) for _, c in counted)
    found = set()
    for item, text in items:
        scored = []
        for i, c in counted:
            length = 10 + 90 * sum(c.values()) * len(counted) // n_terms
            score = 0
            for term in set(terms(text)) & set(c):
                holding = sum(term in other for _, other in counted)
                weight = math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding + 1)))
                score += weight * (10**9 * c[term] // (1000 * c[term] + 8 * length))
            if score:
                scored.append((-score, i is None, i or 0, i))
        found |= {(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored)[:k], 1)}
    return found


ITEMS = [(0, "Red fox"), (1, "w1 w4 x3 ñandú"), (2, None), (3, "..."), (4, "nothing known"), (None, "zorro")]


@pytest.mark.parametrize("query_bytes", [1, 1 << 20])
def test_ranked_search_equals_brute_force(spark, docs, store, query_bytes, monkeypatch):
    monkeypatch.setattr(ranked_search, "SEGMENT_TERMS", 3)
    items = spark.createDataFrame([(*item, 1) for item in ITEMS], "item_id int, text string, rank int")
    for k in (1, 3):
        found = ranked_search.ranked_search(docs, items, store(), k, query_bytes=query_bytes)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert set(map(tuple, found.collect())) == best_matches(TEXTS, ITEMS, k)


def test_search_of_empty_tables(spark, docs, store):
    items = spark.createDataFrame([(0, "red")], "item_id int, text string")
    assert ranked_search.ranked_search(docs.limit(0), items, store()).count() == 0
    assert ranked_search.ranked_search(docs, items.limit(0), store()).count() == 0


def test_no_accumulators_are_added_once_the_bounds_are_too_low():
    rare = (np.array([0, 1]), np.array([900, 800]))
    common = (np.arange(1, 100), np.full(99, 50))
    documents, scores = ranked_search.search_segment([rare, common], 100, np.zeros(0, np.int64), 2)
    assert documents.tolist() == [0, 1] and scores.tolist() == [900, 850]
    # Without enough better ones, every document gets an accumulator.
    assert len(ranked_search.search_segment([rare, common], 100, np.zeros(0, np.int64), 3)[0]) == 100


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(covered))


def test_measurements_equal_brute_force(docs, store):
    found = Counter(map(tuple, quality_rules.measured(docs).collect()))
    assert found == Counter((i, *counts(t)) for i, t, _ in TEXTS)
    assert quality_rules.rule_ledger(docs.limit(0), store()).count() == 0


def test_policies_and_ablations_follow_from_failure_bits(docs, store):
    ledger = quality_rules.rule_ledger(docs, store())
    rows = ledger.collect()
    for version, names in quality_rules.POLICIES.items():
        failing = [{n for n in names if r.failures & quality_rules.rule_bits((n,))} for r in rows]
        assert ledger.where(quality_rules.passes(names)).count() == sum(not f for f in failing)
        for row in quality_rules.ablations(ledger).where(f"policy = {version}").collect():
            expected = (
                sum(row.rule in f for f in failing), sum(f == {row.rule} for f in failing),
                sum(not f for f in failing), sum(not f - {row.rule} for f in failing),
            )
            assert (row.failed, row.rejected_alone, row.kept, row.kept_without) == expected
    by_id = {r.doc_id: r.failures for r in rows}
    assert by_id[10] == quality_rules.rule_bits(("repeated_windows",))
    assert by_id[11] == quality_rules.rule_bits(("repeated_windows",))
    assert by_id[3] == quality_rules.rule_bits(("few_words",))


def strongest(rows, min_count, limit):
    seen, words, out = defaultdict(Counter), Counter(), set()
    for _, text, group in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[group or "und"] += len(found)
            seen[group or "und"].update(" ".join(found[i : i + k]) for k in (1, 2, 3) for i in range(len(found) - k + 1))
    for group, f in seen.items():
        frequent = {p: a for p, a in f.items() if a >= min_count and " " in p}
        inside = {
            part for p, a in frequent.items() if p.count(" ") == 2
            for part in (p.rsplit(" ", 1)[0], p.split(" ", 1)[1]) if 100 * a >= 50 * f[part]
        }
        scored = []
        for p, a in frequent.items():
            w = p.split(" ")
            if p not in inside:
                cuts = [(f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w))]
                score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
                scored.append((-score, -a, p.encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:limit], 1):
            out.add((group, rank, p.decode(), -a, left, right, words[group], -score))
    return out


@pytest.mark.parametrize(("min_count", "limit"), [(2, 1000), (3, 5)])
def test_collocations_equal_brute_force(docs, store, min_count, limit):
    found = collocations.collocations(docs.repartition(5), store(), min_count, limit=limit, shards=2)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = strongest(TEXTS, min_count, limit)
    assert expected and set(map(tuple, found.collect())) == expected


def test_shared_slots_do_not_change_collocations(docs, store, monkeypatch):
    monkeypatch.setattr(collocations, "SLOT_BITS", 2)
    assert set(map(tuple, collocations.collocations(docs, store(), 2).collect())) == strongest(TEXTS, 2, 2000)


def test_collocations_of_an_empty_table(docs, store):
    assert collocations.collocations(docs.limit(0), store()).count() == 0
