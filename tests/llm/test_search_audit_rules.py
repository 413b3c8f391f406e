"""Lexical search, the filter audit and the quality rules against brute force, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from eventide.llm import filter_audit, lexical_search, repetition_rules

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int, letters: str = "abcde") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(1, 4))) + draw.choice(["", "", "", ".", ",\n"]) for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null and empty texts, copies, texts without terms, other scripts and a very long text."""
    rows = [(i, prose(i, 5 + 7 * i)) for i in range(60)]
    rows += [(100 + i, prose(7, 60)) for i in range(30)]
    return rows + [(200, None), (201, ""), (202, " .,- "), (203, "É漢字 éa AB ab"), (204, prose(9, 30_000)), (205, "ab " * 400)]


# ---- search -----------------------------------------------------------------------------------

def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_search(rows, items, top):
    held = {i: Counter(TERM.findall(lower(t))) for i, t in rows}
    sizes = {i: c.total() for i, c in held.items() if c}
    n, total, df = len(sizes), sum(sizes.values()), Counter(t for c in held.values() for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, size in sizes.items():
            m = 100 - 50 + 50 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * held[doc][t] // (1000 * held[doc][t] + 20 * m))
                        for t in set(TERM.findall(lower(text))) if held[doc][t])
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top])]
    return sorted(found)


@pytest.mark.parametrize("top", [3, 50])
def test_search_equals_scoring_every_document(spark, monkeypatch, top):
    monkeypatch.setattr(lexical_search, "LEADERS", 10)
    rows = odd_texts()
    items = [(f"q{i}", prose(1000 + i, 4 + i)) for i in range(25)] + [("none", None), ("blank", "-"), ("new", "zzzz"), ("caps", "AB É漢字 éa")]
    docs = spark.createDataFrame([(i, t, "x", 1.0) for i, t in rows], "doc_id int, text string, terms string, length double").repartition(5)
    found = lexical_search.search(docs, spark.createDataFrame(items, "item_id string, text string"), top)
    assert sorted(map(tuple, found.collect())) == brute_search(rows, items, top)


def test_search_in_blocks_and_with_repeated_items(spark, monkeypatch):
    rows = odd_texts()
    items = [(i % 9, prose(2000 + i, 6)) for i in range(12)]
    merged = [(i, " ".join(t for j, t in items if j == i)) for i in range(9)]
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 60)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = lexical_search.search(docs, spark.createDataFrame(items, "item_id bigint, text string"), 5)
    assert sorted(map(tuple, found.collect())) == brute_search(rows, merged, 5)


def test_search_without_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert {r.doc_id for r in lexical_search.search(docs, items).collect()} <= {1}


def test_short_vectors_are_pruned():
    weights = np.array([9, 4], np.int64)
    bucket = lexical_search.Bucket(np.arange(3), np.array([60.0, 30.0, 3.0]), np.array([1, 1, 1]), np.array([0, 0, 0]), np.array([20, 10, 1]), weights)
    query = lexical_search.Query([0], weights)
    assert bucket.candidates(query, 100).tolist() == [0] and bucket.scores(np.array([0, 2]), query, weights).tolist() == [180, 9]


# ---- audit ------------------------------------------------------------------------------------

def brute_audit(rows, labels):
    quality, toxic, first = {}, {}, {}
    for i, q, t in labels:
        quality[i], toxic[i] = quality.get(i) == 1 or q == 1, toxic.get(i) == 1 or t == 1
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    fails = {}
    for i, text, lang in rows:
        text = text or ""
        words = WORD.findall(text)
        fails[i] = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                    "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < i}
    result, parts = {}, {lang or "" for _, _, lang in rows}
    for part in parts:
        ids = [i for i, _, lang in rows if (lang or "") == part]
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = ids
            for step, f in enumerate(order):
                gone = [i for i in left if fails[i][f]]
                shapley[f] += len(gone)
                earlier = sum(fails[i][f] for i in ids) - len(gone)
                left = [i for i in left if not fails[i][f]]
                result[part, order, step + 1] = [len(left), len(gone), earlier, sum(fails[i][f] and sum(fails[i].values()) == 1 for i in ids),
                                                 sum(quality.get(i, False) for i in gone), sum(toxic.get(i, False) for i in gone)]
        for (p, order, step), values in result.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    return sorted((*key, *values) for key, values in result.items())


def test_audit_equals_running_every_order(spark):
    texts = [t for _, t in odd_texts()] + [prose(i, 260, "abcdefgh") for i in range(20)] + [prose(30 + i % 3, 300, "abcdeFgh") + "#" * (i % 2) for i in range(20)]
    rows = [(i, t, [None, "en", "de"][i % 3]) for i, t in enumerate(texts)]
    labels = [(i, i % 2, i % 5 == 0) for i in range(0, 200, 2)] + [(4, None, 1), (6, 1, None), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id bigint, text string, lang string, pattern int, good string").repartition(4)
    marks = spark.createDataFrame([(i, q, None if t is None else int(t)) for i, q, t in labels], "doc_id bigint, quality int, toxic int")
    found = filter_audit.audit_filters(docs, marks)
    assert sorted(map(tuple, found.collect())) == brute_audit(rows, labels)
    assert filter_audit.audit_filters(docs.limit(0), marks).count() == 0
    assert filter_audit.audit_filters(docs, marks.limit(0)).where("good_lost + toxic_lost > 0").count() == 0


# ---- rules ------------------------------------------------------------------------------------

def brute_measures(text: str) -> dict[str, int]:
    words = WORD.findall(text)
    longest = [max((next(k for k in range(len(words) + 1) if max(i, j) + k == len(words) or words[i + k] != words[j + k])
                    for j in range(len(words)) if i != j), default=0) for i in range(len(words))]

    def union(least, length=None):
        return len({i + k for i, n in enumerate(longest) if n >= least for k in range(length or n)})

    lines = [x for x in text.split("\n") if WORD.search(x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": union(3, 3),
            "n_repeated": union(repetition_rules.LEAST_REPEAT), "longest_repeat": max(longest, default=0)}


def test_measures_equal_brute_force():
    once = prose(1, 30)
    texts = ["", " \n ", "a", "a a", "Ab ab Ab ab Ab ab", once, f"{once}\n{once}\nx\n{once}", "w " * 50, "é漢 #x é漢 #x é漢 #x", "",
             prose(2, 200, "ab"), f"{prose(3, 40)} {once} {prose(4, 20)} {once}", "x\n\nx\n x\nx"]
    found = repetition_rules.measure(texts)
    for i, text in enumerate(texts):
        assert {name: int(values[i]) for name, values in found.items()} == brute_measures(text), text


def test_suffixes_are_sorted_with_their_shared_lengths():
    for text in ["banana", "", "a", "aaaa", "mississippi", "abcabcabcx"]:
        order, shared = repetition_rules.sorted_suffixes(np.frombuffer(text.encode(), np.uint8))
        suffixes = sorted(range(len(text)), key=lambda i: text[i:])
        assert order.tolist() == suffixes
        assert shared.tolist() == [next(k for k in range(9) if not text[a:a + k + 1] == text[b:b + k + 1] or max(a, b) + k == len(text))
                                   for a, b in zip(suffixes, suffixes[1:])]


def test_documents_that_repeat_themselves_go(spark):
    fine, block = prose(1, 300, "abcdefghij"), prose(2, 60, "abcdefghij")
    rows = [(1, fine), (2, f"{fine} {block} {block} {block} {block} {block}"), (3, "too short"), (4, None), (5, "a b c " * 50), (None, fine), (1, fine),
            (6, prose(3, 20_000, "abcdefghij"))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, kept string").repartition(3)
    found = {r.doc_id: r for r in repetition_rules.judge_documents(docs).collect()}
    assert {i for i, r in found.items() if r.kept} == {1, 6, None} and {i for i, r in found.items() if r.base_failed} == {3, 4, 5}
    assert repetition_rules.judge_documents(docs).count() == len(rows) and repetition_rules.judge_documents(docs.limit(0)).count() == 0
