"""Whole corpus jobs against plain Python versions that compare everything with everything."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter, defaultdict

import pytest

from eventide.llm import decontamination, near_duplicates, warc

LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def column_pairs(spark, tables, name, *columns):
    return [tuple(row) for row in spark.read.parquet(f"{tables}/{name}.parquet").select(*columns).collect()]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_groups_of_near_copies(spark, request, which):
    tables = request.getfixturevalue(which)
    sets = {}
    for doc, text in column_pairs(spark, tables, "documents", "doc_id", "text"):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    holders, group = defaultdict(list), {doc: doc for doc in sets}
    for doc in sorted(sets):
        for other, shared in Counter(o for shingle in sets[doc] for o in holders[shingle]).items():
            if 100 * shared >= 85 * (len(sets[doc]) + len(sets[other]) - shared) and group[doc] != group[other]:
                low, high = sorted((group[doc], group[other]))
                group = {d: low if g == high else g for d, g in group.items()}
        for shingle in sets[doc]:
            holders[shingle].append(doc)
    got = sorted(map(tuple, near_duplicates.document_groups(spark, tables).select("doc_id", "n_shingles", "component_id", "kept").collect()))
    assert got == [(doc, len(sets[doc]), group[doc], group[doc] == doc) for doc in sorted(sets)]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_benchmark_passages(spark, request, which):
    tables = request.getfixturevalue(which)

    def words_of(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = defaultdict(set)
    for item, text in column_pairs(spark, tables, "benchmark", "item_id", "text"):
        words = words_of(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(str(item))
    lengths, want = {len(w) for w in windows}, []
    for doc, text in column_pairs(spark, tables, "documents", "doc_id", "text"):
        words, hit, items = words_of(text), set(), set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if found := windows.get(tuple(words[i:i + length])):
                    hit |= set(range(i, i + length))
                    items |= found
        want.append((doc, len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)))
    got = decontamination.contaminated_documents(spark, tables).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert sorted(map(tuple, got.collect())) == sorted(want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_archived_pages(spark, request, which):
    tables = request.getfixturevalue(which)
    pages = {page: (html or "").encode() for page, html in column_pairs(spark, tables, "pages", "page_id", "html")}
    first = {}
    for page in sorted(pages):
        first.setdefault(pages[page], page)
    want = [(page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *(("response", None) if first[payload] == page else ("revisit", first[payload])))
            for page, payload in sorted(pages.items())]
    got = warc.page_archive(spark, tables).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(tuple, got.collect()), key=lambda row: row[0]) == want
