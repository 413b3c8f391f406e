"""The corpus operators against brute force, round trips and held-out accuracy, on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import (
    bpe, decontamination, fingerprints, html_text, language_id, language_model, near_duplicates, repeated_passages,
    toxicity, warc)

SCHEMA = "doc_id bigint, text string, document int, starts string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) + draw.choice([""] * 9 + ["."]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows too: null and empty texts, null and repeated ids, a very long text, clashing extra columns."""
    base = prose(1, 300)
    texts = [(1, base), (2, base + " zz"), (3, base), (3, base), (4, None), (5, ""), (6, "one two"), (7, " One  TWO"), (None, prose(2, 90)),
             (8, prose(3, 30_000)), (9, prose(4, 60) + " " + prose(5, 80) + "."), (10, prose(6, 60) + " " + prose(5, 80) + ". " + prose(7, 50))]
    return spark.createDataFrame([(i, t, 0, "x") for i, t in texts], SCHEMA).repartition(3).cache()


def test_bpe_matches_the_reference_encoder_and_decodes(docs):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = bpe.read_ranks()
    model = bpe.Bpe(ranks)
    table = {model.token_bytes[i]: i for i in model.token_bytes}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=table, special_tokens={})
    for text in ["", "It's  \n fine\x1c ", "ab" * 3000, "é漢字😀 　x", prose(1, 500)]:
        packed = model.encode([text])[0]
        assert [int.from_bytes(packed[i:i + 4], "little") for i in range(0, len(packed), 4)] == known.encode_ordinary(text)
    rows = bpe.token_digests(docs, ranks).collect()
    texts = sorted(hashlib.sha256((r.text or "").encode()).hexdigest() for r in docs.collect())
    assert sorted(r.decoded_sha256 for r in rows) == texts


def test_near_duplicates(docs):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[i].component_id for i in (1, 2, 3, 4, 5, 6, 7, 8)] == [1, 1, 1, 4, 5, 6, 6, 8]
    assert [got[i].kept for i in (1, 2, 3, 4, 6, 7, None)] == [True, False, False, True, True, False, True]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_the_pipeline_drops_copies_that_share_four_fifths(spark):
    import corpus_pipeline

    # 200 shingles each, of which 180 are shared: 180 of 220 are 82 per cent
    base = prose(1, 204).split()
    copy = base[:184] + prose(2, 20).split()
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(copy)), (3, prose(3, 204))], "doc_id bigint, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [1, 3]
    assert near_duplicates.bands_for(85) == 28 and (1 - 0.8**6) ** near_duplicates.bands_for(80) < 2e-6


def test_linking_in_blocks_finds_the_same_groups():
    from eventide.llm.shingles import shingle_hashes
    import numpy as np

    base = prose(9, 200).split()
    copies = [" ".join(w if random.Random(i * 1000 + j).random() > i / 1500 else "x" for j, w in enumerate(base)) for i in range(40)]
    sets = shingle_hashes(copies, 5)

    def groups(links):
        label = list(range(len(sets)))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        return sorted(sorted(i for i, x in enumerate(label) if x == y) for y in set(label))

    exact = [(i, j) for i in range(40) for j in range(i) if len(set(sets[i]) & set(sets[j])) * 100 >= 85 * len(set(sets[i]) | set(sets[j]))]
    assert groups(near_duplicates.link(sets, 85)) == groups(exact)
    blocks = np.arange(40) % 2
    across = near_duplicates.link(sets, 85, blocks)
    within = [(int(side[a]), int(side[b])) for k in (0, 1) for side in [np.flatnonzero(blocks == k)]
              for a, b in near_duplicates.link([sets[i] for i in side], 85)]
    assert groups(across + within) == groups(exact)


def test_repeated_passages_go_but_their_first_occurrence_stays(docs):
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    passage = " ".join(prose(5, 80).split()[20:60])
    assert passage in got[9].text and passage not in got[10].text and got[9].removed_sentences == 0
    assert got[4].text is None and got[5].text == "" and got[8].removed_sentences == 0
    assert "".join(repeated_passages.sentences_of("a. b\n\n c")) == "a. b\n\n c"


def test_long_passages_are_found_without_punctuation_and_in_any_surroundings(spark):
    def plain(seed, words):
        return prose(seed, words).replace(".", "")

    passages = [plain(1000 + i, 51) for i in range(40)]
    rows = [(2 * i + k, f"{plain(2000 + 2 * i + k, 30 + 7 * k)} {p} {plain(3000 + 2 * i + k, 40)}") for i, p in enumerate(passages) for k in (0, 1)]
    got = {r.doc_id: r.text for r in repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert all(got[2 * i] == rows[2 * i][1] and p not in got[2 * i + 1] for i, p in enumerate(passages))


def test_a_single_repeated_sentence_is_no_passage(spark):
    def sentence(seed, words):
        return prose(seed, words).replace(".", "") + "."

    stock, long, pair = "Dr. " + sentence(1, 30), sentence(2, 45), sentence(3, 14) + " " + sentence(4, 14)
    rows = [(i, " ".join([sentence(10 + i, 9), stock, sentence(20 + i, 9), long, sentence(30 + i, 9), pair, sentence(40 + i, 9)])) for i in (1, 2)]
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got[1].text == rows[0][1] and got[2].text == rows[1][1].replace(pair + " ", "") and got[2].removed_sentences == 2


def test_decontamination_finds_windows_and_short_items(spark):
    docs = spark.createDataFrame([(1, "say Hello, world one"), (2, None), (3, "w1 w2 " + " ".join(f"w{i}" for i in range(1, 12))), (4, "q")], "doc_id int, text string")
    items = spark.createDataFrame([(1, "hello world"), (3, ""), (None, "x y"), (4, " ".join(f"w{i}" for i in range(12)))], "item_id int, text string")
    found = decontamination.find_contamination(docs, items)
    assert sorted((r.n_hit, r["items"]) for r in found.collect()) == [(2, ["1"]), (11, ["4"])]
    assert decontamination.find_contamination(docs, items.limit(0)).count() == 0


def test_archive_round_trip(spark, scratch):
    pages = spark.createDataFrame([(2, "u", "<p>é</p>"), (1, "v", "<p>é</p>"), (3, None, None), (None, "w", "x"), (4, "y", "\r\n\r\n")], "page_id bigint, url string, html string")
    warc.write_archive(pages, f"{scratch}/archive")
    got = {r.page_id: r for r in warc.read_archive(spark, f"{scratch}/archive").collect()}
    assert got[1].record_type == "response" and bytes(got[1].payload).decode() == "<p>é</p>"
    assert (got[2].record_type, got[2].refers_to, got[2].payload_bytes) == ("revisit", 1, 9)
    assert bytes(got[4].payload) == b"\r\n\r\n" and got[3].payload_bytes == 0
    bundle = spark.read.parquet(f"{scratch}/archive").first()
    entry = bundle.records[0]
    assert warc.read_record(bytes(bundle.content), entry.frame, entry.offset)[0]["WARC-Record-ID"] == entry.record_id


def test_fingerprints_recover_the_difference():
    texts = [prose(1, 900), prose(1, 900) + " " + prose(2, 700), prose(1, 890), "", "  ", prose(8, 4000), "one"]
    sets = [fingerprints.passage_digests(t) for t in texts]
    pairs = [(i, j) for i in range(len(texts)) for j in range(len(texts))]
    arrays = [np.fromiter(s, np.uint64) for s in sets]
    tables = fingerprints.sketches(arrays, fingerprints.PART_CELLS)
    a, b = np.array(pairs).T
    found = fingerprints.differences([arrays[i] for i in a], [arrays[j] for j in b], tables[:, a] - tables[:, b])
    assert [(set(x.tolist()), set(y.tolist())) for x, y in found] == [(sets[i] - sets[j], sets[j] - sets[i]) for i, j in pairs]
    prints, likeness = fingerprints.compare(texts, pairs)
    assert likeness == pytest.approx([len(sets[i] & sets[j]) / (len(sets[i] | sets[j]) or 1) if sets[i] | sets[j] else 1 for i, j in pairs])
    assert prints[3] == prints[4] and len(set(prints)) == len(texts) - 1


def test_next_text_follows_the_ids(spark):
    rows = spark.range(500).select(F.col("id").alias("doc_id"), F.concat(F.lit("t"), "id").alias("text")).repartition(7)
    got = {r.doc_id: r.next_text for r in fingerprints.with_next_text(rows, rows_per_range=60).collect()}
    assert got == {i: f"t{(i + 1) % 500}" for i in range(500)}


def test_backoff_scores_match_a_plain_model(spark, scratch, monkeypatch):
    # small limits, so that histories are split and pairs lie in many groups
    monkeypatch.setattr(language_model, "GROUP_TOKENS", 500)
    monkeypatch.setattr(language_model, "SPLIT_TOKENS", 20)
    draw = random.Random(5)
    texts = [" ".join(draw.choices("abcdefghijklmnop", range(1, 17), k=draw.randint(0, 60))) for _ in range(120)] + [None, "", " Q  zz\t", "A a"]
    docs = spark.createDataFrame([(i, t, i % 4 == 0, "x") for i, t in enumerate(texts)], "doc_id int, text string, words boolean, chunk string").repartition(3)
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("words"), path=f"{scratch}/model").collect()}

    tokens = [[*(t or "").lower().split(), "</s>"] for t in texts]
    pairs = [list(zip(["<s>", *t], t)) for t in tokens]
    n1 = Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    n2 = Counter(p for i, t in enumerate(pairs) if i % 4 for p in t)

    def kept(counts):
        of = language_model.discounts(spark.createDataFrame([(n,) for n in counts.values()], "n int"), "n")
        return {k: n * (of[n - 1] if n <= len(of) else 1) for k, n in counts.items()}

    d1, d2, total = kept(n1), kept(n2), sum(n1.values())
    p1 = {w: d / (total + 1) for w, d in d1.items()}
    unknown = 1 - sum(p1.values())

    def p(history, word):
        times = sum(n for (h, _), n in n2.items() if h == history) + 1
        if (history, word) in n2:
            return d2[history, word] / times
        after = [w for h, w in n2 if h == history]
        left = 1 - sum(d2[history, w] for w in after) / times
        return left / max(1 - sum(p1[w] for w in after), unknown) * p1.get(word, unknown) if after else p1.get(word, unknown)

    assert sum(p("a", w) for w in n1) + p("a", "never seen") == pytest.approx(1)
    assert len(got) == len(texts)
    for i, row in got.items():
        assert row.score == pytest.approx(sum(math.log10(p(*pair)) for pair in pairs[i]))
        assert row.base_score == pytest.approx(sum(math.log10((n1[w] + 1) / (total + len(n1) + 1)) for w in tokens[i]))
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (i % 4 == 0, len(tokens[i]), sum(w in n1 for w in tokens[i]), total)
    assert language_model.score_texts(docs.limit(0), F.col("words")).count() == 0
    assert language_model.score_texts(docs, F.lit(True)).agg(F.sum("n_known")).first()[0] == 0


def test_page_text_leaves_out_all_but_the_article():
    page = """<body><div class="cookie-notice">We use cookies on this page.</div><nav><a href=/>Home</a></nav>
      <div class=content><h1>Title</h1><p>First &amp; <b>bold</b>ly
      written paragraph.<p>Second one.<div class=advert>Buy!</div></div>
      <div class=comments><p>Nice article, thank you for it.</p></div><form>Name</form><footer>&copy; 2020</footer><script>x="<p>"</script>"""
    assert html_text.default_model().main_text(page) == "Title First & boldly written paragraph. Second one."
    assert html_text.default_model().main_text("") == ""


def test_page_heads_and_deep_nesting():
    text, article = html_text.default_model().main_text, "<p>A written paragraph of the article, long enough to count.</p>"
    want = "A written paragraph of the article, long enough to count."
    assert text(f"<head><script>x = '</head><body>'; y = 1</script><title>T</title></head><body>{article}") == want
    assert text(f"<title>T</title><meta charset=utf-8>{article}") == text(f"<html><head><title>T</title>{article}") == want
    assert want in text("<center>" * 20_000 + article)


def test_bounded_sample_gives_the_size_from_any_table(spark):
    from eventide.llm.tables import bounded_sample

    rows = spark.range(1_500_000).select(F.col("id").alias("doc_id"), F.lit("one text").alias("text"))
    assert [bounded_sample(rows, n).count() for n in (1, 1000)] == [1, 1000] and bounded_sample(rows.limit(5), 9).count() == 5


def test_words_of_any_length_count_and_numerals_do_not():
    assert language_id.words_of("½ ²³ 12 a½ B") == ["a½", "b"]
    assert "".join(language_id.words_of("x" * 100 + "y" * 30)) == "x" * 100 + "y" * 30
    model = language_id.train([(prose(i, 50), "aa") for i in range(9)] + [(prose(i, 50).translate(str.maketrans("abcdefgh", "mnopqrst")), "zz") for i in range(9)])
    assert model.identify(["½", "²³ 12", "abcabcabc" * 30])[:2] == [("und", 0.0, 0)] * 2
    # code-switched text is labelled word by word
    labels = model.label_words(" ".join(["abcd fgha ebbe cafe deaf"] * 3 + ["mnop stsm qnnq omrq pqmr"] * 3))
    assert [lang for _, lang in labels] == ["aa"] * 15 + ["zz"] * 15


def test_learned_labels_hold_on_unseen_documents(spark):
    root = os.environ["TEST_DATA_DIR"]
    docs = spark.read.parquet(f"{root}/sf0.01/documents.parquet")
    truth = {r.doc_id: r.lang for r in docs.collect()}
    held = [r for r in language_id.document_languages(spark, f"{root}/sf0.01").collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) > 0.97 * len(held)
    assert language_id.train([]).identify(["some text"]) == [("und", 0.0, 2)]


def test_toxic_sentences_are_found():
    # made-up insults stand for toxic words
    clean = [(prose(i, 80), 0) for i in range(60)]
    toxic = [(prose(100 + i, 40) + ". You zorgle fool. " + prose(200 + i, 40), 1) for i in range(30)]
    model = toxicity.train(clean + toxic)
    score, worst = model.score(prose(500, 60) + ". What a zorgle. " + prose(501, 60))
    assert score > 0.7 and "zorgle" in worst and model.score(prose(502, 100))[0] < 0.3
    assert 0 <= model.score("")[0] <= 1
    # repeating an ordinary word neither hides the insult nor makes one
    word = prose(502, 1).strip(".")
    assert model.score(f"{word} " * 300 + "zorgle fool")[0] == pytest.approx(model.score(f"{word} zorgle fool")[0])
    assert model.score(f"{word} " * 400)[0] == pytest.approx(model.score(word)[0])


def test_toxicity_of_documents(spark, scratch):
    """Null, empty and repeated rows, and columns called like the result's."""
    rows = [(i, prose(i, 60) + (" You zorgle fool." if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(240)] + [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame([(i, t, 9.0) for i, t, _ in rows], "doc_id bigint, text string, score double")
    docs.unionByName(docs.where("doc_id = 3")).write.parquet(f"{scratch}/toxic/documents.parquet")
    spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id bigint, toxic int").write.parquet(f"{scratch}/toxic/labels.parquet")
    found = toxicity.document_toxicity(spark, f"{scratch}/toxic").collect()
    truth = {i: x for i, _, x in rows}
    held = [r for r in found if r.held_out and truth[r.doc_id] is not None]
    assert len(found) == len(rows) + 1 and sum(r.predicted == truth[r.doc_id] for r in held) > 0.9 * len(held)


def test_every_pipeline_stage_takes_odd_rows(spark, docs, scratch):
    import corpus_pipeline

    spark.createDataFrame([(1, prose(2, 20)), (2, None)], "item_id bigint, text string").write.parquet(f"{scratch}/stages/benchmark.parquet")
    odd = docs.withColumns({"lang": F.lit("xx"), "n_chars": F.length("text").cast("bigint")})
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, odd, f"{scratch}/stages")
        assert stage(spark, odd.limit(0), f"{scratch}/stages").count() == 0
        if name != "byte_bpe":
            assert kept.columns == odd.columns and 0 < kept.count() <= odd.count()
