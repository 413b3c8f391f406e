"""Benchmark passages in training documents, found by winnowing.

A text's fingerprints are the smallest hash of ``GRAM`` neighbouring words in every stretch of
``WINDOW`` words.  Two texts that share a stretch share its fingerprint, so joining fingerprints
finds every document that can hold a benchmark window.  Only those documents are then compared
window by window, which extends the hits to the exact words.  Everything is built-in DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import table

WINDOW, GRAM = 10, 4
#: What stands between words; words are runs of digits, letters and characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_hashes(text: Column, between: str = BETWEEN_WORDS) -> Column:
    """Hashes of the words of a text, in order, with A-Z in lower case; null has no words."""
    words = F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), between), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def grams(hashes: Column, length: int) -> Column:
    """Hash of each run of ``length`` words, given the hashes of the words."""
    runs = F.slice(hashes, 1, F.greatest(F.size(hashes) - (length - 1), F.lit(0)))
    return F.transform(runs, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, length))))


def fingerprints(hashes: Column) -> Column:
    """Distinct smallest run hashes of all windows; none for texts shorter than a window."""
    # as the argument of a function the run hashes are worked out once, not once per window
    smallest = F.transform(F.array(grams(hashes, GRAM)), lambda runs: smallest_in_windows(runs, WINDOW - GRAM + 1))
    return F.array_distinct(F.get(smallest, F.lit(0)))


def smallest_in_windows(values: Column, width: int) -> Column:
    """Minimum of each ``width`` neighbouring values."""
    starts = F.slice(values, 1, F.greatest(F.size(values) - (width - 1), F.lit(0)))
    return F.transform(starts, lambda v, i: F.least(v, *(F.get(values, i + k) for k in range(1, width))))


def item_windows(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``item, hashes, length`` of each item with words; ``length`` is that of its windows."""
    return (items.select(F.col(id_col).cast("string").alias("item"), word_hashes(F.col(text_col)).alias("hashes"))
            .withColumn("length", F.least(F.size("hashes"), F.lit(WINDOW))).where("length > 0"))


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``document, n_hit, items`` for each document that holds a window of a benchmark item.

    A window is ``WINDOW`` consecutive words of an item, or the whole of a shorter item.
    ``document`` is the hash of id and text, by which rows with null or repeated ids are told
    apart; ``n_hit`` counts the document's words inside any occurrence, and ``items`` lists the
    ids, as text, whose windows occur.  Items without words match nothing.
    """
    texts = docs.select(document_key(id_col, text_col), F.col(text_col).alias("text"))
    hashed = texts.select("document", word_hashes(F.col("text")).alias("hashes"))
    windows = item_windows(items, item_id_col, item_text_col)
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())  # ten values at most

    sketches = [(fingerprints(F.col("hashes")) if n == WINDOW else grams(F.col("hashes"), n), n) for n in lengths]
    if not lengths:
        return hashed.where("false").select("document", F.lit(0).cast("bigint").alias("n_hit"), F.array(F.lit("")).alias("items"))
    tests = [windows.where(F.col("length") == n).select(F.explode(prints).alias("print")) for prints, n in sketches]
    wanted = tests[0]
    for test in tests[1:]:
        wanted = wanted.unionByName(test)
    prints = F.concat(*(prints for prints, _ in sketches))
    candidates = (hashed.select("document", F.explode_outer(prints).alias("print"))
                  .join(wanted.distinct(), "print", "left_semi").select("document").distinct())

    holders = None
    for n in lengths:
        own = windows.where(F.col("length") == n).select("item", F.explode(grams(F.col("hashes"), n)).alias("window"), "length")
        holders = own if holders is None else holders.unionByName(own)
    holders = holders.groupBy("window", "length").agg(F.array_sort(F.collect_set("item")).alias("items"))
    runs = F.array(*(F.struct(F.lit(n).alias("length"), grams(F.col("hashes"), n).alias("windows")) for n in lengths))
    found = (texts.join(candidates, "document", "left_semi").dropDuplicates(["document"])
             .select("document", word_hashes(F.col("text")).alias("hashes"))
             .select("document", F.inline(runs)).select("document", "length", F.posexplode("windows").alias("start", "window"))
             .join(holders, ["window", "length"]))
    # spans in order of their starts; each adds the words beyond what the spans before it reach
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach")),
        lambda done, span: F.struct(
            (done["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["reach"], span["start"]))).alias("words"),
            F.greatest(done["reach"], span["end"]).alias("reach")),
        lambda done: done["words"].cast("bigint"))
    return found.groupBy("document").agg(
        covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def document_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col)).alias("document")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its words, those from benchmark passages, and a digest of the items they come from."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = find_contamination(docs, table(spark, tables_dir, "benchmark"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (docs.select("doc_id", document_key("doc_id", "text"), F.size(word_hashes(F.col("text"))).cast("bigint").alias("n_words"))
            .join(hits, "document", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
                    F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                    F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated")))
