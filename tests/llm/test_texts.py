"""Quality rules, toxicity, page texts, archives, token totals and source mixes
on small rows made up for these tests."""

import os
import random
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from mosaico.llm import extraction, layouts, mixing, quality, token_counts, toxicity, warc


def test_repeated_words_match_brute_force():
    r = random.Random(2)
    for n in (0, 3, 8, 9, 40, 300):
        words = [r.choice("ab") if n < 50 else r.choice("abc") * r.randint(1, 2) for _ in range(n)]
        windows = [tuple(words[i:i + 8]) for i in range(n - 7)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        assert quality.Text(" ".join(words)).n_repeat_words == len(covered)


def test_measures_of_odd_text():
    t = quality.Text("é#\u00a0x\n\n y\tz \ny\n y\tz \n")
    assert (t.n_words, t.word_chars, t.n_symbols, t.n_dup_lines) == (6, 9, 1, 1)
    assert quality.Text(None).n_words == 0


def test_only_rejected_rows_go(spark):
    good = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}x" for i in range(60))
    docs = spark.createDataFrame([(1, good, "a"), (2, "short", "b"), (3, None, "c"), (1, good, "a"),
                                  (4, " ".join(f"{w} |" for w in good.split()), "d")], "doc_id long, text string, n_words string")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [(1, good, "a")] * 2
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_toxic_sentences_are_learnt_from_documents():
    r = random.Random(3)
    word = lambda: "".join(r.choices("aeioustrn", k=r.randint(2, 7)))
    def text(toxic):
        sentences = [" ".join(word() for _ in range(8)) for _ in range(12)]
        if toxic:
            sentences[5] += " zorgel"
        return ". ".join(sentences)
    labels = [i % 3 == 0 for i in range(900)]
    texts = [text(y) for y in labels]
    model = toxicity.fit(texts[:600], labels[:600])
    right = 0
    for t, y in zip(texts[600:], labels[600:]):
        spans, p = model.sentences(t)
        right += (toxicity.document_score(p) >= 0.5) == y
        if y:
            start, end = spans[int(np.argmax(p))]
            assert "zorgel" in t[start:end]
    assert right >= 290
    # Length alone makes no text toxic, and hides no toxic sentence.
    long = [" ".join(word() for _ in range(8)) for _ in range(10_000)]
    assert toxicity.document_score(model.sentences(". ".join(long))[1]) < 0.5
    long[7000] = long[7000] + " zorgel"
    spans, p = model.sentences(". ".join(long))
    assert toxicity.document_score(p) >= 0.5 and int(np.argmax(p)) == 7000
    assert len(toxicity.fit(["one kind"] * 5, [0] * 5).sentences(None)[1]) == 0


def test_main_text_of_unseen_layouts(spark):
    trees = extraction.train(spark, 500)
    same = 0
    for seed in range(10**6, 10**6 + 100):
        page = extraction.parse(layouts.Page(seed).html())
        truth = np.array([50.0 if page.nodes[i].main else -50.0 for i in page.judged()])
        same += (extraction.main_text(page, trees.log_odds(np.array(extraction.features(page), float)))
                 == extraction.main_text(page, truth))
    assert same >= 60
    html = ("<body><nav><ul><li><a href=/>Home</a><li><a href=/b>Back</a></ul></nav><article><h1>A &amp; B</h1>"
            "<p>One <b>bold\n  word</b><p>Two &eacute; three four five six seven</article><script>var x='<p>'</script>")
    pages = spark.createDataFrame([(html,), (None,), ("",)], "html string")
    texts = [r[0] for r in pages.select(extraction.extract(F.col("html"), trees)).collect()]
    assert texts == ["A & B\nOne bold word\nTwo é three four five six seven", "", ""]
    article = "The old mill by the river was sold to a family from the next town in early spring."
    bare = [f"<html><head><title>x</title><body><p>{article}</p></body></html>", f"<title>x</title><p>{article}",
            f"<head><meta charset=utf-8><title>x</title><div><p>{article}</p></div>", article,
            f"<head><title>x</title>{article}", f"<html><body></body></html>{article}"]
    pages = spark.createDataFrame([(h,) for h in bare], "html string").coalesce(1)
    assert [r[0] for r in pages.select(extraction.extract(F.col("html"), trees)).collect()] == [article] * len(bare)


def test_pages_with_very_many_unclosed_elements_are_read_in_one_pass():
    for html in ("<div>" * 100_000 + "end", "<span><p>word " * 50_000, "<ul><li>x" * 50_000):
        page = extraction.parse(html)
        start = time.perf_counter()
        again = extraction.parse(html)
        assert time.perf_counter() - start < 15  # a search of all open elements takes minutes
        assert len(again.nodes) == len(page.nodes) > 50_000


def test_archive_round_trip(spark, scratch):
    same = "<p>é</p>" * 50
    rows = [(3, "http://a/\r\nX: y", same), (1, "http://b/", same), (9000, None, same), (2, "u", None), (4, "v", ""),
            (1, "http://b/", same), (None, "w", "alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("kind", F.lit(1))
    for name in ("a", "b"):
        warc.write_archive(pages, f"{scratch}/{name}", file_bytes=600)
    files = lambda name: {p.name: p.read_bytes() for p in Path(scratch, name).glob("*.warc.gz")}
    assert files("a") == files("b") and len(files("a")) > 3
    got = warc.read_archive(spark, f"{scratch}/a").collect()
    key = lambda x: (str(x[0]), x[1], str(x[2]))
    assert sorted(((r.page_id, r.record_type, r.refers_to) for r in got), key=key) == sorted([
        (1, "response", None), (1, "revisit", 1), (3, "revisit", 1), (9000, "revisit", 1),
        (2, "response", None), (4, "revisit", 2), (None, "response", None)], key=key)
    assert {r.page_id: r.payload_bytes for r in got} == {1: 450, 3: 450, 9000: 450, 2: 0, 4: 0, None: 5}
    assert [bytes(r.payload) for r in got if r.page_id == 1 and r.payload] == [same.encode()]
    warc.write_archive(pages.limit(0), f"{scratch}/none")
    assert warc.read_archive(spark, f"{scratch}/none").count() == 0


def test_archive_of_odd_ids(spark, scratch):
    r = random.Random(8)
    ids = [r.randint(-2**62, 2**62) for _ in range(600)] + [2**53 + 1, 2**53 + 2, None, None] + [77] * 200
    texts = [r.choice(["same", "again"]) if r.random() < 0.2 else f"page {i}" for i in range(len(ids))]
    pages = spark.createDataFrame([(i, "u", t) for i, t in zip(ids, texts)], "page_id long, url string, html string")
    manifest = warc.write_archive(pages.repartition(5), scratch, shard_bytes=500).collect()
    assert sum(m.records for m in manifest) == len(ids) and 5 <= len(manifest) <= 20
    assert max(m.records for m in manifest) < 200
    got = warc.read_archive(spark, scratch).collect()
    key = lambda i: (i is not None, i)
    assert sorted((r.page_id for r in got), key=key) == sorted(ids, key=key)
    smallest = {}
    for i, t in zip(ids, texts):
        if i is not None:
            smallest[t] = min(i, smallest.get(t, i))
    digest = {warc.base32_sha1(t.encode()): t for t in texts}
    for row in got:
        first = smallest.get(digest[row.payload_digest])
        if row.record_type == "response":
            assert bytes(row.payload).decode() == digest[row.payload_digest] and row.page_id == first
        else:
            assert row.refers_to == first
    assert sum(r.record_type == "response" for r in got) == len(set(texts))


def test_token_totals_follow_signed_batches(spark, scratch):
    ddl = "doc_id long, source string, lang string, tokenizer string, tokens long"
    old = spark.createDataFrame([(1, "a", "en", "t", 5), (2, "a", "en", "t", 7), (3, None, "en", "t", 2)], ddl)
    new = spark.createDataFrame([(1, "a", "en", "t", 6), (3, None, "en", "t", 2), (4, "b", None, "t", 9)], ddl)
    for name, changes in (("1", token_counts.signed_changes(old.limit(0), old)),
                          ("2", token_counts.signed_changes(old, new)), ("2", token_counts.signed_changes(old, new))):
        token_counts.commit_batch(changes, scratch, name)
    assert {tuple(r) for r in token_counts.token_totals(spark, scratch).collect()} == {
        ("a", "en", "t", 1, 6), (None, "en", "t", 1, 2), ("b", None, "t", 1, 9)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_tokens_of_a_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    df = spark.createDataFrame([("the cat",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(token_counts.count_tokens(F.col("t"), path)).collect()] == [2, 0, 0]


def test_mix_reaches_its_targets(spark):
    r = random.Random(4)
    sizes = {"a": 900, "b": 60, None: 300, "c": 2000, "z": 0}
    rows, doc = [], 0
    for source, total in sizes.items():
        rows.append((doc, None, source))
        while total > 0:
            n, doc = min(total, r.randint(1, 90)), doc + 1
            rows.append((doc, "\t w \n" * n, source))
            total -= n
        doc += 1
    weights = dict(zip(["a", "b", "c", "z", None], [3, 1, 2, 3, 1]))
    goal, free, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while free:  # share by weight, stop those above their limit, share again
        level = left / sum(weights[s] for s in free)
        above = {s for s in free if level * weights[s] > 2 * sizes[s]}
        goal |= {s: 2 * sizes[s] for s in above} or {s: level * weights[s] for s in free}
        left, free = left - sum(2 * sizes[s] for s in above), free - above if above else set()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.words_taken(mixing.mix_sources(docs)).collect()
    assert len(got) == len(rows)
    for source, total in sizes.items():
        of = [x for x in got if x.source == source]
        assert sum(x.size for x in of) == total and all(x.source_size == total for x in of)
        assert all(abs(x.target - goal[source]) < 1e-6 and x.taken <= 2 * x.size for x in of)
        assert abs(sum(x.taken for x in of) - goal[source]) <= 0.02 * goal[source] + 3
    assert mixing.words_taken(mixing.mix_sources(docs.limit(0))).count() == 0


def test_small_sources_meet_their_target_in_a_large_corpus(spark):
    small = spark.createDataFrame([(1000 + i, "two words", f"small {i}") for i in range(20)],
                                  "doc_id long, text string, source string")
    large = spark.range(100).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), 200_000).alias("text"),
                                    F.lit("large").alias("source"))
    mix = mixing.mix_sources(large.union(small))
    taken = {r.id: r.taken for r in mixing.words_taken(mix).where("source != 'large'").collect()}
    assert taken == {1000 + i: 4 for i in range(20)}
    half = F.sum(F.when(F.col("place") < 0.5, F.col("n_words")))
    row = mix.schedule.agg(half.alias("half"), F.sum("n_words").alias("whole"), F.max("place").alias("last")).first()
    assert abs(row.half - row.whole / 2) <= 200 and row.last < 1


def test_every_part_of_the_schedule_holds_all_streams_in_their_share(spark):
    slots = {"a": 700, "b": 100, "c": 1, "d": 0, "e": 333}
    targets = spark.createDataFrame(list(slots.items()), "stream string, slots long")
    rows = mixing.place_slots(targets, slot_range=64).collect()
    assert sorted((r.stream, r.slot) for r in rows) == sorted((s, i) for s, n in slots.items() for i in range(n))
    assert len({r.place for r in rows}) == len(rows) and all(0 <= r.place < 1 for r in rows)
    for r in rows:  # slots follow their order, and none is far from its even place
        assert abs(r.slot - r.place * slots[r.stream]) < 6
    by_stream = sorted((r.stream, r.place, r.slot) for r in rows)
    assert all(a[2] < b[2] for a, b in zip(by_stream, by_stream[1:]) if a[0] == b[0])
    assert mixing.place_slots(targets.limit(0)).count() == 0
