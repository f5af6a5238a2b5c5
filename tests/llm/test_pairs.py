"""Near-duplicates, repeated passages, benchmark passages and recurring lines on
small rows made up for these tests, against brute force where there is a rule."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mosaico.llm import chunks, decontamination, line_templates, simhash

DOCS = "doc_id long, text string, key int, fingerprint string"


def prose(seed: int, words: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices("abcdefghilmnoprstu", k=r.randint(3, 8))) for _ in range(words)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts], DOCS)


def test_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(5)
    a = rng.integers(-2**63, 2**63 - 1, 4000)
    b = a.copy()
    for _ in range(4):
        b ^= np.left_shift(np.int64(1), rng.integers(0, 64, 4000))
    assert all(set(x.tolist()) & set(y.tolist()) for x, y in zip(simhash.fuzzy_keys(a), simhash.fuzzy_keys(b)))


def test_groups_match_brute_force(spark):
    base = prose(1, 300)
    texts = [(10 + i, " ".join(base[:i * 9] + ["changed"] + base[i * 9 + 1:])) for i in range(20)]
    texts += [(100 + i, " ".join(prose(i + 50, 40))) for i in range(20)]
    texts += [(7, None), (8, ""), (9, " \n"), (6, "Two words"), (5, "two  WORDS"), (5, "two  WORDS")]
    prints = {i: simhash.text_fingerprint(t, 4) for i, t in texts}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    rows = simhash.near_duplicates(table(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in rows} == \
        {(i, prints[i], group[i]) for i in prints}
    assert simhash.near_duplicates(table(spark, [])).count() == 0


@pytest.mark.parametrize("max_distance", [4, 3])
@pytest.mark.parametrize("crowd", [2_000, 3])
def test_links_join_what_all_pairs_join(spark, max_distance, crowd):
    r = random.Random(11)
    centres = [r.getrandbits(64) for _ in range(6)]
    values = {c ^ sum(1 << b for b in r.sample(range(20), r.randint(0, 7))) for c in centres for _ in range(40)}
    group = {v: v for v in values}
    for _ in range(20):
        for v in values:
            group[v] = min(group[w] for w in values if (v ^ w).bit_count() <= max_distance)
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long"), max_distance, crowd).collect()
    found = {v: v for v in values}
    pairs = [(x.a % 2**64, x.b % 2**64) for x in links]
    assert all(0 < (a ^ b).bit_count() <= max_distance for a, b in pairs)
    for _ in values:
        for a, b in pairs:
            found[a] = found[b] = min(found[a], found[b])
    assert found == group and len(set(group.values())) > 6


def test_a_passage_is_found_wherever_it_stands(spark):
    passage = " ".join(prose(3, 60))
    texts = [(i, " ".join(prose(200 + i, 31 * i)) + f" {passage} " + " ".join(prose(300 + i, 50)))
             for i in range(1, 5)]
    texts += [(20 + i, " ".join(prose(400 + i, 200))) for i in range(5)] + [(30, None), (31, "")]
    rows = chunks.repeated_passages(table(spark, texts)).collect()
    assert {r.doc_id for r in rows} == {1, 2, 3, 4}
    assert [r.doc_id for r in rows if r.keep] == [1]
    whole = dict(texts)
    assert all(whole[r.doc_id].encode()[r.start:r.start + r.length].decode().strip() in f" {passage} "
               or r.words > 40 for r in rows)
    assert chunks.repeated_passages(table(spark, [])).count() == 0


def test_each_repeated_text_is_kept_once(spark):
    line, body, end = (" ".join(prose(i, n)) + "\n" for i, n in ((31, 30), (32, 80), (33, 6)))
    texts = [(1, line + " ".join(prose(34, 40))), (2, " ".join(prose(35, 40)) + "\n" + end),
             (3, line + body + "\n" + end), (7, line + body + "\n" + end)]
    left = {i: t.encode() for i, t in texts}
    for r in sorted(chunks.repeated_passages(table(spark, texts)).collect(), key=lambda r: -r.start):
        if not r.keep:
            left[r.doc_id] = left[r.doc_id][:r.start] + left[r.doc_id][r.start + r.length:]
    assert left == {1: texts[0][1].encode(), 2: texts[1][1].encode(), 3: f"{body}\n".encode(), 7: b""}


def test_benchmark_passages(spark):
    item = prose(4, 40)
    near = item[:39] + ["other"]
    far = item[:18] + prose(5, 22)
    texts = [(1, " ".join(prose(6, 30) + item + prose(7, 9))), (2, " ".join(prose(8, 3) + near).upper()),
             (3, " ".join(far)), (4, " ".join(prose(9, 90))), (5, None), (6, ""), (1, " ".join(item))]
    bench = spark.createDataFrame([(70, " ".join(item), 1), (71, "too short", 1), (72, None, 1)],
                                  "item_id long, text string, key int")
    rows = decontamination.find_leaks(table(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(1, 70), (2, 70)}
    assert {r.doc_id: round(r.similarity, 3) for r in rows} == {1: 1.0, 2: round(35 / 37, 3)}
    assert decontamination.find_leaks(table(spark, []), bench).count() == 0
    with pytest.raises(ValueError):
        decontamination.find_leaks(table(spark, texts), bench, radius=32)


def test_recurring_lines_with_a_variable_field(spark):
    line = "Printed on page {} by the public records office of the town"
    texts = [(i, f"{' '.join(prose(600 + i, 12))}\n{line.format(i)}\n\nend {i}") for i in range(1, 8)]
    texts += [(None, line.format(1)), (20, None), (21, ""), (22, line.format(9))]
    docs = table(spark, texts).withColumn("lines_dropped", F.lit("clash"))
    rows = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert len(rows) == len(texts)
    whole = dict(texts)
    for i in range(2, 8):
        assert rows[i].text == whole[i].replace(line.format(i) + "\n", "") and rows[i].lines_dropped == 1
    assert all(rows[i].text == whole[i] and rows[i].lines_dropped == 0 for i in (1, None, 20, 21))
    assert rows[22].text == ""


def test_frequent_field_values_stay_fields(spark):
    names = prose(40, 20)
    lines = [f"This story was sent in by {a} {b} who lives near the old town hall" for a in names for b in names]
    texts = [(i, f"{line}\nPage views: {i * 37}\n{i} {i + 1} {i * 3} rows") for i, line in enumerate(lines)]
    rows = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(table(spark, texts)).collect()}
    assert rows == {i: t if i == 0 else t.split("\n")[2] for i, t in texts}


@pytest.mark.parametrize("copies", [1, 40])
def test_sentences_that_differ_in_a_word_stay(spark, copies):
    ends = ["market", "garden", "river", "station", "harbour", "church", "school"]
    words = prose(41, 7 * copies)
    texts = [(i, f"She went to the {ends[i % 7] if i < 7 else w}\nSold on {i % 28 + 1} March {1990 + i % 30}\n{w}")
             for i, w in enumerate(words)]
    docs = table(spark, texts).withColumn("drops", F.lit("x")).withColumn("drops_of", F.lit(1))
    rows = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert all(rows[i] == "\n".join(t.split("\n")[::2]) for i, t in texts if i) and rows[0] == texts[0][1]


def test_changed_benchmark_passages_match_brute_force(spark):
    r = random.Random(12)
    phrase = "choose the best answer to each of the questions below"
    items = [(i, f"{phrase} {' '.join(prose(500 + i, r.randint(12, 40)))}") for i in range(60)]
    texts = [(1000, f"{' '.join(prose(900, 30))} {phrase} {' '.join(prose(901, 30))}")]
    for i, item in items:
        words = item.split()
        for _ in range(r.randint(0, 2)):
            words[r.randrange(len(words))] = "changed"
        texts.append((i, " ".join(prose(600 + i, r.randint(0, 30)) + words + prose(700 + i, r.randint(0, 30)))))

    def similarity(a, b):
        shared = sum((a & b).values())
        return shared / (a.total() + b.total() - shared)

    grams = lambda words: [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    want = set()
    for doc, text in texts:
        of = grams(text.split())
        for item, passage in items:
            wanted = grams(passage.split())
            # A shared shingle says where a window starts.
            starts = {max(k - o, 0) for k, g in enumerate(of) for o, w in enumerate(wanted) if g == w}
            best = max((similarity(Counter(of[k:k + len(wanted)]), Counter(wanted)) for k in starts), default=0)
            if best >= 0.8:
                want.add((doc, item, round(best, 6)))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = decontamination.find_leaks(table(spark, texts), benchmark).collect()
    assert {(x.doc_id, x.item_id, round(x.similarity, 6)) for x in found} == want
    assert 20 < len(want) < 60
    one_id = decontamination.find_leaks(table(spark, [(7, text) for _, text in texts]), benchmark).collect()
    assert {x.item_id for x in one_id} == {item for _, item, _ in want}
    in_blocks = decontamination.find_leaks(table(spark, texts), benchmark, block_shingles=400)
    assert sorted(map(tuple, in_blocks.collect())) == sorted(map(tuple, found))
    # The phrase that all items share lays windows for none of them.
    keyed = spark.createDataFrame([(i, [k, k + 1, *range(100 * i + 1000, 100 * i + 1008)]) for i in range(50) for k in [7]],
                                  "item_key long, wanted array<long>")
    assert decontamination.telling_shingles(keyed).where("shingle < 1000").count() == 0
