"""The corpus pipeline from end to end, on rows made up for this test."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, taken string"
SYLLABLES = ["ba", "re", "ti", "lo", "mun", "sa", "ker", "vi", "po", "dan", "el", "sha"]


def story(seed: int, words: int = 80) -> str:
    r = random.Random(seed)
    word = lambda: "".join(r.choices(SYLLABLES, k=r.randint(1, 3)))
    return "\n".join(" ".join(word() for _ in range(10)).capitalize() + "." for _ in range(words // 10))


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, scratch):
    notice = "Read more stories like this one on the front page of our paper"
    item = story(900, 30).replace("\n", " ")
    texts = {i: f"{story(i)}\n{notice}" for i in range(12)}
    texts |= {20: texts[3], 21: None, 22: "", 23: "too short", 24: f"{story(24)}\n{item}\n{story(25)}"}
    rows = [(i, t, "en", "a" if i % 2 else None, len(t or ""), "x") for i, t in texts.items()]
    rows.append((None, story(50), "en", "b", 0, "x"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(got) == {*range(12), None}
    assert all(r.taken > 0 and r.taken <= 2 * len(r.text.split()) for r in got.values())
    assert [i for i, r in got.items() if notice in r.text] == [0]
    assert all(r.text == story(i) and r.n_chars == len(r.text) for i, r in got.items() if i)


def test_empty_tables_pass_through_all_stages(spark, scratch):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    result = corpus_pipeline.run(spark, scratch)
    assert result.count() == 0 and result.columns == ["doc_id", "text", "lang", "source", "n_chars", "taken"]
