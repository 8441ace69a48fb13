"""The five stages on a small corpus. All texts are made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, tokens string, lang_accepted boolean, n_words long"


def test_stages_take_effect_one_after_the_other(spark, scratch):
    draw = random.Random(1)
    spoken = {"aa": ["".join(draw.choices("abcdef", k=5)) for _ in range(300)], "zz": ["".join(draw.choices("uvwxyz", k=5)) for _ in range(300)]}

    def says(lang, n):
        return " ".join(draw.choices(spoken[lang], k=n))

    texts = {n: (says(lang, 60), lang) for n, lang in enumerate(["aa", "zz"] * 60)}
    item, passage = says("aa", 30), says("zz", 40)
    texts |= {200: (None, None), 201: ("", "aa"), 202: ("12 34 !", None), 210: (texts[3][0], "zz"), 211: (texts[3][0] + " uvwxy", None), 220: (f"{says('aa', 9)} {item} {says('aa', 5)}", "aa"),
              230: (f"{passage} {says('zz', 30)}", "zz"), 231: (f"{says('zz', 30)} {passage}", None)}
    rows = [(n, text, lang, "web", len(text or ""), "kept", False, -1) for n, (text, lang) in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {row.doc_id: row for row in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == set(texts) - {200, 201, 202, 210, 211, 220}
    assert all(row.decodes and row.tokens and row.lang_accepted is False and row.n_words == -1 for row in found.values())
    assert found[5].text == texts[5][0] and found[230].text == texts[230][0]
    assert found[231].text.split() == texts[231][0].split()[:30] and found[231].n_chars == len(found[231].text)


def test_no_documents_and_no_labels(spark, scratch):
    none = spark.createDataFrame([], COLUMNS)
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, scratch).isEmpty()
    unlabelled = spark.createDataFrame([(1, "some text", None, "", 9, "", True, 2)], COLUMNS)
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, scratch).agg(F.count("*")).first()[0] == 1
