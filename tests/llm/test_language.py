"""Languages of held-out documents, and texts without letters. All texts are made up for the test."""

from __future__ import annotations

import time
import zlib
from collections import Counter

from pyspark.sql import functions as F

from revscope.llm.language import WORD, count_words, predict_languages, train_languages
from revscope.llm.queries import detect_languages


def test_number_signs_and_null_texts_are_no_language(spark):
    learn = [("the cat sat on the mat", "en", "x"), ("die katze liegt auf der matte", "de", "x"), ("a" * 50 + " b", "en", "x")]
    model = train_languages(spark.createDataFrame([(i, *row) for i, row in enumerate(learn)], "doc_id int, text string, lang string, word string"))
    assert "a" * 50 in model.tables[0] and len(model.tables[0]) == 13  # rare and long words stay
    texts = ["½ ²", "", None, "12 _ 3", " \n", "²the½mat³", "katze auf der matte", "THE CAT"]
    found = predict_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und"] * 5 + ["en", "de", "en"]
    assert all(0 <= r.score <= 1 for r in found)


def _seconds(work) -> float:
    taken = []
    for _ in range(3):
        start = time.process_time()
        work()
        taken.append(time.process_time() - start)
    return min(taken)


def test_words_are_counted_about_as_fast_as_a_text_is_split():
    for text in ["x²y ½ m² 12a_b ٣ab Ⅷ", "Ünï-cödé 東京２ 五 ª\U00020001", "a²a a", "", " "]:
        assert count_words(text) == Counter(WORD.findall(text.lower()))
    text = " ".join(f"some words {'abcdefghij'[i % 10]}été und größe" for i in range(40_000))
    assert _seconds(lambda: count_words(text)) < 10 * _seconds(lambda: Counter(text.lower().split()))


def test_held_out_documents_are_judged_right(spark, mid_dir):
    found = detect_languages(spark, mid_dir)
    assert found.schema.simpleString() == "struct<doc_id:bigint,held_out:boolean,lang_pred:string,score:double>"
    truth = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang", "text")
    rows = found.join(truth, "doc_id").collect()
    assert len(rows) == truth.count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    judged = [r for r in rows if r.held_out and r.lang and r.lang_pred != "und"]
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.97 * len(judged) > 100
    known = {r.lang for r in truth.where(F.col("lang").isNotNull()).select("lang").distinct().collect()}
    assert {r.lang_pred for r in rows} <= known | {"und"}
