"""Language identification by held-out accuracy and on odd texts."""

from __future__ import annotations

import random

from llm_rows import documents

from storefront.llm import language_id

# Made-up texts of common words for the test.
WORDS = {
    "en": "the of and to in is that it was for with as his on be at by this had not are but from or have they which one you were all".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont aux mais ou comme nous".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo como más pero sus le ya o este sí porque esta".split(),
}


def texts(lang, count, seed):
    draw = random.Random(f"{lang}{seed}")
    return [" ".join(draw.choices(WORDS[lang], k=40)) for _ in range(count)]


def model(spark, langs):
    rows = [(text, lang) for lang in langs for text in texts(lang, 60, 1)] + [(None, "en"), ("12", "fr"), ("no label", None)]
    return language_id.train(spark.createDataFrame(rows, "text string, lang string"))


def test_held_out_texts_and_odd_ones(spark, documents):
    learned = model(spark, WORDS)
    expected = [lang for lang in WORDS for _ in range(50)]
    rows = list(enumerate(text for lang in WORDS for text in texts(lang, 50, 2)))
    odd = [(900, None), (901, ""), (902, "123 !?\n"), (903, "…–"), (904, "a"), (905, "é"), (906, "the and of " * 50_000), (None, "the and of")]
    out = language_id.identify(documents(rows + odd), learned).collect()
    found = {row.doc_id: row for row in out}
    right = sum(found[k].lang_pred == lang for k, lang in enumerate(expected))
    assert len(out) == len(rows + odd) and right >= 0.97 * len(expected)
    assert all(found[k].lang_pred == "und" and found[k].score == 0 for k in (900, 901, 902, 903))
    assert all(found[k].lang_pred in WORDS for k in (904, 905)) and found[906].lang_pred == "en"
    assert all(0 <= row.score <= 1 for row in out)
    docs = documents(odd)
    kept = language_id.with_language(docs, learned)
    assert kept.columns == docs.columns and {row.doc_id for row in kept.collect()} == {904, 905, 906, None}
    assert all(row.lang in WORDS for row in kept.collect()) and kept.where("doc_id = 906").first().lang == "en"


def test_one_language_and_none(spark, documents):
    assert language_id.identify(documents([(1, "word")]), model(spark, ["fr"])).first().lang_pred == "fr"
    nothing = language_id.train(spark.createDataFrame([], "text string, lang string"))
    assert language_id.identify(documents([(1, "word")]), nothing).first().lang_pred == "und"


def test_held_out_is_a_third_of_the_ids(spark):
    marked = language_id.held_out(spark.range(3000).withColumnRenamed("id", "doc_id")).where("held_out").count()
    assert 900 < marked < 1100
