"""What counts as a letter when a language is identified."""

from pulsewatch.llm.language import UNDETERMINED, learn_and_identify


def test_texts_without_letters_have_no_language(spark):
    known = [(i, text * 20, lang) for i in range(40) for text, lang in [[("the cat and the dog ", "en"), ("der hund und die katze ", "de")][i % 2]]]
    signs = ["² ½ Ⅷ ①", "12 _ 3", "😀 …", "", None]
    rows = known + [(100 + i, text, None) for i, text in enumerate(signs)] + [(200, "1 ª the cat", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in learn_and_identify(docs).collect()}
    assert [found[100 + i] for i in range(len(signs))] == [UNDETERMINED] * len(signs)
    assert found[200] == "en" and found[1] == "de"
