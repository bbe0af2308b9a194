"""Hand-made messages (invented for the test) through the tokenizers and the tagger."""

from flintwork.functions import text


def test_tokenizers_on_odd_text(spark):
    df = spark.createDataFrame([("  Hi?! there.. 3.5 ok\tdon't  ",), ("",), ("...",)], "c string")
    rows = df.select(text.whitespace_tokens("c").alias("w"), text.word_tokens("c").alias("t"),
                     text.sentences("c").alias("s")).collect()
    assert rows[0].w == ["hi?!", "there..", "3.5", "ok", "don't"]
    assert rows[0].t == ["Hi", "there", "ok", "don"]
    assert rows[0].s == ["Hi?!", "there..", "3.5 ok\tdon't"]
    assert rows[1].w == [] and rows[1].t == [] and rows[1].s == []
    assert rows[2].s == ["..."]
