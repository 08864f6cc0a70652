"""Each stage's decisions take effect, on documents made up for this."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, tmp_path):
    pick = random.Random(6)
    text = lambda n: " ".join("".join(pick.choice(("an", "er", "th", "on", "le", "qu")) for _ in range(4)) for _ in range(n))
    passage, item = text(80), text(30)
    docs = [(i, text(120) + (" idiot" if i % 5 == 0 else "")) for i in range(300)]
    docs += [(400, text(60) + " " + passage), (401, text(60) + " " + passage + " " + text(9)), (402, text(90) + " " + item + " " + text(20)), (403, docs[1][1]), (404, "short one"), (405, "Short one")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit("s"), "n_chars": F.length("text").cast("long")})
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(out) == {i for i in range(300) if i % 5} | {400, 401, 403, 404}
    assert passage in out[400].text and passage not in out[401].text and out[403].text == ""
    assert all(r.exact and r.n_chars == len(r.text) and 4 * r.n_tokens == len(r.token_ids) for r in out.values())
