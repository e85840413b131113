"""The corpus pipeline from documents to packed sequences, on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_operators import words


def test_pipeline_drops_what_its_stages_reject_and_keeps_the_rest(spark, tmp_path):
    # The insults are made up.
    rng = np.random.default_rng(3)
    texts = {i: words(i, 80) for i in range(400)}
    toxic = [i for i in texts if i % 5 == 0]
    for i in toxic:
        texts[i][10:13] = rng.choice(["grobnik", "vorbled", "snarkwit"], 3)
    rows = [(i, " ".join(text)) for i, text in texts.items()]
    rows += [(1001, " ".join(texts[1])), (1002, " ".join([*texts[2][:-1], "changed"])), (1003, None), (1004, "")]
    rows += [(1005, "a row that stands twice")] * 2 + [(None, "a text without an identifier")]
    made = spark.createDataFrame(rows, "doc_id long, text string").select(
        "*", F.lit("en").alias("lang"), F.lit("web").alias("source"), F.length("text").cast("long").alias("n_chars")
    )
    made.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(300)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    kept = {None if np.isnan(i) else int(i) for i in pieces.doc_id}
    assert kept - {1003, 1004} == {i for i in texts if i not in toxic} | {1005, None}
    assert (pieces[pieces.doc_id == 1005].start == 0).sum() == 1
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048
