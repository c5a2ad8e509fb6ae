from pyspark.sql import functions as F

from encore.llm.quality_classifier import scored_quality


def test_held_out_labels(spark, sf001):
    """The labels take no part in training."""
    judged = scored_quality(spark.read.parquet(f"{sf001}/documents.parquet"))
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    rows = judged.drop("quality").join(labels, "doc_id").select("kept", "quality").collect()
    share = {label: sum(r.kept for r in rows if r.quality == label) / sum(r.quality == label for r in rows) for label in (0, 1)}
    assert share[1] > 0.98 and share[0] < 0.15


def test_odd_texts(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "word", None), (3, "word", None), (None, "A plain line of words.", "c"), (5, "a " * 90_000, "d")]
    found = scored_quality(spark.createDataFrame(rows, "doc_id long, text string, n_words string")).collect()
    assert sorted((r.doc_id or 0, r.n_words or "", r.quality) for r in found)[:5] == [
        (0, "c", 1.0), (1, "a", 0.0), (2, "b", 0.0), (3, "", 1.0), (3, "", 1.0)]


def test_no_documents(documents):
    assert scored_quality(documents([])).count() == 0


def test_rare_poor_documents_are_found(spark, sf001):
    """Eight poor documents among thousands, of which an even draw of 400 examples would hold none or one."""
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").join(labels, "doc_id")
    good = known.where("label = 1").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(20))))
    poor = known.where("label = 0").orderBy("doc_id").limit(8).withColumn("copy", F.lit(0))
    docs = good.union(poor).withColumn("doc_id", F.col("doc_id") * 100 + F.col("copy"))
    kept = {r.label: r.share for r in scored_quality(docs, most_examples=400).groupBy("label").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.98 and kept[0] <= 0.25
