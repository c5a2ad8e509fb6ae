import corpus_pipeline
from corpus_pipeline import STAGES, run

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_whole_pipeline(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    ids = run(spark, sf0001)
    assert 0 < ids.count() < docs.count()
    assert ids.where("size(ids) = 0 or ids is null").count() == 0


def test_order_of_stages():
    assert [name for name, _ in STAGES] == ["quality", "near duplicates", "secrets", "mixing", "ids"]


def test_stages_take_odd_and_empty_tables(spark):
    """The key is made up for this test."""
    line = "A plain sentence with more than enough words to be kept by every stage, "
    rows = [(None, line + "one.", None, None, None), (1, line + "two.", "en", "a", 9), (2, line + "two.", "en", "a", 9),
            (3, None, "en", "b", 0), (4, f"{line}and AKIA{'Z9' * 8} too.", "en", "b", 1)]
    for docs in (spark.createDataFrame(rows, COLUMNS), spark.createDataFrame([], COLUMNS)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, "").columns == docs.columns
        after = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
        assert {r.doc_id for r in after.collect()} <= {None, 1, 3, 4}
        assert not corpus_pipeline.remove_secrets(spark, docs, "").where("text like '%AKIA%'").count()


def test_own_columns_stay(spark):
    """Columns that stages also use for results keep the documents' values."""
    own = ["quality", "kept", "slot", "offset", "block", "key", "row"]
    rows = [(i, f"Plain sentence number {i} has enough different words to stay in every single stage.", "en", "a", 1, *"abcdefg") for i in range(5)]
    docs = spark.createDataFrame(rows, COLUMNS + "".join(f", `{c}` string" for c in own))
    for _, stage in STAGES[:-1]:
        after = stage(spark, docs, "")
        assert after.columns == docs.columns
        assert {tuple(r) for r in after.select("doc_id", *own).collect()} <= {(i, *"abcdefg") for i in range(5)}
        assert after.count()


def test_one_of_each_copy_stays(spark):
    """Repeated rows, copies without an id, and different texts under one id."""
    one, two, three = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(7, one), (7, one), (7, one), (8, one + " end"), (None, one), (None, two), (None, two), (7, three), (9, None), (9, None), (10, None), (11, "")]
    docs = spark.createDataFrame([(i, text, "en", "a", 0) for i, text in rows], COLUMNS)
    after = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert len(after) == 6
    assert set(after) == {(7, one), (None, two), (7, three), (9, None), (10, None), (11, "")}


def test_ids_keep_the_order_of_the_mixed_table(spark, scratch):
    """Later files are larger, and a scan takes large files first."""
    rows = spark.range(0, 400, 1, 1).selectExpr("id doc_id", "repeat(concat('word', id, ' '), int(1 + id * id / 50)) text",
                                                "'en' lang", "'a' source", "0L n_chars")
    rows.repartitionByRange(8, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{scratch}/mixed")
    ids = corpus_pipeline.encode_texts(spark, spark.read.parquet(f"{scratch}/mixed"), "")
    assert [(r.position, r.doc_id) for r in ids.select("position", "doc_id").collect()] == [(i, i) for i in range(400)]
