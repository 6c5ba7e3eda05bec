import corpus_pipeline


def test_each_stage_keeps_the_documents_columns(spark, sf0001):
    docs = corpus_pipeline.read_table(spark, sf0001, "documents")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    assert corpus_pipeline.run(spark, sf0001).count() == before


def made_up(spark, tmp_dir, docs, labels=(), benchmark=()):
    """Tables with texts invented for the tests."""
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    spark.createDataFrame(list(benchmark), "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_dir}/documents.parquet")
    return spark.read.parquet(f"{tmp_dir}/documents.parquet")


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


A, B = (" ".join(f"{c}{i}" for i in range(30)) for c in "ab")


def test_repeated_ids_and_rows_lose_no_text(spark, tmp_dir):
    rows = [(1, A), (1, A), (5, A), (5, B), (6, None), (6, None), (None, B + " more"), (None, "alone")]
    docs = made_up(spark, tmp_dir, [(i, t, "en", "s") for i, t in rows])
    got = kept(corpus_pipeline.one_of_each_group(spark, docs, tmp_dir))
    assert len(got) == 5 and [t for _, t in got].count(A) == 1
    assert [t for _, t in got].count(None) == 2 and {t for _, t in got} & {B, B + " more"} and (None, "alone") in got


def test_without_labels_all_documents_stay(spark, tmp_dir):
    docs = made_up(spark, tmp_dir, [(1, A, "en", "s"), (None, None, None, None)])
    assert kept(corpus_pipeline.good_quality(spark, docs, tmp_dir)) == kept(docs)


def test_short_benchmark_items_reject_nothing(spark, tmp_dir):
    inside = " ".join(A.split()[3:13])
    docs = made_up(spark, tmp_dir, [(1, A, "en", "s"), (2, B + " tiny item", "en", "s"), (3, None, "en", "s")],
                   benchmark=[(1, "tiny item"), (2, inside), (3, None)])
    assert kept(corpus_pipeline.not_in_benchmark(spark, docs, tmp_dir)) == [(2, B + " tiny item"), (3, None)]


def test_empty_tables_pass_through(spark, tmp_dir):
    made_up(spark, tmp_dir, [])
    assert corpus_pipeline.run(spark, tmp_dir).count() == 0
