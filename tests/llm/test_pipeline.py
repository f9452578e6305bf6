"""The corpus pipeline on the small tables: every stage acts, and its columns stay."""

import corpus_pipeline



def test_stages(spark, small_dir, tmp_path):
    docs = before = spark.read.parquet(f"{small_dir}/documents.parquet")
    counts = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, small_dir).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        counts.append(docs.count())
        if i < 4:
            assert docs.dtypes == before.dtypes
    assert before.count() > counts[0] > counts[1] == counts[2] == counts[3] == counts[4]
    cut = spark.read.parquet(f"{tmp_path}/3")
    assert cut.where("n_chars != length(text)").count() == 0
    assert cut.join(before.select("doc_id", before.text.alias("old")), "doc_id").where("text != old").count() > 0


def test_missing_and_repeated_ids(spark, small_dir, tmp_path):
    """Each group of copies keeps one row, and every row loses its benchmark passage once."""
    passage = spark.read.parquet(f"{small_dir}/benchmark.parquet").where("size(split(text, ' ')) > 12").first().text
    # Made-up documents.
    first, second = (" ".join(f"{word}{i}" for i in range(60)) for word in ("tea", "jam"))
    leak = f"before {passage} after"
    made = [(None, first), (None, first), (None, second), (None, second), (7, leak), (7, leak), (None, leak), (8, "other words"), (9, "other words")]
    spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in made], "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    distinct = corpus_pipeline.keep_distinct(spark, docs, small_dir).collect()
    grouped = docs.groupBy(docs.columns).count().selectExpr("explode(array_repeat(struct(doc_id, text, lang, source, n_chars), CAST(count AS int))) AS row").select("row.*")
    assert corpus_pipeline.keep_distinct(spark, grouped, small_dir).count() == len(distinct)
    assert corpus_pipeline.keep_distinct(spark, docs.limit(0), small_dir).count() == 0
    assert sorted((r.doc_id or 0, r.text) for r in distinct) == sorted([(0, first), (0, second), (7, leak), (8, "other words")])
    cut = corpus_pipeline.cut_benchmark(spark, docs, small_dir).collect()
    assert len(cut) == len(made)
    assert sum(r.text.startswith("before") for r in cut) == 3
    assert not any(passage in r.text for r in cut) and all(r.n_chars == len(r.text) and r.source == "web" for r in cut)


def test_empty_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0
