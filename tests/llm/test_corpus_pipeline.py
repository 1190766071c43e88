"""The stages in a row: what goes, what stays, and in which form."""

from revcast.io import read_table


def test_stages_take_effect(spark, mid_folder):
    import corpus_pipeline
    from revcast.llm.decontamination import find_leaks
    from revcast.llm.personal_data import report_personal_data
    from revcast.llm.quality import judge_quality
    from revcast.llm.similar_texts import link_texts

    docs = read_table(spark, mid_folder, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, mid_folder).cache()
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > counts[0] // 2
    assert judge_quality(docs, read_table(spark, mid_folder, "labels")).where("base_failed").count() == 0
    assert link_texts(docs).where("n_links > 0").count() == 0
    assert find_leaks(docs, read_table(spark, mid_folder, "benchmark")).count() == 0
    assert report_personal_data(docs).where("n_email + n_ip + n_card + n_phone > 0").count() == 0
    packed = corpus_pipeline.run(spark, mid_folder)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_repeated_rows_and_rows_without_an_id(spark, small_folder):
    import corpus_pipeline

    item = read_table(spark, small_folder, "benchmark").where("text is not null").first()["text"]
    words = [f"w{i}" for i in range(60)]
    text, near, other = " ".join(words), " ".join([*words[:-1], "x"]), "words of its own that no other row has"
    rows = [(1, text), (1, text), (None, near), (None, text), (None, other), (None, other), (3, item), (None, f"{item} {other}"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    once = corpus_pipeline.keep_one_of_similar(spark, docs, small_folder)
    assert sorted(map(str, map(tuple, once.collect()))) == sorted(map(str, [(1, text), (None, other), (3, item), (None, f"{item} {other}"), (4, None)]))
    clean = corpus_pipeline.drop_leaked(spark, once, small_folder)
    assert sorted(map(str, map(tuple, clean.collect()))) == sorted(map(str, [(1, text), (None, other), (4, None)]))
