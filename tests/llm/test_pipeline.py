"""Every stage takes what the one before kept and returns the columns of documents."""

import os

import corpus_pipeline


def test_stages_over_odd_rows(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns = docs.columns
    out = corpus_pipeline.run(spark, folder)
    assert out.where("not round_trip").count() == 0
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == columns and 0 < kept.count() < docs.count()
    assert corpus_pipeline.cut_repeats(spark, docs, folder).count() == docs.count()


def test_stages_keep_columns_whose_names_are_used_inside(spark):
    # Made-up texts in two invented languages.
    docs = [(k, ("lorem ipsum dolor " if k % 2 else "zwyk kret pyton ") * (3 + k) + f"word{k}", "xy"[k % 2], f"s{k % 3}", 9)
            for k in range(30)] + [(30, None, None, None, 0), (31, "", "x", "s1", 0)]
    rows = [(*d, 1.5, d[0], "g", b"k", 7, 8) for d in docs]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, "
                                        "size long, grp string, kept binary, rid long, `odd name` int")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, frame, "")
        assert out.columns == frame.columns and out.count() > 0
        assert all((r.score, r.size, r.grp, bytes(r.kept), r.rid, r["odd name"]) == (1.5, r.doc_id, "g", b"k", 7, 8)
                   for r in out.collect())
        assert stage(spark, frame.where("false"), "").count() == 0
    coded = corpus_pipeline.STAGES[-1][1](spark, frame, "")
    assert coded.count() == len(rows) and coded.where("not round_trip").count() == 0
