"""The pipeline's stages on rows built for the test; all texts are made up."""

import random

import corpus_pipeline

from tests.llm.test_corpus_operators import sentence


def test_each_stage_acts_on_what_the_last_one_kept(spark, scratch_dir):
    rng = random.Random(9)
    item, clean, copied = (sentence(rng, n) for n in (40, 90, 120))
    texts = [clean, copied, copied + " more", sentence(rng, 70) + " " + item, "too short",
             sentence(rng, 60) + " write to me@here.org", None]
    documents = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                      "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, scratch_dir)
        assert documents.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r.doc_id for r in documents.collect()))
    assert kept == [[0, 1, 2, 3, 5], [0, 1, 3, 5], [0, 1, 5], [0, 1, 5]]
    assert documents.where("doc_id = 5").first().text.endswith(" write to [EMAIL]")
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()} == {0, 1, 5}


def test_missing_and_shared_ids_do_not_change_what_is_dropped(spark, scratch_dir):
    rng = random.Random(12)
    item, copied, clean, other = (sentence(rng, n) for n in (40, 120, 90, 80))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(None, clean + " " + item), (None, clean), (4, other + " " + item), (4, other)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_benchmark_leaks(spark, documents, scratch_dir).collect()
    assert {tuple(r) for r in left} == {(None, clean), (4, other)}
    rows = [(7, copied), (9, copied + " more"), (9, clean), (None, copied + " again"), (7, copied), (7, copied + " end"),
            (None, other), (None, other + " more")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, documents, scratch_dir).collect()]
    assert len(left) == 3 and (9, clean) in left
    assert sorted(str(i) for i, _ in left) == ["7", "9", "None"]


def test_stages_leave_clashing_columns_alone(spark, scratch_dir):
    rng = random.Random(13)
    item = sentence(rng, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    extra = ["mine", 7, "r", 3, "c", "d"]
    names = "doc_id long, text string, kept string, n_words int, row string, id int, copies string, document string"
    copied = sentence(rng, 120)
    rows = [(1, copied, *extra), (1, copied, *extra), (2, copied + " more", *extra), (3, sentence(rng, 80), *extra)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = spark.createDataFrame(rows, names)
        found = stage(spark, documents, scratch_dir)
        assert found.columns == documents.columns
        assert {tuple(r)[2:] for r in found.collect()} == {tuple(extra)}
        nothing = stage(spark, documents.limit(0), scratch_dir)
        assert nothing.columns == documents.columns and nothing.collect() == []
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, names), scratch_dir)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_a_short_benchmark_item_in_ordinary_language_drops_nothing(spark, scratch_dir):
    rng = random.Random(14)
    spark.createDataFrame([(1, "car"), (2, "blue whale")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    texts = [sentence(rng, 20) + (" a car " if i % 2 else " ") + ("blue whale" if i == 7 else "") for i in range(2_000)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, documents, scratch_dir).collect()}
    assert left == set(range(2_000)) - {7}
