"""The whole pipeline on a small corpus made up for the test, odd rows included."""

from pyspark.sql import functions as F

import corpus_pipeline as p


def test_stages_keep_clean_documents(spark, tmp_path):
    clean = [" ".join(f"word{chr(97 + i % 26)}{chr(97 + j % 26)}{i * j}" for j in range(80)) for i in range(30)]
    item = " ".join(f"item{i}" for i in range(20))
    rows = [(i, t, "en", "site") for i, t in enumerate(clean)]
    rows += [(100 + i, clean[0].upper() if i % 2 else clean[0], "en", "site") for i in range(9)]
    rows += [(200, item, "en", "site"), (201, clean[1] + " " + clean[2] + " " * 3 + clean[3], "de", None),
             (300, None, None, None), (301, "", "en", "x"), (302, "?! 12", "en", "site"), (303, "y " * 50_000, None, "site")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    now = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in p.STAGES[:-1]:
        columns = now.dtypes
        now = stage(spark, now, str(tmp_path))
        assert now.dtypes == columns
    assert {r.doc_id for r in now.collect()} == {*range(30), 201, 303}
    packed = p.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {*range(30), 201, 303}
    unknown = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = {r.doc_id for r in p.identify(spark, unknown, str(tmp_path)).collect()}
    assert kept == {row[0] for row in rows} - {300, 301, 302}  # these have no letter
    empty = docs.limit(0)
    for _, stage in p.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0


def test_further_columns_pass_every_stage(spark, tmp_path):
    """Whatever their names, they come out as they went in."""
    names = ["score", "n_dropped", "_stays", "_host", "_text", "_hash", "n_words", "items", "fingerprint", "lang_pred", "a.b"]
    menu = "Home | News | About"
    rows = [(i, f"{menu}\n" + " ".join(f"word{chr(97 + (i * j) % 26)}{i}{j}" for j in range(60)), "en", "site", 0,
             *[f"{name} {i}" for name in names]) for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", "n_chars", *names])
    spark.createDataFrame([(1, "one two three")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    now = docs
    for _, stage in p.STAGES[:-1]:
        now = stage(spark, now, str(tmp_path))
        assert now.dtypes == docs.dtypes
    got = now.collect()
    assert len(got) == 20 and all(menu not in r.text for r in got)
    assert {tuple(r)[5:] for r in got} == {row[5:] for row in rows}
    assert p.STAGES[-1][1](spark, now, str(tmp_path)).count() >= 20
