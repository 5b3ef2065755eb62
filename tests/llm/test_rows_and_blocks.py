"""Extra columns with clashing names, texts cut into blocks, and credentials in
unusual places, on small rows made up for the tests."""

import os

import numpy as np
import pytest

import corpus_pipeline
from tableload.llm import contamination, credentials, fingerprints, importance, language, mixing, toxicity
from tableload.sinks.targets import workspace_root

CLASHING = ("_id", "_key", "_copies", "_copy", "_toxic", "id", "key", "copies", "toxic", "group", "size")


@pytest.fixture
def docs(spark):
    texts = ["the cat sat on the mat", "the cat sat on the mat", None, "", "a dog ran", "one two three four five"]
    rows = [(i // 2, t, "web" if i % 2 else None, *range(len(CLASHING))) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, "
                                       + ", ".join(f"{c} int" for c in CLASHING))


def test_extra_columns_never_clash(spark, docs):
    items = spark.createDataFrame([(1, "a dog ran")], "item_id long, text string")
    for kept in (fingerprints.keep_one_per_group(docs), contamination.drop_contaminated(docs, items),
                 mixing.apply_mix(docs)):
        assert kept.columns == docs.columns
        assert all(tuple(r)[3:] == tuple(range(len(CLASHING))) for r in kept.collect())
    assert sorted(r.text or "" for r in fingerprints.keep_one_per_group(docs).collect()) == \
        ["", "a dog ran", "one two three four five", "the cat sat on the mat"]
    assert "a dog ran" not in {r.text for r in contamination.drop_contaminated(docs, items).collect()}
    labels = spark.createDataFrame([(0, 1), (2, 0)], "doc_id long, toxic int")
    assert toxicity.learn_toxicity(docs, labels) is not None


def test_a_mix_takes_rows_as_often_as_planned(spark):
    rows = [(i, "word " * (1 + i % 7), "abc"[i % 3]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = {r.doc_id: r for r in mixing.mix_sources(docs).collect()}
    taken = {}
    for r in mixing.apply_mix(docs).collect():
        taken[r.doc_id] = taken.get(r.doc_id, 0) + 1
    for i, r in plan.items():
        assert r.taken // r.size <= taken.get(i, 0) <= -(-r.taken // r.size)


def test_block_size_does_not_change_what_is_counted(monkeypatch):
    text = "Ein Wort\tund noch\neins, été là-bas " * 40
    letters, tables = language.letter_table(), importance.power_tables()

    def subwords():
        return np.sort(np.concatenate(list(language._subwords(text, letters))))

    whole, grams = subwords(), importance.gram_counts(text.encode(), tables)
    for size in (32, 57):
        monkeypatch.setattr(language, "BLOCK", size)
        monkeypatch.setattr(importance, "BLOCK", size)
        assert np.array_equal(subwords(), whole)
        assert np.array_equal(importance.gram_counts(text.encode(), tables), grams)


@pytest.mark.parametrize("before", ["the password is: ", "passphrase := ", '"passphrase" => "', "pwd:\n", "DB_PASS=",
                                    "pwd = ", "login is "])
def test_credentials_are_found_after_any_separator(before):
    value = "x7!Kp9#vQ2z"  # made up
    spans = credentials.find_credentials(f"Note {before}{value}\" end")
    assert (5 + len(before), 5 + len(before) + len(value), "guess") in spans


@pytest.mark.parametrize("prose", ["The password is required for everyone.", "You shall not pass: nothing ever does.",
                                   "Login:\nsomething simple follows here", "This token is still available today"])
def test_prose_holds_no_credentials(prose):
    assert not [s for s in credentials.find_credentials(prose) if s[2] == "guess"]


def test_the_pipeline_takes_extra_columns_and_cleans_up(spark, tmp_path):
    from pyspark.sql import functions as F
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    docs.withColumns({c: F.lit(1) for c in CLASHING}).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{source}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")

    def folders():
        root = workspace_root(spark).removeprefix("file:")
        return {f"{kind}/{f}" for kind in os.listdir(root) if kind.startswith("tableload-")
                for f in os.listdir(f"{root}/{kind}")}

    before = folders()
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert 0 < result.count()
    left = {f.split("/")[0].removeprefix("tableload-") for f in folders() - before}
    assert left == {"tokens", "token-files", "token-starts", "pipeline-tokens"}
