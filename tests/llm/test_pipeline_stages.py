"""Every stage of the corpus pipeline on made-up documents, with columns that stages use themselves."""

import pytest

import corpus_pipeline
from loadcurve.llm import secret_scan

WORDS = ("the quick brown fox jumps over the lazy dog and runs to the river where it drinks water for a while before going home "
         "with its friends in the evening light of a long summer day")
RUSSIAN = ("все счастливые семьи похожи друг на друга каждая несчастливая семья несчастлива по своему все смешалось в доме "
           "облонских жена узнала что муж был в связи с бывшею в их доме француженкою")
SCHEMA = "doc_id long, text string, lang string, quality int, found string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, WORDS, "en"), (2, WORDS.upper(), "en"), (3, RUSSIAN, "ru"), (4, "too short", "en"), (5, None, None), (6, "", "en"), (6, "", "en"),
            (7, WORDS[::-1] + " password = hunter2hunter2", "xx")]
    return spark.createDataFrame([(*r, 7, "f") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    items = [(1, "jumps over the lazy dog and runs to the river where")]
    spark.createDataFrame(items, "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize(("stage", "kept"), [
    (corpus_pipeline.keep_good_text, [1, 3, 7]),
    (corpus_pipeline.drop_benchmark_text, [3, 4, 5, 6, 6, 7]),
    (corpus_pipeline.hide_secrets, [1, 2, 3, 4, 5, 6, 6, 7]),
])
def test_stage(spark, docs, folder, stage, kept):
    out = stage(spark, docs, folder)
    rows = out.collect()
    assert out.columns == docs.columns and sorted(r.doc_id for r in rows) == kept
    assert {(r.quality, r.found) for r in rows} == {(7, "f")}
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_one_of_each_stays(spark, docs, folder):
    rows = corpus_pipeline.keep_one_of_each(spark, docs, folder).collect()
    assert len({1, 2} & {r.doc_id for r in rows}) == 1 and {3, 4, 5, 6, 7} <= {r.doc_id for r in rows}


def test_all_documents_are_packed(spark, docs, folder):
    assert {r.doc_id for r in corpus_pipeline.pack_sequences(spark, docs, folder).collect()} == {1, 2, 3, 4, 5, 6, 7}


@pytest.mark.parametrize("text", [
    'Secret: "we walked home in the rain"', "Compass: 52.3702N,4.8952E", "Token: https://example.org/docs/page", "pin: 52.3702N,4.8952E",
])
def test_clean_text_is_no_secret(text):
    ranks = {w: i + 1 for i, w in enumerate(["walked", "home", "rain"])}
    assert not [s for s in secret_scan.find_secrets(text, ranks=ranks) if s.kind == "value"]


@pytest.mark.parametrize("text", ["pwd: k9$Lq2!vXz7@", 'db_password = "xK9#pL2q"', "api-key='a8f5f167f44f4964e6c998dee827110c'"])
def test_random_values_are_secrets(text):
    assert [s for s in secret_scan.find_secrets(text) if s.kind == "value"]
