"""Shared fixtures for the corpus operator tests: document directories and query plan capture."""

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    table = corpus.create_documents_df(
        spark, corpus.make_edge_case_documents()
    ).toArrow()
    return corpus.write_table(tmp_path_factory.mktemp("corpus"), "documents", table)


@pytest.fixture(params=["sample_dir", "odd_corpus_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of each DataFrame written during the test."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def capture_write(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_write))
    return plans
