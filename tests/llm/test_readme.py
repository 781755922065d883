"""Test that the examples in the ``uptake.llm`` README run."""

import re
from importlib.resources import files

from tests.llm.corpus import create_documents_df


def test_readme_examples_run(spark, small_dir, tmp_path):
    namespace = {
        "docs": create_documents_df(spark, [(1, "a few words", "en")]),
        "pages": spark.read.parquet(f"{small_dir}/pages.parquet"),
        "output": str(tmp_path / "shards"),
    }
    readme = (files("uptake.llm") / "README.md").read_text("utf-8")
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert namespace["annotated"].first().language == ("en", 1.0)
    assert not spark.read.parquet(namespace["output"]).isEmpty()
