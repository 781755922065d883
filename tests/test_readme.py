"""Check that the README lists every query and that its examples run."""

import re
from pathlib import Path

from uptake.cli import QUERIES
from uptake.sources.tables import read_table

README = (Path(__file__).parents[1] / "README.md").read_text("utf-8")


def test_every_query_is_listed():
    assert [name for name in QUERIES if f"`{name}`" not in README] == []


def test_readme_examples_run(spark, odd_dir, tmp_path):
    subscribers = spark.range(600).selectExpr(
        "IF(id % 2 = 0, 'basic', 'plus') AS plan",
        "id * 1.5D AS minutes",
        "id % 36 AS months",
        "int(id % 36 < 6) AS left",
    )
    namespace = {
        "spark": spark,
        "policyholders": read_table(spark, odd_dir, "policyholders"),
        "prospects": read_table(spark, odd_dir, "prospects"),
        "subscribers": subscribers,
        "model_folder": str(tmp_path),
    }
    for example in re.findall(r"```python\n(.*?)```", README, re.DOTALL):
        exec(example, namespace)
    assert not namespace["scores"].isEmpty()
    assert (
        namespace["model"]
        .score(namespace["rows"])
        .filter("prediction <> left")
        .isEmpty()
    )
