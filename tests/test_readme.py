"""Tests that the README example runs as written."""

import re
from pathlib import Path

from twinrank.queries.dataset import Dataset


def test_readme_example_runs(spark, awkward, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    dataset = Dataset(spark, awkward)
    namespace = {
        "cars": dataset.cars,
        "questions": dataset.questions,
        "changes": dataset.changes,
    }
    namespace |= {"spark": spark, "shared": tmp_path}
    exec(example, namespace)
    assert not any(
        namespace[name].isEmpty() for name in ("hits", "affordable", "current_hits")
    )
    assert namespace["answers"].count() == dataset.questions.count()
