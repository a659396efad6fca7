"""Check that the README example runs and that the README lists every query."""

import re
from datetime import date
from pathlib import Path

from martwright.cli import QUERIES
from tests.comparison import collect_sorted_rows
from tests.samples import write_csv

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_readme_example_builds_fact_table(spark, tmp_path):
    rows = [
        ("1", " hua hin", "2.1.2026", "฿1,200"),
        ("1", "Other", "", ""),
        ("2", "HUA HIN", "soon", "5"),
    ]
    namespace = {
        "spark": spark,
        "path": write_csv(
            tmp_path / "invoices.csv", ["Invoice", "City", "Day", "Total"], rows
        ),
    }
    exec(re.search(r"```python\n(.*?)```", README, re.DOTALL)[1], namespace)
    assert collect_sorted_rows(namespace["fact"]) == [
        (1, "1", date(2026, 1, 2), 1200, 1)
    ]
    assert collect_sorted_rows(namespace["rejects"].select("invoice", "reason")) == [
        ("2", "no date")
    ]


def test_readme_lists_every_query():
    assert [name for name in QUERIES if f"`{name}`" not in README] == []
