"""The command line, from CSV files to stored answers. The export is made up for the test."""

import pytest

from tests.support import rows
from twinrank.cli import main
from twinrank.sources import catalog
from twinrank.sources.batch_table import BatchTable

CSV_EXPORT = """Make,Model,Year,Trim Description
Avel,One,2022,Premium Package Sedan (2.4L 4cyl)
Borun,Two,2023,"Work truck,
long bed"
"""


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "cars.csv"
    path.write_text(CSV_EXPORT)
    return str(path)


def test_hybrid_loads_once_and_then_reuses_table_and_index(spark, export, tmp_path):
    answers_path = str(tmp_path / "answers")
    index_path = str(tmp_path / "index")
    command = [
        "hybrid",
        "--table",
        catalog.make_temp_table_name(spark, "cars"),
        "--title",
        "make",
    ]
    command += [
        "--body",
        "trim_description",
        "--index",
        index_path,
        "--answers",
        answers_path,
    ]
    main([*command, "--csv", export, "--ask", "premium sedans"])
    main(
        [
            *command,
            "--no-load",
            "--probes",
            "1",
            "--ask",
            "premium sedans",
            "--ask",
            "long bed",
        ]
    )
    stored_df = BatchTable(spark, answers_path).read().select("source_ids", "answer")
    assert rows(stored_df) == [([1, 2], "[Avel]"), ([2, 1], "[Borun]")]
    assert len(list(tmp_path.glob("index/*/vectors/cells/*"))) == 1

    with pytest.raises(ValueError, match="CSV export"):
        main([*command, "--ask", "anything"])


def test_any_word_answers_from_csv(export, tmp_path, capsys):
    main(
        [
            "any-word",
            "--csv",
            export,
            "--answers",
            str(tmp_path / "answers"),
            "--ask",
            "A sedan?",
        ]
    )
    assert (
        "Avel | One | 2022 | Premium Package Sedan (2.4L 4cyl)"
        in capsys.readouterr().out
    )
