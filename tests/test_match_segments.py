"""Tests that full match tables are written in order without a sort. All records are synthetic."""

import pyarrow.parquet as pq

from tests.test_model_calls import make_csv_lines_df, make_questions_df
from twinrank.operators.match_tables import MatchTables
from twinrank.sources.batch_table import BatchTable


def test_segments_are_written_in_order_without_global_sort(
    spark, tmp_path, capsys, either_plan
):
    records = [("red" if i % 3 else "blue", str(i)) for i in range(2000)]
    csv_lines = make_csv_lines_df(spark, ["a", *map(",".join, records)])
    words = ["red", "blue", "green"]
    segments = MatchTables(csv_lines, make_questions_df(spark, words)).segments()
    segments.explain()
    assert "rangepartitioning(query_id" not in capsys.readouterr().out

    BatchTable(spark, str(tmp_path), compression="zstd").replace(segments)
    texts = ["", "", ""]
    for file in sorted(tmp_path.rglob("part-*.parquet")):
        for row in pq.read_table(file).to_pylist():
            texts[row["query_id"]] += row["text"]
    bodies = (
        "\n".join(" | ".join(row) for row in records if row[0] == word)
        for word in words
    )
    assert texts == ["a\n --- \n" + body for body in bodies]
