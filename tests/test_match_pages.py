"""Tests for paginating matches within their source blocks. All records are synthetic."""

from tests.support import rows, settings
from tests.test_model_calls import make_csv_lines_df, make_questions_df
from twinrank.models import LanguageModel
from twinrank.operators.match_tables import MatchTables
from twinrank.plans import inference
from twinrank.runtime import BLOCK_ROWS
from twinrank.sources.batch_table import BatchTable


def test_pages_within_and_across_blocks_are_sent_without_materializing(
    spark, monkeypatch
):
    records = [("blue" if i % 50 == 7 else "red", str(i)) for i in range(1500)]
    csv_lines = make_csv_lines_df(spark, ["a", *map(",".join, records)])
    words = ["red", "blue", "green"]
    expected = []
    for query_id, word in enumerate(words):
        lines = [" | ".join(record) for record in records if record[0] == word]
        for page_no, start in enumerate(range(0, len(lines) or 1, 7), 1):
            body = "\n".join(lines[start : start + 7])
            expected.append(
                (query_id, page_no, f"{word}\nSources: a\n --- \n{body}", None)
            )

    echo_model = LanguageModel(lambda: lambda request: request.messages[1]["content"])
    store = BatchTable.scratch(spark, "calls")
    monkeypatch.delattr(inference, "materialize")
    with settings(spark, {BLOCK_ROWS: "512"}):
        pages = MatchTables(csv_lines, make_questions_df(spark, words)).paged_prompts(7)
        answers = inference.answer_prompts(
            store, pages, echo_model, ["query_id", "page_no"]
        )
    assert rows(answers) == expected
