"""Tests for multiline CSV records. All data is synthetic, and any malformed input is intentional."""

import random
from hireledger.runtime.literals import create_local_df
from hireledger.sources.csv_files import CsvFolder
from hireledger.sources.quoted_lines import join_quoted_lines
from tests.support import sorted_rows


def test_multiline_records_are_reassembled_across_blocks(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a", ",", '""', "\n", "\r\n", "\r", " "], k=size % 23))
        for size in range(300)
    ]
    records = [f'{record_id},"{text}"' for record_id, text in enumerate(texts)]
    content = "".join(
        record + rng.choice(["\n", "\r\n", "\n \n"]) for record in records
    )
    lines = [(1, *line) for line in enumerate(content.split("\n"), 1)]
    records_df, malformed_df = join_quoted_lines(
        create_local_df(spark, lines, "file_id long, line_no long, line_text string"), 3
    )
    assert sorted_rows(records_df, "line_no", "line_text") == list(
        enumerate(records, 1)
    )
    assert malformed_df.isEmpty()
