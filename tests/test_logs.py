"""Tests for reading audit logs from text files. Log lines are synthetic and some are malformed."""

from __future__ import annotations

from chartmill.auditing.logs import audit_run_summary
from chartmill.sources.logs import read_log_lines
from tests.comparison import assert_rows, collect_sql_rows
from tests.folders import write_input_tables
from tests.hostile import FuzzTableGenerator


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    numbered_lines = []
    for log_id in range(2):
        lines = [text for _, _, text in FuzzTableGenerator(seed=log_id).log(0)] + [
            "",
            "crashed",
        ]
        (tmp_path / f"logs/site-{log_id}.log").write_text(
            "\n".join(lines), encoding="utf-8"
        )
        numbered_lines += [
            (log_id, line_number, text) for line_number, text in enumerate(lines, 1)
        ]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")

    lines_df = read_log_lines(session, f"{tmp_path}/logs")
    runs_df = audit_run_summary(session, f"{tmp_path}/logs")

    assert_rows(lines_df.drop("log_id"), [line[1:] for line in numbered_lines])
    expected = collect_sql_rows(
        write_input_tables(tmp_path / "in", audit_lines=numbered_lines),
        "audit_run_summary",
    )
    assert_rows(runs_df.drop("log_id"), [list(run.values())[1:] for run in expected])
