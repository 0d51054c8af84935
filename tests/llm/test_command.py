"""Tests for the corpus query CLI."""

from __future__ import annotations

import pytest

from factorloom.llm.__main__ import QUERIES, main


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in QUERIES)


def test_query_writes_output(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("factorloom.llm.__main__.open_session", lambda _: spark)
    main(["document_tokens", sample_dir, f"{tmp_path}/tokens"])
    assert not spark.read.parquet(f"{tmp_path}/tokens").filter("round_trip").isEmpty()
