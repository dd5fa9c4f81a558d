"""End-to-end CLI tests, from initial ingestion through search."""

import pytest

from shelfrank.cli import main
from shelfrank.plans import reports_sql
from tests.comparison import assert_equals_sql

pytestmark = pytest.mark.usefixtures("spark")


def test_ingest_to_search_end_to_end(odd_dir, tmp_path, capsys):
    def run_cli(command: str, *options: str) -> list[list[str]]:
        main([command, "--shop", str(tmp_path), *options])
        return [line.split("\t") for line in capsys.readouterr().out.splitlines()]

    run_cli("ingest", "--data", odd_dir, "--day", "2024-03-01")
    run_cli("build-index")
    run_cli("build-vectors", "--encoder", f"{odd_dir}/token_vectors.parquet")
    assert run_cli("search", "--text", "tan") == []

    run_cli("refresh", "--data", odd_dir)
    run_cli("update")
    run_cli("compact")
    ((text, rank, product_id, _, name),) = run_cli("search", "--text", "tan")
    assert (text, rank, product_id, name) == ("tan", "0", "1", "Tan boots")
    hits = run_cli(
        "search", "--text", "sneakers", "t-shirt", "--model", "BERT", "--hits", "2"
    )
    assert [hit[:2] for hit in hits] == [
        ["sneakers", "0"],
        ["sneakers", "1"],
        ["t-shirt", "0"],
        ["t-shirt", "1"],
    ]
    assert hits[-1][-1] == "red t-shirt"

    run_cli("export-index", "--output", str(tmp_path / "export"))
    run_cli("import-index", "--source", str(tmp_path / "export"))
    run_cli("build-completions", "--data", odd_dir)
    assert run_cli("complete", "--typed", "Black b")[0] == ["black boots"]
    assert any(
        "/index/data/postings-" in folder for (folder,) in run_cli("list-unused")
    )


def test_adopt_rejects_existing_store(odd_dir, tmp_path):
    args = ["adopt", "--shop", str(tmp_path), "--data", odd_dir]
    main(args)
    with pytest.raises(SystemExit, match="already holds a store"):
        main(args)


def test_named_query_writes_output(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "summary")
    main(
        [
            "query",
            "--name",
            "catalogue_summary",
            "--data",
            odd_dir,
            "--output",
            output_path,
        ]
    )
    assert_equals_sql(
        spark.read.parquet(output_path), odd_dir, reports_sql.CATALOGUE_SUMMARY
    )


def test_query_rejects_unknown_name(odd_dir, tmp_path):
    with pytest.raises(SystemExit, match="no query named"):
        main(
            [
                "query",
                "--name",
                "materialize",
                "--data",
                odd_dir,
                "--output",
                str(tmp_path / "nothing"),
            ]
        )
