"""Tests for the CLI and settings file loading."""

import json
from dataclasses import asdict
from pathlib import Path

import pytest

from tests.builders import filings, workbook
from tests.support import assert_rows_equal
from wagelens.cli import main, query_catalog
from wagelens.settings import DEFAULTS, ContactRules, Role, load_settings
from wagelens.sources.exports import read_csv_export

PROJECT = Path(__file__).parents[1]


@pytest.fixture
def release(spark, tmp_path):
    path = str(tmp_path / "q3.parquet")
    filings(
        spark, {}, {"job_title": "Cook", "employer_state": "TX", "change_employer": "0"}
    ).write.parquet(path)
    return path


@pytest.fixture
def workbooks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "q3.xlsx").write_bytes(
        workbook(
            [
                ["job_title", "employer_state", "change_employer"],
                ["Data Analyst", "NJ", 1],
            ]
        )
    )
    return str(tmp_path / "in")


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        'strict = true\n[contacts]\nstates = ["TX"]\n[[roles]]\nname = "Cook"\ntitle_contains = ["cook"]\n'
    )
    settings = load_settings(str(path))
    assert (settings.strict, settings.contacts, settings.roles) == (
        True,
        ContactRules(["TX"]),
        (Role("Cook", ["cook"]),),
    )


@pytest.mark.parametrize(
    "line", ['state = ["TX"]', 'states = "TX"', 'transfers_only = "no"']
)
def test_unknown_setting_or_wrong_type_raises(tmp_path, line):
    (tmp_path / "settings.toml").write_text(f"[contacts]\n{line}\n")
    with pytest.raises(ValueError, match=rf"\b{line.split()[0]}\b"):
        load_settings(str(tmp_path / "settings.toml"))


def test_example_settings_match_defaults():
    example = load_settings(str(PROJECT / "settings.example.toml"))
    assert json.dumps(asdict(example)) == json.dumps(asdict(DEFAULTS))


def test_readme_lists_every_query():
    readme = (PROJECT / "README.md").read_text()
    assert [name for name in query_catalog() if f"`{name}`" not in readme] == []


def test_cli_options_override_settings_file(spark, tmp_path, release):
    (tmp_path / "settings.toml").write_text(
        '[contacts]\nstates = ["TX"]\ncolumns = ["CASE_NUMBER"]\n'
    )
    options = [
        "--settings",
        f"{tmp_path}/settings.toml",
        "--keywords",
        "cook",
        "--no-transfers-only",
        "--xlsx",
    ]
    main(
        [
            "contacts",
            release,
            f"{tmp_path}/out",
            *options,
            "--columns",
            "JOB_TITLE",
            "EMPLOYER_STATE",
        ]
    )
    assert_rows_equal(
        read_csv_export(spark, f"{tmp_path}/out/contacts"), [("Cook", "TX")]
    )
    assert list(tmp_path.glob("out/contacts/xlsx/*.xlsx"))


@pytest.mark.parametrize(
    ("command", "source", "written"),
    [
        (["audit"], "workbooks", ""),
        (["ingest"], "workbooks", ""),
        (["refresh"], "workbooks", "copy"),
        (["outreach"], "workbooks", "contacts_transfer"),
        (["stream", "workbooks"], "workbooks", "filings"),
        (["convert"], "release", ""),
        (["validate"], "release", "rows/OUTCOME=passed"),
        (["clean"], "release", ""),
        (["cohorts"], "release", "cohorts"),
        (["report"], "release", "cohort_totals"),
        (["forecast"], "release", "forecast"),
        (["archive"], "release", "source_table=q3"),
        (["merge"], "release", "filings"),
        (["monthly"], "release", "figures"),
        (["sketch"], "release", ""),
        (["stream", "waves"], "release", "waves"),
    ],
)
def test_command_writes_output_tables(request, tmp_path, command, source, written):
    main([*command, request.getfixturevalue(source), f"{tmp_path}/out"])
    assert list((tmp_path / "out" / written).rglob("part-*"))


def test_saved_model_scores_release(spark, tmp_path, release):
    main(["train", "occupation", release, f"{tmp_path}/model"])
    main(["score", "occupation", release, f"{tmp_path}/model", f"{tmp_path}/out"])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out/evaluation"), [(2, 1.0)])


def test_lists_shows_and_exports_queries(spark, tmp_path, sample_dir, capsys):
    main(["queries"])
    main(["query", "cohort_totals", sample_dir])
    stdout = capsys.readouterr().out
    assert "wage_deciles" in stdout and "data_transfer|" in stdout
    main(
        [
            "query",
            "cohort_totals",
            sample_dir,
            "--output",
            str(tmp_path),
            "--format",
            "csv",
        ]
    )
    assert [row.cohort for row in read_csv_export(spark, str(tmp_path)).collect()] == [
        "all",
        "data",
        "data_transfer",
    ]


def test_missing_column_exits_with_error_message(tmp_path, release, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["contacts", release, f"{tmp_path}/out", "--columns", "FAX"])
    assert exc_info.value.code == 1
    assert "columns are absent: FAX" in capsys.readouterr().err


def test_rejects_output_directory_containing_input(spark, tmp_path, release, capsys):
    for output in (release, str(tmp_path)):
        with pytest.raises(SystemExit):
            main(["convert", release, output])
        assert "must not hold the input" in capsys.readouterr().err
    assert spark.read.parquet(release).count() == 2


def test_contacts_command_uses_resolved_employer_names(spark, tmp_path):
    rows = [
        {"employer_name": name, "employer_address1": "1 Elm St"}
        for name in ("Alder", "Alder", "Adler Inc.")
    ]
    filings(spark, *rows).write.parquet(f"{tmp_path}/q3")
    main(["resolve", f"{tmp_path}/q3", f"{tmp_path}/names"])
    main(
        [
            "contacts",
            f"{tmp_path}/q3",
            f"{tmp_path}/out",
            "--identities",
            f"{tmp_path}/names",
        ]
    )
    assert_rows_equal(
        read_csv_export(spark, f"{tmp_path}/out/contacts_transfer").select(
            "employer_name"
        ),
        [("Alder",)],
    )
