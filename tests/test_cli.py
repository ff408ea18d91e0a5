import csv
import inspect
from datetime import datetime, timedelta
from pathlib import Path

from moorline.cli import build_parser, main
from moorline.jobs import discover_jobs
from tests.helpers import mooring, visit, write_export


def read_csv_rows(capsys, table_path) -> list[dict]:
    capsys.readouterr()
    main(["locate", str(table_path)])
    files = Path(capsys.readouterr().out.strip()).glob("*.csv")
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_every_job_is_a_documented_command():
    parser = build_parser()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for name, job in discover_jobs().items():
        assert parser.parse_args([name, "somewhere"]).job is job
        assert inspect.getdoc(job)
        assert f"`{name}`" in readme or job.__module__.endswith(".steps")


def test_publish_uses_as_of_option_or_defaults_to_current_time(
    spark, tmp_path, target, capsys
):
    recent_record = mooring(
        1, acoustic_activation_date=datetime.now() - timedelta(days=170)
    )
    source = write_export(
        tmp_path / "source", visits=[visit(1)], utr_records=[recent_record]
    )

    main(["utr_details", source, "--target", target, "--as-of", "2001-01-01 06:00"])
    assert [
        row["Retrieval_Clas"] for row in read_csv_rows(capsys, f"{target}/utr_details")
    ] == ["1"]
    main(["utr_details", source, "--target", target])
    assert [
        row["Retrieval_Clas"] for row in read_csv_rows(capsys, f"{target}/utr_details")
    ] == ["4"]


def test_report_accepts_job_options_and_saves_output(spark, tmp_path, capsys):
    source = write_export(
        tmp_path / "source",
        visits=[visit(1)],
        utr_records=[mooring(n) for n in range(1, 6)],
    )
    main(
        [
            "last_records_per_deployment",
            source,
            "--count",
            "2",
            "--save",
            str(tmp_path / "out"),
            "--format",
            "csv",
        ]
    )
    assert sorted(
        row["objectid"] for row in read_csv_rows(capsys, tmp_path / "out")
    ) == ["4", "5"]


def test_stream_processes_available_data_and_prints_table(
    spark, tmp_path, target, capsys
):
    source = write_export(
        tmp_path / "source",
        visits=[visit(1, satellite_short="COVE", satellite_long="The Cove")],
    )
    main(["stream_sites", source, "--target", target, "--max-files", "1"])
    assert "The Cove" in capsys.readouterr().out
