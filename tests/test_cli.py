from pathlib import Path

import pytest

from tests.builders import write_export, write_table
from tests.compare import collect_sorted_rows
from tillhouse.catalog import JOBS
from tillhouse.cli import main
from tillhouse.model import FEES, PAYMENT_CHANGES
from tillhouse.sources.tables import read_table


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_run_accepts_job_options_as_flags_and_writes_output(spark, tmp_path):
    export_dir = write_export(tmp_path, fact_dispute=[{"opened_date_id": 20250101}])
    main(
        [
            "run",
            "open_disputes_by_day",
            export_dir,
            "--through",
            "20250102",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), "date_id"
    ) == [(20250101,), (20250102,)]


def test_stream_output_is_queryable_with_sql(spark, tmp_path, capsys):
    write_table(
        tmp_path / "stg_payment" / "1.parquet",
        PAYMENT_CHANGES,
        [{"payment_reference": "landed"}],
    )
    main(["stream", "archive_changes", str(tmp_path), str(tmp_path / "warehouse")])
    main(
        [
            "sql",
            str(tmp_path / "warehouse"),
            "SELECT upper(payment_reference) FROM payment_change_archive",
        ]
    )
    assert "LANDED" in capsys.readouterr().out


def test_retry_loads_early_arriving_fees_and_tidy_lists_unreferenced_files(
    spark, tmp_path, capsys
):
    export_dir = write_export(
        tmp_path,
        stg_payment=[{"payment_reference": "R"}],
        stg_fees=[{"payment_reference": "R"}],
    )
    warehouse_dir = str(tmp_path / "warehouse")
    for job in ("load_fees", "load_payments"):
        main(["run", job, export_dir, "--warehouse-dir", warehouse_dir])
    main(["retry", warehouse_dir])
    main(["find", warehouse_dir, "payment_fees", "SELECT 1 AS payment_id"])
    assert "processing" in capsys.readouterr().out
    main(["tidy", warehouse_dir, "--rewrite", "fact_fees"])
    unreferenced_files = capsys.readouterr().out.split()
    fees = read_table(spark, warehouse_dir, FEES)
    assert (
        fees.count() == 1
        and sum("/fact_fees/" in path for path in unreferenced_files) == 1
    )
    assert not {Path(path).name for path in unreferenced_files} & {
        Path(path).name for path in fees.inputFiles()
    }
