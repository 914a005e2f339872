from dataclasses import astuple

import pytest

from tests.support import get_file_mtimes, create_df, get_sample_data_dir, make_shipment
from waybill import schemas
from waybill.billing.closing import Sources
from waybill.cli import main
from waybill.registry import get_named_queries


def test_generated_shipments_are_ingested_and_invoiced(spark, tmp_path, capsys):
    db_args = ["--db-url", "jdbc:derby:memory:walkthrough;create=true"]
    main(["generate", "--output", str(tmp_path / "export"), "--rows", "500"])
    main(
        [
            "ingest",
            "--landing",
            f"{tmp_path}/export/csv",
            "--location",
            f"{tmp_path}/lake",
        ]
    )
    assert "|volume|" in capsys.readouterr().out
    main(["publish", *db_args])
    main(["invoices", *db_args])
    assert "total_invoice" in capsys.readouterr().out

    mtimes_before = get_file_mtimes(tmp_path / "lake")
    spark.sql("DROP TABLE shipping.shipping")
    main(["delays", "--location", f"{tmp_path}/lake"])
    volumes = [
        int(line.split("|")[2]) for line in capsys.readouterr().out.splitlines()[3:23]
    ]
    assert volumes == sorted(volumes, reverse=True)
    main(["regions", *db_args])
    assert capsys.readouterr().out.count("EU_") == 3
    assert get_file_mtimes(tmp_path / "lake") == mtimes_before
    with pytest.raises(LookupError, match="absent"):
        main(["delays", "--table", "absent"])

    join_clause = "spark_catalog.shipping.shipping JOIN fuel_prices.public.fuel_index USING (region)"
    assert spark.sql(f"SELECT * FROM {join_clause}").count() == 500


def test_cyclic_shipments_are_loaded_with_inferred_types(spark, tmp_path):
    lake_args = ["--schema", "cyclic", "--location", f"{tmp_path}/lake"]
    main(["generate-cyclic", "--output", f"{tmp_path}/export"])
    main(["load-csv", "--landing", f"{tmp_path}/export/csv", *lake_args])
    totals_df = spark.sql("SELECT count(*), sum(shipping_cost) FROM cyclic.shipping")
    assert tuple(totals_df.first()) == (1_000, 34_500)


def test_lists_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_named_queries())
    assert all(line.endswith(".") for line in lines)


def test_rejects_unsupported_format(tmp_path):
    with pytest.raises(SystemExit):
        main(["generate", "--output", str(tmp_path), "--format", "json"])


def test_write_jobs_are_idempotent(spark, tmp_path, capsys):
    data_args = ["--data", get_sample_data_dir("sf0.001")]
    lake_args = ["--schema", "billing", "--location", f"{tmp_path}/lake"]
    main(["store", *data_args, *lake_args, *astuple(Sources())])
    for command, rerun_args in [
        (["close", *lake_args, "--totals", "closed"], []),
        (
            ["credit-late", *data_args, *lake_args, "--hours", "48", "--share", "0.5"],
            [],
        ),
        (
            [
                "versions",
                *data_args,
                "--folder",
                f"{tmp_path}/versions",
                "--as-of",
                "2024-02-01",
            ],
            [],
        ),
        (["statements", *data_args, *lake_args], ["--month", "2024-02-10"]),
        (
            ["export-areas", *data_args, "--output", f"{tmp_path}/areas"],
            ["--area", "EU_WEST"],
        ),
        (["update-history", *data_args, "--folder", f"{tmp_path}/history"], []),
    ]:
        main(["--show", "9999", *command])
        first_output = sorted(capsys.readouterr().out.splitlines())
        main(["--show", "9999", *command, *rerun_args])
        assert sorted(capsys.readouterr().out.splitlines()) == first_output


def test_watch_invoices_processes_backlog_in_size_limited_batches(
    spark, tmp_path, capsys
):
    shipments_df = create_df(
        spark, [make_shipment("A"), make_shipment("B")], schemas.HISTORY
    )
    shipments_df.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(
        f"{tmp_path}/in"
    )
    path_args = ["--landing", f"{tmp_path}/in", "--folder", f"{tmp_path}/job"]
    db_args = [
        "--db-url",
        "jdbc:derby:memory:watched;create=true",
        "--db-catalog",
        "watched",
    ]
    main(["publish", *db_args])
    main(["watch-invoices", *path_args, *db_args, "--max-batch-bytes", "1"])
    assert capsys.readouterr().out.count("26.1") == 2
    assert len(list(tmp_path.glob("job/invoices/batches-*"))) == 2
