"""End-to-end CLI tests, from synthetic CSV input to the dashboard."""

import shutil

from heatledger.cli import main
from heatledger.schemas import DAILY_VIEW, DEVICE_VIEW

HEADER = "id,room_id/id,noted_date,temp,out/in\n"


def run(capsys, *args):
    assert main([str(arg) for arg in args]) == 0
    return capsys.readouterr().out.replace(" ", "")


def test_store_lifecycle(spark, tmp_path, capsys):
    initial_csv = tmp_path / "first.csv"
    update_csv = tmp_path / "second.csv"
    store_dir = tmp_path / "store"
    initial_csv.write_text(
        HEADER
        + "1,A,08-12-2018 09:30,29,In\n2,B,09-12-2018 09:30,90,In\n3,B,09-12-2018 10:30,101,In\n"
    )
    update_csv.write_text(HEADER + "1,A,2018/12/08 09:30,31,In\n")

    assert "|3|0|1|0|2|66.7|" in run(
        capsys, "load", initial_csv, store_dir, "--high", 100
    )
    run(capsys, "upsert", update_csv, store_dir, "--date-format", "yyyy/MM/dd HH:mm")
    assert "|A|31.0|1|" in run(capsys, "view", store_dir, "avg_temp_por_dispositivo")
    unfiltered_output = run(capsys, "dashboard", store_dir)
    assert "|peak_hour|09h|" in unfiltered_output
    assert (
        main(["dashboard", str(store_dir), "--summaries"]) == 1
        and not (store_dir / "view_summaries").exists()
    )
    run(capsys, "refresh", store_dir)
    assert run(capsys, "dashboard", store_dir, "--summaries") == unfiltered_output
    filter_args = ["--device", "A", "--period", "2018-12-09", "2018-12-31"]
    filtered_output = run(capsys, "dashboard", store_dir, *filter_args)
    expected = (
        "|total_readings|2|",
        "|overall_mean|31.0°C|",
        "|min_temp|90.0°C|",
        "|hottest_device|B|",
    )
    assert all(text in filtered_output for text in expected)
    device_output, daily_output = (
        run(capsys, "view", store_dir, name, *filter_args)
        for name in (DEVICE_VIEW, DAILY_VIEW)
    )
    assert (
        "|A|" in device_output
        and "|B|" not in device_output
        and "12-09" in daily_output
        and "12-08" not in daily_output
    )
    assert "|A|2018-12-08|archive|" in run(
        capsys, "archive", store_dir, "--before", "2018-12-09"
    )
    assert run(capsys, "unused", store_dir).count("date=2018-12-08") == 2
    run(capsys, "truncate", store_dir)
    assert "|0|" in run(
        capsys, "sql", store_dir, "SELECT count(*) FROM temperature_readings"
    )


def test_load_exports_then_append_reload_and_compact(spark, tmp_path, capsys):
    exports_dir = tmp_path / "drop"
    feed_csv = tmp_path / "feed.csv"
    store_dir = tmp_path / "store"
    exports_dir.mkdir()
    (exports_dir / "1.csv").write_text(
        "temp,noted_date,device_id\n10,08-12-2018 09:30,A\n"
    )
    feed_csv.write_text(
        HEADER + "1,A,08-12-2018 09:30,30,In\n2,A,09-12-2018 09:30,20,In\n"
    )

    run(capsys, "load", exports_dir, store_dir, "--exports")
    run(capsys, "append", tmp_path / "fe*.csv", store_dir)
    assert "|A|2|15.0|20.0|10.0|" in run(capsys, "refresh", store_dir)
    run(capsys, "reload", feed_csv, store_dir, "--period", "2018-12-08", "2018-12-08")
    run(capsys, "compact", store_dir)
    assert "|A|2|25.0|30.0|20.0|" in run(capsys, "refresh", store_dir)


def test_withdraw_and_merge_devices(spark, odd_folder, tmp_path, capsys):
    exports_dir = tmp_path / "drop"
    store_dir = tmp_path / "store"
    exports_dir.mkdir()
    for day in (1, 2):
        (exports_dir / f"2024-05-0{day}.csv").write_text(
            f"temp,noted_date,device_id\n{day},08-12-2018 09:30,LOGGER\n"
        )
    run(capsys, "load", exports_dir, store_dir, "--exports")
    assert "|LOGGER|1.0|1|" in run(capsys, "view", store_dir, DEVICE_VIEW)
    run(capsys, "withdraw", exports_dir, store_dir, "--file", 20240501)
    assert "|logger|renamed|" in run(
        capsys, "merge-devices", store_dir, f"{odd_folder}/devices.parquet"
    )
    assert "|logger|2.0|1|" in run(capsys, "view", store_dir, DEVICE_VIEW)


def test_dashboard_reads_from_database(spark, tmp_path, capsys):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    feed_csv = tmp_path / "feed.csv"
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    feed_csv.write_text(
        HEADER
        + "1,A,08-12-2018 09:30,29,In\n2,A ,09-12-2018 09:30,31,In\n3,B,too,many,fields,here\n"
    )
    assert "|3|0|0|0|2|66.7|1|" in run(
        capsys, "load-database", feed_csv, url, tmp_path / "reports"
    )
    assert "31.0" not in run(capsys, "view", url, DEVICE_VIEW, "--device", "A")
    output = run(capsys, "dashboard", url, "--device", "unknown", "--charts")
    assert all(
        text in output
        for text in ("|no_devices|", "|nan°C|", "|temp_max|2018-12-09|2|31.0|")
    )


def test_site_windows_require_device_registry(spark, odd_folder, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{odd_folder}/temperature_readings.parquet", tmp_path / "inbox")
    args = ["stream", str(tmp_path / "inbox"), str(tmp_path / "store"), "site_windows"]
    assert main(args) == 1
    assert "|2024-" in run(capsys, *args, "--devices", f"{odd_folder}/devices.parquet")


def test_report_writes_parquet_output(spark, odd_folder, tmp_path, capsys):
    run(
        capsys,
        "report",
        odd_folder,
        "device_status",
        "--option",
        "as_of=1960-01-01",
        "--output",
        tmp_path / "out",
    )
    assert {
        row.status for row in spark.read.parquet(str(tmp_path / "out")).collect()
    } == {"never"}


def test_stream_processes_existing_files(spark, odd_folder, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{odd_folder}/raw_readings.parquet", tmp_path / "inbox")
    assert "|logger|" in run(
        capsys, "stream", tmp_path / "inbox", tmp_path / "store", "latest_readings"
    )


def test_invalid_arguments_exit_with_error_message(spark, tmp_path, caplog):
    assert main(["load", str(tmp_path / "absent.csv"), str(tmp_path / "store")]) == 1
    assert main(["view", str(tmp_path / "store"), "temperature_readings"]) == 1
    assert main(["dashboard", str(tmp_path / "no store")]) == 1
    assert main(["report", str(tmp_path), "rejected_readings"]) == 1
    assert all(
        text in caplog.text
        for text in ("No such source", "Unknown view", "No store at", "target=FOLDER")
    )
