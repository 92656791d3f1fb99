"""Writers: Parquet overwrite, single-file CSV with a header, Snappy Avro round trips."""

import glob
import os

import pytest

from tierscope.sources.sinks import read_avro, read_saved_table, write_avro, write_avro_and_csv, write_csv, write_parquet


def test_parquet_overwrite(spark, scratch):
    path = os.path.join(scratch, "t")
    write_parquet(spark.range(5), path)
    write_parquet(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3


def test_csv_single_file_with_header(spark, scratch):
    df = spark.createDataFrame([(1, "a", None), (2, None, 2.5)], "id int, s string, x double").repartition(4)
    out = write_csv(df, os.path.join(scratch, "report"))
    assert out.endswith("report_csv")
    parts = glob.glob(os.path.join(out, "part-*.csv"))
    assert len(parts) == 1
    lines = open(parts[0]).read().splitlines()
    assert lines[0] == "id,s,x" and sorted(lines[1:]) == ["1,a,", "2,,2.5"]
    write_csv(df.limit(1), os.path.join(scratch, "report"))
    assert len(open(glob.glob(os.path.join(out, "part-*.csv"))[0]).read().splitlines()) == 2


def test_empty_csv_keeps_header(spark, scratch):
    out = write_csv(spark.createDataFrame([], "a int, b string"), os.path.join(scratch, "empty"))
    parts = glob.glob(os.path.join(out, "part-*.csv"))
    assert len(parts) == 1 and open(parts[0]).read().splitlines() == ["a,b"]


def test_avro_round_trip_nested(spark, scratch):
    df = spark.createDataFrame(
        [(1, [(1, 2.0), (None, None)], None), (2, [], "x")],
        "id int, ladder array<struct<quantity:bigint,price:double>>, s string",
    )
    path = write_avro(df, os.path.join(scratch, "av"))
    back = read_avro(spark, path)
    assert back.schema.simpleString() == df.schema.simpleString()
    assert sorted(back.collect()) == sorted(df.collect())
    assert any(f.endswith(".snappy.avro") or f.endswith(".avro") for f in os.listdir(path))


def test_avro_and_csv_hold_the_same_rows(spark, scratch):
    avro, csv = write_avro_and_csv(spark.range(3), os.path.join(scratch, "both"))
    assert read_avro(spark, avro).count() == 3 and len(glob.glob(os.path.join(csv, "part-*.csv"))) == 1


def test_missing_saved_table_fails_clearly(spark, scratch):
    with pytest.raises(FileNotFoundError, match="top parts"):
        read_saved_table(spark, os.path.join(scratch, "absent"), "top parts")


def test_year_and_month_folder_readers(spark, scratch):
    from builders import click, clicks_df, offer, offers_df
    from tierscope.sources.tables import read_offers_of_year, read_site_month

    year = os.path.join(scratch, "2024")
    offers_df(spark, [offer()]).write.parquet(os.path.join(year, "01"))
    offers_df(spark, [offer(), offer()]).write.parquet(os.path.join(year, "02"))
    offers_df(spark, [offer()]).write.parquet(os.path.join(year, "extra"))
    assert read_offers_of_year(spark, year).count() == 3
    month = os.path.join(scratch, "clicks", "2024", "05")
    clicks_df(spark, [click(), click(site="Main"), click(site="other")]).write.parquet(month)
    assert read_site_month(spark, os.path.join(scratch, "clicks"), "2024/05", "main").count() == 1


def test_report_run_needs_saved_top_parts(spark, data_root, scratch):
    from tierscope.plans import jobs
    from tierscope.sources.tables import table_path

    offers = table_path(os.path.join(data_root, "sf0.001"), "offers")
    with pytest.raises(FileNotFoundError, match="top parts"):
        jobs.run_price_report(spark, offers, scratch, os.path.join(scratch, "no_top_parts"))
    assert not os.path.exists(os.path.join(scratch, jobs.CURRENT))


def test_price_job_rerun_replaces_tables(spark, data_root, scratch):
    from tierscope.plans import jobs
    from tierscope.sources.tables import table_path

    offers = table_path(os.path.join(data_root, "sf0.001"), "offers")
    first = jobs.build_price_tables(spark, offers, scratch)
    counts = {k: spark.read.parquet(v).count() for k, v in first.items()}
    again = jobs.build_price_tables(spark, offers, scratch)
    assert {k: spark.read.parquet(v).count() for k, v in again.items()} == counts
    assert all(os.path.exists(os.path.join(v, "_SUCCESS")) for v in again.values())


def test_stored_last_known_matches_query_round_by_round(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from tierscope.operators import current
    from tierscope.plans import jobs
    from tierscope.plans.price_tables import PriceTables
    from tierscope.sources.tables import read_offers, table_path

    offers = read_offers(spark, table_path(os.path.join(data_root, "sf0.001"), "offers"))
    kept = PriceTables(offers).kept
    table = os.path.join(scratch, "last_known")
    seen = [r[0] for r in kept.select("round_no").distinct().orderBy(F.desc("round_no")).collect()]
    for n in seen + seen[:1]:
        stored = jobs.merge_last_known_table(spark, table, kept.where(F.col("round_no") == n))
    assert sorted(stored.collect()) == sorted(current.last_known_prices(kept).collect())


def test_stopped_merge_loses_no_listing(spark, scratch, monkeypatch):
    from builders import ladder, offer, offers_df
    from tierscope.plans import jobs
    from tierscope.plans.price_tables import PriceTables

    old = [offer(distributor=d, observed_on="2024-03-01", ladder=ladder((1, 2.0))) for d in ("D1", "D2")]
    new = [offer(distributor="D1", observed_on="2024-06-14", ladder=ladder((1, 3.0)))]
    first, second = (PriceTables(offers_df(spark, rows)).kept for rows in (old, new))
    table = os.path.join(scratch, "last_known")
    jobs.merge_last_known_table(spark, table, first)

    def stop_in_points(df, path, write=jobs.write_parquet):
        if path.endswith("points"):
            os.makedirs(os.path.join(path, "_temporary"))
            raise RuntimeError("stopped")
        return write(df, path)

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "write_parquet", stop_in_points)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.merge_last_known_table(spark, table, second)
    stored = jobs.merge_last_known_table(spark, table, second).collect()
    assert {(r.distributor, r.round_no) for r in stored} == {("D1", 11), ("D2", 5)}
