"""Test that batch jobs write the expected output and can be rerun after an interruption."""

import inspect
import random
from datetime import datetime
from functools import partial

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, pmod

from tallyhouse.__main__ import main
from tallyhouse.catalog import queries
from tallyhouse.plans import queries as jobs
from tallyhouse.plans.adverts import AdvertTable
from tallyhouse.plans.buyer_totals import BuyerTotals
from tallyhouse.plans.catalog_run import run_catalog_reports
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.tables import SourceError, read_table, read_tables
from tests.support import (
    DEFINITIONS,
    add_file,
    assert_matches_definition,
    assert_same_rows,
    collect_rows,
    sql,
)


@pytest.mark.parametrize("run", [jobs.monetisation_report_run, jobs.housing_report_run])
def test_interrupted_report_run_completes_on_retry(
    spark, awkward_folder, tmp_path, stop_at_write, run
):
    stop_at_write(2, stored=False)
    with pytest.raises(OSError, match="stopped"):
        run(spark, awkward_folder, str(tmp_path))
    counts = run(spark, awkward_folder, str(tmp_path))
    assert_matches_definition(counts, run.__name__, awkward_folder)
    for name, _ in collect_rows(counts):
        assert_matches_definition(
            spark.read.parquet(str(tmp_path / name)), name, awkward_folder
        )


@pytest.mark.parametrize(
    "run, table, column",
    [
        (jobs.monetisation_report_run, "item_catalog", "game_items"),
        (jobs.housing_report_run, "settlement_type", "type"),
    ],
)
def test_missing_column_fails_run_before_any_write(
    spark, awkward_folder, tmp_path, run, table, column
):
    for name in SCHEMAS:
        rows = sql(awkward_folder, f"FROM {name}")
        add_file(
            tmp_path / "in", name, rows.drop_columns(column) if name == table else rows
        )
    with pytest.raises(SourceError, match=f"{table} lacks column {column}"):
        run(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("place", [0, 1, 2])
@pytest.mark.parametrize(
    "columns, message",
    [
        ("* EXCLUDE (id)", "lacks column id"),
        ("* REPLACE (id::DOUBLE AS id)", "has column id as double"),
    ],
)
def test_schema_mismatch_in_any_file_fails_job(
    spark, awkward_folder, tmp_path, place, columns, message
):
    for name in SCHEMAS:
        (tmp_path / f"{name}.parquet").mkdir()
        for part in range(3) if name in ("purchases", "flats") else [None]:
            rows = sql(
                awkward_folder,
                f"SELECT {columns if part == place else '*'} FROM {name}",
            )
            pq.write_table(rows, tmp_path / f"{name}.parquet" / f"part {part}.parquet")
    output = tmp_path / "out"
    for run, table in (
        (partial(jobs.monetisation_report_run, output=str(output)), "purchases"),
        (partial(jobs.housing_report_run, output=str(output)), "flats"),
        (jobs.source_table_profile, "purchases"),
    ):
        with pytest.raises(SourceError, match=f"table {table} {message}"):
            run(spark, str(tmp_path))
    assert not output.exists()


def test_catalog_run_matches_file_based_runs_after_retry(
    spark, awkward_folder, tmp_path, stop_at_write
):
    sources = {name: f"view_of_{name}" for name in SCHEMAS} | {
        "race": "default.races_as_orc"
    }
    for name in SCHEMAS.keys() - {"race"}:
        read_table(spark, awkward_folder, name).createOrReplaceTempView(sources[name])
    with pytest.raises(SourceError, match="race is missing"):
        run_catalog_reports(spark, sources, "published")
    read_table(spark, awkward_folder, "race").write.saveAsTable(
        sources["race"], "orc", path=str(tmp_path)
    )
    with pytest.raises(SourceError, match="city lacks column city_id"):
        run_catalog_reports(spark, sources | {"city": sources["race"]}, "published")
    assert not spark.catalog.databaseExists("published")

    stop_at_write(4, stored=False)
    with pytest.raises(OSError, match="stopped"):
        run_catalog_reports(spark, sources, "published")
    totals = run_catalog_reports(spark, sources, "published")
    expected = []
    report_names = [
        table.name for table in spark.catalog.listTables("published") if table.namespace
    ]
    assert len(report_names) == 11
    for name in report_names:
        assert_matches_definition(
            spark.table(f"published.{name}"), name, awkward_folder
        )
        report = sql(awkward_folder, DEFINITIONS[name])
        for column, values in zip(report.column_names, report.columns):
            numeric_values = (
                [] if values.type == "string" else values.drop_null().to_pylist()
            )
            total = float(sum(numeric_values)) if numeric_values else None
            expected.append((name, column, len(values), values.null_count, total))
    assert_same_rows(totals, expected)


def test_writes_separate_reports_per_scenario(spark, sample_folder, tmp_path):
    overview = jobs.housing_scenario_run(spark, sample_folder, str(tmp_path)).toPandas()
    percentiles = {
        "standard": ("0.99", "0.01"),
        "strict": ("0.95", "0.05"),
        "wide": ("0.999", "0.001"),
    }
    for (scenario, name), rows in overview.groupby(["scenario", "report"]):
        output_df = spark.read.parquet(str(tmp_path / "scenarios" / scenario / name))
        assert len(rows) == output_df.count()
        if scenario != "wide" or name == "listing_seasonality":
            upper, lower = percentiles[scenario]
            query = (
                DEFINITIONS[name]
                .replace("0.99)", f"{upper})")
                .replace("0.01)", f"{lower})")
            )
            assert_same_rows(output_df, sql(sample_folder, query))
    wide_scenario = overview[overview.scenario == "wide"]
    assert set(wide_scenario.region.dropna()) == {"capital", "outskirts"}
    assert set(wide_scenario.sales_period.dropna()) == {"quarter", "year", "longer"}
    assert sorted(wide_scenario.number_month.dropna()) == list(range(1, 13))


def test_listing_facts_are_partitioned_by_year_and_fully_overwritten(
    spark, awkward_folder, sample_folder, tmp_path
):
    jobs.listing_facts_build(spark, sample_folder, str(tmp_path))
    jobs.listing_facts_build(spark, awkward_folder, str(tmp_path))
    assert (tmp_path / "listing_facts" / "posting_year=2016").is_dir()
    output_df = spark.read.parquet(str(tmp_path / "listing_facts")).drop("posting_year")
    assert_matches_definition(output_df, "listing_facts_build", awkward_folder)


def test_ledger_load_writes_each_row_once_and_deduplicates_ledger(
    spark, awkward_folder, as_if_large, tmp_path
):
    for _ in range(2):
        jobs.purchase_ledger_load(spark, awkward_folder, str(tmp_path))
    books_dir = tmp_path / "purchase_books"
    columns = list(SCHEMAS["purchases"])
    output_df = spark.read.parquet(str(books_dir))
    assert_same_rows(output_df.select(columns), sql(awkward_folder, "FROM purchases"))
    dedup_sql = """SELECT id, item_code, amount, date, min(loaded_at) FROM purchases
                      WHERE amount > 0 AND COLUMNS(*) IS NOT NULL GROUP BY ALL"""
    ledger_df = spark.read.parquet(str(books_dir / "book=ledger"))
    assert_same_rows(ledger_df.select(columns), sql(awkward_folder, dedup_sql))
    assert (books_dir / "book=ledger" / "month_start=2022-03-01").is_dir()


def test_buyer_totals_resume_from_first_unapplied_batch(
    spark, awkward_folder, tmp_path, stop_at_write
):
    # Fail after writing the plan and the first batch, before the second batch is written.
    stop_at_write(3, stored=False)
    with pytest.raises(OSError, match="stopped"):
        jobs.buyer_totals_refresh(spark, awkward_folder, str(tmp_path))
    assert (
        BuyerTotals(spark, str(tmp_path / "buyer_totals")).loaded_through().year == 2022
    )
    for _ in range(2):
        totals = jobs.buyer_totals_refresh(spark, awkward_folder, str(tmp_path))
        assert_matches_definition(totals, "buyer_totals_refresh", awkward_folder)
        assert len(list(tmp_path.glob("buyer_totals/changes/batch=*"))) == 3


def test_buyer_totals_refresh_incrementally(spark, awkward_folder, tmp_path):
    purchases = sql(awkward_folder, "FROM purchases")
    is_old = pc.field("loaded_at") < datetime(2022, 3, 13, 2, 45)
    totals = BuyerTotals(spark, str(tmp_path / "out"))
    for name, predicate in (("old", is_old), ("new", ~is_old)):
        add_file(tmp_path / name, "purchases", purchases.filter(predicate))
        totals.refresh(str(tmp_path / name))
    assert_matches_definition(totals.read(), "buyer_totals_refresh", awkward_folder)


def test_buyer_totals_handle_split_and_out_of_order_loads(
    spark, awkward_folder, tmp_path
):
    purchases = sql(awkward_folder, "FROM purchases ORDER BY loaded_at DESC")
    source = tmp_path / "in box"
    output = str(tmp_path / "out")
    midpoint = len(purchases) // 2
    for indices in (
        range(0, midpoint, 2),
        range(1, midpoint, 2),
        range(midpoint, len(purchases)),
    ):
        add_file(source, "purchases", purchases.take(list(indices)))
        totals = jobs.buyer_totals_refresh(spark, str(source), output)
        assert_matches_definition(totals, "buyer_totals_refresh", source)


def test_merge_handles_out_of_order_and_duplicate_changes(
    spark, awkward_folder, tmp_path
):
    snapshot, changes = read_tables(
        spark, awkward_folder, "advertisement", "advert_changes"
    )
    adverts = AdvertTable(spark, str(tmp_path))
    adverts.start_from(snapshot)
    for bucket in random.Random(6).sample([0, 1, 2, 1], 4):
        adverts.merge(changes.where(pmod("change_id", lit(3)) == bucket))
    assert_matches_definition(adverts.read(), "advert_upsert", awkward_folder)
    assert len(list(tmp_path.glob("changes/batch=*"))) == 1 + 3


def test_interrupted_upsert_completes_on_retry(
    spark, awkward_folder, tmp_path, stop_at_write
):
    stop_at_write(2, stored=True)
    with pytest.raises(OSError, match="stopped"):
        jobs.advert_upsert(spark, awkward_folder, str(tmp_path))
    adverts = jobs.advert_upsert(spark, awkward_folder, str(tmp_path))
    assert_matches_definition(adverts, "advert_upsert", awkward_folder)


def test_all_jobs_and_streams_can_share_an_output_folder(
    spark, awkward_folder, tmp_path
):
    writer_jobs = {
        name: job
        for name, job in queries().items()
        if name in DEFINITIONS and "output" in inspect.signature(job).parameters
    }
    results = run_concurrently(
        spark,
        lambda name: writer_jobs[name](spark, awkward_folder, str(tmp_path)),
        list(writer_jobs),
    )
    for name, result in zip(writer_jobs, results):
        assert_matches_definition(result, name, awkward_folder)
    assert not list(tmp_path.rglob("_superseded"))


def test_cli_writes_query_results_and_job_tables(spark, awkward_folder, tmp_path):
    names = ["unsold_items", "advert_price_history"]
    main(["run", *names, "--input", awkward_folder, "--output", str(tmp_path)])
    for name in names:
        assert_matches_definition(
            spark.read.parquet(str(tmp_path / name)), name, awkward_folder
        )


def test_cli_lists_queries_and_reports_missing_table(spark, tmp_path, capsys):
    main(["list"])
    assert set(queries()) <= set(capsys.readouterr().out.split())
    with pytest.raises(SystemExit, match="1"):
        main(["run", "payer_share", "--input", str(tmp_path)])
    assert "table players is missing" in capsys.readouterr().err
