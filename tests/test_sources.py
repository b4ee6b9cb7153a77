"""Tests for reading raw sources."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import base64, col

from starmill.model.entities import EMPLOYEES, SHIPPERS
from starmill.sources.raw import FILE_FORMATS, SchemaMismatch, Sources
from tests.support.rows import day, make_employee, make_df, listed, make_shipper


@pytest.fixture
def shippers(spark):
    return make_df(
        spark,
        SHIPPERS.source.ddl,
        [make_shipper(1, last_update="2024-03-01"), make_shipper(2)],
    )


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_file_formats_round_trip(spark, tmp_path, file_format):
    edge_case_row = make_employee(
        2, address='1 "Quay", Rear\nGate 2', photo=b"\x00\xff", region="", notes="Юг"
    )
    df = make_df(spark, EMPLOYEES.source.ddl, [make_employee(1), edge_case_row])
    path = str(tmp_path / f"src_employees.{file_format}")
    if file_format == "csv":
        df.withColumn("photo", base64("photo")).write.csv(path, header=True, escape='"')
    else:
        df.write.format(file_format).save(path)
    assert listed(
        Sources.from_folder(spark, str(tmp_path), file_format)[EMPLOYEES]
    ) == listed(df)


def test_reads_catalog_tables(spark, shippers):
    shippers.createOrReplaceGlobalTempView("src_shippers")
    assert listed(Sources.from_catalog(spark, "global_temp")[SHIPPERS]) == listed(
        shippers
    )


def test_columns_resolve_by_name_and_last_update_is_optional(spark, shippers):
    source_df = shippers.selectExpr(
        "received_date", "phone", "1 AS extra", "company_name", "shipper_id"
    )
    result_df = Sources.from_frames(spark, {SHIPPERS: source_df})[SHIPPERS]
    assert result_df.dtypes == shippers.dtypes
    assert listed(result_df, "shipper_id", "last_update") == [(1, None), (2, None)]


def test_schema_mismatch_reports_all_missing_and_mistyped_columns(spark, shippers):
    invalid_df = shippers.drop("phone").withColumn(
        "shipper_id", col("shipper_id").cast("string")
    )
    with pytest.raises(
        SchemaMismatch,
        match="shipper_id should be bigint but is string; phone .* missing",
    ):
        Sources.from_frames(spark, {SHIPPERS: invalid_df})[SHIPPERS]


def test_excludes_rows_received_on_run_date(spark, shippers):
    filtered_sources = Sources.from_frames(spark, {SHIPPERS: shippers}).received_before(
        day("2024-03-01")
    )
    assert listed(filtered_sources[SHIPPERS], "shipper_id") == [(2,)]
