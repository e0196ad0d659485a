"""Reading extracts: CSV files as pandas writes them, and files that lack something."""

from __future__ import annotations

import pytest

from ledgerlens.schemas import EXTRACT_SCHEMAS
from ledgerlens.sources.extracts import read_extract

HEAD = ",states,year,quarter,district,registered_user_counts,extracted_at\n"


def test_csv_with_index_and_decimal_counts(spark, tmp_path):
    (tmp_path / "map_user.csv").write_text(
        HEAD + "0,goa,2020,1,north goa,5.0,2020-05-01 00:00:00\n1,goa,2020.0,2,,,2020-08-01 00:00:00\n")
    df = read_extract(spark, str(tmp_path), "map_user")
    assert df.schema.fieldNames() == EXTRACT_SCHEMAS["map_user"].fieldNames()
    assert [tuple(r)[:5] for r in df.collect()] == [("goa", 2020, 1, "north goa", 5), ("goa", 2020, 2, None, None)]


def test_a_real_fraction_is_no_count(spark, tmp_path):
    (tmp_path / "map_user.csv").write_text(HEAD + "0,goa,2020,1,north goa,5.5,2020-05-01 00:00:00\n")
    with pytest.raises(Exception, match="not a whole number"):
        read_extract(spark, str(tmp_path), "map_user").collect()


def test_a_missing_column_or_extract_raises(spark, sf0001, tmp_path):
    whole = spark.read.parquet(f"{sf0001}/map_user.parquet")
    whole.drop("registered_user_counts").write.parquet(str(tmp_path / "map_user.parquet"))
    with pytest.raises(ValueError, match="registered_user_counts"):
        read_extract(spark, str(tmp_path), "map_user")
    with pytest.raises(FileNotFoundError):
        read_extract(spark, str(tmp_path), "top_user")
