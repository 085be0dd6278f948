"""Feed readers and writers: a CSV round trip of every feed, including awkward text."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from martlake.sources.raw import MissingColumnError, load_typed_csv, read_feed
from martlake.sources.schemas import RAW_FEEDS
from martlake.sources.sinks import CSV_NULL, export_csv


def test_csv_round_trip_keeps_every_value(spark, odd):
    folder = tempfile.mkdtemp(prefix="csv-")
    for name in RAW_FEEDS:
        original = read_feed(spark, odd, name)
        export_csv(original, os.path.join(folder, f"{name}.csv"))
        back = read_feed(spark, folder, name, fmt="csv", csv_null=CSV_NULL)
        assert back.schema == original.schema
        assert back.exceptAll(original).count() == 0, name
        assert original.exceptAll(back).count() == 0, name


def test_csv_reader_handles_quotes_newlines_and_blanks(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up review text for the test: quotes, a line break, emoji, leading blanks and an empty title.
    rows = [
        ("r1", "o1", 5, "", '  He said "great"\nwould buy again 😀  ', "2017-01-01T10:00:00", None),
        ("r2", "o2", 1, None, None, "2017-01-02T00:00:00", "2017-01-03T12:30:00.123456"),
    ]
    df = spark.createDataFrame(
        rows,
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date string, review_answer_timestamp string",
    ).select(*[F.col(f.name).cast(f.dataType) for f in RAW_FEEDS["order_reviews"].schema.fields])
    export_csv(df, os.path.join(folder, "order_reviews.csv"))
    back = {r["review_id"]: r for r in read_feed(spark, folder, "order_reviews", fmt="csv", csv_null=CSV_NULL).collect()}
    assert back["r1"]["review_comment_message"] == '  He said "great"\nwould buy again 😀  '
    assert back["r1"]["review_comment_title"] == ""
    assert back["r2"]["review_comment_title"] is None
    assert back["r2"]["review_answer_timestamp"].microsecond == 123456


def test_windows_1252_csv(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "category_translation.csv"), "wb") as f:
        f.write("product_category_name,product_category_name_english\ncama_mesa_banho,Bed bath – table\nbebês,Babies\n".encode("cp1252"))
    rows = read_feed(spark, folder, "category_translation", fmt="csv", encoding="windows-1252").collect()
    assert [tuple(r) for r in rows] == [("cama_mesa_banho", "Bed bath – table"), ("bebês", "Babies")]


def _csv(text: str) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "typed.csv")
    with open(path, "w") as f:
        f.write(text)
    return path


SIZES = T.StructType([T.StructField("id", T.StringType()), T.StructField("weight", T.IntegerType()), T.StructField("height", T.IntegerType())])


def test_an_unreadable_cell_costs_only_itself(spark):
    # Weights with a unit and numbers beyond the type are made up as bad cells for the test.
    path = _csv('height,id,weight\n3,a,10\n4,b,1200 g\n99999999999,"c\n, d",x\n,,\n5,e,\n')
    rows = {tuple(r) for r in load_typed_csv(spark, path, SIZES).collect()}
    assert rows == {("a", 10, 3, 0), ("b", None, 4, 1), ("c\n, d", None, None, 2), (None, None, None, 0), ("e", None, 5, 0)}


def test_a_missing_column_fails(spark):
    with pytest.raises(MissingColumnError, match="weight"):
        load_typed_csv(spark, _csv("id,height\na,1\n"), SIZES)
    folder = tempfile.mkdtemp(prefix="feeds-")
    spark.createDataFrame([("a",)], "seller_id string").write.parquet(os.path.join(folder, "sellers.parquet"))
    with pytest.raises(MissingColumnError, match="seller_city"):
        read_feed(spark, folder, "sellers")
