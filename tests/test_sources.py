import os

import pytest
from pyspark.sql import types as T

from riskroll.jobs.outputs import PREDICTION_SINK_SQL, prediction_sink
from riskroll.sources.csv_text import read_csv_table
from tests.oracle import assert_matches_sql


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_tokens_types_and_text(spark, scratch):
    folder = os.path.join(scratch, "apps")
    # Made-up rows for this test: tokens, quoting, spaces and non-ASCII text.
    _write(folder, "part-0.csv",
           'id,amount,count,label,note\n'
           '1,NA,3,UNKNOWN," padded "\n'
           '2,1.5,,x,"has, comma"\n'
           '3,,N/A,NULL,"say ""hi"""\n')
    _write(folder, "part-1.csv",
           'id,amount,count,label,note\n'
           '4,nan,7,null,Größe\n'
           '5,2e3,NaN,y,\n')
    df = read_csv_table(spark, folder)
    types = {f.name: f.dataType for f in df.schema.fields}
    assert types == {"id": T.LongType(), "amount": T.DoubleType(), "count": T.LongType(),
                     "label": T.StringType(), "note": T.StringType()}
    rows = {r.id: r for r in df.collect()}
    assert [rows[i].amount for i in (1, 2, 3, 4, 5)] == [None, 1.5, None, None, 2000.0]
    assert [rows[i]["count"] for i in (1, 2, 3, 4, 5)] == [3, None, None, 7, None]
    assert [rows[i].label for i in (1, 2, 3, 4, 5)] == ["UNKNOWN", "x", None, None, "y"]
    assert [rows[i].note for i in (1, 2, 3, 4, 5)] == [" padded ", "has, comma", 'say "hi"', "Größe", None]


def test_prediction_sink_round_trip(spark, sf001, scratch):
    out = os.path.join(scratch, "scores")
    got = prediction_sink(spark, sf001, out_dir=out)
    assert_matches_sql(got, PREDICTION_SINK_SQL, sf001, "sk_id_curr", rel=0, abs_=0)
    header = None
    for name in os.listdir(out):
        if name.endswith(".csv"):
            with open(os.path.join(out, name)) as fh:
                header = fh.readline().strip()
                break
    assert header == "sk_id_curr,target"


def test_prediction_sink_single_file(spark, sf001, scratch):
    out = os.path.join(scratch, "one")
    prediction_sink(spark, sf001, out_dir=out, single_file=True)
    assert len([n for n in os.listdir(out) if n.endswith(".csv")]) == 1


def test_cut_lineage_keeps_rows_and_schema_in_checkpoint_folder(spark):
    from riskroll.sources.checkpoint import cut_lineage, ensure_checkpoint_dir
    schema = "id long, name string, amount double, flag boolean"
    # Made-up rows for this test, with nulls and a repeated row.
    rows = [(1, "a", 1.5, True), (2, None, None, False), (2, None, None, False), (None, "é", -0.0, None)]
    df = spark.createDataFrame(rows, schema)
    cut = cut_lineage(df.filter("id IS NULL OR id > 0"))
    assert cut.schema.simpleString() == df.schema.simpleString()
    assert sorted(cut.collect(), key=str) == sorted(df.collect(), key=str)
    folder = ensure_checkpoint_dir(spark).split(":", 1)[-1].lstrip("/")
    assert cut.inputFiles() and all(folder in f for f in cut.inputFiles())
    assert "Scan parquet" in cut._jdf.queryExecution().executedPlan().toString()
