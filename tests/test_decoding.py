"""Payload decoding, schema inference and territory parsing on hand-made edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.functions.payload import decode_purchases, decode_views
from eventide.sources.samples import leaf_fields, sample_schema
from eventide.sources.territories import line_conflicts, parse_territory_lines
from tests.helpers import at, envelopes


def test_purchase_payload_edge_cases(spark):
    # made-up payloads covering malformed and mistyped messages
    bodies = [
        b'{"transaction": {"transactionid": 1, "customerid": 7, "itemid": 9, "state": "NY", "totalsaleamount": 1.5}}',
        b'{bad',
        b'',
        b'null',
        b'[]',
        b'{"transaction": {"transactionid": "2", "customerid": 7, "itemid": 9, "state": "NY", "totalsaleamount": "3.5"}}',
        b'{"Transaction": {"transactionid": 3}}',
        b'{"transaction": {"transactionid": 4, "totalsaleamount": 10, "state": 12, "note": "caf\xc3\xa9"}}',
        b'{"transaction": {"transactionid": 5, "state": {"a": [1, 2]}}}',
        b'\xff\xfe{"transaction": {"transactionid": 6}}',
        b'{"transaction": "x"}',
        b'{\n  "transaction": {\n    "itemid": 8,\n    "transactionid": 7\n  }\n}',
    ]
    rows = [(b, 0, i, at(i)) for i, b in enumerate(bodies)]
    got = {r.sequenceNumber: r for r in decode_purchases(envelopes(spark, rows)).collect()}
    assert (got[0].transactionid, got[0].customerid, got[0].state, got[0].totalsaleamount) == (1, 7, "NY", 1.5)
    for i in (1, 2, 3, 4, 6, 9, 10):
        assert got[i].transactionid is None and got[i].state is None, i
    assert got[5].transactionid is None and got[5].customerid == 7 and got[5].totalsaleamount is None
    assert got[7].totalsaleamount == 10.0 and got[7].state == "12"
    assert got[8].state == '{"a":[1,2]}'
    assert got[11].itemid == 8 and got[11].transactionid == 7
    assert got[0].utc_day.isoformat() == "2024-11-01"


def test_local_time_and_day_boundaries(spark):
    import datetime as dt
    rows = [(b"{}", 0, 0, dt.datetime(2024, 1, 2, 3, 0)),
            (b"{}", 0, 1, dt.datetime(2024, 11, 3, 5, 30)),
            (b"{}", 0, 2, dt.datetime(2024, 11, 3, 6, 30))]
    got = {r.sequenceNumber: r for r in decode_purchases(envelopes(spark, rows)).collect()}
    assert got[0].local_time == dt.datetime(2024, 1, 1, 22, 0) and got[0].utc_day == dt.date(2024, 1, 2)
    # both instants of the repeated autumn hour read 01:30 on the wall clock
    assert got[1].local_time == got[2].local_time == dt.datetime(2024, 11, 3, 1, 30)


def test_view_payload_quoted_ids(spark):
    # made-up view message with a quoted id and an extra referrer member
    rows = [(b'{"itemview": {"customerid": "5", "itemid": 6, "referrer": "https://example.test/x"}}', 1, 0, at(0))]
    r = decode_views(envelopes(spark, rows)).first()
    assert r.customerid is None and r.itemid == 6


def _flatten(schema: StructType, prefix: str = ""):
    out = {}
    for pos, f in enumerate(sorted(schema.fields, key=lambda x: x.name), start=1):
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, StructType):
            out.update(_flatten(f.dataType, path + "."))
        else:
            out[path] = (f.dataType.simpleString(), pos)
    return out


def test_leaf_fields_round_trip_with_spark_inference(spark, small):
    samples = spark.read.parquet(f"{small}/payload_samples.parquet")
    leaves = leaf_fields(samples).collect()
    for name in [r.file_name for r in samples.select("file_name").collect()]:
        want = _flatten(sample_schema(samples, name))
        got = {r.field_path: (r.spark_type, r.position) for r in leaves if r.file_name == name}
        assert got == want, name


def test_integral_sample_types_amount_as_bigint(spark, small):
    samples = spark.read.parquet(f"{small}/payload_samples.parquet")
    schema = sample_schema(samples, "purchase_sample_integral.json")
    assert schema["transaction"].dataType["totalsaleamount"].dataType.simpleString() == "bigint"


def test_territory_lines_are_parsed_literally(spark):
    # made-up territory file lines with the usual defects
    lines = [("f.txt", 1, "state|territory"), ("f.txt", 2, "NY|Harbor"), ("f.txt", 3, "NV |Summit"),
             ("f.txt", 4, ""), ("f.txt", 5, "state|territory"), ("f.txt", 6, "GA|Summit\r"),
             ("f.txt", 7, "ID|Summit|legacy"), ("f.txt", 8, "WY|"), ("f.txt", 9, "NY|Harbor"),
             ("f.txt", 10, "ok|Harbor"), ("f.txt", 11, "OK|Bayou"), ("f.txt", 12, "ID|Frontier")]
    df = spark.createDataFrame(lines, "file_name STRING, line_no INT, line STRING")
    got = {r.line_no: (r.state, r.territory) for r in parse_territory_lines(df).collect()}
    assert got == {2: ("NY", "Harbor"), 3: ("NV ", "Summit"), 6: ("GA", "Summit"), 7: ("ID", "Summit"),
                   8: ("WY", None), 9: ("NY", "Harbor"), 10: ("ok", "Harbor"), 11: ("OK", "Bayou"),
                   12: ("ID", "Frontier")}
    conflicts = {(r.state): (r.lines, r.territories) for r in line_conflicts(parse_territory_lines(df)).collect()}
    assert conflicts == {"NY": (2, ["Harbor"]), "ID": (2, ["Frontier", "Summit"]), "WY": (1, [])}
