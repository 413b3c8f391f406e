"""Recovered purchases against a plain Python reading of the same messages."""

from __future__ import annotations

import json
import re

import pytest

from eventide.functions.payload import PURCHASE_FIELDS
from eventide.plans import recovery
from eventide.plans.inputs import Inputs
from tests.helpers import at, envelopes, purchase

IDS = ("transactionid", "customerid", "itemid")


class Members(list):
    """The members of a JSON object in the order of the text."""


def parse(body: bytes):
    def refuse(name):
        raise ValueError(name)

    try:
        found = json.loads(body.decode("utf-8"), object_pairs_hook=Members, parse_constant=refuse)
    except ValueError:
        return None
    return found if isinstance(found, Members) else None


def field(members: Members, name: str, quoted: bool):
    value = dict(members).get(name)
    if name == "state" or value is None:
        return value
    number = r"-?(0|[1-9]\d*)" + ("" if name in IDS else r"(\.\d+)?([eE][+-]?\d+)?")
    if quoted and isinstance(value, str) and re.fullmatch(number, value, re.ASCII):
        value = json.loads(value)
    if isinstance(value, bool) or not isinstance(value, int if name in IDS else (int, float)):
        return None
    if name not in IDS:
        return float(value)
    return value if -2**63 <= value < 2**63 else None


def expected(body: bytes):
    """The fields and recovered names of one message, or None where nothing new is found."""
    root = parse(body)
    strict = dict(root or []).get("transaction")
    before = [field(strict, n, False) if isinstance(strict, Members) else None for n in PURCHASE_FIELDS]
    root = parse(body[body.find(b"{"):]) if b"{" in body else None
    if root is None:
        return None
    objects = [(name, value) for name, value in root if name.lower() == "transaction" and isinstance(value, Members)]
    exact = [value for name, value in objects if name == "transaction"]
    source = exact[-1] if exact else objects[0][1] if objects else root
    now = [b if b is not None else field(source, n, True) for b, n in zip(before, PURCHASE_FIELDS)]
    new = sorted(n for n, b, v in zip(PURCHASE_FIELDS, before, now) if b is None and v is not None)
    return (*now, new) if new else None


def found(rows):
    return {(r.partition, r.sequenceNumber): tuple(r[n] for n in (*PURCHASE_FIELDS, "recovered")) for r in rows.collect()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_recovers_what_a_plain_reading_finds(spark, request, which):
    tables = request.getfixturevalue(which)
    messages = Inputs(spark, tables).messages("purchase_messages").collect()
    want = {(m.partition, m.sequenceNumber): e for m in messages if (e := expected(bytes(m.body)))}
    got = recovery.recover_unread_purchases(spark, tables)
    assert want and found(got) == want and got.count() == len(want)


def test_odd_messages(spark, small, scratch):
    whole = purchase(1, 2, 3, "NY", 4.5)
    inner = whole[len(b'{"transaction": '):-1]
    # made-up messages with the faults of careless producers
    bodies = [
        whole, b"\xef\xbb\xbf" + whole, b"\xe2" + whole, b"\xff\xfe" + whole + b" x", b"", b"[]", b"null", b"\xff", b"{}", inner,
        b'{"Transaction": ' + inner + b"}", b'{"TRANSACTION": {"itemid": 7}, "Transaction": ' + inner + b"}",
        b'{"Transaction": "{}", "tRansaction": ' + inner + b', "state": "CA"}', b'{"Transaction": "x", "itemid": 5}',
        b'{"transaction": {}, "Transaction": ' + inner + b"}", b'{"transaction": null, "Transaction": ' + inner + b"}",
        b'{"Transaction": {"itemid": 1, "itemid": 2}}', b'[{"transaction": ' + inner + b"}]",
        '{"transaction": {"state": "Å \\"{\\" \\u00e9", "itemid": "8"}}'.encode(),
        *(json.dumps({"transaction": {"transactionid": v, "customerid": 1, "itemid": None, "state": "", "totalsaleamount": v}}).encode()
          for v in ("12", "-0", "1.5", "1e2", "1E+2", " 1", "1\n", "01", "+1", ".5", "5.", "", "NaN", "Infinity", "0x1", "1d", "١",
                    "9223372036854775807", "9223372036854775808", True, 2.5, [1], {"a": 1})),
    ]
    rows = [(b, 0, i, at(i)) for i, b in enumerate(bodies)]
    got = recovery.recover_purchases(envelopes(spark, rows + rows), Inputs(spark, small).purchase_schema, f"{scratch}/recovery")
    want = {(0, i): e for i, b in enumerate(bodies) if (e := expected(b))}
    got = found(got)
    assert got == want, [(bodies[k[1]], got.get(k), want.get(k)) for k in {*got, *want} if got.get(k) != want.get(k)]
    unread = {bytes(r.body) for r in spark.read.parquet(f"{scratch}/recovery/unread").collect()}
    assert unread == {bodies[i] for i in (3, 4, 5, 6, 7, 8, 14, 17)}


def test_no_messages(spark, small, scratch):
    got = recovery.recover_purchases(envelopes(spark, []), Inputs(spark, small).purchase_schema, f"{scratch}/recovery-empty")
    assert got.count() == 0 and got.columns == [*recovery.MESSAGE, *PURCHASE_FIELDS, "recovered"]
