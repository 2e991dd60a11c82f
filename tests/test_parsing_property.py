"""Candidate parsing agrees with a plain-Python reading of the same rules on
generated messages, odd ones included (all values are made up for the test)."""

import json
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shopstream.operators import messages as msg_ops
from tests.builders import messages

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
MISSING = object()
RESULT_SIZES: list[int] = []

ids = st.sampled_from(["", "m1", "cé", "0012", " x ", "dev9"])
user_types = st.one_of(st.sampled_from(["0", "1", "2", "3", "4", "", "ab"]), st.sampled_from([0, 1, 2, 4]))
scores = st.one_of(
    st.sampled_from(["0.1234", " 0.12 ", "\t0.5\n", "-0.5", "1.73", "NaN", "Infinity", "", "abc", "1e-3", "5.", ".5", "1e999"]),
    st.sampled_from([0.25, 3]),
    st.just(MISSING),
    st.none(),
)


def field(values):
    """Mostly a value; sometimes absent or JSON null."""
    return st.integers(0, 11).flatmap(lambda k: st.just(MISSING) if k == 0 else st.none() if k == 1 else values)


@st.composite
def item(draw):
    if draw(st.integers(0, 9)) == 0:
        return draw(st.sampled_from([5, "text", None, ["x"]]))
    out = {"flag": "1"}
    for name, values in (("simGdsId", st.sampled_from(["g1", "g2", ""])), ("l4GdsGroupDd", st.sampled_from(["R1", "R2"]))):
        v = draw(field(values))
        if v is not MISSING:
            out[name] = v
    s = draw(st.integers(0, 3).flatmap(lambda k: scores if k == 0 else st.sampled_from(["0.1234", "0.0500", "-0.5"])))
    if s is not MISSING:
        out["score"] = s
    return out


@st.composite
def message(draw):
    if draw(st.integers(0, 14)) == 0:
        return draw(st.sampled_from(['{"cookieId":', "[1, 2]", "5", "", None]))
    msg = {}
    for name, values in (("cookieId", ids), ("memberId", ids), ("imei", ids), ("userType", user_types)):
        v = draw(field(values))
        if v is not MISSING:
            msg[name] = v
    kind = draw(st.integers(0, 11))
    sub = {0: MISSING, 1: None, 2: "notalist"}.get(kind) if kind < 3 else draw(st.lists(item(), max_size=6))
    if sub is not MISSING:
        msg["sublist"] = sub
    msg["appInfo"] = "文字" * draw(st.integers(0, 3))
    return msg


def text_of(v):
    return v if isinstance(v, str) else json.dumps(v)


def good_score(v):
    if v is None:
        return None
    t = text_of(v).strip(" \t\n\r\x0b\x0c")
    if not DECIMAL.fullmatch(t):
        return None
    x = float(t)
    return x if math.isfinite(x) else None


def expected_rows(rows, skip):
    out = set()
    for seq, _, _, value in rows:
        try:
            msg = json.loads(value) if isinstance(value, str) else None
        except ValueError:
            continue
        if not isinstance(msg, dict):
            continue
        if any(msg.get(f) is None for f in ("cookieId", "memberId", "imei", "userType", "sublist")):
            continue
        if not isinstance(msg["sublist"], list):
            continue
        ut = text_of(msg["userType"])
        key = text_of(msg["memberId"] if ut == "0" else msg["imei"] if ut in ("2", "4") else msg["cookieId"])
        for pos, it in enumerate(msg["sublist"]):
            ok = isinstance(it, dict) and all(it.get(f) is not None for f in ("simGdsId", "l4GdsGroupDd", "score"))
            score = good_score(it["score"]) if ok else None
            if score is None:
                if skip:
                    continue
                break
            out.add((seq, pos, key, ut, text_of(it["simGdsId"]), text_of(it["l4GdsGroupDd"]), score))
    return out


@settings(max_examples=8, deadline=None)
@given(st.lists(message(), min_size=40, max_size=80))
def test_flatten_matches_plain_python(spark, msgs):
    rows = [(i + 1, 0, None, json.dumps(m) if isinstance(m, dict) else m) for i, m in enumerate(msgs)]
    rows += rows[:5]  # redelivered copies
    df = messages(spark, rows)
    for skip in (False, True):
        mode = msg_ops.SKIP if skip else msg_ops.TRUNCATE
        got = {
            (r.seq, r.pos, r.rec_key, r.user_type, r.sim_gds_id, r.l4_gds_group_cd, r.score)
            for r in msg_ops.flatten_candidates(df, mode).collect()
        }
        want = expected_rows(rows, skip)
        assert got == want
        RESULT_SIZES.append(len(want))


def test_generated_messages_yield_rows():
    assert RESULT_SIZES and max(RESULT_SIZES) > 10 and sum(RESULT_SIZES) > 50


@st.composite
def order_or_cart(draw, fields):
    if draw(st.integers(0, 9)) == 0:
        return draw(st.sampled_from(['{"memInCardNo": "m1",', "[]", "7", "", None, '"text"']))
    msg = {"omsOrderId": "o1"}
    for name in fields:
        v = draw(field(st.one_of(st.sampled_from(["m1", "g1", "g2", "", " g1", "gX", "error"]), st.sampled_from([7, 0]))))
        if v is not MISSING:
            msg[name] = v
    return msg


def expected_reasons(rows, fields, known=None):
    out = {}
    for seq, _, _, value in rows:
        try:
            msg = json.loads(value) if isinstance(value, str) else None
        except ValueError:
            msg = None
        if not isinstance(msg, dict):
            out[seq] = ("malformed", None)
        elif any(msg.get(f) is None for f in fields):
            out[seq] = ("missing_field", None)
        elif known is not None and any(text_of(msg[f]) == "" for f in fields):
            out[seq] = ("empty_field", None)
        elif known is not None and text_of(msg[fields[1]]) not in known:
            out[seq] = ("unknown_product", None)
        else:
            out[seq] = (None, tuple(text_of(msg[f]) for f in fields))
    return out


@settings(max_examples=5, deadline=None)
@given(
    st.lists(order_or_cart(("memInCardNo", "generalGdsCode")), min_size=20, max_size=40),
    st.lists(order_or_cart(("visitor_id", "general_cd")), min_size=20, max_size=40),
)
def test_orders_and_carts_match_plain_python(spark, orders, carts):
    known = {"g1", "7"}
    products = spark.createDataFrame([("g1", "10"), ("7", "11"), ("g2", None)], "gds_cd string, catgroup3_id string")
    o_rows = [(i + 1, 0, None, json.dumps(m) if isinstance(m, dict) else m) for i, m in enumerate(orders)]
    c_rows = [(i + 1, 0, None, json.dumps(m) if isinstance(m, dict) else m) for i, m in enumerate(carts)]
    o_want = expected_reasons(o_rows, ("memInCardNo", "generalGdsCode"), known)
    c_want = expected_reasons(c_rows, ("visitor_id", "general_cd"))
    o_msgs, c_msgs = messages(spark, o_rows + o_rows[:3]), messages(spark, c_rows + c_rows[:3])

    rejects = msg_ops.message_rejects(messages(spark, []), o_msgs, c_msgs, products).collect()
    got_reasons = {(r.topic, r.seq): r.reason for r in rejects}
    want_reasons = {("orders", s): r for s, (r, _) in o_want.items() if r} | {("carts", s): r for s, (r, _) in c_want.items() if r}
    assert got_reasons == want_reasons

    # accepted orders include unknown products; only parse failures and empty fields are excluded
    got_orders = {(r.seq, r.member_id, r.gds_cd) for r in msg_ops.extract_orders(o_msgs).collect()}
    want_orders = {
        (s, *v) for s, (r, v) in expected_reasons(o_rows, ("memInCardNo", "generalGdsCode"), set(
            text_of(json.loads(x)["generalGdsCode"]) for _, _, _, x in o_rows
            if isinstance(x, str) and x.startswith("{") and _json_ok(x) and json.loads(x).get("generalGdsCode") is not None
        )).items() if r is None
    }
    assert got_orders == want_orders
    got_cart = {(r.seq, r.visitor_id, r.gds_cd) for r in msg_ops.extract_cart(c_msgs).collect()}
    assert got_cart == {(s, *v) for s, (r, v) in c_want.items() if r is None}


def _json_ok(text):
    try:
        json.loads(text)
        return True
    except ValueError:
        return False
