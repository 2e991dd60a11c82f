"""Texts that are not exactly one JSON object, and lists of the wrong type. All texts are made up for the test."""

import json

import pytest

from shopstream.operators import messages as msg_ops
from tests.builders import candidate, item, messages

ITEM = json.dumps(item("g1", "0.5"))
GOOD = {
    "candidates": json.dumps(candidate("1", [item("g1", "0.5")])),
    "orders": json.dumps({"memInCardNo": "m", "generalGdsCode": "g"}),
    "carts": json.dumps({"visitor_id": "v", "general_cd": "g"}),
}
PARSERS = {
    "candidates": msg_ops.parse_candidate_messages,
    "orders": msg_ops.parse_order_messages,
    "carts": msg_ops.parse_cart_messages,
}


@pytest.mark.parametrize("topic", sorted(PARSERS))
def test_only_one_object_is_accepted(spark, topic):
    good = GOOD[topic]
    texts = [good, f"  {good}\n", f"{good}x", f"{good} {good}", f"{good},{good}", f"{good}]", f"[{good}]", good[:-1], "", "null", "5", None]
    texts += ["NaN", good[:-1] + ',"x":NaN}', f'{good}],"x":[1', f'{good}],"x":[{good}', f'{good}],"items":[{good}', f'{good}]}}{{"items":[{good}']
    rows = PARSERS[topic](messages(spark, [(n, n, None, t) for n, t in enumerate(texts)])).collect()
    assert {r.seq: r.reason for r in rows} == {n: None if n < 2 else "malformed" for n in range(len(texts))}


def test_sublist_types(spark):
    lists = [[item("g1", "0.5")], f"[{ITEM}]", {"a": 1}, "", 7, None, [item("g1", "0.5"), ITEM, item("g2", 0.25)], [5, None, [item("g3", "1")]]]
    msgs = messages(spark, [(n, n, None, candidate("1", x)) for n, x in enumerate(lists)])
    rows = {r.seq: r for r in msg_ops.parse_candidate_messages(msgs).collect()}
    assert [rows[n].reason for n in range(8)] == [None, "bad_type", "bad_type", "bad_type", "bad_type", "missing_field", None, None]
    assert [(i.good, i.sim_gds_id, i.score) for i in rows[6]["items"]] == [(True, "g1", 0.5), (False, None, None), (True, "g2", 0.25)]
    assert [i.good for i in rows[7]["items"]] == [False] * 3
