"""Small made-up inputs for unit tests (invented ids, texts and times)."""

from __future__ import annotations

import datetime as dt
import json

from shopstream.sources import schemas

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def messages(spark, rows):
    """rows: (seq, seconds, key, value) where value may be a dict (dumped to JSON)."""
    data = [
        (seq, at(sec), key, json.dumps(v, separators=(",", ":")) if isinstance(v, (dict, list)) else v)
        for seq, sec, key, v in rows
    ]
    return spark.createDataFrame(data, schemas.MESSAGE_ENVELOPE)


def catalog(spark, rows):
    """rows: (gds_cd, l4_gds_group_cd, l1_gds_group_cd, brand_cd, catgroup3_id)."""
    return spark.createDataFrame(
        rows, "gds_cd string, l4_gds_group_cd string, l1_gds_group_cd string, brand_cd string, catgroup3_id string"
    )


def table(spark, name, rows):
    return spark.createDataFrame(rows, schemas.WAREHOUSE_TABLES[name])


def item(sim, score, l4="R1"):
    return {"flag": "1", "gdsPrice": "", "l1GdsGroupDd": "", "l4GdsGroupDd": l4, "score": score, "simGdsId": sim}


def candidate(user_type, items, cookie="c1", member="m1", imei="i1", **extra):
    msg = {"cookieId": cookie, "memberId": member, "imei": imei, "userType": user_type, "appInfo": "x", "sublist": items}
    msg.update(extra)
    return msg
