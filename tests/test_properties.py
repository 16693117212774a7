"""Properties of the report over generated rows."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from estate_analytics.operators import events
from estate_analytics.schema import LAND_ROW_COLUMNS

# Made-up sale rows: file letters, districts, dates, floors, types and uses,
# with near misses (trailing spaces, impossible dates, unrecognised floors).
letters = st.sampled_from("ABEFHZ")
districts = st.sampled_from(["大安區", "信義區", "翠堤區", "翠堤區 ", None])
dates = st.sampled_from(["1080520", "990101", "1090229", "1080229", None, "abc"])
floors = st.sampled_from(["十三層", "十二層", "不詳", None, "一十二層"])
kinds = st.sampled_from(["住宅大樓", " 住宅大樓 ", "住宅大樓(有電梯)", "公寓", None])
uses = st.sampled_from(["住家用", "住家用 ", None])
rows = st.lists(st.tuples(letters, districts, dates, floors, kinds, uses), min_size=0, max_size=40)

DDL = ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in LAND_ROW_COLUMNS)


def frame(spark, generated):
    data = [
        (f"lvr/0/108S2/{letter}_lvr_land_A.csv", i, district, None, None, date, floor, kind, use, *[None] * 5)
        for i, (letter, district, date, floor, kind, use) in enumerate(generated)
    ]
    return spark.createDataFrame(data, DDL)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_documents_flatten_to_events_and_parts_cover_cities(spark, generated):
    table = frame(spark, generated)
    expected = {tuple(r) for r in events.high_rise_events(table).collect()}
    docs = events.timeline_documents(events.high_rise_rows(table.repartition(3))).collect()
    flattened = set()
    for doc in docs:
        body = json.loads(doc.document)
        assert body["city"] == doc.city
        dated = [s["date"] for s in body["time_slots"]]
        assert dated == sorted([d for d in dated if d], reverse=True) + [None] * dated.count(None)
        for slot in body["time_slots"]:
            pairs = [(e["District"], e["building_state"]) for e in slot["events"]]
            assert pairs == sorted(set(pairs))
            for district, kind in pairs:
                date = None if slot["date"] is None else __import__("datetime").date.fromisoformat(slot["date"])
                flattened.add((doc.city, date, district, kind))
    assert flattened == expected
    assert {d.city for d in docs} == {e[0] for e in expected}
    assert all(d.part in (1, 2) for d in docs)
    again = {(d.city, d.part, d.document) for d in events.timeline_documents(events.high_rise_rows(table.coalesce(1))).collect()}
    assert again == {(d.city, d.part, d.document) for d in docs}
