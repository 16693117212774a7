"""Plain-Python versions of the jobs, used as brute-force expectations in tests."""

from __future__ import annotations

import csv
import json
import datetime
import fnmatch
import io
import re
import zipfile

from estate_analytics.schema import CITY_NAMES, HEADER_COLUMNS, LABEL_DISTRICT

DIGITS = "零一二三四五六七八九"
UNITS = ["", "十", "百", "千"]


def spell_number(n: int | None) -> str | None:
    """Walk the digits from the highest: a pending zero reads 零 before the next
    nonzero digit, and writing 萬 clears it."""
    if n is None or abs(n) > 10**8:
        return None
    sign = "負" if n < 0 else ""
    m = abs(n)
    if m == 0:
        return "零"
    if m == 10**8:
        return sign + "一億"
    text = str(m)
    out, pending, started = [], False, False
    for i, ch in enumerate(text):
        power = len(text) - 1 - i
        d = int(ch)
        if d == 0:
            pending = started
        else:
            if pending:
                out.append("零")
            out.append(DIGITS[d] + UNITS[power % 4])
            pending, started = False, True
        if power == 4:
            out.append("萬")
            pending = False
    return sign + "".join(out)


def label_of(n: int | None) -> str | None:
    spelled = spell_number(n)
    if spelled is None:
        return None
    return (spelled[1:] if spelled.startswith("一十") else spelled) + "層"


def roc_date(text: str | None) -> datetime.date | None:
    if text is None or not re.fullmatch(r"[0-9]{5,7}", text):
        return None
    n = int(text)
    if n < 10101:
        return None
    s = str(n + 19110000)
    try:
        return datetime.date(int(s[:4]), int(s[4:6]), int(s[6:]))
    except ValueError:
        return None


def csv_rows(text: str) -> list[list[str]]:
    """Records of a CSV text with Python's csv module (BOM removed)."""
    if text.startswith("\ufeff"):
        text = text[1:]
    return list(csv.reader(io.StringIO(text, newline="")))


def bound_records(text: str) -> list[tuple[int, dict[str, str | None]]]:
    """(record_no, column -> value) for every record after the header."""
    records = csv_rows(text)
    header = records[0] if records else []
    result = []
    for number, record in enumerate(records[1:], start=2):
        values = {}
        for name, column in HEADER_COLUMNS.items():
            at = header.index(name) if name in header else -1
            cell = record[at] if 0 <= at < len(record) else None
            values[column] = cell if cell != "" else None
        result.append((number, values))
    return result


def archive_texts(content: bytes, glob: str) -> dict[str, str] | None:
    """Matching member texts of a complete archive; None when it cannot be read."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            texts = {}
            for info in archive.infolist():
                data = archive.read(info)
                if fnmatch.fnmatchcase(info.filename, glob):
                    texts[info.filename] = data.decode("utf-8-sig")
            return texts
    except Exception:
        return None


def archive_season(path: str) -> str | None:
    name = path.rsplit("/", 1)[-1]
    if name.endswith(".zip"):
        name = name[:-4]
    if not re.fullmatch(r"[0-9]{2,}", name):
        return None
    year, quarter = int(name[:-1]), name[-1]
    if year > 1000:
        year -= 1911
    return f"{year}S{quarter}"


def city_of(code: str | None) -> str | None:
    return CITY_NAMES.get(code) if code else None


def is_data(values: dict) -> bool:
    return values["district"] is not None and values["district"] != LABEL_DISTRICT


LOW_RISE = {"一層", "二層", "三層", "四層", "五層", "六層", "七層", "八層", "九層", "十層", "十一層", "十二層"}


def timeline_documents(sales: list[dict]) -> dict[str, str]:
    """city -> JSON document from dicts with city, roc_date, district, building_state,
    total_floors and main_use, applying the high-rise rules."""
    days: dict[str, dict] = {}
    for s in sales:
        if s["city"] is None or not is_data(s) or s["main_use"] != "住家用":
            continue
        if s["building_state"] is None or "住宅大樓" not in s["building_state"]:
            continue
        if s["total_floors"] is None or s["total_floors"] in LOW_RISE:
            continue
        date = roc_date(s["roc_date"])
        days.setdefault(s["city"], {}).setdefault(date, set()).add((s["district"], s["building_state"]))
    docs = {}
    for city, by_date in days.items():
        order = sorted((d for d in by_date if d is not None), reverse=True) + ([None] if None in by_date else [])
        slots = [
            {"date": d.isoformat() if d else None,
             "events": [{"District": a, "building_state": b} for a, b in sorted(by_date[d])]}
            for d in order
        ]
        docs[city] = json.dumps({"city": city, "time_slots": slots}, ensure_ascii=False, separators=(",", ":"))
    return docs
