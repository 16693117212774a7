"""Shared pieces of the SQL (DuckDB dialect) that states the jobs' results."""

from estate_analytics.schema import CITY_NAMES, LABEL_DISTRICT, LOW_RISE_LABELS

CITY_CODE = "upper(nullif(substr(regexp_extract(source_file, '[^/]*$'), 1, 1), ''))"
CITY_CASE = (
    "CASE " + " ".join(f"WHEN {CITY_CODE} = '{k}' THEN '{v}'" for k, v in CITY_NAMES.items()) + " END"
)
NOT_LABEL = f"district IS NOT NULL AND district <> '{LABEL_DISTRICT}'"
LOW_RISE_LIST = ", ".join(f"'{x}'" for x in LOW_RISE_LABELS)
ROC_DATE = (
    "CASE WHEN regexp_full_match(roc_date, '[0-9]{5,7}') AND TRY_CAST(roc_date AS INTEGER) >= 10101 "
    "THEN try_strptime(CAST(TRY_CAST(roc_date AS INTEGER) + 19110000 AS VARCHAR), '%Y%m%d')::DATE END"
)
HIGH_RISE_WHERE = (
    f"{CITY_CASE} IS NOT NULL AND {NOT_LABEL} AND main_use = '住家用' "
    f"AND contains(building_state, '住宅大樓') AND total_floors IS NOT NULL "
    f"AND total_floors NOT IN ({LOW_RISE_LIST})"
)
HIGH_RISE_EVENTS = (
    f"SELECT DISTINCT {CITY_CASE} AS city, {ROC_DATE} AS date, district, building_state "
    f"FROM land_rows WHERE {HIGH_RISE_WHERE}"
)
PART = "CAST(('0x' || substr(md5('42:' || city), 1, 8))::BIGINT % 2 + 1 AS INTEGER)"
EVENTS_LIST = "list({'District': district, 'building_state': building_state} ORDER BY district, building_state)"
