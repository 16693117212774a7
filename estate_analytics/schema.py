"""Column names and fixed values of the city sale records."""

# The district text of the English label row that follows each file's header.
LABEL_DISTRICT = "The villages and towns urban district"

# City code (first letter of a city file name) and the city it stands for.
CITY_NAMES = {
    "A": "台北市",
    "B": "台中市",
    "E": "高雄市",
    "F": "新北市",
    "H": "桃園市",
}

# Chinese CSV header and the column name used for it, in the published order.
HEADER_COLUMNS = {
    "鄉鎮市區": "district",
    "交易標的": "transaction_sign",
    "土地位置建物門牌": "land_location",
    "交易年月日": "roc_date",
    "總樓層數": "total_floors",
    "建物型態": "building_state",
    "主要用途": "main_use",
    "總價元": "total_price",
    "單價元平方公尺": "unit_price",
    "建物移轉總面積平方公尺": "building_area",
    "備註": "note",
    "編號": "serial_no",
}

RECORD_COLUMNS = list(HEADER_COLUMNS.values())
EXPECTED_HEADER = list(HEADER_COLUMNS)

# Columns of a parsed row as it comes from a city file.
LAND_ROW_COLUMNS = ["source_file", "line_no", *RECORD_COLUMNS]

# Columns of the store built from landed archives or downloaded CSV files.
STORE_COLUMNS = ["season", "city_code", "city", "path", "record_no", *RECORD_COLUMNS]

# Floor labels of buildings with twelve floors or fewer.
LOW_RISE_LABELS = [
    "一層", "二層", "三層", "四層", "五層", "六層",
    "七層", "八層", "九層", "十層", "十一層", "十二層",
]

# Main use of residential sales and the building type of residential towers.
RESIDENTIAL_USE = "住家用"
HIGH_RISE_TYPE = "住宅大樓"

# Seed of the reproducible split of cities into two output parts.
DEFAULT_SPLIT_SEED = 42

# Name pattern of the city sale members inside a season archive.
SALE_MEMBER_GLOB = "*_lvr_land_A.csv"


def store_schema():
    """Schema of the store rows, partition columns (season, city_code) last."""
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    fields = [StructField(c, LongType() if c == "record_no" else StringType()) for c in STORE_COLUMNS]
    ordered = [f for f in fields if f.name not in ("season", "city_code")]
    ordered += [f for f in fields if f.name in ("season", "city_code")]
    return StructType(ordered)
