"""Reading landed CSV files and ZIP archives straight from a folder."""

from __future__ import annotations

import io
import os
import shutil
import zipfile

from pyspark.sql import functions as F

from estate_analytics.operators import prepare
from estate_analytics.schema import EXPECTED_HEADER
from estate_analytics.sources import archives, csv_files, files, store

HEADER = ",".join(EXPECTED_HEADER)
# Made-up sale records, the label row first.
LABEL = "The villages and towns urban district,t,l,date,floors,type,use,p,u,a,n,s"
RECORDS = [
    "大安區,t,l,1080520,十三層,住宅大樓,住家用,1,2,3,,S1",
    "信義區,t,l,1080520,十五層,住宅大樓(有電梯),住家用,1,2,3,\"p \"\"q\"\", r\",S2",
    "西屯區,t,l,1090229,二十四層,住宅大樓,住家用,1,2,3,\"a\nb\",S3",
]


def city_file(letter: str, bom: bool = False, swapped: bool = False) -> str:
    header = EXPECTED_HEADER[:]
    lines = [LABEL, *RECORDS]
    if swapped:
        header[3], header[4] = header[4], header[3]
        lines = []
        for line in [LABEL, *RECORDS]:
            cells = line.split(",")
            cells[3], cells[4] = cells[4], cells[3]
            lines.append(",".join(cells))
    text = ",".join(header) + "\r\n" + "\r\n".join(lines) + "\r\n"
    return ("\ufeff" if bom else "") + text


def test_csv_files_bind_by_header(spark, scratch):
    folder = os.path.join(scratch, "download", "00000001", "108S2")
    os.makedirs(folder)
    for letter, bom, swapped in [("A", True, False), ("B", False, True), ("Z", False, False)]:
        with open(os.path.join(folder, f"{letter}_lvr_land_A.csv"), "w", encoding="utf-8", newline="") as out:
            out.write(city_file(letter, bom, swapped))
    landed = files.read_csv_files(spark, os.path.join(folder, "*.csv"))
    records = csv_files.csv_file_records(landed)
    by_file = {}
    for r in records.collect():
        by_file.setdefault(r.path.rsplit("/", 1)[-1][0], []).append((r.record_no, r.district, r.roc_date, r.total_floors, r.note))
    assert by_file["A"] == by_file["B"] == by_file["Z"]
    assert by_file["A"][1:] == [
        (3, "大安區", "1080520", "十三層", None),
        (4, "信義區", "1080520", "十五層", 'p "q", r'),
        (5, "西屯區", "1090229", "二十四層", "a\nb"),
    ]
    checks = {r.path.rsplit("/", 1)[-1][0]: r.expected for r in csv_files.header_check(landed).collect()}
    assert checks == {"A": True, "B": False, "Z": True}
    tagged = prepare.tag_city(records.withColumnRenamed("path", "source_file"))
    assert {(r.city_code, r.city) for r in tagged.collect()} == {("A", "台北市"), ("B", "台中市"), ("Z", None)}


def zip_of(members: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode("utf-8"))
    return buffer.getvalue()


def test_archives_from_folder_ingest_and_rerun(spark, scratch):
    landing = os.path.join(scratch, "landing", "00000001")
    os.makedirs(landing)
    members = {f"{c}_lvr_land_A.csv": city_file(c) for c in "AF"}
    members["A_lvr_land_B.csv"] = HEADER + "\n"
    members["manifest.csv"] = "name,kind\n"
    for name in ("1082.zip", "994.zip"):
        with open(os.path.join(landing, name), "wb") as out:
            out.write(zip_of(members))
    root = os.path.join(scratch, "store")
    landed = files.read_archives(spark, os.path.join(landing, "*.zip"))
    rows = archives.ingest_archives(landed)
    store.write_store(rows, root)
    schema = store.store_schema(rows)
    counts = {(r.season, r.city_code): r["count"] for r in
              store.read_store(spark, root, schema).groupBy("season", "city_code").count().collect()}
    assert counts == {("108S2", "A"): 3, ("108S2", "F"): 3, ("99S4", "A"): 3, ("99S4", "F"): 3}
    again = files.read_archives(spark, os.path.join(landing, "1082.zip"))
    store.write_store(archives.ingest_archives(again), root)
    assert store.read_store(spark, root, schema).count() == 12
    kept = store.read_store(spark, root, schema).filter(F.col("season") == "99S4").count()
    assert kept == 6


def test_rename_and_union(spark):
    first = spark.createDataFrame([("大安區", "1080520")], "`鄉鎮市區` string, `交易年月日` string")
    second = spark.createDataFrame([("1090229", "西屯區", "x")], "`交易年月日` string, `鄉鎮市區` string, id string")
    combined = prepare.union_tables([prepare.rename_columns(first), prepare.rename_columns(second)])
    assert combined.columns == ["district", "roc_date", "id"]
    assert sorted(tuple(r) for r in combined.collect()) == [("大安區", "1080520", None), ("西屯區", "1090229", "x")]


def test_zip_files_stream_into_the_store(spark, scratch):
    from estate_analytics.streaming import archive_ingest

    landing = os.path.join(scratch, "landing")
    root = os.path.join(scratch, "ingest")
    older = {f"{c}_lvr_land_A.csv": city_file(c) for c in "AF"}
    newer = {"A_lvr_land_A.csv": city_file("A").replace("S1\r\n", "S1\r\n大安區,t,l,1080601,十四層,住宅大樓,住家用,1,2,3,,S9\r\n")}
    arrivals = [
        ("00000002/1082.zip", newer, 2_000_000_000),
        ("00000001/1082.zip", older, 1_500_000_000),
        ("00000003/994.zip", older, 1_600_000_000),
        ("00000004/1083.zip", None, 1_700_000_000),
    ]
    for name, members, stamp in arrivals:
        target = os.path.join(landing, name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as out:
            # Made-up landing: a truncated download stands for a failed fetch.
            out.write(zip_of(members) if members else zip_of(older)[:100])
        os.utime(target, (stamp, stamp))
        stream = archive_ingest.zip_file_stream(spark, landing)
        archive_ingest.start_archive_ingest(stream, root, available_now=True).awaitTermination()
    streamed = sorted(tuple(r) for r in archive_ingest.read_ingested(spark, root).collect())
    batch = sorted(tuple(r) for r in archives.ingest_archives(files.read_archives(spark, os.path.join(landing, "*", "*.zip"))).collect())
    assert streamed == batch
    a_rows = [r for r in streamed if r[0] == "108S2" and r[1] == "A"]
    assert len(a_rows) == 4 and all(r[3].endswith("00000002/1082.zip") for r in a_rows)
    unreadable = spark.read.parquet(archive_ingest.layout(root)["unreadable"]).collect()
    assert [r.path.rsplit("/", 2)[-2:] for r in unreadable] == [["00000004", "1083.zip"]]


def test_newer_release_without_records_empties_its_partition(spark, scratch):
    from estate_analytics.streaming import archive_ingest

    landing = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(landing, "1"))
    os.makedirs(os.path.join(landing, "2"))
    full = {"A_lvr_land_A.csv": city_file("A"), "F_lvr_land_A.csv": city_file("F")}
    # Made-up re-release: the header and label row only, no records.
    emptied = {"A_lvr_land_A.csv": HEADER + "\n" + LABEL + "\n", "F_lvr_land_A.csv": city_file("F")}
    for folder, members, stamp in [("1", full, 1_600_000_000), ("2", emptied, 1_700_000_000)]:
        target = os.path.join(landing, folder, "1082.zip")
        with open(target, "wb") as out:
            out.write(zip_of(members))
        os.utime(target, (stamp, stamp))

    landed = files.read_archives(spark, os.path.join(landing, "*", "*.zip"))
    root = os.path.join(scratch, "batch")
    first = files.read_archives(spark, os.path.join(landing, "1", "*.zip"))
    winners = archives.latest_members(archives.archive_inventory(first))
    store.write_store(archives.ingest_archives(first, winners=winners), root, releases=winners)
    winners = archives.latest_members(archives.archive_inventory(landed))
    store.write_store(archives.ingest_archives(landed, winners=winners), root, releases=winners)
    schema = store.store_schema(archives.ingest_archives(landed, winners=winners))
    batch = {(r.city_code, r.path.rsplit("/", 2)[-2]) for r in store.read_store(spark, root, schema).collect()}
    assert batch == {("F", "2")}

    # The stream sees the older full release after the emptied newer one.
    arrivals, stream_root = os.path.join(scratch, "arrivals"), os.path.join(scratch, "stream")
    for folder in ("2", "1"):
        os.makedirs(os.path.join(arrivals, folder))
        shutil.copy2(os.path.join(landing, folder, "1082.zip"), os.path.join(arrivals, folder, "1082.zip"))
        stream = archive_ingest.zip_file_stream(spark, arrivals)
        archive_ingest.start_archive_ingest(stream, stream_root, available_now=True).awaitTermination()
    streamed = {(r.city_code, r.path.rsplit("/", 2)[-2]) for r in archive_ingest.read_ingested(spark, stream_root).collect()}
    assert streamed == {("F", "2")}


def test_stream_keeps_newest_release_when_season_is_unknown(spark, scratch):
    from estate_analytics.streaming import archive_ingest

    arrivals, root = os.path.join(scratch, "arrivals"), os.path.join(scratch, "stream")
    # Made-up archives whose names carry no season; the older one lands last.
    newer = {"A_lvr_land_A.csv": city_file("A")}
    older = {"A_lvr_land_A.csv": HEADER + "\n" + LABEL + "\n" + RECORDS[0] + "\n"}
    for folder, name, members, stamp in [("2", "latest.zip", newer, 1_700_000_000), ("1", "early.zip", older, 1_600_000_000)]:
        os.makedirs(os.path.join(arrivals, folder))
        target = os.path.join(arrivals, folder, name)
        with open(target, "wb") as out:
            out.write(zip_of(members))
        os.utime(target, (stamp, stamp))
        stream = archive_ingest.zip_file_stream(spark, arrivals)
        archive_ingest.start_archive_ingest(stream, root, available_now=True).awaitTermination()
    got = archive_ingest.read_ingested(spark, root).collect()
    assert {(r.season, r.city_code, r.path.rsplit("/", 1)[-1]) for r in got} == {(None, "A", "latest.zip")}
    assert len(got) == 3
