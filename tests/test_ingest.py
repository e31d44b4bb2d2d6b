"""Raw JSON loads: path lists, key names, conversions, quarantine rules, recursive folders
and the restartable incremental loader.  All lines and documents here are made up for
the tests; some are deliberately broken."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starhouse.plans import ingest, raw_etl
from starhouse.plans.warehouse import Warehouse
from starhouse.schemas import ALL_TABLES, STG_EVENTS, STG_SONGS
from starhouse.sources import json_files as jf
from starhouse.sources.incremental import LogFileLoader

PATHS = [f"$['{c}']" for c in STG_EVENTS.columns]


def good_event(**over):
    e = {"artist": "Ann", "auth": "Logged In", "firstName": "Jo", "gender": "F", "itemInSession": 3,
         "lastName": "Li", "length": 218.500004, "level": "free", "location": "Town, XY", "method": "PUT",
         "page": "NextSong", "registration": 1540919166796.0, "sessionId": 7, "song": "Blue Sky",
         "status": 200, "ts": 1546128000000, "userAgent": "agent", "userId": "12"}
    e.update(over)
    return json.dumps(e, ensure_ascii=False)


def lines_df(spark, lines, src="app-logs/a.jsonl", arrived=dt.datetime(2026, 1, 1)):
    return spark.createDataFrame([(src, i + 1, arrived, ln) for i, ln in enumerate(lines)],
                                 "src_file string, line_no bigint, arrived timestamp, line string")


def test_path_list_must_match_columns():
    with pytest.raises(ValueError):
        jf.path_list(None, PATHS[:-1])


def test_lines_load_by_position_and_convert(spark):
    renamed = json.dumps({"who": "12", "when": "1546128000000", "n": "", "sid": "123"})
    paths = ["$['x']"] * 18
    paths[STG_EVENTS.columns.index("userId")] = "$['who']"
    paths[STG_EVENTS.columns.index("ts")] = "$['when']"
    paths[STG_EVENTS.columns.index("itemInSession")] = "$['n']"
    paths[STG_EVENTS.columns.index("sessionId")] = "$['sid']"
    row = jf.load_log_lines(lines_df(spark, [renamed, "   "]), paths).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.userId, r.sessionId, r.itemInSession) == (12, 123, None)
    assert r.ts == dt.datetime(2018, 12, 30)


def test_lines_rounding_escapes_and_extra_keys(spark):
    raw = good_event(extra="ignored").replace('"Ann"', '"\\u00c5nn"')
    r = jf.load_log_lines(lines_df(spark, [raw]), PATHS).first()
    assert r.artist == "Ånn" and r.length == Decimal("218.50000")
    assert r.registration == dt.datetime(2018, 10, 30, 17, 6, 6, 796000)


@pytest.mark.parametrize("bad", ['{"ts": 1', good_event(userId="u123"), good_event(userAgent="x" * 300), "[1, 2]"])
def test_bulk_lines_fail_as_a_whole(spark, bad):
    with pytest.raises(PySparkException):
        jf.load_log_lines(lines_df(spark, [good_event(), bad]), PATHS).collect()


def test_quarantine_reasons_in_rule_order(spark):
    lines = [good_event(), "", "  \t", '{"ts": 1', json.dumps({"page": "Home"}), good_event(ts=None),
             good_event(ts=""), good_event(ts="abc"), good_event(userId="u123"), good_event(userAgent="x" * 300),
             good_event(gender="XY"), good_event(userId="u1", userAgent="x" * 300)]
    assessed = jf.assess_log_lines(lines_df(spark, lines), PATHS)
    rej = {r.line_no: r.reason for r in jf.rejected_lines(assessed).collect()}
    assert rej == {4: "not_json", 5: "missing_ts", 6: "missing_ts", 7: "missing_ts", 8: "bad_value",
                   9: "bad_value", 10: "too_long", 12: "bad_value"}
    acc = sorted(r.line_no for r in jf.accepted_lines(assessed).collect())
    assert acc == [1, 11]


def song_doc(**over):
    d = {"num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": 10.123456,
         "artist_location": "", "artist_name": "Ann", "song_id": "SO1", "title": "Blue", "duration": 218.5,
         "year": 1999}
    d.update(over)
    return json.dumps(d, indent=2)


def docs_df(spark, bodies):
    return spark.createDataFrame([(f"song-meta/{i}.json", dt.datetime(2026, 1, 1), b) for i, b in enumerate(bodies)],
                                 "src_file string, arrived timestamp, body string")


def test_song_docs_by_key_name(spark):
    body = json.loads(song_doc(year="1999", extra=1))
    body["Title"] = body.pop("title")
    r = jf.load_song_docs(docs_df(spark, [json.dumps(body), "  "])).first()
    assert r.title is None and r.year == 1999 and r.artist_location == ""
    assert r.artist_longitude == Decimal("10.12346") and r.artist_latitude is None


def test_song_quarantine(spark):
    bodies = [song_doc(), "{", json.dumps({"title": "x"}), song_doc(year="old"), song_doc(artist_location="x" * 257), ""]
    assessed = jf.assess_song_docs(docs_df(spark, bodies))
    rej = {r.src_file: r.reason for r in jf.rejected_docs(assessed).collect()}
    assert rej == {"song-meta/1.json": "not_json", "song-meta/2.json": "missing_song_id",
                   "song-meta/3.json": "bad_value", "song-meta/4.json": "too_long"}
    assert [r.src_file for r in jf.accepted_docs(assessed).collect()] == ["song-meta/0.json"]


def test_key_drift(spark):
    body = json.loads(song_doc())
    body["Title"] = body.pop("title")
    keys = {(r.key_name, r.is_null) for r in jf.top_level_keys(docs_df(spark, [json.dumps(body), "{"])).collect()}
    assert ("Title", False) in keys and ("artist_latitude", True) in keys


def test_text_folder_is_read_recursively(spark, tmp_path):
    (tmp_path / "a" / "b").mkdir(parents=True)
    (tmp_path / "a" / "one.jsonl").write_text(good_event() + "\n")
    (tmp_path / "a" / "b" / "two.jsonl").write_text(good_event(userId="13") + "\n\n")
    lines = jf.read_text_folder(spark, str(tmp_path))
    rows = jf.load_log_lines(lines, PATHS).collect()
    assert sorted(r.userId for r in rows) == [12, 13]


def test_incremental_loader_survives_stops(spark, tmp_path):
    files = []
    for f in range(5):
        files += [(f"app-logs/f{f}.jsonl", i + 1, dt.datetime(2026, 1, 1 + f), good_event(itemInSession=i))
                  for i in range(3)]
    files.append(("app-logs/f4.jsonl", 4, dt.datetime(2026, 1, 5), "{broken"))
    lines = spark.createDataFrame(files, "src_file string, line_no bigint, arrived timestamp, line string")
    loader = LogFileLoader(spark, str(tmp_path / "load"), PATHS)
    assert loader.load_batch(lines, 2) == 2
    loader.load_batch(lines, 2, commit=False)           # stopped before its commit
    assert loader.staged().count() == 6
    loader.run(lines, 2)
    loader.run(lines)
    staged = loader.staged()
    assert staged.count() == 15
    assert staged.select("src_file", "line_no").distinct().count() == 15
    assert [(r.line_no, r.reason) for r in loader.quarantined().collect()] == [(4, "not_json")]


def test_song_folder_reads_nested_multiline_documents(spark, tmp_path):
    (tmp_path / "A" / "B").mkdir(parents=True)
    (tmp_path / "A" / "one.json").write_text(song_doc())                      # spread over several lines
    (tmp_path / "A" / "B" / "two.json").write_text(song_doc(song_id="SO2").replace("\n", ""))
    (tmp_path / "A" / "B" / "empty.json").write_text("  \n")
    rows = jf.load_song_folder(spark, str(tmp_path)).collect()
    assert sorted(r.song_id for r in rows) == ["SO1", "SO2"]


def test_log_folder_fails_as_a_whole(spark, tmp_path):
    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "a.jsonl").write_text(good_event() + "\n" + good_event(userId="u1") + "\n")
    with pytest.raises(PySparkException):
        jf.load_log_folder(spark, str(tmp_path), PATHS).collect()


@pytest.mark.parametrize("line, reason", [
    ('{"ts": 1}{"ts": 2}', "not_json"), ('{"ts": 1} rest', "not_json"), ('{"ts": 1}]', "not_json"), ('{"ts": 1}, {"ts": 2}', "not_json"),
    ('[{"ts": 1}]', "not_json"), (good_event(ts=99999999999999999), "bad_value"), ("  " + good_event() + " ", None)])
def test_a_line_is_one_object_with_a_possible_time(spark, line, reason):
    lines = spark.createDataFrame([("f", 1, dt.datetime(2026, 1, 1), line)], "src_file string, line_no bigint, arrived timestamp, line string")
    assert [r.reason for r in jf.assess_log_lines(lines, PATHS).collect()] == [reason]
    assert jf.event_delays(lines).count() == (reason is None)


def test_real_failures_are_not_taken_for_rejected_input(spark):
    """A division by zero is no rejection; only bad data leaves the table unchanged."""
    rows = spark.range(1).select(*[F.expr("1 / (id - id)").cast("string").cast(f.dataType).alias(f.name) for f in STG_SONGS.schema.fields])
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        ingest._load_all_or_nothing(Warehouse.open(spark), rows, STG_SONGS)


def test_raw_files_to_report_twice(spark, sf0001):
    first = raw_etl.raw_files_etl_run(spark, sf0001, "raw_twice").collect()
    wh = Warehouse.open(spark, "raw_twice")
    counts = [wh.count(t) for t in ALL_TABLES]
    assert raw_etl.raw_files_etl_run(spark, sf0001, "raw_twice").collect() == first
    assert [wh.count(t) for t in ALL_TABLES] == counts and all(counts)
    reset = raw_etl.reset_tables(wh).collect()
    assert [(r.rows_before, r.rows_after) for r in reset] == [(n, 0) for n in counts]


def test_a_short_path_list_rejects_the_load(spark, tmp_path, monkeypatch):
    paths = spark.createDataFrame([(1, "$['artist']")], "ordinal int, path string")
    monkeypatch.setattr(ingest.tables, "log_jsonpaths", lambda spark, folder: paths)
    got = ingest.log_files_load(spark, str(tmp_path))
    assert got.columns == ingest.STG_EVENTS.columns and got.count() == 0
