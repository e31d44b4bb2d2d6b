"""Catalog titles that differ only in case, blanks or accents, on rows built for the test."""

from starhouse.plans.behaviour import catalog_duplicate_titles


def test_duplicate_titles_count_found_and_lost_pairs(spark, tmp_path):
    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    put("song_catalog", [("Café  Noir", 200.0), ("Café  Noir", 200.0), ("Alone", 100.0), (None, 1.0)], "title string, duration double")
    put("label_catalog", [("CAFÉ NOIR", 200.0), ("cafe noir", None), ("Straße", 5.0), ("STRASSE", 5.0), ("Øre", 7.0), ("Ore", 7.0)],
        "title string, duration double")
    put("activity_log", [("NextSong", "café  noir", 200.000001), ("NextSong", "café  noir", 200.0), ("NextSong", "Strasse", 5.0),
                         ("Home", "Strasse", 5.0), ("NextSong", None, 5.0), ("NextSong", "cafe noir", None)],
        "page string, song string, length double")
    found = {r.title_key: tuple(r)[1:] for r in catalog_duplicate_titles(spark, str(tmp_path)).collect()}
    assert found == {
        "CAFENOIR": (["CAFÉ NOIR", "Café  Noir", "cafe noir"], 4, 4, 2),
        "STRASSE": (["STRASSE", "Straße"], 2, 2, 0),
    }
