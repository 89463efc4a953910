from __future__ import annotations

import json
import os

from lexitide.sources import model_store
from lexitide.sources.corpus import COMMENT_SCHEMA, read_corpus_json
from lexitide.sources.messages import read_message_files


def test_message_files_get_line_numbers_across_splits(spark, scratch):
    folder = f"{scratch}/files"
    os.makedirs(folder)
    a = ["{\"id\":1}\r", "", "  {\"id\":3}  ", "line four"] + [f"filler {i}" for i in range(40)]
    b = ["only line"]
    with open(f"{folder}/a.json", "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(a) + "\n")
    with open(f"{folder}/b.json", "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(b))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        rows = read_message_files(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {(r.file_name, r.line_no): r.line for r in rows}
    want = {("a.json", i + 1): line for i, line in enumerate(a)}
    want[("b.json", 1)] = "only line"
    assert got == want


def test_corpus_json_round_trip_with_explicit_schema(spark, scratch):
    # made-up comments with nulls, a newline, non-ASCII text and a repeat
    rows = [
        ("c1", "t1_x", "t3_y", "t5_z", "ann", None, None, None, 1, 2, -3, 0, 0, False, False, "Hallo\nWelt é", "Topic"),
        ("c2", "t3_y", "t3_y", "t5_z", "[deleted]", None, "flair", None, 4, 5, 6, 1, 1, True, False, None, None),
        ("c2", "t3_y", "t3_y", "t5_z", "[deleted]", None, "flair", None, 4, 5, 6, 1, 1, True, False, None, None),
    ]
    path = f"{scratch}/corpus"
    os.makedirs(path)
    names = [f.name for f in COMMENT_SCHEMA.fields]
    with open(f"{path}/part.json", "w", encoding="utf-8") as f:
        for r in rows:
            f.write(json.dumps(dict(zip(reversed(names), reversed(r)))) + "\n")
    back = read_corpus_json(spark, path)
    assert back.schema == COMMENT_SCHEMA
    assert sorted(repr(tuple(r)) for r in back.collect()) == sorted(repr(r) for r in rows)


def test_store_replaces_earlier_contents(spark, scratch):
    path = f"{scratch}/totals"
    first = spark.createDataFrame([("a", 1), ("b", 2), ("old", 3)], "topic string, total bigint")
    second = spark.createDataFrame([("a", 5), ("c", 0)], "topic string, total bigint")
    model_store.write_totals(first, path)
    model_store.write_totals(second, path)
    got = {r.subreddit: r.word_count for r in model_store.read_totals(spark, path).collect()}
    assert got == {"a": 5, "c": 0}


def test_index_round_trip_and_lookup(spark, scratch):
    path = f"{scratch}/index"
    index = spark.createDataFrame(
        [("rocket", '{"space": 0.25, "ti\\"ny": 0.5}'), ("day", '{"space": 1}')], "word string, counts string"
    )
    model_store.write_index(index, path)
    decoded = model_store.decode_index(model_store.read_index(spark, path))
    got = {(r.word, r.topic): (r.tf, r.df) for r in decoded.collect()}
    assert got == {("rocket", "space"): (0.25, 2), ("rocket", 'ti"ny'): (0.5, 2), ("day", "space"): (1.0, 1)}
    words = spark.createDataFrame([("rocket",), ("zebra",), ("rocket",)], "word string")
    looked = model_store.lookup_index(model_store.read_index(spark, path), words)
    assert sorted((r.word, r.topic) for r in looked.collect()) == [("rocket", "space"), ("rocket", 'ti"ny')]
