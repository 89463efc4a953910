from __future__ import annotations

from fixtures import INGEST_LINES
from lexitide.sources import messages as msg_io


def _lines(spark):
    rows = [("f.json", i + 1, line) for i, (line, _) in enumerate(INGEST_LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_decode_lines_types(spark):
    rows = {r.line_no: r for r in msg_io.decode_lines(_lines(spark)).collect()}
    assert rows[1].is_object and rows[1].id == 1 and rows[1].text == "rocket" and rows[1].lang == "en"
    assert rows[3].is_object and rows[3].id is None and rows[3].text is None
    assert rows[6].text is None and rows[12].text is None
    assert not rows[7].is_object and rows[7].id is None
    assert not rows[11].is_object


def test_unicode_escapes_are_decoded(spark):
    line = '{"id":1,"text":"caf\\u00e9 \\ud83d\\ude00","lang":"en"}'
    df = spark.createDataFrame([("f", 1, line)], "file_name string, line_no bigint, line string")
    assert msg_io.decode_lines(df).first().text == "café 😀"
