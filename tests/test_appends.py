from __future__ import annotations
from martlet.sources.copytext import copy_fields


def test_copy_text_keeps_private_use_characters(spark):
    line = "a|\\N||x\\|y\\\\|" + "long " * 9000 + "\\"
    rows = copy_fields(spark.createDataFrame([(1, "f", 1, line)], "load_id long, file_name string, line_no long, line string"))
    assert [r.value for r in rows.orderBy("field_no").collect()] == [
        "a", None, "", "x|y\\", "long " * 9000 + "\\"]
