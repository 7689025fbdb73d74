"""SQL dump text, made up for the test, read back as typed tables."""

import pytest

from linkgraph.plans.jobs import run_dump_import
from linkgraph.schemas import PAGE
from linkgraph.sources.sql_dump import read_sql_dump

DUMP = r"""-- A made-up dump; this comment says INSERT INTO `page` VALUES (9,'no',0,NULL,NULL);

CREATE TABLE `page` (
  `page_id` int(8) unsigned NOT NULL DEFAULT '0'
);
INSERT INTO `page` VALUES (1,'It\'s_(a),_\"b\";_c',0,'wikitext','false'),(2,'\\',0,NULL,'true');
INSERT INTO `page` VALUES (3000000000,'',-1,'NULL','null'),(4,'a\\n\nb\\\\\'\r\tü漢',10,'\\\'','x'),(4,'a\\n\nb\\\\\'\r\tü漢',10,'\\\'','x');
INSERT INTO `page_props` VALUES (1,'other',0,NULL,NULL);
INSERT INTO `page` (`page_id`,`page_title`) VALUES (5,'),(',0,NULL,',');
"""
ROWS = [
    (1, "It's_(a),_\"b\";_c", 0, "wikitext", "false"),
    (2, "\\", 0, None, "true"),
    (3000000000, "", -1, "NULL", "null"),
    (4, "a\\n\nb\\\\'\r\tü漢", 10, "\\'", "x"),
    (4, "a\\n\nb\\\\'\r\tü漢", 10, "\\'", "x"),
    (5, "),(", 0, None, ","),
]


def test_dump_keeps_every_character_and_repeated_row(spark, scratch):
    with open(f"{scratch}/page.sql", "w", encoding="utf-8", newline="") as file:
        file.write(DUMP)
    stored = run_dump_import(spark, {"page": f"{scratch}/page.sql"}, f"{scratch}/out").read("page")
    assert stored.schema == PAGE
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(ROWS, key=repr)


def test_rows_with_missing_values_are_an_error(spark, scratch):
    with open(f"{scratch}/page.sql", "w", encoding="utf-8") as file:
        file.write("INSERT INTO `page` VALUES (1,'a',0,NULL);\n")
    with pytest.raises(Exception, match="another number of values"):
        read_sql_dump(spark, f"{scratch}/page.sql", "page", PAGE).collect()
