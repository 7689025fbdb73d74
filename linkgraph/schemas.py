"""Declared schemas of the dump tables and of the tables the library writes.

IDs are 64-bit (``LongType``) because page and link-target IDs exceed 2^31;
namespaces are 32-bit.  ``page_is_redirect`` stays text: the dumps store the
quoted words ``"true"``/``"false"`` and a boolean read of them would give NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PAGE = _schema(
    ("page_id", LongType()),
    ("page_title", StringType()),
    ("page_namespace", IntegerType()),
    ("page_content_model", StringType()),
    ("page_is_redirect", StringType()),
)

LINKTARGET = _schema(
    ("lt_id", LongType()),
    ("lt_title", StringType()),
    ("lt_namespace", IntegerType()),
)

PAGELINKS = _schema(
    ("pl_from", LongType()),
    ("pl_from_namespace", IntegerType()),
    ("pl_target_id", LongType()),
)

REDIRECT = _schema(
    ("rd_from", LongType()),
    ("rd_namespace", IntegerType()),
    ("rd_title", StringType()),
    ("rd_fragment", StringType()),
)

LINK_CHANGES = _schema(
    ("change_id", LongType()),
    ("pl_from", LongType()),
    ("pl_from_namespace", IntegerType()),
    ("pl_target_id", LongType()),
    ("action", StringType()),
    ("event_time", TimestampType()),
    ("ingest_time", TimestampType()),
)

NS_NAMES = _schema(
    ("ns_id", IntegerType()),
    ("ns_name", StringType()),
    ("ns_content", BooleanType()),
)

PAIRS = _schema(("page_a", LongType()), ("page_b", LongType()))

LABELS = _schema(("pageid", LongType()), ("component_id", LongType()))

DUMP_TABLES: dict[str, StructType] = {
    "page": PAGE,
    "linktarget": LINKTARGET,
    "pagelinks": PAGELINKS,
    "redirect": REDIRECT,
    "link_changes": LINK_CHANGES,
    "ns_names": NS_NAMES,
}

# The four tables the mutual-link job needs, in the order its reports list them.
GRAPH_INPUTS = ("page", "pagelinks", "redirect", "linktarget")
