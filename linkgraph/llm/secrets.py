"""Secrets in text, told apart from copied examples by who has them.

Every text is searched for assignments of a secret, access keys and long hex
strings, and for other strings that look random.  The values found are hashed
and counted over the whole corpus by distinct repository and owner.  A value
that several owners have was copied from documentation or sample code; one that
keeps to its owner looks live.  Random-looking strings are reported only if they
do, so ownership decides what else counts as a secret.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.common import stage
from linkgraph.llm.fingerprints import let

#: Kinds in their order, with pattern, group that holds the value, and its least length.
KINDS = {
    "assign": (
        r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "owned": (r"[A-Za-z0-9+/_=-]{20,}", 0, 20),
}
#: Values that more owners have are examples.
MOST_OWNERS = 2
#: Matches of a text that are put together at once.  A list is copied whenever it grows, so long ones grow by parts.
PART = 256


def _part_starts(found: Column) -> Column:
    return F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1)), F.lit(PART))


def _matches(text: Column, kind: int) -> Column:
    """Matches of one kind as an array of ``(start, kind, end, value)``, counted in characters.

    What lies between matches and the matches themselves alternate, so their
    lengths give the positions.
    """
    pattern, group, least = list(KINDS.values())[kind]
    between = F.split(text, pattern, -1)
    pairs = F.arrays_zip(
        F.transform(between, F.length).alias("skipped"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    kind_type = "array<struct<start:int,kind:int,end:int,value:string>>"
    none = F.array().cast(kind_type).alias("found")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["skipped"]
        end = start + F.length(pair["whole"])
        match = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["value"].alias("value"))
        good = F.length(pair["value"]) >= least
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(good, F.array_append(state["found"], match)).otherwise(state["found"]).alias("found"),
        )

    def positions(pairs: Column) -> Column:
        def add_part(state: Column, first: Column) -> Column:
            part = F.aggregate(F.slice(pairs, first, PART), F.struct(state["at"].alias("at"), none), step)
            return let(part, lambda p: F.struct(p["at"].alias("at"), F.concat(state["found"], p["found"]).alias("found")))

        return F.aggregate(_part_starts(pairs), F.struct(F.lit(0).alias("at"), none), add_part)["found"]

    return F.when(F.rlike(text, F.lit(pattern)), let(pairs, positions)).otherwise(F.array().cast(kind_type))


def _looks_random(value: Column) -> Column:
    """Letters and digits mixed, with at least ten different characters."""
    mixed = F.rlike(value, F.lit("[0-9]")) & F.rlike(value, F.lit("[A-Za-z]"))
    return mixed & (F.size(F.array_distinct(F.split(value, ""))) >= 10)


def scan_secrets(docs: DataFrame, owner: str = "owner", repository: str = "repository") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``text_hash`` and ``spans``.

    ``spans`` is an array, by start and kind, of ``(start, kind, end, owners,
    repositories, live)``; ``kind`` numbers ``KINDS`` from 0, positions count
    characters and ends are exclusive.  ``live`` tells owner-specific values from
    widely copied ones.  NULL texts have no secrets, and rows without an owner or
    repository share one.  Other columns are ignored.
    """
    read = docs.select(
        "doc_id",
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
    )
    text = F.col("text")
    base = F.concat(*(_matches(text, k) for k in range(3)))
    other = F.filter(
        _matches(text, 3),
        lambda m: _looks_random(m["value"])
        & ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])),
    )
    scanned = stage(
        read.withColumn("base", base).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            "owner",
            "repository",
            F.transform(
                F.concat("base", other),
                lambda m: F.struct(m["start"], m["kind"], m["end"], F.sha2(m["value"], 256).alias("hash")),
            ).alias("found"),
        ),
        "secrets",
    )
    found = scanned.select("row", "owner", "repository", F.inline("found"))
    # Copies within a repository are merged before they are shuffled, however many there are.
    holders = found.select("hash", "owner", "repository").distinct()
    ownership = holders.groupBy(F.col("hash").alias("_hash")).agg(
        F.count_distinct("owner").alias("owners"),
        F.count_distinct("owner", "repository").alias("repositories"),
    )
    live = F.col("owners") <= MOST_OWNERS
    judged = (
        found.join(ownership, F.col("hash") == F.col("_hash"))
        .where(live | (F.col("kind") < 3))
        .groupBy(F.col("row").alias("_row"))
        .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories", live.alias("live")))).alias("spans"))
    )
    none = F.array().cast(judged.schema["spans"].dataType)
    return scanned.join(judged, F.col("row") == F.col("_row"), "left").select(
        "doc_id", "text_hash", F.coalesce("spans", none).alias("spans")
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.lit(list(KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def redact_secrets(docs: DataFrame, owner: str, repository: str, mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of every live-looking secret in ``text``; all rows and columns stay."""
    live = (
        scan_secrets(docs, owner, repository)
        .select("doc_id", "text_hash", F.filter("spans", lambda s: s["live"]).alias("_spans"))
        .where(F.size("_spans") > 0)
        .dropDuplicates(["doc_id", "text_hash"])
        .select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), "_spans")
    )
    same = docs["doc_id"].eqNullSafe(live["_doc"]) & (F.xxhash64(docs["text"]) == live["_hash"])
    text, none = docs["text"], F.array().cast("array<string>").alias("kept")

    def add_part(state: Column, first: Column) -> Column:
        """Copy the text up to the last of some secrets, without them."""
        secrets, begin = F.slice(live["_spans"], first, PART), state["at"]
        end = F.array_max(F.transform(secrets, lambda s: s["end"]))

        def without(stretch: Column) -> Column:
            def step(part: Column, s: Column) -> Column:
                """Copy what lies before a secret; one that overlaps the last secret only moves the end."""
                gap = F.substring(stretch, part["at"] - begin + 1, F.greatest(s["start"] - part["at"], F.lit(0)))
                kept = F.when(s["start"] < part["at"], part["kept"]).otherwise(F.concat(part["kept"], F.array(gap, F.lit(mark))))
                return F.struct(F.greatest(s["end"], part["at"]).alias("at"), kept.alias("kept"))

            return F.aggregate(secrets, F.struct(begin.alias("at"), none), step)

        part = let(F.substring(text, begin + 1, F.greatest(end - begin, F.lit(0))), without)
        return let(part, lambda p: F.struct(p["at"].alias("at"), F.concat(state["kept"], p["kept"]).alias("kept")))

    def rest(state: Column) -> Column:
        return F.array_join(F.concat(state["kept"], F.array(F.substring(text, state["at"] + 1, F.length(text)))), "")

    begun = F.struct(F.lit(0).alias("at"), none)
    clean = F.when(live["_spans"].isNull(), docs["text"]).otherwise(F.aggregate(_part_starts(live["_spans"]), begun, add_part, rest))
    return docs.join(live, same, "left").select(*(clean.alias(c) if c == "text" else docs[c] for c in docs.columns))
