"""Splitting CSV files into records and fields with Spark expressions.

Files are read as lines, so that a large one is read by many tasks. A line break
ends a record unless it stands in a quoted field, which depends on all lines
before it. Each line therefore says what it does in either case: whether a quote
is open after it, if none was before (`opens`) or if one was (`stays`). These
answers are chained over the lines of each block of a file and then over its
blocks, which gives the state before every line without reading a file in one
piece.

A field is quoted only if it begins with a quote; two quotes in it stand for one,
and text after its end belongs to it too. Quotes elsewhere are plain characters.
Spark's own CSV source differs in this, cannot tell an empty field from a missing
one and does not flag a quote that is never closed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brushwork.session import settings, stored

# Lines shrink to a tenth in a shuffle but take long to split, so all cores should share even a few MB.
SMALLEST_TASK = "spark.sql.adaptive.coalescePartitions.minPartitionSize"

_QUOTED = '[^"]*+(?:""[^"]*+)*+'
_FIELD = f'(?:"{_QUOTED}"[^,]*+|(?!")[^,]*+)'
_OPENS = f'^(?:{_FIELD},)*+"{_QUOTED}\\z'
_STAYS = f'^{_QUOTED}(?:\\z|"[^,]*+,(?:{_FIELD},)*+"{_QUOTED}\\z)'
_BOM = "﻿"


def _chained(rows: DataFrame, window) -> DataFrame:
    """Whether a quote is open after each row: `after_none` if none was before the first row, `after_open` if one was."""
    turns = F.sum((F.col("opens") & ~F.col("stays")).cast("int")).over(window)
    rows = rows.withColumn("turns", turns)
    # The last row after which the state is the same in either case, and the changes since.
    known = F.when(F.col("opens") == F.col("stays"), F.struct("opens", "turns"))
    rows = rows.withColumn("known", F.last(known, ignorenulls=True).over(window))
    since = (F.col("turns") - F.coalesce("known.turns", F.lit(0))) % 2 == 1
    after = {name: F.coalesce("known.opens", F.lit(start)) != since for name, start in (("after_none", False), ("after_open", True))}
    return rows.withColumns(after).drop("turns", "known")


def split_fields(record: Column) -> Column:
    """The fields of a record."""
    whole = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"\\G({_FIELD}),"), F.lit(1))

    def text(field: Column) -> Column:
        parts = f'(?s)^"({_QUOTED})"(.*)\\z'
        inner = F.replace(F.regexp_extract(field, parts, 1), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, parts, 2))).otherwise(field)

    return F.transform(whole, text)


def _ended_fields(line: Column, inside: Column) -> Column:
    """How many fields end in a line that ends inside a quote."""
    rest = F.when(inside, F.regexp_replace(line, f'^{_QUOTED}(?:"[^,]*+|\\z)', "")).otherwise(line)
    more = F.when(inside, F.regexp_replace(rest, "^,", "")).otherwise(rest)
    return F.size(F.regexp_extract_all(more, F.lit(f"\\G({_FIELD}),"), F.lit(1))) + (inside & (rest != "")).cast("int")


def _effects(lines: DataFrame) -> DataFrame:
    """Lines without a byte-order mark, with what each does to an open quote."""
    lines = lines.withColumn("value", F.regexp_replace("value", f"^{_BOM}", ""))
    quotes = F.col("value").contains('"')
    return lines.withColumns({"opens": quotes & F.col("value").rlike(_OPENS), "stays": ~quotes | F.col("value").rlike(_STAYS)})


# What is known of a line once it has its place: of its file, then of itself.
_OF_FILE = ("source_file", "modified_at", "whole", "records", "open_quote")
_PLACED = (*_OF_FILE, "block", "at", "value", "inside", "open", "record")


def _place_in_first_blocks(lines: DataFrame) -> DataFrame:
    """Each line with its record's number and the state before and after it, for lines of the first block of each file."""
    in_file = Window.partitionBy("source_file").orderBy("at")
    so_far = in_file.rowsBetween(Window.unboundedPreceding, 0)
    lines = _chained(_effects(lines), so_far).withColumnRenamed("after_none", "open")
    lines = lines.withColumn("inside", F.lag("open", 1, False).over(in_file))
    begins = ~F.col("value").isin("", "\r") & ~F.col("inside")
    lines = lines.withColumn("record", F.sum(begins.cast("long")).over(so_far))
    end = F.max(F.struct("at", "record", "open")).over(Window.partitionBy("source_file"))
    lines = lines.withColumn("end", end).withColumns({"records": F.col("end.record"), "open_quote": F.col("end.open")})
    return lines.withColumn("block", F.lit(0).cast("long")).select(*_PLACED)


def _place_in_blocks(lines: DataFrame) -> DataFrame:
    """As `_place_in_first_blocks`, for all blocks of files."""
    block = Window.partitionBy("source_file", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    previous = Window.partitionBy("source_file", "block").orderBy("at")
    text = ~F.col("value").isin("", "\r")
    lines = _chained(_effects(lines), block).withColumns({
        "before_none": F.lag("after_none", 1, False).over(previous), "before_open": F.lag("after_open", 1, True).over(previous),
    })
    begun = {f"begun_{c}": F.sum((text & ~F.col(f"before_{c}")).cast("long")).over(block) for c in ("none", "open")}
    lines = stored(lines.withColumns(begun).drop("opens", "stays"), "export-lines")

    ends = F.max(F.struct("at", "after_none", "after_open", "begun_none", "begun_open")).alias("end")
    blocks = lines.groupBy("source_file", "block").agg(ends).select("source_file", "block", "end.*")
    blocks = blocks.withColumnsRenamed({"after_none": "opens", "after_open": "stays"})
    of_file = Window.partitionBy("source_file").orderBy("block")
    blocks = _chained(blocks, of_file.rowsBetween(Window.unboundedPreceding, 0))
    blocks = blocks.withColumn("carried", F.lag("after_none", 1, False).over(of_file))
    blocks = blocks.withColumn("begun", F.when(F.col("carried"), F.col("begun_open")).otherwise(F.col("begun_none")))
    earlier = F.sum("begun").over(of_file.rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy("source_file")
    last = F.max(F.struct("block", "after_none")).over(whole)["after_none"]
    blocks = blocks.withColumns({"earlier": F.coalesce(earlier, F.lit(0)), "records": F.sum("begun").over(whole), "open_quote": last})
    # Small tables that are stored are sent to all tasks of a join, if the planner finds them small enough.
    blocks = stored(blocks.select("source_file", "block", "carried", "earlier", "records", "open_quote"), "export-blocks")

    def here(name: str) -> Column:
        return F.when(F.col("carried"), F.col(f"{name}_open")).otherwise(F.col(f"{name}_none"))

    placed = {"inside": here("before"), "open": here("after"), "record": F.col("earlier") + here("begun")}
    return lines.join(blocks, ["source_file", "block"]).withColumns(placed).select(*_PLACED)


def _records(placed: DataFrame) -> DataFrame:
    """The records that lines in place make up, with their line, fields and width; a file of blank lines has only line -1."""
    placed = placed.where(F.col("inside") | ~F.col("value").isin("", "\r") | (F.col("records") == 0))
    in_one_line = ~F.col("inside") & ~F.col("open")
    plain = placed.where(in_one_line).select(*_OF_FILE, "record", split_fields(F.regexp_replace("value", "\r\\z", "")).alias("fields"))
    plain = plain.withColumn("width", F.size("fields"))

    # The last record may be endless: its further lines are only counted out, as they may be the rest of a large file.
    endless = F.col("open_quote") & (F.col("record") == F.col("records"))
    several = placed.where(~in_one_line).groupBy(*_OF_FILE, "record").agg(
        F.array_sort(F.collect_list(F.when(~endless | ~F.col("inside"), F.struct("block", "at", "value")))).alias("lines"),
        F.sum(F.when(endless, _ended_fields(F.col("value"), F.col("inside")))).alias("ended"),
    )
    joined = F.concat(F.array_join("lines.value", "\n"), F.when(endless, F.lit('"')).otherwise(F.lit("")))
    several = several.select(*_OF_FILE, "record", split_fields(F.regexp_replace(joined, "\r\\z", "")).alias("fields"), "ended")
    width = F.when(endless, F.col("ended") + 1).otherwise(F.size("fields")).cast("int")
    records = plain.unionByName(several.withColumn("width", width).drop("ended"))
    return records.withColumn("line", (F.col("record") - 1).cast("int")).drop("record")


def records_of_lines(lines: DataFrame) -> DataFrame:
    """All records of CSV files, given as lines (source_file, modified_at, whole, block, at, value).

    `block` and `at` order the lines of a file; the lines of a block may lie in
    any tasks. `whole` says that the file lies in one block: most do, and need
    far fewer steps. Returns source_file, modified_at, line (0 for the header, then
    1, 2, ... without blank lines), fields, and on every record the file's
    header, rows_read, widest (the most fields of a data record) and open_quote.
    A file of blank lines has an empty header. Lines end in LF or CRLF; a
    byte-order mark before a line is dropped. Of a record whose quote is never
    closed, only the first line's fields are given.
    """
    with settings(lines.sparkSession, {SMALLEST_TASK: "64k"}):
        # The first block of a larger file is read here too, which shows that there is one.
        records = stored(_records(_place_in_first_blocks(lines.where("block = 0"))), "export-records")
        if records.where(~F.col("whole")).count():
            larger = stored(_records(_place_in_blocks(lines.where(~F.col("whole")))), "export-records")
            records = records.where("whole").unionByName(larger)

    facts = records.groupBy("source_file").agg(
        *[F.max(c).alias(c) for c in ("modified_at", "records", "open_quote")],
        F.max(F.when(F.col("line") > 0, F.col("width"))).alias("widest"), F.max(F.when(F.col("line") == 0, F.col("fields"))).alias("header"),
    )
    none = F.array().cast("array<string>")
    facts = facts.select(
        "source_file", "modified_at", F.coalesce("header", none).alias("header"), F.greatest(F.col("records") - 1, F.lit(0)).cast("int").alias("rows_read"),
        F.coalesce("widest", F.lit(0)).alias("widest"), "open_quote",
    )
    facts = stored(facts, "export-files")
    numbered = records.where("line > 0").select("source_file", "line", "fields").join(facts, "source_file")
    heads = facts.select("*", F.lit(0).alias("line"), F.col("header").alias("fields"))
    columns = ["source_file", "modified_at", "line", "fields", "header", "rows_read", "widest", "open_quote"]
    return numbered.select(*columns).unionByName(heads.select(*columns))
