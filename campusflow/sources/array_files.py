"""JSON-array files of any size, each read by many tasks.

A file is read as pieces that end at closing braces.  Whether a piece begins inside a string,
and how deep, follows from the quotes and brackets before it.  These are summed up within each
block of a file first; one row per block then carries the sums to the next blocks, so no task
sees a whole file.  Pieces between the ends of two top-level objects form a segment: a few
array elements, which the JSON parser reads as an array of its own.

The sums only find where to cut.  A file counts as valid when each of its segments is, with
the brackets and commas that join them, so a wrong cut could never let a malformed file pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.session import configure
from campusflow.sources import intake as I

_BLOCK = ("batch_path", "block")


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each file cut behind its closing braces: place and size of each piece, its quotes, and its change of depth.

    ``out`` is the change of depth where the piece begins outside a string, ``within`` where it begins inside one.
    """
    raw = spark.read.option("recursiveFileLookup", "true").option("lineSep", "}").text(folder).select(
        I.file_path().alias("batch_path"), F.col("_metadata.file_block_start").alias("block"), F.col("_metadata.file_size").alias("file_size"),
        I.place_in_file().alias("place"), F.col("value").alias("piece"))
    spans = raw.withColumn("spans", F.split(F.regexp_replace("piece", r"\\.", ""), '"', -1))
    quotes = F.size("spans") - 1

    def depth(begins_inside: int) -> Column:
        """Brackets opened less those closed outside strings, with the brace at the piece's end."""
        outside = F.array_join(F.filter("spans", lambda _, i: i % 2 == begins_inside), "")
        opened, closed = (F.length(F.regexp_replace(outside, signs, "")) for signs in (r"[^\[{]", r"[^\]]"))
        return opened - closed - F.when((quotes + begins_inside) % 2 == 0, 1).otherwise(0)

    return spans.select(*_BLOCK, "file_size", "place", "piece", (F.octet_length("piece") + 1).cast("long").alias("size"),
                        quotes.alias("quotes"), depth(0).alias("out"), depth(1).alias("within"))


def _before(column: str, window, default: int = 0) -> Column:
    return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(default))


def _segments(spark: SparkSession, folder: str, staging: str) -> DataFrame:
    """The text between the ends of two top-level objects, with its first byte's place in the file.

    ``first`` and ``last`` mark the first and last segment of a file.
    """
    in_block, blocks = Window.partitionBy(*_BLOCK).orderBy("place"), Window.partitionBy("batch_path").orderBy("block")
    # Both cases of a block are followed: it begins outside (0) or inside (1) a string.
    local = _pieces(spark, folder).withColumn("odd", _before("quotes", in_block) % 2)
    local = (local.withColumn("change0", F.when(F.col("odd") == 0, F.col("out")).otherwise(F.col("within")))
             .withColumn("change1", F.when(F.col("odd") == 0, F.col("within")).otherwise(F.col("out")))
             .withColumn("depth0", F.sum("change0").over(in_block)).withColumn("depth1", F.sum("change1").over(in_block))
             .withColumn("start", _before("size", in_block)).withColumn("odd", (F.col("odd") + F.col("quotes")) % 2))
    local.drop("out", "within").write.parquet(staging)
    local = spark.read.parquet(staging)

    # One row for each block of a file.
    totals = local.groupBy(*_BLOCK).agg(*[F.sum(name).alias(name) for name in ("quotes", "size", "change0", "change1")])
    carried = (totals.withColumn("inside", _before("quotes", blocks) % 2)
               .withColumn("change", F.when(F.col("inside") == 0, F.col("change0")).otherwise(F.col("change1")))
               .select(*_BLOCK, "inside", _before("change", blocks).alias("above"), _before("size", blocks).alias("offset")))
    placed = (local.join(carried, list(_BLOCK))
              .withColumn("start", F.col("offset") + F.col("start")).withColumn("end", F.col("start") + F.col("size"))
              .withColumn("depth", F.col("above") + F.when(F.col("inside") == 0, F.col("depth0")).otherwise(F.col("depth1")))
              .withColumn("cut", F.when((F.col("depth") == 1) & ((F.col("odd") + F.col("inside")) % 2 == 0), F.col("end"))))
    cuts = placed.groupBy(*_BLOCK).agg(F.max("cut").alias("cut")).select(
        *_BLOCK, F.max("cut").over(blocks.rowsBetween(Window.unboundedPreceding, -1)).alias("cut_before"))
    own = F.max("cut").over(in_block.rowsBetween(Window.unboundedPreceding, -1))
    dealt = placed.withColumn("own", own).join(cuts, list(_BLOCK)).select(
        "batch_path", F.coalesce("own", "cut_before", F.lit(0)).alias("segment"), "start", "end", "file_size",
        # The last piece may end without a brace: its end is then counted one too far.
        F.when(F.col("end") <= F.col("file_size"), F.concat("piece", F.lit("}"))).otherwise(F.col("piece")).alias("piece"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "piece"))), lambda p: p["piece"]), "")
    return dealt.groupBy("batch_path", "segment").agg(joined.alias("text"), (F.max("end") >= F.max("file_size")).alias("last")).withColumn(
        "first", F.col("segment") == 0)


def scan_array_files(spark: SparkSession, folder: str, staging: str) -> DataFrame:
    """Segments of all JSON files under ``folder``: ``batch_path``, ``segment``, ``elements`` and ``kind``.

    ``elements`` are variants.  ``kind`` tells what the segment shows of its file: ``array``, ``other`` (a part of
    another JSON value), ``blank`` or ``bad``.  ``segment`` and an element's place in it give the order within the file.
    Only the text between the ends of two top-level objects has to fit in memory.  ``staging`` is an unused folder name.
    """
    configure(spark)
    segments = _segments(spark, folder, staging).withColumn("body", F.btrim("text", F.lit(I.JSON_WS)))
    opens, closes = F.when(F.col("first"), F.substring("body", 1, 1)).otherwise(","), F.when(F.col("last"), F.substring("body", -1, 1))
    cut = segments.withColumn("opens", opens).withColumn("closes", closes)
    skipped = F.when(F.col("first") | F.col("body").startswith(","), 1).otherwise(0)
    inner = cut.withColumn("inner", F.substring("body", skipped + 1, F.length("body") - skipped - F.when(F.col("last"), 1).otherwise(0)))
    # Only the whole of an empty value, or the end of a file, has nothing between its brackets.
    bare = (F.length(F.btrim("inner", F.lit(I.JSON_WS))) <= 0)
    joined = F.when(bare, F.col("last") & (F.col("first") | (skipped == 0))).otherwise(skipped == 1)
    parsed = inner.withColumn("elements", F.when(joined, I.parse_json_array(F.concat(F.lit("["), F.col("inner"), F.lit("]")))))
    member = I.parse_json_text(F.concat(F.lit("{"), F.col("inner"), F.lit("}"))).isNotNull()

    def framed(start: str, end: str) -> Column:
        return F.col("opens").isin(start, ",") & (F.col("closes").isNull() | (F.col("closes") == end))

    kind = (F.when(F.col("first") & F.col("last") & I.is_blank(F.col("text")), "blank")
            .when(framed("[", "]") & F.col("elements").isNotNull(), "array")
            .when(framed("{", "}") & joined & member, "other")
            .when(F.col("first") & F.col("last") & I.parse_json_text(F.col("text")).isNotNull(), "other").otherwise("bad"))
    return parsed.select("batch_path", "segment", kind.alias("kind"), "elements")


def file_statuses(spark: SparkSession, folder: str, segments: DataFrame) -> DataFrame:
    """``batch_path`` and ``status`` of every file: ok, empty, malformed or not_array.

    Files without a byte have no rows to scan.  They come from the list of files that Spark keeps of a folder.
    """
    found = segments.groupBy("batch_path").agg(F.min("kind").alias("least"), F.max("kind").alias("most"))
    status = (F.when(F.col("least") != F.col("most"), "malformed")
              .otherwise(F.element_at(F.create_map(*map(F.lit, ("array", "ok", "other", "not_array", "bad", "malformed", "blank", "empty"))), F.col("least"))))
    names = spark.read.option("recursiveFileLookup", "true").text(folder).inputFiles()
    listed = spark.createDataFrame([(name.replace("file:///", "file:/", 1),) for name in names], "batch_path string")
    silent = listed.select(I.decoded_path("batch_path").alias("batch_path")).join(found, "batch_path", "left_anti")
    return found.select("batch_path", status.alias("status")).union(silent.select("batch_path", F.lit("empty")))
