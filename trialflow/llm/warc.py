"""WARC archives: writing web pages, and reading records back safely.

Archives are read in parallel by cutting them at every record magic, also
where a page merely quotes one.  Each piece names the offset at which its
record ends and the next must start.  Only pieces that this chain reaches from
the start of the file are records; the others belong to the payload of the
record before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialflow.llm.tables import keep_likely, mark_likely, stored

_MAGIC = "WARC/1.0\r\n"
_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def write_archives(pages: DataFrame, path: str, page: str = "html", key: str = "page_id", url: str = "url", least: int = 1000) -> None:
    """Write one record per row of ``pages`` to WARC files under ``path``.

    Of rows with equal payloads of ``least`` bytes or more, the one with the
    largest key holds the payload and the others refer to it; smaller payloads
    are always written.  A null page is an empty payload.  Rows that repeat
    the largest key as well each hold the payload, and so do rows without key.
    """
    body = F.coalesce(F.col(page), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), body.alias("body"))
    rows = rows.withColumns({"digest": F.sha1("body"), "size": F.octet_length("body")})
    keepers = rows.where(F.col("size") >= least).groupBy(F.col("digest").alias("of")).agg(F.max("key").alias("keeper"), F.count("*").alias("n"))
    keepers = stored(keepers.where("n > 1").select("of", "keeper"), "repeated-pages")
    # Only repeated pages are shuffled, and of these only the payloads that are written.
    rows = mark_likely(rows, "digest", keepers.select("of"), "repeated").withColumn("copy", F.xxhash64("digest", "key"))
    rows = mark_likely(rows, "copy", keepers.select(F.xxhash64("of", "keeper").alias("copy")), "kept")
    repeated = rows.where("repeated").withColumn("body", F.when(F.col("kept") | F.col("key").isNull(), F.col("body")))
    repeated = repeated.join(keepers, F.col("digest") == F.col("of"), "left").drop("of")
    rows = rows.where("not repeated").withColumn("keeper", F.lit(None).cast(keepers.schema["keeper"].dataType)).unionByName(repeated)
    revisit = F.coalesce(F.col("key") < F.col("keeper"), F.lit(False))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record_id = lambda k: F.concat(F.lit("<urn:page:"), F.coalesce(k.cast("string"), F.lit("")), F.lit(">"))
    target = F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), r"[\x00-\x20]+", "%20")
    content = F.when(revisit, F.lit(_HTTP).cast("binary")).otherwise(F.concat(F.lit(_HTTP).cast("binary"), F.col("body")))
    head = F.concat(
        F.lit(_MAGIC),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("key"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", target),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Payload-Length", F.col("size").cast("string")),
        F.when(revisit, line("WARC-Refers-To", record_id(F.col("keeper")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(content).cast("string")),
        F.lit("\r\n"),
    )
    # The line separator of the text writer is the record's last byte.
    record = F.concat(head.cast("binary"), content, F.lit(_END[:-1]).cast("binary"))
    rows.select(record.cast("string")).write.option("lineSep", "\n").text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Every piece that starts with the magic (cut off here), in file order."""
    text = spark.read.option("lineSep", _MAGIC).text(path)
    return text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").cast("binary").alias("data"),
        F.substring_index("value", _END, 1).alias("head"),
    )


def _payload(data: Column, head_bytes: Column, length: Column) -> Column:
    """The HTTP body in a record's data."""
    block = F.substring(data, head_bytes + 5, length)
    http = F.octet_length(F.substring_index(block.cast("string"), _END, 1))
    return F.substring(block, http + 5, length)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``.

    Returns ``record_id``, ``url``, ``record_type``, ``payload_bytes``,
    ``payload_digest`` (hex SHA-1) and ``refers_to`` (id of the record that
    holds a revisit's payload, else null).  Digests are worked out from the
    payload read; revisits carry those of the payload they refer to.  A file
    without records gives no rows.  A chain that meets no magic where it
    should ends there.
    """
    header = lambda name: F.regexp_extract("head", rf"(?:^|\r\n){name}: *([^\r\n]*)", 1)
    length = F.coalesce(header("Content-Length").try_cast("long"), F.lit(-1))
    size, head_bytes = F.octet_length("data"), F.octet_length("head")
    pieces = _pieces(spark, path).withColumn("length", length)
    declared = head_bytes + len(_END) + F.col("length") + len(_END)
    pieces = stored(
        pieces.select(
            "file", "block", "at", size.cast("long").alias("size"), F.sha1("data").alias("print"),
            F.when(F.col("length") >= 0, declared.cast("long")).alias("declared"),
            head_bytes.alias("head_bytes"), "length",
            header("WARC-Record-ID").alias("record_id"), header("WARC-Target-URI").alias("url"), header("WARC-Type").alias("record_type"),
            F.nullif(header("WARC-Refers-To"), F.lit("")).alias("refers_to"),
            header("WARC-Payload-Digest").alias("named_digest"), header("WARC-Payload-Length").try_cast("long").alias("named_bytes"),
            F.when(declared == size, F.sha1(_payload(F.col("data"), head_bytes, F.col("length")))).alias("digest"),
            F.when(declared == size, F.octet_length(_payload(F.col("data"), head_bytes, F.col("length")))).alias("bytes"),
        ),
        "warc-pieces",
    )
    in_file = Window.partitionBy("file").orderBy("block", "at")
    before = F.coalesce(F.sum(F.col("size") + len(_MAGIC)).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The text before the first magic of a file is empty and is no piece.
    placed = pieces.withColumn("start", before - len(_MAGIC)).where("start >= 0")
    placed = placed.withColumn("next", F.col("start") + len(_MAGIC) + F.col("declared"))
    placed = _mark_reached(placed)
    owner = F.max(F.when(F.col("reached"), F.col("start"))).over(in_file)
    placed = placed.withColumn("owner", owner)
    records = placed.where("reached")

    # Payloads that quote the magic were cut and are put together again.  Their pieces
    # are found by content, as another read may cut files into other blocks.
    cut = records.where("digest is null").select("file", F.col("start").alias("owner"), "head_bytes", "length")
    if not cut.isEmpty():
        parts = stored(placed.select("file", "print", "start", "owner").join(cut, ["file", "owner"]), "warc-parts")
        data = keep_likely(_pieces(spark, path).select(F.sha1("data").alias("print"), "data"), "print", parts.select("print"))
        parts = parts.join(data.groupBy("print").agg(F.first("data").alias("data")), "print")
        whole = parts.groupBy("file", "owner", "head_bytes", "length").agg(F.sort_array(F.collect_list(F.struct("start", "data"))).alias("parts"))
        joined = F.aggregate(
            "parts",
            F.lit(b"").cast("binary"),
            lambda done, part: F.when(F.octet_length(done) == 0, part["data"]).otherwise(F.concat(done, F.lit(_MAGIC).cast("binary"), part["data"])),
        )
        body = _payload(joined, F.col("head_bytes"), F.col("length"))
        whole = whole.select("file", F.col("owner").alias("start"), F.sha1(body).alias("whole_digest"), F.octet_length(body).alias("whole_bytes"))
        records = records.join(whole, ["file", "start"], "left")
        records = records.withColumns({"digest": F.coalesce("digest", "whole_digest"), "bytes": F.coalesce("bytes", "whole_bytes")})
    revisit = F.col("record_type") == "revisit"
    return records.select(
        "record_id",
        "url",
        "record_type",
        F.when(revisit, F.col("named_bytes")).otherwise(F.col("bytes")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("named_digest", "^sha1:", "")).otherwise(F.col("digest")).alias("payload_digest"),
        "refers_to",
    )


def _mark_reached(pieces: DataFrame) -> DataFrame:
    """Add ``reached``: whether the chain from the first piece of the file leads
    to a piece.

    Pieces that follow each other without a gap form runs, which are reached
    as a whole; pointer jumping over the few runs of a file then doubles the
    distance covered in each pass.
    """
    in_file = Window.partitionBy("file").orderBy("start")
    pieces = pieces.withColumns({"after": F.lead("start").over(in_file), "led": F.lag("next").over(in_file)})
    jumps = pieces.where("next <> after").select("file", F.col("next").alias("start"), F.lit(True).alias("target")).distinct()
    pieces = pieces.join(jumps, ["file", "start"], "left")
    opens = F.when(F.col("target") | F.col("led").isNull() | (F.col("led") != F.col("start")), 1).otherwise(0)
    pieces = stored(pieces.withColumn("run", F.sum(opens).over(in_file)).drop("after", "led", "target"), "warc-runs")
    runs = pieces.groupBy("file", "run").agg(F.min("start").alias("start"), F.max_by("next", "start").alias("next"))
    links = runs.select("file", "run", "next").join(runs.select("file", F.col("run").alias("to"), F.col("start").alias("next")), ["file", "next"])
    links = stored(links.select("file", "run", "to"), "warc-links")
    marks = runs.where("run = 1").select("file", "run")
    while not links.isEmpty():
        found = marks.join(links, ["file", "run"]).select("file", F.col("to").alias("run"))
        marks = stored(marks.union(found).distinct(), "warc-marks")
        further = links.select("file", F.col("run").alias("from"), F.col("to").alias("run")).join(links, ["file", "run"])
        links = stored(further.select("file", F.col("from").alias("run"), "to"), "warc-links")
    return pieces.join(marks.withColumn("reached", F.lit(True)), ["file", "run"], "left").withColumn("reached", F.coalesce("reached", F.lit(False)))
