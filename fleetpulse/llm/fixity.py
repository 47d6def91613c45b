"""Fixity audit of WARC replicas with Merkle trees over ordered offset ranges.

Every record is hashed once, where it lies. The hashes of the records that start
in one stretch of RANGE_BYTES of a volume, in order of offset, make a node; FANOUT
neighbouring nodes make the next one up, to the volume's root, and FANOUT volumes
likewise, to the replica's root. Two replicas are equal if their roots are. If not,
the audit looks only at the children of nodes that differ, level by level, down to
the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetpulse.llm.text_rows import plain, utf8
from fleetpulse.session import ensure_checkpoint_dir

RANGE_BYTES = 1 << 20
FANOUT = 16
VOLUME_RECORDS = 1_000


def warc_records(pages: DataFrame, *, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``volume``, ``sequence`` and ``content``: each page as one WARC resource record.

    VOLUME_RECORDS consecutive ids share a volume. Null urls and pages count as empty.
    """
    body = utf8(html)
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.col(page_id).cast("string"),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(F.col(url), F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return plain(
        pages, volume=F.floor(F.col(page_id) / VOLUME_RECORDS).cast("long"), sequence=F.col(page_id).cast("long"),
        content=F.concat(head.cast("binary"), body, F.lit(b"\r\n\r\n")),
    )


def digests(records: DataFrame) -> DataFrame:
    """The records with ``length`` and ``digest`` (SHA-256) in place of their ``content``."""
    return records.withColumn("length", F.length("content").cast("long")).withColumn(
        "digest", F.sha2("content", 256)
    ).drop("content")


def lay_out(records: DataFrame) -> DataFrame:
    """Add ``offset``: records of a volume follow each other in order of ``sequence``."""
    before = Window.partitionBy("volume").orderBy("sequence").rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def _levels(replica: DataFrame, last_part: int, last_volume: int) -> list[DataFrame]:
    """Tables of nodes from the records up to the root: volume, part, digest, up_volume and up_part.

    ``last_part`` and ``last_volume`` are the greatest of both replicas, so that their trees have the same shape.
    """
    nodes, part, width = replica, last_part, RANGE_BYTES
    levels: list[DataFrame] = []
    while True:
        if levels and not part and not last_volume:
            return [*levels, nodes.withColumns({"up_volume": F.lit(0), "up_part": F.lit(0)}).checkpoint()]
        if not levels or part:
            up = {"up_volume": F.col("volume"), "up_part": F.floor(F.col("part") / width)}
            part, width = part // width, FANOUT
        else:
            up = {"up_volume": (F.col("volume") / FANOUT).cast("long"), "up_part": F.col("part")}
            last_volume //= FANOUT
        levels.append(nodes.withColumns(up).checkpoint())
        # At most as many entries as records that start in RANGE_BYTES, or FANOUT.
        children = F.sort_array(F.collect_list(F.struct("volume", "part", "digest")))
        text = F.transform(children, lambda x: F.concat_ws(":", x["volume"].cast("string"), x["part"].cast("string"), x["digest"]))
        nodes = levels[-1].groupBy("up_volume", "up_part").agg(
            F.sha2(F.array_join(text, "\n"), 256).alias("digest")
        ).withColumnsRenamed({"up_volume": "volume", "up_part": "part"})


def audit(one: DataFrame, other: DataFrame) -> DataFrame:
    """Records in which two replicas differ: ``volume``, ``offset``, ``state`` and both digests.

    Replicas have ``volume``, ``offset`` and ``digest``. ``state`` is ``changed``,
    ``missing`` (only in the first) or ``extra`` (only in the second). Records that
    share an offset are compared as one. Rows without volume or offset cannot be
    located and are left out. Equal or empty replicas give no rows.
    """
    ensure_checkpoint_dir(one.sparkSession)
    replicas = [
        plain(replica, volume=F.col("volume").cast("long"), part=F.col("offset").cast("long"),
              digest=F.coalesce("digest", F.lit("")))
        .dropna(subset=["volume", "part"]).groupBy("volume", "part")
        .agg(F.array_join(F.sort_array(F.collect_list("digest")), ",").alias("digest")).checkpoint()
        for replica in (one, other)
    ]
    last = replicas[0].unionByName(replicas[1]).agg(
        F.coalesce(F.max("part"), F.lit(0)).alias("part"), F.coalesce(F.max(F.abs("volume")), F.lit(0)).alias("volume")
    ).first()
    trees = [_levels(replica, last.part, last.volume) for replica in replicas]
    differing = None
    for levels in reversed(list(zip(*trees))):
        if differing is not None:
            suspects = differing.select(F.col("volume").alias("up_volume"), F.col("part").alias("up_part"))
            levels = [nodes.join(suspects, ["up_volume", "up_part"], "left_semi") for nodes in levels]
        sides = [nodes.select("volume", "part", F.col("digest").alias(c)) for nodes, c in zip(levels, ("one", "other"))]
        differing = (
            sides[0].join(sides[1], ["volume", "part"], "full")
            .where(~F.col("one").eqNullSafe(F.col("other"))).checkpoint()
        )
    state = F.when(F.col("other").isNull(), "missing").when(F.col("one").isNull(), "extra").otherwise("changed")
    return differing.select("volume", F.col("part").alias("offset"), state.alias("state"), "one", "other")
