"""Loading flows out of the document store that kept every field as text.

That store marked lines it could not parse with a tag and kept only their message. Most
of these merely lacked a final carriage return, so they are parsed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.operators.filters import coerce_types
from flowsight.schema import FLOW_COLUMNS, LINE_FIELDS
from flowsight.sources.lines import parse_lines

# The document store's names of the ten fields, in line order.
DOCUMENT_FIELDS = ("timestamp", "ipsrc", "ipdst", "proto", "portsrc", "portdst", "idregle", "action", "interfaceint", "interfaceout")
_SCHEMA = ", ".join(["file_name string", "line_no bigint", "message string", "tags array<string>", *(f"{name} string" for name in DOCUMENT_FIELDS)])
WRITERS_PER_DAY = 8


def _opened(documents: DataFrame, column: str) -> DataFrame:
    return documents.select(F.from_json(column, _SCHEMA).alias("d")).select("d.*")


def read_documents(documents: DataFrame, column: str = "document") -> tuple[DataFrame, DataFrame]:
    """(flows, lines that fail) of JSON documents, one per row.

    Flows keep ``file_name`` and ``line_no`` and tell with ``recovered`` whether the document was tagged. Unreadable
    numbers and impossible dates become null.
    """
    return _sorted_out(_opened(documents, column))


def _sorted_out(read: DataFrame) -> tuple[DataFrame, DataFrame]:
    tagged = F.coalesce(F.size("tags"), F.lit(0)) > 0
    names = [F.col(old).alias(new) for old, new in zip(DOCUMENT_FIELDS, LINE_FIELDS)]
    typed = coerce_types(read.where(~tagged).select("file_name", "line_no", F.xxhash64("file_name", "message").alias("log_id"), *names))
    typed = typed.withColumn("log_date", F.to_date("ts"))
    again = parse_lines(read.where(tagged).select("file_name", "line_no", F.col("message").alias("value")))
    columns = ["file_name", "line_no", *FLOW_COLUMNS]
    flows = typed.select(*columns, F.lit(False).alias("recovered")).union(again.where("reason IS NULL").select(*columns, F.lit(True)))
    return flows, again.where("reason IS NOT NULL").select("file_name", "line_no", "value", "reason")


def import_documents(documents: DataFrame, store: str, quarantine: str, column: str = "document") -> DataFrame:
    """Append the documents' flows to the day-partitioned ``store``, write those that fail to ``quarantine``,
    and return the store. Flows keep where they came from beside their usual columns."""
    # Flows and failures are drawn from the same documents, which are made and opened once.
    opened = _opened(documents, column).persist()
    try:
        flows, failed = _sorted_out(opened)
        spread = flows.repartition("log_date", F.pmod(F.col("log_id"), F.lit(WRITERS_PER_DAY)))
        spread.write.mode("append").partitionBy("log_date").parquet(store)
        failed.write.mode("append").parquet(quarantine)
    finally:
        opened.unpersist()
    return documents.sparkSession.read.schema(flows.schema).parquet(store).select(flows.columns)
