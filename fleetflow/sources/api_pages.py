"""Recorded responses of the trip API as rows.

A recorded pull is a table of responses: ``page_offset``, ``attempt``,
``http_status`` and the response ``body``.  A status other than 200 is a
failed attempt (429 rate limit, 5xx errors) that a later attempt retried.
For each offset the last successful attempt is the page; its body is a JSON
array of trip objects whose fields are text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.json_text import array_elements, object_members
from fleetflow.schemas import FEED_FIELDS


def delivered_pages(responses: DataFrame) -> DataFrame:
    """The response of the highest successful attempt of each page offset.

    The winners are found on the small columns only and the responses are
    then semi-joined to them, so page bodies are not shuffled to pick them.
    """
    ok = responses.where(F.col("http_status") == 200)
    winners = ok.groupBy("page_offset").agg(F.max("attempt").alias("attempt"))
    return ok.join(winners, ["page_offset", "attempt"], "left_semi")


def lost_pages(responses: DataFrame) -> list[int]:
    """Up to ten offsets that no attempt delivered."""
    delivered = responses.groupBy("page_offset").agg(F.max(F.col("http_status") == 200).alias("delivered"))
    return [row[0] for row in delivered.where("NOT delivered").select("page_offset").limit(10).collect()]


def page_rows(pages: DataFrame) -> DataFrame:
    """One row per trip object of the pages: ``page_offset``, ``page_pos`` (from 0), ``object`` and the fields.

    ``object`` is the whole object as compact JSON, with every member and number as
    received; of the fields, those the object lacks are NULL and nested ones JSON text.
    A body that is not one whole JSON array fails the read, so that no
    page is lost unseen.  Parsing and exploding stay within each page's task.
    """
    broken = F.raise_error(F.concat(F.lit("no JSON array in the page at offset "), F.col("page_offset").cast("string")))
    objects = F.coalesce(array_elements(F.col("body")), broken.cast("array<string>"))
    exploded = pages.select("page_offset", F.posexplode(objects).alias("page_pos", "object"))
    rows = exploded.withColumn("_members", object_members(F.col("object")))
    return rows.select("page_offset", "page_pos", "object", *[F.col("_members")[f].alias(f) for f in FEED_FIELDS])


def page_audit(responses: DataFrame) -> DataFrame:
    """Per page offset: attempts, failures, rate limits, successes, rows delivered, request times.

    ``rows_delivered`` counts the objects of the last successful attempt's
    body (0 if none); counting uses ``json_array_length`` without building rows.
    """
    status = F.col("http_status")
    per_offset = responses.groupBy("page_offset").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(status != 200).alias("failures"),
        F.count_if(status == 429).alias("rate_limited"),
        F.count_if(status == 200).alias("successes"),
        F.min("requested_at").alias("first_requested"),
        F.max("requested_at").alias("last_requested"),
    )
    delivered = delivered_pages(responses).select(
        "page_offset", F.coalesce(F.json_array_length("body"), F.lit(0)).alias("rows_delivered")
    )
    out = per_offset.join(delivered, "page_offset", "left")
    return out.select(
        "page_offset",
        F.col("attempts").cast("bigint"),
        F.col("failures").cast("bigint"),
        F.col("rate_limited").cast("bigint"),
        F.col("successes").cast("bigint"),
        F.coalesce(F.col("rows_delivered"), F.lit(0)).cast("bigint").alias("rows_delivered"),
        F.col("first_requested").cast("timestamp"),
        F.col("last_requested").cast("timestamp"),
    )
