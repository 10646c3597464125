"""Assemble WARC records into captures by joining on their ``WARC-Concurrent-To`` identifiers.

Link direction varies by crawler: the request may reference the response or vice versa, and metadata may reference
either. A capture's records may also span multiple archives. The result is independent of link direction and row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from pricepanel.llm.warc import CONTENT_TYPES, RECORD_SCHEMA
from pricepanel.operators.graphs import resolve_roots
from pricepanel.storage.scratch import materialize

_COMPANION_FIELDS = "record_id", "record_type", "date", "http_head", "payload"


def _is_content() -> Column:
    return coalesce(col("record_type").isin(*CONTENT_TYPES), lit(False))


def _find_parent_links(records: DataFrame) -> DataFrame:
    """Return an edge from each linked non-content record (``node``) to its parent in the capture (``target``).

    In priority order, the parent is a content record it references, a content record that references it, or any other
    record it references. Ties are broken by the smallest id.
    """
    content_records = records.filter(_is_content())
    record_id = col("record_id")
    forward_links = (
        records.filter(~_is_content())
        .select(record_id.alias("node"), explode("concurrent_to").alias("target"))
        .join(
            content_records.select(record_id.alias("target"), lit(1).alias("choice")),
            "target",
            "left",
        )
        .select("node", "target", coalesce("choice", lit(3)).alias("choice"))
    )
    reverse_links = content_records.select(explode("concurrent_to"), record_id, lit(2))
    content_roots = content_records.select(record_id, lit(None), lit(0))
    parent = F.min(struct("choice", "target"))["target"].alias("target")
    return (
        forward_links.union(reverse_links)
        .union(content_roots)
        .groupBy("node")
        .agg(parent)
        .dropna()
    )


def assemble_captures(records: DataFrame, part_records: int = 1000) -> DataFrame:
    """Group the output of :func:`pricepanel.llm.warc.read_records` into one nested row per capture.

    Each row has ``capture_id``, ``part``, ``target_uri``, the ``response`` (or revisit or resource record), and the
    sorted arrays ``requests``, ``metadata`` and ``others``. To bound row size, a capture with more than
    ``part_records`` records is split into additional rows with ``part`` greater than 0.

    Exact duplicates are removed and all other records are kept. Linked records with a missing response form a capture
    with a null ``response``. Records that are unlinked, or whose links form a cycle, each become a separate capture.
    Extra columns are ignored, and empty input returns no rows.
    """
    records = materialize(records.select(*RECORD_SCHEMA.names), "warc-records")
    roots = resolve_roots(
        materialize(_find_parent_links(records), "warc-links")
    ).select(col("node").alias("record_id"), "root")
    part_counts = roots.groupBy("root").agg(
        ceil(count("*") / part_records).alias("parts")
    )
    oversized_captures = materialize(
        part_counts.filter(col("parts") > 1), "crowded-captures"
    )
    part = zeroifnull(pmod(xxhash64("record_id"), "parts")).cast("int")

    companions = (
        records.filter(~_is_content())
        .join(roots.join(oversized_captures, "root", "left"), "record_id", "left")
        .select(
            coalesce("root", "record_id").alias("capture_id"),
            part.alias("part"),
            "target_uri",
            struct(*_COMPANION_FIELDS).alias("companion"),
        )
    )
    response = struct(
        *(name for name in RECORD_SCHEMA.names if name != "concurrent_to")
    ).alias("response")
    responses = records.filter(_is_content()).select(
        col("record_id").alias("capture_id"), lit(0).alias("part"), response
    )

    def collect_companions(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("companion"))))

    record_type = coalesce("companion.record_type", lit(""))
    return (
        responses.unionByName(companions, allowMissingColumns=True)
        .groupBy("capture_id", "part")
        .agg(
            coalesce(F.min("response")["target_uri"], F.min("target_uri")).alias(
                "target_uri"
            ),
            F.min("response").alias("response"),
            collect_companions(record_type == "request").alias("requests"),
            collect_companions(record_type == "metadata").alias("metadata"),
            collect_companions(~record_type.isin("request", "metadata")).alias(
                "others"
            ),
        )
    )


def metadata_field(name: str) -> Column:
    """Extract the value of a ``name: value`` line from a capture's metadata records, or null if it is absent."""
    lines = array_join(
        transform("metadata", lambda record: record["payload"].cast("string")), "\n"
    )
    return get(regexp_extract_all(lines, lit(rf"(?im)^\Q{name}\E:[ \t]*(.*)$"), 1), 0)


def resolve_revisits(captures: DataFrame, label: Column) -> DataFrame:
    """Return the ``label``, ``record_type``, and full payload size and digest of each capture that has a response.

    A revisit inherits ``payload_bytes`` and ``payload_digest`` from the response it references, and ``refers_to`` is
    set to that capture's label. All three are null if the referenced response is not in ``captures``. ``n_requests``
    and ``n_metadata`` count the records in the capture's row.
    """
    payload_cols = "payload_bytes", "payload_digest"
    summary = captures.filter(col("response").isNotNull()).select(
        "capture_id",
        label.alias("label"),
        *(
            col("response")[name].alias(name)
            for name in ("record_type", "refers_to", *payload_cols)
        ),
        size("requests").alias("n_requests"),
        size("metadata").alias("n_metadata"),
    )
    summary = materialize(summary, "captures")
    is_revisit = col("record_type") == "revisit"
    originals = summary.filter(~is_revisit)
    payload_lookup = originals.select(
        col("capture_id").alias("refers_to"),
        col("label").alias("original"),
        *payload_cols,
    )
    revisits = (
        summary.filter(is_revisit)
        .drop(*payload_cols)
        .join(payload_lookup, "refers_to", "left")
    )
    return originals.unionByName(revisits, allowMissingColumns=True).select(
        "label",
        *payload_cols,
        "record_type",
        col("original").alias("refers_to"),
        "n_requests",
        "n_metadata",
    )
