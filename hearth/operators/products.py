"""The product catalogue from change capture: current view, versions and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.sources.cdc import UPSERT_OPS, image_columns, unwrap_changes

PRODUCT_COLUMNS = ["id", "name", "description", "category", "price", "image", "created_at", "updated_at"]


def current_products(changes: DataFrame) -> DataFrame:
    """The catalogue as of the latest change of every product.

    Per product the change with the highest offset decides: an r, c or u
    record makes its after image current; a delete or a tombstone removes
    the product.  Unreadable records are ignored.
    """
    u = unwrap_changes(changes).where(F.col("envelope_ok") | F.col("envelope_ok").isNull())
    u = u.withColumn("pid", F.coalesce(F.col("product_id"), F.col("key_id"))).where(F.col("pid").isNotNull())
    last = (u.groupBy("pid")
            .agg(F.max_by(F.struct("op", "deleted", "after"), F.col("offset")).alias("c")))
    keep = last.where(F.col("c.op").isin(*UPSERT_OPS) & F.col("c.after").isNotNull())
    return keep.select(*image_columns("c.after"))


def product_versions(changes: DataFrame) -> DataFrame:
    """Validity intervals ``[valid_from, valid_to)`` of every product version.

    Times are the change times (``ts_ms``).  Of several changes of one id
    at the same time only the highest offset counts; a version ends at the
    next change of its id of any kind, so a delete closes it.
    """
    u = (unwrap_changes(changes)
         .where(F.col("envelope_ok") & F.col("product_id").isNotNull() & F.col("ts_ms").isNotNull())
         .withColumn("t", F.timestamp_millis(F.col("ts_ms"))))
    per_time = (u.groupBy("product_id", "t")
                .agg(F.max_by(F.struct("op", "after"), F.col("offset")).alias("c")))
    w = Window.partitionBy("product_id").orderBy("t")
    versions = per_time.withColumn("valid_to", F.lead("t").over(w))
    return (versions.where(F.col("c.op").isin(*UPSERT_OPS) & F.col("c.after").isNotNull())
            .select(F.col("product_id").alias("id"), F.col("t").alias("valid_from"), "valid_to",
                    F.col("c.after.name").alias("name"),
                    F.col("c.after.category").alias("category"),
                    F.col("c.after.price").alias("price"),
                    F.col("c.after.image").alias("image")))


def arrival_versions(changes: DataFrame) -> DataFrame:
    """Intervals of arrival time during which each change is the latest known one.

    For a line that arrives at time ``a`` the deciding change of its product
    is the record (by key) with the highest offset among records that had
    arrived by ``a``.  A record decides from its own arrival until the
    earliest arrival among later-offset records of the same key, which a
    running minimum over offsets in descending order yields without
    assuming arrival times grow with offsets.
    """
    u = unwrap_changes(changes).where(F.col("key_id").isNotNull())
    w = (Window.partitionBy("key_id").orderBy(F.col("offset").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    spans = u.withColumn("valid_to", F.min("timestamp").over(w))
    live = spans.where(F.col("op").isin(*UPSERT_OPS) & F.col("after").isNotNull()
                       & (F.col("valid_to").isNull() | (F.col("timestamp") < F.col("valid_to"))))
    return live.select(F.col("key_id").alias("id"), F.col("timestamp").alias("valid_from"), "valid_to",
                       F.col("after.name").alias("name"),
                       F.col("after.category").alias("category"),
                       F.col("after.price").alias("price"),
                       F.col("after.image").alias("image"))


ENRICHED_ITEM_COLUMNS = ["orderId", "line_no", "productId", "name", "category", "image",
                         "product_price", "quantity", "ts"]


def changed_since(changes: DataFrame) -> DataFrame:
    """The products that ``changes`` touch, by id text, with the earliest change time."""
    u = unwrap_changes(changes).where(F.col("product_id").isNotNull() & F.col("ts_ms").isNotNull())
    return (u.groupBy(F.col("product_id").cast("string").alias("changed_id"))
            .agg(F.timestamp_millis(F.min("ts_ms")).alias("since")))


def join_versions(lines: DataFrame, versions: DataFrame, at: str = "ts",
                  keep_line_price: bool = False, all_lines: bool = False) -> DataFrame:
    """Attach to each line the product version in force at the line's ``at`` time.

    Lines without such a version are left out, unless ``all_lines`` is set;
    then they stay with null product columns, and every line also keeps its
    own price and product text (``line_price``, ``ordered_id``).

    Lines name products by text; only text equal to the id in decimal
    matches.  The equi-join on id carries the interval test as a join
    condition.  Both sides shuffle on the id; adaptive execution measures
    the shuffled version table and turns the join into a broadcast when it
    is small, or else splits the partitions of very popular products.
    """
    v = versions.select(F.col("id").cast("string").alias("_pid"), F.col("id").alias("productId_num"),
                        "valid_from", "valid_to", "name", "category", "image",
                        F.col("price").alias("product_price"))
    cond = ((F.col("productId") == F.col("_pid"))
            & (F.col(at) >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to"))))
    joined = lines.join(v, cond, "left" if all_lines else "inner")
    extra = [F.col("price").alias("line_price")] if keep_line_price or all_lines else []
    if all_lines:
        extra.append(F.col("productId").alias("ordered_id"))
    return joined.select("orderId", "line_no", F.col("productId_num").alias("productId"),
                         "name", "category", "image", "product_price", "quantity", "ts", *extra)


def enriched_item_structs(enriched: DataFrame) -> DataFrame:
    """Stored form of enriched lines: nested ``product`` and ``orderItem`` structs."""
    return enriched.select(
        "orderId", "line_no",
        F.struct(F.col("productId").alias("id"), "name", "category", "image",
                 F.col("product_price").alias("price")).alias("product"),
        F.struct("quantity").alias("orderItem"),
        "ts")


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Every nested struct leaf as a top-level column named by its path."""
    def leaves(schema, prefix):
        out = []
        for field in schema.fields:
            path = prefix + [field.name]
            if field.dataType.typeName() == "struct":
                out.extend(leaves(field.dataType, path))
            else:
                out.append(path)
        return out
    cols = [F.col(".".join(f"`{p}`" for p in path)).alias(sep.join(path)) for path in leaves(df.schema, [])]
    return df.select(*cols)
